"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.llm.shared import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Every node of ``links`` (a long, b long) with the smallest node that it can reach: node, component.

    Rounds of large-star and small-star steps: a node's neighbours are tied to the smallest of them until every
    component is a star. The number of rounds grows with the logarithm of the size. No links give no rows.
    """
    stars = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    before = None
    while True:
        # Large star: each node ties its larger neighbours to the smallest node around it.
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b").distinct()
        # Small star: each node ties itself and its smaller neighbours to the smallest of them.
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b").union(least.select("a", "least"))
        stars = cut_lineage(small.distinct())
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(stars.select("b", "b").distinct())
