"""Exact deduplication in two passes over a Bloom filter.

The first pass counts the filter's slots and keeps those hit twice or more; the second looks every row up. A text
whose slots were all hit again may be repeated: only such rows are shuffled and compared by their full SHA-256. All
other rows pass straight through. False alarms cost a shuffled row, never a wrong result; the filter grows with the number
of rows to keep them few.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.llm.repeat_filter import filter_bits, hit_twice, repeated_slots
from candela.llm.shared import new_shared_folder, whole_text

HASHES = 3


def slots(key: str, slot_bits: int) -> list[Column]:
    return [F.shiftrightunsigned(F.xxhash64(F.lit(i), F.col(key)), 64 - slot_bits) for i in range(HASHES)]


def compared(docs: DataFrame, slot_bits: int | None = None) -> DataFrame:
    """The rows of ``docs`` with a column ``__copies`` that holds the results."""
    text = whole_text()
    squeezed = text
    for space in " \t\n\v\f\r":
        squeezed = F.replace(squeezed, F.lit(space))
    rank = F.struct(-F.char_length(text), F.col("doc_id").isNull(), F.col("doc_id").alias("doc_id"), F.monotonically_increasing_id())
    rows = docs.withColumns({"__sha256": F.sha2(squeezed, 256), "__rank": rank})

    slot_bits = slot_bits or filter_bits(HASHES * docs.count())
    bits = docs.sparkSession.sparkContext.broadcast(repeated_slots(rows.select(F.explode(F.array(*slots("__sha256", slot_bits))).alias("slot")), slot_bits))

    @F.pandas_udf("boolean")
    def hit_again(*places: pd.Series) -> pd.Series:
        return pd.Series(np.logical_and.reduce([hit_twice(bits.value, p.to_numpy()) for p in places]))

    def results(keep_id: Column, size: Column, kept: Column) -> Column:
        return F.struct(F.col("__sha256").alias("text_sha256"), keep_id.alias("keep_id"), size.alias("group_size"), kept.alias("kept"))

    rows = rows.withColumn("__again", hit_again(*slots("__sha256", slot_bits)))
    alone = rows.where("not __again").withColumn("__copies", results(F.col("doc_id"), F.lit(1).cast("bigint"), F.lit(True)))
    maybe = rows.where("__again")
    # The groups are written, so that the join has plain tables on both sides: Spark can then broadcast few groups and
    # divide the rows of a very large one over tasks.
    path = new_shared_folder(docs.sparkSession, "groups")
    maybe.groupBy("__sha256").agg(F.min("__rank").alias("__best"), F.count("*").alias("__size")).where("__size > 1").write.parquet(path)
    grouped = maybe.join(docs.sparkSession.read.parquet(path), "__sha256", "left")
    several = F.col("__size").isNotNull()
    keep_id = F.when(several, F.col("__best.doc_id")).otherwise(F.col("doc_id"))
    grouped = grouped.withColumn("__copies", results(keep_id, F.coalesce("__size", F.lit(1).cast("bigint")), ~several | F.coalesce(F.col("__rank") == F.col("__best"), F.lit(False))))
    columns = [*docs.columns, "__copies"]
    return alone.select(columns).union(grouped.select(columns))


def mark_exact_copies(docs: DataFrame, slot_bits: int | None = None) -> DataFrame:
    """The rows of ``docs`` (doc_id, text, ...) with text_sha256, keep_id, group_size and kept.

    Texts are equal when they are the same after deleting ASCII white space; null counts as empty. Of equal texts the
    one with the most code points in the original stays, then the one with the smallest doc_id (null ids come last); of
    repeated rows with one doc_id, one stays. Columns named like the results are replaced; all others are kept.
    ``slot_bits`` sets the filter's size, by default after the number of rows; results don't depend on it. Names of columns
    must not begin with two underscores.
    """
    others = [c for c in docs.columns if c not in ("text_sha256", "keep_id", "group_size", "kept")]
    return compared(docs, slot_bits).select(*others, "__copies.*")


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """One row of each group of equal texts, with the columns of ``docs``."""
    return compared(docs).where("__copies.kept").select(*docs.columns)
