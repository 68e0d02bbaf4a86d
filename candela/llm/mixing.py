"""Mixing sources to target weights by iterative proportional fitting.

Tokens are counted for each cell of source, language and topic. The cells' weights are then raked: scaled to each
dimension's target shares in turn until all hold. A cell's weight over its tokens is the probability with which each of
its documents is drawn. Topics are clusters of hashed word counts, fitted on all documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.llm.shared import cut_lineage, text_slices, whole_runs

TOPICS, WORD_BUCKETS = 8, 1_024
#: The first centres are chosen among so many documents; so many rounds over all documents then move them.
FIRST_DOCS, TOPIC_ROUNDS = 1_000, 2
#: So many cells are raked in one piece; larger tables of cells stay in Spark.
LOCAL_CELLS = 100_000
#: Passes over the cells that raking takes at most.
PASSES = 400
DIMENSIONS = ["source", "lang", "topic"]
SEED = 11


def word_vector(words: list[str]) -> np.ndarray:
    counts = np.sqrt(np.bincount([crc32(w.encode()) % WORD_BUCKETS for w in words], minlength=WORD_BUCKETS))
    return counts / max(np.linalg.norm(counts), 1e-9)


def first_centres(docs: DataFrame) -> np.ndarray:
    """Centres that lie far apart; a corpus of few different documents has as many topics as those."""
    ids = [r[0] for r in docs.select("doc_id").where("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIRST_DOCS).collect()]

    def vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in text_slices(batch):
                yield pa.RecordBatch.from_arrays([pa.array([word_vector(t.split()).tolist() for t in texts])], ["v"])

    rows = docs.where(F.col("doc_id").isin(ids)).select("text").mapInArrow(vectors, "v array<double>").limit(FIRST_DOCS).collect() if ids else []
    points = np.unique(np.array([r[0] for r in rows]).reshape(-1, WORD_BUCKETS), axis=0)
    centres = points[:1]
    while 0 < len(centres) < min(TOPICS, len(points)):
        centres = np.vstack([centres, points[(points @ centres.T).max(axis=1).argmin()]])
    return centres if len(centres) else np.zeros((1, WORD_BUCKETS))


def fit_topics(docs: DataFrame) -> np.ndarray:
    """Unit centres of spherical k-means. A task returns the summed vectors of each cluster, never those of documents."""
    centres = first_centres(docs)
    for _ in range(TOPIC_ROUNDS):

        def add(batches: Iterable[pa.RecordBatch], centres: np.ndarray = centres) -> Iterator[pa.RecordBatch]:
            sums = np.zeros_like(centres)
            for batch in batches:
                for _, texts in text_slices(batch):
                    vectors = np.array([word_vector(t.split()) for t in texts])
                    np.add.at(sums, (vectors @ centres.T).argmax(axis=1), vectors)
            place = np.flatnonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(sums.ravel()[place])], ["place", "value"])

        sums = 1e-9 * centres
        for place, value in docs.select("text").mapInArrow(add, "place long, value double").groupBy("place").agg(F.sum("value")).collect():
            sums.flat[place] += value
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centres


def with_topics(docs: DataFrame) -> DataFrame:
    """doc_id, source, lang, topic and n_tokens (words) of every document; null source and lang become empty."""
    centres = docs.sparkSession.sparkContext.broadcast(fit_topics(docs))

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch):
                words = [t.split() for t in texts]
                topics = [str(int((centres.value @ word_vector(w)).argmax())) for w in words]
                yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in ("doc_id", "source", "lang")), pa.array(topics), pa.array([len(w) for w in words], pa.int64())], ["doc_id", "source", "lang", "topic", "n_tokens"])

    keys = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("source", "lang")), "text")
    return keys.mapInArrow(assign, "doc_id long, source string, lang string, topic string, n_tokens long")


def fill_sources(cells: pd.DataFrame, factors: dict[str, dict[str, float]]) -> pd.Series:
    """The cells' weights when each source gets what it wants (``wanted``), as far as its tokens go.

    A cell's weight is its tokens times the factors of its language and topic and one factor of its source, but never
    more than its tokens. The source's factor is solved for exactly, so whole sources can be worked on anywhere.
    """
    if cells.empty:
        return pd.Series(dtype=float)
    pull = cells.lang.map(factors["lang"]) * cells.topic.map(factors["topic"])
    order = np.lexsort((-pull, cells.source))
    source, tokens, wanted, pull = (c.to_numpy()[order] for c in (cells.source, cells.tokens.astype(float), cells.wanted, pull))
    first = np.flatnonzero(np.r_[True, source[1:] != source[:-1]])
    group = np.repeat(np.arange(len(first)), np.diff(np.r_[first, len(source)]))

    def so_far(values: np.ndarray) -> np.ndarray:
        total = np.cumsum(values)
        return total - (total - values)[first][group]

    # Cells fill up in the order of their pull. At the factor that fills one, those before it are full as well.
    full, loose = so_far(tokens), so_far(tokens * pull)
    loose = np.add.reduceat(tokens * pull, first)[group] - loose
    with np.errstate(divide="ignore", invalid="ignore"):
        filled = (pull > 0) & (full + np.where(loose > 0, loose / pull, 0) <= wanted)
        taken, rest = (np.add.reduceat(np.where(keep, value, 0), first) for keep, value in ((filled, tokens), (~filled, tokens * pull)))
        factor = np.where(rest > 0, (wanted[first] - taken) / rest, 0)[group]
    weights = np.where(filled, tokens, np.minimum(tokens, tokens * pull * factor))
    return pd.Series(weights, cells.index[order]).reindex(cells.index)


def rake(cells: DataFrame, targets: dict[str, dict[str, float]] | None, share: float, local_cells: int = LOCAL_CELLS) -> DataFrame:
    """Adds ``weight`` to cells (source, lang, topic, tokens): token weights that meet each dimension's target shares.

    They add up to ``share`` of all tokens. No cell gets more than its tokens; where that bars the targets, the last pass is
    the compromise. No targets mean shares that go by the square root of the tokens. Each pass fills the sources and then
    corrects the factors of languages and topics by turns. Only the totals by language and topic pass through the driver,
    and whole sources stay together in a task: they have one cell for each language and topic.
    """
    spark = cells.sparkSession
    total = share * float(cells.agg(F.sum("tokens")).first()[0] or 0)
    if targets:
        by_source = spark.createDataFrame(list(targets["source"].items()), "source string, part double")
        wanted = {d: {k: v * total for k, v in targets[d].items()} for d in ("lang", "topic") if d in targets}
    else:
        by_source = cells.groupBy("source").agg(F.sqrt(F.sum("tokens")).alias("part"))
        by_source = by_source.withColumn("part", F.col("part") / (by_source.agg(F.sum("part")).first()[0] or 1.0))
        roots = {d: dict(cells.groupBy(d).agg(F.sqrt(F.sum("tokens"))).collect()) for d in ("lang", "topic")}
        wanted = {d: {k: v * total / (sum(r.values()) or 1) for k, v in r.items()} for d, r in roots.items()}
    sized = cells.join(by_source, "source", "left").select(*DIMENSIONS, "tokens", (F.coalesce("part", F.lit(0.0)) * total).alias("wanted"))
    sized = cut_lineage(sized.repartition("source").sortWithinPartitions("source"))
    local = sized.toPandas() if sized.count() <= local_cells else None
    factors = {d: dict.fromkeys((r[0] for r in cells.select(d).distinct().collect()), 1.0) for d in ("lang", "topic")}

    def filled(runs: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in runs:
            yield part.assign(weight=fill_sources(part, factors)).drop(columns="wanted")

    def by_run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in filled(run.to_pandas() for run in whole_runs(batches, "source")):
            yield pa.RecordBatch.from_pandas(part, preserve_index=False)

    kinds = "source string, lang string, topic string, tokens long, weight double"
    missed: dict[str, float] = dict.fromkeys(wanted, np.inf)
    for turn in range(PASSES):
        if all(m <= 1e-9 * total for m in missed.values()):
            break
        dimension = list(wanted)[turn % len(wanted)]
        if local is None:
            now = dict(sized.mapInArrow(by_run, kinds).groupBy(dimension).agg(F.sum("weight")).collect())
        else:
            now = next(filled([local])).groupby(dimension).weight.sum().to_dict()
        goal = {k: wanted[dimension].get(k, 0.0) for k in now}
        missed[dimension] = max((abs(goal[k] - now[k]) for k in now), default=0.0)
        factors[dimension] = {k: f * (goal[k] / now[k] if now[k] > 0 else 1.0) for k, f in factors[dimension].items()}
    if local is None:
        return cut_lineage(sized.mapInArrow(by_run, kinds))
    return F.broadcast(spark.createDataFrame(list(next(filled([local])).itertuples(index=False, name=None)), kinds))


def calibrated(docs: DataFrame, targets: dict[str, dict[str, float]] | None = None, share: float = 0.5, local_cells: int = LOCAL_CELLS) -> DataFrame:
    """Each document's cell and draw: doc_id, source, lang, topic, n_tokens, probability, selected.

    ``share`` of all tokens is drawn. ``targets`` holds the wanted shares by dimension and value, those of sources among
    them; by default they lie halfway between natural and equal ones (square roots). Null source and lang count as empty;
    documents without words are always kept; rows that share a doc_id and cell stay or go together. More than
    ``local_cells`` cells are raked in Spark, with the same result.
    """
    rows = cut_lineage(with_topics(docs))
    cells = cut_lineage(rows.groupBy(*DIMENSIONS).agg(F.sum("n_tokens").alias("tokens")))
    rates = rake(cells, targets, share, local_cells).select(*DIMENSIONS, F.when(F.col("tokens") > 0, F.col("weight") / F.col("tokens")).otherwise(1.0).alias("probability"))
    uniform = F.shiftrightunsigned(F.xxhash64(F.lit(SEED), "doc_id"), 12) / float(1 << 52)
    return rows.join(rates, DIMENSIONS).withColumn("selected", (uniform < F.col("probability")) | (F.col("n_tokens") == 0)).select("doc_id", *DIMENSIONS, "n_tokens", "probability", "selected")


def draw_mixture(docs: DataFrame, targets: dict[str, dict[str, float]] | None = None, share: float = 0.5) -> DataFrame:
    """The drawn documents, with the columns of ``docs``. A document without a doc_id is kept."""
    left_out = calibrated(docs, targets, share).where("not selected").select("doc_id").distinct()
    return docs.join(left_out, "doc_id", "left_anti").select(*docs.columns)
