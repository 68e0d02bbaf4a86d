"""Quality classification by importance resampling.

Two hashed n-gram models are fitted: one of the target, documents labelled good, and one of the raw corpus, all
documents. A document's importance is the ratio of its likelihoods under the two, as the mean log ratio of its n-grams.
Documents are then drawn without replacement by Gumbel top-k: the k largest sums of log importance and Gumbel noise
stay. k is the number of documents on the good side of the border between labelled good and bad ones, so the draw keeps
as many as look like the target.

An n-gram is a 3-byte string together with whether the 8 bytes from there on were in the document before; repeated
text therefore has n-grams of its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candela.llm.bpe import with_column
from candela.llm.shared import cut_lineage, text_slices

BUCKET_BITS = 17
#: At most so many labelled rows are used: those with the smallest hashed doc_id.
LABELLED_ROWS = 20_000
#: Weight of the mean log ratio against the Gumbel noise, whose spread is about one.
SHARPNESS = 40.0
SEED = 7


def ngrams(text: str) -> np.ndarray:
    raw = text.encode()
    words = np.ndarray((len(raw),), "<u8", raw + bytes(8), strides=(1,))
    again = np.ones(len(raw), np.uint64)
    again[np.unique(words, return_index=True)[1]] = 0
    hashed = ((words & np.uint64(0xFFFFFF)) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(65 - BUCKET_BITS)
    return (hashed * np.uint64(2) + again).astype(np.int64)


def log_ratios(docs: DataFrame, good: DataFrame) -> np.ndarray:
    """The log ratio of target to raw probability for each n-gram bucket; all zero without good documents."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros(1 << BUCKET_BITS, np.int64), np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in batches:
            for rows, texts in text_slices(batch):
                found = [ngrams(t) for t in texts]
                raw += np.bincount(np.concatenate(found), minlength=len(raw))
                picked = [x for x, is_good in zip(found, rows.column("good").to_pylist()) if is_good]
                if picked:
                    target += np.bincount(np.concatenate(picked), minlength=len(raw))
        bucket = np.flatnonzero(raw)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (bucket, raw[bucket], target[bucket])], ["bucket", "raw", "target"])

    marked = docs.select("doc_id", "text").join(F.broadcast(good.withColumn("good", F.lit(True))), "doc_id", "left").select("text", "good")
    counts = marked.mapInArrow(count, "bucket long, raw long, target long").groupBy("bucket").agg(F.sum("raw"), F.sum("target")).toPandas().to_numpy(np.int64)
    raw, target = np.zeros(1 << BUCKET_BITS), np.zeros(1 << BUCKET_BITS)
    raw[counts[:, 0]], target[counts[:, 0]] = counts[:, 1], counts[:, 2]
    if not target.any():
        return np.zeros(1 << BUCKET_BITS)
    # One unseen n-gram for each bucket in the raw counts, and the same share of the target's.
    share = target.sum() / raw.sum()
    return np.log((target + share) / share / (raw + 1))


def scored(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """The rows of ``docs`` with ``log_ratio``, the mean over the text's n-grams; 0 for an empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(ratios)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch):
                yield with_column(rows, "log_ratio", pa.array([float(shared.value[ngrams(t)].mean()) if t else 0.0 for t in texts], pa.float64()))

    return docs.mapInArrow(score, T.StructType([*(f for f in docs.schema if f.name != "log_ratio"), T.StructField("log_ratio", T.DoubleType())]))


def drawn_key(log_ratio: Column) -> Column:
    """Log importance with Gumbel noise that doc_id fixes, so that repeated runs draw the same documents."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(SEED), "doc_id"), 12) + 0.5) / float(1 << 52)
    return SHARPNESS * log_ratio - F.log(-F.log(uniform))


def border(good: np.ndarray, bad: np.ndarray) -> float:
    """The lowest score that parts good from bad with the best mean of both rates; all pass if one kind is missing."""
    if not len(good) or not len(bad):
        return -np.inf
    values = np.unique(np.r_[good, bad])
    kept = 1 - np.searchsorted(np.sort(good), values) / len(good)
    dropped = np.searchsorted(np.sort(bad), values) / len(bad)
    best = int(np.argmax(kept + dropped))
    return float(values[best] if best == 0 else (values[best - 1] + values[best]) / 2)


def kth_largest(keys: DataFrame, k: int) -> float:
    """The k-th largest value of ``key``: ranges are counted and narrowed, so no task or driver holds all keys."""
    low, high = keys.agg(F.min("key"), F.max("key")).first()
    while low < high:
        step = (high - low) / 1024
        if low + step == low:
            break
        bins = F.least(F.floor((F.col("key") - low) / step), F.lit(1023))
        counted = keys.where(F.col("key").between(low, high)).groupBy(bins.alias("bin")).agg(F.count("*"), F.min("key"), F.max("key"))
        for _, size, least, most in sorted(counted.collect(), reverse=True):
            if k <= size:
                low, high = least, most
                break
            k -= size
    return low


def draw_by_importance(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` (doc_id, text, ...) with log_ratio, key and selected.

    ``labels`` (doc_id, quality) has 1 for good and 0 for bad documents; rows with nulls in it are ignored. Without good
    or without bad labels every document is selected. A null text counts as empty, has log_ratio 0 and is drawn like
    others. Equal keys at the last place are all selected. Columns named like the results are replaced.
    """
    docs = docs.drop("log_ratio", "key", "selected")
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    known = cut_lineage(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_ROWS))
    ratios = log_ratios(docs, known.where("quality = 1").select("doc_id"))

    keyed = scored(docs.select("doc_id", "text"), ratios).select("doc_id", "log_ratio", drawn_key(F.col("log_ratio")).alias("key"))
    slim = cut_lineage(keyed)
    marks = slim.join(F.broadcast(known), "doc_id").select("quality", "log_ratio").toPandas()
    least = border(*(marks.log_ratio[marks.quality == q].to_numpy() for q in (1, 0)))
    k = slim.where(F.col("log_ratio") >= least).count()
    last = kth_largest(slim, k) if k else float("inf")
    return scored(docs, ratios).withColumn("key", drawn_key(F.col("log_ratio"))).withColumn("selected", F.coalesce(F.col("key") >= last, F.lit(True)))


def keep_drawn(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The selected documents, with the columns of ``docs``."""
    clash = {c: f"__{c}" for c in docs.columns if c in ("log_ratio", "key", "selected")}
    drawn = draw_by_importance(docs.withColumnsRenamed(clash), labels).where("selected")
    return drawn.select(*(F.col(clash.get(c, c)).alias(c) for c in docs.columns))
