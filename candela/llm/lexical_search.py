"""Ranked lexical search: every document is scored for every item by dense matrix products.

Items are taken in blocks. A block's own terms are the columns of two matrices: how often each item holds a term, and
the term's impact in each document of a tile. Their product in float64 is the tile's scores. Impacts are integers, and
terms are divided so that no partial sum reaches 2^53; products are therefore exact, and equal scores stay equal.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from candela.llm.shared import cut_lineage, text_slices

#: Cells of each matrix, 32 MB as doubles. This bounds an item block, and with it what is broadcast.
CELLS = 1 << 22
#: A term's impact in a document, before its weight, is less than this.
IMPACT = 1_000_000
#: Terms are ASCII letters and digits and everything beyond ASCII; all other bytes part them. A-Z are lower-cased.
FOLDED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(FOLDED).split()


class Items(NamedTuple):
    """A block of items: their ids, the column of each term, and how often each item (row) holds it."""

    ids: list[int | None]
    columns: dict[bytes, int]
    counts: np.ndarray


def item_blocks(items: DataFrame, cells: int) -> Iterator[Items]:
    """Items in blocks whose matrix has at most ``cells`` cells; one item alone may have more."""

    def block() -> Items:
        columns = {t: i for i, t in enumerate(sorted(vocabulary))}
        counts = np.zeros((len(ids), len(columns)), np.int64)
        for row, own in zip(counts, held):
            row[[columns[t] for t in own]] = list(own.values())
        return Items(ids, columns, counts)

    ids, held, vocabulary = [], [], set()
    for item_id, text in items.select(F.col("item_id").cast("bigint"), "text").coalesce(8).toLocalIterator():
        own = Counter(terms(text))
        if not own:
            continue
        if ids and (len(ids) + 1) * len(vocabulary | own.keys()) > cells:
            yield block()
            ids, held, vocabulary = [], [], set()
        ids.append(item_id)
        held.append(own)
        vocabulary |= own.keys()
    if ids:
        yield block()


def document_tiles(batches: Iterable[pa.RecordBatch], columns: dict[bytes, int], cells: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Tiles of documents: their ids, their numbers of terms, and how often each (row) holds the terms with a column."""
    width = len(columns) + 1
    for batch in batches:
        for rows, texts in text_slices(batch):
            ids = rows.column("doc_id").to_numpy(zero_copy_only=False)
            for start in range(0, len(texts), max(1, cells // width)):
                held = [terms(t) for t in texts[start : start + max(1, cells // width)]]
                sizes = np.array([len(h) for h in held])
                column = np.fromiter(map(columns.get, chain.from_iterable(held), repeat(width - 1)), np.int64, sizes.sum())
                cell = np.repeat(np.arange(len(held)) * width, sizes) + column
                yield ids[start : start + len(held)], sizes, np.bincount(cell, minlength=len(held) * width).reshape(-1, width)[:, :-1]


def exact_parts(counts: np.ndarray, weights: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Columns with item counts (as doubles) whose products with any documents add up to less than 2^53."""
    limit = 2**52
    while counts.any():
        # A term that an item repeats very often takes part more than once.
        part = np.minimum(counts, limit // (IMPACT * np.maximum(weights, 1)))
        load = (part.max(axis=0) * weights).astype(float) * IMPACT
        group = np.cumsum(load) // limit
        for g in np.unique(group):
            columns = np.flatnonzero((group == g) & part.any(axis=0))
            if len(columns):
                yield columns, part[:, columns].T.astype(float)
        counts = counts - part


def rank_block(docs: DataFrame, items: Items, k: int, cells: int) -> DataFrame:
    """The k best documents of each item of a block: item (row number), item_id, doc_id, score."""
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last two entries are the documents with terms and all terms.
        totals = np.zeros(len(shared.value.columns) + 2, np.int64)
        for _, sizes, found in document_tiles(batches, shared.value.columns, cells):
            totals += np.r_[(found > 0).sum(axis=0), (sizes > 0).sum(), sizes.sum()]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(totals))), pa.array(totals)], ["place", "n"])

    totals = dict(docs.select("doc_id", "text").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n")).collect())
    *frequency, n_docs, n_terms = [totals.get(i, 0) for i in range(len(items.columns) + 2)]
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in frequency], np.int64)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, columns, counts = shared.value
        parts = list(exact_parts(counts, weights))
        # The best so far as columns item, score, doc_id, and the least score by which a document can still enter.
        best, least = np.zeros((3, 0), np.int64), np.ones(len(ids), np.int64)
        for doc_ids, sizes, found in document_tiles(batches, columns, cells):
            length = np.array([25 + 75 * n * n_docs // max(n_terms, 1) for n in sizes.tolist()], np.int64)
            impact = (weights * (1000 * IMPACT * found // (1000 * found + 8 * length[:, None]))).astype(float)
            scores = sum((impact[:, c] @ n).astype(np.int64) for c, n in parts)
            doc, item = np.nonzero(scores >= least)
            best = np.hstack([best, [item, scores[doc, item], doc_ids[doc]]])
            best = best[:, np.lexsort((best[2], -best[1], best[0]))]
            first = np.searchsorted(best[0], best[0])
            best = best[:, np.arange(best.shape[1]) - first < k]
            full = np.flatnonzero(np.bincount(best[0], minlength=len(ids)) == k)
            least[full] = best[1, np.searchsorted(best[0], full, side="right") - 1]
        yield pa.RecordBatch.from_arrays([pa.array(best[0]), pa.array([ids[i] for i in best[0]], pa.int64()), pa.array(best[2]), pa.array(best[1])], ["item", "item_id", "doc_id", "score"])

    named = docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    found = named.mapInArrow(score, "item long, item_id long, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return cut_lineage(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, cells: int = CELLS) -> DataFrame:
    """The k documents (doc_id, text) that match each item (item_id, text) best: item_id, rank, doc_id, score.

    Only scores above 0 count; equal ones are ranked by doc_id. Null and empty texts have no terms: such documents match
    nothing and such items get no rows. Each row is an item or a document of its own, also where ids repeat. Documents
    without a doc_id count in the statistics but can't be named, so they aren't ranked; a null item_id is returned as it is.
    """
    blocks = [rank_block(docs, block, k, cells) for block in item_blocks(items, cells)]
    if not blocks:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.union, blocks).select("item_id", "rank", "doc_id", "score")
