"""SimHash near-duplicates, found with pigeonring filtering.

A fingerprint is cut into as many segments as bits may differ, plus one, and read as a ring. If two fingerprints differ
in few enough bits, then from some segment on every chain of consecutive segments stays within its proportional share
of the budget: the first segment is equal, the first two differ in at most one bit, and so on. The first segment with
either half of the second one is therefore a key that such pairs share. Pairs within a key are dropped at the first
chain over its budget, before the full distance is checked.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.llm.components import connected_components
from candela.llm.shared import cut_lineage, text_slices, whole_runs

SEED = 42


def fingerprint(text: str, words_per_shingle: int) -> int:
    """A bit is 1 if it is set in over half the hashes of the text's shingles; a text without words gives 0."""
    words = text.encode().lower().split()
    if len(words) > words_per_shingle:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(words_per_shingle))))
    else:
        shingles = iter([b" ".join(words)] if words else [])
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), "<u8")
    ones = np.zeros(64, np.uint64)
    for start in range(0, len(hashes), 65_536):
        ones += np.unpackbits(hashes[start : start + 65_536].view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words_per_shingle: int) -> DataFrame:
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch):
                values = np.array([fingerprint(t, words_per_shingle) for t in texts], np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(values)], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(read, "doc_id long, bits long")


def ring_keys(bits: Column, max_bits: int) -> Column:
    """For each starting segment the fingerprint turned to begin there, with the two keys that it then has."""
    width, keys = 64 // (max_bits + 1), []
    half = width // 2
    for start in range(max_bits + 1):
        turned = F.shiftleft(bits, width * start).bitwiseOR(F.shiftrightunsigned(bits, 64 - width * start)) if start else bits
        first, second = F.shiftrightunsigned(turned, 64 - width), F.shiftrightunsigned(turned, 64 - 2 * width)
        for side in range(2):
            part = F.shiftrightunsigned(second, half * (1 - side)).bitwiseAND(F.lit((1 << half) - 1))
            key = F.lit(2 * start + side) * (1 << (width + half)) + first * (1 << half) + part
            keys.append(F.struct(key.alias("key"), turned.alias("turned")))
    return F.array(*keys)


def near(difference: np.ndarray, max_bits: int) -> np.ndarray:
    """Do all chains from the first segment on, up to the whole ring, stay within their budgets?"""
    segments, ok = max_bits + 1, np.ones(difference.shape, bool)
    for chain in range(1, segments + 1):
        ok &= np.bitwise_count(difference >> np.uint64(64 - chain * 64 // segments)) <= chain * max_bits // segments
    return ok


def links_within(turned: np.ndarray, nodes: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join what is near within one key: a spanning tree of each cluster, not all of its pairs."""
    links, waiting = [], np.arange(len(turned))
    while len(waiting) > 1:
        reached, waiting = waiting[:1], waiting[1:]
        while len(reached) and len(waiting):
            at, reached = reached[:64], reached[64:]
            close = near(turned[at][:, None] ^ turned[waiting], max_bits)
            hit = close.any(axis=0)
            links += zip(nodes[at[close.argmax(axis=0)[hit]]].tolist(), nodes[waiting[hit]].tolist())
            reached, waiting = np.r_[reached, waiting[hit]], waiting[~hit]
    return links


def near_copies(docs: DataFrame, words_per_shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """Each document (doc_id, text) with its SimHash and its group: doc_id, bits (signed 64-bit), component_id.

    Words are split at ASCII white space and A-Z lower-cased. Fingerprints that differ in at most ``max_bits`` bits (1, 3
    or 7) are linked; component_id is the smallest doc_id that links reach. Null and empty texts have fingerprint 0 and
    link like any other. Rows that share a doc_id are compared each by its own text. A null doc_id names no group: such rows
    get the group of the other rows with their fingerprint, or null if there is none.
    """
    marked = cut_lineage(fingerprints(docs, words_per_shingle))
    nodes = marked.where("doc_id is not null").groupBy("bits").agg(F.min("doc_id").alias("node"))

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in whole_runs(batches, "key"):
            key, turned, node = (run.column(n).to_numpy() for n in ("key", "turned", "node"))
            starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
            ends = np.r_[starts[1:], len(key)]
            found = [x for a, b in zip(starts, ends) if b - a > 1 for x in links_within(turned[a:b].view(np.uint64), node[a:b], max_bits)]
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["a", "b"])

    keyed = nodes.select("node", F.explode(ring_keys(F.col("bits"), max_bits)).alias("at")).select("at.key", "at.turned", "node")
    links = keyed.repartition("key").sortWithinPartitions("key").mapInArrow(link, "a long, b long")
    found = connected_components(links)
    groups = nodes.join(found, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return marked.join(groups, "bits", "left").select("doc_id", "bits", "component_id")


def drop_near_copies(docs: DataFrame, words_per_shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """One document of each group, the one with the smallest doc_id, with the columns of ``docs``.

    Rows without a doc_id are kept; rows that share one stay or go together.
    """
    others = near_copies(docs, words_per_shingle, max_bits).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)
