"""Removal of long repeated strings, found with a run-length index of aligned suffixes.

Every window of ``length`` bytes is assigned an anchor: its 16-gram with the smallest hash. Equal windows have equal
anchors at equal places, so only text around anchors that occur again can hold a repeat. That text is cut into
segments, one for each anchor, and identical segments become one. The segments of an anchor, aligned at it, go into an
index built like a Burrows-Wheeler transform: their suffixes from the anchor on are sorted once; each step to the left
then sorts them stably by the byte before (the LF mapping), which gives the suffixes that start one byte earlier in
order. Within a run of equal bytes neighbours stay neighbours and their common prefix grows by one, so common prefixes
are worked out only at the ends of runs. The longest match of each suffix (its matching statistic) is the larger
common prefix with its two neighbours; it is streamed column by column, and matches of full length are marked.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.llm.repeat_filter import SLOT_BITS, hit_twice, repeated_slots
from candela.llm.shared import new_shared_folder, text_slices, whole_runs

ANCHOR = 16
#: Segments in one index; a group of segments with one anchor is never divided.
INDEX_ROWS = 30_000
#: An anchor with more different segments than this has its windows compared by hash, spread over all tasks.
CROWDED = 300_000
#: Positions of a text that are worked on at a time.
STRETCH = (1 << 24) - 1

A, B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
PLACE = np.uint64((1 << 24) - 1)


def segments(text: bytes, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """The segments of a text: anchor hash, start, distance from start to anchor, number of windows."""
    for first in range(0, max(0, len(text) - length + 1), STRETCH - length + 1):
        part = text[first : first + STRETCH]
        if len(part) < length:
            return
        words = np.ndarray((len(part),), "<u8", part + bytes(8), strides=(1,))
        grams = len(part) - ANCHOR + 1
        hashes = (words[:grams] * A) ^ ((words[8 : grams + 8] + B) * B)
        hashes ^= hashes >> np.uint64(29)
        hashes *= A
        hashes ^= hashes >> np.uint64(32)
        # The smallest hash of each window, the leftmost of equal ones: minima up to and from the borders of blocks.
        width = length - ANCHOR + 1
        ranked = np.full(-(-grams // width) * width, np.uint64(2**64 - 1))
        ranked[:grams] = (hashes & ~PLACE) | np.arange(grams, dtype=np.uint64)
        blocks, windows = ranked.reshape(-1, width), grams - width + 1
        upto = np.minimum.accumulate(blocks, axis=1).ravel()
        since = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        least = np.minimum(since[:windows], upto[width - 1 : width - 1 + windows])
        starts = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
        places = (least[starts] & PLACE).astype(np.int64)
        yield hashes[places].view(np.int64), starts + first, places - starts, np.diff(np.r_[starts, windows])


def matched_windows(texts: list[bytes], before: np.ndarray, windows: np.ndarray, length: int) -> np.ndarray:
    """For each segment and each distance from window start to anchor: does another segment hold that window?"""
    rows, sizes = len(texts), np.array([len(t) for t in texts])
    flat = np.frombuffer(b"".join(texts) + bytes(length), np.uint8)
    anchor = np.cumsum(sizes) - sizes + before
    right = flat[np.minimum(anchor[:, None] + np.arange(length), len(flat) - 1)]
    right[np.arange(length) >= (sizes - before)[:, None]] = 0
    keys = np.zeros((rows, -(-length // 8) * 8), np.uint8)
    keys[:, :length] = right
    order = np.lexsort(keys.view(">u8").T[::-1])
    differ = right[order[1:]] != right[order[:-1]]
    common = np.where(differ.any(axis=1), differ.argmax(axis=1), length)
    common = np.r_[0, np.minimum(common, np.minimum(*(sizes - before)[np.stack([order[1:], order[:-1]])]))]

    reach = int(before.max()) + 1
    matched = np.zeros((rows, reach), bool)
    for column in range(reach):
        longest = np.maximum(common, np.r_[common[1:], 0])
        matched[order, column] = longest >= length
        # The byte before each suffix; 0 where the segment has none, which leaves those suffixes at the front.
        previous = np.where(before[order] > column, flat[anchor[order] - column - 1].astype(np.uint16) + 1, 0).astype(np.uint16)
        common = extended_prefixes(previous, common)
        by_byte = np.argsort(previous, kind="stable")
        order, common = order[by_byte], common[by_byte]
    distance = np.arange(reach)
    return matched & (distance <= before[:, None]) & (distance > (before - windows)[:, None])


def extended_prefixes(previous: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Common prefix of each suffix, extended by its previous byte, with the one before it in the new order."""
    heads = np.flatnonzero(np.r_[True, previous[1:] != previous[:-1]])
    out = common + 1
    # By turns the value at a run's head and the least value inside the run.
    least = np.full(2 * len(heads), np.iinfo(common.dtype).max)
    least[::2] = common[heads]
    inner = common.copy()
    inner[heads] = least.max()
    least[1::2] = np.minimum.reduceat(inner, heads)
    out[heads] = 0
    by_byte = np.argsort(previous[heads], kind="stable")
    for runs in np.split(by_byte, np.flatnonzero(np.diff(previous[heads][by_byte])) + 1):
        if len(runs) > 1:
            between = np.column_stack([2 * runs[:-1] + 2, 2 * runs[1:] + 1]).ravel()
            out[heads[runs[1:]]] = np.minimum.reduceat(least, between)[::2] + 1
    return out


def repeated_ranges(docs: DataFrame, length: int = 200, crowded: int = CROWDED) -> DataFrame:
    """Byte ranges (doc_id, copy, begin, end) that strings of ``length`` bytes found elsewhere cover.

    ``copy`` is a hash of the text that tells rows with the same doc_id apart. Ranges of a document may overlap.
    """
    spark = docs.sparkSession

    def place(anchor: np.ndarray) -> np.ndarray:
        return ((anchor.view(np.uint64) * B) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)

    def places(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in text_slices(batch):
                found = [place(anchor) for t in texts for anchor, *_ in segments(t.encode(), length)]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found))], ["slot"])

    docs = docs.select("doc_id", "text", F.hash("text").alias("copy"))
    again = spark.sparkContext.broadcast(repeated_slots(docs.select("text").mapInArrow(places, "slot long")))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch):
                found: list[tuple[np.ndarray, ...]] = []
                for row, text in enumerate(t.encode() for t in texts):
                    for columns in segments(text, length):
                        maybe = hit_twice(again.value, place(columns[0]))
                        anchor, start, before, windows = (c[maybe] for c in columns)
                        same = np.fromiter((xxhash.xxh3_64_intdigest(text[a:b]) for a, b in zip(start, start + windows + length - 1)), np.uint64, len(start)).view(np.int64)
                        found.append((np.full(len(start), row), anchor, same, start, before, windows))
                if found:
                    row, *values = map(np.concatenate, zip(*found))
                    take = pa.array(row)
                    kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int16(), pa.int16())
                    yield pa.RecordBatch.from_arrays([rows.column("doc_id").take(take), rows.column("copy").take(take), *(pa.array(v).cast(k) for v, k in zip(values, kinds))], ["doc_id", "copy", "anchor", "segment", "start", "before", "windows"])

    # Only segments whose anchor may occur again are kept; the filter's false alarms fall out when they are counted.
    path = new_shared_folder(spark, "segments")
    docs.mapInArrow(cut, "doc_id long, copy int, anchor long, segment long, start int, before short, windows short").write.option("compression", "zstd").parquet(path)
    every = spark.read.parquet(path)

    path = new_shared_folder(spark, "different-segments")
    different = every.groupBy("anchor", "segment").agg(F.count("*").alias("times"), F.min(F.struct("doc_id", "copy", "start", "before", "windows")).alias("first"))
    different.write.option("compression", "zstd").parquet(path)
    different = spark.read.parquet(path)
    shared = different.groupBy("anchor").agg(F.count("*").alias("variants")).where("variants > 1")
    alike = every.join(different.where("times > 1").select("anchor", "segment"), ["anchor", "segment"])
    alike = alike.select("doc_id", "copy", F.col("start").alias("begin"), (F.col("start") + F.col("windows") + length - 1).alias("end"))
    varied = different.join(shared, "anchor").select("anchor", "variants", "first.*")

    wanted = varied.groupBy("doc_id", "copy").agg(F.collect_list(F.struct("anchor", "variants", "start", "before", "windows")).alias("parts"))

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "copy", "anchor", "variants", "start", "before", "windows", "bytes"]
        for batch in batches:
            for rows, texts in text_slices(batch):
                parts = rows.column("parts")
                take = pc.list_parent_indices(parts)
                inner = parts.flatten()
                columns = [inner.field(n) for n in names[2:7]]
                encoded = [t.encode() for t in texts]
                places = zip(take.to_pylist(), columns[2].to_pylist(), columns[4].to_pylist())
                cuts = pa.array([encoded[row][start : start + windows + length - 1] for row, start, windows in places], pa.binary())
                yield pa.RecordBatch.from_arrays([rows.column("doc_id").take(take), rows.column("copy").take(take), *columns, cuts], names)

    with_text = docs.join(wanted, docs.doc_id.eqNullSafe(wanted.doc_id) & (docs.copy == wanted.copy)).select(docs.doc_id, docs.copy, "text", "parts")
    pieces = with_text.mapInArrow(extract, "doc_id long, copy int, anchor long, variants long, start int, before short, windows short, bytes binary")

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for run in whole_runs(batches, "anchor"):
            held.append(run)
            if sum(x.num_rows for x in held) >= INDEX_ROWS:
                yield marks(pa.concat_tables(held))
                held = []
        if held:
            yield marks(pa.concat_tables(held))

    def marks(table: pa.Table) -> pa.RecordBatch:
        start, before, windows = (table.column(n).to_numpy().astype(np.int64) for n in ("start", "before", "windows"))
        matched = matched_windows(table.column("bytes").to_pylist(), before, windows, length)
        edges = np.diff(np.pad(matched, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        (row, near), (_, far) = np.nonzero(edges == 1), np.nonzero(edges == -1)
        origin, take = (start + before)[row], pa.array(row)
        ids = [table.column(n).combine_chunks().take(take) for n in ("doc_id", "copy")]
        return pa.RecordBatch.from_arrays([*ids, pa.array(origin - far + 1, pa.int32()), pa.array(origin - near + length, pa.int32())], ["doc_id", "copy", "begin", "end"])

    ranges = "doc_id long, copy int, begin int, end int"
    indexed = pieces.where(F.col("variants") <= crowded).drop("variants").repartition("anchor").sortWithinPartitions("anchor").mapInArrow(index, ranges)
    found = alike.unionByName(indexed)
    if shared.where(F.col("variants") > crowded).isEmpty():
        return found

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                doc_id, copy, start, count, text = (batch.column(n)[i].as_py() for n in ("doc_id", "copy", "start", "windows", "bytes"))
                digests = [xxhash.xxh3_128_digest(text[j : j + length]) for j in range(count)]
                begin = np.arange(start, start + count, dtype=np.int32)
                yield pa.RecordBatch.from_arrays([pa.array([doc_id] * count, pa.int64()), pa.array([copy] * count, pa.int32()), pa.array(begin), pa.array(begin + np.int32(length)), pa.array(digests, pa.binary())], ["doc_id", "copy", "begin", "end", "window"])

    windows = pieces.where(F.col("variants") > crowded).mapInArrow(hashed, ranges + ", window binary")
    repeated = windows.groupBy("window").count().where("count > 1").select("window")
    return found.unionByName(windows.join(repeated, "window").drop("window"))


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Each document (doc_id, text) without the bytes that a ``length``-byte string found elsewhere covers.

    Returns doc_id, n_bytes, spans (the maximal removed byte ranges, end exclusive) and kept (the bytes that remain,
    joined). Strings are compared on the input, in all documents and at all places, overlapping ones included, and
    never across documents. A null text counts as empty; texts under ``length`` bytes lose nothing; repeated rows are
    copies of each other, whatever their doc_id, which may be null.
    """
    found = repeated_ranges(docs, length).groupBy("doc_id", "copy").agg(F.collect_list(F.struct("begin", "end")).alias("ranges"))
    texts = docs.select("doc_id", "text", F.hash("text").alias("copy"))

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch):
                encoded = [t.encode() for t in texts]
                kept, spans = [], []
                for text, ranges in zip(encoded, rows.column("ranges")):
                    merged: list[list[int]] = []
                    if ranges.is_valid:
                        begin, end = (ranges.values.field(n).to_numpy() for n in ("begin", "end"))
                        order = np.argsort(begin)
                        begin, end = begin[order], np.maximum.accumulate(end[order])
                        first = np.flatnonzero(np.r_[True, begin[1:] > end[:-1]])
                        merged = np.column_stack([begin[first], end[np.r_[first[1:] - 1, len(end) - 1]]]).tolist()
                    borders = [0, *(x for span in merged for x in span), len(text)]
                    kept.append(b"".join(text[a:b] for a, b in zip(borders[::2], borders[1::2])))
                    spans.append([{"begin": a, "end": b} for a, b in merged])
                span = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(map(len, encoded), pa.int64()), pa.array(spans, span), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "spans", "kept"])

    joined = texts.join(found, texts.doc_id.eqNullSafe(found.doc_id) & (texts.copy == found.copy), "left").select(texts.doc_id, "text", "ranges")
    return joined.mapInArrow(remove, "doc_id long, n_bytes long, spans array<struct<begin:int,end:int>>, kept binary")
