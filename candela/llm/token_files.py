"""Token-id files: documents compressed one by one with a shared zstandard dictionary.

The dictionary is trained on serialised id arrays. A file's rows are blocks of consecutive documents: their ids, the
offsets of their frames in the payload, their token counts and the SHA-256 of the dictionary. One document is read by
its block and offset, without touching the others. Spark's Parquet writer carries the blocks, so a lost task leaves no
half-written file and any file system will do.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm.bpe import encoder
from candela.llm.shared import text_slices

#: Documents whose ids the dictionary is trained on: those with the smallest hashed doc_id.
SAMPLE_DOCS = 400
DICTIONARY_BYTES = 65_536
#: A block is closed once it holds so many compressed bytes.
BLOCK_BYTES = 1_000_000

BLOCKS = "part int, start_in_part long, doc_ids array<bigint>, offsets array<bigint>, n_tokens array<bigint>, payload binary, dictionary_sha256 string"


def serialised(ids: bytes, width: str) -> bytes:
    return np.frombuffer(ids, "<u4").astype(width).tobytes()


def train_dictionary(docs: DataFrame, tokenizer_json: str, end_id: int, width: str) -> bytes:
    """A dictionary from a bounded sample; too few or too small samples are taken as they are."""
    picked = [r[0] for r in docs.select("doc_id").where("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCS).collect()]

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for _, texts in text_slices(batch):
                ids = [serialised(x + end, width) for x in encoder(tokenizer_json).encode(texts)]
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.binary())], ["ids"])

    samples = [bytes(r[0]) for r in docs.where(F.col("doc_id").isin(picked)).select("text").mapInArrow(encode, "ids binary").collect()] if picked else []
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]


def write_token_files(docs: DataFrame, tokenizer_json: str, end_id: int, path: str) -> None:
    """Encode every whole text of ``docs`` (doc_id, text), append ``end_id`` and write the files in doc_id order.

    A null text counts as empty; null doc_ids come first; rows that share a doc_id are all written. ``path`` must not
    exist; ``path/blocks`` gets the blocks and ``path/dictionary`` the dictionary.
    """
    spark = docs.sparkSession
    width = "<u2" if max(encoder(tokenizer_json).tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
    dictionary = train_dictionary(docs, tokenizer_json, end_id, width)
    digest = hashlib.sha256(dictionary).hexdigest()

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary))
        end, part, written = np.array([end_id], "<u4").tobytes(), TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        counts: list[int] = []
        frames: list[bytes] = []

        def block() -> pa.RecordBatch:
            offsets = [0, *accumulate(map(len, frames))]
            row = {"part": part, "start_in_part": written, "doc_ids": doc_ids, "offsets": offsets, "n_tokens": counts, "payload": b"".join(frames), "dictionary_sha256": digest}
            kinds = {"part": pa.int32(), "start_in_part": pa.int64(), "doc_ids": pa.list_(pa.int64()), "offsets": pa.list_(pa.int64()), "n_tokens": pa.list_(pa.int64()), "payload": pa.binary(), "dictionary_sha256": pa.string()}
            return pa.RecordBatch.from_arrays([pa.array([row[k]], kind) for k, kind in kinds.items()], list(kinds))

        size = 0
        for batch in batches:
            for rows, texts in text_slices(batch):
                for doc_id, ids in zip(rows.column("doc_id").to_pylist(), encoder(tokenizer_json).encode(texts)):
                    doc_ids.append(doc_id)
                    counts.append(len(ids) // 4 + 1)
                    frames.append(compressor.compress(serialised(ids + end, width)))
                    size += len(frames[-1])
                    if size >= BLOCK_BYTES:
                        yield block()
                        written += sum(counts)
                        doc_ids, counts, frames, size = [], [], [], 0
        if frames:
            yield block()

    ordered = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(blocks, BLOCKS).write.option("compression", "none").parquet(f"{path}/blocks")
    spark.createDataFrame([(digest, bytearray(dictionary), width)], "sha256 string, content binary, width string").coalesce(1).write.parquet(f"{path}/dictionary")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files: doc_id, start (tokens before it), n_tokens, ids (little-endian unsigned 32-bit).

    Only one total for each written part passes through the driver. Files whose dictionary is another one are refused.
    """
    blocks = spark.read.parquet(f"{path}/blocks")
    digest, dictionary, width = spark.read.parquet(f"{path}/dictionary").first()
    dictionary = bytes(dictionary)
    totals = {r[0]: r[1] for r in blocks.groupBy("part").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("bigint"), lambda a, x: a + x))).collect()}
    starts = dict(zip(sorted(totals), accumulate((totals[p] for p in sorted(totals)), initial=0)))

    def documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        for batch in batches:
            for row in range(batch.num_rows):
                part, start, doc_ids, offsets, counts, payload, sha256 = (batch.column(i)[row] for i in range(7))
                if sha256.as_py() != digest:
                    raise ValueError(f"the files were written with dictionary {sha256}, not {digest}")
                frames, offsets, counts = memoryview(payload.as_buffer()), offsets.as_py(), counts.as_py()
                ids = [np.frombuffer(decompressor.decompress(frames[a:b]), width).astype("<u4").tobytes() for a, b in zip(offsets, offsets[1:])]
                before = list(accumulate(counts, initial=starts[part.as_py()] + start.as_py()))[:-1]
                yield pa.RecordBatch.from_arrays([doc_ids.values, pa.array(before, pa.int64()), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    return blocks.select("part", "start_in_part", "doc_ids", "offsets", "n_tokens", "payload", "dictionary_sha256").mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")


def read_document(spark: SparkSession, path: str, doc_id: int) -> list[np.ndarray]:
    """The ids of each document with this doc_id, which is mostly one. No other document is decompressed or sent."""
    digest, dictionary, width = spark.read.parquet(f"{path}/dictionary").first()
    blocks = spark.read.parquet(f"{path}/blocks").where(F.array_contains("doc_ids", F.lit(doc_id).cast("bigint")))
    places = F.filter(F.sequence(F.lit(0), F.size("doc_ids") - 1), lambda i: F.get("doc_ids", i) == doc_id)
    begin, end = F.get("offsets", F.col("place")), F.get("offsets", F.col("place") + 1)
    found = blocks.withColumn("place", F.explode(places)).select("dictionary_sha256", F.substring("payload", (begin + 1).cast("int"), (end - begin).cast("int"))).collect()
    if any(sha256 != digest for sha256, _ in found):
        raise ValueError(f"the files were not written with dictionary {digest}")
    decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(bytes(dictionary)))
    return [np.frombuffer(decompressor.decompress(bytes(frame)), width).astype(np.int64) for _, frame in found]
