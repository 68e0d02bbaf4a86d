"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.session import ensure_checkpoint_dir

#: Rows of at most so many text characters are worked on at a time inside a task.
SLICE_CHARS = 2_000_000


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def whole_text(text: Column | str = "text") -> Column:
    """The text column with null read as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint a narrow table in the session's shared folder, so lost executors cost no recomputation."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def new_shared_folder(spark: SparkSession, name: str) -> str:
    """A path, not yet in use, under the folder that all executors share."""
    return f"{ensure_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file; the folder defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def text_slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Cut a batch into runs of rows of bounded text size, with their texts (null as empty)."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    slots = np.cumsum(sizes, dtype=np.int64) // SLICE_CHARS
    starts = np.flatnonzero(np.r_[True, slots[1:] != slots[:-1]]) if len(slots) else []
    for start, end in zip(starts, [*starts[1:], batch.num_rows]):
        part = batch.slice(start, end - start)
        yield part, [t or "" for t in part.column(column).to_pylist()]


def whole_runs(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches of a partition sorted by ``key`` so that no run of equal keys is divided."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        last = int(np.searchsorted(keys, keys[-1]))
        if last == 0 and held and held[-1].column(key)[-1].as_py() == keys[0]:
            held.append(batch)
            continue
        if held or last:
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
        held = [batch.slice(last)]
    if held:
        yield pa.Table.from_batches(held)
