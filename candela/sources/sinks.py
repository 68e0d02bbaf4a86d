"""Table sinks: versioned table writes (readers never see a half-written table) and CSV exports.

A versioned table is a folder of complete snapshots, ``<root>/_v<NNNNNNNN>-<id>``.
A write goes to a fresh snapshot folder; Spark's commit writes its ``_SUCCESS``
marker last, and readers take the highest-numbered snapshot that has one. An
interrupted write therefore leaves the previous table in force, never a mix.
Nothing is deleted: an abandoned snapshot folder is simply never read.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^_v(\d{8})-[0-9a-f]+$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def committed_versions(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """(number, path) of every complete snapshot under ``root``, oldest first."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    found = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        m = _VERSION.match(name)
        if m and status.isDirectory() and fs.exists(status.getPath().suffix("/_SUCCESS")):
            found.append((int(m.group(1)), status.getPath().toString()))
    return sorted(found)


def current_version(spark: SparkSession, root: str) -> tuple[int, str] | None:
    versions = committed_versions(spark, root)
    return versions[-1] if versions else None


def read_versioned(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame | None:
    """The current snapshot of a versioned table, or None when it has none."""
    current = current_version(spark, root)
    if current is None:
        return None
    reader = spark.read.option("header", True) if fmt == "csv" else spark.read
    return reader.format(fmt).load(current[1])


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def write_versioned(df: DataFrame, root: str, version: int | None = None, fmt: str = "parquet") -> int:
    """Write ``df`` as the next snapshot of the table at ``root``; return its number.

    The new snapshot replaces the previous one for every reader as soon as its
    commit completes. Passing an explicit ``version`` makes a replayed write
    (same number) land as an equal snapshot rather than a newer one, which keeps
    replays idempotent.
    """
    spark = df.sparkSession
    if version is None:
        current = current_version(spark, root)
        version = (current[0] if current else 0) + 1
    target = f"{root.rstrip('/')}/_v{version:08d}-{uuid.uuid4().hex[:12]}"
    writer = df.write.mode("errorifexists")
    if fmt == "csv":
        writer = writer.option("header", True).option("nullValue", "").option("emptyValue", "")
    writer.format(fmt).save(target)
    return version


def write_csv_export(df: DataFrame, root: str, single_file: bool = False) -> int:
    """Write ``df`` as a CSV snapshot (header, empty fields for nulls) under ``root``.

    ``single_file`` is for small final exports (one row per ticker) that a
    person imports by hand.
    """
    return write_versioned(df.coalesce(1) if single_file else df, root, fmt="csv")
