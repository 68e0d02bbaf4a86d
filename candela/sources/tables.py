"""Locating and reading the stored tables of a data folder.

A data folder holds one table per name (``prices``, ``index_levels``...), each
stored as Parquet at ``<folder>/<name>.parquet``; CSV landings can be read with
the explicit-schema readers of the other source modules.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from candela.session import ensure_checkpoint_dir


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a stored table of the folder."""
    return spark.read.parquet(table_path(root, name))


def read_optional_table(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """Read a stored table, or None when the folder has no such table."""
    try:
        return read_table(spark, root, name)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise


def new_table_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for a run's tables under the session's shared checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
