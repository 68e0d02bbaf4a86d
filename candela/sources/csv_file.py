"""Exports that people open or import by hand: one CSV file with a header, read back record by record."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A record may hold line breaks inside quotes.
RECORD = r'(?:[^"\n]++|"(?:[^"]++|"")*+")++'
READ_OPTIONS = {"escape": '"', "multiLine": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "nullValue": "", "emptyValue": ""}


def _field(name: str) -> Column:
    """The value as text, in quotes only where commas, quotes or line breaks need them; null is empty."""
    text = F.coalesce(F.col(name).cast("string"), F.lit(""))
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike(r'[,"\r\n]'), quoted).otherwise(text)


def write_csv_file(df: DataFrame, path: str, order: str, columns: list[str] | None = None) -> None:
    """Write ``df``, sorted by ``order``, as the single file ``path``; a file already there is replaced in one step.

    ``columns`` are those written, by default all.

    For final exports of bounded size (a row per listed share): one task writes all of it.
    """
    spark, columns = df.sparkSession, columns or df.columns
    header = spark.createDataFrame([(0, None, ",".join(columns))], T.StructType([T.StructField("part", T.IntegerType()), T.StructField("at", df.schema[order].dataType), T.StructField("value", T.StringType())]))
    records = df.select(F.lit(1).alias("part"), F.col(order).alias("at"), F.concat_ws(",", *map(_field, columns)).alias("value"))
    staging = f"{path}.{uuid.uuid4().hex}"
    header.union(records).repartition(1).sortWithinPartitions("part", "at").select("value").write.text(staging)

    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    folder, target = (jvm.org.apache.hadoop.fs.Path(p) for p in (staging, path))
    files = target.getFileSystem(conf)
    part = next(f.getPath() for f in files.listStatus(folder) if f.getPath().getName().startswith("part-"))
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    qualified = files.makeQualified(target)
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(qualified.toUri(), conf).rename(files.makeQualified(part), qualified, options)
    files.delete(folder, True)


def read_csv_file(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The file's records with the columns of ``schema``, after line_no (from 1), header and record (their text)."""
    lines = spark.read.text(path, wholetext=True).select(F.regexp_extract_all("value", F.lit(RECORD), F.lit(0)).alias("lines"))
    records = lines.select(F.posexplode("lines").alias("line_no", "record"), F.get("lines", F.lit(0)).alias("header")).where("line_no > 0")
    parsed = F.from_csv("record", schema.simpleString()[len("struct<") : -1].replace(":", " "), READ_OPTIONS)
    return records.select(F.col("line_no").cast("bigint").alias("line_no"), "header", "record", parsed.alias("fields")).select("line_no", "header", "record", "fields.*")
