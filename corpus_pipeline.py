"""From raw documents to token ids: quality, exact copies, near copies, mixture, encoding.

``run(spark, folder)`` reads ``<folder>/documents.parquet`` and passes it through STAGES. What a stage returns is written
as Parquet in the shared folder and read again by the next, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candela.llm.bpe import encode_documents
from candela.llm.exact_dedup import drop_exact_copies
from candela.llm.mixing import draw_mixture
from candela.llm.quality import keep_drawn
from candela.llm.shared import new_shared_folder, table, tokenizer_file
from candela.llm.simhash import drop_near_copies


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that importance resampling towards the good labelled ones rejects."""
    return keep_drawn(docs, table(spark, folder, "labels"))


def exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each group of texts that are equal up to white space."""
    return drop_exact_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each group of documents whose SimHashes are within 3 bits of each other."""
    return drop_near_copies(docs, words_per_shingle=3, max_bits=3)


def mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw half of the tokens with sources, languages and topics nearer to equal shares."""
    return draw_mixture(docs, share=0.5)


def encoding(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add each document's token ids."""
    return encode_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [("quality", quality), ("exact_copies", exact_copies), ("near_copies", near_copies), ("mixture", mixture), ("encoding", encoding)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        path = new_shared_folder(spark, name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
