"""The corpus operators applied to stored tables: functions of a session and the folder that holds the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm.bpe import decode_documents, encode_documents
from candela.llm.exact_dedup import mark_exact_copies
from candela.llm.lexical_search import rank_documents
from candela.llm.mixing import calibrated
from candela.llm.personal_data import KINDS, find_personal_data
from candela.llm.quality import draw_by_importance
from candela.llm.repeats import remove_repeats
from candela.llm.secrets import NAMED, find_secrets
from candela.llm.shared import new_shared_folder, table, tokenizer_file
from candela.llm.simhash import near_copies
from candela.llm.token_files import read_token_files, write_token_files
from candela.llm.top_k import top_k

#: The id that ends each document in token files.
END_ID = 1


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document strings of 200 bytes cover that are found elsewhere, and what is left."""
    found = remove_repeats(table(spark, folder, "documents"))
    removed = F.col("n_bytes") - F.length("kept")
    return found.select("doc_id", "n_bytes", removed.cast("bigint").alias("n_removed"), F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's mixture cell, its calibrated probability and whether it was drawn."""
    return calibrated(table(spark, folder, "documents"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of equal texts and the one that stays."""
    return mark_exact_copies(table(spark, folder, "documents")).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token-id files, read them back, and give each document's place and checksum."""
    path = new_shared_folder(spark, "tokens")
    write_token_files(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), END_ID, path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of each document. A source is an owner, and its part in one language a repository."""
    docs = table(spark, folder, "documents")
    found = find_secrets(docs, F.concat_ws("/", "source", "lang"), F.col("source"))
    base = F.filter("secrets", lambda s: s["kind"].isin(NAMED))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["begin"], s["end"])), ",")

    def counted(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    live = F.size(F.filter("secrets", lambda s: s["live"])).cast("bigint")
    return found.select("doc_id", *map(counted, NAMED), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"), live.alias("n_live"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 best vectors by integer inner product for every fiftieth one."""
    vectors = table(spark, folder, "embeddings").where("vec_id is not null and embedding is not null")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = vectors.where(finite).select(F.col("vec_id").alias("id"), F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double")).alias("v"))
    return top_k(scaled.where("id % 50 = 0"), scaled, 5).select("query_id", "rank", F.col("id").alias("vec_id"), F.col("score").cast("bigint").alias("score"))


def quality_draw(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's importance for the target of good documents and whether it was drawn."""
    return draw_by_importance(table(spark, folder, "documents"), table(spark, folder, "labels")).select("doc_id", "log_ratio", "key", "selected")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash over 3-word shingles and its group within 3 bits."""
    return near_copies(table(spark, folder, "documents"), 3, 3).select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document: token count and checksums of ids and text."""
    content = tokenizer_file("byte_bpe_50k.json")
    decoded = decode_documents(encode_documents(table(spark, folder, "documents").select("doc_id", "text"), content), content)
    return decoded.select("doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"), F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def lexical_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 documents that match each benchmark item best, word by word."""
    return rank_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"), 10)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of each document: counts and places of known forms, and all places with those learned from contexts."""
    found = find_personal_data(table(spark, folder, "documents"))
    given = F.filter("found", lambda s: ~s["learned"])

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["begin"], s["end"])), ",")

    def counted(kind):
        return F.size(F.filter(given, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(counted, KINDS), F.sha2(joined(given), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))
