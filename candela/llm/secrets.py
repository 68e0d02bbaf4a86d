"""Secret scan with corpus-wide ownership frequency.

Patterns find candidates in every text. Each candidate's hash is then counted over the whole corpus by the distinct
repositories and owners that hold it: what many owners hold is an example that was copied around, what one owner holds
looks like a live credential. Long mixed strings without any telling name are only reported in the second case. All of
it is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.llm.shared import cut_lineage, whole_text

#: Pattern by kind, the group that holds the secret, and the least length of that group.
KINDS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
    "blob": (r"[A-Za-z0-9+/_-]{32,}", 0, 32),
}
#: Kinds that are reported whoever holds them.
NAMED = ["assign", "access", "hex"]
SPAN = "array<struct<begin:int,rank:int,end:int,kind:string,secret:string>>"


def spans(text: Column, kind: str) -> Column:
    """All matches of a kind with their places in code points, end exclusive."""
    pattern, group, least = KINDS[kind]
    # The text between matches and the matches themselves add up to each match's place.
    between = F.split(text, pattern, -1)
    matches = F.arrays_zip(between.alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("all"), F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("secret"))

    def add(done: Column, m: Column) -> Column:
        begin = done["at"] + F.char_length(m["gap"])
        end = begin + F.char_length(F.coalesce(m["all"], F.lit("")))
        span = F.struct(begin.alias("begin"), F.lit(list(KINDS).index(kind)).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"), m["secret"].alias("secret"))
        return F.struct(end.alias("at"), F.when(F.char_length(m["secret"]) >= least, F.concat(done["found"], F.array(span))).otherwise(done["found"]).alias("found"))

    none = F.array().cast(SPAN)
    found = F.aggregate(matches, F.struct(F.lit(0).alias("at"), none.alias("found")), add, lambda done: done["found"])
    return F.when(text.rlike(pattern), found).otherwise(none)


def find_secrets(docs: DataFrame, repository: Column, owner: Column) -> DataFrame:
    """The secrets of each document (doc_id, text): doc_id, secrets.

    ``secrets`` holds begin, end (code points, end exclusive), kind, secret, repositories, owners and live (one owner
    only), ordered by begin, then kind. It is empty for texts without secrets; a null text counts as empty. A null
    repository or owner counts as one more of its kind. Repeated rows are scanned each.
    """
    text = whole_text()
    named = F.concat(*(spans(text, k) for k in NAMED))
    mixed = F.filter(spans(text, "blob"), lambda s: s["secret"].rlike("[0-9]") & s["secret"].rlike("[a-z]") & s["secret"].rlike("[A-Z]"))
    rows = docs.select("doc_id", F.coalesce(repository, F.lit("")).alias("repository"), F.coalesce(owner, F.lit("")).alias("owner"), named.alias("named"), mixed.alias("mixed"))
    apart = F.filter("mixed", lambda m: ~F.exists("named", lambda s: (s["begin"] < m["end"]) & (m["begin"] < s["end"])))
    rows = cut_lineage(rows.select("doc_id", "repository", "owner", F.concat("named", apart).alias("found"), F.monotonically_increasing_id().alias("row")))

    each = rows.where("size(found) > 0").select("row", "repository", "owner", F.explode("found").alias("span")).withColumn("hash", F.sha2("span.secret", 256))
    held = each.select("hash", "repository", "owner").distinct()
    frequency = held.groupBy("hash", "owner").agg(F.count("*").alias("n")).groupBy("hash").agg(F.sum("n").alias("repositories"), F.count("*").alias("owners"))
    judged = each.join(frequency, "hash").withColumn("live", F.col("owners") == 1).where(F.col("span.kind").isin(NAMED) | F.col("live"))
    secret = F.struct("span.begin", "span.rank", "span.end", "span.kind", "span.secret", "repositories", "owners", "live")
    by_row = judged.groupBy("row").agg(F.array_sort(F.collect_list(secret)).alias("secrets"))
    listed = F.transform("secrets", lambda s: s.dropFields("rank"))
    return rows.join(by_row, "row", "left").select("doc_id", F.coalesce(listed, F.array()).alias("secrets"))
