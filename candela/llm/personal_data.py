"""Personal data: e-mail and network addresses, card and phone numbers, and identifiers learned from their contexts.

Patterns of characters find entities of known forms. These are seeds: the two words before an entity form a lexical
pattern, and a pattern that mostly stands before entities is trusted. Patterns and the strings of digits behind them make
a graph that is scored in rounds: a string of no known form speaks for a pattern as far as other patterns vouch for it.
What stands behind a trusted pattern is then personal data too. All of it is DataFrame expressions.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from candela.llm.shared import cut_lineage, whole_text

#: Each kind with its pattern. What can't begin a match is told by the character before it, and repetitions give nothing
#: back, so that long runs are read once.
KINDS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What may be an identifier of another form: words and groups of digits with at least so many digits in all.
IDENTIFIER = r"(?<![A-Za-z0-9@+_#])[A-Za-z@+_#]*+[0-9][A-Za-z0-9@+_#]*+(?:[\x20().-]{1,2}+[0-9][A-Za-z0-9@+_#]*+)*+"
IDENTIFIER_DIGITS = 6
UNKNOWN = "unknown"
#: A character that every match of a kind holds.
NEEDED = {"email": "@", "phone": r"\+"}
PART = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: The last word or two before an entity, with little between.
CONTEXT = r"(?:\p{L}+[^\p{L}\p{N}]+)?\p{L}+[^\p{L}\p{N}]{0,3}$"
CONTEXT_CHARS = 80

#: A pattern needs so many different entities of one kind, and this confidence, to be trusted.
LEAST_SEEDS, TRUSTED = 4, 0.75
ROUNDS = 3


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Is the checksum of up to 20 digits right? Every second digit from the right counts double, less 9 above 9."""
    padded = F.lpad(number, 20, "0")

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(padded, place, F.lit(1)).cast("int")
        return total + digit + F.when(place % 2 == 1, digit - F.when(digit > 4, 9).otherwise(0)).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.lit(20)), F.lit(0), add) % 10 == 0


def valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{PART}(?:\.{PART}){{3}}$")
    if kind == "card":
        return F.char_length(digits(value)).between(12, 19) & luhn(digits(value))
    return F.char_length(digits(value)).between(9, 15) if kind == "phone" else F.lit(True)


def matches(text: Column, kind: str, pattern: str, needed: str, wanted) -> Column:
    """All matches in order: the characters between them and in them, a hash, the words before, and whether it's wanted."""
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))

    def described(part: Column) -> Column:
        words = F.regexp_extract(F.substring(part["gap"], -CONTEXT_CHARS, CONTEXT_CHARS), CONTEXT, 0)
        context = F.trim(F.regexp_replace(F.lower(words), r"[^\p{L}]+", " "))
        sizes = F.char_length(part["gap"]).alias("gap"), F.char_length(part["value"]).alias("size")
        return F.struct(F.lit(kind).alias("kind"), *sizes, F.xxhash64(part["value"]).alias("entity"), context.alias("context"), wanted(part["value"]).alias("wanted"))

    # Behind the last match there is text only.
    found = F.transform(F.filter(parts, lambda part: part["value"].isNotNull()), described)
    return F.when(text.rlike(needed), found).otherwise(F.array())


def placed(parts: DataFrame) -> DataFrame:
    """The wanted matches with their places (begin, end) in code points, without unknown strings that meet known forms.

    ``parts`` holds all matches of each text: row, place (their order), kind, gap, size and more.
    """
    of_kind = Window.partitionBy("row", "kind").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    spans = parts.repartition("row").withColumn("end", F.sum(F.col("gap") + F.col("size")).over(of_kind)).withColumn("begin", F.col("end") - F.col("size")).where("wanted")
    in_order, known = Window.partitionBy("row").orderBy("begin"), F.col("kind") != UNKNOWN
    reached = F.max(F.when(known, F.col("end"))).over(in_order.rangeBetween(Window.unboundedPreceding, 0))
    ahead = F.min(F.when(known, F.col("begin"))).over(in_order.rangeBetween(0, Window.unboundedFollowing))
    meets = F.coalesce(reached > F.col("begin"), F.lit(False)) | F.coalesce(ahead < F.col("end"), F.lit(False))
    return spans.withColumn("meets", meets).where(known | ~F.col("meets")).select("row", "begin", "end", "kind", "entity", "context")


def trusted_patterns(seeds: DataFrame, others: DataFrame) -> DataFrame:
    """Patterns with the kind that they announce (context, kind), from seeds (context, kind, entity) and other strings."""
    by_kind = seeds.distinct().groupBy("context", "kind").agg(F.count("*").alias("n"))
    best = F.max(F.struct("n", "kind")).alias("best")
    patterns = by_kind.groupBy("context").agg(best, F.sum("n").alias("entities")).where(F.col("best.n") >= LEAST_SEEDS)
    # Strings of known form are judged already; of the others those behind a possible pattern matter.
    edges = cut_lineage(others.distinct().join(patterns.select("context"), "context").join(seeds.select("entity").distinct(), "entity", "left_anti"))
    unknown = edges.groupBy("context").agg(F.count("*").alias("unknown"))
    size = F.col("entities") + F.coalesce("unknown", F.lit(0)) + 1
    patterns = patterns.join(unknown, "context", "left").select("context", F.col("best.kind").alias("kind"), F.col("best.n").alias("seeds"), size.alias("size"))
    scored = cut_lineage(patterns.withColumn("confidence", F.col("seeds") / F.col("size")))
    for _ in range(ROUNDS):
        seen = edges.join(scored.select("context", "confidence"), "context")
        vouched = seen.groupBy("entity").agg(F.sum("confidence").alias("all"), F.count("*").alias("patterns"))
        support = seen.join(vouched, "entity").groupBy("context").agg(F.sum((F.col("all") - F.col("confidence")) / F.col("patterns")).alias("support"))
        confidence = (F.col("seeds") + F.coalesce("support", F.lit(0.0))) / F.col("size")
        # Sums depend on the order of their parts in the last places, which are therefore left out.
        scored = cut_lineage(scored.drop("confidence").join(support, "context", "left").withColumn("confidence", F.round(confidence, 9)).drop("support"))
    return scored.where(F.col("confidence") >= TRUSTED).select("context", "kind")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """The personal data of each document (doc_id, text): doc_id, found.

    ``found`` holds begin, end (code points, end exclusive), kind and learned (found by its context, not its form),
    ordered by begin, then by kind as in KINDS. It is empty for texts without personal data; a null text counts as empty.
    Repeated rows are scanned each, and what they hold counts once as evidence.
    """
    text = whole_text()
    known = [matches(text, kind, pattern, NEEDED.get(kind, "[0-9]"), partial(valid, kind)) for kind, pattern in KINDS.items()]
    others = matches(text, UNKNOWN, IDENTIFIER, "[0-9]", lambda value: F.char_length(digits(value)) >= IDENTIFIER_DIGITS)
    rows = cut_lineage(docs.select("doc_id", F.monotonically_increasing_id().alias("row"), F.concat(*known, others).alias("parts")))
    spans = cut_lineage(placed(rows.select("row", F.posexplode("parts").alias("place", "part")).select("row", "place", "part.*")))

    telling = spans.where("context != ''")
    patterns = trusted_patterns(telling.where(F.col("kind") != UNKNOWN).select("context", "kind", "entity"), telling.where(F.col("kind") == UNKNOWN).select("context", "entity"))
    learned = spans.where(F.col("kind") == UNKNOWN).drop("kind").join(patterns, "context").withColumn("learned", F.lit(True))
    every = spans.where(F.col("kind") != UNKNOWN).withColumn("learned", F.lit(False)).unionByName(learned)
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).alias("rank")
    found = every.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("begin", rank, "end", "kind", "learned"))).alias("found"))
    listed = F.transform("found", lambda s: s.dropFields("rank"))
    return rows.select("doc_id", "row").join(found, "row", "left").select("doc_id", F.coalesce(listed, F.array()).alias("found"))
