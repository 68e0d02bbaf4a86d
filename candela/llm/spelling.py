"""Spelling variants: words one letter apart, found with pivotal bigrams, and the common form behind each rare one.

A word's prefix is its three rarest bigrams; two of them that don't overlap, chosen by dynamic programming, are its
pivots. One edit leaves a pivot whole, so of two near words the one whose prefix ends earlier has a pivot that the other
holds in its prefix. The edit lies on one side of that pivot: the other side is equal, which fixes the pivot's place, and
so is one half of the side that was edited. A word is therefore looked up by a pivot with all that must be equal, and
only words that share such a key are compared.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.llm.shared import cut_lineage, text_slices

LETTERS = "A-Za-zÀ-ÿ"
#: Only A-Z are lower-cased.
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(ord("A"), ord("Z") + 1)})
#: A task passes its counts on when it holds so many words.
HELD_WORDS = 500_000


def count_words(docs: DataFrame, least_length: int) -> DataFrame:
    """How often each word of ``least_length`` letters or more occurs in all texts: word, n."""
    pattern = re.compile(f"[{LETTERS}]{{{least_length},}}")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(held, pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for _, texts in text_slices(batch):
                for text in texts:
                    held.update(pattern.findall(text.translate(LOWER)))
                if len(held) > HELD_WORDS:
                    yield counted()
                    held.clear()
        yield counted()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def bigrams(word: str) -> list[str]:
    return [word[i : i + 2] for i in range(len(word) - 1)]


def count_bigrams(words: DataFrame) -> dict[str, int]:
    """In how many places of all different words each bigram stands; there are at most 90 x 90 of them."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter(g for batch in batches for word in batch.column("word").to_pylist() for g in bigrams(word))
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(found.values(), pa.int64())], ["gram", "n"])

    return dict(words.select("word").mapInArrow(count, "gram string, n long").groupBy("gram").agg(F.sum("n")).collect())


def gram_prefix(word: str, rank: dict[str, int]) -> tuple[int, list[int]]:
    """The rank of the third rarest bigram, and the places of all bigrams up to it."""
    ranks = [rank[g] for g in bigrams(word)]
    last = sorted(ranks)[2]
    return last, [i for i, r in enumerate(ranks) if r <= last]


def pivots(word: str, places: list[int], counts: dict[str, int]) -> tuple[int, int]:
    """Of ``places`` (ascending) the two whose bigrams don't overlap and are rarest together."""
    # The rarest single one among the places so far, and the rarest pair.
    single: list[tuple[int, int]] = []
    pair = (math.inf, 0, 0)
    for i in places:
        cost = counts[word[i : i + 2]]
        before = [s for s, end in zip(single, places) if end <= i - 2]
        if before:
            pair = min(pair, (before[-1][0] + cost, before[-1][1], i))
        single.append(min([*single[-1:], (cost, i)]))
    return pair[1:]


def sides(word: str, place: int, length: int, edit_after: bool) -> list[str]:
    """What ``word`` shares with a word of ``length`` letters if the bigram at ``place`` is whole in both.

    One key for each half of the edited side that may be equal. The halves are those of the word of ``length`` letters.
    """
    if edit_after:
        start, rest = word[: place + 2], length - place - 2
        half = rest // 2
        return [f"{length}|{word[: place + 2 + half]}|", f"{length}|{start}|{word[len(word) - rest + half :]}"] if rest >= 0 else []
    end, rest = word[place:], length - len(word) + place
    half = rest // 2
    return [f"{length}|{word[:half]}|{end}", f"{length}||{word[len(word) - length + half :]}"] if rest >= 0 else []


def lookup_keys(word: str, rank: dict[str, int], counts: dict[str, int]) -> tuple[int, set[str]]:
    """The keys by which a word asks for near words, from its pivots. An edit is after the first or before the second."""
    last, places = gram_prefix(word, rank)
    first, second = pivots(word, places, counts)
    return last, {k for n in range(len(word) - 1, len(word) + 2) for k in sides(word, first, n, True) + sides(word, second, n, False)}


def index_keys(word: str, rank: dict[str, int], counts: dict[str, int]) -> tuple[int, set[str]]:
    """The keys under which a word is found, from its whole prefix."""
    last, places = gram_prefix(word, rank)
    return last, {k for i in places for after in (True, False) for k in sides(word, i, len(word), after)}


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words (word, n; of 4 letters or more) that are one edit apart, in both directions: word, near, near_n."""
    counts = count_bigrams(words)
    rank = {g: i for i, g in enumerate(sorted(counts, key=lambda g: (counts[g], g)))}

    def keyed(keys, name: str) -> DataFrame:
        def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                last, found = zip(*(keys(w, rank, counts) for w in batch.column("word").to_pylist())) if batch.num_rows else ((), ())
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(last, pa.int32()), pa.array(map(list, found), pa.list_(pa.string()))], ["word", "n", "last", "keys"])

        rows = words.select("word", "n").mapInArrow(cut, "word string, n long, last int, keys array<string>")
        return rows.select(F.struct("last", "word", "n").alias(name), F.explode("keys").alias("key")).select(F.xxhash64("key").alias("key"), name)

    near = (F.col("a") < F.col("b")) & (F.levenshtein("a.word", "b.word", 1) == 1)
    pairs = keyed(lookup_keys, "a").join(keyed(index_keys, "b"), "key").where(near).select("a", "b").distinct()
    return pairs.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p")).select("p.a.word", F.col("p.b.word").alias("near"), F.col("p.b.n").alias("near_n"))


def spelling_variants(docs: DataFrame, least_length: int = 7, least_count: int = 2, times: int = 10) -> DataFrame:
    """Each word of the texts with the common word it is probably a slip of: word, form, root, n, n_near, form_n.

    Words are runs of Latin letters, A-Z lower-cased, with at least ``least_length`` (4 or more) letters and
    ``least_count`` occurrences. Near words differ by one inserted, deleted or replaced letter. A word's form is its most
    frequent near word (of equal ones the first in code-point order) if that is at least ``times`` (above 1) as frequent
    as the word, else null; the root is where forms lead in the end, or the word itself. Null texts have no words;
    repeated rows count each.
    """
    words = cut_lineage(count_words(docs, least_length).where(F.col("n") >= least_count))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    common = -F.col("best.less") >= times * F.col("n")
    found = words.join(near, "word", "left").select("word", F.when(common, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"), F.when(common, -F.col("best.less")).alias("form_n"))
    found = cut_lineage(found)

    # Counts grow by ``times`` at each step, which bounds the number of steps; each round doubles those taken.
    most = words.agg(F.max("n")).first()[0] or 1
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(1.0, math.log(most, times))))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = cut_lineage(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
