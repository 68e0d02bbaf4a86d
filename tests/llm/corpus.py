"""Small corpora that the tests build."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

WORDS = "alder birch cedar dune ember fjord grove heath inlet jetty knoll larch marsh notch oasis pond quay reef shoal tarn".split()


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", ","]) for _ in range(words))


def documents(spark: SparkSession, rows: list[tuple[int | None, str | None]]) -> DataFrame:
    """Documents with extra columns, some named like columns that operators add."""
    return spark.createDataFrame([(i, t, "en", f"s{k % 3}", k) for k, (i, t) in enumerate(rows)], "doc_id long, text string, lang string, source string, kept int")


def odd_rows() -> list[tuple[int | None, str | None]]:
    """Null, empty, blank, very short and very long texts; repeated rows and ids; a null id; copies and near copies."""
    base = prose(1, 120)
    return [
        (3, base), (1, base), (1, base), (7, None), (8, ""), (9, " \n\t"), (10, "tarn"), (None, base), (11, base.upper()),
        (12, prose(2, 90)), (13, prose(2, 90) + " reef"), (14, prose(3, 20_000)), (15, "reef " * 400), (16, "reef " * 401),
        (17, prose(4, 40) + " " + base[100:420] + " " + prose(5, 40)), (18, "é ß\x00漢字🙂 " * 30), (12, prose(6, 50)), (19, "a" * 3000), (20, "  " + base),
    ]
