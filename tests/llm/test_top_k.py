import numpy as np
import pytest

from candela.llm import top_k as module
from candela.llm.top_k import prepared, search, top_k


@pytest.mark.parametrize("spread", [1, 40])
def test_matches_all_products(spark, spread):
    rng = np.random.default_rng(spread)
    centres = rng.integers(-60, 60, (12, 16))
    points = np.vstack([centres[rng.integers(0, 12, 700)] + rng.integers(-spread, spread + 1, (700, 16)), np.tile(centres[0], (300, 1))])
    rows = [(i * 3, [float(x) for x in v]) for i, v in enumerate(points)]
    data = spark.createDataFrame(rows + [(None, [1.0] * 16), (5000, None), (5001, []), (5002, [9.0, 1.0]), (5004, [2.0, 2.0])], "id long, v array<double>")
    found = {}
    for r in top_k(data.where("id % 7 = 0 or id > 5000"), data, 5).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.id, int(r.score)))
    expected = {5002: [(1, 5004, 20)], 5004: [(1, 5002, 20)]}
    for i, v in rows:
        if i % 7 == 0:
            best = sorted((-int(np.dot(v, w)), j) for (j, _), w in zip(rows, points) if j != i)
            expected[i] = [(k + 1, j, -s) for k, (s, j) in enumerate(best[:5])]
    assert {q: sorted(r) for q, r in found.items()} == expected


def test_empty_table(spark):
    empty = spark.createDataFrame([], "id long, v array<double>")
    assert top_k(empty, empty, 5).count() == 0


def test_repeated_ids_are_ranked_each(spark):
    data = spark.createDataFrame([(1, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [3.0, 1.0]), (2, [3.0, 1.0]), (3, [1.0, 2.0])], "id long, v array<double>")
    found = [tuple(r) for r in top_k(data.where("id = 1"), data, 3).collect()]
    assert sorted(found) == sorted([(1, 1, 2, 3.0), (1, 2, 2, 3.0), (1, 3, 3, 1.0), (1, 1, 3, 2.0), (1, 2, 2, 1.0), (1, 3, 2, 1.0)])


def test_most_blocks_are_skipped_when_vectors_are_grouped(spark, monkeypatch):
    monkeypatch.setattr(module, "DATA_BLOCK", 100)
    monkeypatch.setattr(module, "QUERY_BLOCK", 20)
    rng = np.random.default_rng(1)
    points = np.eye(16)[rng.integers(0, 16, 3000)] * 1000 + rng.integers(-20, 21, (3000, 16))
    data = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(points)], "id long, v array<double>")
    asked, held = (df.collect() for df in prepared(data.where("id % 4 = 0"), data, 5))
    scored = []
    for q in asked:
        for d in held:
            queries, rows = (np.frombuffer(b.vectors).reshape(-1, 16) for b in (q, d))
            scored.append(search(queries, np.array(q.ids), rows, np.array(d.ids), 5, np.array(q.known))[2])
    assert sum(len(b.ids) for b in held) == 3000 and sum(len(b.ids) for b in asked) == 750
    assert np.mean(np.array(scored) == 0) > 0.6
