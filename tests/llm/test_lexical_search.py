import math
import re
from collections import Counter

import numpy as np

from candela.llm.lexical_search import exact_parts, rank_documents
from tests.llm.corpus import documents, odd_rows, prose


def best_documents(docs, items, k=10):
    """Item by item and document by document, in plain integers."""

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))

    held = [(i, Counter(words(t))) for i, t in docs]
    n_docs, total = sum(1 for _, c in held if c), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item_id, text in items:
        scores = []
        for doc_id, own in held:
            if doc_id is None or not own:
                continue
            m = 25 + 75 * own.total() * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 8 * m)) for t in words(text) if t in own)
            scores += [(-score, doc_id)] if score else []
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return out


def found(*args, **options):
    return sorted(map(tuple, rank_documents(*args, **options).collect()), key=str)


def test_odd_rows_ties_and_blocks(spark):
    rows = odd_rows() + [(100 + k, "Reef, reef_TARN 7é\x7fpond") for k in range(30)]
    items = [(1, "reef TARN unseen"), (2, None), (3, ""), (1, "é pond"), (None, "7é 7é"), (4, "reef " * 50), (5, prose(2, 300)), (6, "--- ...")]
    docs, queries = documents(spark, rows).repartition(5), spark.createDataFrame(items, "item_id int, text string")
    want = sorted(best_documents(rows, items), key=str)
    assert found(docs, queries) == want
    assert found(docs, queries, cells=40) == want


def test_empty_tables(spark):
    docs, items = documents(spark, []), spark.createDataFrame([(1, "reef")], "item_id long, text string")
    assert found(docs, items) == []
    assert found(documents(spark, odd_rows()), items.limit(0)) == []


def test_partial_sums_stay_exact():
    counts, weights = np.array([[3 * 10**6, 1, 0], [5, 0, 7 * 10**5]]), np.array([20_000, 0, 9_000])
    total = np.zeros((2, 3))
    for columns, part in exact_parts(counts, weights):
        assert ((part.T * weights[columns]).sum(axis=1) * 1e6 < 2**53).all()
        total[:, columns] += part.T
    assert (total == counts).all()
