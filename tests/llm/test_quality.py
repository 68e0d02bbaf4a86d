import numpy as np

from candela.llm.quality import draw_by_importance, keep_drawn, kth_largest
from tests.llm.corpus import documents, odd_rows, prose


def labelled(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def junk(k):
    return " ".join(w + "###" for w in prose(k, 60).upper().split()) if k % 2 else f"{prose(k, 1)} " * 80


def test_held_out_documents_are_told_apart(spark):
    rows = [(k, junk(k) if k % 5 == 0 else prose(k, 80)) for k in range(1000)]
    labels = labelled(spark, [(k, int(k % 5 != 0)) for k in range(500)])
    found = draw_by_importance(documents(spark, rows), labels).where("doc_id >= 500").collect()
    right = [r.selected == (r.doc_id % 5 != 0) for r in found]
    assert len(found) == 500 and np.mean(right) > 0.98


def test_kth_largest(spark):
    values = [float(x) for x in np.random.default_rng(1).normal(size=3000)] + [0.25] * 50
    keys = spark.createDataFrame([(v,) for v in values], "key double")
    for k in (1, 7, 1200, 1250, 3050):
        assert kth_largest(keys, k) == sorted(values, reverse=True)[k - 1]


def test_odd_rows_and_missing_labels(spark):
    docs = documents(spark, odd_rows())
    for labels in ([], [(3, 1), (None, 1), (12, None)], [(3, 1), (15, 0), (16, 0)]):
        kept = keep_drawn(docs, labelled(spark, labels))
        assert kept.columns == docs.columns
        assert {7, 8} <= {r.doc_id for r in kept.collect()}
    assert keep_drawn(docs, labelled(spark, [])).count() == docs.count()


def test_empty_table(spark):
    assert draw_by_importance(documents(spark, []), labelled(spark, [])).count() == 0
