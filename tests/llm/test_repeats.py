from collections import Counter

from candela.llm import repeats
from candela.llm.repeats import remove_repeats, repeated_ranges, segments
from tests.llm.corpus import documents, odd_rows, prose


def expected(texts, length):
    """Covered bytes of each text by counting all of its strings."""
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    return [{j for i in range(len(t) - length + 1) if seen[t[i : i + length]] > 1 for j in range(i, i + length)} for t in texts]


def rows_with_shared_passages():
    passage = prose(30, 60)
    shared = [(400 + k, prose(k, 20) + passage[k : 330 - k] + prose(k + 50, 20)) for k in range(40)]
    edge = prose(31, 80)
    return odd_rows() + shared + [(500, edge[:200]), (501, "x" + edge[:200]), (502, edge[:199] + "!"), (503, (prose(32, 60) + "\x00") * 3)]


def check(rows, found, length):
    covered = dict(enumerate(expected([(t or "").encode() for _, t in rows], length)))
    want = sorted(((i is None, i or 0, len((t or "").encode()), bytes(b for j, b in enumerate((t or "").encode()) if j not in covered[k])) for k, (i, t) in enumerate(rows)))
    got = sorted((r.doc_id is None, r.doc_id or 0, r.n_bytes, bytes(r.kept)) for r in found)
    assert got == want
    for r in found:
        assert sum(s.end - s.begin for s in r.spans) == r.n_bytes - len(r.kept)
        assert all(a.end < b.begin for a, b in zip(r.spans, r.spans[1:]))


def test_removes_what_all_strings_counted_show(spark):
    rows = rows_with_shared_passages()
    check(rows, remove_repeats(documents(spark, rows)).collect(), 200)


def test_crowded_anchors_give_the_same_ranges(spark):
    docs = documents(spark, rows_with_shared_passages())

    def covered(crowded):
        out = {}
        for r in repeated_ranges(docs, 200, crowded).collect():
            out.setdefault((r.doc_id, r.copy), set()).update(range(r.begin, r.end))
        return out

    assert covered(5) == covered(10**6)


def test_stretches_of_a_long_text_share_no_window(monkeypatch):
    monkeypatch.setattr(repeats, "STRETCH", 500)
    for size in (199, 200, 499, 500, 501, 801, 802, 2000):
        text = prose(40, 500).encode()[:size]
        windows = [s + k for _, start, _, count in segments(text, 200) for s, n in zip(start, count) for k in range(n)]
        assert windows == list(range(size - 199))


def test_empty_table(spark):
    assert remove_repeats(documents(spark, [])).count() == 0
