import hashlib
import re

import pytest

from candela.llm.exact_dedup import drop_exact_copies, mark_exact_copies
from candela.llm.repeat_filter import filter_bits
from tests.llm.corpus import documents, odd_rows


@pytest.mark.parametrize("slot_bits", [None, 4])
def test_marks_the_longest_then_smallest_copy(spark, slot_bits):
    """With 16 slots every row is suspected."""
    rows, groups = odd_rows(), {}
    for i, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i is None, i or 0))
    found = mark_exact_copies(documents(spark, rows), slot_bits).collect()
    assert len(found) == len(rows)
    for r in found:
        squeezed = re.sub(r"[\x20\x09-\x0D]", "", r.text or "")
        assert r.text_sha256 == hashlib.sha256(squeezed.encode()).hexdigest()
        assert r.group_size == len(groups[squeezed])
        assert r.keep_id == min(groups[squeezed])[2]
    assert sum(r.kept for r in found) == len(groups)
    assert all(r.doc_id == r.keep_id for r in found if r.kept)


def test_keeps_one_row_of_each_group_and_the_columns(spark):
    docs = documents(spark, odd_rows())
    kept = drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({re.sub(r"\s", "", t or "", flags=re.A) for _, t in odd_rows()})


def test_empty_table(spark):
    assert mark_exact_copies(documents(spark, [])).count() == 0


def test_the_filter_grows_with_the_rows():
    assert [filter_bits(n) for n in (0, 1 << 17, 1 << 20, 3 << 20, 1 << 40)] == [20, 20, 23, 25, 30]
