"""All addresses and numbers here are made up for the tests."""

import random
import re
from collections import Counter

import pytest

from candela.llm.personal_data import find_personal_data
from tests.llm.corpus import documents, odd_rows, prose

FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def right(kind, value):
    number = [int(c) for c in value if c.isdigit()]
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        return 12 <= len(number) <= 19 and sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(number[::-1])) % 10 == 0
    return kind == "email" or 9 <= len(number) <= 15


def expected_forms(text):
    """begin, end and kind of what has a known form, in order."""
    found = [(m.start(), k, m.end(), kind) for k, (kind, form) in enumerate(FORMS.items()) for m in re.finditer(form, text or "", re.ASCII) if right(kind, m[0])]
    return [(begin, end, kind) for begin, _, end, kind in sorted(found)]


def luhn_number(rng):
    head = [rng.randrange(10) for _ in range(15)]
    return "".join(map(str, head)) + next(str(d) for d in range(10) if right("card", "".join(map(str, [*head, d]))))


def found(spark, rows):
    return [(r.doc_id, [(s.begin, s.end, s.kind) for s in r.found if not s.learned], [(s.begin, s.end, s.kind) for s in r.found if s.learned]) for r in find_personal_data(documents(spark, rows)).collect()]


PIECES = ["a.b@c-d.example", "x@y", "@", "é", "🙂", "1.2.3.4", "256.1.1.1", "010.0.0.255", "1.2.3.4.5.6.7.8.9", "+1 (017) 555-7713", "+12", "+ 1", "4111 1111 1111 1111", "4111-1111-1111-1112", "0" * 19, ".", "_x@d.e", " ", "\n", "-", "+", "99", "(", "%"]


def test_known_forms_in_mixed_text(spark):
    rng = random.Random(3)
    rows = [(k, "".join(rng.choice(PIECES) for _ in range(rng.randint(1, 40)))) for k in range(400)]
    for doc_id, forms, _ in found(spark, rows):
        assert forms == expected_forms(rows[doc_id][1]), rows[doc_id][1]


def test_odd_and_very_long_texts(spark):
    long = ["7" * 200_000, "a" * 200_000 + "@", "a.b" * 70_000, "1.1." * 50_000, "+1" + " " * 200_000, "x@" + "a." * 100_000 + "b", "a@b.c " * 3_000]
    rows = [*odd_rows(), *((100 + k, t) for k, t in enumerate(long))]
    texts = {}
    for i, t in rows:
        texts.setdefault(i, []).append(t)
    every = found(spark, rows)
    assert Counter(i for i, *_ in every) == Counter(i for i, _ in rows)
    # The plain patterns need a time that grows with the square of some of these lengths.
    want = {100: [], 101: [], 102: [], 103: [(i, i + 7, "ip") for i in range(0, 200_000, 8)], 104: [], 105: [(0, 2 + 200_000 + 1, "email")]}
    for doc_id, forms, _ in every:
        assert forms in ([want[doc_id]] if doc_id in want else [expected_forms(t) for t in texts[doc_id]])


def test_contexts_lead_to_unseen_identifiers(spark):
    rng = random.Random(5)
    rows = []
    for k in range(12):
        rows.append((k, f"{prose(k, 9)} call me: +1 555 {rng.randrange(10**6):06} {prose(k + 50, 5)}"))
        rows.append((20 + k, f"{prose(k, 9)} charged to {luhn_number(rng)} yesterday"))
        # Numbers behind a context that announces nothing, with one entity among them.
        rows.append((40 + k, f"{prose(k, 9)} order number {rng.randrange(10**7):07}" + (" order number +1 555 123456" if k == 0 else "")))
    rows += [(60, "Please CALL  me 555 0199 22, order number 1234567"), (61, "Charged to KX998877."), (62, "call us 5550199")]
    learned = {doc_id: spans for doc_id, _, spans in found(spark, rows) if spans}
    assert learned == {60: [(16, 27, "phone")], 61: [(11, 19, "card")]}


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_nothing_to_find(spark, rows):
    assert found(spark, rows) == [(i, [], []) for i, _ in rows]
