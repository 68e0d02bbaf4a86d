import random
import re
from collections import Counter

import pytest

from candela.llm.spelling import LOWER, spelling_variants
from tests.llm.corpus import documents, odd_rows


def one_edit(a, b):
    """Do the words differ by one inserted, deleted or replaced letter?"""
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) < 2 and a[same + (len(a) == len(b)) :] == b[same + 1 :]


def expected(texts, least_length=7, times=10):
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(LOWER)))
    counts = {w: n for w, n in counts.items() if n > 1 and len(w) >= least_length}
    near = {w: [] for w in counts}
    # Near words share the letters before or after the middle of the shorter one, up to one place.
    for side in (lambda w: w[:3], lambda w: w[-3:]):
        groups = {}
        for w in counts:
            groups.setdefault(side(w), []).append(w)
        for group in groups.values():
            for i, a in enumerate(group):
                for b in group[:i]:
                    if abs(len(a) - len(b)) < 2 and one_edit(a, b):
                        near[a].append(b)
                        near[b].append(a)
    form = {}
    for w, others in near.items():
        best = min(((-counts[o], o) for o in others), default=(0, None))
        form[w] = best[1] if -best[0] >= times * counts[w] else None
    out = []
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, counts[w], len(set(near[w])), counts.get(form[w])))
    return sorted(out)


def found(docs, **options):
    return sorted(map(tuple, spelling_variants(docs, **options).collect()))


@pytest.mark.parametrize("letters", ["ab", "abcdeé"])
def test_random_words_of_few_letters(spark, letters):
    """Few letters make repeated bigrams, many near words and chains of forms."""
    rng = random.Random(len(letters))
    words = []
    for _ in range(60):
        base = "".join(rng.choice(letters) for _ in range(rng.randint(8, 12)))
        words += [base] * 400
        for _ in range(8):
            slip = base
            for times in (30, 2):
                i = rng.randrange(len(slip) + 1)
                slip = slip[:i] + rng.choice(["", rng.choice(letters)]) + slip[i + rng.choice([0, 1]) :]
                words += [slip] * times
    rng.shuffle(words)
    texts = [" ".join(words[i : i + 50]) for i in range(0, len(words), 50)]
    want = expected(texts)
    assert any(form and root != form for _, form, root, *_ in want)
    assert found(documents(spark, list(enumerate(texts)))) == want


def test_odd_rows(spark):
    rows = [*odd_rows(), (50, "Straße,STRASSE Ähnlich ähnlich x×x÷yyyyyyy yyyyyyy yyyyyyyy Yyyyyyyy")]
    assert found(documents(spark, rows)) == expected([t for _, t in rows])


def test_no_words(spark):
    assert found(documents(spark, [])) == []
    assert found(documents(spark, [(1, "tarn reef"), (2, None)])) == []
