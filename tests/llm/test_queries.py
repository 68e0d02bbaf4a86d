"""The queries' digest columns against plain Python, on a small stored corpus."""

import os
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from candela.llm import queries
from candela.llm.shared import tokenizer_file
from tests.llm.test_lexical_search import best_documents
from tests.llm.test_personal_data import expected_forms


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return f"{os.environ['TEST_DATA_DIR']}/{request.param}"


@pytest.fixture(scope="module")
def texts(spark, folder):
    return [(r.doc_id, r.text or "") for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]


def digest(value):
    return sha256(value if isinstance(value, bytes) else value.encode()).hexdigest()


def test_repeated_strings(spark, folder, texts):
    seen = Counter(hash(raw[i : i + 200]) for raw in (t.encode() for _, t in texts) for i in range(len(raw) - 199))
    want = []
    for doc_id, text in texts:
        raw = text.encode()
        gone = np.zeros(len(raw) + 2, bool)
        for i in range(len(raw) - 199):
            if seen[hash(raw[i : i + 200])] > 1:
                gone[i + 1 : i + 201] = True
        want.append((doc_id, len(raw), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum()), digest(bytes(np.frombuffer(raw, np.uint8)[~gone[1:-1]]))))
    assert sorted(map(tuple, queries.repeated_strings(spark, folder).collect())) == sorted(want)


def test_exact_copies(spark, folder, texts):
    groups = {}
    for doc_id, text in texts:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text), []).append((-len(text), doc_id))
    want = [(i, best := min(g)[1], len(g), i == best, digest(k)) for k, g in groups.items() for _, i in g]
    assert sorted(map(tuple, queries.exact_copies(spark, folder).collect())) == sorted(want)


def test_token_files(spark, folder, texts):
    tokenizer, start, want = Tokenizer.from_str(tokenizer_file("word_bpe_49k.json")), 0, []
    for doc_id, text in sorted(texts):
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4")
        want.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, queries.token_files(spark, folder).collect())) == want


def test_nearest_vectors(spark, folder):
    rows = [(r.vec_id, np.floor(256 * np.array(r.embedding, float))) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect() if r.embedding and None not in r.embedding and np.isfinite(r.embedding).all()]
    want = []
    for i, v in rows:
        if i % 50 == 0:
            best = sorted((-int(v @ w), j) for j, w in rows if j != i)[:5]
            want += [(i, k + 1, j, -s) for k, (s, j) in enumerate(best)]
    assert sorted(map(tuple, queries.nearest_vectors(spark, folder).collect())) == sorted(want)


def test_near_duplicates(spark, folder, texts):
    prints = {}
    for doc_id, text in texts:
        words = re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints[doc_id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    values, ids = np.array(list(prints.values()), np.uint64), list(prints)
    near = np.argwhere(np.triu(np.bitwise_count(values[:, None] ^ values) <= 3, 1)).tolist()
    for _ in range(len(near)):
        before = dict(group)
        for a, b in near:
            group[ids[a]] = group[ids[b]] = min(group[ids[a]], group[ids[b]])
        if group == before:
            break
    assert sorted(map(tuple, queries.near_duplicates(spark, folder).collect())) == sorted((i, f"{p:016x}", group[i]) for i, p in prints.items())


def test_bpe_round_trip(spark, folder, texts):
    tokenizer, want = Tokenizer.from_str(tokenizer_file("byte_bpe_50k.json")), []
    for doc_id, text in texts:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        want.append((doc_id, len(ids), digest(",".join(map(str, ids))), digest(tokenizer.decode(ids, skip_special_tokens=False))))
    assert sorted(map(tuple, queries.bpe_round_trip(spark, folder).collect())) == sorted(want)


def test_lexical_ranking(spark, folder, texts):
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    assert sorted(map(tuple, queries.lexical_ranking(spark, folder).collect())) == sorted(best_documents(texts, items))


def test_personal_data(spark, folder, texts):
    want = []
    for doc_id, text in texts:
        found = expected_forms(text)
        counts = Counter(k for *_, k in found)
        want.append((doc_id, counts["email"], counts["ip"], counts["card"], counts["phone"], digest(",".join(f"{k}:{a}:{b}" for a, b, k in found))))
    assert sorted(tuple(r)[:6] for r in queries.personal_data(spark, folder).collect()) == sorted(want)


def test_every_document_is_judged(spark, folder, texts):
    assert queries.source_mixture(spark, folder).count() == len(texts)
    assert queries.quality_draw(spark, folder).count() == len(texts)
