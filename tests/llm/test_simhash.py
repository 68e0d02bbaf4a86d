import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from candela.llm.components import connected_components
from candela.llm.simhash import drop_near_copies, fingerprint, links_within, near_copies, ring_keys
from tests.llm.corpus import documents, odd_rows, prose


def smallest_reachable(nodes, linked):
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def test_fingerprint_counts_repeated_shingles():
    text = "A b C a B c a b c d"
    words = "a b c a b c a b c d".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(8)]
    assert fingerprint(text, 3) == sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) > 4)
    assert fingerprint("Reef tarn", 3) == xxhash.xxh64_intdigest("reef tarn", 42)
    assert fingerprint(" \n", 3) == 0


def test_groups_match_all_pairs(spark):
    rows = odd_rows() + [(200 + k, prose(40, 300) + " " + prose(k, 4)) for k in range(40)] + [(300 + k, prose(k, 30)) for k in range(60)]
    found = near_copies(documents(spark, rows)).collect()
    assert len(found) == len(rows)
    named = [(k, r) for k, r in enumerate(found) if r.doc_id is not None]
    linked = [(a, b) for a, x in named for b, y in named if a < b and ((x.bits ^ y.bits) & (2**64 - 1)).bit_count() <= 3]
    group = smallest_reachable([k for k, _ in named], linked)
    smallest = {}
    for k, r in named:
        smallest[group[k]] = min(smallest.get(group[k], r.doc_id), r.doc_id)
    assert all(r.component_id == smallest[group[k]] for k, r in named)
    assert any(r.component_id != r.doc_id for _, r in named)


def test_pairs_within_three_bits_share_a_key(spark):
    rng = random.Random(2)
    pairs = [(x := rng.getrandbits(64), x ^ sum(1 << b for b in rng.sample(range(64), 3))) for _ in range(300)]
    signed = [tuple(int(np.uint64(v).view(np.int64)) for v in p) for p in pairs]
    keyed = spark.createDataFrame(signed, "x long, y long").select(ring_keys(F.col("x"), 3).alias("x"), ring_keys(F.col("y"), 3).alias("y")).collect()
    for r in keyed:
        shared = [(a.turned, b.turned) for a, b in zip(r.x, r.y) if a.key == b.key]
        assert any(links_within(np.array(s).view(np.uint64), np.array([1, 2]), 3) for s in shared)


def test_components_of_a_long_chain(spark):
    chain = [(k, k + 1) for k in range(1, 60)] + [(100, 101), (7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {**{k: 1 for k in range(1, 61)}, 100: 100, 101: 100}


def test_keeps_one_document_of_each_group(spark):
    docs = documents(spark, odd_rows())
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert 1 in ids and 3 not in ids and None in ids


def test_empty_table(spark):
    assert near_copies(documents(spark, [])).count() == 0
