import random
from math import comb

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from ledgerloom.llm.components import connected_components
from ledgerloom.llm.simhash import close_fingerprints, crowded_share, near_duplicate_groups, plan_search, simhash
from tests.llm.rows import ODD_TEXTS, documents, sentences


def components(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in linked:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def slow_simhash(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text).encode().split()
    if not words:
        return 0
    parts = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_equal_a_slow_count():
    for text in [t or "" for t in ODD_TEXTS[:7]] + ["The CAT sat ÄÖ", sentences(1, 500)]:
        assert simhash(text) == slow_simhash(text)


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_links_find_every_close_pair(spark, distance):
    draw = random.Random(distance)
    values = set()
    for _ in range(60):
        value = draw.getrandbits(64)
        for _ in range(4):
            values.add(value)
            for _ in range(draw.randrange(4)):
                value ^= 1 << draw.randrange(64)
    signed = [v - (1 << 64) if v >> 63 else v for v in sorted(values)]
    unsigned = lambda v: v % (1 << 64)
    found = close_fingerprints(spark.createDataFrame([(v,) for v in signed], "bits long"), distance).collect()
    assert all((unsigned(r["a"]) ^ unsigned(r["b"])).bit_count() <= distance for r in found)
    close = [(a, b) for a in signed for b in signed if a < b and (unsigned(a) ^ unsigned(b)).bit_count() <= distance]
    assert components(signed, [(r["a"], r["b"]) for r in found]) == components(signed, close)


def test_thresholds_follow_the_pigeonhole_rule():
    sample = np.random.default_rng(0).integers(0, 1 << 63, 500, dtype=np.uint64)
    for total in (500, 10**6, 10**10):
        for distance in (1, 2, 3):
            chosen = plan_search(sample, total, distance)
            # thresholds t_i of m partitions sum to distance - m + 1, so sum(t_i + 1) = distance + 1
            assert sum(t + 1 for _, t in chosen) == distance + 1


@pytest.mark.parametrize("total", [10**5, 10**7, 10**8])
def test_few_chance_meetings_need_verification(total):
    """Also among very many fingerprints, and with a third of them close to each other."""
    draw = np.random.default_rng(1)
    sample = draw.integers(0, 1 << 63, 3000, dtype=np.uint64)
    sample[:1000] = sample[0] ^ (np.uint64(1) << draw.integers(0, 63, 1000, dtype=np.uint64))
    chosen = plan_search(sample, total, 2)
    meetings = [(comb(mask.bit_count(), t), total / 2 ** (mask.bit_count() - t)) for mask, t in chosen]
    assert sum(crowded_share(np.array([met]), n) for n, met in meetings) < 0.15
    assert sum(n for n, _ in meetings) < 40


def test_components_of_a_long_path(spark):
    links = [(i, i + 1) for i in range(0, 300)] + [(500, 400), (7, 7)]
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(301), 0), 400: 400, 500: 400}


def test_groups_with_odd_rows(spark):
    base = sentences(3, 3000)
    texts = [*ODD_TEXTS, base, base + " more", None, base]
    rows = {r["doc_id"]: r for r in near_duplicate_groups(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    prints = {i: slow_simhash(t or "") for i, t in enumerate(texts) if i not in (7, 8)}
    close = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    assert {i: rows[i]["component_id"] for i in prints} == components(prints, close)
    assert all(rows[i]["fingerprint"] == f"{p:016x}" for i, p in prints.items())
    assert near_duplicate_groups(documents(spark, [])).count() == 0
