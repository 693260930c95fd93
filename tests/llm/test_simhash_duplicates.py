"""SimHash groups against brute-force versions; all texts are made up for the test."""

import itertools
import random
import re

import pytest
from xxhash import xxh64_intdigest

from floorflow.llm import simhash_duplicates
from floorflow.llm.simhash_duplicates import near_fingerprints, simhash_groups


def fingerprint(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxh64_intdigest(" ".join(words[k : k + 3]).encode(), 42) for k in range(max(1, len(words) - 2))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(keys):
    group = {k: k for k in keys}

    def top(k):
        while group[k] != k:
            k = group[k]
        return k

    for a, b in itertools.combinations(keys, 2):
        if (a ^ b).bit_count() <= 3:
            one, other = sorted((top(a), top(b)))
            group[other] = one
    return {k: top(k) for k in keys}


def signed(key):
    return key - (1 << 64) if key >> 63 else key


def test_groups_equal_brute_force(spark):
    draw = random.Random(5)
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "Two words"), (5, "two  WORDS"), (None, "two words"), (6, "Ünï ÜNÏ\x0bcode\x1fé words"), (7, "a b c"), (8, "a b c d")]
    for group in range(15):
        base = [f"w{draw.randrange(5000)}" for _ in range(draw.choice([40, 150, 400]))]
        for copy in range(12):
            changed = list(base)
            for _ in range(draw.randint(0, 2)):
                changed[draw.randrange(len(base))] = f"x{draw.random()}"
            rows.append((1000 - 20 * group - copy, draw.choice([" ", "\n ", "\t"]).join(changed)))
    rows += [(5000, " ".join(f"long{k % 977}" for k in range(150_000))), (4, "another text")]
    found = simhash_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()
    keys = [fingerprint(t) for _, t in rows]
    group = components({k for (d, _), k in zip(rows, keys) if d is not None})
    least = {}
    for (doc_id, _), key in zip(rows, keys):
        if doc_id is not None:
            least[group[key]] = min(doc_id, least.get(group[key], doc_id))
    expected = [(d, f"{k:016x}", None if d is None else least[group[k]]) for (d, _), k in zip(rows, keys)]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    assert 20 < len(set(least.values())) < 120


@pytest.mark.parametrize("below", [1 << 15, 40])
def test_near_fingerprints_keep_all_groups(spark, monkeypatch, below):
    monkeypatch.setattr(simhash_duplicates, "MOST_BELOW", below)
    monkeypatch.setattr(simhash_duplicates, "FEW_PAIRS", 4)
    draw, keys = random.Random(below), {0, (1 << 64) - 1}
    for centre in [0, *(draw.getrandbits(64) for _ in range(60))]:
        for _ in range(draw.choice([1, 5, 30])):
            keys.add(centre ^ sum({1 << draw.randrange(64) for _ in range(draw.randint(0, 4))}))
    links = near_fingerprints(spark.createDataFrame([(signed(k),) for k in keys], "key long")).collect()
    mask = (1 << 64) - 1
    assert all((a & mask) in keys and (b & mask) in keys for a, b in links)
    group = {k: {k} for k in keys}
    for a, b in links:
        one, other = group[a & mask], group[b & mask]
        if one is not other:
            one |= other
            for k in other:
                group[k] = one
    expected = components(keys)
    assert {frozenset(g) for g in group.values()} == {frozenset(k for k in keys if expected[k] == c) for c in set(expected.values())}


def test_empty_table_has_no_groups(spark):
    assert simhash_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
