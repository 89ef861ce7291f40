import math

import numpy as np
import xxhash
from pyspark.sql import functions as F

from kestrel.llm import simhash
from kestrel.llm.components import components


def brute_components(links):
    root = {}

    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        ra, rb = find(a), find(b)
        root[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(root)}


def test_fingerprint_is_a_majority_vote_of_shingle_hashes():
    text = "One two\tthree four  five ONE two three four"
    words = "one two three four five one two three four".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(len(words) - 3)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text, 4) % (1 << 64) == expected
    assert simhash.fingerprint("Ab c", 4) % (1 << 64) == xxhash.xxh64_intdigest("ab c", 42)
    assert simhash.fingerprint(None, 4) == simhash.fingerprint(" \n", 4) == 0


def test_components_of_chains_stars_and_rings(spark):
    rng = np.random.default_rng(1)
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(300, 301), (301, 302), (302, 300)]
    links += [tuple(map(int, x)) for x in rng.integers(400, 480, (50, 2))] + [(5, 5)]
    rng.shuffle(links)
    links = [tuple(map(int, x)) for x in links]
    found = {r["node"]: r["root"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == brute_components([x for x in links if x[0] != x[1]])
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_links_connect_exactly_what_brute_force_connects(spark):
    rng = np.random.default_rng(2)
    prints = [int(x) for x in rng.integers(-(2**63), 2**63 - 1, 300)]
    for base in prints[:60]:
        for _ in range(3):
            changed = base
            for bit in rng.choice(64, int(rng.integers(1, 7)), replace=False):
                changed ^= (1 << int(bit)) if bit < 63 else -(1 << 63)
            prints.append(changed)
    df = spark.createDataFrame([(x,) for x in prints + prints[:10]], "fingerprint long")
    near = [(a, b) for i, a in enumerate(prints) for b in prints[:i] if a != b and ((a ^ b) % (1 << 64)).bit_count() <= 4]
    for block in (20_000, 4):
        links = [tuple(r) for r in simhash.links(df, 4, block).collect()]
        assert {(a, b) for a, b in links} <= {(a, b) for a, b in near} | {(b, a) for a, b in near}
        assert brute_components(links) == brute_components(near)


def test_index_entries_travel_in_few_parts():
    for shared in range(1, 9):
        choices = simhash._choices(shared)
        listed = [whole for under in choices.values() for whole in under]
        assert len(listed) == len(set(listed)) == math.comb(8, shared)
        assert all(part & whole == part for part, under in choices.items() for whole in under)
    assert 3 * len(simhash._choices(4)) <= 70


def test_links_at_other_distances(spark):
    rng = np.random.default_rng(3)
    prints = [0, -1, *(int(x) for x in rng.integers(-(2**63), 2**63 - 1, 40))]
    prints += [x ^ int(sum(1 << int(b) for b in rng.choice(63, n, replace=False))) for x in prints for n in (1, 2, 7)]
    df = spark.createDataFrame([(x,) for x in prints], "fingerprint long")
    for distance in (0, 1, 7):
        near = [(a, b) for i, a in enumerate(prints) for b in prints[:i] if a != b and ((a ^ b) % (1 << 64)).bit_count() <= distance]
        assert brute_components([tuple(r) for r in simhash.links(df, distance).collect()]) == brute_components(near)


def test_near_copies_of_odd_rows(spark):
    long = " ".join(f"w{i % 997}" for i in range(60_000))
    rows = [(3, "a b c d e f", 1), (1, "A  b c d e f", 2), (4, None, 3), (2, "", 4), (9, long, 5), (8, long, 6), (8, long, 6), (5, "other words are here now", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    found = {r["id"]: r["component_id"] for r in simhash.near_copies(docs).collect()}
    assert found == {1: 1, 2: 2, 3: 1, 4: 2, 5: 5, 8: 8, 9: 8}
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2, 5, 8]
    clashing = docs.withColumn("_kept", F.lit(7))
    assert {r["_kept"] for r in simhash.keep_one(clashing).collect()} == {7}
    unnamed = docs.withColumn("doc_id", F.lit(None).cast("long"))
    assert simhash.keep_one(unnamed).count() == 4
    assert simhash.keep_one(docs.limit(0)).count() == 0
