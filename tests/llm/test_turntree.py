import hashlib

import numpy as np

from kestrel.llm import turntree


def brute_force(turns, members=()):
    """The same rows from a dictionary of all openings."""
    talks = {c: [] for c in members}
    for c, at, role, text in turns:
        talks.setdefault(c, []).append(((at is not None, at or 0), role or "", text or ""))
    talks = {c: [t[1:] for t in sorted(own)] for c, own in talks.items()}
    inside = {}
    for c, own in talks.items():
        for d in range(len(own) + 1):
            inside.setdefault(tuple(own[:d]), []).append(c)
    rows = {}
    for opening, own in inside.items():
        below = [o for o in inside if o[: len(opening)] == opening]
        childless = [o for o in below if not any(len(p) == len(o) + 1 and p[:-1] == o for p in below)]
        ends = ",".join(str(c) for c in sorted(own) if len(talks[c]) == len(opening))
        rows[min(own), len(opening)] = (
            min(inside[opening[:-1]]) if opening else None,
            len(own),
            sum(len(o) == len(opening) + 1 for o in below),
            len(childless),
            sum((len(inside[o]) - 1) * len(o[-1][1]) for o in below if o),
            hashlib.sha256(ends.encode()).hexdigest(),
        )
    return rows


def found(spark, turns, members=None, **options):
    df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string, part int" if turns and len(turns[0]) == 5 else "conv_id long, turn int, role string, text string")
    more = spark.createDataFrame([(c,) for c in members], "conv_id long") if members else None
    rows = turntree.nodes(df, more, **options).collect()
    assert len({(r[0], r[1]) for r in rows}) == len(rows)
    return {(r[0], r[1]): tuple(r[2:]) for r in rows}


def test_tree_equals_all_openings(spark):
    # Chat turns made up for the test: few different ones, so that openings repeat.
    rng = np.random.default_rng(5)
    turns = [(c, t, "user" if t % 2 else None, "ab" * int(rng.integers(0, 3))) for c in range(3000, 3300) for t in range(int(rng.integers(1, 7)))]
    turns += [(7, t, "user", "a long talk") for t in range(150)] + [(8, t, "user", "a long talk") for t in range(151)]
    members = [*range(2900, 3010)]
    expected = brute_force(turns, members)
    assert found(spark, turns, members) == expected
    # Ranges of about one string each: nearly all nodes are shared between ranges.
    assert found(spark, turns, members, tree_bytes=200) == expected


def test_odd_turns(spark):
    # Made up for the test.
    turns = [(1, None, None, None), (1, 0, "user", "x" * 200_000), (2, 0, None, ""), (2, 0, None, ""), (3, 2, "user", "ä𝄞"), (3, 1, "user", "b"), (-4, 5, "u", "serb")]
    assert found(spark, turns) == brute_force(turns)
    extra = [(*t, i) for i, t in enumerate(turns)] + [(None, 1, "user", "no conversation", 9)]
    assert found(spark, extra) == brute_force(turns)
    assert found(spark, []) == {}


def test_layouts_grow_and_keep_every_child():
    branches = turntree._Branches()
    order = np.random.default_rng(6).permutation(256).tolist()
    for i, byte in enumerate(order):
        branches.put(byte, turntree._Node(bytes([byte]), 1, 1, i))
        branches.put(byte, branches.get(byte))
        assert [branches.get(b).key[0] for b in order[: i + 1]] == order[: i + 1]
        assert all(branches.get(b) is None for b in order[i + 1 :])
    assert sum(1 for _ in branches) == 256
