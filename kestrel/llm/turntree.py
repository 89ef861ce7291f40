"""Prefix tree of conversations: which openings they share, and what sharing saves.

Every turn gets an id of fixed width, so a conversation is a string of bytes
and its openings are the prefixes that end between turns.  The strings are
sorted into ranges; each range grows an adaptive radix tree, and the few
nodes that several ranges hold are added up afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .rows import partitions, stored

#: Bytes of a turn id, big-endian: 4 hold the text's length and 12 a digest of role and text.
_WIDTH = 16
_TREE_BYTES = 4 << 20
_NODES = (
    "part int, node binary, parent binary, conv_id long, depth long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_chars long, ends_sha256 string"
)


class _Branches:
    """Child nodes by their next byte, in a layout that grows with their number.

    Up to 16 children stand beside a list of their bytes, up to 48 behind a
    table of places, and more in a table of their own.
    """

    __slots__ = ("places", "nodes")

    def __init__(self):
        self.places: bytearray | None = bytearray()
        self.nodes: list[_Node | None] = []

    def _at(self, byte: int) -> int:
        if self.places is None:
            return byte
        return self.places.find(byte) if len(self.places) <= 16 else self.places[byte] - 1

    def get(self, byte: int) -> _Node | None:
        at = self._at(byte)
        return self.nodes[at] if at >= 0 else None

    def put(self, byte: int, node: _Node) -> None:
        at = self._at(byte)
        if at >= 0:
            self.nodes[at] = node
            return
        if len(self.nodes) == 16 and len(self.places) == 16:
            table = bytearray(256)
            for i, b in enumerate(self.places, 1):
                table[b] = i
            self.places = table
        elif len(self.nodes) == 48:
            self.nodes = [self.nodes[i - 1] if i else None for i in self.places]
            self.places = None
            self.nodes[byte] = node
            return
        self.nodes.append(node)
        if len(self.places) < 16:
            self.places.append(byte)
        else:
            self.places[byte] = len(self.nodes)

    def __iter__(self) -> Iterator[_Node]:
        return filter(None, self.nodes)


class _Node:
    """Where the strings that start with the first ``end`` bytes of ``key`` part or end."""

    __slots__ = ("key", "end", "n", "least", "ends", "branches")

    def __init__(self, key: bytes, end: int, n: int, least: int, ends: str | None = None):
        self.key, self.end, self.n, self.least, self.ends = key, end, n, least, ends
        self.branches = _Branches()


def _same_until(a: bytes, b: bytes, at: int, stop: int) -> int:
    """The first place from ``at`` on where the two differ, at most ``stop``."""
    while at < stop and a[at : at + _WIDTH] == b[at : at + _WIDTH]:
        at += _WIDTH
    while at < stop and a[at] == b[at]:
        at += 1
    return min(at, stop)


def insert(root: _Node, key: bytes, n: int, least: int, ends: str) -> None:
    """Add ``n`` conversations with the string ``key``; one node stands for each run
    of bytes without a fork, and is split where a new string leaves it."""
    node = root
    while True:
        node.n, node.least = node.n + n, min(node.least, least)
        if node.end == len(key):
            node.ends = ends
            return
        byte = key[node.end]
        child = node.branches.get(byte)
        if child is None:
            node.branches.put(byte, _Node(key, len(key), n, least, ends))
            return
        fork = _same_until(key, child.key, node.end, min(child.end, len(key)))
        if fork < child.end:
            upper = _Node(child.key, fork, child.n, child.least)
            upper.branches.put(child.key[fork], child)
            node.branches.put(byte, upper)
            child = upper
        node = child


class _Openings:
    """The prefixes of ``key``, up to ``turns`` turns long, that a neighbouring range has too."""

    def __init__(self, key: bytes, turns: int):
        self.key, self.turns, self.names = key, turns, []
        digest = hashlib.sha256()
        for depth in range(turns + 1):
            digest.update(key[max(0, depth - 1) * _WIDTH : depth * _WIDTH])
            self.names.append(digest.digest())


def tree_rows(part: int, root: _Node, before: _Openings, after: _Openings) -> dict[str, list]:
    """One row for each turn-aligned depth of the tree, with sums over its subtree.

    ``before`` are the openings shared with the range before this one, which
    counts them, and ``after`` those that the next range goes on with.  Such
    nodes are named in ``node``, and their counts are parts of a sum.
    """
    out = {name.split()[0]: [] for name in _NODES.split(", ")}
    above, leaf_at = [], []
    stack = [(root, -1, -1, before.turns >= 0, after.turns >= 0)]
    while stack:
        node, over, start, early, late = stack.pop()
        for depth in range(start // _WIDTH + 1, node.end // _WIDTH + 1):
            own = node.key[max(0, depth - 1) * _WIDTH : depth * _WIDTH]
            early = early and depth <= before.turns and before.key[max(0, depth - 1) * _WIDTH : depth * _WIDTH] == own
            late = late and depth <= after.turns and after.key[max(0, depth - 1) * _WIDTH : depth * _WIDTH] == own
            inner = over >= 0 and out["node"][over] is None
            out["part"].append(part)
            out["node"].append(before.names[depth] if early else after.names[depth] if late else None)
            out["parent"].append(out["node"][over] if over >= 0 else None)
            out["conv_id"].append(node.least)
            out["depth"].append(depth)
            out["parent_conv_id"].append(out["conv_id"][over] if inner else None)
            out["n_convs"].append(node.n)
            out["n_children"].append(0)
            out["n_leaves"].append(0)
            out["saved_chars"].append((node.n - (not early)) * int.from_bytes(own[:4], "big"))
            out["ends_sha256"].append(node.ends if depth * _WIDTH == node.end else None)
            above.append((over, not early))
            leaf_at.append(not late)
            over = len(above) - 1
        for child in node.branches:
            leaf_at[over] = False
            stack.append((child, over, node.end, early, late))
    children, leaves, saved = out["n_children"], out["n_leaves"], out["saved_chars"]
    inner_rows = {over for over, _ in above}
    for i in range(len(above) - 1, -1, -1):
        over, new = above[i]
        leaves[i] += leaf_at[i] and i not in inner_rows
        if over >= 0:
            children[over] += new
            leaves[over] += leaves[i]
            saved[over] += saved[i]
    return out


def nodes(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    tree_bytes: int = _TREE_BYTES,
    conv_id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """One row for each distinct opening of the conversations in ``turns``.

    Columns: ``conv_id`` (the least of the conversations that start this way)
    and ``depth`` (turns in the opening) name the node, ``parent_conv_id`` with
    ``depth - 1`` the one above; ``n_convs``, ``n_children``; ``n_leaves``
    (openings below that no conversation goes beyond); ``saved_chars``
    (characters that need not be processed again below, if every opening is
    processed once); ``ends_sha256`` (digest of the sorted, comma-joined ids
    of the conversations that consist of exactly this opening).

    Turns are ordered by ``turn``, nulls first and ties by their content, and
    repeated rows are turns of their own.  Null roles and texts count as empty.
    Rows without a conversation id, a whole number, are left out.
    ``conversations`` may name further ones, which have no turns and belong to
    the root.  No conversations make no nodes.  A task holds the ids of one
    conversation's turns at once (16 bytes each) and a tree over about
    ``tree_bytes`` of them; texts are read but never gathered.
    """
    who, what = (F.coalesce(F.col(c), F.lit("")) for c in (role, text))
    digest = F.sha2(F.concat(F.length(who).cast("string"), F.lit(":"), who, what), 256)
    turn_id = F.concat(F.lpad(F.hex(F.length(what)), 8, "0"), F.substring(digest, 1, 2 * (_WIDTH - 4)))
    ids = turns.select(F.col(conv_id).cast("long").alias("conv_id"), F.struct(F.col(turn).alias("turn"), turn_id.alias("id")).alias("at"))
    if conversations is not None:
        none = F.struct(F.lit(None).cast(turns.schema[turn].dataType).alias("turn"), F.lit("").alias("id"))
        ids = ids.unionByName(conversations.select(F.col(conv_id).cast("long").alias("conv_id"), none.alias("at")))
    line = F.array_join(F.sort_array(F.collect_list("at"))["id"], "")
    paths = stored(ids.filter("conv_id is not null").groupBy("conv_id").agg(F.unhex(line).alias("path")), "turn-paths")

    spark = turns.sparkSession
    size = paths.agg(F.sum(F.length("path") + _WIDTH)).first()[0] or 0
    count = max(partitions(spark), -(-size // tree_bytes))
    # Equal conversations travel as lists of up to 1,024 ids, however many there are.
    lists = paths.groupBy("path", F.expr("conv_id div 1024").alias("chunk")).agg(
        F.count("*").alias("n"),
        F.min("conv_id").alias("least"),
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"),
    )
    ranged = stored(lists.repartitionByRange(count, "path").withColumn("part", F.spark_partition_id()), "turn-ranges")
    shared = _shared_turns(ranged)

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*(b[c].to_pylist() for c in ("part", "path", "n", "least", "ids"))))
        for part, own in groupby(rows, itemgetter(0)):
            root, first, key = None, b"", b""
            for key, equal in groupby(own, itemgetter(1)):
                n, least, ends = 0, None, hashlib.sha256()
                for _, _, some, low, listed in equal:
                    ends.update(("," if n else "").encode() + listed.encode())
                    n, least = n + some, low if least is None else min(least, low)
                if root is None:
                    root, first = _Node(b"", 0, 0, least), key
                insert(root, key, n, least, ends.hexdigest())
            before, after = shared[part]
            columns = tree_rows(part, root, _Openings(first, before), _Openings(key, after))
            yield pa.RecordBatch.from_arrays([pa.array(v, _ARROW[k]) for k, v in columns.items()], list(columns))

    spread = ranged.repartition(count, "part").sortWithinPartitions("part", "path", "chunk")
    return _joined(stored(spread.mapInArrow(grow, _NODES), "turn-nodes"))


_ARROW = {n: {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "string": pa.string()}[t] for n, t in map(str.split, _NODES.split(", "))}


def _shared_turns(ranged: DataFrame) -> dict[int, tuple[int, int]]:
    """For each range, how many turns its first string shares with the range before
    and its last one with the range after; -1 where there is none.

    Two strings of each range reach the driver.
    """
    ends = ranged.groupBy("part").agg(F.min("path"), F.max("path")).orderBy("part").collect()
    common = [-1, *(_same_until(a[2], b[1], 0, min(len(a[2]), len(b[1]))) // _WIDTH for a, b in zip(ends, ends[1:])), -1]
    return {row[0]: (common[i], common[i + 1]) for i, row in enumerate(ends)}


def _joined(found: DataFrame) -> DataFrame:
    """Add up the nodes that several ranges hold, and name their children's parents."""
    split = found.filter("node is not null")
    # Each range gets the least id of its own shared nodes, so that no join key is common to all.
    least = split.groupBy("node").agg(F.min("conv_id").alias("over_id")).join(split.select("part", "node"), "node")
    least = least.withColumnRenamed("node", "parent")
    below = found.filter("parent is not null").join(least, ["part", "parent"]).withColumn("parent_conv_id", F.col("over_id")).drop("over_id")
    rows = found.filter("parent is null").unionByName(below)
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars", "ends_sha256"]
    sums = [F.sum(c).alias(c) for c in columns[3:7]]
    whole = rows.filter("node is not null").groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent_conv_id").alias("parent_conv_id"), *sums, F.max("ends_sha256").alias("ends_sha256")
    )
    nothing = F.lit(hashlib.sha256().hexdigest())
    return rows.filter("node is null").select(columns).unionByName(whole.select(columns)).withColumn("ends_sha256", F.coalesce("ends_sha256", nothing))
