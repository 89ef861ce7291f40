"""Near copies by SimHash: documents whose 64-bit fingerprints differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import components
from .rows import free_names, map_batches, partitions, row_key, stored

_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text as a signed 64-bit integer.

    ASCII letters are lower-cased and words are runs of characters other
    than ASCII white space.  Each shingle (repeats count) votes with the bits
    of its XXH64 hash; a bit is set if over half of the votes have it.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = iter([b" ".join(words)])
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64)
    columns = hashes.view(np.uint8).reshape(-1, 8)
    votes = np.concatenate([np.bincount(columns[:, i], minlength=256) @ _BITS for i in range(8)])
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4, row_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``row`` (the document's name as text), its ``id`` and its ``fingerprint``."""

    def make(batch: pa.RecordBatch) -> dict:
        prints = [fingerprint(t, shingle_words) for t in batch["text"].to_pylist()]
        return {"row": batch["row"], "id": batch["id"], "fingerprint": pa.array(prints, pa.int64())}

    slim = docs.select(row_key(row_id, text).alias("row"), F.col(row_id).cast("long").alias("id"), F.col(text).alias("text"))
    return map_batches(slim, make, "row string, id long, fingerprint long")


def links(prints: DataFrame, max_distance: int = 4, block: int = 20_000) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``max_distance`` bits.

    Two fingerprints that differ in d bits agree in at least 8 - d of their 8
    bytes.  An inverted index over every choice of 8 - d byte positions
    therefore brings together exactly the pairs with that many shared
    positional bytes; their bits are then compared.  A fingerprint is sent
    to a task once for several choices that have all but one byte in common, and
    listed under each of them only there.  Within an index entry only enough links
    to connect its members are returned, not every pair.
    Entries of more than ``block`` fingerprints are compared in pairs of
    blocks, each a task of its own.
    """
    shared = 8 - max_distance
    if not 1 <= shared <= 8:
        raise ValueError("the byte index needs a distance between 0 and 7 bits")
    choices = _choices(shared)
    masks = F.create_map(*(c for part, whole in choices.items() for c in (F.lit(part), F.array(*map(F.lit, whole)))))

    def entries(parts: DataFrame) -> DataFrame:
        each = parts.select("fingerprint", F.explode(masks[F.col("part")]).alias("mask"))
        return each.withColumn("bytes", F.col("fingerprint").bitwiseAND(F.col("mask")))

    parts = prints.select("fingerprint").distinct().select("fingerprint", F.explode(F.array(*map(F.lit, choices))).alias("part"))
    count = partitions(prints.sparkSession)
    spread = parts.repartition(count, "part", F.col("fingerprint").bitwiseAND(F.col("part")))
    found = stored(_compare(entries(spread), ["mask", "bytes"], max_distance, block), "simhash-links")
    long_entries = found.filter("b is null").select("mask", F.col("a").alias("bytes"), "size")
    result = found.filter("b is not null").select("a", "b")
    if not long_entries.isEmpty():
        pieces = F.ceil(F.col("size") / (block // 2)).cast("int")
        own = F.pmod(F.xxhash64("fingerprint"), pieces)
        blocks = entries(parts).join(long_entries, ["mask", "bytes"]).withColumn("own", own).withColumn(
            "other", F.explode(F.sequence(F.lit(0), pieces - 1))
        ).select("mask", "bytes", "fingerprint", F.least("own", "other").alias("lo"), F.greatest("own", "other").alias("hi"))
        keys = ["mask", "bytes", "lo", "hi"]
        rest = _compare(blocks.repartition(count, *keys), keys, max_distance, None)
        result = result.union(rest.select("a", "b"))
    return result.distinct()


def _choices(shared: int) -> dict[int, list[int]]:
    """Masks of every choice of ``shared`` of the 8 bytes, each listed once, under the
    mask of a part that it contains.  Parts are one byte smaller and cover many choices."""
    left = list(combinations(range(8), shared))
    parts = list(combinations(range(8), max(shared - 1, 1)))
    found = {}
    while left:
        part = max(parts, key=lambda p: sum(set(p) <= set(kept) for kept in left))
        found[_mask(part)] = [_mask(kept) for kept in left if set(part) <= set(kept)]
        left = [kept for kept in left if not set(part) <= set(kept)]
    return found


def _mask(kept: tuple[int, ...]) -> int:
    return int.from_bytes(bytes(255 if i in kept else 0 for i in range(8)), "little", signed=True)


def _compare(spread: DataFrame, keys: list[str], max_distance: int, block: int | None) -> DataFrame:
    """Connect the fingerprints of each entry, whose rows are in one partition; name entries
    longer than ``block`` by a row with their mask, bytes (as ``a``) and size instead."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            held = [np.concatenate(x) for x in zip(held, _columns(batch))] if held else _columns(batch)
            if len(held[0]):
                starts = _starts(held[:-1])
                cut = starts[-1]  # the last entry may go on in the next batch
                yield _links([x[:cut] for x in held], starts[:-1], max_distance, block)
                held = [x[cut:] for x in held]
        if held and len(held[0]):
            yield _links(held, _starts(held[:-1]), max_distance, block)

    def _columns(batch: pa.RecordBatch) -> list[np.ndarray]:
        return [batch[k].to_numpy(zero_copy_only=False) for k in [*keys, "fingerprint"]]

    return spread.sortWithinPartitions(*keys).select(*keys, "fingerprint").mapInArrow(run, "mask long, a long, b long, size long")


def _starts(keys: list[np.ndarray]) -> np.ndarray:
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    return np.flatnonzero(new)


def _links(columns: list[np.ndarray], starts: np.ndarray, max_distance: int, block: int | None) -> pa.RecordBatch:
    prints = columns[-1]
    ends = np.append(starts[1:], len(prints))
    sizes = ends - starts
    pairs = starts[sizes == 2]
    near = np.bitwise_count((prints[pairs] ^ prints[pairs + 1]).view(np.uint64)) <= max_distance if len(pairs) else np.zeros(0, bool)
    a, b, mask, size = [prints[pairs][near]], [prints[pairs + 1][near]], [], []
    long_a = []
    for i in np.flatnonzero(sizes > 2):
        if block and sizes[i] > block:
            mask.append(int(columns[0][starts[i]]))
            long_a.append(int(columns[1][starts[i]]))
            size.append(int(sizes[i]))
            continue
        x, y = connect(prints[starts[i] : ends[i]], max_distance)
        a.append(x)
        b.append(y)
    a, b = np.concatenate(a), np.concatenate(b)
    none = [None] * len(a)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(none + mask, pa.int64()),
            pa.array([*a.tolist(), *long_a], pa.int64()),
            pa.array([*b.tolist(), *([None] * len(long_a))], pa.int64()),
            pa.array(none + size, pa.int64()),
        ],
        ["mask", "a", "b", "size"],
    )


def connect(prints: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Fewest links that connect what is within ``max_distance`` bits, directly or in steps.

    Goes outwards from one fingerprint at a time and compares only with those
    not reached yet, so a dense group costs little more than one pass.
    """
    rest, a, b = prints, [prints[:0]], [prints[:0]]
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            near = np.bitwise_count((rest ^ at).view(np.uint64)) <= max_distance
            if near.any():
                new = rest[near]
                a.append(np.full(len(new), at))
                b.append(new)
                reached.extend(new)
                rest = rest[~near]
    return np.concatenate(a), np.concatenate(b)


def near_copies(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, row_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document: ``row``, ``id``, ``fingerprint``, ``component`` and ``component_id``.

    ``component_id`` is the least id among the documents reachable over
    fingerprints within ``max_distance`` bits; null if none of them has an id.
    Null and blank texts have fingerprint zero and are linked like any other.
    """
    prints = stored(fingerprints(docs, shingle_words, row_id, text), "simhash")
    roots = components(links(prints, max_distance))
    known = prints.groupBy("fingerprint").agg(F.min("id").alias("id"))
    rooted = known.join(roots, known["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "id", F.coalesce("root", "fingerprint").alias("root")
    )
    least = rooted.groupBy("root").agg(F.min("id").alias("component_id"))
    named = rooted.join(least, "root").select("fingerprint", F.col("root").alias("component"), "component_id")
    return prints.join(named, "fingerprint").select("row", "id", "fingerprint", "component", "component_id")


def keep_one(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, row_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents without their near copies: of each group the one with the least id stays.
    Ids are whole numbers.

    Rows that repeat an id count as one document.  A group without any id
    keeps the document with the least text digest.
    """
    copies = near_copies(docs, shingle_words, max_distance, row_id, text)
    least = F.min(F.struct(F.col("id").isNull(), "id", "row"))
    (name,) = free_names(docs, "kept")
    kept = copies.groupBy("component").agg(least.alias("best")).select(F.col("best.row").alias(name))
    named = docs.withColumn(name, row_key(row_id, text))
    return named.join(kept, name, "left_semi").dropDuplicates([name]).drop(name)
