"""Passages that repeat across documents, found with a sparse suffix array.

A suffix of each document is kept at content-selected (minimiser) positions
only: equal passages select equal positions.  Sorting the suffixes by their
first words brings copies next to each other, wherever they come from.  From
these neighbours, matches are extended to the left and right as far as runs
of the wanted length also occur in another document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .rows import map_batches, partitions, stored

_STEP, _GRAM = 20, 8
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


class _Hashes(dict):
    """Hash of each word, remembered."""

    def __missing__(self, word: str) -> int:
        self[word] = value = xxhash.xxh64_intdigest(word.encode())
        return value


class Windows:
    """Hashes of a text's runs of words, of any length at once."""

    def __init__(self):
        self._words = _Hashes()
        self._powers = self._inverse = np.ones(1, np.uint64)

    def load(self, text: str | None) -> int:
        """Take a text and return its number of words."""
        if len(self._words) > 400_000:
            self._words.clear()
        own = (text or "").split()
        if len(own) >= len(self._powers):
            steps = np.full(2 * len(own), _BASE, np.uint64), np.full(2 * len(own), _INVERSE, np.uint64)
            self._powers, self._inverse = (np.concatenate([[np.uint64(1)], np.cumprod(s)]) for s in steps)
        hashed = np.fromiter(map(self._words.__getitem__, own), np.uint64, len(own))
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashed * self._powers[: len(own)])])
        return len(own)

    def of(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Hash of the ``length`` words from each start on."""
        x = (self._sums[starts + length] - self._sums[starts]) * self._inverse[starts]
        x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        return x ^ (x >> np.uint64(29))


def minimisers(windows: Windows, n: int, length: int) -> np.ndarray:
    """Positions p such that every run of ``length`` words has one among its first ``_STEP`` words."""
    if n < length:
        return np.zeros(0, np.int64)
    grams = windows.of(np.arange(n - length + _STEP), _GRAM)
    return np.unique(np.lib.stride_tricks.sliding_window_view(grams, _STEP).argmin(axis=1) + np.arange(n - length + 1))


def repeated_passages(docs: DataFrame, length: int = 50, row_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Stretches of a document in which every word lies in a run of ``length``
    words that another document has too.

    Columns: ``doc`` (the document's id, or a hash of its text if it has none),
    ``start`` and ``end`` (in words, end exclusive) and ``first_doc``.  Each run
    counts for the least of the documents that have it, and a stretch joins only
    runs of one such document, so ``first_doc`` has all of its words; stretches
    of different ``first_doc`` may overlap.  Words are separated by white
    space.  Rows that repeat an id count as one document.  Null and short
    texts have no stretches.
    """
    if length < _STEP + _GRAM:
        raise ValueError(f"passages need at least {_STEP + _GRAM} words")
    doc = F.coalesce(F.col(row_id).cast("long"), F.xxhash64(F.col(text)))
    named = docs.select(doc.alias("doc"), F.col(text).alias("text"))
    reach = length - _STEP + 1  # words of a passage that follow its first minimiser at least

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = Windows()
        for batch in batches:
            docs_, keys, at = [], [], []
            for name, t in zip(batch["doc"].to_pylist(), batch["text"]):
                places = minimisers(windows, windows.load(t.as_py()), length)
                docs_.append(np.full(len(places), name, np.int64))
                keys.append(windows.of(places, reach).view(np.int64))
                at.append(places.astype(np.int32))
            if docs_:
                yield pa.RecordBatch.from_pydict({"key": np.concatenate(keys), "doc": np.concatenate(docs_), "at": np.concatenate(at)})

    array = stored(named.mapInArrow(suffixes, "key long, doc long, at int"), "suffixes")
    ordered = array.repartitionByRange(partitions(docs.sparkSession), "key", "doc", "at").sortWithinPartitions("key", "doc", "at")
    matched = ordered.mapInArrow(_with_neighbour, "doc long, at int").groupBy("doc").agg(F.collect_list("at").alias("at"))

    def runs(batch: pa.RecordBatch) -> dict:
        windows, starts, keys = Windows(), [], []
        for t, places in zip(batch["text"], batch["at"]):
            n = windows.load(t.as_py())
            near = (np.array(places.as_py())[:, None] - np.arange(_STEP)).ravel()
            own = np.unique(near[(near >= 0) & (near <= n - length)])
            starts.append(own.astype(np.int32))
            keys.append(windows.of(own, length).view(np.int64))
        return {"doc": batch["doc"], "start": pa.array(starts, pa.list_(pa.int32())), "key": pa.array(keys, pa.list_(pa.int64()))}

    candidates = stored(map_batches(named.join(matched, "doc"), runs, "doc long, start array<int>, key array<long>"), "passages")
    single = candidates.select("doc", F.explode(F.arrays_zip("start", "key")).alias("run")).select("doc", "run.start", "run.key")
    shared = single.groupBy("key").agg(F.min("doc").alias("first_doc"), F.max("doc").alias("last")).filter("first_doc < last").drop("last")
    # Written first, so that the join is free to split the runs of a very common passage.
    found = single.join(stored(shared, "shared-runs"), "key").select("doc", "start", "first_doc")
    # Starts at most ``length`` apart belong to one stretch; a document's own starts are bounded by its length.
    inside = Window.partitionBy("doc", "first_doc").orderBy("start")
    new = F.coalesce(F.col("start") > F.lag("start").over(inside) + length, F.lit(True)).cast("int")
    grouped = found.withColumn("new", new).withColumn("stretch", F.sum("new").over(inside))
    return grouped.groupBy("doc", "first_doc", "stretch").agg(F.min("start").alias("start"), (F.max("start") + length).alias("end")).select("doc", "start", "end", "first_doc")


def _with_neighbour(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Suffixes that begin like the one before or after them.

    The first and last of a partition may have their neighbour elsewhere and
    are kept; whether a run really repeats is decided later.
    """
    held: list[np.ndarray] | None = None
    first = True
    for batch in batches:
        now = [batch[c].to_numpy() for c in ("key", "doc", "at")]
        if not len(now[0]):
            continue
        # The last two rows of the batch before stay: one to be decided, one to compare it with.
        rows = [np.concatenate(x) for x in zip(held, now)] if held else now
        same = rows[0][1:] == rows[0][:-1]
        keep = np.append(same, False) | np.insert(same, 0, first)
        yield _picked(rows, keep, 0 if first else 1, len(keep) - 1)
        held = [x[-2:] for x in rows] if len(rows[0]) > 1 else [np.concatenate([x, x]) for x in rows]
        first = False
    if held:
        yield _picked(held, np.ones(2, bool), 1, 2)


def _picked(rows: list[np.ndarray], keep: np.ndarray, start: int, end: int) -> pa.RecordBatch:
    own = np.flatnonzero(keep[start:end]) + start
    return pa.RecordBatch.from_pydict({"doc": rows[1][own], "at": rows[2][own]})
