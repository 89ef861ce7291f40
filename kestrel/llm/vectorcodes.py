"""Short codes for vectors: each part of a vector becomes the number of a codebook entry.

The nearest entry is found by grid cells.  A cell remembers the entries that
could be nearest to some point in its box; all others are farther from every
point of the box than one of these is at most.  Only the remembered entries
are compared with a part, which gives the same codes as comparing all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .rows import map_batches, stored

#: Components are held to this bound, so that no sum of squares passes 63 bits.
_MOST = 1 << 24
_REMEMBERED = 1 << 16


class CellCache:
    """Finds the nearest of ``entries`` for many points, cell by cell of a grid.

    Points and entries are rows of whole numbers; a cell is ``1 << bits`` wide.
    """

    def __init__(self, entries: np.ndarray, bits: int = 4):
        self.entries, self.bits = entries, bits
        self._near: dict[bytes, np.ndarray] = {}
        self._mix = np.random.default_rng(1).integers(1, 1 << 62, entries.shape[1]) | 1

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of and squared distance to each point's nearest entry; the lower number wins ties."""
        cells = points >> self.bits
        _, first, of = np.unique(cells @ self._mix, return_index=True, return_inverse=True)
        if not np.array_equal(cells[first][of], cells):  # two cells with one hash
            _, first, of = np.unique(cells, axis=0, return_index=True, return_inverse=True)
            of = of.ravel()
        near = self._candidates(cells[first])
        sizes = np.fromiter(map(len, near), np.int64, len(near))
        counts = sizes[of]
        begin = np.cumsum(counts) - counts
        # The candidates of all points in one row, each point's beside each other.
        shift = np.repeat((np.cumsum(sizes) - sizes)[of] - begin, counts)
        entry = np.concatenate(near)[np.arange(len(shift)) + shift]
        gap = np.repeat(points, counts, axis=0) - self.entries[entry]
        best = np.minimum.reduceat(np.einsum("ij,ij->i", gap, gap) * len(self.entries) + entry, begin)
        return best % len(self.entries), best // len(self.entries)

    def _candidates(self, cells: np.ndarray) -> list[np.ndarray]:
        names = [c.tobytes() for c in cells]
        new = [i for i, name in enumerate(names) if name not in self._near]
        if len(self._near) + len(new) > _REMEMBERED:
            self._near, new = {}, range(len(names))
        for some in np.array_split(np.array(new, np.int64), len(new) // 4096 + 1):
            low = (cells[some] << self.bits)[:, None]
            below, above = low - self.entries, self.entries - (low + (1 << self.bits) - 1)
            least = np.maximum(np.maximum(below, above), 0)
            most = np.maximum(np.abs(below), np.abs(above))
            open_ = (least**2).sum(axis=2) <= (most**2).sum(axis=2).min(axis=1, keepdims=True)
            self._near.update((names[i], np.flatnonzero(row)) for i, row in zip(some, open_))
        return [self._near[name] for name in names]


def whole_vectors(vectors: DataFrame, keep: list[str], vector: str = "embedding", scale: int = 256) -> DataFrame:
    """``keep`` columns and ``whole``: each component times ``scale``, rounded down, as 32-bit integers.

    Null and empty vectors and those with a null or non-finite component are
    left out.  Results beyond 2**24 in size are held to that bound.
    """

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(len(keep))
            flat = np.asarray(column.flatten().to_numpy(zero_copy_only=False), float)
            sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy()
            ends = np.cumsum(sizes)
            bad = np.concatenate([[0], np.cumsum(~np.isfinite(flat))])
            good = (sizes > 0) & (bad[ends] == bad[ends - sizes])
            whole = np.clip(np.floor(np.nan_to_num(flat) * scale), -_MOST, _MOST).astype("<i4")
            rows = [whole[end - n : end].tobytes() for n, end in zip(sizes[good], ends[good])]
            kept = [batch.column(i).filter(pa.array(good)) for i in range(len(keep))]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(rows, pa.binary())], [*keep, "whole"])

    slim = vectors.select(*keep, F.col(vector).cast("array<double>").alias("whole"))
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in slim.schema[: len(keep)])
    return slim.mapInArrow(make, f"{types}{', ' if keep else ''}whole binary")


def _parts(column: pa.Array, parts: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<i4").astype(np.int64).reshape(len(column), parts, -1)


def fit(whole: DataFrame, row_id: str, parts: int = 16, entries: int = 64, rounds: int = 2) -> np.ndarray:
    """Codebooks for ``parts`` equal parts, as an array of part, entry and component.

    They start as the parts of the ``entries`` vectors with the least ids, all
    if there are fewer.  Each round assigns every vector's parts to their
    nearest entries and moves each entry to the mean of its parts, rounded
    down; entries without parts stay.  Vectors that are not as long as the one
    with the least id take no part.
    """
    if not 1 <= entries <= 256:
        raise ValueError("codes of one byte number between 1 and 256 entries")
    first = whole.filter(F.col(row_id).isNotNull()).orderBy(row_id, "whole").limit(1).select("whole").collect()
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    size = len(first[0][0])
    if size % (4 * parts):
        raise ValueError(f"vectors of {size // 4} components do not make {parts} equal parts")
    whole = whole.filter(F.length("whole") == size)
    start = whole.filter(F.col(row_id).isNotNull()).orderBy(row_id, "whole").limit(entries).select("whole").toArrow()
    books = _parts(start["whole"], parts).swapaxes(0, 1).copy()
    width = books.shape[2]
    names = [f"s{i}" for i in range(width)]

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        caches = [CellCache(book) for book in books]
        totals = np.zeros((width + 1, *books.shape[:2]), np.int64)
        for batch in batches:
            if batch.num_rows:
                points = _parts(batch["whole"], parts)
                for i, cache in enumerate(caches):
                    own, _ = cache.nearest(points[:, i])
                    totals[0, i] += np.bincount(own, minlength=books.shape[1])
                    for j in range(width):
                        totals[j + 1, i] += np.bincount(own, points[:, i, j], books.shape[1]).astype(np.int64)
        part, entry = np.nonzero(totals[0])
        columns = [part, entry, *totals[:, part, entry]]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["part", "entry", "n", *names])

    for _ in range(rounds):
        found = whole.select("whole").mapInArrow(tally, f"part long, entry long, n long, {', '.join(f'{s} long' for s in names)}")
        sums = found.groupBy("part", "entry").agg(F.sum("n"), *(F.sum(s) for s in names)).toArrow()
        part, entry, n, *totals = (c.to_numpy() for c in sums.columns)
        books[part, entry] = np.stack(totals, axis=1) // n[:, None]
    return books


def encode(whole: DataFrame, books: np.ndarray, keep: list[str]) -> DataFrame:
    """``keep`` columns with ``code`` (two hex digits for each part) and ``error``
    (squared distances to the chosen entries); both are null for vectors that
    are not as long as those of the codebooks."""
    parts, entries, width = books.shape
    slim = whole.select(*keep, "whole")

    def make(batch: pa.RecordBatch) -> dict:
        fits = pc.equal(pc.binary_length(batch["whole"]), 4 * parts * width)
        points = _parts(batch["whole"].filter(fits), parts)
        codes, error = np.zeros((len(points), parts), np.uint8), np.zeros(len(points), np.int64)
        for i, cache in enumerate(_caches(books) if len(points) else ()):
            codes[:, i], distance = cache.nearest(points[:, i])
            error += distance
        at = pa.array(np.where(fits.to_numpy(zero_copy_only=False), np.cumsum(fits) - 1, -1))
        at = pc.if_else(fits, at, None)
        code = pa.array([c.tobytes().hex() for c in codes], pa.string())
        return {k: batch[k] for k in keep} | {"code": code.take(at), "error": pa.array(error).take(at)}

    types = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in slim.schema[: len(keep)])
    return map_batches(slim, make, f"{types}code string, error long")


_OPEN: dict[str, list[CellCache]] = {}


def _caches(books: np.ndarray) -> list[CellCache]:
    """One set of caches in a worker process, kept from batch to batch."""
    name = digest(books)
    if name not in _OPEN:
        _OPEN.clear()
        _OPEN[name] = [CellCache(book) for book in books]
    return _OPEN[name]


def digest(books: np.ndarray) -> str:
    """SHA-256 of all components in order, as comma-joined decimal numbers."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def with_group_error(coded: DataFrame, group: str) -> DataFrame:
    """``coded`` with ``<group>_error``: the error of all rows with an equal ``group``, nulls together.

    The sum is null where it passes 63 bits.
    """
    coded = stored(coded, "vector-codes")
    total = coded.groupBy(F.col(group).alias("of")).agg(F.try_sum("error").alias(f"{group}_error"))
    return coded.join(total, F.col(group).eqNullSafe(F.col("of"))).drop("of")
