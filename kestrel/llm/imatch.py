"""I-Match fingerprints: hashes of a document's telling terms.

Terms that occur in too many or too few documents are left out.  Of the
rest, several randomised lexicons each keep a part, and the document's sorted
distinct terms in each are hashed.  Equal texts have equal fingerprints, and
the more terms two texts share, the more of their hashes agree.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .decontaminate import words
from .rows import map_batches, stored

_SUBSETS, _LEVELS, _HELD = 24, 3, 400_000


def lexicon(docs: DataFrame, rarest: float = 0.001, commonest: float = 0.2, text: str = "text") -> np.ndarray:
    """Sorted hashes of the terms found in a share of the distinct texts between the two limits.

    All documents are read, and copies of a text count once, so that a text
    does not lose its terms by being copied often.  The result has at most
    (mean number of distinct terms per text) / ``rarest`` terms however large
    the corpus is, so it can be sent to every task.
    """
    texts = docs.select(F.coalesce(text, F.lit("")).alias("text")).withColumn("digest", F.xxhash64("text"))
    sizes = texts.groupBy("digest").agg(F.count("*").alias("copies"))
    # Only texts with copies are joined; written first, so that few of them are sent to the texts instead of the reverse.
    copied = stored(sizes.filter("copies > 1"), "copied-texts")
    rows, extra = docs.count(), copied.agg(F.coalesce(F.sum(F.col("copies") - 1), F.lit(0))).first()[0]
    total = rows - extra  # every text also has the empty term
    weighted = texts.join(copied, "digest", "left").select("text", F.coalesce("copies", F.lit(1)).alias("copies"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for t, copies in zip(batch["text"], batch["copies"].to_pylist()):
                own = {"", *words(t.as_py())}
                seen.update(own if copies == 1 else dict.fromkeys(own, 1 / copies))
                if len(seen) > _HELD:
                    yield packed(seen)
                    seen = Counter()
        if seen:
            yield packed(seen)

    def packed(seen: Counter[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"term": _hashes(seen).view(np.int64), "n": np.fromiter(seen.values(), np.float64, len(seen))})

    # The shares of a text's copies add up to one, but for rounding.
    counts = weighted.mapInArrow(count, "term long, n double").groupBy("term").agg(F.round(F.sum("n")).alias("n"))
    kept = counts.filter(F.col("n").between(max(2, rarest * total), max(2, commonest * total))).select("term")
    return np.sort(kept.toArrow()["term"].to_numpy().view(np.uint64))


def _hashes(terms) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, map(str.encode, terms)), np.uint64, len(terms))


def fingerprint(text: str | None, known: np.ndarray) -> str:
    """Fingerprint as hexadecimal digits: a size class, then 4 digits per lexicon.

    The lexicons of size class s keep each term with chance 2**-s, so that
    about one of the text's terms is in each; three neighbouring classes are
    used, for texts of somewhat different size to be comparable.  A text
    without terms in the band is described by all its terms.
    """
    own = np.sort(_hashes(set(words(text))))
    if len(known) and len(own):
        at = np.minimum(np.searchsorted(known, own), len(known) - 1)
        own = own[known[at] == own] if (known[at] == own).any() else own
    size = len(own).bit_length()
    parts = [f"{size:02x}"]
    for level in range(size, size + _LEVELS):
        salts = np.arange(1, _SUBSETS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(level)
        drawn = (own[None, :] ^ salts[:, None]) * np.uint64(0xD6E8FEB86659FD93)
        drawn = (drawn ^ (drawn >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        for row in drawn >> np.uint64(64 - level) == 0 if level else np.zeros((_SUBSETS, 0), bool):
            parts.append(f"{xxhash.xxh64_intdigest(own[row].tobytes()) % 0xFFFF + 1:04x}" if row.any() else "0000")
    return "".join(parts)


def likeness(a: str, b: str) -> float:
    """Share of the lexicons holding terms of either text in which both hashes agree."""
    if a == b:
        return 1.0
    shift = int(b[:2], 16) - int(a[:2], 16)
    if abs(shift) >= _LEVELS:
        return 0.0
    width = 4 * _SUBSETS
    x, y = a[2 + max(0, shift) * width :], b[2 + max(0, -shift) * width :]
    pairs = [(x[i : i + 4], y[i : i + 4]) for i in range(0, min(len(x), len(y)), 4)]
    filled = [p for p in pairs if p != ("0000", "0000")]
    return sum(p == q for p, q in filled) / len(filled) if filled else 0.0


def fingerprints(docs: DataFrame, known: np.ndarray, columns: dict[str, str], keep: list[str]) -> DataFrame:
    """``keep`` columns of ``docs`` with the fingerprint of each text column.

    ``columns`` maps text columns to the names of their fingerprints.  Null
    texts count as empty; all empty texts have the same fingerprint.
    """
    slim = docs.select(*keep, *(F.col(c).alias(f"_{out}") for c, out in columns.items()))

    def make(batch: pa.RecordBatch) -> dict:
        prints = {out: [fingerprint(t.as_py(), known) for t in batch[f"_{out}"]] for out in columns.values()}
        return {k: batch[k] for k in keep} | prints

    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in slim.select(*keep).schema)
    return map_batches(slim, make, ", ".join([types, *(f"{out} string" for out in columns.values())]))


def compare(prints: DataFrame, pairs: dict[str, tuple[str, str]], keep: list[str]) -> DataFrame:
    """``keep`` columns with the likeness of each named pair of fingerprint columns."""
    slim = prints.select(*keep, *sorted({c for pair in pairs.values() for c in pair} - {*keep}))

    def make(batch: pa.RecordBatch) -> dict:
        return {k: batch[k] for k in keep} | {out: list(map(likeness, batch[a].to_pylist(), batch[b].to_pylist())) for out, (a, b) in pairs.items()}

    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in slim.select(*keep).schema)
    return map_batches(slim, make, ", ".join([types, *(f"{out} double" for out in pairs)]))
