"""Quality of texts by quadratic discriminant analysis of their statistics.

Each text is described by a few transformed statistics.  Good and bad texts
are modelled as one normal distribution each, with a covariance shrunk
towards a sphere, and a text's score follows from its density under both.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .rows import map_batches

_PIECE = 1 << 18
_STATISTICS = 13


@dataclass
class QualityModel:
    """For both classes the mean, the inverse Cholesky factor of the covariance, and the
    logarithm of the class's share over the factor's determinant."""

    means: np.ndarray
    factors: np.ndarray
    offsets: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of good quality for each row of statistics."""
        apart = np.einsum("cij,cnj->cni", self.factors, x - self.means[:, None])
        bad, good = self.offsets[:, None] - 0.5 * (apart**2).sum(axis=2)
        return 1 / (1 + np.exp(np.clip(bad - good, -500, 500)))


@cache
def _kinds() -> np.ndarray:
    """For each code point: 0 small or uncased letter, 1 capital, 2 digit, 3 space, 4 punctuation of prose, 5 anything else."""

    def kind(c: str) -> int:
        if c.isalpha():
            return int(c.isupper())
        return 2 if c.isdigit() else 3 if c.isspace() else 4 if c in ".,;:?'\"()-" else 5

    return np.fromiter(map(kind, map(chr, range(0x110000))), np.uint8, 0x110000)


def _pieces(text: str) -> Iterator[str]:
    """The text in pieces that end between words, or after a million characters without a space."""
    at = 0
    while at < len(text):
        end = at + _PIECE
        while end < len(text) and end < at + 4 * _PIECE and not text[end].isspace():
            end += 1
        yield text[at:end]
        at = end


def statistics(text: str | None) -> list[float]:
    """Size, word lengths and shares of characters, words and lines.

    Shares are taken as if the text went on with a little ordinary prose, so
    that those of short texts are not extreme; then the arcsine of their root
    evens out their spread.  A null text counts as empty.
    """
    text = text or ""
    kinds, counts, repeated, last = np.zeros(6, np.int64), Counter(), 0, None
    for piece in _pieces(text):
        kinds += np.bincount(_kinds()[np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), np.uint32)], minlength=6)
        words = piece.split()
        counts.update(words)
        repeated += sum(map(str.__eq__, words, [last or "", *words]))
        last = words[-1] if words else last
    small, capital, digit, space, point, other = kinds.tolist()
    n = sum(counts.values())
    lengths = Counter()
    for word, times in counts.items():
        lengths[len(word)] += times
    size = sum(k * times for k, times in lengths.items())
    spread = math.sqrt(max(0.0, sum(k * k * times for k, times in lengths.items()) / n - (size / n) ** 2)) if n else 0.0
    lines = text.split("\n")

    def share(part: int, whole: int, usual: float, extra: int = 20) -> float:
        return math.asin(math.sqrt(min(1.0, (part + usual * extra) / (whole + extra))))

    return [
        math.log1p(n),
        math.log((size + 100) / (n + 20)),
        math.log1p(spread),
        share(capital, small + capital, 0.03, 100),
        share(digit, len(text), 0.005, 100),
        share(point, len(text), 0.03, 100),
        share(other, len(text), 0.0, 100),
        share(space, len(text), 0.16, 100),
        share(sum(times for k, times in lengths.items() if k <= 3), n, 0.4),
        share(len(counts), n, 0.6),
        share(repeated, n, 0.0),
        share(max(counts.values(), default=0), n, 0.07),
        share(len(set(lines)), len(lines), 1.0),
    ]


def describe(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """``keep`` columns of ``docs`` with ``statistics`` of each whole text and its ``text_hash``."""
    slim = docs.select(*keep, F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("text_hash"), F.col(text).alias("statistics"))

    def make(batch: pa.RecordBatch) -> dict:
        rows = [statistics(t.as_py()) for t in batch["statistics"]]
        return {c: batch[c] for c in [*keep, "text_hash"]} | {"statistics": pa.array(rows, pa.list_(pa.float64()))}

    types = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in slim.schema[: len(keep)])
    return map_batches(slim, make, f"{types}text_hash long, statistics array<double>")


def fit(described: DataFrame, label: str = "quality") -> QualityModel:
    """Learn from all rows of ``described`` whose ``label`` is 0 or less (bad) or more (good).

    Copies of a text with one label count once, and rows without a label not at
    all.  Each covariance is shrunk the more, the fewer texts its class has.
    Without texts of both classes every score is the share of good ones, or a
    half without any.  Only sums over each class reach the driver.
    """
    d = _STATISTICS

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, d + 1, d + 1))
        for batch in batches:
            good = batch["good"].to_numpy(zero_copy_only=False).astype(bool)
            x = np.hstack([np.ones((len(good), 1)), batch["statistics"].flatten().to_numpy().reshape(-1, d)])
            for c in (0, 1):
                own = x[good == c]
                sums[c] += own.T @ own
        yield pa.RecordBatch.from_pydict({"at": np.arange(sums.size), "total": sums.ravel()})

    once = described.select((F.col(label) > 0).alias("good"), "text_hash", "statistics").filter("good is not null").dropDuplicates(["good", "text_hash"])
    sums = np.zeros(2 * (d + 1) ** 2)
    for at, total in once.select("good", "statistics").mapInArrow(tally, "at long, total double").groupBy("at").agg(F.sum("total")).collect():
        sums[at] = total
    sums = sums.reshape(2, d + 1, d + 1)
    n = sums[:, 0, 0]
    if not n.all():
        share = (n[1] + 1e-9) / (n.sum() + 2e-9)
        return QualityModel(np.zeros((2, d)), np.zeros((2, d, d)), np.log(np.clip([1 - share, share], 1e-9, 1)))
    both = sums.sum(axis=0) / n.sum()
    scale = np.sqrt(np.maximum(np.diag(both)[1:] - both[0, 1:] ** 2, 1e-6))
    means = sums[:, 0, 1:] / n[:, None]
    factors = []
    for c in (0, 1):
        own = (sums[c, 1:, 1:] / n[c] - np.outer(means[c], means[c])) / np.outer(scale, scale)
        shrink = d / (n[c] + d)
        own = (1 - shrink) * own + (shrink * np.trace(own) / d + 1e-3) * np.eye(d)
        factors.append(np.linalg.inv(np.linalg.cholesky(own)) / scale)
    factors = np.array(factors)
    return QualityModel(means, factors, np.log(n / n.sum()) + np.linalg.slogdet(factors)[1])


def predict(described: DataFrame, model: QualityModel, keep: list[str], threshold: float = 0.7) -> DataFrame:
    """``keep`` columns with ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``threshold`` on)."""
    slim = described.select(*keep, F.col("statistics").alias("score"))

    def make(batch: pa.RecordBatch) -> dict:
        scores = model.scores(batch["score"].flatten().to_numpy().reshape(-1, _STATISTICS))
        return {c: batch[c] for c in keep} | {"score": scores, "predicted": pa.array((scores >= threshold).astype(np.int32))}

    types = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in slim.schema[: len(keep)])
    return map_batches(slim, make, f"{types}score double, predicted int")
