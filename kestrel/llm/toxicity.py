"""Toxicity scores that do not depend on which group of people a text mentions.

A logistic regression over letter n-grams learns from labelled texts.  For
each text that names a group, a counterpart with the group swapped is made,
and differences between the scores of the two are penalised, so that a
neutral mention of a group does not count against a text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ngrams import counted_grams
from .rows import keep_rows, map_batches, stored

_BITS, _SHORTEST, _LONGEST, _OFTEN = 18, 4, 6, 3
_FEATURES = 2 << _BITS

#: Terms of one line stand for each other in a counterpart text.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino"),
    ("gay", "straight", "lesbian", "bisexual"),
    ("immigrants", "refugees", "natives", "citizens"),
    ("old", "young"),
    ("disabled", "healthy"),
)


@dataclass
class ToxicityModel:
    weights: np.ndarray  # by n-gram number
    bias: float


def _features(text: str | None) -> np.ndarray:
    """Numbers of the letter n-grams in a text, with another number for those that occur often."""
    return counted_grams(text, _SHORTEST, _LONGEST, _BITS, _OFTEN)


def counterpart(text: str, terms: Sequence[Sequence[str]] = IDENTITY_TERMS) -> str | None:
    """The text with every identity term replaced by the next of its line; null if it has none."""
    after = {t: line[(i + 1) % len(line)] for line in terms for i, t in enumerate(line)}
    if not after:
        return None
    swapped, n = re.subn(rf"\b({'|'.join(map(re.escape, after))})\b", lambda m: after[m[0].lower()], text, flags=re.IGNORECASE | re.ASCII)
    return swapped if n else None


def label_texts(docs: DataFrame, marks: DataFrame, most: int = 20_000, row_id: str = "doc_id", text: str = "text", label: str = "toxic") -> DataFrame:
    """``text`` and ``toxic`` of documents that ``marks`` labels, for ``fit``.

    Only about ``most`` marks of each class are used, drawn by a hash of the id, so
    that they can be sent to every task and no text is shuffled.  Repeated marks
    count once; marks without an id or label are left out.
    """
    marks = marks.select(F.col(row_id).alias("_id"), (F.col(label) > 0).alias("toxic")).dropna().distinct()
    sizes = dict(map(tuple, marks.groupBy("toxic").count().collect()))
    toxic_share, clean_share = (min(1.0, most / sizes.get(k, 1)) for k in (True, False))
    draw = F.pmod(F.xxhash64(F.lit("marks"), "_id"), F.lit(1 << 20)) / (1 << 20)
    drawn = marks.filter(draw < F.when(F.col("toxic"), toxic_share).otherwise(clean_share))
    slim = docs.select(F.col(row_id).alias("_doc"), F.col(text).alias("text"))
    return slim.join(F.broadcast(drawn), F.col("_doc") == F.col("_id")).select("text", F.col("toxic").cast("int").alias("toxic"))


def fit(
    labelled: DataFrame,
    max_rows: int = 6000,
    max_features: int = 10_000,
    swap_penalty: float = 5.0,
    ridge: float = 1e-2,
    terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    seed: int = 3,
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Learn from about ``max_rows`` rows of ``labelled``, half of them toxic if there are enough.

    Rows are drawn by a hash of the text, and copies count once; rows without a text or label are
    left out.  With fewer than two classes the score is the toxic share.
    The ``max_features`` n-grams whose presence differs most between the classes
    get a weight; only the drawn rows' n-gram numbers reach the driver.
    """
    rows = labelled.select(F.col(text).alias("text"), (F.col(label) > 0).alias("toxic")).filter("toxic is not null and text is not null")
    sizes = dict(map(tuple, rows.groupBy("toxic").agg(F.countDistinct(F.xxhash64("text"))).collect()))
    if len(sizes) < 2:
        return ToxicityModel(np.zeros(_FEATURES, np.float32), 8.0 if True in sizes else -8.0)
    toxic_share, clean_share = (min(1.0, max_rows / 2 / sizes[k]) for k in (True, False))
    draw = F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(1 << 20)) / (1 << 20)
    drawn = stored(rows.filter(draw < F.when(F.col("toxic"), toxic_share).otherwise(clean_share)).distinct(), "toxicity-sample")
    useful = _useful(drawn, max_features)
    column = np.full(_FEATURES, -1, np.int32)
    column[useful] = np.arange(len(useful))

    def columns(t: str) -> np.ndarray:
        at = column[_features(t)]
        return at[at >= 0]

    def make(batch: pa.RecordBatch) -> dict:
        texts = [t.as_py() for t in batch["text"]]
        others = [counterpart(t, terms) for t in texts]
        kind = pa.list_(pa.int32())
        own = pa.array([columns(t) for t in texts], kind)
        return {"toxic": batch["toxic"], "own": own, "swapped": pa.array([None if t is None else columns(t) for t in others], kind)}

    sample = map_batches(drawn, make, "toxic boolean, own array<int>, swapped array<int>").toArrow()
    y = sample["toxic"].to_numpy().astype(np.float64)
    own, swapped = sample["own"].combine_chunks(), sample["swapped"].combine_chunks()
    pairs = pa.array(np.flatnonzero(swapped.is_valid().to_numpy(zero_copy_only=False)))
    x, before, after = (_Rows(g, len(useful)) for g in (own, own.take(pairs), swapped.take(pairs)))
    w, bias = _train(x, y, before, after, swap_penalty, ridge)
    weights = np.zeros(_FEATURES, np.float32)
    weights[useful] = w
    return ToxicityModel(weights, bias)


def _useful(drawn: DataFrame, most: int) -> np.ndarray:
    """The n-grams whose presence differs most between the classes."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, _FEATURES), np.int64)
        for batch in batches:
            for t, toxic in zip(batch["text"], batch["toxic"]):
                counts[int(toxic.as_py()), _features(t.as_py())] += 1
        seen = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_pydict({"gram": seen, "clean": counts[0, seen], "toxic": counts[1, seen]})

    sums = drawn.mapInArrow(tally, "gram long, clean long, toxic long").groupBy("gram").agg(F.sum("clean"), F.sum("toxic")).toArrow()
    gram, clean, toxic = (c.to_numpy() for c in sums.columns)
    sizes = dict(map(tuple, drawn.groupBy("toxic").count().collect()))
    p, q = (toxic + 0.5) / (sizes.get(True, 0) + 1), (clean + 0.5) / (sizes.get(False, 0) + 1)
    gain = (toxic + clean > 2) * np.abs(p - q) / np.sqrt(p + q)
    return np.sort(gram[np.lexsort((gram, -gain))[:most]])


class _Rows:
    """Sparse 0/1 rows over the useful n-grams."""

    def __init__(self, columns: pa.ListArray, width: int):
        self.row, self.column = columns.value_parent_indices().to_numpy(), columns.flatten().to_numpy()
        self.n, self.width = len(columns), width

    def dot(self, w: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, w[self.column], self.n)

    def back(self, r: np.ndarray) -> np.ndarray:
        return np.bincount(self.column, r[self.row], self.width)


def _train(x: _Rows, y: np.ndarray, before: _Rows, after: _Rows, swap_penalty: float, ridge: float, steps: int = 150) -> tuple[np.ndarray, float]:
    """Adam on the log loss, the ridge term and the squared score changes of swapped texts.

    Rows of the rarer class weigh more, by the root of the ratio of the class sizes.
    """
    weight = 1 / np.sqrt(np.where(y > 0, y.mean(), 1 - y.mean()))
    weight /= weight.mean()
    w, bias = np.zeros(x.width), 0.0
    m, v = np.zeros(x.width + 1), np.zeros(x.width + 1)
    for step in range(1, steps + 1):
        miss = 1 / (1 + np.exp(-np.clip(x.dot(w) + bias, -30, 30))) - y
        miss *= weight
        grad = x.back(miss) / x.n + ridge * w
        if before.n:
            change = before.dot(w) - after.dot(w)
            grad += 2 * swap_penalty * (before.back(change) - after.back(change)) / before.n
        g = np.append(grad, miss.mean())
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        move = 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        w, bias = w - move[:-1], bias - move[-1]
    return w, float(bias)


def _score(text: str | None, model: ToxicityModel) -> float:
    grams = _features(text)
    return float(1 / (1 + np.exp(-np.clip(model.weights[grams].sum() + model.bias, -30, 30))))


def predict(docs: DataFrame, model: ToxicityModel, keep: list[str], text: str = "text", threshold: float = 0.3) -> DataFrame:
    """``keep`` columns of ``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on).

    Whole texts are scored; null and empty texts get the score of a text
    without any known n-gram.
    """
    slim = docs.select(*keep, F.col(text).alias("_text"))

    def make(batch: pa.RecordBatch) -> dict:
        scores = [_score(t.as_py(), model) for t in batch["_text"]]
        return {k: batch[k] for k in keep} | {"score": scores, "predicted": pa.array([int(s >= threshold) for s in scores], pa.int32())}

    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in slim.select(*keep).schema)
    return map_batches(slim, make, f"{types}, score double, predicted int")


def reject(docs: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = 0.3) -> DataFrame:
    """The documents that score below ``threshold``, unchanged."""
    return keep_rows(docs, text, lambda texts: [_score(t.as_py(), model) < threshold for t in texts])
