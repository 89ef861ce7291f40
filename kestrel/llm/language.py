"""Language identification with a string kernel.

Two texts are as alike as the share of distinct letter n-grams, of one to
four letters, that both contain (a blended-spectrum presence kernel).  The
kernel is approximated from a few landmark texts (Nyström), and one ridge
regression per language is fitted on it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ngrams import letter_grams
from .rows import map_batches

_BITS, _LONGEST, _BATCH = 16, 4, 64
UNKNOWN = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # n-gram number x language


def _presence(grams: list[np.ndarray]) -> np.ndarray:
    """One row per text: 1 / sqrt(number of its n-grams) for each that it has."""
    out = np.zeros((len(grams), 1 << _BITS), np.float32)
    for row, own in zip(out, grams):
        row[own] = 1 / np.sqrt(max(1, len(own)))
    return out


def fit(labelled: DataFrame, max_rows: int = 1600, landmarks: int = 256, ridge: float = 1e-2, seed: int = 5, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn the languages of ``labelled`` from about ``max_rows`` of its rows, or 8 per language if that is more.

    The rows are drawn by a hash of the text, in equal shares per language,
    so that equal tables give equal models, and copies count once; rows without a language or
    letters are left out.  Only the drawn rows' n-gram numbers reach the
    driver, where the model is fitted.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).cast("string").alias("lang")).filter("lang is not null and text is not null")
    sizes = dict(map(tuple, rows.groupBy("lang").agg(F.countDistinct(F.xxhash64("text")).alias("count")).collect()))
    if not sizes:
        return LanguageModel([], np.zeros((1 << _BITS, 0), np.float32))
    each = max(8, max_rows / len(sizes))
    share = F.create_map(*(x for k, n in sizes.items() for x in (F.lit(k), F.lit(min(1.0, each / n)))))
    drawn = rows.filter(F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)).distinct()

    def make(batch: pa.RecordBatch) -> dict:
        grams = [letter_grams(t, 1, _LONGEST, _BITS) for t in batch["text"].to_pylist()]
        return {"lang": batch["lang"], "grams": pa.array(grams, pa.list_(pa.int32()))}

    sample = sorted(((r["lang"], r["grams"]) for r in map_batches(drawn, make, "lang string, grams array<int>").toLocalIterator() if r["grams"]), key=lambda x: (x[0], len(x[1]), x[1]))
    sample = [(k, np.array(g, np.int32)) for k, g in sample]
    languages = sorted({k for k, _ in sample})
    order = np.random.default_rng(seed).permutation(len(sample))[:landmarks]
    marks = _presence([sample[i][1] for i in order])
    # Nyström features of the sample: K(sample, marks) K(marks, marks)^(-1/2)
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    good = values > 1e-6 * values.max(initial=0)
    root = vectors[:, good] / np.sqrt(values[good])
    kernel = np.concatenate([_presence([g for _, g in sample[i : i + _BATCH]]) @ marks.T for i in range(0, len(sample), _BATCH)])
    features = kernel @ root
    wanted = np.array([[1.0 if k == own else -1.0 for k in languages] for own, _ in sample])
    fitted = np.linalg.solve(features.T @ features + ridge * len(sample) * np.eye(features.shape[1]) / 100, features.T @ wanted)
    # Kernel and regression are both linear in the presence rows, so they become one matrix.
    return LanguageModel(languages, (marks.T @ (root @ fitted)).astype(np.float32))


def predict(docs: DataFrame, model: LanguageModel, keep: list[str], text: str = "text") -> DataFrame:
    """``keep`` columns of ``docs`` with ``lang_pred`` and its ``score`` from 0 to 1.

    Whole texts are scored, in batches, as a product of their n-gram rows and
    the model's matrix.  A null text or one without letters gets ``und`` and
    score 0, as does every text if the model knows no language.
    """
    slim = docs.select(*keep, F.col(text).alias("_text"))

    def make(batch: pa.RecordBatch) -> dict:
        languages, weights = model.languages, model.weights
        texts, names, scores = batch["_text"], [], []
        for start in range(0, len(texts), _BATCH):
            grams = [letter_grams(t.as_py(), 1, _LONGEST, _BITS) for t in texts[start : start + _BATCH]]
            margins = _presence(grams) @ weights
            for own, row in zip(grams, margins):
                if not len(own) or not languages:
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                best = int(row.argmax())
                names.append(languages[best])
                scores.append(float(np.clip((row[best] + 1) / 2, 0, 1)))
        return {k: batch[k] for k in keep} | {"lang_pred": names, "score": scores}

    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in slim.select(*keep).schema)
    return map_batches(slim, make, f"{types}, lang_pred string, score double")
