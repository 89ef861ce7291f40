"""Finding benchmark items that leaked into a training corpus.

The benchmark's items form a BM25 inverted index that knows each word's
greatest weight in every block of items.  Every passage of every document is
a query; as in block-max WAND, blocks whose greatest weights cannot reach the
threshold are skipped.  What is retrieved is verified by its word shingles.
"""

from __future__ import annotations

import math
import pickle
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..workspace import fresh_dir
from .files import open_target, read_file
from .rows import keep_rows, map_batches

_WORD = re.compile(r"\w+")
_BLOCK = 4
_LIGHT = 0.4
_CELLS = 1 << 22


def words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def _shingles(own: list[str], n: int) -> set[tuple[str, ...]]:
    return {tuple(own[i : i + n]) for i in range(max(1, len(own) - n + 1))} if own else set()


class ItemIndex:
    """A bounded number of benchmark items, searchable by passages.

    A posting's weight is the word's BM25 weight in the item divided by the
    least score that a passage holding enough of the item's shingles can
    have.  So one threshold of 1 fits all items and loses no verified match.
    """

    def __init__(self, items: list[tuple[int, str | None, str | None]], shingle_words: int = 5, similarity: float = 0.8, k1: float = 1.2, b: float = 0.75):
        self.n, self.similarity = shingle_words, similarity
        texts = []
        for item, question, answer in items:
            q, a = words(question), words(answer)
            if q + a:
                # Without an answer of its own, the second half of the item's words stands for it.
                texts.append((item, q + a, len(q) if a else (len(q) + 1) // 2))
        self.items = texts
        mean = sum(len(t) for _, t, _ in texts) / max(1, len(texts))
        self.span = max((len(t) for _, t, _ in texts), default=1)
        df = Counter(w for _, t, _ in texts for w in set(t))
        self.weights: list[dict[str, float]] = []
        heavy: dict[str, list[tuple[int, float]]] = defaultdict(list)
        for i, (_, text, _) in enumerate(texts):
            norm = k1 * (1 - b + b * len(text) / mean)
            weight = {w: math.log(1 + (len(texts) - df[w] + 0.5) / (df[w] + 0.5)) * f * (k1 + 1) / (f + norm) for w, f in Counter(text).items()}
            least = self._least(text, weight)
            self.weights.append({w: x / least for w, x in weight.items()})
            light = 0.0
            for x, w in sorted((x, w) for w, x in self.weights[-1].items()):
                light += x
                if light > _LIGHT:
                    heavy[w].append((i // _BLOCK, x))
        self.vocabulary = {w: i for i, w in enumerate(heavy)}
        # One row per heavy word, and one of zeros for all other words.
        self.maxima = np.zeros((len(heavy) + 1, -(-len(texts) // _BLOCK)), np.float32)
        for row, postings in enumerate(heavy.values()):
            for block, x in postings:
                self.maxima[row, block] = max(self.maxima[row, block], x)

    def _least(self, text: list[str], weight: dict[str, float]) -> float:
        """A score that every passage with enough of the item's shingles reaches."""
        shingles = _shingles(text, self.n)
        missing = len(shingles) - math.ceil(self.similarity * len(shingles) - 1e-9) + self.n - 1
        rest = sum(sorted(weight.values())[: max(0, len(weight) - missing)])
        return max(rest, min(sum(weight[w] for w in set(s)) for s in shingles))

    def search(self, own: list[str]) -> Iterator[tuple[int, list[str], int, float]]:
        """(first word, passage, item number, score) of each item that a passage retrieves.

        Passages overlap so far that any stretch of one and a half times the
        longest item lies within one of them.  Light words add at most
        ``_LIGHT`` to any score, so only blocks whose greatest heavy weights
        reach the rest of the threshold are opened.
        """
        step, width = self.span, 5 * self.span // 2 + 1
        other = len(self.vocabulary)
        rows = np.fromiter(map(self.vocabulary.get, own, repeat(other)), np.int64, len(own))
        at = np.flatnonzero(rows != other)
        starts = np.arange(0, max(1, len(own) - width + step), step)
        first, last = np.searchsorted(at, starts), np.searchsorted(at, starts + width)
        near = np.zeros(len(starts), bool)
        # A few blocks at a time, so that memory grows with the text or the index but not with both.
        columns = max(1, _CELLS // (len(at) + 1))
        for c in range(0, self.maxima.shape[1], columns):
            reached = np.zeros((len(at) + 1, min(columns, self.maxima.shape[1] - c)))
            np.cumsum(self.maxima[rows[at], c : c + columns], axis=0, dtype=float, out=reached[1:])
            near |= (reached[last] - reached[first] >= 1 - _LIGHT - 1e-6).any(axis=1)
        for k in np.flatnonzero(near):
            passage = own[starts[k] : starts[k] + width]
            once = np.zeros(self.maxima.shape[1])
            heavy = np.unique(rows[starts[k] : starts[k] + width])
            for i in range(0, len(heavy), 1024):
                once += self.maxima[heavy[i : i + 1024]].sum(axis=0)
            open_ = np.flatnonzero(once >= 1 - _LIGHT - 1e-5)
            distinct = set(passage) if len(open_) else set()
            for block in open_:
                for i in range(block * _BLOCK, min((block + 1) * _BLOCK, len(self.items))):
                    weights = self.weights[i]
                    score = sum(map(weights.__getitem__, distinct.intersection(weights)))
                    if score >= 1 - 1e-9:
                        yield int(starts[k]), passage, i, score

    def leaks(self, text: str | None) -> list[tuple[int, float, float, float, float]]:
        """(item id, score, overlap, question overlap, answer overlap) of the items in a text."""
        own = words(text)
        if not own or not self.items:
            return []
        best: dict[int, tuple] = {}
        at, there = -1, {}
        for start, passage, i, score in self.search(own):
            item, wanted, split = self.items[i]
            n = min(self.n, len(wanted))
            if start != at:
                at, there = start, {}
            if n not in there:
                there[n] = _shingles(passage, n)
            overlaps = self._overlaps(wanted, split, there[n])
            if overlaps[0] >= self.similarity and min(overlaps[1:]) >= 0.5:
                best[i] = max(best.get(i, ()), (overlaps[0], score, item, *overlaps[1:]))
        return [(item, score, whole, q, a) for whole, score, item, q, a in (best[i] for i in sorted(best))]

    def _overlaps(self, wanted: list[str], split: int, there: set) -> tuple[float, float, float]:
        """Share of the item's shingles that are there: of all, of those that start in
        the question, and of those that end in the answer."""
        n = min(self.n, len(wanted))
        own = [tuple(wanted[i : i + n]) for i in range(len(wanted) - n + 1)]
        parts = own, own[:split], own[max(0, split - n + 1) :]
        return tuple(len(there & set(p)) / len(set(p)) if p else 1.0 for p in parts)


def store_indexes(benchmark: DataFrame, shingle_words: int = 5, similarity: float = 0.8, max_words: int = 50_000, item: str = "item_id", question: str = "text", answer: str | None = None) -> list[str]:
    """Write indexes over all items, each of at most ``max_words`` words or one item, and
    name their files.  However many items there are, a task holds one index at a time."""
    folder = fresh_dir(benchmark.sparkSession, "benchmark-index")
    columns = [F.col(item).cast("long"), F.col(question), F.col(answer) if answer else F.lit(None).cast("string")]
    held, size, files = [], 0, []

    def write() -> None:
        target = open_target(folder, f"{len(files):06d}.index")
        target.write(cloudpickle.dumps(ItemIndex(held, shingle_words, similarity)))
        target.commit()
        files.append(target.path)

    for row in benchmark.select(*columns).toLocalIterator():
        own = len(words(row[1])) + len(words(row[2]))
        if held and size + own > max_words:
            write()
            held, size = [], 0
        held.append(tuple(row))
        size += own
    if held:
        write()
    return files


@lru_cache(maxsize=1)
def _load(file: str) -> ItemIndex:
    """An index, kept in the worker process until another one is wanted."""
    return pickle.loads(read_file(file))


def find_leaks(docs: DataFrame, benchmark: DataFrame, row_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One row per document and benchmark item that it contains.

    Columns: ``doc_id`` (a whole number), ``item_id``, ``score`` (BM25, 1 at the
    item's threshold), ``overlap``, ``question_overlap`` and ``answer_overlap``.  An
    item is contained if some passage has ``similarity`` of its word shingles,
    and half of those of its question and of its answer.  Null or empty texts
    and items match nothing.  Documents are read once, whatever the number of items.
    """
    files = store_indexes(benchmark, **options)
    names = ("item_id", "score", "overlap", "question_overlap", "answer_overlap")
    kind = pa.list_(pa.struct([(n, pa.int64() if n == "item_id" else pa.float64()) for n in names]))

    def make(batch: pa.RecordBatch) -> dict:
        texts = batch["text"].to_pylist()
        hits = [[] for _ in texts]
        for file in files:
            index = _load(file)
            for own, t in zip(hits, texts):
                own += [dict(zip(names, h)) for h in index.leaks(t)]
        return {"doc_id": batch["doc_id"], "hits": pa.array(hits, kind)}

    slim = docs.select(F.col(row_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    found = map_batches(slim, make, "doc_id long, hits array<struct<item_id:long,score:double,overlap:double,question_overlap:double,answer_overlap:double>>")
    return found.select("doc_id", F.inline("hits"))


def remove_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """The documents that contain no item of ``benchmark``, unchanged."""
    files = store_indexes(benchmark, **options)

    def clean(texts: pa.Array) -> list[bool]:
        kept = [True] * len(texts)
        for file in files:
            index = _load(file)
            kept = [k and not index.leaks(t.as_py()) for k, t in zip(kept, texts)]
        return kept

    return keep_rows(docs, text, clean)
