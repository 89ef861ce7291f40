"""Finding credentials in texts, also those that only count as one together.

Assignments such as ``token = ...``, access key ids and long hexadecimal
strings are reported wherever they stand.  Weaker parts, which alone would
mostly be false alarms, are joined by their positions: an account name or a
random-looking key is reported if its counterpart lies in the same scope,
and an endpoint if both do.
"""

from __future__ import annotations

import re
from bisect import bisect_left

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .rows import map_batches

#: Kinds in the order in which spans with one start are listed; the first three need no counterpart.
KINDS = ("assign", "access", "hex", "account", "key", "endpoint")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_ACCOUNT = re.compile(r"""\b(?:user(?:name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9._@-]{3,}""", re.IGNORECASE | re.ASCII)
_KEY = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])[A-Za-z0-9+/_-]{32,}={0,2}")
_ENDPOINT = re.compile(r"""\b[a-z][a-z0-9+.-]{1,15}://[^\s"'<>]+""")

Span = tuple[str, int, int]


def strong_spans(text: str) -> list[Span]:
    """Spans that need no counterpart, leftmost and without overlaps within a kind."""
    found = [("assign", m.start(), m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", m.start(), m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    return found + [("hex", m.start(), m.end()) for m in _HEX.finditer(text)]


def _places(found: list[Span]) -> list[tuple[int, int]]:
    """Where the spans lie, in order, with those that overlap or touch as one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((s, e) for _, s, e in found):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((start, end))
    return out


def _near(at: Span, others: list[tuple[int, int]], scope: int) -> bool:
    """Whether one of ``others``, sorted and free of overlaps, is within ``scope`` characters."""
    i = bisect_left(others, (at[1], 0))
    return (i < len(others) and others[i][0] - at[2] <= scope) or (i > 0 and at[1] - others[i - 1][1] <= scope)


def spans(text: str | None, scope: int = 400) -> list[Span]:
    """All reported spans, as (kind, start, end) in code points, end exclusive, by start and kind."""
    text = text or ""
    strong = strong_spans(text)
    taken = _places(strong)

    def weak(kind: str, pattern: re.Pattern) -> list[Span]:
        own = ((kind, m.start(), m.end()) for m in pattern.finditer(text))
        return [x for x in own if not _near(x, taken, -1)]

    accounts = weak("account", _ACCOUNT)
    identifiers = _places([x for x in strong + accounts if x[0] in ("access", "account")])
    if identifiers:
        keys = weak("key", _KEY)
        values = _places([x for x in strong + keys if x[0] in ("assign", "hex", "key")])
        strong += [x for x in accounts if _near(x, values, scope)] + [x for x in keys if _near(x, identifiers, scope)]
        if values:
            strong += [x for x in weak("endpoint", _ENDPOINT) if _near(x, identifiers, scope) and _near(x, values, scope)]
    return sorted(strong, key=lambda x: (x[1], KINDS.index(x[0])))


def find(docs: DataFrame, keep: list[str], scope: int = 400, text: str = "text") -> DataFrame:
    """``keep`` columns of ``docs`` with ``spans``: kind, start and end of each reported part.

    Texts are read whole and parts are only joined within one document, so no
    rows are exchanged.  Null and empty texts have no spans.
    """
    slim = docs.select(*keep, F.col(text).alias("_text"))
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def make(batch: pa.RecordBatch) -> dict:
        found = [[dict(zip(("kind", "start", "end"), s)) for s in spans(t.as_py(), scope)] for t in batch["_text"]]
        return {k: batch[k] for k in keep} | {"spans": pa.array(found, kind)}

    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in slim.select(*keep).schema)
    return map_batches(slim, make, f"{types}, spans array<struct<kind:string,start:int,end:int>>")
