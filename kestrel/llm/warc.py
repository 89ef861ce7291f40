"""Web archives: writing pages as WARC records and reading chosen records back.

Each record is a gzip member of its own, so it can be read alone.  Writing
yields an index first: file, offset, length, URL and digest of every
record.  Readers choose records in the index and fetch only their bytes,
with neighbouring ranges joined into one read.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..workspace import fresh_dir
from .files import open_target, read_ranges
from .rows import partitions, stored

_INDEX = "file string, offset long, length long, url string, digest string"
_STRETCH = 64 << 20


def _record(page: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One record; a revisit names the page with the same payload and carries no body."""
    revisit = refers_to is not None
    body = b"" if revisit else payload
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page} {url} {digest}')}>"),
        ("WARC-Date", "1970-01-01T00:00:00Z"),
        ("WARC-Target-URI", quote(url or "", safe=":/?#[]@!$&'()*+,;=%~")),
        ("WARC-Payload-Digest", f"sha256:{digest}"),
        ("Content-Type", "text/html; charset=utf-8"),
        ("Page-ID", "" if page is None else str(page)),
        ("Payload-Length", str(len(payload))),
    ]
    if revisit:
        fields += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"), ("Refers-To-Page", str(refers_to))]
    fields.append(("Content-Length", str(len(body))))
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n").encode() + body + b"\r\n\r\n"


def write(pages: DataFrame, least_shared: int = 100, out: str | None = None, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write ``pages`` as archives and return their index, one row per record.

    Of pages with equal payloads of at least ``least_shared`` bytes the one
    with the least id is stored in full and the others as revisits; a null
    page has an empty payload.  Rows that repeat the least id, and pages
    without an id, are stored in full too.  Every task writes archives of its
    own, and the index, once written, names only those of tasks that ended
    well, so a lost executor costs only a repeat of its tasks.
    """
    folder = out or fresh_dir(pages.sparkSession, "warc")
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    own = pages.select(F.col(page_id).cast("long").alias("page"), F.col(url).cast("string").alias("url"), payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    first = own.filter(F.length("payload") >= least_shared).groupBy("digest").agg(F.min("page").alias("first"), F.count("*").alias("n")).filter("n > 1")
    typed = own.join(first.select("digest", "first"), "digest", "left").withColumn("refers_to", F.expr("if(page > first, first, null)"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, offset = None, 0
        for batch in batches:
            rows = []
            for page, address, data, digest, refers_to in zip(*(batch[c] for c in ("page", "url", "payload", "digest", "refers_to"))):
                if target is None:
                    target = open_target(folder, f"pages-{uuid.uuid4().hex}.warc.gz")
                record = gzip.compress(_record(page.as_py(), address.as_py(), data.as_py(), digest.as_py(), refers_to.as_py()), mtime=0)
                target.write(record)
                rows.append((target.path, offset, len(record), address.as_py(), digest.as_py()))
                offset += len(record)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()))], ["file", "offset", "length", "url", "digest"])
        if target:
            target.commit()

    return stored(typed.select("page", "url", "payload", "digest", "refers_to").mapInArrow(run, _INDEX), "warc-index")


def read(index: DataFrame) -> DataFrame:
    """Read the records that ``index`` names.

    Columns: ``page_id``, ``url``, ``record_type``, ``payload_bytes`` and
    ``payload_digest`` of the whole payload, ``refers_to`` and ``payload``
    (null for revisits).  Each task reads stretches of archives in order.  A
    stored payload that doesn't match its digest is an error.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = zip(*(batch[c].to_pylist() for c in ("file", "offset", "length")))
            rows, size = [], 0
            for url, data in zip(batch["url"].to_pylist(), read_ranges(wanted)):
                rows.append(_parse(url, data))
                size += len(data)
                if size > _STRETCH // 4:
                    yield _batch(rows)
                    rows, size = [], 0
            if rows:
                yield _batch(rows)

    stretch = F.expr(f"offset div {_STRETCH}")
    spread = index.repartition(partitions(index.sparkSession), "file", stretch).sortWithinPartitions("file", "offset")
    return spread.mapInArrow(run, "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary")


def _parse(url: str | None, data: bytes) -> tuple:
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha256:")
    payload = None if kind == "revisit" else rest[: int(fields["Content-Length"])]
    if payload is not None and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"damaged record of {url}")
    page, refers_to = fields["Page-ID"], fields.get("Refers-To-Page")
    return int(page) if page else None, url, kind, int(fields["Payload-Length"]), digest, int(refers_to) if refers_to else None, payload


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary())
    names = ["page_id", "url", "record_type", "payload_bytes", "payload_digest", "refers_to", "payload"]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
