"""IDX digit files: header checks, pairing, and decoding into image rows.

The input is a binary-file listing (``file_id, path, modified_at, length,
content``), the shape ``spark.read.format("binaryFile")`` produces, so the
same code reads a folder of IDX files or a table of them.

- Headers are parsed in SQL from the first bytes of ``content`` (big-endian
  unsigned 32-bit words), so validation never leaves the JVM.
- Image payloads are decoded inside tasks with ``mapInArrow``: a file's
  bytes become a NumPy ``uint8`` matrix without copying, and rows go back
  as Arrow list arrays.  Spark caps each Arrow input batch by bytes, so
  whole-file rows never pile up in one batch.
- An image file and its labels file are brought together by one aggregation
  of the *file* rows on the pair key, so the files are read once and only raw
  bytes are shuffled (one byte per pixel), never the decoded image rows.  Each output row is produced
  by the task that holds its pair.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

IMAGES_SUFFIX = "-images.idx3-ubyte"
LABELS_SUFFIX = "-labels.idx1-ubyte"
IMAGES_MAGIC = 2051
LABELS_MAGIC = 2049
SET_PATTERN = r"(?:^|/)digits/([^/]+)"


def u32(content: str, offset: int) -> Column:
    """Big-endian unsigned 32-bit word at 0-based ``offset``; NULL past the end."""
    word = F.substring(F.col(content), offset + 1, 4)
    return F.when(F.length(word) == 4, F.conv(F.hex(word), 16, 10).cast("bigint"))


def catalog(files: DataFrame, *keep: str) -> DataFrame:
    """One row per IDX file with kind, pair, set, header words and the first failed check,
    and the columns to ``keep``.

    kind is 'images' or 'labels' by path suffix (other files are dropped);
    pair is the path before the suffix; set is the path segment after
    ``digits/``.  ``problem`` names the first failed check of the file on
    its own ('images_magic', 'images_length', 'labels_magic',
    'labels_length'), NULL for a well-formed file.
    """
    kind = F.when(F.col("path").endswith(IMAGES_SUFFIX), "images").when(F.col("path").endswith(LABELS_SUFFIX), "labels")
    pair = F.regexp_replace("path", r"-(images\.idx3|labels\.idx1)-ubyte$", "")
    set_name = F.regexp_extract("path", SET_PATTERN, 1)
    size = F.length("content").cast("bigint")
    t = files.select(
        "file_id", "path", "modified_at", kind.alias("kind"), pair.alias("pair"), set_name.alias("set"),
        size.alias("size"), u32("content", 0).alias("magic"), u32("content", 4).alias("count"),
        u32("content", 8).alias("rows"), u32("content", 12).alias("cols"), *keep,
    ).filter(F.col("kind").isNotNull())
    images = F.col("kind") == "images"
    img_ok_len = (F.col("size") >= 16) & (F.col("size") == 16 + F.col("count") * F.col("rows") * F.col("cols"))
    lab_ok_len = (F.col("size") >= 8) & (F.col("size") == 8 + F.col("count"))
    problem = (
        F.when(images & ~F.coalesce(F.col("magic") == IMAGES_MAGIC, F.lit(False)), "images_magic")
        .when(images & ~F.coalesce(img_ok_len, F.lit(False)), "images_length")
        .when(~images & ~F.coalesce(F.col("magic") == LABELS_MAGIC, F.lit(False)), "labels_magic")
        .when(~images & ~F.coalesce(lab_ok_len, F.lit(False)), "labels_length")
    )
    return t.withColumn("problem", problem).withColumn(
        "rows", F.when(images, F.col("rows"))
    ).withColumn("cols", F.when(images, F.col("cols")))


def pairs(files: DataFrame, *keep: str) -> DataFrame:
    """One row per image/label pair: header counts, validity and the first failing check.

    Checks in order: missing_partner, images_magic, labels_magic,
    images_length, labels_length, count_mismatch.  Both files meet in one
    aggregation, so the listing is scanned once; the columns to ``keep`` come
    along in ``images`` and ``labels``.  Of several files with one path the
    one with the greatest file_id counts.
    """
    fields = F.struct("magic", "count", "rows", "cols", "problem", *keep)

    def file(kind: str) -> Column:
        return F.max_by(F.when(F.col("kind") == kind, fields), F.when(F.col("kind") == kind, F.col("file_id"))).alias(kind)

    j = catalog(files, *keep).groupBy("pair").agg(F.max("set").alias("set"), file("images"), file("labels"))
    i, l = F.col("images.problem"), F.col("labels.problem")
    reason = (
        F.when(F.col("images").isNull() | F.col("labels").isNull(), "missing_partner")
        .when(i == "images_magic", i)
        .when(l == "labels_magic", l)
        .when(i == "images_length", i)
        .when(l == "labels_length", l)
        .when(F.col("images.count") != F.col("labels.count"), "count_mismatch")
    )
    return j.withColumn("reason", reason)


def validate_pairs(files: DataFrame) -> DataFrame:
    """Columns pair, set, n_images, n_labels, valid and reason of ``pairs``."""
    return pairs(files).select(
        "pair",
        "set",
        F.col("images.count").alias("n_images"),
        F.col("labels.count").alias("n_labels"),
        F.col("reason").isNull().alias("valid"),
        "reason",
    )


def _decode_images_batches(batches):
    """Arrow batches of (file_id, rows, cols, content) -> one row per image."""
    for batch in batches:
        cols = batch.to_pydict()
        for fid, r, c, content in zip(cols["file_id"], cols["rows"], cols["cols"], cols["content"]):
            size = int(r) * int(c)
            flat = np.frombuffer(content, dtype=np.uint8, offset=16)
            n = flat.size // size if size else 0
            for start in range(0, n, 1000):
                stop = min(n, start + 1000)
                values = pa.array(flat[start * size:stop * size].astype(np.int32))
                offsets = pa.array(np.arange(0, (stop - start + 1) * size, size, dtype=np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(stop - start, fid, dtype=np.int64)),
                        pa.array(np.arange(start, stop, dtype=np.int64)),
                        pa.array(np.full(stop - start, r, dtype=np.int32)),
                        pa.array(np.full(stop - start, c, dtype=np.int32)),
                        pa.ListArray.from_arrays(offsets, values),
                    ],
                    names=["file_id", "ordinal", "rows", "cols", "pixels"],
                )


def decode_images(files: DataFrame) -> DataFrame:
    """Every well-formed images file as rows (file_id, ordinal, rows, cols, pixels int 0..255)."""
    src = catalog(files, "content").filter((F.col("kind") == "images") & F.col("problem").isNull()).select(
        "file_id", F.col("rows").cast("int").alias("rows"), F.col("cols").cast("int").alias("cols"), "content"
    )
    return src.mapInArrow(
        _decode_images_batches, "file_id bigint, ordinal bigint, rows int, cols int, pixels array<int>"
    )


def label_bytes(content: str, header: int) -> Column:
    """The payload after ``header`` bytes as an array of unsigned byte values (JVM-side).

    Decoding as ISO-8859-1 maps every byte to exactly one character whose
    code point is the byte value.
    """
    text = F.decode(F.expr(f"substring({content}, {header + 1})"), "ISO-8859-1")
    return F.when(F.length(text) > 0, F.transform(F.split(text, ""), lambda ch: F.ascii(ch))).otherwise(
        F.array().cast("array<int>")
    )


def decode_labels(files: DataFrame) -> DataFrame:
    """Every well-formed labels file as rows (file_id, ordinal, label int)."""
    src = catalog(files, "content").filter((F.col("kind") == "labels") & F.col("problem").isNull())
    return src.select("file_id", F.posexplode(label_bytes("content", 8)).alias("ordinal", "label")).select(
        "file_id", F.col("ordinal").cast("bigint"), F.col("label").cast("int")
    )


def _decode_pairs_batches(batches):
    """Arrow batches of (set, pair, rows, cols, images, labels) -> normalized image rows."""
    for batch in batches:
        cols = batch.to_pydict()
        for set_name, pair, r, c, images, labels in zip(
            cols["set"], cols["pair"], cols["rows"], cols["cols"], cols["images"], cols["labels"]
        ):
            size = int(r) * int(c)
            flat = np.frombuffer(images, dtype=np.uint8, offset=16)
            lab = np.frombuffer(labels, dtype=np.uint8, offset=8)
            n = lab.size
            for start in range(0, n, 1000):
                stop = min(n, start + 1000)
                values = pa.array(flat[start * size:stop * size].astype(np.float64) / 255.0)
                offsets = pa.array(np.arange(0, (stop - start + 1) * size, size, dtype=np.int32))
                k = stop - start
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([set_name] * k, type=pa.string()),
                        pa.array([pair] * k, type=pa.string()),
                        pa.array(np.arange(start, stop, dtype=np.int64)),
                        pa.ListArray.from_arrays(offsets, values),
                        pa.array(lab[start:stop].astype(np.float64)),
                    ],
                    names=["set", "pair", "ordinal", "pixels", "label"],
                )


def valid_pairs(files: DataFrame, sets: Sequence[str] | None = None) -> DataFrame:
    """Valid pairs with the bytes of both files, of ``sets`` only if given.

    Files of other sets are left out by their path, before any byte is read.
    """
    if sets is not None:
        files = files.filter(F.regexp_extract("path", SET_PATTERN, 1).isin(*sets))
    return pairs(files, "content").filter(F.col("reason").isNull())


def decode_pairs(files: DataFrame, sets: Sequence[str] | None = None) -> DataFrame:
    """Rows (set, pair, ordinal, pixels in [0, 1], label double) of every valid pair."""
    both = valid_pairs(files, sets).select(
        "set", "pair", F.col("images.rows").cast("int").alias("rows"), F.col("images.cols").cast("int").alias("cols"),
        F.col("images.content").alias("images"), F.col("labels.content").alias("labels"),
    )
    return both.mapInArrow(
        _decode_pairs_batches, "set string, pair string, ordinal bigint, pixels array<double>, label double"
    )


def pair_labels(files: DataFrame) -> DataFrame:
    """Rows (set, pair, ordinal, label double) of every valid pair, without decoding an image."""
    labels = catalog(files, "content").filter(F.col("kind") == "labels").select("pair", "set", "content")
    valid = pairs(files).filter(F.col("reason").isNull()).select("pair")
    return labels.join(valid, "pair", "left_semi").select(
        "set", "pair", F.posexplode(label_bytes("content", 8)).alias("ordinal", "label")
    ).select("set", "pair", F.col("ordinal").cast("bigint"), F.col("label").cast("double"))


def widen(images: DataFrame, pixels: str = "pixels", width: int = 784) -> DataFrame:
    """Give each pixel position its own column, ``pixel0`` onward.

    Images with fewer than ``width`` pixels have NULL in the last columns.
    """
    others = [c for c in images.columns if c != pixels]
    return images.select(*others, *[F.get(pixels, F.lit(i)).alias(f"pixel{i}") for i in range(width)])
