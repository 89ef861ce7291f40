"""IDX decoding and pair validation on files built in the test."""

import struct
from datetime import datetime

import numpy as np
from pyspark.sql import functions as F

from kestrel import schemas
from kestrel.sources import idx_files
from kestrel.sources.idx import decode_images, decode_labels, decode_pairs, pair_labels, validate_pairs, widen


def images(n, r=3, c=2, magic=2051, cut=0):
    pix = (np.arange(n * r * c) % 256).astype(np.uint8).tobytes()
    data = struct.pack(">IIII", magic, n, r, c) + pix
    return data[: len(data) - cut]


def labels(n, magic=2049):
    return struct.pack(">II", magic, n) + bytes(i % 10 for i in range(n))


def files(spark, entries):
    t = datetime(2024, 1, 1)
    rows = [(i, p, t, len(b), bytearray(b)) for i, (p, b) in enumerate(entries)]
    return spark.createDataFrame(rows, schemas.IDX_FILE)


def test_decode_and_validate(spark):
    df = files(
        spark,
        [
            ("data/digits/train/a-images.idx3-ubyte", images(4)),
            ("data/digits/train/a-labels.idx1-ubyte", labels(4)),
            ("data/digits/test/b-images.idx3-ubyte", images(3, cut=2)),
            ("data/digits/test/b-labels.idx1-ubyte", labels(3)),
            ("data/digits/test/c-images.idx3-ubyte", images(2)),
            ("data/digits/test/d-images.idx3-ubyte", images(2)),
            ("data/digits/test/d-labels.idx1-ubyte", labels(3)),
            ("data/digits/test/e-labels.idx1-ubyte", labels(1, magic=7)),
            ("data/digits/test/e-images.idx3-ubyte", images(1)),
            ("data/digits/readme.txt", b"made-up side file"),
        ],
    )
    v = {r["pair"].rsplit("/", 1)[-1]: r for r in validate_pairs(df).collect()}
    assert v["a"]["valid"] and v["a"]["set"] == "train"
    assert v["b"]["reason"] == "images_length"
    assert v["c"]["reason"] == "missing_partner"
    assert v["d"]["reason"] == "count_mismatch"
    assert v["e"]["reason"] == "labels_magic"

    imgs = decode_images(df).filter("file_id = 0").orderBy("ordinal").collect()
    assert len(imgs) == 4
    assert list(imgs[1]["pixels"]) == [6, 7, 8, 9, 10, 11]
    labs = decode_labels(df).filter("file_id = 1").orderBy("ordinal").collect()
    assert [r["label"] for r in labs] == [0, 1, 2, 3]
    pairs = decode_pairs(df).collect()
    assert {r["pair"].rsplit("/", 1)[-1] for r in pairs} == {"a"}
    assert sorted(r["label"] for r in pairs) == [0, 1, 2, 3]


def test_each_image_keeps_its_own_label_and_pixels(spark):
    # The label of image i is i % 10 and its first pixel 6 * i, so a shifted pair shows.
    df = files(
        spark,
        [
            ("data/digits/train/a-images.idx3-ubyte", images(40)),
            ("data/digits/train/a-labels.idx1-ubyte", labels(40)),
            ("data/digits/test/b-images.idx3-ubyte", images(7)),
            ("data/digits/test/b-labels.idx1-ubyte", labels(7)),
        ],
    )
    expected = {(s, i): ([(6 * i + k) / 255.0 for k in range(6)], float(i % 10)) for s, n in (("train", 40), ("test", 7)) for i in range(n)}
    found = {(r["set"], r["ordinal"]): (r["pixels"], r["label"]) for r in decode_pairs(df).collect()}
    assert found == expected
    assert {r["set"] for r in decode_pairs(df, ["test"]).collect()} == {"test"}
    assert {(r["set"], r["ordinal"]): r["label"] for r in pair_labels(df).collect()} == {k: v[1] for k, v in expected.items()}
    wide = {(r["set"], r["ordinal"]): r for r in widen(decode_pairs(df), width=7).collect()}
    assert [wide["train", 3][f"pixel{k}"] for k in range(7)] == [*expected["train", 3][0], None]


def test_files_are_scanned_once_for_a_decoded_pair(spark, tmp_path):
    path = str(tmp_path / "files")
    files(spark, [("data/digits/train/a-images.idx3-ubyte", images(4)), ("data/digits/train/a-labels.idx1-ubyte", labels(4))]).write.parquet(path)
    plan = decode_pairs(spark.read.schema(schemas.IDX_FILE).parquet(path), ["train"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1


def test_one_file_is_read_by_several_tasks(spark, tmp_path):
    idx_files.register(spark)
    (tmp_path / "a-images.idx3-ubyte").write_bytes(images(1000))
    (tmp_path / "b-images.idx3-ubyte").write_bytes(images(3, cut=1))
    (tmp_path / "c-images.idx3-ubyte").write_bytes(b"")
    (tmp_path / "d-images.idx3-ubyte").write_bytes(images(0))
    (tmp_path / "a-labels.idx1-ubyte").write_bytes(labels(1000))
    read = spark.read.format("idx").option("records", 300)
    rows = read.load(str(tmp_path)).withColumn("task", F.spark_partition_id()).collect()
    assert len({r["task"] for r in rows}) == 4
    table = files(spark, [("a-images.idx3-ubyte", images(1000)), ("a-labels.idx1-ubyte", labels(1000))])
    expected = {r["ordinal"]: (r["rows"], r["cols"], r["pixels"]) for r in decode_images(table).collect()}
    assert {r["ordinal"]: (r["rows"], r["cols"], r["pixels"]) for r in rows} == expected and len(rows) == 1000
    found = read.option("kind", "labels").load(str(tmp_path / "a-labels.idx1-ubyte"))
    assert {r["ordinal"]: r["label"] for r in found.collect()} == {i: i % 10 for i in range(1000)}
