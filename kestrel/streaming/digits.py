"""Incremental decoding of IDX image/label pairs as their files arrive.

Each micro-batch keeps the files it has not seen before (by file_id) in an
arrived-files table partitioned by a hash of the pair, so a pair's files
are found again by partition pruning.  A pair is processed once both its
files have arrived: invalid pairs go to the quarantine with their reason,
valid ones are decoded into image rows.  Every table is written into the
epoch's own partition, so a replayed micro-batch replaces its attempt.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..sources import idx
from .runner import read_or_empty, run_batches, stream_table, write_epoch

PAIR_KEY = "_pk"
ARRIVED = T.StructType(
    schemas.IDX_FILE.fields
    + [
        T.StructField("pair", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField(PAIR_KEY, T.LongType()),
        T.StructField("_epoch", T.LongType()),
    ]
)
DONE = T.StructType([T.StructField("pair", T.StringType()), T.StructField("_epoch", T.LongType())])
IMAGES = T.StructType(
    [
        T.StructField("set", T.StringType()),
        T.StructField("pair", T.StringType()),
        T.StructField("ordinal", T.LongType()),
        T.StructField("pixels", T.ArrayType(T.DoubleType())),
        T.StructField("label", T.DoubleType()),
        T.StructField("_epoch", T.LongType()),
    ]
)
QUARANTINE = T.StructType(
    [
        T.StructField("pair", T.StringType()),
        T.StructField("set", T.StringType()),
        T.StructField("n_images", T.LongType()),
        T.StructField("n_labels", T.LongType()),
        T.StructField("valid", T.BooleanType()),
        T.StructField("reason", T.StringType()),
        T.StructField("_epoch", T.LongType()),
    ]
)


def _kind_and_pair(files: DataFrame) -> DataFrame:
    kind = F.when(F.col("path").endswith(idx.IMAGES_SUFFIX), "images").when(
        F.col("path").endswith(idx.LABELS_SUFFIX), "labels"
    )
    pair = F.regexp_replace("path", r"-(images\.idx3|labels\.idx1)-ubyte$", "")
    return files.withColumn("kind", kind).withColumn("pair", pair).filter(F.col("kind").isNotNull())


def ingest_idx_pairs(spark: SparkSession, folder: str, out: str, max_files: int | None = None) -> tuple[str, str]:
    """Stream ``idx_files`` and decode each pair once, when both files are in."""
    arrived, done, images, quarantine = (
        os.path.join(out, p) for p in ("arrived", "done", "images", "quarantine")
    )
    cols = schemas.IDX_FILE.fieldNames()

    def body(mb: DataFrame, epoch: int) -> None:
        seen = read_or_empty(spark, arrived, ARRIVED).select("file_id")
        fresh = _kind_and_pair(mb.dropDuplicates(["file_id"]).join(seen, "file_id", "left_anti"))
        fresh = fresh.withColumn(PAIR_KEY, F.pmod(F.xxhash64("pair"), F.lit(1024)))
        write_epoch(fresh.select(*cols, "pair", "kind", PAIR_KEY), arrived, epoch, (PAIR_KEY,))

        touched = spark.read.schema(ARRIVED).parquet(arrived).filter(F.col("_epoch") == epoch).select(
            PAIR_KEY, "pair"
        ).distinct()
        all_files = read_or_empty(spark, arrived, ARRIVED).join(touched, [PAIR_KEY, "pair"], "left_semi")
        complete = (
            all_files.groupBy("pair")
            .agg(F.count_distinct("kind").alias("_kinds"))
            .filter(F.col("_kinds") == 2)
            .select("pair")
            .join(read_or_empty(spark, done, DONE).select("pair"), "pair", "left_anti")
        )
        files = all_files.join(complete, "pair", "left_semi").select(*cols).persist()
        try:
            bad = idx.validate_pairs(files).filter(~F.col("valid"))
            write_epoch(bad, quarantine, epoch)
            write_epoch(idx.decode_pairs(files), images, epoch)
            write_epoch(complete, done, epoch)
        finally:
            files.unpersist()

    run_batches(stream_table(spark, folder, "idx_files", max_files), body, os.path.join(out, "checkpoint"))
    return images, quarantine
