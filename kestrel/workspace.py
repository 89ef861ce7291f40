"""Shared scratch space for jobs that write intermediate tables.

Jobs that persist outputs (feature tables, models, run records, stream
checkpoints) place them under the folder the cluster names in
``spark.checkpoint.dir``, so that every executor can reach them and lost
executors can be recovered from written data.  Only when that setting is
absent (a local session) is a fresh private folder created and set.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from . import schemas


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, created and set only when unset."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="kestrel-")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    path = os.path.join(checkpoint_root(spark), "kestrel", label, uuid.uuid4().hex)
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint root and read it back.

    What follows starts from the files: ``df`` is computed once, however often
    the result is read, and lost executors do not bring its inputs back in.
    """
    path = os.path.join(fresh_dir(df.sparkSession, label), "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stable_dir(spark: SparkSession, *parts: str) -> str:
    """A named folder under the checkpoint root that persists across runs."""
    path = os.path.join(checkpoint_root(spark), "kestrel", *parts)
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def table_version(spark: SparkSession, folder: str, name: str) -> str:
    """``folder`` and a digest of the table's current files: names, sizes, change times.

    Results derived from a table carry it, so that they are reused only while
    the table is unchanged.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(folder, f"{name}.parquet"))
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(path, True)
    parts = []
    while found.hasNext():
        file = found.next()
        parts.append(f"{file.getPath().toString()}:{file.getLen()}:{file.getModificationTime()}")
    return f"{folder}@{hashlib.sha256(chr(10).join(sorted(parts)).encode()).hexdigest()}"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` (``<folder>/<name>.parquet``) with its declared schema."""
    schema = schemas.TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(os.path.join(folder, f"{name}.parquet"))
