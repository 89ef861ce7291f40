"""A model store: fitted pipelines and a run table under one root folder.

Layout under the root, all on shared storage:

- ``models/<run_id>/model``: a saved ``PipelineModel``, one folder per
  training run, so no version is ever overwritten;
- ``models/<run_id>/<artifact>``: JSON artifacts of the run (importances,
  metrics) and pictures;
- ``runs``: an append-only Parquet table of run records in the run-table
  schema.  Each training run that finishes with a model name is the next
  version of that model.
- ``stages``: an append-only table of the store's own stage assignments.

Paths recorded in run rows are relative to the root, so a store can be
moved or mounted elsewhere.
"""

from __future__ import annotations

import os
import threading
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from . import files


class ModelStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._appending = threading.Lock()

    def path(self, relative: str) -> str:
        return os.path.join(self.root, relative)

    @staticmethod
    def model_path(run_id: str) -> str:
        return f"models/{run_id}/model"

    @staticmethod
    def artifact_path(run_id: str, name: str) -> str:
        return f"models/{run_id}/{name}"

    def exists(self, relative: str) -> bool:
        """True when ``relative`` exists under the root (any Hadoop file system)."""
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path(relative))
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(p)

    def save_model(self, model: PipelineModel, relative: str) -> str:
        model.write().overwrite().save(self.path(relative))
        return relative

    def load_model(self, relative: str) -> PipelineModel:
        return PipelineModel.load(self.path(relative))

    def write_bytes(self, data: bytes, relative: str) -> str:
        """Write one small binary file (a picture) under the root, replacing it."""
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path(relative))
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        out = fs.create(p, True)
        try:
            out.write(bytearray(data))
        finally:
            out.close()
        return relative

    def read_bytes(self, relative: str) -> bytes:
        """Read back a file written with ``write_bytes``."""
        row = self.spark.read.format("binaryFile").load(self.path(relative)).select("content").first()
        return bytes(row[0])

    def append_run(self, record: DataFrame) -> None:
        """Add a run record; threads take turns, since two writes into one folder would clear each other's files."""
        with self._appending:
            files.write_parquet(record.select(*schemas.MODEL_RUN.fieldNames()), self.path("runs"), mode="append")

    def runs(self) -> DataFrame:
        """The store's run records (empty when none was written)."""
        if not self.exists("runs"):
            return self.spark.createDataFrame([], schemas.MODEL_RUN)
        return self.spark.read.schema(schemas.MODEL_RUN).parquet(self.path("runs"))

    def append_stage(self, run_id: str, stage: str, at: datetime, by: str) -> None:
        """Put the run's model version in a stage from ``at`` on."""
        row = self.spark.createDataFrame([(run_id, stage, at, by)], schemas.STAGE_ASSIGNMENT)
        files.write_parquet(row, self.path("stages"), mode="append")

    def stages(self) -> DataFrame:
        """The store's stage assignments (empty when none was written)."""
        if not self.exists("stages"):
            return self.spark.createDataFrame([], schemas.STAGE_ASSIGNMENT)
        return self.spark.read.schema(schemas.STAGE_ASSIGNMENT).parquet(self.path("stages"))

    def write_artifact(self, df: DataFrame, relative: str) -> str:
        """Write a small artifact table as one JSON Lines file."""
        files.write_json(df.coalesce(1), self.path(relative))
        return relative

    def latest_run(self, run_name: str, source: str) -> str | None:
        """Newest finished run of ``run_name`` whose ``source`` param equals ``source``."""
        r = (
            self.runs()
            .filter((F.col("run_name") == run_name) & (F.col("status") == "FINISHED"))
            .filter(F.exists("params", lambda p: (p["key"] == "source") & (p["value"] == source)))
            .orderBy(F.desc("finished_at"), F.desc("run_id"))
            .select("run_id")
            .limit(1)
            .collect()
        )
        return r[0][0] if r else None
