"""Retraining and end-to-end workflow jobs.

Retraining reuses the training and evaluation jobs: a new forest is fitted
on the written split, saved in the model store and appended to the store's
run table, which together with the given run table is the model registry.
Its version is its position among the finished runs of the model name.
"""

from __future__ import annotations

import hashlib
import json
import os
from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .. import schemas
from ..config import ImageProfile, TabularProfile, profile as dataset_profile
from ..operators import drift
from ..operators import models as ML
from ..operators import prepare as prep
from ..operators import registry as R
from ..operators import requests as Q
from ..operators import sampling
from ..sources import files
from ..sources.store import ModelStore
from ..streaming.runner import read_or_empty
from ..workspace import fresh_dir, read_table, stable_dir, table_version
from . import digit_jobs, drift_jobs, model_jobs, tabular

PROFILE = TabularProfile()


def registered_versions(spark: SparkSession, folder: str, store: ModelStore) -> DataFrame:
    """Model versions over the given run and stage tables and the store's own."""
    runs = read_table(spark, folder, "model_runs").unionByName(store.runs())
    return R.model_versions(runs, read_table(spark, folder, "stage_assignments").unionByName(store.stages()))


def version_of(spark: SparkSession, folder: str, store: ModelStore, run_id: str) -> int | None:
    row = registered_versions(spark, folder, store).filter(F.col("run_id") == run_id).select("version").first()
    return None if row is None else int(row[0])


def _batch_drifted(spark: SparkSession, folder: str, batch_id: int) -> bool:
    report = drift_jobs.drift_report(spark, folder, batch_id)
    return bool(drift.drift_verdict(report).first()["drifted"])


def _retrain(spark: SparkSession, folder: str, store: ModelStore) -> tuple[str, float | None]:
    """Prepare and split the passengers, then train, evaluate and register one forest."""
    train, val = model_jobs.split_sides(spark, folder)
    source = table_version(spark, folder, "passengers")
    run = model_jobs.train_forest_run(spark, train, val, store, source).first()
    model_jobs.evaluate_forest_run(spark, store, run["run_id"], val, fresh_dir(spark, "evaluation"))
    return run["run_id"], run["val_auc"]


RETRAIN_SCHEMA = "batch_id bigint, drifted boolean, retrained boolean, run_id string, val_auc double"


def retrain_on_drift(
    spark: SparkSession, folder: str, batch_id: int | None = None, store: ModelStore | None = None
) -> DataFrame:
    """Drift-test one batch (default: the least batch_id); retrain only when it drifted."""
    store = store or model_jobs.default_store(spark)
    batches = read_table(spark, folder, "passenger_batches")
    b = drift_jobs.first_batch_id(batches) if batch_id is None else int(batch_id)
    drifted = _batch_drifted(spark, folder, b)
    run_id, auc = _retrain(spark, folder, store) if drifted else (None, None)
    return spark.createDataFrame([(b, drifted, drifted, run_id, auc)], RETRAIN_SCHEMA)


def drift_retrain_sequence(spark: SparkSession, folder: str, store: ModelStore | None = None, parallel: int = 8) -> DataFrame:
    """Replay batches by first arrival; retrain and register after each drifted one.

    All verdicts come from one distributed plan (one row per batch).  Every
    drifted batch then has a forest trained of its own, up to ``parallel`` at a
    time; they are registered in the order of the batches.  The passengers are
    prepared and split once.
    """
    store = store or model_jobs.default_store(spark)
    verdicts = (
        drift_jobs.batch_drift_verdicts(spark, folder)
        .orderBy("first_arrived_at", "batch_id")
        .select("batch_id", "drifted")
        .collect()
    )
    drifted = [v["batch_id"] for v in verdicts if v["drifted"]]
    runs, versions = {}, {}
    if drifted:
        train, val = model_jobs.split_sides(spark, folder)
        source = table_version(spark, folder, "passengers")
        with ThreadPool(ML.forests_at_once(train.count(), parallel)) as pool:
            fitted = pool.imap(lambda _: model_jobs.fit_forest_run(spark, train, val, store, source), drifted)
            for batch_id, run in zip(drifted, fitted):
                runs[batch_id] = model_jobs.register_forest_run(spark, store, run).first()["run_id"]
            pool.map(lambda r: model_jobs.evaluate_forest_run(spark, store, r, val, fresh_dir(spark, "evaluation")), runs.values(), chunksize=1)
        new = spark.createDataFrame([(r,) for r in runs.values()], "run_id string")
        versions = {r["run_id"]: r["version"] for r in registered_versions(spark, folder, store).join(new, "run_id", "left_semi").collect()}
    out = [(v["batch_id"], bool(v["drifted"]), bool(v["drifted"]), runs.get(v["batch_id"]), versions.get(runs.get(v["batch_id"]))) for v in verdicts]
    return spark.createDataFrame(
        out, "batch_id bigint, drifted boolean, retrained boolean, run_id string, version int"
    )


def train_on_merged(
    spark: SparkSession, folder: str, store: ModelStore, profile: TabularProfile = PROFILE
) -> tuple[Row, int, DataFrame]:
    """Train and register a forest on the passengers merged with labelled batch rows.

    Returns the run's summary, the rows of the merged table and the validation side.
    """
    merged = tabular.merge_labelled_batches(spark, folder)
    train, val = model_jobs.sides_of(merged, profile)
    run = model_jobs.train_forest_run(spark, train, val, store, f"{folder}+labelled_batches", profile).first()
    return run, merged.count(), val


def retrain_with_labelled_batches(spark: SparkSession, folder: str, store: ModelStore | None = None) -> DataFrame:
    """Train and evaluate a forest on the passengers merged with labelled batch rows."""
    store = store or model_jobs.default_store(spark)
    run, n_rows, val = train_on_merged(spark, folder, store)
    model_jobs.evaluate_forest_run(spark, store, run["run_id"], val, fresh_dir(spark, "evaluation"))
    version = version_of(spark, folder, store, run["run_id"])
    return spark.createDataFrame(
        [(run["run_id"], n_rows, run["val_auc"], version)], "run_id string, n_rows bigint, val_auc double, version int"
    )


# --- scoring raw requests and daily prediction rates ---------------------------------


def score_raw_requests(spark: SparkSession, folder: str, store: ModelStore | None = None) -> DataFrame:
    """Prepare requests that send raw passenger fields, then score them with Staging.

    Unpreparable rows (missing SibSp, Parch or Sex) are written to a
    quarantine table; the rest get the training Age mean, Embarked 'S' and
    Fare 0 where missing.
    """
    store = store or model_jobs.default_store(spark)
    version, _, path = model_jobs.staged_version(spark, folder)
    model = store.load_model(path)
    raw = Q.raw_request_features(Q.deduplicate_requests(read_table(spark, folder, "score_requests")))
    quarantine = os.path.join(fresh_dir(spark, "quarantine"), "raw_requests_unpreparable")
    files.write_parquet(raw.filter(F.col("reason").isNotNull()), quarantine)
    ok = raw.filter(F.col("reason").isNull())
    mean = prep.column_mean(read_table(spark, folder, "passengers"), "Age").select("age_mean")
    ok = prep.fill_numeric(prep.impute_mean(ok, "Age", mean), "Fare", PROFILE.fare_fill)
    ok = prep.fill_category(ok, "Embarked", PROFILE.embarked_fill)
    return ML.score(model, ok).select("request_id", "prediction", F.lit(version).cast("int").alias("model_version"))


def prediction_rates_daily(spark: SparkSession, folder: str, store: ModelStore | None = None) -> DataFrame:
    """Scored requests per day of first receipt and version, with the survive share."""
    scored = model_jobs.score_staged_requests(spark, folder, store)
    first = Q.deduplicate_requests(read_table(spark, folder, "score_requests"), ()).select(
        "request_id", F.to_date("received_at").alias("day")
    )
    return (
        scored.join(first.hint("merge"), "request_id")
        .groupBy("day", "model_version")
        .agg(F.count(F.lit(1)).alias("n"), F.avg((F.col("prediction") == 1.0).cast("double")).alias("survive_share"))
    )


# --- CSV export ----------------------------------------------------------------------


def export_batch_csv(spark: SparkSession, folder: str, batch_id: int | None = None, out: str | None = None) -> DataFrame:
    """Write one batch's passenger columns as headered CSV and read it back typed."""
    batches = read_table(spark, folder, "passenger_batches")
    b = drift_jobs.first_batch_id(batches) if batch_id is None else int(batch_id)
    out = out or os.path.join(fresh_dir(spark, "export"), f"batch_{b}_csv")
    files.write_csv(batches.filter(F.col("batch_id") == F.lit(b)).select(*schemas.PASSENGER_COLUMNS), out)
    return files.read_csv(spark, out, schemas.PASSENGER)


# --- the resumable workflow ----------------------------------------------------------

STAGE_LOG = "stage string, fingerprint string, metric double, finished boolean, logged_at timestamp"


def _chain(*parts) -> str:
    return hashlib.sha256(json.dumps(parts, sort_keys=True, default=str).encode()).hexdigest()


class _StageLog:
    """Starts and ends of the stages of one workflow folder, appended as they happen."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = os.path.join(root, "stage_log")

    def last_finished(self, stage: str, fingerprint: str) -> Row | None:
        """The stage's newest entry if it ended with ``fingerprint``, so that its outputs still stand."""
        log = read_or_empty(self.spark, self.path, StructType.fromDDL(STAGE_LOG))
        row = log.filter(F.col("stage") == stage).orderBy(F.desc("logged_at")).first()
        return row if row and row["finished"] and row["fingerprint"] == fingerprint else None

    def record(self, stage: str, fingerprint: str, metric: float | None, finished: bool) -> None:
        row = self.spark.createDataFrame(
            [(stage, fingerprint, metric, finished)],
            "stage string, fingerprint string, metric double, finished boolean",
        )
        files.write_parquet(row.withColumn("logged_at", F.current_timestamp()), self.path, mode="append")


def run_training_workflow(
    spark: SparkSession, folder: str, profile: str = "tabular", out: str | None = None
) -> DataFrame:
    """Run the profile's stages in order, skipping those whose inputs are unchanged.

    Each stage's fingerprint chains its input fingerprint with its settings;
    a stage whose last run finished with the same fingerprint is not run again
    and its outputs (fixed folders under ``out``, replaced on every run) are
    reused.  By default every input folder has its own ``out``.
    A stopped run therefore resumes at its first unfinished stage.
    """
    settings = dataset_profile(profile)
    out = out or stable_dir(spark, "workflow", profile, _chain(folder))
    log = _StageLog(spark, out)
    store = ModelStore(spark, os.path.join(out, "store"))
    if isinstance(settings, TabularProfile):
        upstream = table_version(spark, folder, "passengers")
        stages = _tabular_stages(spark, folder, out, store, settings, upstream)
    else:
        upstream = table_version(spark, folder, "idx_files")
        stages = _image_stages(spark, folder, out, store, settings, upstream)
    rows = []
    for name, run in stages:
        fp = _chain(name, upstream, repr(settings))
        done = log.last_finished(name, fp)
        if done:
            rows.append((name, False, done["metric"]))
        else:
            log.record(name, fp, None, finished=False)
            metric = run()
            log.record(name, fp, metric, finished=True)
            rows.append((name, True, metric))
        upstream = fp
    return spark.createDataFrame(rows, "stage string, ran boolean, metric double")


def _tabular_stages(spark, folder, out, store, settings: TabularProfile, source: str):
    features, sides = os.path.join(out, "features"), os.path.join(out, "sides")
    state = {}

    def prepare():
        files.write_parquet(prep.prepare_passengers(read_table(spark, folder, "passengers")), features)

    def split():
        s = sampling.train_val_split(spark.read.parquet(features), settings.key, settings.train_fraction, settings.seed)
        files.write_parquet(s, sides, partition_by=["split"])

    def side(name):
        return spark.read.parquet(sides).filter(F.col("split") == name).select(*schemas.PREPARED_COLUMNS)

    def train():
        run = model_jobs.train_forest_run(spark, side("train"), side("validation"), store, source, settings).first()
        state["run_id"] = run["run_id"]
        return run["val_auc"]

    def evaluate():
        run_id = state.get("run_id") or store.latest_run("train_forest", source)
        m = model_jobs.evaluate_forest_run(spark, store, run_id, side("validation"), os.path.join(out, "evaluation"), settings)
        return m.filter(F.col("metric") == "AUC").first()["value"]

    return [
        ("prepare_passengers", prepare),
        ("split_train_validation", split),
        ("train_survival_forest", train),
        ("evaluate_survival_model", evaluate),
    ]


def _image_stages(spark, folder, out, store, settings: ImageProfile, source: str):
    images = os.path.join(out, "digits")
    state = {}

    def prepare():
        digit_jobs.prepare_digit_images(spark, folder, images)

    def train():
        prepared = digit_jobs.read_prepared(spark, images)
        run = digit_jobs.train_on_prepared(spark, prepared, store, source, settings).first()
        state["run_id"] = run["run_id"]
        return run["val_accuracy"]

    def evaluate():
        run_id = state.get("run_id") or store.latest_run("train_logistic", source)
        prepared = digit_jobs.read_prepared(spark, images)
        metrics = digit_jobs.evaluate_on_prepared(spark, prepared, store, run_id, settings)
        return metrics.filter(F.col("metric") == "accuracy").first()["value"]

    return [
        ("prepare_digit_images", prepare),
        ("train_digit_classifier", train),
        ("evaluate_digit_model", evaluate),
    ]
