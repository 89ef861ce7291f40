"""Jobs that train, evaluate, save and apply the survival model.

Training reads the written split (so the fit reads Parquet, not a long
lineage), fits the indexers, assembler and forest as one pipeline, saves
it under its run id in a model store, and appends a run record; that
record is the next version of ``passenger_survival_rf``.  Evaluation and
scoring load a saved pipeline and apply it on the executors.
"""

from __future__ import annotations

import os
import struct

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..config import TabularProfile
from ..operators import metrics as M
from ..operators import models as ML
from ..operators import prepare as prep
from ..operators import registry as R
from ..operators import requests as Q
from ..operators import sampling
from ..sources import files
from ..sources import picture as picture_io
from ..sources.store import ModelStore
from ..workspace import fresh_dir, read_table, stable_dir, stored, table_version
from . import tabular

PROFILE = TabularProfile()


def default_store(spark: SparkSession) -> ModelStore:
    """The session's model store under its checkpoint folder."""
    return ModelStore(spark, stable_dir(spark, "store"))


def split_sides(spark: SparkSession, folder: str, profile: TabularProfile = PROFILE) -> tuple[DataFrame, DataFrame]:
    """Write the keyed split once and return (train, validation) read from it."""
    both = tabular.split_train_validation(spark, folder, profile.train_fraction, profile.seed)
    cols = schemas.PREPARED_COLUMNS
    return both.filter(F.col("split") == "train").select(*cols), both.filter(F.col("split") == "validation").select(*cols)


def sides_of(passengers: DataFrame, profile: TabularProfile = PROFILE) -> tuple[DataFrame, DataFrame]:
    """Prepare a passenger table, write its keyed split and return (train, validation)."""
    split = sampling.train_val_split(prep.prepare_passengers(passengers), profile.key, profile.train_fraction, profile.seed)
    sides = stored(split, "sides")
    train, validation = (sides.filter(F.col("split") == s).select(*schemas.PREPARED_COLUMNS) for s in ("train", "validation"))
    return train, validation


def _auc_of(scored: DataFrame, label: str) -> float | None:
    return M.exact_auc(scored, "p1", label).first()["auc"]


def fit_forest_run(
    spark: SparkSession,
    train: DataFrame,
    validation: DataFrame,
    store: ModelStore,
    source: str,
    profile: TabularProfile = PROFILE,
) -> dict:
    """Fit, save and measure one forest; ``register_forest_run`` makes it a version."""
    run_id = ML.new_run_id()
    started = ML.utc_now()
    with ML.Timer() as t:
        model = ML.fit_survival_forest(train, profile)
    model_path = store.save_model(model, store.model_path(run_id))
    scored = ML.score(model, validation)
    val_auc = _auc_of(scored, profile.label)
    n_train, n_val = train.count(), validation.count()
    imp = ML.feature_importances(spark, model, profile.features)
    imp_path = store.write_artifact(imp, store.artifact_path(run_id, "feature_importances.json"))
    params = {
        "model": "RandomForest",
        "numTrees": profile.num_trees,
        "maxDepth": profile.max_depth,
        "seed": profile.seed,
        "label_col": profile.label,
        "features_num": ",".join(profile.numeric),
        "features_cat": ",".join(profile.categorical),
        "source": source,
    }
    return {
        "run_id": run_id, "started": started, "model_path": model_path, "params": params, "artifacts": [imp_path, model_path],
        "val_auc": val_auc, "train_time_s": float(t.seconds), "n_train": int(n_train), "n_validation": int(n_val),
    }


def register_forest_run(spark: SparkSession, store: ModelStore, run: dict, profile: TabularProfile = PROFILE) -> DataFrame:
    """Append the record of a fitted forest, which is the next version from now on; returns its one-row summary."""
    metrics = {name: run[name] for name in ("train_time_s", "val_auc")}
    record = ML.run_record(
        spark, run["run_id"], profile.experiment, "train_forest", profile.model_name, None, "FINISHED", run["started"],
        ML.utc_now(), run["model_path"], run["params"], metrics, run["artifacts"],
    )
    store.append_run(record)
    return spark.createDataFrame(
        [(run["run_id"], run["val_auc"], run["train_time_s"], run["n_train"], run["n_validation"])],
        "run_id string, val_auc double, train_time_s double, n_train bigint, n_validation bigint",
    )


def train_forest_run(
    spark: SparkSession,
    train: DataFrame,
    validation: DataFrame,
    store: ModelStore,
    source: str,
    profile: TabularProfile = PROFILE,
) -> DataFrame:
    """Fit, save, register and report one forest run; returns its one-row summary."""
    return register_forest_run(spark, store, fit_forest_run(spark, train, validation, store, source, profile), profile)


def train_survival_forest(spark: SparkSession, folder: str, store: ModelStore | None = None) -> DataFrame:
    """Split, fit the survival forest, save and register it; report validation AUC."""
    store = store or default_store(spark)
    train, val = split_sides(spark, folder)
    return train_forest_run(spark, train, val, store, table_version(spark, folder, "passengers"))


def trained_survival_run(spark: SparkSession, folder: str, store: ModelStore | None = None) -> str:
    """Run id of a forest trained on ``folder``'s present passengers, training one if the store has none."""
    store = store or default_store(spark)
    run_id = store.latest_run("train_forest", table_version(spark, folder, "passengers"))
    if run_id is None:
        run_id = train_survival_forest(spark, folder, store).first()["run_id"]
    return run_id


def string_index_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Category indexes of Sex, Embarked and Title fitted on the training side."""
    train, _ = split_sides(spark, folder)
    return ML.category_indexes(train, PROFILE.categorical)


def assemble_feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every prepared passenger row as the model's nine-value feature vector."""
    train, _ = split_sides(spark, folder)
    indexers = ML.fit_indexers(train, PROFILE.categorical)
    prepared = tabular.prepared_passengers(spark, folder)
    vec = ML.feature_assembler(PROFILE).transform(indexers.transform(prepared))
    from pyspark.ml.functions import vector_to_array

    return vec.select("PassengerId", vector_to_array("features").alias("features"))


def evaluate_forest_run(
    spark: SparkSession,
    store: ModelStore,
    run_id: str,
    validation: DataFrame,
    out: str,
    profile: TabularProfile = PROFILE,
    picture: bool = False,
) -> DataFrame:
    """Load a saved forest, score the validation rows, write metrics and confusion counts.

    The scored projection is persisted once and released: both the AUC and
    the confusion counts read it.  Appends an evaluation run linked to the
    trained run; with ``picture`` the confusion counts are also drawn as a
    PNG attached to that run.  Returns (metric, value) rows: AUC and n.
    """
    started = ML.utc_now()
    model = store.load_model(store.model_path(run_id))
    scored = (
        ML.score(model, validation)
        .select(F.col(profile.label).cast("double").alias("actual"), F.col("prediction").alias("predicted"), "p1")
        .persist()
    )
    try:
        auc_row = M.exact_auc(scored, "p1", "actual").first()
        confusion = M.confusion_matrix(scored, "actual", "predicted")
        files.write_parquet(confusion, os.path.join(out, "confusion"))
        n = scored.count()
    finally:
        scored.unpersist()
    metrics = spark.createDataFrame([("AUC", auc_row["auc"]), ("n", float(n))], "metric string, value double")
    eval_id = ML.new_run_id()
    metrics_path = store.write_artifact(metrics, store.artifact_path(run_id, f"eval_{eval_id[:8]}_metrics.json"))
    artifacts = [metrics_path]
    if picture:
        counts = {(r["actual"], r["predicted"]): r["n"] for r in spark.read.parquet(os.path.join(out, "confusion")).collect()}
        png = picture_io.png_bytes(picture_io.confusion_picture(counts))
        artifacts.append(store.write_bytes(png, store.artifact_path(run_id, f"eval_{eval_id[:8]}_confusion_matrix.png")))
    record = ML.run_record(
        spark, eval_id, profile.experiment, "evaluate_forest", None, run_id, "FINISHED", started,
        ML.utc_now(), None, {"model_run": run_id}, {"val_auc": auc_row["auc"]}, artifacts,
    )
    store.append_run(record)
    return metrics


def evaluate_survival_model(spark: SparkSession, folder: str, store: ModelStore | None = None) -> DataFrame:
    """AUC and row count of a saved survival model on the validation side."""
    store = store or default_store(spark)
    run_id = trained_survival_run(spark, folder, store)
    _, val = split_sides(spark, folder)
    return evaluate_forest_run(spark, store, run_id, val, fresh_dir(spark, "evaluation"))


def confusion_matrix(spark: SparkSession, folder: str, store: ModelStore | None = None) -> DataFrame:
    """Validation counts by actual and predicted survival class, written as a table."""
    store = store or default_store(spark)
    run_id = trained_survival_run(spark, folder, store)
    _, val = split_sides(spark, folder)
    out = fresh_dir(spark, "evaluation")
    evaluate_forest_run(spark, store, run_id, val, out)
    return spark.read.parquet(os.path.join(out, "confusion"))


def confusion_matrix_picture(spark: SparkSession, folder: str, store: ModelStore | None = None) -> DataFrame:
    """Evaluate the trained forest and attach its confusion counts as a PNG to the evaluation run.

    Returns the evaluation run's picture artifact: its run ids, path, size in
    pixels and size in bytes.
    """
    store = store or default_store(spark)
    run_id = trained_survival_run(spark, folder, store)
    _, val = split_sides(spark, folder)
    evaluate_forest_run(spark, store, run_id, val, fresh_dir(spark, "evaluation"), picture=True)
    runs = store.runs().filter((F.col("parent_run_id") == run_id) & (F.col("run_name") == "evaluate_forest"))
    latest = runs.orderBy(F.desc("finished_at"), F.desc("run_id")).select("run_id", "artifacts").first()
    path = [a for a in latest["artifacts"] if a.endswith(".png")][0]
    data = store.read_bytes(path)
    width, height = struct.unpack(">II", data[16:24])
    return spark.createDataFrame(
        [(latest["run_id"], run_id, path, width, height, len(data))],
        "eval_run_id string, model_run_id string, picture string, width int, height int, n_bytes bigint",
    )


def survival_feature_importances(spark: SparkSession, folder: str, store: ModelStore | None = None) -> DataFrame:
    """The trained forest's importances, named and ranked."""
    store = store or default_store(spark)
    run_id = trained_survival_run(spark, folder, store)
    model = store.load_model(store.model_path(run_id))
    imp = ML.feature_importances(spark, model, PROFILE.features)
    path = store.write_artifact(imp, store.artifact_path(run_id, "feature_importances.json"))
    return spark.read.schema("rank int, feature string, importance double").json(store.path(path))


def model_roundtrip(spark: SparkSession, folder: str, store: ModelStore | None = None) -> DataFrame:
    """Save a trained model to a fresh folder, load it, and compare scores row by row."""
    store = store or default_store(spark)
    run_id = trained_survival_run(spark, folder, store)
    model = store.load_model(store.model_path(run_id))
    target = os.path.join(fresh_dir(spark, "roundtrip"), "model")
    model.write().overwrite().save(target)
    loaded = PipelineModel.load(target)
    _, val = split_sides(spark, folder)
    keyed = val.withColumn("_row", F.monotonically_increasing_id()).persist()
    try:
        a = ML.score(model, keyed).select("_row", "PassengerId", F.col("prediction").alias("prediction_saved"), F.col("probability").alias("_pa"))
        b = ML.score(loaded, keyed).select("_row", F.col("prediction").alias("prediction_loaded"), F.col("probability").alias("_pb"))
        from pyspark.ml.functions import vector_to_array

        gap = F.array_max(
            F.zip_with(vector_to_array("_pa"), vector_to_array("_pb"), lambda x, y: F.abs(x - y))
        )
        out = a.join(b, "_row").select("PassengerId", "prediction_saved", "prediction_loaded", gap.alias("prob_gap"))
        path = os.path.join(fresh_dir(spark, "roundtrip"), "scores")
        files.write_parquet(out, path)
    finally:
        keyed.unpersist()
    return spark.read.parquet(path)


# --- scoring with the staged version -------------------------------------------------


def staged_version(spark: SparkSession, folder: str, name: str = PROFILE.model_name, stage: str = "Staging"):
    """(version, run_id, path) of the newest version of ``name`` in ``stage``; errors when none."""
    runs = read_table(spark, folder, "model_runs")
    versions = R.model_versions(runs, read_table(spark, folder, "stage_assignments"))
    row = R.latest_in_stage(versions, name, stage).first()
    return row["version"], row["run_id"], row["path"]


def _age_mean(spark: SparkSession, folder: str) -> DataFrame:
    return prep.column_mean(read_table(spark, folder, "passengers"), "Age").select("age_mean")


def score_requests_with(
    spark: SparkSession, requests: DataFrame, age_mean: DataFrame, model: PipelineModel, version: int, quarantine: str
) -> DataFrame:
    """Parse, deduplicate, quarantine invalid payloads, fill and score requests.

    The parsed fields are written first, so that both the quarantine and the
    scores read them instead of the payloads.
    """
    parsed = stored(Q.parse_requests(Q.deduplicate_requests(requests, ("payload",)), ("request_id", "received_at")), "parsed-requests")
    files.write_parquet(parsed.filter(~F.col("valid")).select("request_id", "received_at", "reason"), quarantine)
    valid = parsed.filter("valid")
    filled = prep.fill_category(prep.impute_mean(valid, "Age", age_mean), "Embarked", PROFILE.embarked_fill)
    scored = ML.score(model, filled)
    return scored.select("request_id", "prediction", F.lit(version).cast("int").alias("model_version"))


def score_staged_requests(spark: SparkSession, folder: str, store: ModelStore | None = None) -> DataFrame:
    """Score every distinct valid request with the newest Staging survival model."""
    store = store or default_store(spark)
    version, _, path = staged_version(spark, folder)
    model = store.load_model(path)
    quarantine = os.path.join(fresh_dir(spark, "quarantine"), "requests_invalid")
    return score_requests_with(
        spark, read_table(spark, folder, "score_requests"), _age_mean(spark, folder), model, version, quarantine
    )


def prepared_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Batch rows prepared like the passengers, missing Age taking the baseline mean."""
    batches = read_table(spark, folder, "passenger_batches")
    return prep.prepare_passengers(batches, age_mean=_age_mean(spark, folder), keep=("batch_id", "arrived_at"))


def score_passenger_batches(spark: SparkSession, folder: str, store: ModelStore | None = None) -> DataFrame:
    """Every batch row scored by the Staging model; written partitioned by batch."""
    store = store or default_store(spark)
    version, _, path = staged_version(spark, folder)
    model = store.load_model(path)
    scored = ML.score(model, prepared_batches(spark, folder)).select(
        "batch_id", "PassengerId", "prediction", F.col("p1").alias("probability"),
        F.lit(version).cast("int").alias("model_version"),
    )
    out = os.path.join(fresh_dir(spark, "predictions"), "batch_predictions")
    files.write_parquet(scored, out, partition_by=["batch_id"])
    return spark.read.parquet(out).select("batch_id", "PassengerId", "prediction", "probability", "model_version")


def labelled_batch_auc(spark: SparkSession, folder: str, store: ModelStore | None = None) -> DataFrame:
    """Exact AUC of the Staging model on each labelled batch."""
    store = store or default_store(spark)
    version, _, path = staged_version(spark, folder)
    model = store.load_model(path)
    labelled = prepared_batches(spark, folder).filter(F.col("Survived").isNotNull())
    scored = ML.score(model, labelled)
    auc = M.exact_auc(scored, "p1", "Survived", ["batch_id"])
    n = labelled.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"))
    return n.join(auc, "batch_id", "left").select(
        "batch_id", "n", "auc", F.lit(version).cast("int").alias("model_version")
    )
