"""Jobs over IDX digit files: decode, validate, prepare, train and score.

The prepared image table is written once per run, partitioned by set, and
every later step reads it back, so training and scoring read Parquet
rather than re-decoding bytes.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import ImageProfile
from ..functions.columns import keyed_index
from ..operators import metrics as M
from ..operators import models as ML
from ..operators import registry as R
from ..sources import files, idx
from ..sources.store import ModelStore
from ..workspace import fresh_dir, read_table, table_version
from .model_jobs import default_store

PROFILE = ImageProfile()
PREPARED_SCHEMA = "set string, pair string, ordinal bigint, pixels array<double>, label double"


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "idx_files")


def malformed_files(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """Files of ``kind`` that fail their own header or length check, with the reason."""
    return idx.catalog(_files(spark, folder)).filter((F.col("kind") == kind) & F.col("problem").isNotNull()).select(
        "file_id", "path", F.col("problem").alias("reason")
    )


def decode_idx_images(spark: SparkSession, folder: str) -> DataFrame:
    """One row of raw pixel bytes per image of every well-formed images file.

    Malformed images files are written to a report with their reason.
    """
    files.write_parquet(malformed_files(spark, folder, "images"), os.path.join(fresh_dir(spark, "quarantine"), "idx_images"))
    return idx.decode_images(_files(spark, folder))


def decode_idx_labels(spark: SparkSession, folder: str) -> DataFrame:
    """One row per label of every well-formed labels file; malformed files reported."""
    files.write_parquet(malformed_files(spark, folder, "labels"), os.path.join(fresh_dir(spark, "quarantine"), "idx_labels"))
    return idx.decode_labels(_files(spark, folder))


def validate_idx_files(spark: SparkSession, folder: str) -> DataFrame:
    """Validity and first failing check of every image/label pair."""
    return idx.validate_pairs(_files(spark, folder))


def prepare_digit_images(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Decode valid pairs into a normalized image table per set; quarantine bad pairs."""
    out = out or fresh_dir(spark, "digits")
    fs = _files(spark, folder)
    files.write_parquet(idx.validate_pairs(fs).filter(~F.col("valid")), os.path.join(out, "quarantine"))
    files.write_parquet(idx.decode_pairs(fs), os.path.join(out, "images"), partition_by=["set"])
    return read_prepared(spark, out)


def read_prepared(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(PREPARED_SCHEMA).parquet(os.path.join(out, "images")).select(
        "set", "pair", "ordinal", "pixels", "label"
    )


def digit_label_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Images per digit in each set and their share of the set."""
    counts = idx.pair_labels(_files(spark, folder)).groupBy("set", "label").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("set").agg(F.sum("n").alias("_total"))
    return counts.join(totals, "set").select("set", "label", "n", (F.col("n") / F.col("_total")).alias("share"))


def mean_digit_images(spark: SparkSession, folder: str) -> DataFrame:
    """Average normalized training image of each digit.

    ``Summarizer`` is a mergeable vector aggregate, so each task folds its
    rows into one running sum per digit before the shuffle.
    """
    train = idx.decode_pairs(_files(spark, folder), [PROFILE.train_set])
    s = train.groupBy("label").agg(
        Summarizer.metrics("mean", "count").summary(array_to_vector("pixels")).alias("_s")
    )
    return s.select("label", F.col("_s.count").cast("bigint").alias("n"), vector_to_array("_s.mean").alias("mean_pixels"))


def widen_digit_pixels(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded images with one double column per pixel, for tools that need flat columns."""
    return idx.widen(prepare_digit_images(spark, folder))


def trained_digit_model(spark: SparkSession, folder: str, store: ModelStore | None = None) -> str:
    """Run id of a digit model trained on ``folder``'s images, training one when the store has none."""
    store = store or default_store(spark)
    run_id = store.latest_run("train_logistic", table_version(spark, folder, "idx_files"))
    if run_id is None:
        run_id = train_digit_classifier(spark, folder, store).first()["run_id"]
    return run_id


def train_digit_classifier(spark: SparkSession, folder: str, store: ModelStore | None = None) -> DataFrame:
    """Fit multinomial logistic regression on 'train' images; report accuracy on 'test'."""
    store = store or default_store(spark)
    source = table_version(spark, folder, "idx_files")
    return train_on_prepared(spark, prepare_digit_images(spark, folder), store, source)


def train_on_prepared(
    spark: SparkSession, prepared: DataFrame, store: ModelStore, source: str, profile: ImageProfile = PROFILE
) -> DataFrame:
    """Fit, save and register a digit model on a prepared image table; one summary row."""
    train = prepared.filter(F.col("set") == profile.train_set)
    test = prepared.filter(F.col("set") == profile.test_set)
    run_id = ML.new_run_id()
    started = ML.utc_now()
    with ML.Timer() as t:
        model = ML.fit_digit_classifier(train, profile)
    model_path = store.save_model(model, store.model_path(run_id))
    history = model.stages[0].summary.objectiveHistory
    losses = spark.createDataFrame([(i, float(v)) for i, v in enumerate(history)], "iteration int, loss double")
    loss_path = store.write_artifact(losses, store.artifact_path(run_id, "objective_history.json"))
    acc = M.accuracy(ML.score(model, test, pixels="pixels"), "prediction", profile.label).first()
    n_train = train.count()
    params = {"model": "LogisticRegression", "maxIter": profile.max_iter, "label_col": profile.label, "source": source}
    record = ML.run_record(
        spark, run_id, profile.experiment, "train_logistic", profile.model_name, None, "FINISHED", started,
        ML.utc_now(), model_path, params, {"train_time_s": t.seconds, "val_accuracy": acc["accuracy"]},
        [model_path, loss_path],
    )
    store.append_run(record)
    return spark.createDataFrame(
        [(run_id, acc["accuracy"], int(n_train), int(acc["n"]))],
        "run_id string, val_accuracy double, n_train bigint, n_validation bigint",
    )


def _scored_test(prepared: DataFrame, store: ModelStore, run_id: str, profile: ImageProfile = PROFILE) -> DataFrame:
    model = store.load_model(store.model_path(run_id))
    test = prepared.filter(F.col("set") == profile.test_set)
    return ML.score(model, test, pixels="pixels")


def evaluate_digit_model(spark: SparkSession, folder: str, store: ModelStore | None = None) -> DataFrame:
    """Accuracy and row count of a saved digit model on the test images."""
    store = store or default_store(spark)
    run_id = trained_digit_model(spark, folder, store)
    return evaluate_on_prepared(spark, prepare_digit_images(spark, folder), store, run_id)


def evaluate_on_prepared(
    spark: SparkSession, prepared: DataFrame, store: ModelStore, run_id: str, profile: ImageProfile = PROFILE
) -> DataFrame:
    """Evaluate a saved digit model on a prepared image table; write its metrics and run record."""
    started = ML.utc_now()
    acc = M.accuracy(_scored_test(prepared, store, run_id, profile), "prediction", profile.label).first()
    metrics = spark.createDataFrame(
        [("accuracy", acc["accuracy"]), ("n", float(acc["n"]))], "metric string, value double"
    )
    path = store.write_artifact(metrics, store.artifact_path(run_id, f"eval_{ML.new_run_id()[:8]}_metrics.json"))
    store.append_run(
        ML.run_record(
            spark, ML.new_run_id(), profile.experiment, "evaluate_logistic", None, run_id, "FINISHED", started,
            ML.utc_now(), None, {"model_run": run_id}, {"val_accuracy": acc["accuracy"]}, [path],
        )
    )
    return metrics


def digit_confusion_matrix(spark: SparkSession, folder: str, store: ModelStore | None = None) -> DataFrame:
    """Test images by actual and predicted digit for the trained digit model."""
    store = store or default_store(spark)
    run_id = trained_digit_model(spark, folder, store)
    scored = _scored_test(prepare_digit_images(spark, folder), store, run_id)
    return M.confusion_matrix(scored, PROFILE.label, "prediction")


def digit_training_iterations(spark: SparkSession, folder: str, store: ModelStore | None = None) -> DataFrame:
    """Training loss after each optimizer iteration of the digit classifier."""
    store = store or default_store(spark)
    run_id = trained_digit_model(spark, folder, store)
    return spark.read.schema("iteration int, loss double").json(
        store.path(store.artifact_path(run_id, "objective_history.json"))
    )


def newest_version(spark: SparkSession, folder: str, name: str = PROFILE.model_name):
    """(version, run_id, path) of the highest version of ``name``, stage not considered."""
    versions = R.model_versions(read_table(spark, folder, "model_runs"), read_table(spark, folder, "stage_assignments"))
    row = versions.filter(F.col("name") == name).orderBy(F.desc("version")).select("version", "run_id", "path").first()
    if row is None:
        raise ValueError(f"model {name!r} has no version")
    return row["version"], row["run_id"], row["path"]


def score_digit_images(spark: SparkSession, folder: str, store: ModelStore | None = None) -> DataFrame:
    """Predicted digit of every incoming image with the newest digit model version."""
    store = store or default_store(spark)
    version, _, path = newest_version(spark, folder)
    model = store.load_model(path)
    incoming = prepare_digit_images(spark, folder).filter(F.col("set") == "incoming")
    return ML.score(model, incoming, pixels="pixels").select(
        "pair", "ordinal", "prediction", F.lit(version).cast("int").alias("model_version")
    )


def suspect_digit_labels(spark: SparkSession, folder: str, folds: int = 3, seed: int = 42) -> DataFrame:
    """Training images whose label a classifier that never saw them contradicts."""
    train = prepare_digit_images(spark, folder).filter(F.col("set") == PROFILE.train_set)
    return contradicted_labels(train, folds, seed)


def contradicted_labels(images: DataFrame, folds: int = 3, seed: int = 42, profile: ImageProfile = PROFILE) -> DataFrame:
    """Images scored by a classifier of the other folds that predicts another digit.

    Folds depend on (pair, ordinal) and the seed only.  A digit that the other
    folds lack has probability 0; where they are empty there is no classifier,
    and nothing is listed.
    """
    placed = images.withColumn("fold", keyed_index(f"fold:{seed}", folds, "pair", "ordinal"))
    found = []
    for held in range(folds):
        others = placed.filter(F.col("fold") != held)
        digits = [r["label"] for r in others.select(F.col(profile.label).alias("label")).distinct().collect()]
        if digits:
            scored = ML.score(ML.fit_digit_classifier(others, profile), placed.filter(F.col("fold") == held), pixels="pixels")
            chance = lambda of: F.when(F.col(of).isin(digits), vector_to_array("probability")[F.col(of).cast("int")]).otherwise(0.0)
            wrong = scored.filter(F.col("prediction") != F.col(profile.label))
            found.append(wrong.select(
                "pair", "ordinal", F.col(profile.label).alias("label"), F.col("prediction").alias("predicted"),
                chance(profile.label).alias("p_label"), chance("prediction").alias("p_predicted"),
            ))
    empty = images.sparkSession.createDataFrame([], "pair string, ordinal bigint, label double, predicted double, p_label double, p_predicted double")
    return reduce(DataFrame.unionByName, found, empty)
