"""Choosing, promoting and watching survival models."""

import datetime as dt
import hashlib
import threading
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from kestrel import schemas
from kestrel.config import TabularProfile
from kestrel.operators import tuning
from kestrel.plans import model_jobs, workflow_jobs
from kestrel.sources.store import ModelStore
from kestrel.workspace import read_table

SMALL = replace(TabularProfile(), num_trees=5, max_depth=3)
START = dt.datetime(2026, 3, 1)


@pytest.fixture
def folder(spark, tmp_path, tiny):
    """Tables with no registered model; batch 1 equals the passengers and batch 2 pays ten times their fares."""
    passengers = read_table(spark, tiny, "passengers")
    batches = [
        passengers.select(F.lit(b).cast("long").alias("batch_id"), F.lit(START).cast("timestamp_ntz").alias("arrived_at"), "*").withColumn("Fare", F.col("Fare") * by)
        for b, by in ((1, 1), (2, 10))
    ]
    tables = {"passengers": passengers, "passenger_batches": batches[0].unionByName(batches[1])}
    for name in ("model_runs", "stage_assignments"):
        tables[name] = spark.createDataFrame([], schemas.TABLE_SCHEMAS[name])
    for name, table in tables.items():
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_only_a_drifted_batch_retrains(spark, folder, tmp_path):
    store = ModelStore(spark, str(tmp_path / "store"))
    calm = workflow_jobs.retrain_on_drift(spark, folder, 1, store).first()
    assert (calm["drifted"], calm["retrained"], calm["run_id"]) == (False, False, None)
    assert store.runs().count() == 0
    moved = workflow_jobs.retrain_on_drift(spark, folder, 2, store).first()
    assert moved["drifted"] and moved["retrained"] and 0.5 < moved["val_auc"] <= 1
    assert store.exists(store.model_path(moved["run_id"]))
    assert {r["run_name"] for r in store.runs().collect()} == {"train_forest", "evaluate_forest"}


def test_replayed_retrainings_run_together_and_are_numbered_in_order(spark, folder, tmp_path, monkeypatch):
    again = read_table(spark, folder, "passenger_batches").filter("batch_id = 2").withColumn("batch_id", F.lit(3).cast("long"))
    again.write.mode("append").parquet(f"{folder}/passenger_batches.parquet")
    both, fit = threading.Barrier(2, timeout=60), workflow_jobs.ML.fit_survival_forest

    def fit_with_the_other(train, profile):
        both.wait()
        return fit(train, profile)

    monkeypatch.setattr(workflow_jobs.ML, "fit_survival_forest", fit_with_the_other)
    store = ModelStore(spark, str(tmp_path / "store"))
    got = workflow_jobs.drift_retrain_sequence(spark, folder, store).sort("batch_id").collect()
    assert [(r["batch_id"], r["retrained"], r["version"]) for r in got] == [(1, False, None), (2, True, 1), (3, True, 2)]
    runs = store.runs().collect()
    assert sorted(r["run_name"] for r in runs) == ["evaluate_forest"] * 2 + ["train_forest"] * 2
    assert {r["parent_run_id"] for r in runs} == {None, got[1]["run_id"], got[2]["run_id"]}
    assert all(store.exists(store.model_path(r["run_id"])) for r in got[1:])


def test_large_tables_are_fitted_one_at_a_time_and_keep_node_ids(spark, tiny):
    assert [tuning.ML.forests_at_once(n, 4) for n in (0, 1000, 4_000_000, 50_000_000)] == [4, 4, 2, 1]
    model = tuning.ML.fit_survival_forest(model_jobs.split_sides(spark, tiny)[0], SMALL)
    assert tuning.ML.forest_of(model).getCacheNodeIds()


def test_grid_points_are_scored_on_held_out_folds(spark, monkeypatch):
    # Stands in for forests: the score is the fare, reversed for the deeper ones.
    rows = [(i // 2, i % 3 % 2, float(i * 37 % 101)) for i in range(240)]
    df = spark.createDataFrame(rows, "PassengerId long, Survived int, Fare double")
    seen = []
    monkeypatch.setattr(tuning.ML, "fit_survival_forest", lambda train, profile: seen.append({r["fold"] for r in train.select("fold").distinct().collect()}) or profile)
    monkeypatch.setattr(tuning.ML, "score", lambda profile, held: held.withColumn("p1", F.col("Fare") * (1 if profile.max_depth == 3 else -1)))
    got = {(r["num_trees"], r["max_depth"]): r for r in tuning.cross_validate(df, [(100, 3), (50, 3), (50, 5)]).collect()}

    def fold(key):
        return int(hashlib.md5(f"fold:42:{key}".encode()).hexdigest()[:15], 16) % 3

    def auc(held, sign):
        own = [(sign * fare, y) for key, y, fare in rows if fold(key) == held]
        pairs = [(p > q) + 0.5 * (p == q) for p, a in own if a for q, b in own if not b]
        return sum(pairs) / len(pairs)

    up, down = ([auc(f, sign) for f in range(3)] for sign in (1, -1))
    assert got[50, 3]["fold_auc"] == pytest.approx(up) and got[100, 3]["fold_auc"] == pytest.approx(up) and got[50, 5]["fold_auc"] == pytest.approx(down)
    assert [k for k, r in got.items() if r["best"]] == [(50, 3) if sum(up) >= sum(down) else (50, 5)]
    assert sorted(map(sorted, seen)) == sorted([[0, 1], [0, 2], [1, 2]] * 3)
