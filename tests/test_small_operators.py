"""Perturbations, verdicts, sinks, value rules and registry views on small built rows."""

import datetime as dt
import json
import math
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from kestrel import schemas
from kestrel.functions.columns import clip_lower, perturb_scale, perturb_shift
from kestrel.operators import passengers, registry
from kestrel.sources import files

START = dt.datetime(2026, 3, 1)


def test_perturbations_leave_missing_values_alone(spark):
    df = spark.createDataFrame([(0, 10.0, 0.0), (1, 10.0, 0.5), (2, 3.0, 0.99), (3, None, 0.5), (4, math.nan, 0.5), (5, 2.0, 0.0)], "i int, x double, u double")
    out = df.select("i", perturb_scale("x", F.col("u")).alias("scaled"), clip_lower(perturb_shift("x", F.col("u"))).alias("shifted"))
    got = {r["i"]: (r["scaled"], r["shifted"]) for r in out.collect()}
    assert got[0] == (pytest.approx(12.0), 5.0) and got[1] == (pytest.approx(13.5), 10.0)
    assert got[2] == (pytest.approx(3 * 1.497), 7.0) and got[3] == (None, None)
    assert all(math.isnan(v) for v in got[4])
    assert got[5][1] == 0.0  # 2 - 5 is raised to the floor


def test_json_sink_writes_nulls_and_replaces_output(spark, tmp_path):
    path = str(tmp_path / "out")
    for text in ("old", 'a "b"'):
        files.write_json(spark.createDataFrame([(1, text), (2, None)], "id int, text string"), path)
    lines = [json.loads(line) for part in Path(path).glob("*.json") for line in part.read_text().splitlines()]
    assert sorted(lines, key=lambda r: r["id"]) == [{"id": 1, "text": 'a "b"'}, {"id": 2, "text": None}]
    assert {tuple(r) for r in files.read_json(spark, path, "id int, text string").collect()} == {(1, 'a "b"'), (2, None)}


def test_rows_that_break_value_rules_name_them(spark):
    good = (1, 0, 3, "Doe, Mr. A", "male", None, 0, 0, "1", 7.0, None, "S")
    bad = (2, None, 4, "Doe", "Male", math.nan, -1, 0, "1", -1.0, None, "")
    broken, kept = passengers.validate_passengers(spark.createDataFrame([good, bad], schemas.PASSENGER))
    assert [r["PassengerId"] for r in kept.collect()] == [1] and kept.columns == schemas.PASSENGER_COLUMNS
    assert [(r["PassengerId"], r["reasons"]) for r in broken.collect()] == [(2, passengers.VALIDATION_RULES)]


def run(name, hours, model, metrics, parent=None, status="FINISHED", kind="train_forest"):
    at = START + dt.timedelta(hours=hours)
    return (name, "survival", kind, model, parent, status, at, at, f"models/{name}/model", [], metrics, [])


@pytest.fixture(scope="module")
def runs(spark):
    model = "passenger_survival_rf"
    rows = [run(f"r{i}", i, model, [("val_auc", 0.1), ("val_auc", auc)]) for i, auc in enumerate((0.5, 0.7, 0.6))]
    rows += [run("e1", 9, None, [("val_auc", 0.8)], "r1", kind="evaluate_forest"), run("e2", 9, None, [], "gone", "FAILED", "evaluate_forest")]
    return spark.createDataFrame(rows, schemas.MODEL_RUN)


def test_metric_trend_and_lineage_follow_versions(spark, runs):
    versions = registry.model_versions(runs, spark.createDataFrame([], schemas.STAGE_ASSIGNMENT))
    trend = {r["version"]: (r["metric"], r["rolling_mean"], r["delta"]) for r in registry.metric_trend(runs, versions, window=2).collect()}
    assert trend == {1: (0.5, 0.5, None), 2: (0.7, pytest.approx(0.6), pytest.approx(0.2)), 3: (0.6, pytest.approx(0.65), pytest.approx(-0.1))}
    lineage = {r["eval_run_id"]: tuple(r)[1:] for r in registry.evaluation_lineage(runs, versions).collect()}
    assert lineage == {"e1": ("FINISHED", "r1", "FINISHED", "passenger_survival_rf", 2, 0.8), "e2": ("FAILED", "gone", None, None, None, None)}


def test_stage_merges_do_not_depend_on_their_order(spark):
    rows = [("a", "Staging", START, "x"), ("a", "Production", START + dt.timedelta(1), "x"), ("b", "Archived", START, "y"), ("b", "Staging", START, "y")]
    pieces = [spark.createDataFrame(part, schemas.STAGE_ASSIGNMENT) for part in (rows[:1] + rows[3:], rows[1:3])]
    forward = registry.merge_current_stages(registry.merge_current_stages(None, pieces[0]), pieces[1])
    backward = registry.merge_current_stages(registry.merge_current_stages(registry.merge_current_stages(None, pieces[1]), pieces[0]), pieces[0])
    assert {tuple(r) for r in forward.collect()} == {tuple(r) for r in backward.collect()} == {rows[1], rows[3]}
