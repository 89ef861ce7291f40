"""CSV round trip of odd values and the resumable workflow's skip and reject rules."""

import math
import os
import tempfile
from datetime import datetime

import pytest

from kestrel import schemas
from kestrel.plans import tabular, workflow_jobs
from kestrel.sources import files


def test_csv_round_trip_keeps_odd_values(spark):
    # Made-up names with commas, quotes, accents and line breaks.
    rows = [
        (1, 1, 1, 'Smith, Mr. "Jack" O\'Neil', "male", float("nan"), 0, 0, "A/5 21171", 7.25, None, "S"),
        (2, 0, 3, "Åsa, Mrs. Zoë (née Ødegård)", "female", None, 1, 0, "PC 17599", None, "", None),
        (3, 0, 2, "Line\nBreak, Mr. X", "male", 30.5, 0, 2, "", 0.0, "C85", "Q"),
        (3, 0, 2, "Line\nBreak, Mr. X", "male", 30.5, 0, 2, "", 0.0, "C85", "Q"),
    ]
    df = spark.createDataFrame(rows, schemas.PASSENGER)
    out = os.path.join(tempfile.mkdtemp(prefix="csv-", dir="/tmp"), "batch_csv")
    files.write_csv(df, out)
    back = sorted(files.read_csv(spark, out, schemas.PASSENGER).collect(), key=lambda r: (r[0], r[3]))
    assert len(back) == 4
    assert back[0]["Name"] == rows[0][3] and math.isnan(back[0]["Age"])
    assert back[1]["Name"] == rows[1][3] and back[1]["Age"] is None and back[1]["Fare"] is None
    assert back[1]["Cabin"] is None
    assert back[2]["Name"] == rows[2][3] and back[2]["Ticket"] is None
    assert back[2] == back[3]


def test_unknown_profile_is_rejected_before_reading(spark):
    with pytest.raises(ValueError):
        workflow_jobs.run_training_workflow(spark, "/nonexistent-folder", "audio")


def test_workflow_reuses_finished_stages(spark, tiny):
    out = tempfile.mkdtemp(prefix="workflow-", dir="/tmp")
    first = workflow_jobs.run_training_workflow(spark, tiny, "tabular", out).collect()
    assert [r["stage"] for r in first] == [
        "prepare_passengers", "split_train_validation", "train_survival_forest", "evaluate_survival_model",
    ]
    assert all(r["ran"] for r in first)
    auc = first[2]["metric"]
    assert 0.0 <= auc <= 1.0 and first[0]["metric"] is None
    again = workflow_jobs.run_training_workflow(spark, tiny, "tabular", out).collect()
    assert not any(r["ran"] for r in again)
    assert again[2]["metric"] == auc


def test_workflow_redoes_stages_whose_outputs_were_replaced_or_cut_short(spark, tiny, monkeypatch):
    passengers = spark.read.parquet(os.path.join(tiny, "passengers.parquet"))
    root = tempfile.mkdtemp(prefix="inputs-", dir="/tmp")
    whole, part = os.path.join(root, "whole"), os.path.join(root, "part")
    files.write_parquet(passengers, os.path.join(whole, "passengers.parquet"))
    files.write_parquet(passengers.filter("PassengerId % 2 = 0"), os.path.join(part, "passengers.parquet"))
    out = os.path.join(root, "out")

    def run(folder):
        return [r["ran"] for r in workflow_jobs.run_training_workflow(spark, folder, "tabular", out).collect()]

    assert run(whole) == [True] * 4
    with monkeypatch.context() as patch:
        patch.setattr(workflow_jobs.model_jobs, "train_forest_run", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            run(part)
    assert run(part) == [False, False, True, True]
    assert run(whole) == [True] * 4
    features = spark.read.parquet(os.path.join(out, "features"))
    assert features.count() == passengers.count()


def test_synthetic_batch_keeps_blank_strings(spark):
    row = (1, 1, 1, "A, Mr. B", "male", 30.0, 0, 0, "T1", 7.25, None, "")
    folder = tempfile.mkdtemp(prefix="blank-", dir="/tmp")
    files.write_parquet(spark.createDataFrame([row], schemas.PASSENGER), os.path.join(folder, "passengers.parquet"))
    drawn = tabular.synthesize_drifted_batch(spark, folder, n=5).collect()
    assert sorted(r["draw"] for r in drawn) == list(range(5))
    assert all(r["Embarked"] == "" and r["Cabin"] is None for r in drawn)
