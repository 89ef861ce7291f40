"""Run registry: version numbering, stages, intervals and as-of lookup."""

from datetime import datetime, timedelta

import pytest

from kestrel import schemas
from kestrel.operators.registry import (
    latest_in_stage,
    model_versions,
    stage_assignment_anomalies,
    stage_history,
)

T0 = datetime(2024, 3, 1)


def run(run_id, model, status, hours, parent=None):
    start = T0 + timedelta(hours=hours)
    return (run_id, "survival", "train", model, parent, status, start, start + timedelta(minutes=5),
            f"models/{run_id}/model", [("num_trees", "100")], [("val_auc", 0.8 + hours / 100)], [])


def test_versions_number_finished_runs_and_carry_stage(spark):
    runs = spark.createDataFrame(
        [run("r1", "m", "FINISHED", 1), run("r2", "m", "FAILED", 2), run("r3", "m", "FINISHED", 3),
         run("r4", "other", "FINISHED", 0), run("r5", "m", "FINISHED", 5)],
        schemas.MODEL_RUN,
    )
    assign = spark.createDataFrame(
        [("r1", "Staging", T0 + timedelta(hours=6), "ci"), ("r3", "Staging", T0 + timedelta(hours=7), "ci"),
         ("r3", "Production", T0 + timedelta(hours=8), "ops"), ("r3", "Production", T0 + timedelta(hours=8), "ops"),
         ("r9", "Staging", T0, "ci"), ("r2", "Staging", T0, "ci")],
        schemas.STAGE_ASSIGNMENT,
    )
    v = model_versions(runs, assign)
    got = {(r["name"], r["version"]): (r["run_id"], r["stage"]) for r in v.collect()}
    assert got == {("m", 1): ("r1", "Staging"), ("m", 2): ("r3", "Production"), ("m", 3): ("r5", None),
                   ("other", 1): ("r4", None)}
    pick = latest_in_stage(v, "m", "Staging").collect()[0]
    assert pick["version"] == 1 and pick["run_id"] == "r1"
    with pytest.raises(Exception):
        latest_in_stage(v, "m", "Archived").collect()

    hist = {(r["run_id"], r["stage"]): r["valid_to"] for r in stage_history(assign).collect()}
    assert hist[("r3", "Staging")] is not None
    assert hist[("r3", "Production")] is None

    bad = {r["run_id"]: r["reason"] for r in stage_assignment_anomalies(assign, runs).collect()}
    assert bad["r9"] == "unknown_run"
    assert bad["r2"] == "not_finished"
    assert "r1" not in bad
