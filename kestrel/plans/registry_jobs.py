"""Jobs over run records and stage assignments."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import registry as R
from ..sources import files
from ..workspace import fresh_dir, read_table

SURVIVAL_MODEL = "passenger_survival_rf"

# Reference SQL (DuckDB dialect, tables as views under their names) for some
# of the jobs below; the tests compare each job with its statement.
STAGE_HISTORY_SQL = """
SELECT run_id, stage, assigned_at AS valid_from,
       lead(assigned_at) OVER (PARTITION BY run_id ORDER BY assigned_at, stage, assigned_by) AS valid_to,
       assigned_by
FROM (SELECT DISTINCT run_id, stage, assigned_at, assigned_by FROM stage_assignments)
"""

RUN_OUTCOMES_WEEKLY_SQL = """
SELECT experiment, CAST(date_trunc('week', started_at) AS DATE) AS week, count(*) AS n_runs,
       count(*) FILTER (WHERE status = 'FINISHED') AS n_finished,
       count(*) FILTER (WHERE status = 'FAILED') AS n_failed,
       count(*) FILTER (WHERE status = 'RUNNING') AS n_running,
       count(*) FILTER (WHERE status = 'FAILED') / count(*) AS failed_share,
       avg(date_diff('microsecond', started_at, finished_at) / 1e6) AS mean_duration_s
FROM model_runs
GROUP BY 1, 2
"""

STAGE_ASSIGNMENT_ANOMALIES_SQL = """
SELECT * FROM (
  SELECT a.run_id, a.stage, a.assigned_at, a.assigned_by,
         CASE WHEN r.run_id IS NULL THEN 'unknown_run'
              WHEN r.status <> 'FINISHED' THEN 'not_finished'
              WHEN r.model_name IS NULL THEN 'not_registered' END AS reason
  FROM (SELECT DISTINCT run_id, stage, assigned_at, assigned_by FROM stage_assignments) a
  LEFT JOIN model_runs r ON a.run_id = r.run_id
) WHERE reason IS NOT NULL
"""

MODEL_VERSIONS_SQL = """
WITH v AS (
  SELECT model_name AS name,
         CAST(row_number() OVER (PARTITION BY model_name ORDER BY finished_at, run_id) AS INTEGER) AS version,
         run_id, model_path AS path
  FROM model_runs WHERE status = 'FINISHED' AND model_name IS NOT NULL
), latest AS (
  SELECT run_id, max(stage) AS stage
  FROM (SELECT run_id, stage, assigned_at, max(assigned_at) OVER (PARTITION BY run_id) AS last_at
        FROM stage_assignments)
  WHERE assigned_at = last_at
  GROUP BY run_id
)
SELECT v.name, v.version, v.run_id, CASE WHEN l.stage <> 'None' THEN l.stage END AS stage, v.path
FROM v LEFT JOIN latest l ON v.run_id = l.run_id
"""

# Brute force: every request against every assignment made up to its receipt.
SERVING_VERSION_ASOF_SQL = """
WITH v AS (
  SELECT run_id, model_name,
         CAST(row_number() OVER (PARTITION BY model_name ORDER BY finished_at, run_id) AS INTEGER) AS version
  FROM model_runs WHERE status = 'FINISHED' AND model_name IS NOT NULL
), a AS (
  SELECT v.version, s.assigned_at, max(s.stage) AS stage
  FROM (SELECT DISTINCT run_id, stage, assigned_at FROM stage_assignments) s JOIN v ON s.run_id = v.run_id
  WHERE v.model_name = 'passenger_survival_rf'
  GROUP BY v.version, s.assigned_at
), r AS (
  SELECT row_number() OVER () AS rid, request_id, received_at FROM score_requests
), state AS (
  SELECT r.rid, a.version, arg_max(a.stage, a.assigned_at) AS stage
  FROM r JOIN a ON a.assigned_at <= r.received_at
  GROUP BY r.rid, a.version
)
SELECT r.request_id, r.received_at,
       (SELECT max(version) FROM state WHERE state.rid = r.rid AND state.stage = 'Staging') AS version
FROM r
"""

# Training runs ranked by their experiment's metric, a repeated metric key
# taking its last entry.
RUN_LEADERBOARD_SQL = """
WITH m AS (
  SELECT experiment, run_id, model_name, finished_at,
         list_filter(metrics, lambda e: e.key = CASE experiment WHEN 'survival' THEN 'val_auc'
                                                                 WHEN 'digits' THEN 'val_accuracy' END)[-1].value AS metric_value
  FROM model_runs WHERE starts_with(run_name, 'train_') AND status = 'FINISHED'
), r AS (
  SELECT experiment,
         CAST(row_number() OVER (PARTITION BY experiment ORDER BY metric_value DESC, finished_at, run_id) AS INTEGER) AS rank,
         run_id, model_name, metric_value, finished_at
  FROM m WHERE metric_value IS NOT NULL
)
SELECT * FROM r WHERE rank <= 5
"""


def _runs(spark, folder):
    return read_table(spark, folder, "model_runs")


def _stages(spark, folder):
    return read_table(spark, folder, "stage_assignments")


def versions(spark: SparkSession, folder: str) -> DataFrame:
    """Model versions with their current stage."""
    return R.model_versions(_runs(spark, folder), _stages(spark, folder))


def model_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Versions of each registered model and their current stage."""
    return versions(spark, folder)


def latest_in_stage(
    spark: SparkSession, folder: str, name: str = SURVIVAL_MODEL, stage: str = "Staging"
) -> DataFrame:
    """Newest version of a model in a stage; fails when there is none."""
    return R.latest_in_stage(versions(spark, folder), name, stage)


def stage_history(spark: SparkSession, folder: str) -> DataFrame:
    """Stage intervals of every run."""
    return R.stage_history(_stages(spark, folder))


def stage_assignment_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Assignments that point at runs that cannot be served."""
    return R.stage_assignment_anomalies(_stages(spark, folder), _runs(spark, folder))


def run_outcomes_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly run counts by experiment and status."""
    return R.run_outcomes_weekly(_runs(spark, folder))


def training_params_table(spark: SparkSession, folder: str) -> DataFrame:
    """Training parameters as typed columns beside metrics."""
    return R.training_params_table(_runs(spark, folder))


def metric_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Rolling validation metric over successive versions."""
    runs = _runs(spark, folder)
    return R.metric_trend(runs, R.model_versions(runs, _stages(spark, folder)))


def run_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Top five finished training runs per experiment."""
    return R.run_leaderboard(_runs(spark, folder))


def evaluation_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluation runs linked to the trained run and version they scored."""
    runs = _runs(spark, folder)
    return R.evaluation_lineage(runs, R.model_versions(runs, _stages(spark, folder)))


def current_stage_upsert(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Merge all stage assignments into a current-stage table keyed by run_id.

    The assignments are merged in two pieces (by a hash of the row) into an
    empty table, each merge writing a new version of the table.
    """
    out = out or fresh_dir(spark, "current_stage")
    a = _stages(spark, folder)
    piece = F.pmod(F.xxhash64(*a.columns), F.lit(2))
    current = None
    for i in range(2):
        merged = R.merge_current_stages(current, a.filter(piece == i))
        path = os.path.join(out, f"v{i + 1}")
        files.write_parquet(merged, path)
        current = spark.read.parquet(path)
    return current.select("run_id", "stage", F.col("assigned_at").cast("timestamp").alias("assigned_at"), "assigned_by")


def metrics_json_export(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write finished evaluation metrics as JSON Lines and read them back as rows."""
    out = out or os.path.join(fresh_dir(spark, "metrics_json"), "metrics")
    ev = _runs(spark, folder).filter(
        F.col("run_name").startswith("evaluate_") & (F.col("status") == "FINISHED")
    ).select("run_id", R.last_wins_map("metrics").alias("metrics"))
    files.write_json(ev, out)
    back = files.read_json(spark, out, "run_id string, metrics map<string,double>")
    return back.select("run_id", F.explode("metrics").alias("metric", "value"))


def serving_version_asof(spark: SparkSession, folder: str, name: str = SURVIVAL_MODEL) -> DataFrame:
    """For every scoring request, the newest Staging version when it was received."""
    steps = R.staging_steps(versions(spark, folder), _stages(spark, folder), name)
    req = read_table(spark, folder, "score_requests").select("request_id", "received_at")
    res = R.version_asof(req, "received_at", steps)
    return res.select("request_id", F.col("received_at").cast("timestamp").alias("received_at"), "version")
