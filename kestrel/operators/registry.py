"""Run records, model versions and stages as tables.

Runs (one row per training or evaluation run, with key/value lists of
params and metrics) and stage assignments are plain tables.  Versions are a
query over them: the finished, registered training runs of a model,
numbered by finish time.  A version's stage is that of its latest
assignment.  Nothing here keeps state outside the tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import utc_ts
from .prefix import next_in_order, running_total
from .topk import top_k

# Validation metric of each experiment and of each registered model.
EXPERIMENT_METRIC = {"survival": "val_auc", "digits": "val_accuracy"}
MODEL_METRIC = {"passenger_survival_rf": "val_auc", "digit_logit": "val_accuracy"}


def last_wins_map(entries: str) -> Column:
    """A map from a key/value list where a repeated key keeps its last entry."""
    return F.expr(
        f"map_from_entries(filter({entries}, (e, i) -> NOT array_contains("
        f"slice(transform({entries}, x -> x.key), i + 2, greatest(size({entries}), 1)), e.key)))"
    )


def seconds_between(start: str, end: str) -> Column:
    return F.expr(f"timestampdiff(MICROSECOND, {start}, {end})") / F.lit(1e6)


def run_results(runs: DataFrame) -> DataFrame:
    """One tidy row per run: params and metrics as maps, duration, artifact count."""
    return runs.select(
        "run_id",
        "experiment",
        "run_name",
        "status",
        utc_ts("started_at").alias("started_at"),
        utc_ts("finished_at").alias("finished_at"),
        seconds_between("started_at", "finished_at").alias("duration_s"),
        last_wins_map("params").alias("params"),
        last_wins_map("metrics").alias("metrics"),
        F.size("artifacts").cast("int").alias("n_artifacts"),
    )


def current_stages(assignments: DataFrame) -> DataFrame:
    """Per run: the stage of its latest assignment (ties: alphabetically last stage)."""
    return assignments.groupBy("run_id").agg(
        F.max_by("stage", F.struct("assigned_at", "stage")).alias("stage")
    )


def model_versions(runs: DataFrame, assignments: DataFrame) -> DataFrame:
    """Versions 1, 2, ... per model name by (finished_at, run_id), with current stage.

    The numbering is a bucketed running count, so one model with most of
    the runs is still spread over many tasks.
    """
    trained = runs.filter((F.col("status") == "FINISHED") & F.col("model_name").isNotNull()).select(
        F.col("model_name").alias("name"), "run_id", "finished_at", F.col("model_path").alias("path"),
        F.lit(1).alias("_one"),
    )
    numbered = running_total(trained, ["name"], ["finished_at", "run_id"], "_one", "version")
    stages = current_stages(assignments.distinct())
    return numbered.join(stages, "run_id", "left").select(
        "name",
        F.col("version").cast("int").alias("version"),
        "run_id",
        F.when(F.col("stage") != "None", F.col("stage")).alias("stage"),
        "path",
    )


def latest_in_stage(versions: DataFrame, name: str, stage: str) -> DataFrame:
    """The highest version of ``name`` whose current stage is ``stage``.

    When there is none the plan fails on execution with an error.
    """
    pick = versions.filter((F.col("name") == name) & (F.col("stage") == stage)).agg(
        F.max_by(F.struct("version", "run_id", "path"), "version").alias("v")
    )
    missing = F.raise_error(F.lit(f"no version of {name} is in stage {stage}"))
    return pick.select(
        F.lit(name).alias("name"),
        F.when(F.col("v").isNull(), missing.cast("int")).otherwise(F.col("v.version")).alias("version"),
        F.col("v.run_id").alias("run_id"),
        F.col("v.path").alias("path"),
    )


def stage_history(assignments: DataFrame) -> DataFrame:
    """Stage intervals per run: each assignment holds until the run's next one."""
    from pyspark.sql import Window

    d = assignments.distinct()
    w = Window.partitionBy("run_id").orderBy("assigned_at", "stage", "assigned_by")
    return d.select(
        "run_id",
        "stage",
        utc_ts("assigned_at").alias("valid_from"),
        utc_ts(F.lead("assigned_at").over(w)).alias("valid_to"),
        "assigned_by",
    )


def stage_assignment_anomalies(assignments: DataFrame, runs: DataFrame) -> DataFrame:
    """Distinct assignments whose run is no model version, with the reason."""
    r = runs.select("run_id", "status", "model_name", F.lit(True).alias("_known"))
    d = assignments.distinct().join(r, "run_id", "left")
    reason = (
        F.when(F.col("_known").isNull(), "unknown_run")
        .when(F.col("status") != "FINISHED", "not_finished")
        .when(F.col("model_name").isNull(), "not_registered")
    )
    return d.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(
        "run_id", "stage", utc_ts("assigned_at").alias("assigned_at"), "assigned_by", "reason"
    )


def run_outcomes_weekly(runs: DataFrame) -> DataFrame:
    """Runs per experiment and ISO week (Monday) by status, failure share, mean duration."""
    week = F.date_trunc("week", F.col("started_at")).cast("date")
    g = runs.groupBy("experiment", week.alias("week")).agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.count(F.when(F.col("status") == "FINISHED", 1)).alias("n_finished"),
        F.count(F.when(F.col("status") == "FAILED", 1)).alias("n_failed"),
        F.count(F.when(F.col("status") == "RUNNING", 1)).alias("n_running"),
        F.avg(seconds_between("started_at", "finished_at")).alias("mean_duration_s"),
    )
    return g.select(
        "experiment", "week", "n_runs", "n_finished", "n_failed", "n_running",
        (F.col("n_failed") / F.col("n_runs")).alias("failed_share"), "mean_duration_s",
    )


def training_params_table(runs: DataFrame) -> DataFrame:
    """Training runs with model, numTrees, maxDepth, maxIter as typed columns and metrics."""
    t = runs.filter(F.col("run_name").startswith("train_")).select(
        "run_id", last_wins_map("params").alias("p"), last_wins_map("metrics").alias("m")
    )

    def as_int(key: str) -> Column:
        v = F.col("p")[key]
        return F.when(v.rlike(r"^[+-]?[0-9]+$"), v.try_cast("int"))

    return t.select(
        "run_id",
        F.col("p")["model"].alias("model"),
        as_int("numTrees").alias("num_trees"),
        as_int("maxDepth").alias("max_depth"),
        as_int("maxIter").alias("max_iter"),
        F.col("m")["train_time_s"].alias("train_time_s"),
        F.coalesce(F.col("m")["val_auc"], F.col("m")["val_accuracy"]).alias("val_metric"),
    )


def _model_metric(name: Column, metrics: Column) -> Column:
    expr = F.lit(None).cast("double")
    for model, key in MODEL_METRIC.items():
        expr = F.when(name == model, metrics[key]).otherwise(expr)
    return expr


def metric_trend(runs: DataFrame, versions: DataFrame, window: int = 5) -> DataFrame:
    """Per model: metric by version, rolling mean over the last ``window`` versions, delta.

    Neighbouring versions are reached by equi-joins on (name, version), so a
    model with many versions is not one task.
    """
    m = runs.select("run_id", "finished_at", last_wins_map("metrics").alias("mm"))
    v = versions.join(m, "run_id").select(
        "name", "version", "finished_at", _model_metric(F.col("name"), F.col("mm")).alias("metric")
    )
    spread = v.select(
        "name", F.explode(F.sequence(F.col("version"), F.col("version") + (window - 1))).alias("target"), "metric"
    )
    rolling = spread.groupBy("name", F.col("target").alias("version")).agg(F.avg("metric").alias("rolling_mean"))
    prev = v.select("name", (F.col("version") + 1).alias("version"), F.col("metric").alias("prev_metric"))
    return (
        v.join(rolling, ["name", "version"], "left")
        .join(prev, ["name", "version"], "left")
        .select(
            "name", "version", utc_ts("finished_at").alias("finished_at"), "metric", "rolling_mean",
            (F.col("metric") - F.col("prev_metric")).alias("delta"),
        )
    )


def run_leaderboard(runs: DataFrame, k: int = 5) -> DataFrame:
    """Best k finished training runs per experiment by the experiment's metric."""
    mexpr = F.lit(None).cast("double")
    mm = last_wins_map("metrics")
    for exp, key in EXPERIMENT_METRIC.items():
        mexpr = F.when(F.col("experiment") == exp, mm[key]).otherwise(mexpr)
    t = runs.filter(F.col("run_name").startswith("train_") & (F.col("status") == "FINISHED")).select(
        "experiment", "run_id", "model_name", mexpr.alias("metric_value"), "finished_at"
    ).filter(F.col("metric_value").isNotNull())
    order = [F.col("metric_value").desc(), F.col("finished_at").asc(), F.col("run_id").asc()]
    ranked = top_k(t, ["experiment"], order, k, ["run_id"])
    return ranked.select(
        "experiment", "rank", "run_id", "model_name", "metric_value", utc_ts("finished_at").alias("finished_at")
    )


def evaluation_lineage(runs: DataFrame, versions: DataFrame) -> DataFrame:
    """Each evaluation run with its parent run's status and model version."""
    ev = runs.filter(F.col("run_name").startswith("evaluate_")).select(
        F.col("run_id").alias("eval_run_id"),
        F.col("status").alias("eval_status"),
        "parent_run_id",
        last_wins_map("metrics").alias("mm"),
    )
    parents = runs.select(F.col("run_id").alias("parent_run_id"), F.col("status").alias("parent_status"))
    vers = versions.select(F.col("run_id").alias("parent_run_id"), F.col("name").alias("model_name"), "version")
    return (
        ev.join(parents, "parent_run_id", "left")
        .join(vers, "parent_run_id", "left")
        .select(
            "eval_run_id", "eval_status", "parent_run_id", "parent_status", "model_name", "version",
            F.coalesce(F.col("mm")["val_auc"], F.col("mm")["val_accuracy"]).alias("eval_metric"),
        )
    )


def merge_current_stages(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Upsert assignments into a current-stage table keyed by run_id.

    The winner per run is the greatest (assigned_at, stage, assigned_by), so
    merging in any order, in pieces or twice gives the same table.
    """
    cols = ["run_id", "stage", "assigned_at", "assigned_by"]
    rows = updates.select(*cols)
    if current is not None:
        rows = current.select(*cols).unionByName(rows)
    key = F.struct("assigned_at", "stage", "assigned_by")
    return rows.groupBy("run_id").agg(F.max_by(F.struct("stage", "assigned_at", "assigned_by"), key).alias("w")).select(
        "run_id", "w.stage", "w.assigned_at", "w.assigned_by"
    )


def staging_steps(
    versions: DataFrame, assignments: DataFrame, name: str, stage: str = "Staging"
) -> DataFrame:
    """Step function of the highest version of ``name`` in ``stage`` over time.

    Rows (step_from, step_to, version): on [step_from, step_to) the answer is
    ``version`` (NULL when no version is in the stage); the last step is open.
    Each run's state at an instant is that of its latest assignment at or
    before it, ties resolved to the alphabetically last stage.
    """
    from pyspark.sql import Window

    v = versions.filter(F.col("name") == name).select("run_id", "version")
    a = assignments.distinct().join(v, "run_id")
    # One state per (run, instant): the alphabetically last stage at that instant.
    a = a.groupBy("run_id", "version", "assigned_at").agg(F.max("stage").alias("stage"))
    w = Window.partitionBy("run_id").orderBy("assigned_at")
    spans = a.select(
        "version", F.col("assigned_at").alias("s_from"), F.lead("assigned_at").over(w).alias("s_to"), "stage"
    ).filter(F.col("stage") == stage)
    points = a.select(F.col("assigned_at").alias("t")).distinct()
    # A span counts at instant t when s_from <= t < s_to; spans are joined to
    # the change points by day buckets of the span, then filtered.
    day = F.expr("sequence(to_date(s_from), to_date(coalesce(s_to, s_from)))")
    sb = spans.select("*", F.explode(day).alias("d"))
    pend = spans.filter(F.col("s_to").isNull()).select("version", "s_from")
    pb = points.withColumn("d", F.to_date("t"))
    closed = pb.join(sb.filter(F.col("s_to").isNotNull()), "d").filter(
        (F.col("s_from") <= F.col("t")) & (F.col("t") < F.col("s_to"))
    ).select("t", "version")
    # Open spans (the run's last assignment) hold for every later instant, so
    # the best open version at t is a running maximum over the span starts.
    marks = points.select("t", F.lit(None).cast("int").alias("_w"), F.lit(True).alias("_point")).unionByName(
        pend.select(F.col("s_from").alias("t"), F.col("version").cast("int").alias("_w"), F.lit(False).alias("_point"))
    )
    opened = (
        running_total(marks, (), "t", "_w", "version", bucket=F.to_date("t"), how="max")
        .filter(F.col("_point") & F.col("version").isNotNull())
        .select("t", "version")
    )
    best = closed.unionByName(opened).groupBy("t").agg(F.max("version").alias("version"))
    steps = points.join(best, "t", "left")
    return next_in_order(steps, "t", "step_to").select(
        F.col("t").alias("step_from"), "step_to", F.col("version").cast("int").alias("version")
    )


def version_asof(events: DataFrame, ts: str, steps: DataFrame, out: str = "version") -> DataFrame:
    """Attach the step-function value in force at each event's ``ts``.

    Closed steps are cut into day buckets and equi-joined on the day, then
    filtered to step_from <= ts < step_to (steps are disjoint, so each event
    matches at most one).  The open last step applies from its start on.
    Whether the bucketed step table is broadcast is left to adaptive execution,
    which knows its size by then.
    """
    closed = steps.filter(F.col("step_to").isNotNull())
    day = F.expr("sequence(to_date(step_from), to_date(step_to))")
    sb = closed.select(
        F.col("step_from").alias("_f"), F.col("step_to").alias("_t"), F.col("version").alias("_v"),
        F.explode(day).alias("_d"),
    )
    # The open step is one row; its start and value become literals.
    last = steps.filter(F.col("step_to").isNull()).select("step_from", "version").first()
    ev = events.withColumn("_d", F.to_date(ts))
    cond = (ev["_d"] == sb["_d"]) & (sb["_f"] <= ev[ts]) & (ev[ts] < sb["_t"])
    joined = ev.join(sb, cond, "left").drop(sb["_d"])
    value = F.when(F.col("_f").isNotNull(), F.col("_v"))
    if last is not None:
        value = value.when(F.col(ts) >= F.lit(last["step_from"]), F.lit(last["version"]))
    return joined.withColumn(out, value.cast("int")).drop("_d", "_f", "_t", "_v")
