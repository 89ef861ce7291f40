"""Streaming jobs over the scoring-request log.

A retried request counts as its earliest received delivery.  The scoring
stream keeps the ids it has seen as keyed state, and the hourly windows keep
their rows until the window closes, so neither reads its history again.
Outputs are epoch-keyed writes, exactly-once with the checkpoint.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import TabularProfile
from ..operators import models as ML
from ..operators import prepare as prep
from ..operators import requests as Q
from .runner import disk_state, read_or_empty, run_batches, run_to_end, stream_table, write_epoch

PROFILE = TabularProfile()


def score_request_stream(
    spark: SparkSession,
    folder: str,
    model: PipelineModel,
    version: int,
    age_mean: float | None,
    out: str,
    max_files: int | None = None,
) -> tuple[str, str]:
    """Score arriving requests with one model version fixed for the run.

    Two queries share the source: every invalid input row goes to
    ``out/quarantine``; the earliest delivery of each request_id, when valid,
    is prepared like the batch scorer (Age from the training mean, missing
    Embarked as the default port) and scored into ``out/scored``.  Requests
    arrive in received_at order, so an id seen in an earlier micro-batch is a
    retry.  The ids stay in the state store without a time limit; a micro-batch
    looks up only those that arrive.
    """
    quarantine, scored = (os.path.join(out, p) for p in ("quarantine", "scored"))
    src = stream_table(spark, folder, "score_requests", max_files)
    bad = Q.parse_requests(src, ("request_id", "client_id", "received_at")).filter(~F.col("valid"))
    run_to_end(
        bad.select("request_id", "client_id", "received_at", "reason").writeStream.format("parquet").option("path", quarantine),
        os.path.join(out, "checkpoint_quarantine"),
    )

    # An id is new while the first and the last micro-batch that brought it are the same.
    parsed = Q.parse_requests(src, ("request_id", "received_at")).withColumn("_batch_time", F.current_timestamp())
    request = F.struct("valid", *(name for name, _, _ in Q.FEATURE_TYPES))
    seen = parsed.groupBy("request_id").agg(
        F.min_by(request, "received_at").alias("request"), F.min("_batch_time").alias("first"), F.max("_batch_time").alias("last")
    )

    def body(mb: DataFrame, epoch: int) -> None:
        good = mb.filter(F.col("first") == F.col("last")).select("request_id", "request.*").filter("valid")
        good = good.withColumn("Age", F.coalesce(prep.clean_double("Age"), F.lit(age_mean).cast("double")))
        good = prep.fill_category(good, "Embarked", PROFILE.embarked_fill)
        rows = ML.score(model, good).select("request_id", "prediction", F.lit(version).cast("int").alias("model_version"))
        write_epoch(rows, scored, epoch)

    with disk_state(spark):
        run_batches(seen, body, os.path.join(out, "checkpoint_scored"), mode="update")
    return scored, quarantine


SCORED = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("prediction", T.DoubleType()),
        T.StructField("model_version", T.IntegerType()),
    ]
)
WINDOWS = T.StructType(
    [
        T.StructField("client_id", T.StringType()),
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("n_requests", T.LongType()),
        T.StructField("n_invalid", T.LongType()),
    ]
)
ON_TIME = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("client_id", T.StringType()),
        T.StructField("sent_at", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("valid", T.BooleanType()),
        T.StructField("day", T.DateType()),
    ]
)
MARK = T.StructType([T.StructField("received_at", T.TimestampNTZType())])

MAX_LAG = "INTERVAL 2 HOURS"
CLOSED_AFTER = "INTERVAL 3 HOURS"


def request_volume_windows(
    spark: SparkSession, folder: str, out: str, final: bool = False, max_files: int | None = None
) -> str:
    """Hourly request counts per client on the client clock, closed windows only.

    A row counts when it was received at most two hours after it was sent;
    each request counts once, as its earliest such delivery.  A window
    [h, h+1h) is closed once a request received after h+3h was seen, since no
    on-time row of it can come later.  Each run appends the windows that closed
    and never revises one; windows still open wait for the next run, unless
    ``final`` says that no input will follow.  A run reads the rows of windows
    that were open after the run before, and not those of closed ones.
    """
    on_time, windows, marks = (os.path.join(out, p) for p in ("on_time", "windows", "marks"))
    src = stream_table(spark, folder, "score_requests", max_files)
    kept = Q.payload_checks(Q.with_variant(src.filter(F.col("received_at") <= F.col("sent_at") + F.expr(MAX_LAG))))
    kept = kept.withColumn("day", F.to_date("sent_at")).select(*ON_TIME.names)
    run_batches(kept, lambda mb, epoch: write_epoch(mb, on_time, epoch, ("day",)), os.path.join(out, "checkpoint"))

    rows, done = read_or_empty(spark, on_time, ON_TIME), read_or_empty(spark, windows, WINDOWS)
    hour = F.date_trunc("hour", "sent_at").cast("timestamp_ntz")
    closed = read_or_empty(spark, marks, MARK).agg(F.max("received_at") - F.expr(CLOSED_AFTER)).first()[0]
    if closed is not None:
        # All windows before this time were written by earlier runs.
        rows = rows.filter((F.col("day") >= F.lit(closed.date())) & (hour >= F.lit(closed)))
        done = done.filter(F.col("window_start") >= F.lit(closed))
    first = Q.deduplicate_requests(rows, ("client_id", "sent_at", "valid"))
    counts = first.groupBy("client_id", hour.alias("window_start")).agg(
        F.count(F.lit(1)).alias("n_requests"), F.count_if(~F.col("valid")).alias("n_invalid")
    )
    high = rows.agg(F.max("received_at").alias("received_at"))
    if not final:
        counts = counts.filter(F.col("window_start") + F.expr(CLOSED_AFTER) < high.scalar())
    same = [counts[c].eqNullSafe(done[c]) for c in ("client_id", "window_start")]
    counts.join(done, same, "left_anti").write.mode("append").parquet(windows)
    high.filter("received_at is not null").write.mode("append").parquet(marks)
    return windows
