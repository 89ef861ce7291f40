"""Exact classification metrics as aggregations.

AUC is computed from counts per distinct score: with p and q the
positives and negatives at a score and c the running count of negatives
up to and including it, AUC = sum p*(2c - q) / (2 * P * Q), so ties count
one half.  The counts are sorted into ranges once and their running total is
taken range by range, so scored rows are read once and no task sees a whole
column.  There is no binning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .prefix import running_total


def exact_auc(df: DataFrame, score: str, label: str, groups: Sequence[str] = ()) -> DataFrame:
    """Per group: auc (NULL with one class), n_pos and n_neg.

    ``label`` is 1 for positives and 0 for negatives; other labels and NULL
    scores are ignored.
    """
    groups = list(groups)
    pos = F.col(label) == 1
    neg = F.col(label) == 0
    counts = (
        df.filter(F.col(score).isNotNull() & (pos | neg))
        .groupBy(*groups, F.col(score).cast("double").alias("_s"))
        .agg(F.count(F.when(pos, 1)).alias("_p"), F.count(F.when(neg, 1)).alias("_q"))
    )
    keyed = counts if groups else counts.withColumn("_all", F.lit(0))
    keys = groups or ["_all"]
    cum = running_total(keyed, keys, "_s", "_q", "_c")
    agg = cum.groupBy(*keys).agg(
        # Decimals: the number of pairs outgrows 64 bits at a few billion rows.
        F.sum(F.col("_p").cast("decimal(19,0)") * (2 * F.col("_c") - F.col("_q")).cast("decimal(19,0)")).alias("_num"),
        F.sum("_p").alias("n_pos"),
        F.sum("_q").alias("n_neg"),
    )
    auc = F.when(
        (F.col("n_pos") > 0) & (F.col("n_neg") > 0),
        F.col("_num").cast("double") / (F.lit(2.0) * F.col("n_pos") * F.col("n_neg")),
    )
    out = agg.select(*groups, auc.alias("auc"), F.col("n_pos").cast("bigint"), F.col("n_neg").cast("bigint"))
    return out


def accuracy(df: DataFrame, prediction: str = "prediction", label: str = "label") -> DataFrame:
    """One row: share of rows whose prediction equals the label, and n."""
    return df.agg(
        F.avg((F.col(prediction).cast("double") == F.col(label).cast("double")).cast("double")).alias(
            "accuracy"
        ),
        F.count(F.lit(1)).alias("n"),
    )


def confusion_matrix(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Counts over observed actual x observed predicted classes, zero-filled."""
    pairs = df.select(F.col(actual).cast("double").alias("actual"), F.col(predicted).cast("double").alias("predicted"))
    counts = pairs.groupBy("actual", "predicted").agg(F.count(F.lit(1)).alias("n"))
    # The predicted axis is one small array of observed classes, spread
    # over the observed actual classes.
    predicted_axis = counts.agg(F.array_sort(F.collect_set("predicted")).alias("_ps"))
    grid = (
        counts.select("actual").distinct()
        .join(F.broadcast(predicted_axis), how="inner")
        .select("actual", F.explode("_ps").alias("predicted"))
    )
    return grid.join(counts, ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


def quality_by_group(scored: DataFrame, columns: Sequence[str], label: str, score: str = "p1", prediction: str = "prediction") -> DataFrame:
    """Accuracy, calibration and exact AUC for each value of each column, and for all rows.

    One row per (feature, value); a NULL value is a group of its own.
    """
    whole = F.struct(F.lit("all").alias("feature"), F.lit("all").alias("value"))
    own = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in columns]
    rows = scored.select(F.explode(F.array(whole, *own)).alias("of"), label, score, prediction)
    shares = rows.groupBy("of").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col(label) == 1).cast("double")).alias("survived_share"),
        F.avg(score).alias("mean_probability"),
        F.avg((F.col(prediction) == F.col(label)).cast("double")).alias("accuracy"),
    )
    auc = exact_auc(rows, score, label, ["of"]).select("of", "auc")
    return shares.join(auc, "of", "left").select("of.*", "n", "survived_share", "mean_probability", "accuracy", "auc")
