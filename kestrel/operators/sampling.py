"""Repeatable splitting and exact-size resampling.

Randomness is keyed: a uniform number is a hash of the seed and a key
(``functions.columns.keyed_uniform``), so a split or a draw depends only
on values, never on partitioning, file order or cluster layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import clip_lower, keyed_index, keyed_uniform, perturb_scale, perturb_shift
from .prefix import running_total


def train_val_split(
    df: DataFrame, key: str = "PassengerId", fraction: float = 0.8, seed: int = 42
) -> DataFrame:
    """Add ``split`` ('train' or 'validation') from a keyed uniform of ``key``.

    Rows sharing a key fall on the same side; membership repeats exactly for
    the same seed on any layout.
    """
    u = keyed_uniform(f"split:{seed}", key)
    return df.withColumn("split", F.when(u < F.lit(fraction), "train").otherwise("validation"))


def split_counts(split: DataFrame, key: str = "PassengerId", label: str = "Survived") -> DataFrame:
    """Rows, distinct keys and positives per side."""
    keys = split.select("split", key).distinct().groupBy("split").agg(F.count(F.lit(1)).alias("n_passengers"))
    rows = split.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(F.when(F.col(label) == 1, 1)).alias("n_survived")
    )
    return rows.join(keys, "split").select("split", "n_rows", "n_passengers", "n_survived")


def resample(df: DataFrame, n: int, seed: int, draw_col: str = "draw") -> DataFrame:
    """Exactly ``n`` rows drawn uniformly with replacement, repeatably for ``seed``.

    Identical rows are first collapsed with their multiplicity w, so a row
    repeated a third of the table is one record.  Distinct rows are laid on
    [0, N) in a fixed order (hash of the row, then its values) by a bucketed
    running total; draw d picks position pmod(hash(seed, d), N), and the
    row owning a position is found as the greatest start not above it, by a
    bucketed running maximum over the union of starts and draws.  The final
    equi-join on the start carries each draw's row.
    """
    if n < 0:
        raise ValueError("n must be non-negative")
    spark = df.sparkSession
    cols = df.columns
    rows = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_w"))
    rows = rows.withColumn("_h", F.xxhash64(*cols))
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "8")))
    g = F.shiftright(F.col("_h"), 54)  # the top bits: buckets in hash order, as many on any layout
    rows = rows.withColumn("_g", F.lit(0))
    placed = running_total(rows, ["_g"], ["_h", *cols], "_w", "_end", bucket=g.cast("int"))
    placed = placed.withColumn("_start", F.col("_end") - F.col("_w")).drop("_end", "_g")
    # Distinct rows lie in order of their hash, whatever the number of partitions.
    placed = placed.persist()
    total = placed.agg(F.sum("_w")).first()[0] or 0
    if n == 0:
        placed.unpersist()
        return df.limit(0).select(F.lit(0).cast("bigint").alias(draw_col), *cols)
    if total == 0:
        placed.unpersist()
        raise ValueError("cannot draw rows from an empty table")
    draws = spark.range(0, n, 1, max(1, min(parts, n // 100_000 + 1))).select(
        F.col("id").alias(draw_col)
    ).withColumn("_pos", keyed_index(f"draw:{seed}", total, draw_col))
    nb = max(1, min(4 * parts, (total // 1000) + 1))
    starts = placed.select(F.col("_start").alias("_pos"), F.lit(0).alias("_kind"), F.col("_start").alias("_own"))
    points = draws.select("_pos", F.lit(1).alias("_kind"), F.lit(None).cast("bigint").alias("_own"), draw_col)
    allp = starts.withColumn(draw_col, F.lit(None).cast("bigint")).unionByName(points)
    bucket = F.floor(F.col("_pos") * F.lit(nb) / F.lit(total)).cast("int")
    located = running_total(
        allp.withColumn("_one", F.lit(0)), ["_one"], ["_pos", "_kind"], "_own", "_row", bucket=bucket, how="max"
    ).filter(F.col("_kind") == 1)
    picked = located.join(placed.withColumnRenamed("_start", "_row"), "_row").select(
        F.col(draw_col).cast("bigint").alias(draw_col), *cols
    )
    return picked


def synthesize_drifted_batch(
    df: DataFrame,
    n: int = 200,
    seed: int = 0,
    scale: tuple[float, float] = (1.2, 1.5),
    shift: tuple[int, int] = (-5, 5),
    floor: float = 0.0,
) -> DataFrame:
    """A stand-in new batch: ``resample`` then perturb Fare (scale) and Age (shift, floor).

    Each factor is keyed on the seed, the column name and the draw, so
    columns and draws are independent and repeatable.
    """
    drawn = resample(df, n, seed)
    uf = keyed_uniform(f"noise:{seed}:Fare", "draw")
    ua = keyed_uniform(f"noise:{seed}:Age", "draw")
    return drawn.withColumn("Fare", perturb_scale("Fare", uf, *scale)).withColumn(
        "Age", clip_lower(perturb_shift("Age", ua, *shift), floor)
    )
