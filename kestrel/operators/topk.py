"""Top-k per group without sending a hot group to one task.

Rows are first ranked inside (group, salt) slices, where the salt is a
hash of a row key; only the best k of each slice survive, so the final
ranking per group sees at most ``salts * k`` rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    k: int,
    salt_key: Sequence[str],
    rank_col: str = "rank",
    salts: int = 64,
) -> DataFrame:
    """Keep the first ``k`` rows per group under ``order`` and number them 1..k.

    ``order`` must be a total order (end with a unique key) for ranks to be
    repeatable.
    """
    groups = list(groups)
    salted = df.withColumn("_kst_salt", F.pmod(F.xxhash64(*salt_key), F.lit(salts)))
    w1 = Window.partitionBy(*groups, "_kst_salt").orderBy(*order)
    local = salted.withColumn("_kst_r", F.row_number().over(w1)).filter(F.col("_kst_r") <= k)
    w2 = Window.partitionBy(*groups).orderBy(*order)
    return (
        local.drop("_kst_r", "_kst_salt")
        .withColumn(rank_col, F.row_number().over(w2).cast("int"))
        .filter(F.col(rank_col) <= k)
    )
