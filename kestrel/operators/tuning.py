"""Cross-validation of the survival forest with folds keyed by passenger."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import TabularProfile
from ..functions.columns import keyed_index
from ..workspace import stored
from . import models as ML
from .metrics import exact_auc


def cross_validate(
    train: DataFrame, grid: Sequence[tuple[int, int]], folds: int = 3, profile: TabularProfile = TabularProfile(), parallel: int = 4
) -> DataFrame:
    """One row per (trees, depth) of ``grid``: its AUC on each fold, their mean, and which is best.

    All rows of a passenger share a fold, and the same seed gives the same
    folds on any layout.  Up to ``parallel`` forests are fitted at a time, fewer
    on a large table; the AUCs of all of them come from one pass over their scores.  A fold with one
    class only has no AUC and is left out of the mean.  ``best`` is the
    greatest mean, ties going to fewer trees and then to less depth.
    """
    fold = keyed_index(f"fold:{profile.seed}", folds, profile.key)
    placed = stored(train.withColumn("fold", fold.cast("int")), "folds")

    def scores(job: tuple[tuple[int, int], int]) -> DataFrame:
        (trees, depth), held = job
        model = ML.fit_survival_forest(placed.filter(F.col("fold") != held), replace(profile, num_trees=trees, max_depth=depth))
        own = ML.score(model, placed.filter(F.col("fold") == held))
        return own.select(F.lit(trees).alias("num_trees"), F.lit(depth).alias("max_depth"), "fold", "p1", F.col(profile.label).alias("label"))

    with ThreadPool(ML.forests_at_once(placed.count(), parallel)) as pool:
        scored = pool.map(scores, [(point, held) for point in grid for held in range(folds)], chunksize=1)
    auc = exact_auc(reduce(DataFrame.unionByName, scored), "p1", "label", ["num_trees", "max_depth", "fold"])
    by_fold = F.map_from_entries(F.collect_list(F.struct("fold", F.col("auc"))))
    table = auc.groupBy("num_trees", "max_depth").agg(by_fold.alias("of"), F.avg("auc").alias("mean_auc"))
    per_fold = F.array(*(F.try_element_at("of", F.lit(i)) for i in range(folds))).alias("fold_auc")
    rows = stored(table.select("num_trees", "max_depth", per_fold, "mean_auc"), "grid")
    order = F.struct(F.coalesce("mean_auc", F.lit(-1.0)), -F.col("num_trees"), -F.col("max_depth"))
    best = rows.agg(F.max(order)).scalar()
    return rows.withColumn("best", order.eqNullSafe(best))
