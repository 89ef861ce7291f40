"""Model operators: category indexes, feature vectors, forest and logistic
fits, scoring, importances and run records.

Learned state lives in stock ``pyspark.ml`` stages, so fitting and scoring
run on the executors: ``StringIndexer`` counts categories with one
aggregation, ``RandomForestClassifier`` and ``LogisticRegression`` train
from partition statistics, and a fitted ``PipelineModel`` scores any
DataFrame or stream with the same plan.  Only model metadata (category
labels, importances, run records) ever reaches the driver.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import schemas
from ..config import ImageProfile, TabularProfile


def category_indexes(train: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Index table of each category column: (column, category, index, n).

    Categories are numbered 0 ... k-1 by falling row count, ties in
    ascending code-point order, exactly as ``StringIndexer`` orders them;
    one extra row per column (category NULL, index k) is the slot of NULL
    and unseen values, with n the count of NULL rows.  One aggregation over
    the unpivoted columns; the ranking window only sees distinct values.
    """
    long = train.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("category")) for c in columns])
        ).alias("_kst_c")
    ).select("_kst_c.*")
    counts = long.groupBy("column", "category").agg(F.count(F.lit(1)).alias("n"))
    seen = counts.filter(F.col("category").isNotNull())
    w = Window.partitionBy("column").orderBy(F.desc("n"), F.asc("category"))
    ranked = seen.withColumn("index", (F.row_number().over(w) - 1).cast("int"))
    k = seen.groupBy("column").agg(F.count(F.lit(1)).cast("int").alias("index"))
    nulls = counts.filter(F.col("category").isNull()).select("column", "n")
    all_cols = train.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    extra = (
        all_cols.join(k, "column", "left")
        .join(nulls, "column", "left")
        .select(
            "column",
            F.lit(None).cast("string").alias("category"),
            F.coalesce("index", F.lit(0)).cast("int").alias("index"),
            F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        )
    )
    return ranked.select("column", "category", "index", F.col("n").cast("bigint")).unionByName(extra)


def fit_indexers(train: DataFrame, columns: Sequence[str]):
    """One multi-column ``StringIndexer`` keeping NULL and unseen values as index k."""
    return StringIndexer(
        inputCols=list(columns),
        outputCols=[f"{c}_idx" for c in columns],
        handleInvalid="keep",
        stringOrderType="frequencyDesc",
    ).fit(train)


def feature_assembler(profile: TabularProfile, output: str = "features") -> VectorAssembler:
    """Packs the profile's features in order; a NULL input is an error."""
    return VectorAssembler(inputCols=profile.features, outputCol=output, handleInvalid="error")


def fit_survival_forest(train: DataFrame, profile: TabularProfile = TabularProfile()) -> PipelineModel:
    """Fit indexers, assembler and random forest as one ``PipelineModel``.

    ``maxBins`` is raised above the widest fitted category (plus its NULL
    slot) so a category column never exceeds the bin count.  Each row's node
    is remembered between levels, which gives the same trees without walking
    every tree from its root again.
    """
    indexers = fit_indexers(train, profile.categorical)
    widest = max(len(labels) for labels in indexers.labelsArray) + 1
    assembler = feature_assembler(profile)
    forest = RandomForestClassifier(
        labelCol=profile.label,
        featuresCol="features",
        numTrees=profile.num_trees,
        maxDepth=profile.max_depth,
        seed=profile.seed,
        maxBins=max(32, widest),
        cacheNodeIds=True,
    )
    staged = assembler.transform(indexers.transform(train.withColumn(profile.label, F.col(profile.label).cast("double"))))
    return PipelineModel(stages=[indexers, assembler, forest.fit(staged)])


def forests_at_once(rows: int, most: int) -> int:
    """How many forests to fit at a time on ``rows`` rows each.

    Every fit keeps its rows in memory with two numbers per tree, and on a large
    table it fills the cluster alone.
    """
    return max(1, min(most, 10_000_000 // max(rows, 1)))


def fit_digit_classifier(train: DataFrame, profile: ImageProfile = ImageProfile(), pixels: str = "pixels") -> PipelineModel:
    """Multinomial logistic regression on normalized pixel arrays.

    The array column becomes a vector with ``array_to_vector`` inside a
    one-stage assembler-free pipeline, so scoring needs the same columns.
    """
    staged = train.withColumn("features", array_to_vector(pixels)).withColumn(
        profile.label, F.col(profile.label).cast("double")
    )
    lr = LogisticRegression(labelCol=profile.label, featuresCol="features", maxIter=profile.max_iter)
    return PipelineModel(stages=[lr.fit(staged)])


def score(model: PipelineModel, df: DataFrame, pixels: str | None = None) -> DataFrame:
    """Apply a fitted pipeline; adds ``prediction`` and ``p1`` (class-1 probability)."""
    if pixels is not None:
        df = df.withColumn("features", array_to_vector(pixels))
    out = model.transform(df)
    return out.withColumn("p1", vector_to_array("probability").getItem(1))


def forest_of(model: PipelineModel) -> RandomForestClassificationModel | None:
    for stage in model.stages:
        if isinstance(stage, RandomForestClassificationModel):
            return stage
    return None


def feature_importances(spark: SparkSession, model: PipelineModel, features: Sequence[str]) -> DataFrame:
    """(rank, feature, importance) of the forest, largest first; ties keep feature order.

    A model without a forest gives an empty table.  The importances are
    model metadata (one number per feature), not data.
    """
    forest = forest_of(model)
    schema = "position int, feature string, importance double"
    if forest is None:
        rows = []
    else:
        weights = forest.featureImportances.toArray().tolist()
        rows = [(i, f, float(w)) for i, (f, w) in enumerate(zip(features, weights))]
    table = spark.createDataFrame(rows, schema)
    w = Window.orderBy(F.desc("importance"), F.asc("position"))
    return table.select(F.row_number().over(w).cast("int").alias("rank"), "feature", "importance")


def new_run_id() -> str:
    return uuid.uuid4().hex


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def run_record(
    spark: SparkSession,
    run_id: str,
    experiment: str,
    run_name: str,
    model_name: str | None,
    parent_run_id: str | None,
    status: str,
    started_at: datetime,
    finished_at: datetime | None,
    model_path: str | None,
    params: dict[str, str],
    metrics: dict[str, float],
    artifacts: Sequence[str],
) -> DataFrame:
    """One run row in the run-table schema, for appending to the run table."""
    row = (
        run_id, experiment, run_name, model_name, parent_run_id, status, started_at, finished_at, model_path,
        [(k, str(v)) for k, v in params.items()],
        [(k, None if v is None else float(v)) for k, v in metrics.items()],
        list(artifacts),
    )
    return spark.createDataFrame([row], schemas.MODEL_RUN)


class Timer:
    """Wall-clock seconds of a block (fit time of a run record)."""

    def __enter__(self):
        self.start = time.perf_counter()
        return self

    def __exit__(self, *exc):
        self.seconds = time.perf_counter() - self.start
        return False
