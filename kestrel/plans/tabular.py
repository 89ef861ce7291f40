"""Jobs over the passenger tables: preparation, summaries, splits, checks.

Each job takes the session and the folder holding the tables
(``<folder>/<table>.parquet``) and returns a DataFrame.  Jobs that must
persist a table write it under a fresh folder of the session's checkpoint
directory and return the table read back from there.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions.columns import utc_ts
from ..operators import passengers as P
from ..operators import prepare as prep
from ..operators import sampling
from ..operators.metrics import exact_auc
from ..sources import files
from ..workspace import fresh_dir, read_table

log = logging.getLogger(__name__)

# Reference SQL (DuckDB dialect, tables as views under their names) for the
# summaries below; the tests compare each job with its statement.
AGE_MEAN_SQL = """
SELECT avg(Age) FILTER (WHERE Age IS NOT NULL AND NOT isnan(Age)) AS age_mean,
       count(*) FILTER (WHERE Age IS NOT NULL AND NOT isnan(Age)) AS n_used,
       count(*) FILTER (WHERE Age IS NULL OR isnan(Age)) AS n_missing
FROM passengers
"""

SURVIVAL_ROLLUP_SQL = """
SELECT CASE grouping(Sex, Pclass) WHEN 0 THEN 2 WHEN 1 THEN 1 ELSE 0 END AS level,
       Sex, Pclass, count(*) AS n,
       count(*) FILTER (WHERE Survived = 1) AS n_survived,
       count(*) FILTER (WHERE Survived = 1) / count(*) AS rate
FROM passengers
GROUP BY ROLLUP (Sex, Pclass)
"""

AGE_BAND_SURVIVAL_SQL = """
SELECT CASE WHEN Age IS NOT NULL AND NOT isnan(Age) THEN CAST(floor(Age / 10) * 10 AS INTEGER) END AS band_start,
       count(*) AS n,
       count(*) FILTER (WHERE Survived = 1) AS n_survived,
       count(*) FILTER (WHERE Survived = 1) / count(*) AS rate
FROM passengers
GROUP BY 1
"""

RULE_ACCURACY_SQL = """
SELECT CASE WHEN grouping(Pclass) = 0 THEN Pclass END AS Pclass,
       count(*) AS n,
       count(*) FILTER (WHERE (CASE WHEN Sex = 'female' THEN 1.0 ELSE 0.0 END) = CAST(Survived AS DOUBLE)) AS n_correct,
       count(*) FILTER (WHERE (CASE WHEN Sex = 'female' THEN 1.0 ELSE 0.0 END) = CAST(Survived AS DOUBLE)) / count(*) AS accuracy
FROM passengers
GROUP BY ROLLUP (Pclass)
"""

DEDUPLICATE_PASSENGERS_SQL = """
SELECT DISTINCT PassengerId, Survived, Pclass, Name, Sex, Age, SibSp, Parch, Ticket, Fare, Cabin, Embarked
FROM passengers
"""

PASSENGER_VERSIONS_SQL = """
WITH seen AS (
  SELECT PassengerId, count(*) AS n_rows, count(DISTINCT batch_id) AS n_batches,
         min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
  FROM passenger_batches GROUP BY PassengerId
), versions AS (
  SELECT PassengerId, count(*) AS n_versions
  FROM (SELECT DISTINCT PassengerId, Survived, Pclass, Name, Sex, Age, SibSp, Parch, Ticket, Fare, Cabin, Embarked
        FROM passenger_batches)
  GROUP BY PassengerId
), matched AS (
  SELECT DISTINCT b.PassengerId
  FROM passenger_batches b JOIN passengers p
    ON b.PassengerId = p.PassengerId
   AND b.Survived IS NOT DISTINCT FROM p.Survived AND b.Pclass IS NOT DISTINCT FROM p.Pclass
   AND b.Name IS NOT DISTINCT FROM p.Name AND b.Sex IS NOT DISTINCT FROM p.Sex
   AND b.Age IS NOT DISTINCT FROM p.Age AND b.SibSp IS NOT DISTINCT FROM p.SibSp
   AND b.Parch IS NOT DISTINCT FROM p.Parch AND b.Ticket IS NOT DISTINCT FROM p.Ticket
   AND b.Fare IS NOT DISTINCT FROM p.Fare AND b.Cabin IS NOT DISTINCT FROM p.Cabin
   AND b.Embarked IS NOT DISTINCT FROM p.Embarked
)
SELECT s.PassengerId, s.n_rows, v.n_versions, s.n_batches, s.first_seen, s.last_seen,
       s.PassengerId IN (SELECT PassengerId FROM passengers) AS in_baseline,
       s.PassengerId IN (SELECT PassengerId FROM matched) AS matches_baseline
FROM seen s JOIN versions v ON s.PassengerId = v.PassengerId
"""

UNKNOWN_PASSENGERS_PER_BATCH_SQL = """
WITH ids AS (
  SELECT DISTINCT batch_id, PassengerId,
         PassengerId NOT IN (SELECT PassengerId FROM passengers) AS unknown
  FROM passenger_batches
)
SELECT batch_id, count(*) AS n_passengers, count(*) FILTER (WHERE unknown) AS n_unknown,
       coalesce(list(PassengerId ORDER BY PassengerId) FILTER (WHERE unknown), []) AS unknown_ids
FROM ids GROUP BY batch_id
"""

# Blank means empty or only the whitespace characters space, tab, newline,
# vertical tab, form feed and carriage return.
FEATURE_MISSINGNESS_SQL = r"""
WITH src AS (
  SELECT 'passengers' AS source, * FROM passengers
  UNION ALL BY NAME
  SELECT 'batches' AS source, * EXCLUDE (batch_id, arrived_at) FROM passenger_batches
), per_column AS (
  SELECT source, 'PassengerId' AS "column", count(*) AS n_rows, count(*) FILTER (WHERE PassengerId IS NULL) AS n_null, 0 AS n_nan, 0 AS n_blank FROM src GROUP BY source
  UNION ALL SELECT source, 'Survived', count(*), count(*) FILTER (WHERE Survived IS NULL), 0, 0 FROM src GROUP BY source
  UNION ALL SELECT source, 'Pclass', count(*), count(*) FILTER (WHERE Pclass IS NULL), 0, 0 FROM src GROUP BY source
  UNION ALL SELECT source, 'Name', count(*), count(*) FILTER (WHERE Name IS NULL), 0, count(*) FILTER (WHERE regexp_full_match(Name, '[ \t\n\v\f\r]*')) FROM src GROUP BY source
  UNION ALL SELECT source, 'Sex', count(*), count(*) FILTER (WHERE Sex IS NULL), 0, count(*) FILTER (WHERE regexp_full_match(Sex, '[ \t\n\v\f\r]*')) FROM src GROUP BY source
  UNION ALL SELECT source, 'Age', count(*), count(*) FILTER (WHERE Age IS NULL), count(*) FILTER (WHERE isnan(Age)), 0 FROM src GROUP BY source
  UNION ALL SELECT source, 'SibSp', count(*), count(*) FILTER (WHERE SibSp IS NULL), 0, 0 FROM src GROUP BY source
  UNION ALL SELECT source, 'Parch', count(*), count(*) FILTER (WHERE Parch IS NULL), 0, 0 FROM src GROUP BY source
  UNION ALL SELECT source, 'Ticket', count(*), count(*) FILTER (WHERE Ticket IS NULL), 0, count(*) FILTER (WHERE regexp_full_match(Ticket, '[ \t\n\v\f\r]*')) FROM src GROUP BY source
  UNION ALL SELECT source, 'Fare', count(*), count(*) FILTER (WHERE Fare IS NULL), count(*) FILTER (WHERE isnan(Fare)), 0 FROM src GROUP BY source
  UNION ALL SELECT source, 'Cabin', count(*), count(*) FILTER (WHERE Cabin IS NULL), 0, count(*) FILTER (WHERE regexp_full_match(Cabin, '[ \t\n\v\f\r]*')) FROM src GROUP BY source
  UNION ALL SELECT source, 'Embarked', count(*), count(*) FILTER (WHERE Embarked IS NULL), 0, count(*) FILTER (WHERE regexp_full_match(Embarked, '[ \t\n\v\f\r]*')) FROM src GROUP BY source
)
SELECT source, "column", n_rows, n_null, CAST(n_nan AS BIGINT) AS n_nan, CAST(n_blank AS BIGINT) AS n_blank FROM per_column
"""

# Title: the first run of ASCII letters after a space and before a full stop;
# missing Age filled with the table's mean before averaging per title.
TITLE_SURVIVAL_RATES_SQL = r"""
WITH m AS (
  SELECT avg(Age) FILTER (WHERE NOT isnan(Age)) AS mu FROM passengers
), p AS (
  SELECT regexp_extract(Name, ' ([A-Za-z]+)\.', 1) AS Title, Survived,
         CASE WHEN Age IS NULL OR isnan(Age) THEN (SELECT mu FROM m) ELSE Age END AS Age
  FROM passengers
)
SELECT Title, count(*) AS n, count(*) FILTER (WHERE Survived = 1) AS n_survived,
       count(*) FILTER (WHERE Survived = 1) / count(*) AS rate, avg(Age) AS mean_age
FROM p GROUP BY Title
"""

BATCH_PROFILE_SQL = """
SELECT batch_id,
       count(*) AS n_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM passenger_batches d WHERE d.batch_id = b.batch_id)) AS n_exact_repeats,
       count(DISTINCT PassengerId) AS n_passengers,
       bool_or(Survived IS NOT NULL) AS labelled,
       count(*) FILTER (WHERE Age IS NULL OR isnan(Age)) AS age_missing,
       count(*) FILTER (WHERE Fare IS NULL OR isnan(Fare)) AS fare_missing,
       avg(Age) FILTER (WHERE NOT isnan(Age)) AS age_mean,
       avg(Fare) FILTER (WHERE NOT isnan(Fare)) AS fare_mean,
       min(arrived_at) AS first_arrived_at,
       max(arrived_at) AS last_arrived_at
FROM passenger_batches b GROUP BY batch_id
"""


def _passengers(spark, folder) -> DataFrame:
    return read_table(spark, folder, "passengers")


def _batches(spark, folder) -> DataFrame:
    return read_table(spark, folder, "passenger_batches")


def prepared_passengers(spark: SparkSession, folder: str) -> DataFrame:
    """The feature table of the labelled passengers, lazily (no write)."""
    return prep.prepare_passengers(_passengers(spark, folder))


def prepare_passengers_table(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Prepare the labelled passengers and write the feature table as Parquet."""
    out = out or os.path.join(fresh_dir(spark, "features"), "passengers_prepared")
    files.write_parquet(prepared_passengers(spark, folder), out)
    return spark.read.schema(schemas.PREPARED).parquet(out)


def age_mean(spark: SparkSession, folder: str) -> DataFrame:
    """The Age mean preparation fills in, with used and missing counts."""
    return prep.column_mean(_passengers(spark, folder), "Age")


def title_survival_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Survival rate and mean filled Age per title."""
    return P.title_survival_rates(prepared_passengers(spark, folder))


def deduplicate_passengers(spark: SparkSession, folder: str) -> DataFrame:
    """Passenger rows with exact repeats removed."""
    return prep.distinct_rows(_passengers(spark, folder), schemas.PASSENGER_COLUMNS)


def survival_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Survival by sex and class with subtotals and total."""
    return P.survival_rollup(_passengers(spark, folder))


def age_band_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Survival by ten-year age band."""
    return P.age_band_survival(_passengers(spark, folder))


def approx_fare_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate Fare deciles per class."""
    return P.approx_fare_quantiles(_passengers(spark, folder))


def rule_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of the rule 'female survives' per class and overall."""
    return P.rule_accuracy(_passengers(spark, folder))


def feature_missingness(spark: SparkSession, folder: str) -> DataFrame:
    """Missing and odd values per column, baseline and batches."""
    return P.feature_missingness(_passengers(spark, folder), _batches(spark, folder))


def batch_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Monitoring profile of every batch."""
    return P.batch_profile(_batches(spark, folder))


def passenger_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Versions of each passenger row seen in batches."""
    return P.passenger_versions(_passengers(spark, folder), _batches(spark, folder))


def unknown_passengers_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Batch passengers the baseline does not know."""
    return P.unknown_passengers_per_batch(_passengers(spark, folder), _batches(spark, folder))


def validate_passengers(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Quarantine passenger rows that break a value rule; returns the quarantine."""
    bad, _good = P.validate_passengers(_passengers(spark, folder))
    out = out or os.path.join(fresh_dir(spark, "quarantine"), "passengers_invalid")
    files.write_parquet(bad, out)
    return spark.read.parquet(out)


def merge_labelled_batches(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Upsert labelled batch rows into the training table and write it."""
    merged = P.merge_labelled_batches(_passengers(spark, folder), _batches(spark, folder))
    out = out or os.path.join(fresh_dir(spark, "training"), "passengers_merged")
    files.write_parquet(merged, out)
    return spark.read.schema(schemas.PASSENGER).parquet(out)


def training_table_history(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write every state that each passenger's training row has had."""
    history = P.training_table_history(_passengers(spark, folder), _batches(spark, folder))
    out = out or os.path.join(fresh_dir(spark, "training"), "passengers_history")
    files.write_parquet(history, out)
    back = spark.read.schema(history.schema).parquet(out)
    return back.select(*schemas.PASSENGER_COLUMNS, utc_ts("valid_from").alias("valid_from"), utc_ts("valid_to").alias("valid_to"))


def fare_survival_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact AUC of the filled Fare as a survival score."""
    return exact_auc(prepared_passengers(spark, folder), "Fare", "Survived")


def split_passengers(
    spark: SparkSession, folder: str, fraction: float = 0.8, seed: int = 42
) -> DataFrame:
    """Prepared passengers with a keyed train/validation ``split`` column (lazy)."""
    return sampling.train_val_split(prepared_passengers(spark, folder), "PassengerId", fraction, seed)


def split_train_validation(
    spark: SparkSession, folder: str, fraction: float = 0.8, seed: int = 42, out: str | None = None
) -> DataFrame:
    """Split prepared passengers and write both sides; returns both sides read back.

    The row counts of the sides are logged and written beside them.
    """
    out = out or fresh_dir(spark, "split")
    split = split_passengers(spark, folder, fraction, seed)
    files.write_parquet(split, os.path.join(out, "sides"), partition_by=["split"])
    back = spark.read.parquet(os.path.join(out, "sides"))
    sizes = back.groupBy("split").agg(F.count(F.lit(1)).alias("n_rows")).collect()
    files.write_json(spark.createDataFrame(sizes, "split string, n_rows bigint").coalesce(1), os.path.join(out, "sizes"))
    for side, n in sizes:
        log.info("split %s n_rows=%s", side, n)
    return back.select(*schemas.PREPARED_COLUMNS, "split")


def split_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct passengers and survivors of each side of the split."""
    return sampling.split_counts(split_passengers(spark, folder))


def resample_rows(spark: SparkSession, folder: str, n: int = 200, seed: int = 42) -> DataFrame:
    """Exactly n passenger rows drawn with replacement for a seed."""
    return sampling.resample(_passengers(spark, folder).select(*schemas.PASSENGER_COLUMNS), n, seed)


def synthesize_drifted_batch(
    spark: SparkSession, folder: str, n: int = 200, seed: int = 42, out: str | None = None
) -> DataFrame:
    """A perturbed stand-in batch, also written as headered CSV.

    The returned rows come from a Parquet copy, since CSV cannot tell a blank
    string from a missing one.
    """
    batch = sampling.synthesize_drifted_batch(
        _passengers(spark, folder).select(*schemas.PASSENGER_COLUMNS), n, seed
    )
    work = fresh_dir(spark, "synthetic")
    rows = os.path.join(work, "new_batch")
    files.write_parquet(batch, rows)
    drawn = spark.read.parquet(rows)
    files.write_csv(drawn, out or os.path.join(work, "new_batch_csv"))
    return drawn
