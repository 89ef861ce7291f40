"""Cleaning and feature derivation of passenger tables.

The whole preparation is one narrow plan plus one global mean: Age is
filled with the mean of the non-missing ages of the whole table (computed
by a partial/final aggregate and joined back as a one-row broadcast, so it
stays lazy), Embarked NULL becomes 'S', missing Fare becomes 0, and Title,
FamilySize and IsAlone are derived.  Every row is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions.columns import (
    clean_double,
    extract_title,
    family_size,
    is_alone,
    is_missing,
    present,
)


def column_mean(df: DataFrame, column: str = "Age") -> DataFrame:
    """One row: mean of the non-missing values, and used/missing counts."""
    c = F.col(column).cast("double")
    return df.agg(
        F.avg(F.when(present(c), c)).alias(f"{column.lower()}_mean"),
        F.count(F.when(present(c), F.lit(1))).alias("n_used"),
        F.count(F.when(is_missing(c), F.lit(1))).alias("n_missing"),
    )


def impute_mean(df: DataFrame, column: str = "Age", mean: DataFrame | None = None) -> DataFrame:
    """Fill NULL and NaN in ``column`` with the mean of ``mean`` (default: of ``df``).

    ``mean`` is a one-row DataFrame whose first column is the fill value; it
    enters the plan as a scalar subquery, evaluated once, so the value stays
    inside Spark.  An all-missing column stays NULL.
    """
    if mean is None:
        fill = df.agg(F.avg(clean_double(column))).scalar()
    else:
        fill = mean.select(F.col(mean.columns[0]).cast("double")).scalar()
    return df.withColumn(column, F.coalesce(clean_double(column), fill))


def fill_category(df: DataFrame, column: str = "Embarked", value: str = "S") -> DataFrame:
    """Replace NULL in a string column with a constant; '' stays."""
    return df.withColumn(column, F.coalesce(F.col(column), F.lit(value)))


def fill_numeric(df: DataFrame, column: str = "Fare", value: float = 0.0) -> DataFrame:
    """Replace NULL and NaN in a numeric column with a constant."""
    return df.withColumn(column, F.coalesce(clean_double(column), F.lit(float(value))))


def derive_features(df: DataFrame) -> DataFrame:
    """Append Title, FamilySize and IsAlone."""
    return (
        df.withColumn("Title", extract_title("Name"))
        .withColumn("FamilySize", family_size("SibSp", "Parch"))
        .withColumn("IsAlone", is_alone("FamilySize"))
    )


def prepare_passengers(
    raw: DataFrame,
    age_mean: DataFrame | None = None,
    embarked_fill: str = "S",
    fare_fill: float = 0.0,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """The feature table: 12 passenger columns then Title, FamilySize, IsAlone.

    ``age_mean`` (one row, one column) overrides the table's own Age mean,
    e.g. to prepare new rows with the training table's mean.  Columns named
    in ``keep`` (such as a batch id) are carried in front, unchanged.
    """
    base = raw.select(*keep, *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.PASSENGER_FIELDS])
    out = impute_mean(base, "Age", age_mean)
    out = fill_category(out, "Embarked", embarked_fill)
    out = fill_numeric(out, "Fare", fare_fill)
    return derive_features(out).select(*keep, *schemas.PREPARED_COLUMNS)


def distinct_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct rows over ``columns`` (NULL equals NULL, NaN equals NaN)."""
    columns = columns or df.columns
    return df.select(*columns).distinct()
