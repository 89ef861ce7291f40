"""File sources and sinks: Parquet, headered CSV and JSON Lines.

CSV is written the way the workflow's batch files look: a header, no
index column, a quote inside a quoted field doubled, NULL as an empty
field, NaN as ``NaN``, white space kept.  Reading uses the same quote
escaping and multi-line records, so names with commas, quotes or line
breaks never shift a column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "nanValue": "NaN",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nanValue": "NaN",
    "encoding": "UTF-8",
}


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite") -> None:
    """Write a Parquet table, replacing earlier output at ``path``."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write headered CSV (a folder of part files), replacing earlier output."""
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read headered CSV with doubled-quote escaping; infer types when no schema."""
    r = spark.read.options(**CSV_READ_OPTIONS)
    if schema is None:
        r = r.option("inferSchema", "true")
    else:
        r = r.schema(schema)
    return r.csv(path)


def write_json(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write JSON Lines, one object per row, replacing earlier output."""
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)


def read_json(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read JSON Lines with an explicit schema."""
    return spark.read.schema(schema).json(path)
