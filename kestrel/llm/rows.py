"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..workspace import fresh_dir

SPACE = r"\x20\x09-\x0D"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the session's checkpoint folder and read it
    back, so that later steps restart from files instead of from its inputs."""
    path = f"{fresh_dir(df.sparkSession, label)}/rows"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(row_id: str = "doc_id", text: str = "text") -> Column:
    """A non-null name for a document: its id, or its text's digest without one."""
    return F.coalesce(F.col(row_id).cast("string"), F.concat(F.lit("text:"), F.sha2(F.coalesce(F.col(text), F.lit("")), 256)))


def free_names(df: DataFrame, *names: str) -> list[str]:
    """``names`` with a prefix that keeps them apart from all columns of ``df``."""
    prefix = "_"
    while any(c.startswith(prefix) for c in df.columns):
        prefix += "_"
    return [prefix + name for name in names]


def map_batches(df: DataFrame, make: Callable[[pa.RecordBatch], dict], schema: str) -> DataFrame:
    """Apply ``make`` to Arrow batches; it returns the output's columns by name."""
    names = StructType.fromDDL(schema).names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                columns = make(batch)
                yield pa.RecordBatch.from_arrays([_array(columns[n]) for n in names], names)

    return df.mapInArrow(run, schema)


def keep_rows(df: DataFrame, column: str, wanted: Callable[[pa.Array], list[bool]]) -> DataFrame:
    """Rows of ``df`` for whose values of ``column`` ``wanted`` says true, in place."""
    at = df.columns.index(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.filter(pa.array(wanted(batch.column(at)), pa.bool_()))

    return df.mapInArrow(run, df.schema)


def _array(values) -> pa.Array:
    return values if isinstance(values, (pa.Array, pa.ChunkedArray)) else pa.array(values)


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
