"""Running totals over ordered values without a single-task window.

A window ``partitionBy(group).orderBy(value)`` sends a whole group to one
task.  Here the rows are sorted into ranges once, running totals are taken
inside each range, and each range then adds the total of those before it,
read from a table with one row per range and key.  Rows with equal values
always share a range, and the answer does not depend on where ranges end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..workspace import stored

_B = "_kst_bucket"


def in_ranges(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Rows dealt to ranges of ``order``, whose number is added in ascending order.

    The result is written, because a second evaluation could cut elsewhere.
    """
    return stored(df.repartitionByRange(*order).withColumn(_B, F.spark_partition_id()), "ranges")


def crowded_keys(df: DataFrame, key: str, least: int = 10_000) -> list:
    """Values of ``key`` with more rows than an even share of one shuffle partition.

    There are at most as many as partitions.  Keys of up to ``least`` rows never count.
    """
    share = df.count() / int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sizes = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return [row[key] for row in sizes.filter(F.col("n") > max(share, least)).collect()]


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: str | Sequence[str],
    weight: str,
    out: str,
    bucket: Column | None = None,
    how: str = "sum",
) -> DataFrame:
    """Add ``out`` = sum (or max) of ``weight`` over rows of the same ``keys``
    whose ``order`` is at most this row's (ties included).

    By default the rows are sorted into ranges of keys and order.  Where the
    order itself offers even pieces (hours, hash prefixes), ``bucket`` can name
    them: a non-decreasing function of the first order column.
    """
    keys = list(keys)
    order = [order] if isinstance(order, str) else list(order)
    b = in_ranges(df, [*keys, *order]) if bucket is None else df.withColumn(_B, bucket)
    w = Window.partitionBy(*keys, _B).orderBy(*order).rangeBetween(Window.unboundedPreceding, 0)
    agg = F.sum if how == "sum" else F.max
    local = b.withColumn("_kst_local", agg(weight).over(w))
    totals = local.groupBy(*keys, _B).agg(agg(weight).alias("_kst_bt"))
    w2 = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, _B, agg("_kst_bt").over(w2).alias("_kst_off"))
    joined = local.join(offsets, [*keys, _B], "left")
    if how == "sum":
        value = F.col("_kst_local") + F.coalesce(F.col("_kst_off"), F.lit(0))
    else:
        value = F.greatest(F.col("_kst_local"), F.col("_kst_off"))
    return joined.withColumn(out, value).drop("_kst_local", "_kst_off", _B)


def neighbour(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, out: str, ahead: bool = False, whole_keys: bool = False
) -> DataFrame:
    """Add ``out``: ``value`` of the row before this one (or after, if ``ahead``) with the same ``keys``.

    NULL for the first (last) row of a key.  Rows meet inside ranges; at the
    edge of a range the value comes from a table with one row per range and
    key, so that not even a key with most of the rows is sorted in one task.
    ``whole_keys`` is for tables without ``crowded_keys``: each key is sorted
    in one piece, which needs no ranges and no join.
    """
    move, pick = (F.lead, F.min_by) if ahead else (F.lag, F.max_by)
    if whole_keys:
        return df.withColumn(out, move(value).over(Window.partitionBy(*keys).orderBy(*order)))
    b = in_ranges(df, [*keys, *order])
    inside = Window.partitionBy(*keys, _B).orderBy(*order)
    local = b.withColumn("_kst_near", move(F.struct(value)).over(inside))
    ends = b.groupBy(*keys, _B).agg(pick(F.struct(value), F.struct(*order)).alias("_kst_end"))
    across = move("_kst_end").over(Window.partitionBy(*keys).orderBy(_B))
    found = local.join(ends.select(*keys, _B, across.alias("_kst_far")), [*keys, _B])
    return found.withColumn(out, F.coalesce("_kst_near", "_kst_far")[value]).drop(_B, "_kst_near", "_kst_far")


def next_in_order(df: DataFrame, column: str, out: str) -> DataFrame:
    """Add ``out``: the next greater-or-equal row's ``column`` in a global order (NULL for the last row)."""
    return neighbour(df, (), [column], column, out, ahead=True)
