"""Mixing sources to target weights, with a cap on how often a source repeats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .rows import SPACE, free_names, row_key, stored

_BUCKETS = 1024


def word_count(text: str = "text") -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(f"[^{SPACE}]+")), F.lit(0)).cast("long")


def source_name(source: str = "source") -> Column:
    """A non-null name that sorts by code point with the null source last."""
    return F.when(F.col(source).isNull(), "1").otherwise(F.concat(F.lit("0"), F.col(source).cast("string")))


def cyclic_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """Give the sources, in order of name, the weights 1 to ``cycle`` in turn.

    The numbering passes one row per source through a single task.
    """
    number = F.row_number().over(Window.orderBy("name")) - 1
    return sources.withColumn("weight", (number % cycle + 1).cast("long"))


def targets(sources: DataFrame, max_epochs: int = 3) -> DataFrame:
    """Add ``target``: each source's share of the whole size by capped water-filling.

    ``sources`` has one row per source with ``size`` and a whole ``weight``.
    A source stops at ``max_epochs`` times its size; what it leaves is shared
    by weight among the others, again and again until none is above its cap.
    Each step reads two sums; sources of size 0 get 0.
    """
    cap = F.col("size") * max_epochs
    total = sources.agg(F.sum("size")).first()[0] or 0
    level, capped = None, F.lit(False)
    while True:
        fixed, weights = sources.agg(
            F.coalesce(F.sum(F.when(capped, cap)), F.lit(0)), F.coalesce(F.sum(F.when(~capped, F.col("weight"))), F.lit(0))
        ).first()
        new = (total - fixed) / weights if weights else float("inf")
        if new == level or not weights:
            break
        level = new
        capped = F.col("weight") * F.lit(level) >= cap
    return sources.withColumn("target", F.when(capped, cap.cast("double")).otherwise(F.col("weight") * F.lit(level or 0.0)))


def plan(docs: DataFrame, max_epochs: int = 3, seed: int = 17, row_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """How many words of each document the mix takes.

    Returns ``row``, ``id``, ``size``, ``source_size``, ``target`` and
    ``taken``.  Every document of a source is taken whole as often as the
    target holds the source; the rest of the target is filled with whole
    documents in an order drawn by ``seed``, and the last of these is taken in
    part, so that the source's taken words equal its rounded target.  Null
    texts have size 0; documents without a source form a source of their own.
    """
    sizes = stored(
        docs.select(row_key(row_id, text).alias("row"), F.col(row_id).alias("id"), source_name(source).alias("name"), word_count(text).alias("size")),
        "mix-sizes",
    )
    sources = stored(cyclic_weights(sizes.groupBy("name").agg(F.sum("size").alias("size"))), "mix-sources")
    shares = targets(sources, max_epochs).withColumnRenamed("size", "source_size")
    # The drawn order is cut into buckets, so no source is ever sorted in one task.
    draw = F.xxhash64(F.lit(seed), "row")
    drawn = sizes.withColumn("draw", draw).withColumn("bucket", F.shiftright("draw", 64 - _BUCKETS.bit_length() + 1))
    inside = Window.partitionBy("name", "bucket").orderBy("draw", "row").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("name").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = drawn.groupBy("name", "bucket").agg(F.sum("size").alias("filled")).select("name", "bucket", F.coalesce(F.sum("filled").over(earlier), F.lit(0)).alias("offset"))
    placed = drawn.withColumn("before", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(offsets, ["name", "bucket"]).join(shares, "name")
    whole = F.when(F.col("source_size") > 0, F.floor(F.round("target") / F.col("source_size"))).otherwise(F.lit(0))
    extra = F.round("target").cast("long") - whole * F.col("source_size")
    part = F.greatest(F.lit(0), F.least(F.col("size"), extra - F.col("offset") - F.col("before")))
    return placed.select("row", "id", "size", "source_size", "target", (whole * F.col("size") + part).cast("long").alias("taken"))


def mix(docs: DataFrame, max_epochs: int = 3, seed: int = 17, row_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The mixed corpus: ``docs`` with each document repeated as ``plan`` takes it.

    A document taken in part appears with its first words only; there is at
    most one of these per source.  Documents of which nothing is taken go.
    """
    taken = plan(docs, max_epochs, seed, row_id, text, source).filter("taken > 0").dropDuplicates(["row"])
    row, size, words, left = free_names(docs, "row", "size", "taken", "left")
    taken = taken.select(F.col("row").alias(row), F.col("size").alias(size), F.col("taken").alias(words))
    joined = docs.withColumn(row, row_key(row_id, text)).join(taken, row)
    copies = joined.withColumn(left, F.explode(F.expr(f"transform(sequence(0, cast(ceil({words} / {size}) as int) - 1), i -> {words} - i * {size})")))
    first_words = F.call_function("regexp_extract", F.col(text), F.concat(F.lit(f"^(?:[{SPACE}]*+[^{SPACE}]++){{"), F.col(left).cast("string"), F.lit("}+")), F.lit(0))
    cut = copies.withColumn(text, F.when(F.col(left) >= F.col(size), F.col(text)).otherwise(first_words))
    return cut.select(*docs.columns)
