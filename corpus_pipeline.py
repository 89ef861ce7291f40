"""From raw documents to token shards: a training corpus in five stages.

Each stage takes (spark, docs, folder) and works on all documents that the
stage before it kept; ``run`` writes every stage's result and reads it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.llm import decontaminate, jobs, mixing, simhash, tokens, toxicity
from kestrel.llm.rows import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labelled ones, lets pass."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return toxicity.reject(docs, jobs.toxicity_model(docs, labels))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.keep_one(docs, shingle_words=4, max_distance=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontaminate.remove_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that each source meets its share."""
    return mixing.mix(docs)


def write_token_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token shards in training order; one row per sequence."""
    return tokens.write_shards(docs, jobs.ranks_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("token shards", write_token_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
