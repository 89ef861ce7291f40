"""Jobs over whole tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import decontaminate, language, mixing, quality, repeats, secrets, simhash, tokens, toxicity, vectorcodes, warc
from .rows import stored


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _fold(folds: int, row_id: str = "doc_id") -> Column:
    """A repeatable fold number of a document, from its id alone."""
    return F.crc32(F.col(row_id).cast("string").cast("binary")) % folds


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document: counts, a digest of those that stand alone, and all spans."""
    found = secrets.find(_table(spark, folder, "documents"), ["doc_id"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    alone = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select("doc_id", number("assign"), number("access"), number("hex"), F.sha2(listed(alone), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that documents share with others."""
    found = repeats.repeated_passages(_table(spark, folder, "documents"), length=50)
    return found.select(F.col("doc").alias("doc_id"), "start", "end", F.col("first_doc").alias("first_doc_id"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as web archives, each payload once, and read every record back."""
    return warc.read(warc.write(_table(spark, folder, "pages"))).drop("payload", "url")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint over 4-word shingles, and the least id of
    the documents linked to it by at most 4 differing bits."""
    found = simhash.near_copies(_table(spark, folder, "documents"), shingle_words=4, max_distance=4)
    return found.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's code of 16 codebook entries, its error, and the error of its label's embeddings."""
    embeddings = _table(spark, folder, "embeddings")
    whole = stored(vectorcodes.whole_vectors(embeddings, ["vec_id", "label"]), "whole-vectors")
    books = vectorcodes.fit(whole, "vec_id", parts=16, entries=64, rounds=2)
    coded = vectorcodes.with_group_error(vectorcodes.encode(whole, books, ["vec_id", "label"]), "label")
    return coded.select("vec_id", "code", "error", "label_error", F.lit(vectorcodes.digest(books)).alias("codebooks_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Each document that contains a benchmark item, with the item and their overlap."""
    return decontaminate.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a weighted mix of the sources takes."""
    return mixing.plan(_table(spark, folder, "documents")).select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token shards in training order; one row per sequence."""
    return tokens.write_shards(_table(spark, folder, "documents"), ranks_file())


def ranks_file() -> str:
    """The tokenizer's rank file in the folder that TOKENIZER_DIR names."""
    return "file://" + os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's predicted language; a third of the documents is held out of training."""
    docs = _table(spark, folder, "documents").withColumn("held_out", _fold(3) == 1)
    model = language.fit(docs.filter("not held_out"))
    return language.predict(docs, model, ["doc_id", "held_out"])


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """The toxicity model of the labelled documents, with a quarter of them held out."""
    return toxicity.fit(toxicity.label_texts(docs, labels.filter(_fold(4) != 2)))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity score and whether it counts as toxic."""
    docs = _table(spark, folder, "documents")
    model = toxicity_model(docs, _table(spark, folder, "labels"))
    return toxicity.predict(docs.withColumn("held_out", _fold(4) == 2), model, ["doc_id", "held_out"])


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality score and whether it counts as good; a quarter of the labels is held out."""
    docs = _table(spark, folder, "documents").withColumn("held_out", _fold(4) == 2)
    described = stored(quality.describe(docs, ["doc_id", "held_out"]), "text-statistics")
    labels = _table(spark, folder, "labels").select("doc_id", "quality")
    model = quality.fit(described.filter("not held_out").join(labels, "doc_id"))
    return quality.predict(described, model, ["doc_id", "held_out"])
