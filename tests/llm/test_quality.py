import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.llm import jobs, quality


def test_statistics_do_not_depend_on_pieces(monkeypatch):
    text = "One two, two THREE 4 five.\nOne line\nOne line\n" * 30
    whole = quality.statistics(text)
    monkeypatch.setattr(quality, "_PIECE", 7)
    assert quality.statistics(text) == whole
    assert len(whole) == quality._STATISTICS
    assert quality.statistics(None) == quality.statistics("")
    assert np.isfinite(quality.statistics("x" * 100_000)).all()


def test_scores_are_ratios_of_normal_densities(spark):
    rng = np.random.default_rng(9)
    d = quality._STATISTICS
    x = np.concatenate([rng.normal(0, 1, (400, d)), rng.normal(0.7, 2, (900, d)) @ np.triu(np.ones((d, d))) / d])
    y = [0] * 400 + [1] * 900
    rows = [(i, int(c), r.tolist()) for i, (c, r) in enumerate(zip(y, x))]
    rows += [(5, 0, x[5].tolist())] * 50 + [(2000, None, [0.0] * d)]
    df = spark.createDataFrame(rows, "text_hash long, quality int, statistics array<double>").repartition(3)
    found = {r["text_hash"]: r["score"] for r in quality.predict(df, quality.fit(df), ["text_hash"]).collect()}
    density = []
    scale = x.std(axis=0)
    for c, n in ((0, 400), (1, 900)):
        own = x[np.array(y) == c] / scale
        cov = np.cov(own.T, bias=True)
        cov = n / (n + d) * cov + (d / (n + d) * np.trace(cov) / d + 1e-3) * np.eye(d)
        apart = x / scale - own.mean(axis=0)
        density.append(n * np.exp(-0.5 * np.einsum("ni,ij,nj->n", apart, np.linalg.inv(cov), apart)) / np.sqrt(np.linalg.det(cov)))
    expected = density[1] / (density[0] + density[1])
    assert [found[i] for i in range(len(x))] == pytest.approx(expected.tolist(), abs=1e-6)


def test_held_out_quality(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = jobs.quality_scores(spark, folder).join(labels, "doc_id").filter("held_out")
    right = dict(rows.groupBy("quality").agg(F.avg((F.col("predicted") == F.col("quality")).cast("double"))).collect())
    assert right[0] > 0.97 and right[1] > 0.98


def test_odd_texts_and_labels(spark):
    rows = [(1, None, 1, 0.5), (2, "", 0, 0.5), (2, "", 0, 0.5), (3, "a b " * 50_000, None, 0.5), (None, "Some text.", 1, 0.5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int, score double")
    described = quality.describe(docs, ["doc_id", "quality"])
    scores = [r["score"] for r in quality.predict(described, quality.fit(described), ["doc_id"]).collect()]
    assert len(scores) == 5 and all(0 <= s <= 1 for s in scores)
    one_class = quality.fit(described.filter("quality = 1"))
    assert {r["predicted"] for r in quality.predict(described, one_class, ["doc_id"]).collect()} == {1}
    none = quality.fit(described.filter(F.lit(False)))
    assert {r["score"] for r in quality.predict(described, none, ["doc_id"]).collect()} == {0.5}
    assert quality.predict(described.limit(0), none, ["doc_id"]).count() == 0
