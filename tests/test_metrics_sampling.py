"""Exact AUC, confusion counts, splits and resampling against brute force."""

import random
from collections import Counter

import pytest

from kestrel.operators.metrics import confusion_matrix, exact_auc
from kestrel.operators.sampling import resample, split_counts, train_val_split


def brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    total = 0.0
    for p in pos:
        for q in neg:
            total += 1.0 if p > q else 0.5 if p == q else 0.0
    return total / (len(pos) * len(neg))


def test_exact_auc_with_ties_and_groups(spark):
    rnd = random.Random(3)
    data = []
    for g in ("a", "b"):
        for _ in range(150):
            y = rnd.randint(0, 1)
            data.append((g, float(rnd.randint(0, 9) + y * rnd.randint(0, 3)), y))
    data += [("a", None, 1), ("b", 3.0, None), ("c", 1.0, 1)]
    df = spark.createDataFrame(data, "g string, s double, y int")
    got = {r["g"]: r for r in exact_auc(df, "s", "y", ["g"]).collect()}
    for g in ("a", "b"):
        pairs = [(s, y) for gg, s, y in data if gg == g and s is not None and y is not None]
        assert got[g]["auc"] == pytest.approx(brute_auc(pairs), abs=1e-12)
    assert got["c"]["auc"] is None


def test_confusion_counts(spark):
    df = spark.createDataFrame([(1, 1), (1, 0), (0, 0), (0, 0), (1, 1)], "a int, p int")
    got = {(r["actual"], r["predicted"]): r["n"] for r in confusion_matrix(df, "a", "p").collect()}
    assert got[(1, 1)] == 2 and got[(1, 0)] == 1 and got[(0, 0)] == 2
    assert sum(got.values()) == 5


def test_split_is_repeatable_and_keeps_copies_together(spark):
    data = [(i // 2 if i < 40 else i, i % 2) for i in range(2000)]
    df = spark.createDataFrame(data, "PassengerId long, Survived int")
    a = train_val_split(df).collect()
    b = train_val_split(df.repartition(5)).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    sides = {}
    for r in a:
        sides.setdefault(r["PassengerId"], set()).add(r["split"])
    assert all(len(s) == 1 for s in sides.values())
    share = sum(1 for r in a if r["split"] == "train") / len(a)
    assert 0.75 < share < 0.85
    counts = {r["split"]: r for r in split_counts(train_val_split(df)).collect()}
    assert counts["train"]["n_rows"] + counts["validation"]["n_rows"] == 2000


def test_resample_draws_exactly_n_repeatably(spark):
    # A third of the rows are one repeated row, as a hot key would be.
    data = [(1, "hot")] * 100 + [(i, f"r{i}") for i in range(2, 202)]
    df = spark.createDataFrame(data, "k long, v string")
    a = resample(df, 500, seed=11).collect()
    b = resample(df.repartition(7), 500, seed=11).collect()
    assert len(a) == 500
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert sorted(r["draw"] for r in a) == list(range(500))
    values = Counter(r["v"] for r in a)
    assert set(values) <= {v for _, v in data}
    assert 100 < values["hot"] < 240
    c = resample(df, 500, seed=12).collect()
    assert sorted(map(tuple, a)) != sorted(map(tuple, c))
    assert resample(df, 0, seed=1).count() == 0


def test_draws_do_not_depend_on_the_number_of_partitions(spark):
    from kestrel.operators.sampling import resample

    rows = spark.createDataFrame([(i, f"v{i % 7}") for i in range(300)], "a long, b string")
    before, drawn = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for parts in ("3", "8", "16"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            drawn.append(sorted(map(tuple, resample(rows, 100, 5).collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(drawn[0]) == 100 and drawn[0] == drawn[1] == drawn[2]


def test_auc_of_a_single_score_shared_by_billions_of_pairs(spark, monkeypatch):
    from pyspark.sql import functions as F

    from kestrel.operators import metrics

    # Stands in for counts of four billion rows of each label at one score.
    many = 4_000_000_000
    monkeypatch.setattr(metrics.F, "count", lambda column: F.coalesce(F.sum(F.when(F.lit(column).isNotNull(), F.lit(many))), F.lit(0)))
    scored = spark.createDataFrame([(0.5, 1), (0.5, 0), (0.9, 1)], "s double, y int")
    row = metrics.exact_auc(scored, "s", "y").first()
    assert row["auc"] == 0.75 and row["n_pos"] == 2 * many


def test_scored_rows_are_read_once_and_ranges_do_not_change_the_result(spark):
    rnd = random.Random(8)
    data = [(rnd.choice("ab"), float(rnd.randint(0, 400)), rnd.randint(0, 1)) for _ in range(3000)]
    data += [("a", 7.0, i % 2) for i in range(1500)]
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    df = spark.createDataFrame(data, "g string, s double, y int").mapInArrow(counted, "g string, s double, y int")
    keep = {"spark.sql.shuffle.partitions": "16", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in keep}
    try:
        for k, v in keep.items():
            spark.conf.set(k, v)
        got = {r["g"]: r["auc"] for r in exact_auc(df, "s", "y", ["g"]).collect()}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert read.value == len(data)
    for g in "ab":
        assert got[g] == pytest.approx(brute_auc([(s, y) for h, s, y in data if h == g]), abs=1e-12)
