"""Looking back at survival models and digit labels."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from kestrel import schemas
from kestrel.operators import metrics, passengers
from kestrel.plans import digit_jobs

START = dt.datetime(2026, 3, 1)


def person(number, survived, fare=7.0):
    return (number, survived, 3, "Doe, Mr. A", "male", 30.0, 0, 0, "1", fare, None, "S")


def batch_rows(spark, rows):
    return spark.createDataFrame([(b, START + dt.timedelta(hours=h), *person(p, y)) for b, h, p, y in rows], schemas.TABLE_SCHEMAS["passenger_batches"])


def test_training_data_per_version_equals_a_merge_at_each_start(spark):
    draw = random.Random(3)
    base = spark.createDataFrame([person(i, 0) for i in (*range(20), 3)], schemas.PASSENGER)
    rows = [(draw.randrange(6), draw.randrange(40), draw.randrange(35), draw.choice([0, 1, None])) for _ in range(120)]
    starts = [10, 25, 25, 5, 39, 0, 60]  # not in the order of versions, two at once
    versions = spark.createDataFrame([(v + 1, f"r{v}", START + dt.timedelta(hours=h)) for v, h in enumerate(starts)], "version int, run_id string, as_of timestamp_ntz")
    got = {r["version"]: r for r in passengers.training_data_per_version(base, batch_rows(spark, rows + rows[:9]), versions).collect()}
    assert len(got) == len(starts)
    for v, start in enumerate(starts):
        by_then = {p for _, h, p, y in rows if y is not None and h <= start}
        assert (got[v + 1]["n_passengers"], got[v + 1]["n_from_batches"]) == (len(by_then | set(range(20))), len(by_then))
        low, high = sorted((start, starts[v - 1]))
        changed = {p for _, h, p, y in rows if y is not None and low < h <= high}
        assert got[v + 1]["n_changed"] == (len(changed) if v else None)


def test_only_passengers_without_any_label_are_candidates(spark):
    base = spark.createDataFrame([person(1, 0)], schemas.PASSENGER)
    rows = [(1, 1, 1, None), (1, 1, 2, None), (2, 2, 2, 1), (1, 5, 3, None), (2, 4, 3, None), (3, 5, 4, None), (4, 5, 4, None), (4, 5, 4, None)]
    got = passengers.passengers_without_label(base, batch_rows(spark, rows)).collect()
    assert sorted((r["PassengerId"], r["batch_id"]) for r in got) == [(3, 1), (4, 4)]


def test_quality_of_each_group_and_of_all(spark):
    rows = [("f", 1, 0.9), ("f", 0, 0.6), ("f", 1, 0.6), (None, 1, 0.2), (None, 0, 0.4), ("", 0, 0.1)]
    scored = spark.createDataFrame([(s, y, p, float(p > 0.5)) for s, y, p in rows], "Sex string, Survived int, p1 double, prediction double")
    got = {(r["feature"], r["value"]): tuple(r)[2:] for r in metrics.quality_by_group(scored, ["Sex"], "Survived").collect()}
    assert got == {
        ("Sex", "f"): (3, pytest.approx(2 / 3), pytest.approx(0.7), pytest.approx(2 / 3), 0.75),
        ("Sex", None): (2, 0.5, pytest.approx(0.3), 0.5, 0.0),
        ("Sex", ""): (1, 0.0, 0.1, 1.0, None),
        ("all", "all"): (6, 0.5, pytest.approx(2.8 / 6), pytest.approx(4 / 6), pytest.approx(6.5 / 9)),
    }


def test_swapped_digit_labels_are_found(spark):
    # Images made up for the test: digit d lights pixel d; every 20th label is deliberately wrong.
    def image(i):
        digit = i % 4
        pixels = [0.9 if p == digit else 0.05 * ((i * 7 + p) % 3) for p in range(6)]
        return ("train", "a", i, pixels, float((digit + 1) % 4 if i % 20 == 0 else digit))

    images = spark.createDataFrame([image(i) for i in range(200)], digit_jobs.PREPARED_SCHEMA)
    got = digit_jobs.contradicted_labels(images).collect()
    assert {r["ordinal"] for r in got} == set(range(0, 200, 20))
    assert all(r["predicted"] == r["ordinal"] % 4 and 0 <= r["p_label"] < r["p_predicted"] <= 1 for r in got)
    again = digit_jobs.contradicted_labels(images.repartition(5, F.rand(1))).select("ordinal").collect()
    assert {r["ordinal"] for r in again} == {r["ordinal"] for r in got}
    assert digit_jobs.contradicted_labels(images.limit(0)).count() == 0
