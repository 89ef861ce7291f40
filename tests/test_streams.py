"""Streaming jobs: final outputs against brute-force batch answers, and restarts."""

import datetime as dt
import os
import tempfile

import duckdb
import pytest

from kestrel import schemas
from kestrel.streaming import requests as SR
from kestrel.workspace import read_table


def table(folder, name):
    return os.path.join(folder, f"{name}.parquet")


def on_time_sql(folder):
    return f"""
        with b as (select * from '{table(folder, 'passenger_batches')}'),
        f as (select batch_id, min(arrived_at) as first_at from b group by 1)
        select b.* from b join f using (batch_id)
        where b.arrived_at <= f.first_at + interval 1 hour
    """


def as_key(row):
    return tuple("nan" if isinstance(v, float) and v != v else v for v in row)


START = dt.datetime(2026, 3, 1, 10)


def deliver(spark, folder, name, rows):
    """Add one file with ``rows`` (made up for the test) to a table that is a folder."""
    schema = schemas.TABLE_SCHEMAS[name]
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(table(folder, name))


def passenger(batch, minute, number, age):
    return (batch, START + dt.timedelta(minutes=minute), number, None, 3, "Doe, Mr. A", "male", age, 0, 0, "1", 7.0, None, "S")


GOOD = '{"PassengerId": 1, "Age": 3.0, "SibSp": 0, "Parch": 0, "Fare": 1.5, "FamilySize": 1, "IsAlone": 1, "Sex": "male", "Embarked": "S", "Title": "Mr"}'


def asked(number, minute, payload=GOOD):
    """A scoring request made up for the test."""
    return (number, "c", START + dt.timedelta(minutes=minute), START + dt.timedelta(minutes=minute), payload)


@pytest.fixture
def any_forest(spark, tiny):
    from kestrel.config import TabularProfile
    from kestrel.operators import models, prepare

    rows = prepare.prepare_passengers(read_table(spark, tiny, "passengers"))
    return models.fit_survival_forest(rows, TabularProfile(num_trees=2, max_depth=2))


def test_scoring_stream_looks_up_only_arriving_ids(spark, tmp_path, any_forest):
    from pyspark.sql.streaming import StreamingQueryListener

    touched = []

    class Watch(StreamingQueryListener):
        def onQueryStarted(self, event):
            pass

        def onQueryProgress(self, event):
            touched.extend((s.numRowsTotal, s.numRowsUpdated) for s in event.progress.stateOperators if event.progress.numInputRows)

        def onQueryTerminated(self, event):
            pass

    parts, out = str(tmp_path / "parts"), str(tmp_path / "out")
    watch = Watch()
    spark.streams.addListener(watch)
    try:
        for i in range(4):
            deliver(spark, parts, "score_requests", [asked(n, 10 * i) for n in range(20 * i, 20 * i + 20)] + [asked(0, 10 * i + 5), asked(900 + i, 10 * i, "[]")])
            scored, bad = SR.score_request_stream(spark, parts, any_forest, 3, 30.0, out)
            assert sorted(r["request_id"] for r in spark.read.parquet(scored).collect()) == list(range(20 * i + 20))
            assert spark.read.parquet(bad).count() == i + 1
        SR.score_request_stream(spark, parts, any_forest, 3, 30.0, out)
        assert spark.read.parquet(scored).count() == 80
    finally:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        spark.streams.removeListener(watch)
    assert touched == [(21, 21), (42, 22), (63, 22), (84, 22)]


def test_a_valid_retry_does_not_replace_an_invalid_first_delivery(spark, tmp_path, any_forest):
    parts, out = str(tmp_path / "parts"), str(tmp_path / "out")
    deliver(spark, parts, "score_requests", [asked(1, 5), asked(1, 1, "null"), asked(2, 1), asked(2, 5, "null")])
    deliver(spark, parts, "score_requests", [asked(1, 9), asked(3, 9)])
    scored, _ = SR.score_request_stream(spark, parts, any_forest, 3, None, out, max_files=1)
    assert sorted(r["request_id"] for r in spark.read.parquet(scored).collect()) == [2, 3]
