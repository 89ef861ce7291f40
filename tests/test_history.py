"""States of the training table over time, against a replay in Python."""

import datetime as dt
import random
from functools import partial

from kestrel import schemas
from kestrel.operators import passengers as P
from kestrel.operators.passengers import merge_labelled_batches, training_table_history
from kestrel.operators.prefix import crowded_keys, neighbour

START = dt.datetime(2026, 3, 1)


def passenger(number, survived, age):
    """A passenger made up for the test."""
    return (number, survived, 3, "Doe, Mr. A", "male", age, 0, 0, "1", 7.0, None, "S")


def test_history_equals_a_replay(spark):
    rnd = random.Random(4)
    ages = [None, float("nan"), 20.0, 30.0]
    base = [passenger(i, 0, rnd.choice(ages)) for i in range(40)]
    base += base[:5]
    # Passenger 7 has a third of all rows.
    new = [(rnd.randrange(6), START + dt.timedelta(hours=rnd.randrange(12)), *passenger(rnd.choice([7, rnd.randrange(60)]), rnd.choice([0, 1, None]), rnd.choice(ages))) for _ in range(500)]
    new += new[:50]
    rank = lambda row: tuple((v is not None, v != v, 0 if v is None or v != v else v) for v in row)
    key = lambda row: tuple("nan" if v != v else v for v in row)
    expected = set()
    for i in range(60):
        states = [(None, r) for r in {key(r): r for r in base if r[0] == i}.values()]
        arrivals = {}
        for batch, at, *row in new:
            if row[0] == i and row[1] is not None:
                arrivals.setdefault(at, []).append((batch, rank(row), row))
        for at in sorted(arrivals):
            row = max(arrivals[at])[2]
            if not states or key(row) != key(states[-1][1]):
                states.append((at, row))
        for j, (at, row) in enumerate(states):
            expected.add((*key(row), at, states[j + 1][0] if j + 1 < len(states) else None))
    passengers = spark.createDataFrame(base, schemas.PASSENGER)
    batches = spark.createDataFrame(new, schemas.BATCH)
    history = training_table_history(passengers, batches)
    rows = [key(r) for r in history.collect()]
    assert len(rows) == len(expected) and set(rows) == expected
    present = {key(r) for r in history.filter("valid_to is null").select(*schemas.PASSENGER_COLUMNS).collect()}
    assert present == {key(r) for r in merge_labelled_batches(passengers, batches).collect()}


def test_history_is_the_same_when_a_crowded_passenger_is_spread(spark, monkeypatch):
    rnd = random.Random(5)
    base = [passenger(i, 0, 20.0) for i in [*range(30), 3, None]]
    new = [(rnd.randrange(6), START + dt.timedelta(hours=rnd.randrange(200)), *passenger(rnd.choice([7, rnd.randrange(40)]), rnd.choice([0, 1, None]), rnd.choice([None, 20.0, 30.0]))) for _ in range(400)]
    new += [(1, None, *passenger(7, 1, 50.0)), (2, None, *passenger(8, 1, 51.0)), (1, START, *passenger(None, 1, 52.0))]
    passengers = spark.createDataFrame(base, schemas.PASSENGER)
    batches = spark.createDataFrame(new, schemas.BATCH)
    whole = training_table_history(passengers, batches).collect()
    assert crowded_keys(batches, "PassengerId") == []
    assert crowded_keys(batches, "PassengerId", least=10) == [7]
    monkeypatch.setattr(P, "crowded_keys", partial(crowded_keys, least=10))
    spread = training_table_history(passengers, batches).collect()
    assert len(spread) == len(whole) and set(spread) == set(whole)
    # A row that arrived at no known time replaces the baseline row; one without a PassengerId is left out.
    assert {r["PassengerId"]: r["Age"] for r in whole if r["valid_from"] is None and r["PassengerId"] in (7, 8, None)} == {7: 50.0, 8: 51.0}


def test_history_moves_each_row_once(spark):
    passengers = spark.createDataFrame([passenger(1, 0, 20.0)], schemas.PASSENGER)
    batches = spark.createDataFrame([(1, START, *passenger(1, 1, 20.0))], schemas.BATCH)
    plan = training_table_history(passengers, batches)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_neighbours_meet_across_ranges(spark):
    rows = [(k, i, f"{k}{i}") for k in "ab" for i in range(200)] + [("c", 1, None), ("c", 2, "x")]
    df = spark.createDataFrame(rows, "k string, i int, v string")
    keep = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in keep}
    try:
        for k, v in keep.items():
            spark.conf.set(k, v)
        both = neighbour(neighbour(df, ["k"], ["i"], "v", "prev"), ["k"], ["i"], "v", "next", ahead=True).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    value = {(k, i): v for k, i, v in rows}
    assert len(both) == len(rows)
    assert all(r["prev"] == value.get((r["k"], r["i"] - 1)) and r["next"] == value.get((r["k"], r["i"] + 1)) for r in both)
