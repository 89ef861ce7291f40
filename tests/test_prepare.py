"""Passenger cleaning and derived features on small built tables."""

import pytest
from pyspark.sql import functions as F

from kestrel import schemas
from kestrel.functions.columns import extract_title
from kestrel.operators.prepare import column_mean, prepare_passengers


def rows(spark, data):
    return spark.createDataFrame(data, schemas.PASSENGER)


def test_title_is_the_word_before_the_first_dot(spark):
    df = spark.createDataFrame(
        [("Braund, Mr. Owen Harris",), ("Rothes, the Countess. of (Lucy)",), ("No title here",), ("",)],
        "Name string",
    )
    got = [r[0] for r in df.select(extract_title("Name")).collect()]
    assert got[0] == "Mr"
    assert got[1] == "Countess"
    assert got[2] in (None, "")
    assert got[3] in (None, "")


def test_prepare_keeps_every_row_and_fills(spark):
    data = [
        (1, 0, 3, "Smith, Mr. John", "male", 22.0, 1, 0, "A1", 7.25, None, "S"),
        (2, 1, 1, "Jones, Mrs. Ann", "female", None, 1, 2, "B2", None, "C85", None),
        (2, 1, 1, "Jones, Mrs. Ann", "female", None, 1, 2, "B2", None, "C85", None),
        (3, 1, 2, "Brown, Miss. Eve", "female", 30.0, 0, 0, "C3", 10.5, None, "Q"),
        (4, 0, 3, "Odd, Dr. X", "male", float("nan"), 0, 0, "D4", float("nan"), None, ""),
    ]
    df = rows(spark, data)
    out = prepare_passengers(df).orderBy("PassengerId").collect()
    assert len(out) == len(data)
    mean = (22.0 + 30.0) / 2
    by = [r.asDict() for r in out]
    assert by[0]["Title"] == "Mr" and by[0]["FamilySize"] == 2 and by[0]["IsAlone"] == 0
    assert by[1]["Age"] == pytest.approx(mean)
    assert by[1]["Fare"] == 0.0
    assert by[1]["Embarked"] == "S"
    assert by[3]["IsAlone"] == 1 and by[3]["FamilySize"] == 1
    assert by[4]["Age"] == pytest.approx(mean)


def test_column_mean_ignores_missing(spark):
    df = rows(
        spark,
        [
            (1, 0, 3, "A, Mr. B", "male", 10.0, 0, 0, "t", 1.0, None, "S"),
            (2, 0, 3, "A, Mr. C", "male", None, 0, 0, "t", 1.0, None, "S"),
            (3, 0, 3, "A, Mr. D", "male", 20.0, 0, 0, "t", 1.0, None, "S"),
        ],
    )
    r = column_mean(df, "Age").collect()[0]
    assert r[0] == pytest.approx(15.0)
