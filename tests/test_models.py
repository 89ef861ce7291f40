"""Model operators on small built rows with answers worked out by hand."""

from dataclasses import replace

import pytest
from pyspark.ml.functions import vector_to_array

from kestrel.config import TabularProfile
from kestrel.operators import metrics, models
from kestrel.plans import digit_jobs
from kestrel.sources.store import ModelStore

FEATURES = ["Age", "SibSp", "Parch", "Fare", "FamilySize", "IsAlone", "Sex_idx", "Embarked_idx", "Title_idx"]


def test_categories_are_numbered_by_count_then_name(spark):
    rows = [("male", "S"), ("male", "C"), ("male", "S"), ("female", "C"), ("female", ""), (None, None)]
    df = spark.createDataFrame(rows, "Sex string, Embarked string")
    got = {tuple(r) for r in models.category_indexes(df, ["Sex", "Embarked"]).collect()}
    assert got == {
        ("Sex", "male", 0, 3), ("Sex", "female", 1, 2), ("Sex", None, 2, 1),
        ("Embarked", "C", 0, 2), ("Embarked", "S", 1, 2), ("Embarked", "", 2, 1), ("Embarked", None, 3, 1),
    }
    fitted = models.fit_indexers(df, ["Sex", "Embarked"])
    assert [list(labels) for labels in fitted.labelsArray] == [["male", "female"], ["C", "S", ""]]
    unseen = fitted.transform(spark.createDataFrame([("x", None)], df.schema)).first()
    assert (unseen["Sex_idx"], unseen["Embarked_idx"]) == (2.0, 3.0)


def test_features_are_packed_in_their_fixed_order(spark):
    profile = TabularProfile()
    assert profile.features == FEATURES
    values = {name: float(i + 1) for i, name in enumerate(profile.features)}
    df = spark.createDataFrame([tuple(values[c] for c in sorted(values))], ", ".join(f"{c} double" for c in sorted(values)))
    packed = models.feature_assembler(profile).transform(df).select(vector_to_array("features")).first()[0]
    assert packed == [float(i) for i in range(1, 10)]


def test_forest_learns_the_deciding_feature_and_survives_saving(spark, tmp_path):
    # Women survive here and nothing else matters.
    def row(i):
        sex = ("male", "female")[i % 2]
        return (i % 2, 20.0 + i * 7 % 11, i * 5 % 3, i * 3 % 2, 5.0 + i * 13 % 17, 1, 1, sex, "SCQ"[i * 7 // 2 % 3], "Dr")

    df = spark.createDataFrame(
        [row(i) for i in range(120)],
        "Survived int, Age double, SibSp int, Parch int, Fare double, FamilySize int, IsAlone int, Sex string, Embarked string, Title string",
    )
    profile = replace(TabularProfile(), num_trees=15, max_depth=4)
    model = models.fit_survival_forest(df, profile)
    scored = models.score(model, df).select("Survived", "prediction", "p1").collect()
    assert all(r["prediction"] == r["Survived"] and (r["p1"] > 0.5) == (r["Survived"] == 1) for r in scored)
    importances = models.feature_importances(spark, model, profile.features).sort("rank").collect()
    assert [r["rank"] for r in importances] == list(range(1, 10)) and importances[0]["feature"] == "Sex_idx"
    assert sum(r["importance"] for r in importances) == pytest.approx(1)
    assert [r["importance"] for r in importances] == sorted((r["importance"] for r in importances), reverse=True)
    store = ModelStore(spark, str(tmp_path))
    loaded = store.load_model(store.save_model(model, store.model_path("a")) and store.model_path("a"))
    assert [r["p1"] for r in models.score(loaded, df).select("p1").collect()] == [r["p1"] for r in scored]


def test_accuracy_counts_equal_labels(spark):
    df = spark.createDataFrame([(1.0, 1), (0.0, 1), (2.0, 2), (0.0, 0)], "prediction double, label int")
    assert tuple(metrics.accuracy(df).first()) == (0.75, 4)


def test_digit_model_is_judged_on_test_images(spark, tmp_path):
    # Images made up for the test: digit d lights pixel d; two of ten test labels are deliberately wrong.
    def image(kind, i):
        digit = i % 3
        label = (digit + 1) % 3 if kind == "test" and i < 2 else digit
        return (kind, "a", i, [1.0 if p == digit else 0.1 for p in range(4)], float(label))

    rows = [image("train", i) for i in range(60)] + [image("test", i) for i in range(10)]
    prepared = spark.createDataFrame(rows, digit_jobs.PREPARED_SCHEMA)
    store = ModelStore(spark, str(tmp_path))
    run = digit_jobs.train_on_prepared(spark, prepared, store, "made up").first()
    assert (run["val_accuracy"], run["n_train"], run["n_validation"]) == (0.8, 60, 10)
    judged = {r["metric"]: r["value"] for r in digit_jobs.evaluate_on_prepared(spark, prepared, store, run["run_id"]).collect()}
    assert judged == {"accuracy": 0.8, "n": 10.0}
