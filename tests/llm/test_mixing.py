from pyspark.sql import functions as F

from kestrel.llm import mixing


def test_water_filling_against_a_loop(spark):
    sizes = {"0a": 10, "0b": 1000, "0c": 3, "0d": 500, "0e": 0, "1": 40}
    sources = mixing.cyclic_weights(spark.createDataFrame(list(sizes.items()), "name string, size long"))
    found = {r["name"]: r["target"] for r in mixing.targets(sources, 3).collect()}
    weights = dict(zip(sorted(sizes), [1, 2, 3] * 2))
    fixed = {}
    while True:
        share = (sum(sizes.values()) - sum(fixed.values())) / sum(w for k, w in weights.items() if k not in fixed)
        over = {k: 3 * sizes[k] for k in sizes if k not in fixed and share * weights[k] >= 3 * sizes[k]}
        if not over:
            break
        fixed |= over
    assert found == {k: fixed.get(k, share * weights[k]) for k in sizes}


def test_plan_meets_targets_and_repeats(spark):
    rows = [(i, "w " * (i % 17), f"s{i % 5}" if i % 11 else None) for i in range(400)] + [(400, None, "s1"), (401, "x " * 3000, "big")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = mixing.plan(docs).collect()
    assert sorted(map(tuple, plan)) == sorted(map(tuple, mixing.plan(docs.repartition(7)).collect()))
    assert len(plan) == len(rows) and all(0 <= r["taken"] <= 3 * r["size"] for r in plan)
    source = {r[0]: r[2] for r in rows}
    taken, target = {}, {}
    for r in plan:
        taken[source[r["id"]]] = taken.get(source[r["id"]], 0) + r["taken"]
        target[source[r["id"]]] = r["target"]
    assert all(abs(taken[s] - target[s]) <= 1 for s in taken)
    docs = docs.withColumn("_size", F.lit("kept"))
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and mixed.filter("_size != 'kept'").isEmpty()
    words = {}
    for r in mixed.collect():
        words[r["doc_id"]] = words.get(r["doc_id"], 0) + len(r["text"].split())
    assert words == {r["id"]: r["taken"] for r in plan if r["taken"]}


def test_mix_of_nothing(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, source string, size int")
    assert mixing.plan(empty).count() == 0 and mixing.mix(empty).count() == 0
    blank = spark.createDataFrame([(1, None, None), (2, " ", "a")], "doc_id long, text string, source string")
    assert [r["taken"] for r in mixing.plan(blank).collect()] == [0, 0]
