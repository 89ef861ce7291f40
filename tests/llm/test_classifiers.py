import random

import numpy as np
from pyspark.sql import functions as F

from kestrel.llm import language, toxicity
from kestrel.llm.ngrams import letter_grams

# Invented languages: each has its own syllables.
SYLLABLES = {"aa": ["tha", "ing", "ed", "on"], "bb": ["sch", "ung", "ei", "on"], "cc": ["eau", "re", "ment", "on"]}


def sentence(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(n))


def test_letter_grams_ignore_case_and_what_is_not_a_letter():
    assert letter_grams("Ab, c!", 1, 3, 16).tolist() == letter_grams("  ab 12 C", 1, 3, 16).tolist()
    assert len(letter_grams(None, 1, 3, 16)) == len(letter_grams("12 !", 1, 3, 16)) == 0
    text = "xyz abc " * 80_000
    assert letter_grams(text, 1, 3, 16).tolist() == letter_grams("xyz abc xyz", 1, 3, 16).tolist()


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(i, sentence(rng, lang, rng.randint(5, 60)), lang) for i in range(600) for lang in [rng.choice(list(SYLLABLES))]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(docs.filter("doc_id % 2 = 0"))
    odd = spark.createDataFrame([(9001, None, 1), (9002, "123 !?", 1), (9003, "", 1)], "doc_id long, text string, score int")
    held = docs.filter("doc_id % 2 = 1").select("doc_id", "text", "doc_id")
    found = {r["doc_id"]: r for r in language.predict(docs, model, ["doc_id"]).collect()}
    right = [found[i]["lang_pred"] == lang for i, _, lang in rows if i % 2]
    assert held.count() == len(right) and np.mean(right) > 0.97
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert {r["lang_pred"] for r in language.predict(odd, model, ["doc_id"]).collect()} == {"und"}
    assert language.fit(docs, max_rows=16).languages == list(SYLLABLES)
    nothing = language.fit(docs.limit(0))
    assert {r["lang_pred"] for r in language.predict(docs, nothing, ["doc_id"]).collect()} == {"und"}


def test_group_names_do_not_raise_the_score(spark):
    # Insults are invented words; one group is mentioned mostly in toxic texts.
    rng = random.Random(2)
    rows = []
    for i in range(1200):
        toxic = i % 3 == 0
        own = sentence(rng, "aa", 15).split()
        if toxic:
            own.insert(rng.randrange(15), rng.choice(["grublump", "snarkwit"]))
        if rng.random() < (0.7 if toxic else 0.1):
            own.insert(rng.randrange(15), "muslims")
        rows.append((i, " ".join(own), int(toxic)))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    neutral = toxicity.counterpart("Muslims met.")
    assert neutral == "christians met." and toxicity.counterpart("nobody met") is None
    fair, plain = toxicity.fit(labelled), toxicity.fit(labelled, swap_penalty=0.0)
    mention, without = f"{rows[1][1]} muslims", f"{rows[1][1]} christians"

    def gap(model):
        return abs(toxicity._score(mention, model) - toxicity._score(without, model))

    assert gap(fair) < gap(plain) / 2
    found = {r["doc_id"]: r["predicted"] for r in toxicity.predict(labelled, fair, ["doc_id"]).collect()}
    assert np.mean([found[i] == y for i, _, y in rows]) > 0.97


def test_toxicity_of_odd_tables(spark):
    table = "doc_id long, text string, toxic int, score string"
    one_class = spark.createDataFrame([(1, "a b", 0, ""), (2, None, 0, "")], table)
    model = toxicity.fit(one_class)
    assert [r["predicted"] for r in toxicity.predict(one_class, model, ["doc_id"]).collect()] == [0, 0]
    assert toxicity.reject(one_class, model).columns == one_class.columns
    assert toxicity.predict(one_class.limit(0), toxicity.fit(one_class.limit(0)), ["doc_id"]).count() == 0


def test_marks_are_drawn_per_class_and_join_without_a_shuffle_of_texts(spark):
    docs = spark.range(4000).selectExpr("id as doc_id", "concat('text ', id) as text", "'x' as toxic")
    marks = spark.range(4000).selectExpr("id as doc_id", "cast(id % 10 = 0 as int) as toxic").union(spark.createDataFrame([(None, 1), (1, None), (0, 1)], "doc_id long, toxic int"))
    every = toxicity.label_texts(docs, marks)
    assert every.columns == ["text", "toxic"] and every.count() == 4000 and every.filter("toxic = 1").count() == 400
    some = {r["toxic"]: r["count"] for r in toxicity.label_texts(docs, marks, most=500).groupBy("toxic").count().collect()}
    assert some[1] == 400 and 400 < some[0] < 600
    assert toxicity.label_texts(docs, marks.limit(0)).count() == 0


def test_copies_do_not_shrink_the_sample(spark):
    # Insults are invented words.
    rng = random.Random(8)
    rows = [(sentence(rng, lang, 20) + " grublump" * (lang == "aa"), lang, int(lang == "aa")) for lang in SYLLABLES for _ in range(100)]
    docs = spark.createDataFrame(rows, "text string, lang string, toxic int")
    copied = docs.withColumn("copy", F.explode(F.sequence(F.lit(1), F.when(F.col("lang") == "aa", 1000).otherwise(1))))
    assert language.fit(copied, max_rows=60).languages == list(SYLLABLES)
    found = toxicity.predict(docs, toxicity.fit(copied, max_rows=200), ["toxic"]).collect()
    assert np.mean([r["predicted"] == r["toxic"] for r in found]) > 0.9
