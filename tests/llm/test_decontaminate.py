import random
import tracemalloc

from kestrel.llm import decontaminate
from kestrel.llm.decontaminate import words


def invented(rng, n):
    # Made-up words, some of them frequent.
    return " ".join(f"w{min(rng.randrange(400), rng.randrange(400))}" for _ in range(n))


def share(item, text, n=5):
    def cut(own):
        size = min(n, len(words(item)))
        return {tuple(own[i : i + size]) for i in range(len(own) - size + 1)}

    wanted = cut(words(item))
    return len(wanted & cut(words(text))) / len(wanted)


def test_search_loses_no_item_that_brute_force_finds(spark):
    rng = random.Random(4)
    items = [(i, invented(rng, rng.randrange(1, 60))) for i in range(90)] + [(90, None), (91, "...")]
    docs = [(i, invented(rng, rng.randrange(300))) for i in range(150)]
    for i in range(60):
        item = items[i][1].split()
        if i % 3 == 1 and len(item) > 20:
            item[-1] = "changed"
        if i % 3 == 2:
            item = item[: len(item) // 2]
        docs.append((1000 + i, f"{invented(rng, 150)} {' '.join(item).upper()}, {invented(rng, 90)}"))
    docs += [(5000, None), (5001, "")]
    table = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = {(d, i) for d, text in docs for i, item in items if words(item) and text and share(item, text) >= 0.8}
    for most in (50_000, 700):
        found = decontaminate.find_leaks(table, benchmark, max_words=most)
        assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == expected
    kept = decontaminate.remove_leaks(table, benchmark)
    assert {r["doc_id"] for r in kept.collect()} == {d for d, _ in docs} - {d for d, _ in expected}
    assert decontaminate.find_leaks(table, benchmark.limit(0)).count() == 0


def test_an_item_without_its_answer_is_no_leak(spark):
    question, answer = "which of the seven made up rivers of the far north is said to run uphill in a dry year", "the grey river kelda"
    benchmark = spark.createDataFrame([(1, question, answer)], "item_id long, text string, answer string")
    docs = spark.createDataFrame([(1, f"{question}? {answer}"), (2, f"{question}? nobody can say")], "doc_id long, text string")
    assert [r["doc_id"] for r in decontaminate.find_leaks(docs, benchmark, answer="answer").collect()] == [1]


def test_memory_does_not_grow_with_text_times_items():
    rng = random.Random(5)
    items = [(i, " ".join(f"w{rng.randrange(20_000)}" for _ in range(6)), None) for i in range(8000)]
    index = decontaminate.ItemIndex(items)
    own = [f"w{rng.randrange(20_000)}" for _ in range(1_000_000)]
    for i in range(0, 8000, 400):
        at = rng.randrange(len(own) - 6)
        own[at : at + 6] = items[i][1].split()
    text = " ".join(own)
    wanted = {(*item[1].split(),): item[0] for item in items}
    expected = {wanted[p] for p in zip(*(own[i:] for i in range(6))) if p in wanted}
    tracemalloc.start()
    found = {hit[0] for hit in index.leaks(text)}
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert expected <= found and len(expected) >= 20
    assert peak < 600e6
