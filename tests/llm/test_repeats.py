import random
from collections import defaultdict

from kestrel.llm import repeats


def brute(docs, length):
    where = defaultdict(set)
    for i, text in docs:
        own = (text or "").split()
        for s in range(len(own) - length + 1):
            where[tuple(own[s : s + length])].add(i)
    out = set()
    for i, text in docs:
        own = (text or "").split()
        out |= {(i, s + k) for s in range(len(own) - length + 1) if len(where[tuple(own[s : s + length])]) > 1 for k in range(length)}
    return out


def test_repeated_words_equal_brute_force(spark):
    rng = random.Random(6)

    def text(n):
        return [f"w{rng.randrange(50)}" for _ in range(n)]

    passages = [text(n) for n in (49, 50, 51, 69, 120)]
    docs = []
    for i in range(120):
        own = text(rng.randrange(120))
        if i % 3 == 0:
            own += passages[i % 5] + text(rng.randrange(9))
        docs.append((i, " ".join(own)))
    docs += [(200, docs[0][1]), (201, None), (202, ""), (203, "spam " * 300), (204, "\n".join(text(30) * 4))]
    table = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, start int")
    found = repeats.repeated_passages(table).collect()
    assert {(r["doc"], w) for r in found for w in range(r["start"], r["end"])} == brute(docs, 50)
    assert repeats.repeated_passages(table.limit(0)).count() == 0


def test_stretches_name_a_document_that_has_them(spark):
    first, common, last = ([f"{part}{i}" for i in range(60)] for part in "abc")
    copied = " ".join(first + common + last)
    rows = [(1, " ".join(["other", *common, "words"])), (7, copied), (9, copied)]
    found = repeats.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 61, 1), (7, 0, 180, 7), (7, 60, 120, 1), (9, 0, 180, 7), (9, 60, 120, 1)]
