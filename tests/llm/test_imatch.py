import random

import numpy as np

from kestrel.llm import imatch
from kestrel.llm.decontaminate import words


def test_lexicon_keeps_the_band_of_all_documents(spark):
    rows = [(i, " ".join(["every", *(["half"] * (i % 2)), *(["rare"] * (i < 3)), f"own{i}"]) if i else None) for i in range(400)]
    known = imatch.lexicon(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), rarest=0.005, commonest=0.6)
    assert known.tolist() == sorted(imatch._hashes(["half", "rare"]).tolist())


def test_likeness_follows_shared_terms():
    rng = random.Random(3)
    vocabulary = [f"t{i}" for i in range(5000)]
    known = np.sort(imatch._hashes(vocabulary))
    halves, others = [], []
    for size in (20, 60, 300, 900) * 10:
        a, b = rng.sample(vocabulary, size), rng.sample(vocabulary, size)
        print_a = imatch.fingerprint(" ".join(a), known)
        assert print_a == imatch.fingerprint(" ".join(reversed(a)) + " unknown", known)
        halves.append(imatch.likeness(print_a, imatch.fingerprint(" ".join(a[: size // 2] + b[size // 2 :]), known)))
        others.append(imatch.likeness(print_a, imatch.fingerprint(" ".join(b), known)))
    assert 0.1 < np.mean(halves) < 0.6 and np.mean(others) < 0.15
    assert words(None) == [] and imatch.fingerprint(None, known) == imatch.fingerprint("", known)
    assert imatch.likeness(imatch.fingerprint("", known), imatch.fingerprint("t1", known)) == 0
    assert imatch.fingerprint("new words", known[:0]) != imatch.fingerprint("other words", known)


def test_copies_do_not_change_the_lexicon(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.sample([f"t{i}" for i in range(200)], 20)) for _ in range(300)]
    once, often = (spark.createDataFrame([(t,) for t in rows], "text string").repartition(5) for rows in (texts, texts + texts[:1] * 150 + texts[1:8] * 2))
    known = imatch.lexicon(often)
    assert np.isin(imatch._hashes(texts[0].split()), known).all()
    assert known.tolist() == imatch.lexicon(once).tolist()
