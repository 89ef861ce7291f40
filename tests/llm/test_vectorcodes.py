import numpy as np
from pyspark.sql import functions as F

from kestrel.llm import jobs, vectorcodes


def brute_force(vectors, parts, entries, rounds):
    """Codes, errors and codebooks by comparing every part with every entry."""
    whole = np.floor(np.array([v for _, v in sorted(vectors)], float) * 256).astype(int).reshape(len(vectors), parts, -1)
    books = whole[:entries].swapaxes(0, 1).copy()
    for last in range(rounds + 1):
        distance = ((whole[:, :, None] - books[None]) ** 2).sum(axis=3)
        near = distance.argmin(axis=2)
        if last < rounds:
            for p in range(parts):
                for e in set(near[:, p]):
                    books[p, e] = whole[near[:, p] == e, p].sum(axis=0) // (near[:, p] == e).sum()
    codes = ["".join(f"{c:02x}" for c in row) for row in near]
    return {i: (c, int(e)) for (i, _), c, e in zip(sorted(vectors), codes, distance.min(axis=2).sum(axis=1))}, books


def test_codes_equal_brute_force(spark):
    rng = np.random.default_rng(7)
    middles = rng.normal(0, 0.3, (30, 12))
    vectors = [(i * 3 - 500, [float(x) for x in np.float32(middles[i % 30] + rng.normal(0, 0.05, 12))]) for i in range(2500)]
    vectors += [(9000 + i, vectors[5][1]) for i in range(400)]
    expected, books = brute_force(vectors, 4, 20, 2)
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<float>").repartition(5)
    whole = vectorcodes.whole_vectors(df, ["vec_id"])
    found = vectorcodes.fit(whole, "vec_id", 4, 20, 2)
    assert np.array_equal(found, books)
    rows = vectorcodes.encode(whole, found, ["vec_id"]).collect()
    assert {r["vec_id"]: (r["code"], r["error"]) for r in rows} == expected


def test_nearest_in_cells_of_any_size_with_ties():
    rng = np.random.default_rng(8)
    entries = rng.integers(-60, 60, (40, 3))
    entries[7] = entries[3]
    points = np.concatenate([rng.integers(-90, 90, (3000, 3)), entries, [[1 << 24, -(1 << 24), 0]]])
    distance = ((points[:, None] - entries) ** 2).sum(axis=2)
    for bits in (0, 3, 5, 20):
        cache = vectorcodes.CellCache(entries, bits)
        for part in (points[:100], points, points[::-1]):
            own = ((part[:, None] - entries) ** 2).sum(axis=2)
            near, gap = cache.nearest(part)
            assert np.array_equal(near, own.argmin(axis=1)) and np.array_equal(gap, own.min(axis=1))
    assert distance.shape == (len(points), 40)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5, -0.5], 1, 0), (2, None, 1, 0), (3, [nan, 1.0], 1, 0), (4, [None, 1.0], 1, 0), (5, [inf, 1.0], 1, 0), (6, [], 1, 0)]
    rows += [(7, [0.5, -0.5], None, 0), (7, [0.5, -0.5], None, 0), (8, [1.0, 1.0, 1.0], None, 0), (None, [1e30, 0.0], 2, 0)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, error int")
    whole = vectorcodes.whole_vectors(df, ["vec_id", "label"])
    books = vectorcodes.fit(whole, "vec_id", 2, 1, 0)
    assert books.tolist() == [[[128]], [[-128]]]
    found = vectorcodes.with_group_error(vectorcodes.encode(whole, books, ["vec_id", "label"]), "label")
    far = ((1 << 24) - 128) ** 2 + 128**2
    assert sorted(found.collect(), key=str) == sorted(
        [(1, 1, "0000", 0, 0), (7, None, "0000", 0, 0), (7, None, "0000", 0, 0), (8, None, None, None, 0), (None, 2, "0000", far, far)], key=str
    )
    none = df.filter(F.lit(False))
    whole = vectorcodes.whole_vectors(none, ["vec_id"])
    books = vectorcodes.fit(whole, "vec_id")
    assert vectorcodes.encode(whole, books, ["vec_id"]).count() == 0


def test_codes_of_the_sample_embeddings(spark, tiny):
    rows = spark.read.parquet(f"{tiny}/embeddings.parquet").collect()
    expected, books = brute_force([(r["vec_id"], r["embedding"]) for r in rows], 16, 64, 2)
    found = jobs.vector_codes(spark, tiny).collect()
    assert {r["vec_id"]: (r["code"], r["error"]) for r in found} == expected
    labels = {r["vec_id"]: r["label"] for r in rows}
    for r in found:
        assert r["label_error"] == sum(e for i, (_, e) in expected.items() if labels[i] == labels[r["vec_id"]])
        assert r["codebooks_sha256"] == vectorcodes.digest(books)
