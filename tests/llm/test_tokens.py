import os

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from kestrel.llm import tokens

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def encoder():
    with open(RANKS, "rb") as file:
        return tokens.Encoder(file.read())


@settings(deadline=None, max_examples=300)
@given(st.text(st.sampled_from("ab'sD 1.\n\t \u0085é漢\x1c-")))
def test_encoder_gives_the_tokenizers_ids_and_an_end_token(encoder, text):
    ids = np.frombuffer(encoder(text), "<u2").tolist()
    assert ids == [*encoder._encode(text), encoder.end]


@pytest.mark.parametrize("size", [1, 2, 3, 17, 1000, 65537])
def test_order_is_a_permutation_set_by_the_key(size):
    places = tokens.permute(np.arange(size), size, "a")
    assert sorted(places.tolist()) == list(range(size))
    if size > 100:
        assert (places != tokens.permute(np.arange(size), size, "b")).any()


def test_shards_hold_every_token_once(spark, tmp_path, encoder):
    texts = ["one two three " * n for n in (0, 1, 5, 40, 900)] + [None, "x", "x"]
    path = str(tmp_path / "docs")
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumnRenamed("doc_id", "slot").repartition(3).write.parquet(path)
    index = tokens.write_shards(spark.read.parquet(path), RANKS, length=16, shard_sequences=10, out=str(tmp_path / "shards"), row_id="slot")
    written = {f: f.stat().st_mtime_ns for f in (tmp_path / "shards").iterdir()}
    rows = sorted(index.collect())
    assert {str(f) for f in written} == {r["shard"] for r in rows}
    assert index.limit(3).count() == 3
    assert {f: f.stat().st_mtime_ns for f in (tmp_path / "shards").iterdir()} == written
    assert [r["slot"] for r in rows] == list(range(len(rows)))
    assert all(r["offset"] == r["slot"] % 10 * 32 and r["shard"].endswith(f"shard-{r['slot'] // 10:06d}.bin") for r in rows)
    assert sum(r["n_tokens"] for r in rows) == sum(len(encoder(t)) // 2 for t in texts)
    read = {r["slot"]: r["tokens"] for r in tokens.read_sequences(spark, index, 16).collect()}
    found = sorted(t for r in rows for t in read[r["slot"]][: r["n_tokens"]])
    assert found == sorted(i for t in texts for i in np.frombuffer(encoder(t), "<u2").tolist())
    assert {i for r in rows for i in r["doc_ids"]} == set(range(len(texts)))


def test_no_documents_make_no_shards(spark, tmp_path):
    path = str(tmp_path / "none")
    spark.createDataFrame([], "doc_id long, text string").write.parquet(path)
    assert tokens.write_shards(spark.read.parquet(path), RANKS, out=str(tmp_path / "out")).count() == 0
