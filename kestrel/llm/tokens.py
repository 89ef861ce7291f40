"""Token shards in training order: fixed-stride binary files that are read in sequence.

Documents become token ids, these are cut into sequences of one length, and
a keyed permutation gives every sequence a place in the training order.  The
sequence at place p lies in shard p // shard_sequences at a byte offset that
follows from p alone, so a training run reads shards from start to end and
resumes at any step without an index.
"""

from __future__ import annotations

import base64
import hashlib
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..workspace import fresh_dir
from .files import open_target
from .rows import partitions, stored

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SEQUENCE = "split int, number long, n_tokens int, doc_ids array<long>, tokens binary"


class Encoder:
    """Text to token ids as little-endian integers of ``width`` bytes.

    ``ranks`` holds a line per token: its bytes in base 64 and its id.
    """

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.end = max(table.values()) + 1
        self.width = 2 if self.end < 1 << 16 else 4
        self._layout = "H" if self.width == 2 else "I"
        self._encode = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={}).encode_ordinary

    def __call__(self, text: str | None) -> bytes:
        """Ids of the text followed by the end token."""
        return array(self._layout, [*self._encode(text or ""), self.end]).tobytes()


@cache
def encoder(ranks: bytes) -> Encoder:
    """One encoder per worker process."""
    return Encoder(ranks)


def permute(index: np.ndarray, size: int, key: str, rounds: int = 6) -> np.ndarray:
    """Place of each index below ``size`` in an order set by ``key``.

    A Feistel network permutes the numbers of 2k bits, with k the least that
    covers ``size``; a result that is not below ``size`` is permuted again
    until it is, which keeps the whole a permutation.
    """
    half = max(1, ((max(size, 2) - 1).bit_length() + 1) // 2)
    low = np.uint64((1 << half) - 1)
    keys = [np.uint64(int.from_bytes(hashlib.sha256(f"{key}:{r}".encode()).digest()[:8], "little")) for r in range(rounds)]
    out = np.array(index, np.uint64)
    open_ = np.ones(len(out), bool)
    while open_.any():
        x = out[open_]
        left, right = x >> np.uint64(half), x & low
        for k in keys:
            f = (right + k) * np.uint64(0x9E3779B97F4A7C15)
            f = (f ^ (f >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((f >> np.uint64(32)) & low)
        out[open_] = (left << np.uint64(half)) | right
        open_ = out >= size
    return out.astype(np.int64)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    """Sequences as an Arrow batch with the columns of ``SEQUENCE``."""
    split, number, n_tokens, doc_ids, tokens = zip(*rows)
    columns = {
        "split": pa.array(split, pa.int32()),
        "number": pa.array(number, pa.int64()),
        "n_tokens": pa.array(n_tokens, pa.int32()),
        "doc_ids": pa.array(doc_ids, pa.list_(pa.int64())),
        "tokens": pa.array(tokens, pa.binary()),
    }
    return pa.RecordBatch.from_pydict(columns)


def write_shards(
    docs: DataFrame,
    ranks_file: str,
    length: int = 2048,
    shard_sequences: int = 4096,
    task_shards: int = 8,
    key: str = "epoch-0",
    out: str | None = None,
    row_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Write ``docs`` as token shards and return one row per sequence.

    Columns: ``slot`` (place in the training order), ``shard`` (file),
    ``offset`` (byte offset in it), ``n_tokens`` (without padding), ``sha256``
    of the sequence's bytes, and ``doc_ids`` of the documents in it.

    Every text is tokenised once.  The sequences are written to a table,
    packed, because the permutation needs their number; then each task gets a
    range of up to ``task_shards`` shards and writes them in order.  All shards
    exist when this returns, and reading the result again writes none.
    Each input split's last sequence is padded with end tokens.
    Null and empty texts are a single end token; no documents make no shard.
    Document ids are whole numbers.
    """
    spark = docs.sparkSession
    ranks = b"\n".join(r.value.encode() for r in spark.read.text(ranks_file).toLocalIterator())
    slim = docs.select(F.spark_partition_id().alias("split"), F.col(row_id).cast("long").alias("id"), F.col(text).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, pack = encoder(ranks), pa.Codec("zstd", compression_level=6).compress
        stride, held, ids, done = length * encode.width, bytearray(), [], 0
        for batch in batches:
            rows = []
            for split, i, t in zip(*(batch[name].to_pylist() for name in ("split", "id", "text"))):
                held += encode(t)
                ids.append(i)
                whole = len(held) - len(held) % stride
                for at in range(0, whole, stride):
                    rows.append((split, done, length, ids, pack(held[at : at + stride], asbytes=True)))
                    done += 1
                    ids = [i] if at + stride < len(held) else []
                del held[:whole]
            if rows:
                yield _batch(rows)
        if held:
            n = len(held) // encode.width
            tokens = bytes(held) + encode.end.to_bytes(encode.width, "little") * (length - n)
            yield _batch([(split, done, n, ids, pack(tokens, asbytes=True))])

    sequences = stored(slim.mapInArrow(cut, SEQUENCE), "token-sequences")
    first, total = {}, 0
    for split, n in sorted(sequences.groupBy("split").count().collect()):
        first[split] = total
        total += n

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            index = np.array([first[split] for split in batch["split"].to_pylist()], np.int64) + batch["number"].to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(permute(index, total, key)), *batch.columns[2:]], ["slot", *batch.schema.names[2:]])

    placed = sequences.mapInArrow(place, "slot long, n_tokens int, doc_ids array<long>, tokens binary")
    stride = length * encoder(ranks).width
    shards = -(-total // shard_sequences)
    folder = out or fresh_dir(spark, "token-shards")
    tasks = max(1, min(shards, partitions(spark)), -(-shards // task_shards))
    ordered = (
        placed.withColumn("shard", F.expr(f"slot div {shard_sequences}").cast("int"))
        .repartitionById(tasks, F.expr(f"shard * {tasks}L div {max(1, shards)}").cast("int"))
        .sortWithinPartitions("slot")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, target, unpack = None, None, pa.Codec("zstd").decompress
        for batch in batches:
            names, offsets, digests = [], [], []
            for slot, at, tokens in zip(batch["slot"].to_pylist(), batch["shard"].to_pylist(), batch["tokens"]):
                data = unpack(tokens.as_buffer(), stride, asbytes=True)
                if at != shard:
                    if target:
                        target.commit()
                    shard, target = at, open_target(folder, f"shard-{at:06d}.bin")
                names.append(target.path)
                offsets.append(slot % shard_sequences * stride)
                digests.append(hashlib.sha256(data).hexdigest())
                target.write(data)
            columns = {"slot": batch["slot"], "shard": names, "offset": pa.array(offsets, pa.int64()), "n_tokens": batch["n_tokens"], "sha256": digests, "doc_ids": batch["doc_ids"]}
            yield pa.RecordBatch.from_pydict(columns)
        if target:
            target.commit()

    index = ordered.mapInArrow(write, "slot long, shard string, offset long, n_tokens int, sha256 string, doc_ids array<long>")
    return stored(index, "token-index")


def read_sequences(spark: SparkSession, index: DataFrame, length: int = 2048, width: int = 2) -> DataFrame:
    """Read the sequences of ``index`` back from their shards: ``slot``, ``tokens``."""
    from .files import read_ranges

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = list(zip(batch["shard"].to_pylist(), batch["offset"].to_pylist(), [length * width] * batch.num_rows))
            tokens = [np.frombuffer(d, f"<u{width}").astype(np.int32) for d in read_ranges(wanted)]
            yield pa.RecordBatch.from_pydict({"slot": batch["slot"], "tokens": pa.array(tokens, pa.list_(pa.int32()))})

    return index.select("slot", "shard", "offset").mapInArrow(run, "slot long, tokens array<int>")
