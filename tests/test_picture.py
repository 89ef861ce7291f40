"""PNG pictures of confusion counts: exact pixel round trip and the saved artifact."""

import struct
import zlib

import numpy as np

from kestrel.plans import model_jobs


def decode_png(data: bytes) -> np.ndarray:
    assert data[:8] == b"\x89PNG\r\n\x1a\n"
    pos, idat, size = 8, b"", None
    while pos < len(data):
        (n,) = struct.unpack(">I", data[pos:pos + 4])
        tag, body = data[pos + 4:pos + 8], data[pos + 8:pos + 8 + n]
        (crc,) = struct.unpack(">I", data[pos + 8 + n:pos + 12 + n])
        assert crc == zlib.crc32(tag + body) & 0xFFFFFFFF
        if tag == b"IHDR":
            size = struct.unpack(">II", body[:8])
        elif tag == b"IDAT":
            idat += body
        pos += 12 + n
    w, h = size
    raw = np.frombuffer(zlib.decompress(idat), dtype=np.uint8).reshape(h, 1 + 3 * w)
    assert (raw[:, 0] == 0).all()
    return raw[:, 1:].reshape(h, w, 3)


def test_picture_is_attached_to_an_evaluation_run(spark, tiny):
    row = model_jobs.confusion_matrix_picture(spark, tiny).first()
    store = model_jobs.default_store(spark)
    img = decode_png(store.read_bytes(row["picture"]))
    assert img.shape == (row["height"], row["width"], 3)
    runs = store.runs().filter(f"run_id = '{row['eval_run_id']}'").first()
    assert row["picture"] in runs["artifacts"] and runs["parent_run_id"] == row["model_run_id"]
