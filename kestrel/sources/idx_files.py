"""A Spark data source for IDX files: ``spark.read.format("idx")``.

IDX records have a fixed width, so record i lies at a known byte.  Only the
headers are read to plan a scan; each task then seeks to its own range of
records, and one large file is read by as many tasks as it has ranges.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from .idx import IMAGES_MAGIC, IMAGES_SUFFIX, LABELS_MAGIC, LABELS_SUFFIX

_BATCH_BYTES = 1 << 20


@dataclass
class RecordRange(InputPartition):
    """Records ``start`` to ``stop`` of one file, each ``size`` bytes wide after ``header`` bytes."""

    path: str
    start: int
    stop: int
    header: int
    rows: int
    cols: int

    @property
    def size(self) -> int:
        return self.rows * self.cols


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)


class IdxReader(DataSourceReader):
    def __init__(self, options: dict):
        self.path = options["path"]
        self.labels = options.get("kind", "images") == "labels"
        self.records = int(options.get("records", 10_000))

    def partitions(self) -> list[RecordRange]:
        """Ranges of all well-formed files at or below the path; others give no rows."""
        system, path = _open(self.path)
        found = system.get_file_info(path)
        if found.type == fs.FileType.NotFound:
            raise FileNotFoundError(self.path)
        files = system.get_file_info(fs.FileSelector(path, recursive=True)) if found.type == fs.FileType.Directory else [found]
        suffix, magic, words = (LABELS_SUFFIX, LABELS_MAGIC, 2) if self.labels else (IMAGES_SUFFIX, IMAGES_MAGIC, 4)
        ranges = []
        for info in sorted(files, key=lambda f: f.path):
            if not info.path.endswith(suffix) or info.size < 4 * words:
                continue
            with system.open_input_file(info.path) as file:
                head = struct.unpack(f">{words}I", file.read(4 * words))
            shape = head[2:] or (1, 1)
            if head[0] == magic and info.size == 4 * words + head[1] * math.prod(shape):
                ranges += [
                    RecordRange(info.path, i, min(i + self.records, head[1]), 4 * words, *shape) for i in range(0, head[1], self.records)
                ]
        return ranges

    def read(self, part: RecordRange) -> Iterator[pa.RecordBatch]:
        system = _open(self.path)[0]
        step = max(1, _BATCH_BYTES // max(1, part.size))
        with system.open_input_file(part.path) as file:
            for i in range(part.start, part.stop, step):
                n = min(step, part.stop - i)
                values = np.frombuffer(file.read_at(n * part.size, part.header + i * part.size), np.uint8).astype(np.int32)
                columns = {"path": pa.array([part.path] * n), "ordinal": pa.array(np.arange(i, i + n))}
                if self.labels:
                    columns["label"] = pa.array(values)
                else:
                    columns["rows"] = pa.array(np.full(n, part.rows, np.int32))
                    columns["cols"] = pa.array(np.full(n, part.cols, np.int32))
                    columns["pixels"] = pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * part.size, values)
                yield pa.RecordBatch.from_pydict(columns)


class IdxFiles(DataSource):
    """Options: ``path`` (a file or folder), ``kind`` ('images' or 'labels') and ``records`` per task."""

    @classmethod
    def name(cls) -> str:
        return "idx"

    def schema(self) -> str:
        if self.options.get("kind", "images") == "labels":
            return "path string, ordinal bigint, label int"
        return "path string, ordinal bigint, rows int, cols int, pixels array<int>"

    def reader(self, schema) -> DataSourceReader:
        return IdxReader(self.options)


def register(spark: SparkSession) -> None:
    """Make ``spark.read.format("idx")`` known to the session."""
    spark.dataSource.register(IdxFiles)
