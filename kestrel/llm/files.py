"""Binary files on any storage that pyarrow reaches: local and shared folders, HDFS, object stores."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

from pyarrow import fs


def _resolve(path: str) -> tuple[fs.FileSystem, str]:
    if ":/" not in path:
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(path)


class Target:
    """A file that gets its name only when it is complete."""

    def __init__(self, folder: str, name: str):
        self.path = f"{folder.rstrip('/')}/{name}"
        self._fs, self._to = _resolve(self.path)
        parent = self._to.rpartition("/")[0]
        self._fs.create_dir(parent, recursive=True)
        self._own = f"{parent}/.{name}.{uuid.uuid4().hex}"
        self._stream = self._fs.open_output_stream(self._own, buffer_size=1 << 20)

    def write(self, data: bytes) -> None:
        self._stream.write(data)

    def commit(self) -> None:
        self._stream.close()
        self._fs.move(self._own, self._to)


def open_target(folder: str, name: str) -> Target:
    return Target(folder, name)


def read_file(path: str) -> bytes:
    """All bytes of a file."""
    system, own = _resolve(path)
    with system.open_input_stream(own) as stream:
        return stream.read()


def read_ranges(ranges: Iterable[tuple[str, int, int]], join: int = 1 << 16, most: int = 8 << 20) -> Iterator[bytes]:
    """The bytes of each (path, offset, length), in the given order.

    Neighbours in one file that are at most ``join`` bytes apart are fetched in
    one read of up to ``most`` bytes (more only for a single longer range);
    sort the ranges by path and offset to make the reads few and sequential.
    """
    group: list[tuple[str, int, int]] = []
    path, stream = None, None

    def fetch() -> Iterator[bytes]:
        nonlocal path, stream
        if group[0][0] != path:
            path = group[0][0]
            system, own = _resolve(path)
            stream = system.open_input_file(own)
        start = group[0][1]
        data = stream.read_at(max(o + n for _, o, n in group) - start, start)
        for _, offset, length in group:
            yield data[offset - start : offset - start + length]

    for item in ranges:
        if group:
            last = group[-1]
            end = last[1] + last[2]
            if item[0] != last[0] or not 0 <= item[1] - end <= join or item[1] + item[2] - group[0][1] > most:
                yield from fetch()
                group = []
        group.append(item)
    if group:
        yield from fetch()
