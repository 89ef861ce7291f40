"""Presence of letter n-grams in a text, as hashed feature numbers."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np

_CHUNK = 1 << 18


@cache
def _letters() -> np.ndarray:
    """For each code point, itself if it is a letter and else a space."""
    return np.fromiter((c if chr(c).isalpha() else 32 for c in range(0x110000)), np.uint32, 0x110000)


def letter_grams(text: str | None, shortest: int, longest: int, bits: int) -> np.ndarray:
    """Sorted distinct numbers, below 2**bits, of the text's n-grams.

    Letters are lower-cased and each run of other characters counts as one
    space, so n-grams mark the starts and ends of words.  A text without
    letters has none.
    """
    seen = np.zeros(1 << bits, bool)
    for numbers in _numbers(text, shortest, longest, bits):
        seen[numbers] = True
    return np.flatnonzero(seen).astype(np.int32)


def counted_grams(text: str | None, shortest: int, longest: int, bits: int, often: int) -> np.ndarray:
    """The numbers of ``letter_grams``, and for each n-gram that occurs at least
    ``often`` times also its number plus 2**bits."""
    parts = [n.astype(np.int32) for n in _numbers(text, shortest, longest, bits)] if len(text or "") < _CHUNK else []
    if parts:
        numbers = np.sort(np.concatenate(parts))
        starts = np.flatnonzero(np.append(True, numbers[1:] != numbers[:-1]))
        seen, times = numbers[starts], np.diff(np.append(starts, len(numbers)))
    else:  # a long text is counted part by part in a table of all numbers
        table = np.zeros(1 << bits, np.int64)
        for numbers in _numbers(text, shortest, longest, bits):
            table += np.bincount(numbers, minlength=1 << bits)
        seen = np.flatnonzero(table).astype(np.int32)
        times = table[seen]
    return np.concatenate([seen, seen[times >= often] + (1 << bits)])


def _numbers(text: str | None, shortest: int, longest: int, bits: int) -> Iterator[np.ndarray]:
    """The number of each n-gram in the text, repeats included, part by part."""
    text = f" {(text or '').lower()} "
    shift = np.uint64(64 - bits)
    for start in range(0, len(text), _CHUNK):
        part = text[start : start + _CHUNK + longest - 1]
        codes = _letters()[np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32)].astype(np.uint64)
        space = codes == 32
        codes = np.delete(codes, np.flatnonzero(space[1:] & space[:-1]))
        if len(codes) < 2 and not (codes != 32).any():
            continue
        rolled = codes
        for n in range(1, longest + 1):
            if n > 1:
                rolled = rolled[:-1] * np.uint64(0x100000001B3) + codes[n - 1 :]
            if not len(rolled):
                break
            if n >= shortest:
                mixed = (rolled ^ (rolled >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15 + 2 * n)
                yield (mixed >> shift).astype(np.int64)
