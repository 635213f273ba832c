"""Words of whole texts as 64-bit hashes, computed on the bytes of Arrow batches.

Lower-casing, word boundaries and hashes are array operations over many texts
at once, so a task spends a few nanoseconds a byte. Texts are cut into words
only at ASCII bytes, which never occur inside a UTF-8 sequence.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: A-Z become a-z, every other byte stays.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of words that white space separates.
SPACED = np.ones(256, bool)
SPACED[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False

#: Bytes of words made of digits, letters and everything beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True

_CODES = np.random.default_rng(1).integers(1, 2**63, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)


class Words(NamedTuple):
    """Hashes of all words of some rows; row i has those from ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values; ``unmixed`` undoes it."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def unmixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(pow(0xD6E8FEB86659FD93, -1, 2**64))
    return x ^ (x >> np.uint64(32))


@lru_cache(2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    return tuple(np.cumprod(np.r_[np.uint64(1), np.full(n, base, np.uint64)])
                 for base in (_BASE, pow(_BASE, -1, 2**64)))


def runs(column: pa.Array, limit: int = 1 << 19) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows with about ``limit`` bytes of text.

    Yields the first row's number, the run's UTF-8 bytes and each row's start in
    them, with the end last. Null texts are empty; a longer text is a run of its own.
    """
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return
    starts = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(starts, starts[row] + limit, "right")) - 1)
        yield row, data[starts[row]:starts[end]], starts[row:end + 1] - starts[row]
        row = end


def released(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same batches. After the last one, memory that Arrow keeps for later use goes back to the system.

    Spark's Python workers outlive their tasks, and would hold it beside the tasks that follow.
    """
    yield from batches
    pa.default_memory_pool().release_unused()


def spans(data: np.ndarray, starts: np.ndarray, letters: np.ndarray = SPACED,
          cuts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """First and last byte of every word, a longest stretch of ``letters`` bytes within a row.

    ``cuts`` are further places, all inside words, at which a new word begins.
    """
    inside = np.r_[letters[data], False]
    before = np.r_[False, inside[:-1]]
    edge = starts[:-1]
    opens = inside & ~before
    opens[edge] = inside[edge]
    closes = before & ~inside
    closes[edge] = before[edge]
    if cuts is not None:
        opens[cuts] = closes[cuts] = True
    return np.flatnonzero(opens), np.flatnonzero(closes)


def hashed(data: np.ndarray, starts: np.ndarray, opens: np.ndarray, closes: np.ndarray) -> Words:
    """Hash the bytes of each word as they are."""
    size = 1 << max(19, int(len(data)).bit_length())
    power, inverse = _powers(size)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * power[:len(data)], out=total[1:])
    return Words(mixed((total[closes] - total[opens]) * inverse[opens]), np.searchsorted(opens, starts))


def words(data: np.ndarray, starts: np.ndarray, letters: np.ndarray = SPACED) -> Words:
    """Hash every lower-cased word."""
    data = LOWER[data]
    return hashed(data, starts, *spans(data, starts, letters))


def hash_of(word: str) -> int:
    """The hash that ``words`` gives a single word."""
    data = np.frombuffer(word.encode(), np.uint8)
    return int(words(data, np.array([0, len(data)])).hashes[0])


def shingles(found: Words, size: int = 5) -> list[np.ndarray]:
    """Each row's distinct ``size``-word shingles, sorted; a shorter row's words are one shingle."""
    h, rolled = found.hashes, np.zeros(max(0, len(found.hashes) - size + 1), np.uint64)
    for k in range(size):
        rolled = rolled * _STEP + h[k:k + len(rolled)]
    rolled, out = mixed(rolled), []
    for start, end in zip(found.first[:-1].tolist(), found.first[1:].tolist(), strict=True):
        if end - start >= size:
            out.append(np.unique(rolled[start:end - size + 1]))
        elif end > start:
            whole = np.zeros(1, np.uint64)
            for x in h[start:end]:
                whole = whole * _STEP + x
            out.append(mixed(whole + np.uint64(end - start)))
        else:
            out.append(h[:0])
    return out
