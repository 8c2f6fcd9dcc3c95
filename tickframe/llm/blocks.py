"""Counts of keys over a whole corpus, returned to the batches that hold the keys.

Texts are worked on in batches of about a million words. A batch sends its distinct keys
in ascending order with a count each, one row per range of keys; the task that owns a
range adds up what all batches sent and answers each of them. A key arrives at most once
per batch, so a frequent key doesn't burden its range, and a batch never sends more rows
than it has keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import zstandard
from pyspark import TaskContext

BATCH_WORDS = 1 << 20
#: Keys that one range should receive from all batches together
RANGE_KEYS = 4_000_000


def pack(values: np.ndarray) -> bytes:
    """Compressed bytes of an array; bytes of equal weight stand together, as they vary little."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack(data: bytes, kind: type) -> np.ndarray:
    """The array that ``pack`` took."""
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(planes.reshape(size, len(planes) // size).T).view(kind).reshape(-1)


def batch_ids() -> Iterator[int]:
    """Numbers for the batches of this task, unlike those of any other task."""
    first = TaskContext.get().partitionId() << 32
    return iter(range(first, first + (1 << 32)))


def range_bits(keys: int) -> int:
    """Leading bits that cut so many keys into ranges of about RANGE_KEYS."""
    return max(keys // RANGE_KEYS, 0).bit_length()


def ranges(keys: np.ndarray, bits: int) -> Iterator[tuple[int, slice]]:
    """The ranges that ascending 64-bit keys fall in, by their leading bits."""
    if not len(keys):
        return
    owner = keys >> np.uint64(64 - bits) if bits else np.zeros(len(keys), np.uint64)
    starts = np.flatnonzero(np.diff(owner, prepend=owner[:1] + np.uint64(1)))
    for at, end in zip(starts.tolist(), [*starts[1:].tolist(), len(keys)], strict=True):
        yield int(owner[at]), slice(at, end)


def spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of ``counts`` its number so many times, and the places within it."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
