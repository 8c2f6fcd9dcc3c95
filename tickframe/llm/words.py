"""Words of whole texts as 64-bit hashes, computed with numpy over Arrow buffers.

A word is a maximal run of bytes of one class; letters A-Z count as a-z. Texts are
taken in slices of about a megabyte, so memory stays bounded by the slice or by the
longest single text. Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15 | 1)


def _byte_class(separators: bytes, fold: bool = True) -> np.ndarray:
    """Byte -> value used in hashes, 0 for separators; with ``fold``, upper-case letters as lower-case."""
    values = np.arange(1, 257, dtype=np.uint64)
    if fold:
        values[65:91] = values[97:123]
    values[list(separators)] = 0
    return values


#: Anything but white space: [^\x20\x09-\x0D]+
PLAIN = _byte_class(bytes([32, *range(9, 14)]))
#: The same words, with upper-case letters as they are
EXACT = _byte_class(bytes([32, *range(9, 14)]), fold=False)
#: ASCII letters and digits and everything beyond ASCII: [^\x00-\x2F\x3A-\x60\x7B-\x7F]+
#: over texts in lower case
ALNUM = _byte_class(bytes(b for b in range(128) if not (48 <= b < 58 or 65 <= b < 91 or 97 <= b < 123)))

_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd multiplier and of its inverse modulo 2**64, n of each."""
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, SLICE_BYTES)
        inverse = np.uint64(pow(int(_STEP), -1, 1 << 64))
        _powers = np.cumprod(np.concatenate(([np.uint64(1)], np.full(size - 1, _STEP))), dtype=np.uint64)
        _inverses = np.cumprod(np.concatenate(([np.uint64(1)], np.full(size - 1, inverse))), dtype=np.uint64)
    return _powers[:n], _inverses[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; different values stay different."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offsets of each, nulls as empty texts."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), ends


def slices(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Row ranges of about SLICE_BYTES each; a longer text is a range of its own."""
    at, rows = 0, len(offsets) - 1
    while at < rows:
        end = int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1
        end = min(max(end, at + 1), rows)
        yield at, end
        at = end


def hashed_words(texts: pa.Array, kind: np.ndarray = PLAIN) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per slice of rows: its first row, where each text's words begin (one more entry
    than rows), and the hash of every word."""
    data, offsets = buffers(texts)
    for at, end in slices(offsets):
        low, high = int(offsets[at]), int(offsets[end])
        edges = offsets[at : end + 1] - low
        values = kind[data[low:high]]
        inside = np.zeros(len(values) + 2, bool)
        inside[1:-1] = values != 0
        cut = np.zeros(len(values) + 1, bool)
        cut[edges] = True
        starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | cut[:-1]))
        ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | cut[1:]))
        powers, inverses = tables(max(len(values), 1))
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers[: len(values)], out=sums[1:])
        hashes = mix((sums[ends + 1] - sums[starts]) * inverses[starts])
        yield at, np.searchsorted(starts, edges), hashes


def grams(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of n consecutive words."""
    count = len(words) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(count, n, np.uint64)
    for k in range(n):
        total = total * _STEP + words[k : k + count]
    return mix(total)


def shingles(words: np.ndarray, n: int) -> np.ndarray:
    """Distinct runs of n words in ascending order; a shorter text is one run."""
    return np.unique(grams(words, min(n, len(words)))) if len(words) else np.zeros(0, np.uint64)
