"""Words of whole texts as 64-bit hashes, computed for an Arrow batch at a time.

A word is a run of characters other than the ASCII white space (space and
\\x09 to \\x0D). All functions work on UTF-8 bytes, so a batch's text column is
read in place and never turned into Python strings.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: Bytes hashed at once; longer columns are hashed in slices that end at a text's end.
SLICE_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15 | 5
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_NO_LETTER = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_M1, _M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_powers: list[np.ndarray] = []


def mixed(x: np.ndarray) -> np.ndarray:
    """Each 64-bit value scrambled one-to-one, so that every bit depends on all bits."""
    x = (x ^ (x >> np.uint64(30))) * _M1
    x = (x ^ (x >> np.uint64(27))) * _M2
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, 1 << 16)
        _powers[:] = [
            np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, base, np.uint64)]), dtype=np.uint64)
            for base in (_BASE, pow(_BASE, -1, 1 << 64))
        ]
    return _powers[0], _powers[1]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the len+1 offsets of its texts in them; a null is an empty text."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def slices(offsets: np.ndarray, size: int = SLICE_BYTES):
    """Ranges of texts of about size bytes each, at least one text."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, min(last, n)
        first = last


def _running_total(part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Polynomial hash of every prefix of the bytes, and the powers that shift a difference of two to the front."""
    power, inverse = _power_tables(len(part) + 1)
    total = np.empty(len(part) + 1, np.uint64)
    total[0] = 0
    np.cumsum(part.astype(np.uint64) * power[: len(part)], out=total[1:])
    return total, inverse


def span_hashes(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the bytes from each start to its end, all between the first and last offset."""
    begin = int(offsets[0])
    total, inverse = _running_total(data[begin : int(offsets[-1])])
    starts, ends = starts - begin, ends - begin
    return mixed((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def word_hashes(data: np.ndarray, offsets: np.ndarray, lower: bool = False, plain: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of the texts between the offsets: their hashes, starts and ends in data, and the len+1 bounds of each text's words.

    With lower, the letters A-Z count as a-z. With plain, words also end at ASCII punctuation.
    """
    begin, end = int(offsets[0]), int(offsets[-1])
    part = data[begin:end]
    solid = np.zeros(len(part) + 2, bool)
    solid[1:-1] = ~(_NO_LETTER if plain else _SPACE)[part]
    change = solid[1:] != solid[:-1]
    inner = offsets[1:-1] - begin
    inner = inner[(inner > 0) & (inner < len(part))]
    cut = inner[solid[inner] & solid[inner + 1]]  # a text that ends in a word, before one that starts with a word
    edges = np.flatnonzero(change)
    if len(cut):
        edges = np.sort(np.concatenate([edges, np.unique(cut), np.unique(cut)]), kind="stable")
    starts, ends = edges[0::2], edges[1::2]
    total, inverse = _running_total(_LOWER[part] if lower else part)
    hashes = mixed((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
    return hashes, starts + begin, ends + begin, np.searchsorted(starts, offsets - begin)


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of each run of width words, in order; of the whole sequence if it is shorter; none without words."""
    width = min(width, len(hashes))
    if not width:
        return hashes
    n = len(hashes) - width + 1
    total = np.zeros(n, np.uint64)
    for i in range(width):
        total = (total + hashes[i : i + n]) * np.uint64(_BASE)
    return mixed(total + np.uint64(width))
