"""Words and word shingles of text columns as 64-bit hashes, computed on whole Arrow batches.

A word is a run of bytes other than space, tab and the line-break controls
(0x09 to 0x0D); A to Z count as a to z. Equal words have equal hashes, and
different ones collide with the chance of a random 64-bit value.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK = 1 << 20
_U = np.uint64
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE = np.random.default_rng(20_011).integers(1, 2**63, 256, dtype=np.uint64) | _U(1)
_BYTE[65:91] = _BYTE[97:123]
_BASE, _INVERSE = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 2**64)


_powers_of: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """The first n powers of a base modulo 2^64; those of a usual block are kept."""
    kept = _powers_of.get(base)
    if kept is None or len(kept) < n:
        kept = np.full(max(n, BLOCK), base, np.uint64)
        kept[0] = 1
        kept = np.multiply.accumulate(kept)
        if len(kept) == BLOCK:
            _powers_of[base] = kept
    return kept[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Bits of 64-bit values spread over the whole word."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a string column and the n + 1 bounds of its rows; a null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def _hash_block(data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each word; a word also ends at a cut."""
    word = ~_SPACE[data]
    first = word.copy()
    first[1:] &= ~word[:-1]
    first[cuts] = word[cuts]
    last = word.copy()
    last[:-1] &= ~word[1:]
    inner = cuts[cuts > 0] - 1
    last[inner] = word[inner]
    start, end = np.flatnonzero(first), np.flatnonzero(last)
    total = np.cumsum(_BYTE[data] * _powers(_BASE, len(data)))
    before = np.where(start > 0, total[start - 1], _U(0))
    return start, mixed((total[end] - before) * _powers(_INVERSE, len(data))[start] + (end - start + 1).astype(np.uint64))


def hash_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and byte position of every word, and the n + 1 bounds of the rows within them.

    Long inputs go through in blocks that end between words, so working memory
    follows the block and not the text.
    """
    hashes, starts, at, n = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0, len(data)
    while at < n:
        size = BLOCK
        while True:
            end = min(n, at + size)
            if end < n:
                spaces = np.flatnonzero(_SPACE[data[at:end]])
                row = bounds[np.searchsorted(bounds, end, "right") - 1]
                end = max(at + (int(spaces[-1]) + 1 if len(spaces) else 0), int(row))
            if end > at:
                break
            size *= 2
        inside = np.unique(bounds[np.searchsorted(bounds, at) : np.searchsorted(bounds, end)]) - at
        start, value = _hash_block(data[at:end], inside)
        hashes.append(value)
        starts.append(start + at)
        at = end
    starts = np.concatenate(starts)
    return np.concatenate(hashes), starts, np.searchsorted(starts, bounds)


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Per row the sorted distinct hashes of its ``width``-word shingles.

    A row with fewer words has its whole sequence as one shingle; a row
    without words has none.
    """
    data, bounds = text_bytes(column)
    words, _, rows = hash_words(data, bounds)
    joined = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        joined = mixed(joined * _U(3) + words[k : k + len(joined)])
    for lo, hi in zip(rows[:-1].tolist(), rows[1:].tolist()):
        if hi - lo >= width:
            yield np.unique(joined[lo : hi - width + 1])
        elif hi > lo:
            whole = np.zeros(1, np.uint64)
            for w in words[lo:hi]:
                whole = mixed(whole * _U(3) + w)
            yield mixed(whole + _U(hi - lo))
        else:
            yield np.zeros(0, np.uint64)
