"""Texts as NumPy arrays: bytes, words and their hashes, many documents at once.

Functions take the UTF-8 bytes of several documents laid end to end, together
with each document's bounds, so the cost per document stays small and nothing
is a Python object per word.  A word is a run of characters other than ASCII
white space (space, tab, line feed, vertical tab, form feed, return).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SEGMENT_BYTES = 2 << 20

_MIX = np.uint64(0x9E3779B97F4A7C15)
_MIX2 = np.uint64(0xC2B2AE3D27D4EB4F)
_BASE = 0xD6E8FEB86659FD93
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit moves every output bit."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(29))) * _MIX2
    return x ^ (x >> np.uint64(32))


BYTE_HASHES = mix(np.arange(1, 257, dtype=np.uint64))
_SPACES = np.zeros(256, bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True
_WORD_BYTES = np.where(_SPACES, np.uint64(0), BYTE_HASHES)
_FOLD = np.arange(256)
_FOLD[65:91] += 32
_FOLDED_BYTES = _WORD_BYTES[_FOLD]
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def segments(texts: pa.Array | pa.ChunkedArray, size: int = SEGMENT_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole documents of about ``size`` bytes.

    Yields (index of the first document, bytes, bounds); a NULL is an empty
    text and a longer document is a segment of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()) if texts.null_count == 0 else texts.cast(pa.large_binary()).fill_null(b"")
    if len(texts) == 0:
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1)
        end = min(end, len(texts))
        yield at, data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at]
        at = end


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, min(2 * len(_powers[0]), SEGMENT_BYTES + 1))
        for k, base in enumerate((_BASE, _BASE_INVERSE)):
            table = np.full(size, np.uint64(base))
            table[0] = 1
            _powers[k] = np.multiply.accumulate(table)
    return _powers[0], _powers[1]


def word_bounds(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and each document's first word (plus the total)."""
    inside = ~_SPACES[data]
    first = np.empty(len(data) + 1, bool)
    first[0], first[-1] = True, False
    first[1:-1] = ~inside[:-1]
    edges = bounds[bounds < len(data)]
    first[edges] = True
    starts = np.flatnonzero(inside & first[:-1])
    last = np.ones(len(data), bool)
    last[:-1] = ~inside[1:]
    last[edges[edges > 0] - 1] = True
    ends = np.flatnonzero(inside & last) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash for each word; ``fold_case`` ignores the case of A-Z."""
    up, down = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED_BYTES if fold_case else _WORD_BYTES)[data] * up[: len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def _joined(h: np.ndarray, step: int) -> np.ndarray:
    return (h[:-step] ^ (h[:-step] >> np.uint64(31))) * _MIX + (h[step:] ^ (h[step:] >> np.uint64(33))) * _MIX2


def extend_hashes(h: np.ndarray, size: int, longer: int) -> np.ndarray:
    """From hashes of ``size`` symbols to those of ``longer`` ones.

    Lengths double at each step, so the cost grows with the logarithm; what is
    left over is covered by two overlapping strings.
    """
    while size * 2 <= longer:
        h, size = _joined(h, size), size * 2
    return _joined(h, longer - size) if size < longer else h


def gram_hashes(symbols: np.ndarray, size: int) -> np.ndarray:
    """Order-sensitive hash of the ``size`` symbols from each position on."""
    return extend_hashes(symbols, 1, size)
