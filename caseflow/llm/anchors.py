"""Content-defined anchors, by which equal windows of a sequence find each other.

Two operators look for long repeated windows, one over bytes and one over
words.  Comparing every window with every other is out of the question, so each
window is represented by its anchor: of the ``gram``-symbol strings inside it,
the one with the smallest hash.  The choice depends on the window's content
alone, so equal windows have equal anchors at equal places, and only windows
with a common anchor need comparing.  Neighbouring windows mostly share an
anchor; such a run of windows is a *piece*.  There are about
2 / (window - gram + 2) pieces for each symbol.
"""

from __future__ import annotations

import numpy as np

from caseflow.llm.symbols import extend_hashes, gram_hashes, mix

_HIGH = np.uint64(0xFFFFFFFF00000000)
_LOW = np.uint64(0xFFFFFFFF)
BLOCK = 1 << 14

PIECE = np.dtype([("anchor", "<u8"), ("content", "<u8"), ("doc", "<i8"), ("first", "<u4"), ("count", "<u2"), ("offset", "<u2")])


def pieces(symbols: np.ndarray, bounds: np.ndarray, window: int, gram: int) -> np.ndarray:
    """Runs of window starts that share an anchor, for documents laid end to end.

    ``bounds`` holds each document's first position and the total length.
    The result's ``doc`` counts documents from 0 and ``first`` counts from the
    document's start; ``count`` is the number of windows and ``offset`` the
    anchor's distance from ``first``.  ``content`` hashes all symbols that the
    piece's windows cover.
    """
    starts = len(symbols) - window + 1
    inside = np.ones(max(0, starts), bool)
    if starts > 0:
        # windows that would cross from one document into the next don't count
        edge = np.zeros(len(symbols) + 1, np.int32)
        inner = bounds[1:-1]
        np.add.at(edge, np.maximum(0, inner - window + 1), 1)
        np.add.at(edge, inner, -1)
        inside = np.cumsum(edge[:starts]) == 0
    if not inside.any():
        return np.empty(0, PIECE)
    width = window - gram + 1
    cover = 1 << (window.bit_length() - 1)
    shared = gram & (gram - 1) == 0
    anchor_at = np.empty(starts, np.uint32)
    grams = np.empty(len(symbols) - gram + 1, np.uint64)
    covers = np.empty(len(symbols) - cover + 1, np.uint64)
    for lo in range(0, starts, BLOCK):
        hi = min(starts, lo + BLOCK)
        part = symbols[lo : hi + window - 1]
        h = gram_hashes(part, gram)
        grams[lo : lo + len(h)] = h
        whole = extend_hashes(h, gram, cover) if shared else gram_hashes(part, cover)
        covers[lo : lo + len(whole)] = whole
        # the hash decides, and among equal hashes the leftmost position
        low = (mix(h) & _HIGH) | np.arange(lo, lo + len(h), dtype=np.uint64)
        step = 1
        while step * 2 <= width:
            low = np.minimum(low[:-step], low[step:])
            step *= 2
        if step < width:
            low = np.minimum(low[: hi - lo], low[width - step : width - step + hi - lo])
        anchor_at[lo:hi] = low[: hi - lo] & _LOW
    where = np.flatnonzero(inside)
    at = anchor_at[where]
    new = np.flatnonzero(np.concatenate(([True], (at[1:] != at[:-1]) | (where[1:] != where[:-1] + 1))))
    out = np.empty(len(new), PIECE)
    first, at = where[new], at[new].astype(np.int64)
    count = np.diff(np.append(new, len(where)))
    last = first + count - 1 + window - cover
    shape = count.astype(np.uint64) << np.uint64(32) | (at - first).astype(np.uint64)
    # three stretches of ``cover`` symbols reach over the whole piece
    out["content"] = mix(covers[first] + mix(covers[(first + last) // 2] + mix(covers[last] + shape)))
    out["anchor"] = grams[at]
    out["doc"] = np.searchsorted(bounds, first, side="right") - 1
    out["first"] = first - bounds[out["doc"]]
    out["count"] = count
    out["offset"] = at - first
    return out


def by_first_occurrence(found: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort pieces by anchor, content and place; mark the first of each content.

    Returns the sorted pieces, whether each is its content's earliest place,
    and whether its anchor occurs with more than one content.  Places that are
    equal in document and position count as one.
    """
    order = np.lexsort((found["first"], found["doc"], found["content"], found["anchor"]))
    found = found[order]
    if not len(found):
        return found, np.zeros(0, bool), np.zeros(0, bool)
    anchor = np.concatenate(([True], found["anchor"][1:] != found["anchor"][:-1]))
    new = anchor | np.concatenate(([True], found["content"][1:] != found["content"][:-1]))
    head = np.flatnonzero(new)[np.cumsum(new) - 1]
    earliest = (found["doc"] == found["doc"][head]) & (found["first"] == found["first"][head])
    group = np.cumsum(anchor) - 1
    contents = np.bincount(group, weights=new)
    return found, earliest, contents[group] > 1
