"""Order text suffixes by deep-shallow sorting.

A shallow multikey sort compares the first bytes of all suffixes.  Most are
told apart there.  What still ties shares a long prefix, where comparing
neighbours over and over would be wasteful, so each such group goes to a blind
trie: every suffix is compared with one representative only, hangs off it at
the first place where the two differ, and suffixes hanging at the same place
form a smaller group for the next level.  Characters are 8 bytes wide, and all
groups of a level are worked on together.
"""

from __future__ import annotations

import numpy as np

WIDE = 8
SHALLOW = 2 * WIDE


def _wide(text: np.ndarray, at: np.ndarray) -> np.ndarray:
    view = np.lib.stride_tricks.as_strided(text, (len(text) - WIDE + 1, WIDE), (1, 1))
    return view[at].view(">u8").ravel().astype(np.uint64)


def sort_suffixes(text: np.ndarray, starts: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes (16 or more).

    Every suffix must have that many bytes.  Returns the order (ties in the
    order given) and, along it, a flag where a suffix differs from the one before.
    """
    if depth < SHALLOW:
        raise ValueError(f"depth must be at least {SHALLOW}")
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, bool)
    # shallow: a multikey sort on the first characters
    keys = [_wide(text, starts + at) for at in range(0, SHALLOW, WIDE)]
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), bool)
    new[0] = True
    for key in keys:
        new[1:] |= key[order][1:] != key[order][:-1]
    # deep: blind tries over the groups that tie
    steps = [*range(SHALLOW, depth - WIDE, WIDE), depth - WIDE] if depth > SHALLOW else []
    group = np.cumsum(new) - 1
    open_ = np.flatnonzero(np.bincount(group)[group] > 1) if steps else np.zeros(0, np.int64)
    while len(open_):
        head_flag = new[open_]
        head = open_[np.flatnonzero(head_flag)[np.cumsum(head_flag) - 1]]
        mine, other = starts[order[open_]], starts[order[head]]
        level = np.full(len(open_), len(steps))
        char = np.zeros(len(open_), np.uint64)
        above = np.zeros(len(open_), bool)
        left = np.flatnonzero(open_ != head)
        for k, at in enumerate(steps):
            if not len(left):
                break
            a, b = _wide(text, mine[left] + at), _wide(text, other[left] + at)
            differs = a != b
            where = left[differs]
            level[where], char[where], above[where] = k, a[differs], (a > b)[differs]
            left = left[~differs]
        # below the representative: early branches first; above it: late branches first
        side = np.where(level == len(steps), 0, np.where(above, len(steps) - level, level - len(steps)))
        group = np.cumsum(head_flag)
        again = np.lexsort((order[open_], char, side, group))
        order[open_] = order[open_][again]
        side, char, group, level = side[again], char[again], group[again], level[again]
        fresh = np.ones(len(open_), bool)
        fresh[1:] = (side[1:] != side[:-1]) | (char[1:] != char[:-1]) | (group[1:] != group[:-1])
        new[open_] = fresh
        branch = np.cumsum(fresh) - 1
        open_ = open_[(np.bincount(branch)[branch] > 1) & (side != 0)]
    return order, new
