"""Deep-shallow sorting of suffixes: a multikey sort by the first bytes, blind tries for what stays equal."""

from __future__ import annotations

import numpy as np

#: Bytes that the shallow sort looks at, eight at a time.
SHALLOW_BYTES = 16


def _eight(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every place on, as one big-endian number; ``data`` needs eight spare bytes at its end."""
    return np.ndarray(len(data) - 7, dtype=">u8", buffer=data, strides=(1,))


def sort_suffixes(data: np.ndarray, at: np.ndarray, group: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Order the suffixes that start at ``at`` by group, then by their first ``depth`` bytes.

    Returns the order, and for each suffix in it whether it differs from the one before. Suffixes that are
    equal to that depth keep the order they came in.
    """
    data = np.append(data, np.zeros(depth + 16, np.uint8))
    eight = _eight(data)

    def word(places: np.ndarray, offset) -> np.ndarray:
        """Eight bytes at an offset, without those beyond the depth."""
        found = eight[places + offset].astype(np.uint64)
        spare = np.maximum(np.asarray(offset) + 8 - depth, 0).astype(np.uint64) * np.uint64(8)
        return np.where(spare >= 64, np.uint64(0), found >> np.minimum(spare, np.uint64(63)))

    keys = [word(at, k) for k in range(0, min(SHALLOW_BYTES, depth), 8)]
    order = np.lexsort((*keys[::-1], group))
    new = np.ones(len(at), dtype=bool)
    new[1:] = np.diff(group[order]) != 0
    for key in keys:
        new[1:] |= key[order][1:] != key[order][:-1]
    # Each round is one level of a blind trie for every open group: skip what all members share, whatever
    # it is, and branch at the first eight bytes where one differs. Groups without a difference are done.
    known = np.full(len(at), len(keys) * 8)
    open_ = np.flatnonzero(~new | np.append(~new[1:], False))
    while len(open_):
        starts = new[open_]
        number = np.cumsum(starts) - 1
        first = open_[starts][number]
        mine, theirs = at[order[open_]], at[order[first]]
        shared = known[open_].copy()
        running = np.arange(len(open_))
        while len(running):
            same = word(mine[running], shared[running]) == word(theirs[running], shared[running])
            running = running[same & (shared[running] < depth)]
            shared[running] += 8
        branch = np.minimum.reduceat(shared, np.flatnonzero(starts))[number]
        going = branch < depth
        open_, number, branch = open_[going], number[going], branch[going]
        if not len(open_):
            break
        key = word(at[order[open_]], branch)
        again = np.lexsort((key, number))
        order[open_] = order[open_][again]
        key = key[again]
        known[open_] = branch + 8
        differs = np.append(True, (np.diff(number) != 0) | (key[1:] != key[:-1]))
        new[open_] |= differs
        alone = differs & np.append(differs[1:], True)
        open_ = open_[~alone]
    return order, new
