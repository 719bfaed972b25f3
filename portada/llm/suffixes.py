"""Deep-shallow sorting of fixed-length suffixes.

Suffixes are first split by their leading words, as in multikey quicksort.  Those that still share
a prefix then form blind tries: each is compared with the first of its group, which gives the length
of their common prefix and the word that follows it, and groups split by these two alone.  Common
prefixes are so skipped at once instead of being sorted word by word.  All groups advance together.
"""

from __future__ import annotations

import numpy as np

WORD = 8
SHALLOW_WORDS = 2


def _regroup(order: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort members by ``keys``, the most significant first, and number the groups of equals."""
    by = np.lexsort(keys[::-1])
    new = np.zeros(len(by), bool)
    for key in keys:
        own = key[by]
        new[1:] |= own[1:] != own[:-1]
    return order[by], np.cumsum(new)


def order_suffixes(data: np.ndarray, starts: np.ndarray, length: int
                   ) -> tuple[np.ndarray, np.ndarray]:
    """Order the strings of ``length`` bytes (a multiple of eight) that begin at ``starts``.

    Returns the order, as indices into ``starts``, and for each place in it whether the string
    equals that of the place before.
    """
    words = np.ndarray(max(len(data) - WORD + 1, 0), ">u8", data.tobytes(), strides=(1,))
    deep = length // WORD
    ranks = np.zeros(len(starts), np.int64)
    equal_to_first = np.zeros(len(starts), bool)

    def settle(members: np.ndarray, groups: np.ndarray, base: np.ndarray) -> tuple:
        """Give members their rank so far; those alone in their group are done."""
        first = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
        sizes = np.diff(np.r_[first, len(groups)])
        ranks[members] = base + np.repeat(first, sizes)
        open_ = np.repeat(sizes > 1, sizes)
        return members[open_], ranks[members[open_]]

    members, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for depth in range(min(SHALLOW_WORDS, deep)):
        if not len(members):
            break
        at = np.searchsorted(group, group)
        key = words[starts[members] + WORD * depth].astype(np.uint64)
        members, groups = _regroup(members, group, key)
        members, group = settle(members, groups, group - at)

    while len(members):
        first = np.searchsorted(group, group)
        pivot = starts[members[first]]
        own = starts[members]
        shared = np.full(len(members), deep)
        word = np.zeros(len(members), np.uint64)
        side = np.ones(len(members), np.int8)
        alive = np.flatnonzero(own != pivot)
        for depth in range(SHALLOW_WORDS, deep):
            a = words[own[alive] + WORD * depth]
            b = words[pivot[alive] + WORD * depth]
            split = a != b
            if split.any():
                gone = alive[split]
                shared[gone], word[gone] = depth, a[split]
                side[gone] = np.where(a[split] < b[split], 0, 2)
                alive = alive[~split]
                if not len(alive):
                    break
        # Below the first string a longer common prefix comes later, above it sooner.
        near = np.where(side == 2, -shared, shared)
        base = group - first
        by_side = np.lexsort((word, near, side, group))
        members, group, side = members[by_side], group[by_side], side[by_side]
        near, word = near[by_side], word[by_side]
        new = np.arange(len(members)) == 0
        for key in (group, side, near, word):
            new[1:] |= key[1:] != key[:-1]
        same = side == 1
        members_open, _ = settle(members, np.cumsum(new), base)
        equal_to_first[members[same & ~new]] = True
        done = np.zeros(len(starts), bool)
        done[members[same]] = True
        members = members_open[~done[members_open]]
        group = ranks[members]
    order = np.lexsort((equal_to_first, ranks))
    return order, equal_to_first[order]


def repeated(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """For each start whether its string also begins at another of ``starts``."""
    order, same = order_suffixes(data, starts, length)
    found = np.zeros(len(starts), bool)
    found[order] = same | np.r_[same[1:], False]
    return found
