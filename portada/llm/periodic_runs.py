"""Stretches of a text that repeat themselves word by word, such as "ha ha ha" or a pasted list.

A run has a smallest period: words that far apart are equal.  Two suffixes of a text that start one
period apart then share all words up to the end of the run, and neither the words before them nor
those after it are equal.  Such maximal pairs are found in the tree of common prefixes, from its
leaves up; a pair is a run exactly when its distance is at most the length of the common prefix.
Nothing has to be extended.

Each node of the tree holds its suffixes in text order, with the word to the left of each.  The pairs
of a run's smallest period are neighbours in that order: a suffix between them would give the run a
smaller period.  So each suffix is compared only with the nearest ones of another branch, and the
smaller branch is always the one that is gone through.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portada.llm.hashing import (joined_words, mix, powers, text_slices, word_hashes, word_runs,
                                 word_spans)

LEAST_WORDS = 12
#: What the suffixes of every pair share: prefix and distance together have 12 words, and the prefix
#: is no shorter than the distance.
LEAST_PREFIX = LEAST_WORDS // 2

_BASE, _INVERSE = np.uint64(0x9E3779B97F4A7C15), np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def repeated_starts(words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Words at which six words start that the same text holds elsewhere too."""
    text = np.repeat(np.arange(len(counts)), counts)
    if len(words) < LEAST_PREFIX:
        return np.zeros(0, np.int64)
    keys = mix(word_runs(words, LEAST_PREFIX)[:1 - LEAST_PREFIX] + text[:1 - LEAST_PREFIX].astype(np.uint64))
    inside = np.flatnonzero(text[:1 - LEAST_PREFIX] == text[LEAST_PREFIX - 1:])
    keys = keys[inside]
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(0, np.int64)
    places = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    return inside[twice[places] == keys]


def suffix_order(words: np.ndarray) -> np.ndarray:
    """The suffix array of a text, by doubling the length compared; words are ordered by hash."""
    _, group = np.unique(words, return_inverse=True)
    members = np.argsort(group, kind="stable")
    order, group = members.copy(), group[members]
    ranks = np.full(len(words) + 1, -1)
    base, places, length = np.searchsorted(group, group), np.arange(len(words)), 1
    ranks[members] = base
    while len(members):
        following = ranks[members + length]
        by = np.lexsort((following, base))
        members, base, following = members[by], base[by], following[by]
        order[places] = members
        first = np.flatnonzero(np.r_[True, (base[1:] != base[:-1]) | (following[1:] != following[:-1])])
        sizes = np.diff(np.r_[first, len(members)])
        base = np.repeat(places[first], sizes)
        ranks[members] = base
        # A suffix that is alone in its group has its place.
        left = np.repeat(sizes > 1, sizes)
        members, base, places, length = members[left], base[left], places[left], 2 * length
    return order


def common_prefixes(words: np.ndarray, order: np.ndarray) -> np.ndarray:
    """How many words each suffix in ``order`` shares with the one before it."""
    sums = np.r_[np.uint64(0), np.cumsum(words * powers(_BASE, len(words)))]
    scale = powers(_INVERSE, len(words) + 1)
    a, b = order[:-1], order[1:]
    low = np.zeros(len(a), np.int64)
    high = len(words) - np.maximum(a, b)
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = ((sums[a + middle] - sums[a]) * scale[a] == (sums[b + middle] - sums[b]) * scale[b])
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def maximal_pairs(order: list[int], shared: list[int], left: list[int]
                  ) -> list[tuple[int, int, int]]:
    """``(start, end, distance)`` of the pairs that make a run, from the tree of common prefixes.

    ``left`` gives for each place the word before it.
    """
    found = []
    branches: list[list[int]] = []
    links: list[int] = []

    def join() -> None:
        """Join the last two branches at the node where they meet."""
        prefix = links.pop()
        small, large = branches.pop(), branches.pop()
        if len(small) > len(large):
            small, large = large, small
        for one in small:
            at = bisect(large, one)
            for other in large[max(at - 1, 0):at + 1]:
                distance = abs(one - other)
                if (distance <= prefix and distance + prefix >= LEAST_WORDS
                        and left[one] != left[other]):
                    start = min(one, other)
                    found.append((start, start + distance + prefix, distance))
        if 8 * len(small) < len(large):
            for one in small:
                insort(large, one)
        else:
            large += small
            large.sort()
        branches.append(large)

    for start, prefix in zip(order, [0, *shared]):
        while links and links[-1] >= prefix:
            join()
        if prefix < LEAST_PREFIX:
            branches.clear()
        else:
            links.append(prefix)
        branches.append([start])
    while links:
        join()
    return found


def find_runs(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """All runs of a text as rows ``start, length, period``, by start and period.

    ``words`` are hashes of its words, ``starts`` their ``repeated_starts``.
    """
    wanted = np.zeros(len(words), bool)
    wanted[starts] = True
    order = suffix_order(words)
    order = order[wanted[order]]
    shared = common_prefixes(words, order)
    pairs = np.array(maximal_pairs(order.tolist(), shared.tolist(), [-1, *words.tolist()]),
                     np.int64).reshape(-1, 3)
    # A multiple of the period gives the same stretch again.
    pairs = pairs[np.lexsort(pairs.T[::-1])]
    pairs = pairs[np.r_[True, (pairs[1:, :2] != pairs[:-1, :2]).any(1)][:len(pairs)]]
    runs = np.stack([pairs[:, 0], pairs[:, 1] - pairs[:, 0], pairs[:, 2]], 1)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, bounds in text_slices(batch.column("text")):
            starts, ends, counts = word_spans(data, bounds)
            words = word_hashes(data, starts, ends)
            first = np.cumsum(counts) - counts
            repeated = repeated_starts(words, counts)
            text = np.searchsorted(first + counts, repeated, "right")
            runs, sizes = [np.zeros((0, 3), np.int64)], np.zeros(len(counts), np.int64)
            change = np.zeros(len(words) + 1, np.int64)
            for one in np.unique(text):
                begin = first[one]
                found = find_runs(words[begin:begin + counts[one]], repeated[text == one] - begin)
                runs.append(found)
                sizes[one] = len(found)
                # Only the first period of a run stays.
                np.add.at(change, begin + found[:, 0] + found[:, 2], 1)
                np.add.at(change, begin + found[:, 0] + found[:, 1], -1)
            stay = np.cumsum(change[:-1]) == 0
            kept = np.diff(np.r_[0, np.cumsum(stay)][np.r_[0, np.cumsum(counts)]])
            joined, _, last = joined_words(data, starts[stay], ends[stay], kept)
            # Texts follow each other without a space between.
            edges = np.r_[0, np.r_[0, last][np.cumsum(kept)]]
            columns = np.concatenate(runs).T
            runs = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns],
                                              ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("rest").slice(row, len(counts)), pa.array(counts.astype(np.int64)),
                 pa.LargeListArray.from_arrays(np.r_[0, np.cumsum(sizes)], runs).cast(pa.list_(runs.type)),
                 pa.LargeStringArray.from_buffers(len(counts), pa.py_buffer(edges.astype(np.int64)),
                                                  pa.py_buffer(joined))],
                ["rest", "n_words", "runs", "collapsed"])


def periodic_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Find every run of at least 12 words that holds its period twice or more, and collapse them.

    Words are separated by ASCII white space.  Replaces the text by ``n_words``, ``runs`` (an array
    of ``start``, ``length``, ``period`` in words, by start and period) and ``collapsed``: the words
    that no run contains after its first period, joined by one space.  Keeps all other columns;
    those of these names are replaced.  Null texts count as empty.
    """
    names = ["n_words", "runs", "collapsed"]
    rest = [c for c in docs.columns if c not in (text_col, *names)]
    texts = docs.select(F.struct(*(rest or [F.lit(0)])).alias("rest"),
                        F.col(text_col).alias("text"))
    kind = texts.schema["rest"].dataType.simpleString()
    found = texts.mapInArrow(_texts, f"rest {kind}, n_words long, runs array<struct<start: long, "
                                     "length: long, period: long>>, collapsed string")
    return found.select(*[F.col("rest")[c].alias(c) for c in rest], *names)
