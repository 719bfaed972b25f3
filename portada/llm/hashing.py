"""Words of many texts at once: places and 64-bit hashes from the bytes of an Arrow column."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
SLICE_BYTES = 1 << 20

_powers = {int(b): np.ones(1, np.uint64) for b in (_BASE, _INVERSE)}


def powers(base: np.uint64, count: int) -> np.ndarray:
    """The first ``count`` powers of ``base`` modulo 2**64 (kept between calls)."""
    found = _powers[int(base)]
    if len(found) < count:
        found = np.full(max(count, 2 * len(found)), base)
        found[0] = 1
        _powers[int(base)] = found = np.multiply.accumulate(found)
    return found[:count]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sort_order(keys: np.ndarray) -> np.ndarray:
    """The stable order of unsigned integers.

    Places are put into the low bits of the keys, since sorting values is much faster than sorting
    places.  Keys that differ only in the bits so lost are put right afterwards.
    """
    if not len(keys):
        return np.zeros(0, np.int64)
    mask = np.uint64((1 << len(keys).bit_length()) - 1)
    packed = keys.astype(np.uint64) << np.uint64(min(63, 64 - int(keys.max()).bit_length()))
    packed = (packed & ~mask) | np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    order = (packed & mask).astype(np.int64)
    found = keys[order]
    return order[np.argsort(found, kind="stable")] if (found[1:] < found[:-1]).any() else order


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Different unsigned integers in order, where each is first, which one each key is, and how
    often each occurs."""
    order = sort_order(keys)
    found = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = found[1:] != found[:-1]
    starts = np.flatnonzero(new)
    which = np.empty(len(keys), np.int64)
    which[order] = np.cumsum(new) - 1
    return found[starts], order[starts], which, np.diff(np.r_[starts, len(keys)])


class SpanHashes:
    """Hashes of any spans of one byte array, each in constant time."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(data)),
                  out=self.sums[1:])
        self.scale = powers(_INVERSE, len(data) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.scale[starts])


def text_slices(column: pa.Array, most: int = SLICE_BYTES
                ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The UTF-8 bytes of consecutive texts, up to ``most`` bytes or one text at a time.

    Yields the first text's row, the bytes, and where each text starts, with the end last.  Null
    texts count as empty.
    """
    texts = pc.fill_null(column, "").cast(pa.large_binary())
    if not len(texts):
        return
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + most, "right")) - 1)
        yield row, data[bounds[row]:bounds[end]], bounds[row:end + 1] - bounds[row]
        row = end


def byte_table(members: str | bytes) -> np.ndarray:
    """A lookup table over byte values, true for ``members``."""
    table = np.zeros(256, bool)
    table[list(members.encode() if isinstance(members, str) else members)] = True
    return table


#: Bytes that separate words.
WHITE = byte_table(b"\x20\x09\x0a\x0b\x0c\x0d")
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def word_spans(data: np.ndarray, bounds: np.ndarray, outside: np.ndarray = WHITE
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words in consecutive texts, and how many words each text has.

    A word is a run of bytes within one text that are not ``outside`` (ASCII white space).
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~outside[data]
    starts = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    inner = bounds[1:-1]
    joined = inner[inside[inner + 1] & inside[inner]]
    starts[joined] = True
    ends[joined] = True
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    return starts, ends, np.diff(np.searchsorted(starts, bounds))


def joined_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, counts: np.ndarray
                 ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Consecutive texts written anew, each as its words with one space between.

    ``starts`` and ``ends`` are some or all words of ``word_spans``, ``counts`` how many of them
    each text has.  Returns the bytes and where the words start and end in them.
    """
    edges = np.zeros(len(data) + 1, np.int8)
    edges[starts] += 1
    edges[ends] -= 1
    inside = np.cumsum(edges[:-1], dtype=np.int8).astype(bool)
    last = np.zeros(len(starts), bool)
    last[np.cumsum(counts)[counts > 0] - 1] = True
    inside[ends[~last]] = True
    joined = data[inside]
    new_ends = np.cumsum(ends - starts + ~last) - ~last
    joined[new_ends[~last]] = 32
    return joined, new_ends - (ends - starts), new_ends


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of words in ascending order, taken from about ``SLICE_BYTES`` of the data at a time."""
    hashes = np.zeros(len(starts), np.uint64)
    done = 0
    while done < len(starts):
        first = starts[done]
        upto = max(done + 1, int(np.searchsorted(ends, first + SLICE_BYTES, "right")))
        part = SpanHashes(data[first:ends[upto - 1]])
        hashes[done:upto] = part.of(starts[done:upto] - first, ends[done:upto] - first)
        done = upto
    return hashes


def shingle_sets(data: np.ndarray, bounds: np.ndarray, width: int) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``width`` words; a shorter text with
    any word has one shingle, all of its words."""
    starts, ends, counts = word_spans(data, bounds)
    words = SpanHashes(data).of(starts, ends)
    lasts = np.cumsum(counts)
    runs = word_runs(words, width)
    sets = []
    for last, count in zip(lasts.tolist(), counts.tolist()):
        if count >= width:
            sets.append(np.unique(runs[last - count:last - width + 1]))
        else:
            sets.append(word_runs(words[last - count:last], max(count, 1))[:min(count, 1)])
    return sets


def word_runs(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of each ``width`` words in a row, from the hashes of the words."""
    runs = mix(words)
    for k in range(1, width):
        runs[:-k] = mix(runs[:-k] + words[k:])
    return runs
