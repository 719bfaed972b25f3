"""CRC-32 of very many short byte spans at once, from tables by place.

Apart from a constant that depends on the length alone, a CRC is the XOR of one contribution for each
byte, and that depends only on the byte and its distance from the end of its span.
"""

from __future__ import annotations

import zlib

import numpy as np

REACH = 128
SPANS_AT_ONCE = 1 << 16


def _contributions() -> np.ndarray:
    """By distance from the end and byte value, what a byte adds to the checksum."""
    zero = zlib.crc32(b"\0")
    table = np.zeros((REACH, 256), np.uint32)
    table[0] = [zlib.crc32(bytes([b])) ^ zero for b in range(256)]
    for distance in range(1, REACH):
        before = table[distance - 1]
        table[distance] = (before >> np.uint32(8)) ^ table[0][before & np.uint32(255)]
    return table


_TABLE = _contributions()
_LENGTHS = np.array([zlib.crc32(bytes(n)) for n in range(REACH + 1)], np.uint32)


def _advance(step: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Checksums moved away from the end by the distance that the table ``step`` stands for."""
    return (step[0][values & np.uint32(255)] ^ step[1][values >> np.uint32(8) & np.uint32(255)]
            ^ step[2][values >> np.uint32(16) & np.uint32(255)] ^ step[3][values >> np.uint32(24)])


def _long_crc(span: np.ndarray) -> int:
    """The CRC of a span of more than ``REACH`` bytes, from blocks that are folded in pairs."""
    blocks = 1 << int(np.ceil(np.log2(-(-len(span) // REACH))))
    padded = np.zeros(blocks * REACH, np.uint8)
    padded[-len(span):] = span
    # The start value of a CRC inverts the first four bytes; zeros before them add nothing.
    padded[-len(span):][:4] ^= 255
    places = np.arange(REACH)[::-1]
    values = np.concatenate([np.bitwise_xor.reduce(_TABLE[places, part], 1) for part in np.split(
        padded.reshape(blocks, REACH), range(SPANS_AT_ONCE, blocks, SPANS_AT_ONCE))])
    step = _TABLE[REACH - 1:REACH - 5:-1]
    while len(values) > 1:
        values = _advance(step, values[::2]) ^ values[1::2]
        step = _advance(step, step)
    return int(values[0]) ^ 0xFFFFFFFF


def span_crcs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of each span of ``data``; spans are not empty and may overlap."""
    crcs = np.zeros(len(starts), np.uint32)
    sizes = ends - starts
    short = np.flatnonzero(sizes <= REACH)
    for done in range(0, len(short), SPANS_AT_ONCE):
        own = short[done:done + SPANS_AT_ONCE]
        size = sizes[own]
        after = np.cumsum(size)
        place = np.arange(after[-1])
        distance = np.repeat(after, size) - 1 - place
        values = _TABLE[distance, data[np.repeat(ends[own], size) - 1 - distance]]
        crcs[own] = np.bitwise_xor.reduceat(values, after - size) ^ _LENGTHS[size]
    for one in np.flatnonzero(sizes > REACH):
        crcs[one] = _long_crc(data[starts[one]:ends[one]])
    return crcs
