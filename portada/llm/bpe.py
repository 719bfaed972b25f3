"""Byte-pair encoding of whole texts by tree concatenation.

A text is cut into short leaves that are encoded on their own, side by side.  Neighbouring encodings are then
joined pairwise, up a tree.  At each join only a window around the cut is encoded again; it grows
until its first token is the left side's token at that place and its last token the right side's.
A token sequence is the encoding of its text exactly when each neighbouring pair is, so such a
splice equals the encoding of the whole text.  No step reads a long text more than once, and a word
of any length costs no more than prose.
"""

from __future__ import annotations

import hashlib
import json
import os
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAF_CHARS = 4096
WINDOW_BYTES = 48

#: How byte-level vocabularies of this kind split a text before merging.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")

ENCODED_TYPE = "n_tokens long, ids_sha256 string, decoded_sha256 string"


def default_vocabulary() -> str:
    """The byte-level vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_of_symbol() -> dict[str, int]:
    """Byte-level vocabularies spell each byte as one printable character."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Codec:
    """Encodes and decodes with one byte-level vocabulary file (the tokenizers library's JSON).

    Leaves are encoded by tiktoken, which gives the same ids several times faster; that needs a
    vocabulary whose ids follow the order of its merges.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        added = {t["content"]: t["id"] for t in stored["added_tokens"]}
        to_byte = _byte_of_symbol()
        ranks = {bytes(to_byte[c] for c in token): i
                 for token, i in stored["model"]["vocab"].items() if token not in added}
        self.encoding = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN,
                                          mergeable_ranks=ranks, special_tokens=added)
        self.pieces = [b""] * (1 + max([*ranks.values(), *added.values()]))
        for piece, i in [*ranks.items(), *((t.encode(), i) for t, i in added.items())]:
            self.pieces[i] = piece
        self.lengths = np.array([len(p) for p in self.pieces], np.int64)
        #: No added token may start outside a window and end inside it.
        self.margin = max([len(t.encode()) for t in added], default=0) + 1

    def encode_leaf(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, allowed_special="all")

    def encode(self, texts: list[str], leaf_chars: int = LEAF_CHARS) -> list[np.ndarray]:
        """Token ids of each text, equal to encoding it in one piece."""
        return [self._encode_one(text, leaf_chars) for text in texts]

    def _encode_one(self, text: str, leaf_chars: int) -> np.ndarray:
        if len(text) <= leaf_chars:
            return self.encode_leaf(text)
        with ThreadPoolExecutor() as pool:
            leaves = list(pool.map(self.encode_leaf, (text[i:i + leaf_chars]
                                                      for i in range(0, len(text), leaf_chars))))
        data = text.encode()
        nodes = [(ids, int(self.lengths[ids].sum())) for ids in leaves]
        while len(nodes) > 1:
            start, joined = 0, []
            for left, right in zip(nodes[::2], nodes[1::2]):
                size = left[1] + right[1]
                joined.append((self._join(data[start:start + size], left[0], right[0], left[1]),
                               size))
                start += size
            nodes = joined + nodes[2 * len(joined):]
        return nodes[0][0]

    def _join(self, data: bytes, left: np.ndarray, right: np.ndarray, cut: int) -> np.ndarray:
        """The encoding of ``data`` from those of ``data[:cut]`` and ``data[cut:]``."""
        width = max(WINDOW_BYTES, self.margin)
        while True:
            i, start = self._edge(data, left[::-1], cut, -1, width)
            j, end = self._edge(data, right, cut, 1, width)
            window = self.encode_leaf(data[start:end].decode())
            i = len(left) - i
            if ((start == 0 or _splits_here(data, start) or window[0] == left[i])
                    and (end == len(data) or _splits_here(data, end)
                         or window[-1] == right[j - 1])):
                return np.concatenate([left[:i], window, right[j:]])
            width *= 2

    def _edge(self, data: bytes, ids: np.ndarray, cut: int, step: int, width: int):
        """The nearest safe token boundary at least ``width`` bytes from ``cut``: how many tokens
        lie between, and its place.  Past the last token it is the end of the text."""
        place, done, block = cut, 0, 64
        while done < len(ids):
            ends = place + step * np.cumsum(self.lengths[ids[done:done + block]])
            for k in np.flatnonzero(np.abs(ends - cut) >= width):
                if _safe(data, int(ends[k])):
                    return done + int(k) + 1, int(ends[k])
            place, done, block = int(ends[-1]), done + len(ends), 2 * block
        return len(ids), 0 if step < 0 else len(data)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, special tokens included."""
        return b"".join(map(self.pieces.__getitem__, ids.tolist())).decode(errors="replace")


def _splits_here(data: bytes, at: int) -> bool:
    """True where white space follows other text: the vocabulary's split pattern always starts a
    new piece there, whatever stands around."""
    return data[at] == 32 and data[at - 1] > 32 and data[at - 1] < 127


def _safe(data: bytes, at: int) -> bool:
    """True where a window may begin or end: at a certain split, or inside a run of letters, whose
    end the split pattern finds from any place within it, or inside a run of one repeated character
    other than an apostrophe."""
    if at <= 0 or at >= len(data):
        return 0 <= at <= len(data)
    if _splits_here(data, at):
        return True
    if data[at] & 0xC0 == 0x80:
        return False
    start, end = at - 1, at + 1
    while data[start] & 0xC0 == 0x80:
        start -= 1
    while end < len(data) and data[end] & 0xC0 == 0x80:
        end += 1
    before, after = data[start:at], data[at:end]
    if before.decode().isalpha() and after.decode().isalpha():
        return True
    return before == after and before < b"\x80" and before != b"'" and data[at:at + 2] == 2 * after


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    """One codec per worker and vocabulary."""
    return Codec(path)


def encode(text: Column, vocabulary: str | None = None, leaf_chars: int = LEAF_CHARS) -> Column:
    """Token ids of ``text`` as an array; null and empty texts give an empty array."""
    path = vocabulary or default_vocabulary()

    @F.pandas_udf("array<int>")
    def ids(texts: pd.Series) -> pd.Series:
        return pd.Series([x.astype(np.int32) for x in
                          codec(path).encode(texts.fillna("").tolist(), leaf_chars)])

    return ids(text)


def decode(ids: Column, vocabulary: str | None = None) -> Column:
    """The text of an array of token ids; null gives an empty text."""
    path = vocabulary or default_vocabulary()

    @F.pandas_udf("string")
    def text(arrays: pd.Series) -> pd.Series:
        return pd.Series([codec(path).decode(np.asarray(x if x is not None else [], np.int64))
                          for x in arrays])

    return text(ids)


def encoding_digests(docs: DataFrame, text_col: str = "text", vocabulary: str | None = None,
                     leaf_chars: int = LEAF_CHARS) -> DataFrame:
    """Add the number of tokens of each text, a hash of its ids (little-endian, 32 bits each) and a
    hash of the text decoded from them, to compare corpora and tokenizers without storing either.

    Null texts count as empty.  The three columns replace any of the same name.
    """
    path = vocabulary or default_vocabulary()

    @F.pandas_udf(ENCODED_TYPE)
    def digests(texts: pd.Series) -> pd.DataFrame:
        own, rows = codec(path), []
        for ids in own.encode(texts.fillna("").tolist(), leaf_chars):
            rows.append((len(ids), hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(),
                         hashlib.sha256(own.decode(ids).encode()).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    names = ["n_tokens", "ids_sha256", "decoded_sha256"]
    found = docs.withColumn("_encoded", digests(F.col(text_col)))
    return found.withColumns({n: F.col(f"_encoded.{n}") for n in names}).drop("_encoded")
