"""Encoding in pieces equals the tokenizers library on whole texts, and decoding gives them back."""

import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from portada.llm import bpe

PARTS = ["a", "b", "the", "ing", " ", "  ", "\n", "\n\n", "'s", "'re", "'", "!!", "--", "<|", "|>",
         "<|endoftext|>", "endoftext", "é", "中文", "1", "23", " ", "\t", "😀", "aaaa", "-" * 9,
         "中", "汉字", "привет", "हि", "²", "Ⅷ", "\u0301"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(bpe.default_vocabulary())


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(PARTS), max_size=120), st.sampled_from([1, 3, 20, 60]))
def test_equals_the_library(library, parts, leaf):
    text = "".join(parts)
    ids = library.encode(text, add_special_tokens=False).ids
    own = bpe.codec(bpe.default_vocabulary())
    assert own.encode([text], leaf)[0].tolist() == ids
    assert own.decode(np.array(ids)) == library.decode(ids, skip_special_tokens=False)


def test_long_unsplit_text(library):
    text = "abcdefgh" * 5000 + "x" * 20_000
    own = bpe.codec(bpe.default_vocabulary())
    assert own.encode([text])[0].tolist() == library.encode(text, add_special_tokens=False).ids


def test_only_windows_are_encoded_again(library, monkeypatch):
    random = np.random.default_rng(0)
    own = bpe.codec(bpe.default_vocabulary())
    done = []
    encode = own.encode_leaf
    monkeypatch.setattr(own, "encode_leaf", lambda text: done.append(len(text)) or encode(text))
    for first, last in ((0x4E00, 0x9000), (0x430, 0x44F), (0x61, 0x7A)):
        text = "".join(map(chr, random.integers(first, last, 200_000)))
        done.clear()
        assert own.encode([text])[0].tolist() == library.encode(text, add_special_tokens=False).ids
        assert sum(done) < 1.2 * len(text)


def test_columns(spark, library):
    rows = [(1, "Hello there.", "x"), (2, None, "x"), (3, "", None), (3, "Hello there.", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    found = bpe.encoding_digests(docs).collect()
    ids = np.array(library.encode("Hello there.").ids, "<u4")
    assert [r["n_tokens"] for r in found] == [len(ids), 0, 0, len(ids)]
    assert found[0]["ids_sha256"] == hashlib.sha256(ids.tobytes()).hexdigest()
    assert found[1]["decoded_sha256"] == hashlib.sha256(b"").hexdigest()
    back = docs.select(bpe.decode(bpe.encode(docs["text"])).alias("text")).collect()
    assert [r["text"] for r in back] == [t or "" for _, t, _ in rows]
    assert bpe.encoding_digests(docs.limit(0)).count() == 0
