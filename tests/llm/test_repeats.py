"""Removing repeated strings, against counting every string of 400 bytes."""

from collections import Counter

import numpy as np
from pyspark import cloudpickle

from portada.llm import repeated_spans
from portada.llm.repeated_spans import LENGTH, remove_repeats
from portada.llm.suffixes import order_suffixes


def by_counting(texts, length=LENGTH):
    texts = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for text in texts:
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - length + 1):
            if seen[text[i:i + length]] > 1:
                gone[i:i + length] = True
        runs = int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum())
        kept = bytes(b for b, g in zip(text, gone) if not g)
        out.append((len(text), len(text) - len(kept), runs, kept))
    return out


def test_suffix_order():
    random = np.random.default_rng(0)
    for case in range(120):
        size = int(random.integers(60, 500))
        data = random.integers(97, 97 + random.integers(1, 4), size).astype(np.uint8)
        if case % 2:
            data = np.resize(data[:random.integers(1, 30)], size)
        length = int(random.choice([8, 16, 24, 40]))
        starts = random.permutation(size - length + 1)[:random.integers(1, size - length + 2)]
        order, same = order_suffixes(data, starts, length)
        found = [data[s:s + length].tobytes() for s in starts[order]]
        assert found == sorted(found)
        assert same.tolist() == [i > 0 and x == found[i - 1] for i, x in enumerate(found)]


def test_equals_counting(spark):
    random = np.random.default_rng(1)

    def prose(n):
        return "".join(random.choice(list("abcdeé ")) for _ in range(n))

    passage, long = prose(450), prose(900)
    texts = [None, "", "a" * 1500, "ab" * 700, "x" * 399, "y" * 400, "y" * 400, long, long,
             long[:500] + "!" + long[500:], prose(30) + long[200:] + prose(40)]
    texts += [prose(int(random.integers(0, 600))) + passage + prose(int(random.integers(0, 600)))
              for _ in range(25)]
    texts += [prose(200) + passage[20:418] + prose(200) for _ in range(5)]
    rows = [(i, t, i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row long").repartition(3)
    docs = docs.cache()
    found = {r["row"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"]))
             for r in remove_repeats(docs).collect()}
    assert [found[i] for i in range(len(texts))] == by_counting(texts)
    for length in (64, 200):
        found = {r["row"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"]))
                 for r in remove_repeats(docs, length=length).collect()}
        assert [found[i] for i in range(len(texts))] == by_counting(texts, length)
    docs.unpersist()
    assert remove_repeats(docs.limit(0)).count() == 0


def test_texts_of_several_pieces(spark, monkeypatch):
    random = np.random.default_rng(2)

    def prose(n):
        return "".join(random.choice(list("abcdeé "), n))

    passage = prose(1300)
    texts = [prose(5000), prose(700) + passage + prose(900) + passage[200:] + prose(10),
             prose(350) + passage[:600], passage, "z" * 2500, prose(1000), prose(1001), "short"]
    monkeypatch.setattr(repeated_spans, "PIECE", 1000)
    # Workers get the module as it is here, with its small pieces.
    cloudpickle.register_pickle_by_value(repeated_spans)
    try:
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(2)
        found = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"]))
                 for r in remove_repeats(docs).collect()}
    finally:
        cloudpickle.unregister_pickle_by_value(repeated_spans)
    assert [found[i] for i in range(len(texts))] == by_counting(texts)
