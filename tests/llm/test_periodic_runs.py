"""Periodic runs, against trying every period at every place."""

import re

import numpy as np

from portada.llm.periodic_runs import periodic_runs


def by_trying(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    n, runs, taken = len(words), [], set()
    for period in range(1, n // 2 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            stretch = (start, end + period)
            if end > start and end + period - start >= max(12, 2 * period) and stretch not in taken:
                taken.add(stretch)
                runs.append((start, end + period - start, period))
            start = end + 1
    gone = {i for s, length, period in runs for i in range(s + period, s + length)}
    return n, sorted(runs, key=lambda r: (r[0], r[2])), " ".join(
        w for i, w in enumerate(words) if i not in gone)


def check(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: (r["n_words"], [tuple(x) for x in r["runs"]], r["collapsed"])
             for r in periodic_runs(docs).collect()}
    for i, text in enumerate(texts):
        assert found[i] == by_trying(text), text


def test_all_runs(spark):
    random = np.random.default_rng(0)

    def prose(n, kinds):
        return [f"w{k}" for k in random.integers(0, kinds, n)]

    texts = [None, "", "  \n", "ja " * 11, "ja " * 12, "ja\n" * 500, "é x y " * 9, "a b " * 6 + "a"]
    for case in range(400):
        kinds = int(random.choice([1, 2, 3, 50]))
        words = prose(int(random.integers(0, 60)), kinds)
        for _ in range(int(random.integers(0, 4))):
            part = prose(int(random.integers(1, 15)), kinds)
            words += (part * 6)[:int(random.integers(1, 6 * len(part) + 1))]
            words += prose(int(random.integers(0, 8)), kinds)
        texts.append(str(random.choice([" ", "\n", " \t"])).join(words))
    # Fibonacci words hold as many nested runs as a text can.
    a, b = ["a"], ["a", "b"]
    for _ in range(10):
        a, b = b, b + a
    texts += [" ".join(b), " ".join(b[3:] + b[:50])]
    check(spark, texts)


def test_long_texts(spark):
    random = np.random.default_rng(1)
    part = [f"w{k}" for k in random.integers(0, 5000, 60_000)]
    sentence = " ".join(part[:7])
    texts = ["ja " * 300_000, " ".join(part * 4), " ".join(part),
             " ".join(f"{sentence} {k}" for k in range(60_000))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in periodic_runs(docs).collect()}
    assert [tuple(r) for r in found[0]["runs"]] == [(0, 300_000, 1)] and found[0]["collapsed"] == "ja"
    assert (0, 240_000, 60_000) in [tuple(r) for r in found[1]["runs"]]
    assert found[1]["collapsed"] == texts[2]
    assert found[2]["runs"] == [] and found[3]["runs"] == []


def test_columns(spark):
    docs = spark.createDataFrame([(None, "ja " * 12, 1, 2), (None, "ja " * 12, 1, 2)],
                                 "runs string, body string, text int, rest int")
    found = periodic_runs(docs, "body")
    assert found.columns == ["text", "rest", "n_words", "runs", "collapsed"]
    assert [r["collapsed"] for r in found.collect()] == ["ja", "ja"]
    assert periodic_runs(docs.select("body"), "body").columns == ["n_words", "runs", "collapsed"]
    assert periodic_runs(docs.limit(0), "body").count() == 0
