"""Importance resampling and its checksums, against plain Python."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np

from portada.llm.checksums import REACH, span_crcs
from portada.llm.importance import importance_ranks


def test_checksums():
    random = np.random.default_rng(0)
    data = random.integers(0, 256, 100_000).astype(np.uint8)
    starts = random.integers(0, 60_000, 3000)
    sizes = np.r_[random.integers(1, 12, 2900), random.integers(1, 40_000, 90), np.arange(10) + REACH - 4]
    found = span_crcs(data, starts, starts + sizes)
    assert found.tolist() == [zlib.crc32(data[s:s + n].tobytes()) for s, n in zip(starts, sizes)]
    assert len(span_crcs(data, starts[:0], starts[:0])) == 0


def by_hand(docs, target, percent, run_words, buckets, seed):
    def features(text):
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        runs = [" ".join(words[i:i + n]) for n in range(1, run_words + 1)
                for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]

    source = Counter(b for _, t in docs for b in features(t)[1])
    wanted = Counter(b for t in target for b in features(t)[1])
    s_all, t_all = sum(source.values()), sum(wanted.values())
    rows = []
    for doc, text in docs:
        n, own = features(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * (s_all + buckets)
                                                / ((source[b] + 1) * (t_all + buckets)))) for b in own)
        h = int(hashlib.sha256(f"{seed}:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([doc, n, len(own), weight, weight + noise, None])
    able = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], r[0] or -1))
    for i, row in enumerate(able[:percent * len(able) // 100]):
        row[5] = i + 1
    return sorted(map(tuple, rows), key=str)


def test_ranks(spark):
    random = np.random.default_rng(1)
    words = ["uno", "Dos", "TRES", "été", "Éa", "x9", "a-b", "日本語", "w" * 300, " z", "it's"]

    def prose(n):
        return "".join(str(random.choice(words)) + str(random.choice([" ", "\n", ", ", "\t\t"]))
                       for _ in range(n))

    docs = [(i, prose(int(random.integers(0, 60)))) for i in range(150)]
    docs += [(200, None), (201, ""), (202, "..."), (203, docs[5][1]), (None, prose(30)), (7, docs[7][1])]
    target = [prose(40), None, "uno dos tres " * 30]
    source = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, score string")
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    for run_words, percent in ((1, 10), (3, 50)):
        found = importance_ranks(source.repartition(5), wanted, percent, run_words=run_words, buckets=500)
        assert found.columns == ["id", "n_words", "n_features", "weight", "score", "rank"]
        rows = sorted(map(tuple, found.collect()), key=str)
        assert rows == by_hand(docs, target, percent, run_words, 500, 2024)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c " * 10)], "doc_id long, text string")
    assert importance_ranks(docs.limit(0), docs.select("text")).count() == 0
    assert importance_ranks(docs, docs.select("text").limit(0), 100).first()["rank"] == 1
