"""The language model against a direct computation, and on texts that it has not seen."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from portada.llm import language_model as lm
from portada.llm.hashing import distinct, sort_order


def test_scores(spark):
    random = np.random.default_rng(0)
    words = [f"w{i}" for i in range(60)]
    texts = []
    for _ in range(150):
        at, own = 0, []
        for _ in range(int(random.integers(0, 40))):
            at = int(at * 7 + random.integers(0, 3)) % 60
            own.append(words[at])
        texts.append(" ".join(own).title())
    rows = [(i, t) for i, t in enumerate(texts)] + [(900, None), (901, ""), (902, "unheard of")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = lm.fit(docs.where("doc_id < 100"), order=2)
    found = {r["doc_id"]: r for r in lm.score_texts(docs, model).collect()}

    def split(text):
        return [*(text or "").lower().split(), "\0"]

    single, pairs = Counter(), Counter()
    for text in texts[:100]:
        own = split(text)
        single.update(own)
        pairs.update(zip(["\0", *own], own))
    total, distinct = sum(single.values()), len(single)
    first, follows, kinds = Counter(), Counter(), defaultdict(Counter)
    for (a, b), n in pairs.items():
        first[a] += n
        follows[b] += 1
        kinds[a][min(n, 3)] += 1
    d, u = model.pair_discounts, model.word_discounts

    def chance(a, b):
        low = (max(follows[b] - u[min(follows[b], 3)], 0) / len(pairs)
               + model.word_rest / (distinct + 1))
        if not first[a]:
            return low
        rest = sum(d[k] * n for k, n in kinds[a].items()) / first[a]
        return max(pairs[a, b] - d[min(pairs[a, b], 3)], 0) / first[a] + rest * low

    for i, text in rows:
        own, row = split(text), found[i]
        assert (row["n_tokens"], row["train_tokens"]) == (len(own), total)
        assert row["n_known"] == sum(w in single for w in own)
        assert row["base_score"] == pytest.approx(
            sum(math.log10((single[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in own))
        assert row["score"] == pytest.approx(
            sum(math.log10(chance(a, b)) for a, b in zip(["\0", *own], own)), rel=1e-5)
    unseen = [found[i] for i in range(100, 150)]
    assert sum(r["score"] for r in unseen) > 0.8 * sum(r["base_score"] for r in unseen)
    assert sum(chance("w3", w) for w in [*single, "unheard"]) == pytest.approx(1)


def test_scores_of_triples(spark):
    random = np.random.default_rng(1)
    texts = [" ".join(f"w{x}" for x in random.integers(0, 6, int(random.integers(0, 30))))
             for _ in range(120)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = lm.fit(docs.where("doc_id < 60"))
    runs, single = Counter(), Counter()
    for text in texts[:60]:
        own = [*text.split(), "\0"]
        single.update(own)
        runs.update(zip(["\0", "\0", *own], ["\0", *own], own))
    pairs = Counter()
    for (_, b, c), n in runs.items():
        pairs[b, c] += n if b == "\0" else 1
    follows = Counter(c for _, c in pairs)

    def mixed(counts, key, d, low):
        own = [n for k, n in counts.items() if k[:-1] == key[:-1]]
        if not own:
            return low
        n = counts[key]
        return (max(n - d[min(n, 3)], 0) + sum(d[min(k, 3)] for k in own) * low) / sum(own)

    def chance(a, b, c):
        u = model.word_discounts
        low = (max(follows[c] - u[min(follows[c], 3)], 0) / len(pairs)
               + model.word_rest / (len(single) + 1))
        return mixed(runs, (a, b, c), model.triple_discounts,
                     mixed(pairs, (b, c), model.pair_discounts, low))

    for r in lm.score_texts(docs, model).collect():
        own = [*texts[r["doc_id"]].split(), "\0"]
        assert r["score"] == pytest.approx(sum(math.log10(chance(*run)) for run in zip(
            ["\0", "\0", *own], ["\0", *own], own)), rel=1e-5)
    assert sum(chance("w1", "w2", w) for w in [*single, "unheard"]) == pytest.approx(1)


def test_without_training_texts(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, None)], "doc_id long, text string")
    found = lm.score_texts(docs, lm.fit(docs.limit(0))).collect()
    assert [r["n_tokens"] for r in found] == [3, 1]
    assert all(r["n_known"] == 0 and r["score"] <= 0 for r in found)


def test_sort_order():
    random = np.random.default_rng(0)
    for high in (1, 2, 300, 2**40, 2**64 - 1):
        for size in (0, 1, 5, 5000):
            keys = random.integers(0, high, size, np.uint64, endpoint=True)
            keys = np.r_[keys, keys[:size // 2], keys[:size // 3] ^ np.uint64(1)]
            assert sort_order(keys).tolist() == np.argsort(keys, kind="stable").tolist()
            wanted = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
            assert all((a == b).all() for a, b in zip(distinct(keys), wanted))


def test_stored_rows(tmp_path):
    random = np.random.default_rng(1)
    for size in (0, 1, 2, 700, 40_000):
        keys = np.unique(random.integers(0, 2**64 - 1, size, np.uint64))
        rows = random.integers(1, 4, (2, len(keys)))
        rows[1, rows[0] == 1] = 1
        lm.put_rows(f"{tmp_path}/{size}", keys, *rows)
        stored = lm.StoredRows(lm.map_file(f"{tmp_path}/{size}"), 2)
        assert (stored.of(keys) == rows).all()
        assert not stored.of(random.integers(0, 2**64 - 1, 500, np.uint64)).any()
