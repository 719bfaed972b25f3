"""Near copies of texts and vectors, against comparing every pair."""

import re

import numpy as np

from portada.llm.similar_texts import similar_texts
from portada.llm.similar_vectors import similar_vectors
from portada.operators.components import components


def classes(count, links):
    roots = list(range(count))
    for _ in range(count):
        for a, b in links:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def test_components(spark):
    random = np.random.default_rng(0)
    links = [(i, i + 1) for i in range(40)] + random.integers(50, 250, (120, 2)).tolist()
    found = {r["node"]: r["root"] for r in
             components(spark.createDataFrame(links, "a long, b long")).collect()}
    roots = classes(250, links)
    assert found == {n: roots[n] for a, b in links if a != b for n in (a, b)}


def test_texts(spark):
    random = np.random.default_rng(0)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", " \n", "one", "one", "one two", "one two three four five"]
    for _ in range(12):
        base = random.choice(words, int(random.integers(20, 120))).tolist()
        for _ in range(int(random.integers(1, 9))):
            own = list(base)
            for at in random.integers(0, len(own), int(random.integers(0, 4))):
                own[at] = "new"
            texts.append(" ".join(own))
    sets = []
    for text in texts:
        own = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        sets.append({tuple(own[i:i + 5]) for i in range(max(len(own) - 4, 1))} if own else set())
    links = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a]
             and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    roots = classes(len(texts), links)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, row string").coalesce(2)
    found = {r["id"]: (r["class_id"], r["n_links"], r["kept"])
             for r in similar_texts(docs).collect()}
    assert found == {i: (roots[i], sum(i in link for link in links), roots[i] == i)
                     for i in range(len(texts))}
    assert similar_texts(docs.limit(0)).count() == 0


def test_vectors(spark):
    random = np.random.default_rng(0)
    centres = random.normal(size=(30, 16))
    vectors = [(c + random.normal(size=16) * 0.06).tolist() for c in centres for _ in range(12)]
    vectors += [vectors[0], vectors[0], [2 * x for x in vectors[0]], None, [], [0.0] * 16,
                [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0]]
    labels = [i % 3 if i < 350 else 0 for i in range(len(vectors))]
    labels[5] = labels[17] = None
    rows = list(zip(range(len(vectors)), vectors, labels))
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    usable = [i for i, v, k in rows if k is not None and v and None not in v
              and np.isfinite(v).all() and any(v)]
    links = [(a, b) for a in usable for b in usable if b < a and labels[a] == labels[b]
             and len(vectors[a]) == len(vectors[b])
             and np.dot(vectors[a], vectors[b])
             >= 0.98 * np.linalg.norm(vectors[a]) * np.linalg.norm(vectors[b])]
    found = {r["id"]: r for r in similar_vectors(frame).collect()}
    wanted = [sum(i in link for link in links) for i in range(len(rows))]
    counts = [found[i]["n_links"] for i in range(len(rows))]
    assert all(a <= b for a, b in zip(counts, wanted))
    assert sum(counts) >= 0.99 * sum(wanted) > 0
    roots = classes(len(rows), links)
    if counts == wanted:
        assert [found[i]["component_id"] for i in range(len(rows))] == roots
    assert all(r["kept"] == (r["id"] == r["component_id"]) for r in found.values())
    assert similar_vectors(frame.limit(0)).count() == 0


def test_large_group_of_different_vectors(spark):
    random = np.random.default_rng(3)
    # With the shift, vectors have a mean cosine of 0.85.
    for size, shift in ((1500, 0), (6000, 0), (6000, 2.4)):
        vectors = random.normal(size=(size, 64)) + shift
        vectors[::3] = (random.normal(size=64) + shift
                        + random.normal(size=(size // 3, 64)) * (0.36 if shift else 0.14))
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        wanted = (vectors @ vectors.T >= 0.98).sum(1) - 1
        frame = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)],
                                      "vec_id long, embedding array<double>, label int")
        found = {r["id"]: r["n_links"] for r in similar_vectors(frame).collect()}
        assert all(found[i] <= n for i, n in enumerate(wanted))
        assert sum(found.values()) >= (0.995 if shift else 0.999) * wanted.sum() > size
