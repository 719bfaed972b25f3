"""The quality network: gradients, whole texts, and accuracy on texts it has not seen."""

import numpy as np
from pyspark.sql import functions as F

from portada.llm import quality_net as net_module
from portada.llm.quality_net import (BLOCKS_AT_ONCE, STEP, blocks_of, fit_quality, probabilities,
                                     score_quality, strongest, train)
from portada.tables import load


def joined(texts):
    return np.frombuffer(b"".join(texts), np.uint8), np.r_[0, np.cumsum([len(t) for t in texts])]


def test_scores_do_not_depend_on_neighbours():
    random = np.random.default_rng(0)
    texts = [random.integers(0, 256, n).astype(np.uint8).tobytes()
             for n in (0, 1, 3, 4, 5, 77, 0, 3 * STEP * BLOCKS_AT_ONCE + 5, 900)]
    net = train(texts[:6], np.array([True, False] * 3), 1)
    best, chunk = strongest(net, *blocks_of(*joined(texts)), True)
    for text, own in zip(texts, best):
        np.testing.assert_allclose(strongest(net, *blocks_of(*joined([text])))[0][0], own, atol=1e-5)
    padded, first = blocks_of(*joined(texts))
    np.testing.assert_allclose(strongest(net, padded, first)[0], best, atol=1e-6)
    assert (chunk >= first[:-1, None]).all() and (chunk < first[1:, None]).all()


def test_gradients():
    random = np.random.default_rng(1)
    texts = [random.integers(97, 110, n).astype(np.uint8).tobytes() for n in (0, 9, 50, 31)]
    good = np.array([True, False, True, False])
    net = train(texts, good, 1)
    for array in net.arrays():
        array += random.standard_normal(array.shape).astype(np.float32) * 0.1
    padded, first = blocks_of(*joined(texts))

    def loss():
        p = probabilities(net, strongest(net, padded, first)[0])
        return -np.mean(np.where(good, np.log(p), np.log(1 - p)))

    for array, slope in zip(net.arrays(), net_module._gradients(net, padded, first, good)):
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        before = array[at]
        array[at] = before + 1e-3
        above = loss()
        array[at] = before - 1e-3
        below = loss()
        array[at] = before
        np.testing.assert_allclose((above - below) / 2e-3, slope[at], rtol=0.05, atol=1e-4)


def test_unseen_texts(spark, data_root):
    folder = str(data_root / "sf0.1")
    docs, labels = load(spark, folder, "documents"), load(spark, folder, "labels")
    unseen = F.col("doc_id") % 5 == 0
    net = fit_quality(docs.where(~unseen), labels, sample_rows=1500)
    rows = score_quality(docs.where(unseen), net).join(labels, "doc_id").select("score", "quality").collect()
    good = np.array([r["quality"] == 1 for r in rows])
    found = np.array([r["score"] >= 0.7 for r in rows])
    assert len(rows) > 500
    assert (found == good).mean() > max(good.mean(), 0.95)


def test_odd_rows(spark):
    rows = [(1, None, 5.0), (1, "", 6.0), (None, "text", None), (2, "a b " * 5000, 1.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, 1), (2, 0), (None, 0), (2, None)], "doc_id long, quality int")
    found = score_quality(docs, fit_quality(docs, labels))
    assert found.columns == ["doc_id", "text", "score"]
    scores = [r["score"] for r in found.collect()]
    assert len(scores) == 4 and scores[0] == scores[1] and all(0 <= s <= 1 for s in scores)
    one_kind = fit_quality(docs, labels.where("quality = 1"))
    assert len({r["score"] for r in score_quality(docs, one_kind).collect()}) == 1
    assert score_quality(docs.limit(0), fit_quality(docs.limit(0), labels)).count() == 0
