"""Cleaning, tokens, hashing, IDF, label indexing and the classifier's laws."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from portada.functions.text import clean_text
from portada.operators import classify, features
from portada.plans import classification
from portada.schemas import HEADLINES


def _rows(spark, pairs):
    return spark.createDataFrame(pairs, "label string, clean_text string")


def test_clean_text_cases(spark):
    df = spark.createDataFrame([("¡Economía CRECE!",), ("Sube 5% hoy",), ("Pingüino",),
                                ("3 goles 2",), ("2025",), (None,), ("tab\tno\xa0br",)], "t string")
    got = [r[0] for r in df.select(clean_text(F.col("t"))).collect()]
    assert got == ["economía crece", "sube  hoy", "pingino", " goles ", "", None, "tabnobr"]


def test_tokens_and_stop_words(spark):
    rows = _rows(spark, [("x", "sube  hoy"), ("x", " goles "), ("x", " "),
                         ("x", "the de la no me a he")])
    got = [r.filtered_words for r in features.remove_stop_words(rows).collect()]
    words = [r.words for r in features.tokenize(rows).collect()]
    assert words[:3] == [["sube", "", "hoy"], ["", "goles"], []]
    assert got[3] == ["de", "la"]


def test_features_by_hand(spark, data_root):
    """Counts, weights and frequencies from the filtered words, with MLlib's bucket of each word."""
    folder = str(data_root / "sf0.001")
    rows = [(r["label"], r["clean_text"], r["filtered_words"])
            for r in classification.remove_stop_words(spark, folder).collect()]
    hashing = features.hashing_tf()
    bucket = {w: hashing.indexOf(w) for w in {w for *_, words in rows for w in words}}
    counted = [Counter(bucket[w] for w in words) for *_, words in rows]
    doc_freq = Counter(b for own in counted for b in own)
    idf = {b: math.log((len(rows) + 1) / (doc_freq[b] + 1)) for b in range(features.NUM_FEATURES)}

    def arrays(own, weight):
        return sorted(own), [weight(b) for b in sorted(own)]

    found = Counter(map(str, classification.hashing_tf(spark, folder).collect()))
    assert found == Counter(str(Row(label=r[0], clean_text=r[1], bucket_index=arrays(own, float)[0],
                                    bucket_count=[float(own[b]) for b in sorted(own)]))
                            for r, own in zip(rows, counted))
    weights = {(r["bucket"], r["doc_freq"]): r["idf"] for r in classification.idf_weights(spark, folder).collect()}
    assert weights == pytest.approx({(b, doc_freq[b]): idf[b] for b in idf})
    scaled = sorted(((r["clean_text"], r["label"], r["feature_value"])
                     for r in classification.tf_idf(spark, folder).collect()), key=str)
    wanted = sorted(((r[1], r[0], arrays(own, lambda b: own[b] * idf[b])[1])
                     for r, own in zip(rows, counted)), key=str)
    assert [x[:2] for x in scaled] == [x[:2] for x in wanted]
    assert [v for x in scaled for v in x[2]] == pytest.approx([v for x in wanted for v in x[2]])
    terms = {r["term"]: tuple(r)[1:] for r in classification.term_document_frequency(spark, folder).collect()}
    in_rows = Counter(w for *_, words in rows for w in set(words))
    total = Counter(w for *_, words in rows for w in words)
    assert terms == {w: (in_rows[w], total[w], bucket[w]) for w in bucket}


def test_known_buckets(spark):
    terms = spark.createDataFrame([("",), ("gol",), ("casa",), ("economía",), ("niño",)], "term string")
    got = {r.term: r.bucket for r in features.term_buckets(terms).collect()}
    assert got == {"": 3372, "gol": 4237, "casa": 9958, "economía": 4527, "niño": 7576}


def test_idf_weights_known_answers(spark):
    rows = _rows(spark, [("a", "gol casa niño"), ("a", "gol casa"), ("b", "gol"), ("b", "gol")])
    idf = {r.bucket: (r.doc_freq, r.idf) for r in features.idf_weights(rows).collect()}
    assert len(idf) == 10_000
    expected = {4237: (4, 0.0), 9958: (2, 0.510826), 7576: (1, 0.916291), 0: (0, 1.609438)}
    for bucket, (freq, value) in expected.items():
        assert idf[bucket][0] == freq
        assert idf[bucket][1] == pytest.approx(value, abs=1e-6)


def test_label_index_order(spark):
    rows = _rows(spark, [("b", "x"), ("a", "y"), ("c", "z"), ("c", "w")])
    got = {r.label: r.label_index for r in classify.index_labels(rows).collect()}
    assert got == {"c": 0.0, "a": 1.0, "b": 2.0}
    model = classify.train_classifier(rows)
    assert classify.class_labels(model) == ["c", "a", "b"]


def test_separable_set_is_learned_exactly(spark):
    pairs = ([("deportes", f"gol partido equipo {i % 3}") for i in range(30)]
             + [("economia", f"mercado precio banco {i % 3}") for i in range(30)]
             + [("salud", f"hospital vacuna medico {i % 3}") for i in range(30)])
    rows = _rows(spark, pairs)
    fitted = classification.fit_and_score(rows)
    pred = fitted.predictions
    assert pred.where(F.col("prediction") != F.col("labelIndex")).count() == 0
    scored = classify.score_text(fitted.model, spark.createDataFrame(
        [("gol equipo",), ("banco precio",)], "clean_text string"))
    assert [r.predicted_label for r in scored.collect()] == ["deportes", "economia"]


def test_prediction_laws_on_headlines(spark, data_root):
    folder = str(data_root / "sf0.01")
    flat = classification.predict(spark, folder).collect()
    n_labels = len(flat[0].probability)
    counts = {}
    correct = 0
    for row in flat:
        assert len(row.probability) == n_labels
        assert math.isclose(sum(row.probability), 1.0, abs_tol=1e-9)
        assert all(0.0 <= p <= 1.0 for p in row.probability)
        assert row.prediction == max(range(n_labels), key=lambda i: row.probability[i])
        counts[row.label] = counts.get(row.label, 0) + 1
        correct += row.prediction == row.label_index
    assert correct / len(flat) >= max(counts.values()) / len(flat)


def test_stage_counts_read_headlines_once(spark, scratch, monkeypatch):
    """Headlines without category or text are loaded only; repeats count each time.  Fitted and scored
    rows are counted from the stored cleaned ones, which are dropped at the end."""
    texts = [("a", "gol casa"), ("a", "gol casa"), ("b", "banco"), ("b", " "), (None, "gol"), ("a", None),
             ("b", ""), ("b", "2025")]
    spark.createDataFrame([(c, t, "e", "p", "2025", "01", "01") for c, t in texts], HEADLINES) \
        .write.parquet(f"{scratch}/headlines.parquet")
    fit, plans = classification.fit_and_score, []

    def fit_and_score(rows):
        fitted = fit(rows)
        plans.extend(df._jdf.queryExecution().executedPlan().toString()
                     for df in (fitted.rows, fitted.predictions))
        return fitted

    monkeypatch.setattr(classification, "fit_and_score", fit_and_score)
    stored = len(spark.sparkContext._jsc.getPersistentRDDs())
    assert classification.stage_counts(spark, scratch).collect() == [(8, 4, 4)]
    assert len(plans) == 2 and all("InMemoryTableScan" in plan for plan in plans)
    assert len(spark.sparkContext._jsc.getPersistentRDDs()) <= stored


def test_stated_stop_words_are_sparks_default():
    from pyspark.ml.feature import StopWordsRemover

    assert classification.ENGLISH_STOP_WORDS == StopWordsRemover.loadDefaultStopWords("english")
