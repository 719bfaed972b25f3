"""Choosing the classifier's penalty, and saved classifiers."""

import threading

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from portada.operators import classify
from portada.operators.training import training_rows
from portada.plans import classification
from portada.schemas import HEADLINES
from portada.tables import load


def headline_table(spark, rows):
    return spark.createDataFrame([(c, t, "e", "p", "2025", "01", "01") for c, t in rows], HEADLINES)


def test_no_text_is_scored_by_a_classifier_that_saw_it(spark):
    rows = [("rare", "only here")] * 30 + [("common", f"word {c * 3}") for c in "abcdefghijklmnopqrstu"]
    tried = classification.try_penalties(training_rows(headline_table(spark, rows)), [0.0]).collect()
    assert tried[0]["n_scored"] == 51 and tried[0]["n_correct"] <= 21


def test_tables_with_little_to_learn(spark, scratch):
    for rows in ([], [("a", "one text")] * 4):
        tried = classification.tune_and_save(headline_table(spark, rows), f"{scratch}/{len(rows)}").collect()
        assert [(r["n_scored"], r["n_correct"], r["chosen"]) for r in tried] == [
            (len(rows), 0, i == 0) for i in range(4)]


def test_tasks_score_a_bounded_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(classification, "ROWS_PER_TASK", 10)
    rows = training_rows(headline_table(spark, [("ab"[i % 2], f"word {'xyz'[i % 3]}") for i in range(200)]))
    scored = classification.fit_and_score(rows.coalesce(1)).predictions
    sizes = scored.groupBy(F.spark_partition_id()).count().select("count").collect()
    assert sum(s[0] for s in sizes) == 200 and max(s[0] for s in sizes) <= 20


def test_penalties_are_fitted_side_by_side(spark, monkeypatch):
    both = threading.Barrier(2)
    fit = LogisticRegression._fit

    def waiting_fit(regression, rows):
        both.wait(timeout=60)
        return fit(regression, rows)

    monkeypatch.setattr(LogisticRegression, "_fit", waiting_fit)
    rows = spark.createDataFrame([("a", "gana cali"), ("b", "sube bolsa")] * 3, "label string, clean_text string")
    fitted = list(classify.train_with_penalties(rows, [0.0, 0.1]))
    assert [(p, m.stages[-1].getRegParam()) for p, m in fitted] == [(0.0, 0.0), (0.1, 0.1)]
