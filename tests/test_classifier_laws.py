"""Laws of the model-dependent jobs on the sf0.01 headline table.

Fitted weights have no exact expected value, so these check what must hold for any fit.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from portada.functions.text import UNCATEGORISED
from portada.plans import classification


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


def _labels(spark, folder):
    return {r.label: r.n for r in classification.category_distribution(spark, folder).collect()}


def test_probability_strings_parse_back(spark, folder):
    rows = classification.probability_string(spark, folder).collect()
    n_labels = len(_labels(spark, folder))
    for row in rows:
        assert row.probability_str.startswith("[") and row.probability_str.endswith("]")
        assert " " not in row.probability_str
        values = [float(v) for v in row.probability_str[1:-1].split(",")]
        assert len(values) == n_labels
        assert math.isclose(sum(values), 1.0, abs_tol=1e-6)


def test_confusion_counts_cover_each_label(spark, folder):
    counts = _labels(spark, folder)
    per_label = Counter()
    correct = 0
    for row in classification.training_confusion_counts(spark, folder).collect():
        per_label[row.label] += row.n
        assert row.predicted_label in counts
        correct += row.n if row.label == row.predicted_label else 0
    assert dict(per_label) == counts
    assert correct >= max(counts.values())


def test_predicted_labels_are_consistent(spark, folder):
    counts = _labels(spark, folder)
    by_text = defaultdict(set)
    for row in classification.prediction_label_names(spark, folder).collect():
        assert row.predicted_label in counts
        by_text[row.clean_text].add(row.predicted_label)
    assert all(len(v) == 1 for v in by_text.values())


def test_distribution_and_preview(spark, folder):
    total = sum(_labels(spark, folder).values())
    dist = classification.prediction_distribution(spark, folder).collect()
    assert [r.prediction for r in dist] == sorted(r.prediction for r in dist)
    assert sum(r.n for r in dist) == total
    assert all(float(r.prediction).is_integer() for r in dist)
    preview = classification.preview_predictions(spark, folder).collect()
    keys = [(r.clean_text, r.label) for r in preview]
    assert len(preview) == 10 and keys == sorted(keys)


def test_per_class_accuracy_floor(spark, folder):
    rows = classification.train_classifier(spark, folder).collect()
    n_rows = sum(r.n_rows for r in rows)
    assert sum(r.n_correct for r in rows) / n_rows >= max(r.n_rows for r in rows) / n_rows
    assert sorted(r.label_index for r in rows) == [float(i) for i in range(len(rows))]


def test_filled_categories_are_real_labels(spark, folder):
    rows = classification.fill_uncategorised_headlines(spark, folder).collect()
    labels = set(_labels(spark, folder)) - {UNCATEGORISED}
    assert rows and all(r.predicted_label in labels for r in rows)


def test_extracted_headlines_get_training_labels(spark, folder):
    rows = classification.classify_extracted_headlines(spark, folder).collect()
    labels = set(_labels(spark, folder))
    keys = [(r.raw_key, r.article_pos) for r in rows]
    assert rows and len(keys) == len(set(keys))
    assert all(r.predicted_label in labels and r.clean_text != "" for r in rows)


def test_held_out_accuracy_beats_the_majority_label(spark, folder):
    from pyspark.sql import functions as F

    from portada import tables
    from portada.operators import classify, training

    rows = training.training_rows(tables.load(spark, folder, "headlines"))
    # Deterministic split by text, so equal headlines never straddle the two sides.
    held = (F.abs(F.xxhash64("clean_text")) % 5) == 0
    train, test = rows.where(~held), rows.where(held)
    model = classify.train_classifier(train)
    scored = classify.score_text(model, test.select("label", "clean_text")).collect()
    labels = Counter(r.label for r in scored)
    accuracy = sum(r.predicted_label == r.label for r in scored) / len(scored)
    assert len(scored) > 100
    assert accuracy > max(labels.values()) / len(scored)
