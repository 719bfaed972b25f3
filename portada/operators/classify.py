"""The headline classifier: TF-IDF features and multinomial logistic regression.

Stages, in order: tokenize, remove English stop words, hash into 10,000 buckets, IDF, index the
labels by frequency, logistic regression with at most 10 iterations (no regularisation,
intercept, standardised features).  It is fitted on every training row with no split.
"""

from __future__ import annotations

from collections.abc import Sequence
from multiprocessing.pool import ThreadPool

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portada.operators.features import (
    NUM_FEATURES, hashing_tf, sparse_arrays, stop_words_remover, tokenizer,
)

MAX_ITER = 10
# Rows are multiplied with the weights in blocks of up to so many MB.  Each block also passes over one
# number for every bucket and label, which small blocks of short texts spend most of their time on.
BLOCK_MB = 16.0


def label_indexer() -> StringIndexer:
    """Most frequent label first; ties ordered by label."""
    return StringIndexer(inputCol="label", outputCol="labelIndex",
                         stringOrderType="frequencyDesc")


def build_classifier(num_features: int = NUM_FEATURES, max_iter: int = MAX_ITER) -> Pipeline:
    """The unfitted pipeline."""
    lr = LogisticRegression(featuresCol="features", labelCol="labelIndex", maxIter=max_iter,
                            maxBlockSizeInMB=BLOCK_MB)
    return Pipeline(stages=[
        tokenizer(), stop_words_remover(), hashing_tf(num_features),
        IDF(inputCol="rawFeatures", outputCol="features"), label_indexer(), lr,
    ])


def train_classifier(rows: DataFrame, num_features: int = NUM_FEATURES,
                     max_iter: int = MAX_ITER) -> PipelineModel:
    """Fit the classifier on ``label, clean_text`` rows."""
    return build_classifier(num_features, max_iter).fit(rows.select("label", "clean_text"))


def train_with_penalties(rows: DataFrame, penalties: Sequence[float]) -> list[
        tuple[float, PipelineModel]]:
    """The classifier fitted once per penalty on the (standardised) weights.

    The stages before the regression do not depend on it and are fitted and applied once.  Penalties are
    fitted side by side: a fit is many short passes over the rows, with waits for the slowest task.
    """
    *before, regression = build_classifier().getStages()
    prepared = Pipeline(stages=before).fit(rows)
    features = prepared.transform(rows).select("features", "labelIndex") \
        .persist(StorageLevel.MEMORY_AND_DISK)
    features.count()

    @inheritable_thread_target(rows.sparkSession)
    def fit(penalty: float) -> PipelineModel:
        fitted = regression.copy({regression.regParam: penalty}).fit(features)
        return PipelineModel(stages=[*prepared.stages, fitted])

    with ThreadPool(len(penalties)) as pool:
        models = pool.map(fit, penalties)
    features.unpersist()
    return list(zip(penalties, models))


def class_labels(model: PipelineModel) -> list[str]:
    """Label names in class-index order (the fitted indexer's labels)."""
    return list(model.stages[4].labelsArray[0])


def scoring_model(model: PipelineModel) -> PipelineModel:
    """The fitted stages that score text, without the label indexer (rows need no label)."""
    stages = model.stages
    return PipelineModel(stages=[stages[0], stages[1], stages[2], stages[3], stages[5]])


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Score labelled rows: adds every intermediate column, ``labelIndex`` and the predictions."""
    return model.transform(rows)


def score_text(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Score rows that carry ``clean_text`` only; adds ``prediction`` and ``predicted_label``."""
    scored = scoring_model(model).transform(rows)
    names = IndexToString(inputCol="prediction", outputCol="predicted_label",
                          labels=class_labels(model))
    return names.transform(scored)


def with_label_names(model: PipelineModel, predictions: DataFrame) -> DataFrame:
    """Add ``predicted_label``, the label whose index equals ``prediction``."""
    names = IndexToString(inputCol="prediction", outputCol="predicted_label",
                          labels=class_labels(model))
    return names.transform(predictions)


def flat_predictions(predictions: DataFrame) -> DataFrame:
    """``clean_text, label, label_index, prediction, probability`` (probability as an array)."""
    return predictions.select(
        "clean_text", "label", F.col("labelIndex").alias("label_index"), "prediction",
        vector_to_array(F.col("probability")).alias("probability"))


def index_labels(rows: DataFrame) -> DataFrame:
    """``label, n, label_index``: 0 for the most frequent label, ties by label.

    The same order the fitted indexer uses; computed over the (small) per-label counts.
    """
    counts = rows.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    order = F.row_number().over(Window.orderBy(F.desc("n"), F.asc("label")))
    return counts.select("label", "n", (order - 1).cast("double").alias("label_index"))


def tf_idf_arrays(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``label, clean_text, bucket_index, feature_value``: TF-IDF of each row, sparse."""
    stages = model.stages
    feats = PipelineModel(stages=[stages[0], stages[1], stages[2], stages[3]]).transform(rows)
    return feats.select("label", "clean_text",
                        *sparse_arrays(F.col("features"), "bucket_index", "feature_value"))


def idf_table(model: PipelineModel) -> DataFrame:
    """``bucket, doc_freq, idf`` read from the fitted IDF stage: the weights the model applies.

    The table has one row per hashed bucket, so its size is set by the feature count, not by
    the data.
    """
    idf_model = model.stages[3]
    rows = [(i, int(freq), float(weight))
            for i, (freq, weight) in enumerate(zip(idf_model.docFreq, idf_model.idf.toArray()))]
    spark = SparkSession.getActiveSession()
    return spark.createDataFrame(rows, "bucket int, doc_freq bigint, idf double")


def fit_tf_idf(rows: DataFrame, num_features: int = NUM_FEATURES) -> PipelineModel:
    """Fit only the feature stages (tokenize through IDF)."""
    return Pipeline(stages=[tokenizer(), stop_words_remover(), hashing_tf(num_features),
                            IDF(inputCol="rawFeatures", outputCol="features")]).fit(rows)


def unseen_rows(rows: DataFrame, fitted: DataFrame) -> DataFrame:
    """Rows whose ``clean_text`` no fitted row has; repeated stories are no test of a classifier."""
    return rows.join(fitted.select("clean_text").distinct(), "clean_text", "left_anti")


def per_label_results(fitted: DataFrame, scored: DataFrame) -> DataFrame:
    """Per label: fitted rows, scored rows, rows given the label, and those that bear it.

    ``scored`` has ``label`` and ``predicted_label``.
    """
    names = ("train", "test", "predicted", "correct")

    def counted(label: str, *flags: Column) -> list[Column]:
        return [F.col(label).alias("label"), *(f.cast("int").alias(n) for f, n in zip(flags, names))]

    yes, no = F.lit(True), F.lit(False)
    rows = (fitted.select(*counted("label", yes, no, no, no))
            .union(scored.select(*counted("label", no, yes, no, no)))
            .union(scored.select(*counted("predicted_label", no, no, yes,
                                          F.col("label") == F.col("predicted_label")))))
    return rows.groupBy("label").agg(*(F.sum(n).alias(f"n_{n}") for n in names))


def per_class_accuracy(predictions: DataFrame) -> DataFrame:
    """Per label: its index, its rows and how many were predicted as that index."""
    return predictions.groupBy("label").agg(
        F.first("labelIndex").alias("label_index"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("prediction") == F.col("labelIndex")).alias("n_correct"))
