"""Text features of the training rows: tokens, stop words, hashed term counts, IDF.

The transformers are MLlib's, so features computed here are exactly those the classifier is
trained on.  Sparse vectors are turned into ``indices`` / ``values`` arrays inside the JVM (a
vector's JSON form is its sparse struct), never through Python.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, StopWordsRemover, Tokenizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NUM_FEATURES = 10_000

def _explode(df: DataFrame, column: str, alias: str, *keep: str) -> DataFrame:
    """One row per element of ``column``.

    ``explode_outer`` plus a null filter rather than ``explode``: the filter Spark infers for
    ``explode`` can be pushed below the training-row filters and run the MLlib transformers on
    rows those filters drop.
    """
    return (df.select(*keep, F.explode_outer(column).alias(alias))
            .where(F.col(alias).isNotNull()))


def tokenizer() -> Tokenizer:
    """MLlib tokenizer: ``clean_text`` -> ``words``."""
    return Tokenizer(inputCol="clean_text", outputCol="words")


def stop_words_remover() -> StopWordsRemover:
    """Spark's default English stop-word list, matched ignoring case, applied to Spanish text."""
    return StopWordsRemover(inputCol="words", outputCol="filtered_words")


def hashing_tf(num_features: int = NUM_FEATURES) -> HashingTF:
    """MLlib hashed term counts: ``filtered_words`` -> ``rawFeatures``."""
    return HashingTF(inputCol="filtered_words", outputCol="rawFeatures", numFeatures=num_features)


def tokenize(rows: DataFrame) -> DataFrame:
    """Add ``words``: lower-cased, split at each white-space character (trailing empties go)."""
    return tokenizer().transform(rows)


def remove_stop_words(rows: DataFrame) -> DataFrame:
    """Add ``filtered_words``: ``words`` without English stop words."""
    return stop_words_remover().transform(tokenize(rows))


def with_term_counts(rows: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """Add ``rawFeatures``: counts of filtered words in ``num_features`` hashed buckets."""
    return hashing_tf(num_features).transform(remove_stop_words(rows))


def vector_parts(vector: Column) -> Column:
    """Struct ``(type, size, indices, values)`` of an ML vector column."""
    return F.unwrap_udt(vector)


def sparse_arrays(vector: Column, index_name: str, value_name: str) -> list[Column]:
    """Index and value arrays of a sparse vector column, named as given."""
    parts = vector_parts(vector)
    return [parts["indices"].alias(index_name), parts["values"].alias(value_name)]


def hashed_counts(rows: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """``label, clean_text, bucket_index, bucket_count`` of every training row."""
    tf = with_term_counts(rows, num_features)
    return tf.select("label", "clean_text",
                     *sparse_arrays(F.col("rawFeatures"), "bucket_index", "bucket_count"))


def idf_weights(rows: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """``bucket, doc_freq, idf`` for every bucket: ``idf = ln((N + 1) / (doc_freq + 1))``.

    Document frequencies are a distributed count over exploded bucket lists; every bucket
    0..num_features-1 appears, unused ones with frequency 0.  The logarithm is Spark SQL's,
    which can differ from MLlib's fitted weights in the last bit (see ``classify.idf_table``).
    """
    buckets = hashed_counts(rows, num_features)
    freq = (_explode(buckets, "bucket_index", "bucket")
            .groupBy("bucket").agg(F.count(F.lit(1)).alias("doc_freq")))
    n_docs = rows.count()
    all_buckets = (rows.sparkSession.range(num_features)
                   .select(F.col("id").cast("int").alias("bucket")))
    doc_freq = F.coalesce(F.col("doc_freq"), F.lit(0))
    return (all_buckets.join(freq, on="bucket", how="left")
            .select("bucket", doc_freq.alias("doc_freq"),
                    F.ln(F.lit(float(n_docs + 1)) / (doc_freq + 1)).alias("idf")))


def term_buckets(terms: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """Add ``bucket``, the hashed bucket of each single ``term`` (HashingTF's own hashing)."""
    one = terms.withColumn("filtered_words", F.array(F.col("term")))
    hashed = hashing_tf(num_features).transform(one)
    return hashed.select(*terms.columns,
                         vector_parts(F.col("rawFeatures"))["indices"][0].alias("bucket"))


def term_document_frequency(rows: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """Per distinct filtered word: rows containing it, total occurrences and its bucket.

    Each row first reduces its words to ``(term, occurrences in the row)`` pairs, so one
    grouped aggregation gives both counts.
    """
    words = remove_stop_words(rows).select("filtered_words")
    pairs = _explode(words.select(F.transform(
        F.array_distinct("filtered_words"),
        lambda t: F.struct(t.alias("term"),
                           F.size(F.filter("filtered_words", lambda w: w == t)).alias("k")),
    ).alias("pairs")), "pairs", "p")
    counts = pairs.groupBy(F.col("p.term").alias("term")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("p.k").cast("bigint").alias("n_occurrences"))
    return term_buckets(counts, num_features).select("term", "n_rows", "n_occurrences", "bucket")


def top_terms_per_category(rows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-empty filtered words of each label (ties by term).

    The rank filter lets Spark limit each label's candidates before the final sort, so a label
    with a huge vocabulary is not sorted whole in one task.
    """
    words = _explode(remove_stop_words(rows).select("label", "filtered_words"),
                     "filtered_words", "term", "label")
    counts = (words.where(F.col("term") != "")
              .groupBy("label", "term").agg(F.count(F.lit(1)).alias("n")))
    rank = F.row_number().over(Window.partitionBy("label").orderBy(F.desc("n"), F.asc("term")))
    return (counts.select("label", rank.alias("rank"), "term", "n")
            .where(F.col("rank") <= k))
