"""Drawing the documents that look most like a target collection.

Texts are described by hashed runs of words.  A run's bucket is worth the logarithm of how much more
frequent it is in the target than in the corpus, and a document is worth the sum over its runs.
Random noise with a Gumbel distribution is added, so that taking the highest scores draws documents
without replacement in proportion to their likelihood ratio.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portada.llm.checksums import span_crcs
from portada.llm.hashing import LOWER, byte_table, joined_words, text_slices, word_spans
from portada.session import fresh_work_dir

BUCKETS = 10_000
RUN_WORDS = 1
LEAST_WORDS = 20
SEED = 2024

#: ASCII characters other than digits and lower-case letters separate words.
_OUTSIDE = byte_table(bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]))


def text_features(column: pa.Array, run_words: int, buckets: int
                  ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """The buckets of all runs of 1 to ``run_words`` words, some texts at a time.

    Yields the first text's row, the number of words of each text, the text of each run (from 0)
    and its bucket.
    """
    for row, data, bounds in text_slices(column):
        data = LOWER[data]
        starts, ends, counts = word_spans(data, bounds, _OUTSIDE)
        if run_words > 1:
            data, starts, ends = joined_words(data, starts, ends, counts)
        text = np.repeat(np.arange(len(counts)), counts)
        for more in range(run_words):
            own = np.flatnonzero(text[:len(text) - more] == text[more:])
            yield (row, counts if not more else np.zeros_like(counts), text[own],
                   span_crcs(data, starts[own], ends[own + more]) % np.uint32(buckets))


def bucket_counts(texts: DataFrame, text_col: str = "text", run_words: int = RUN_WORDS,
                  buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of words of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for *_, bucket in text_features(batch.column(0), run_words, buckets):
                total += np.bincount(bucket, minlength=buckets)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": found, "n": total[found]})

    found = (texts.select(text_col).mapInArrow(count, "bucket long, n long")
             .groupBy("bucket").agg(F.sum("n").alias("n")).collect())
    total = np.zeros(buckets, np.int64)
    for bucket, n in found:
        total[bucket] = n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The worth of each bucket in thousandths, from its counts in both collections."""
    s_all, t_all, buckets = int(corpus.sum()), int(target.sum()), len(corpus)
    return np.array([
        math.floor(1000 * math.log((t + 1) * (s_all + buckets) / ((s + 1) * (t_all + buckets))))
        for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def importance_ranks(docs: DataFrame, target: DataFrame, percent: int = 10, id_col: str = "doc_id",
                     text_col: str = "text", target_text_col: str = "text",
                     run_words: int = RUN_WORDS, buckets: int = BUCKETS,
                     least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """Score every document by its likeness to ``target`` and rank those that are drawn.

    Returns one row per input row: ``id``, ``n_words``, ``n_features`` (runs of words), ``weight``
    (the sum of their gains), ``score`` (with noise that depends on the seed and the id alone) and
    ``rank``: 1, 2, 3... for the ``percent`` of all documents of ``least_words`` words or more that
    have the highest scores, equal scores by smaller id; null for the others.  Null texts count as
    empty and weigh 0.  Null ids share one noise value and come first among equals; rows with equal
    ids stay apart.  An empty target weighs by rarity in the corpus alone.
    """
    spark = docs.sparkSession
    gains = bucket_gains(bucket_counts(docs, text_col, run_words, buckets),
                         bucket_counts(target, target_text_col, run_words, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, features, weight = np.zeros((3, len(batch)), np.int64)
            for row, counts, text, bucket in text_features(batch.column("text"), run_words, buckets):
                own = slice(row, row + len(counts))
                words[own] += counts
                sizes = np.bincount(text, minlength=len(counts))
                features[own] += sizes
                sums = np.r_[0, np.cumsum(gains[bucket])]
                last = np.cumsum(sizes)
                weight[own] += sums[last] - sums[last - sizes]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *map(pa.array, (words, features, weight))],
                ["id", "n_words", "n_features", "weight"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    scored = (texts.mapInArrow(weigh, f"id {id_type}, n_words long, n_features long, weight long")
              .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))
              .withColumn("short", F.col("n_words") < least_words))

    # Ranges of the order, stored with their number; ranks are counted within each range and start
    # from the size of the ranges before it.
    order = [F.col("short"), F.col("score").desc(), F.col("id")]
    path = fresh_work_dir(spark, "ranges")
    scored.repartitionByRange(*order).withColumn("part", F.spark_partition_id()).write.parquet(path)
    scored = spark.read.parquet(path)
    sizes = scored.groupBy("part").agg(F.count("*").alias("n"), F.count_if(~F.col("short")).alias("long"))
    # One row for each range, so a window over all of them is small.
    before = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    drawn = (sizes.agg(F.sum("long")).first()[0] or 0) * percent // 100
    rank = F.col("before") + F.row_number().over(Window.partitionBy("part").orderBy(*order))
    return (scored.join(F.broadcast(before), "part").withColumn("rank", rank)
            .withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
            .select("id", "n_words", "n_features", "weight", "score", "rank"))
