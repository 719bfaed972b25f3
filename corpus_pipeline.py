"""From raw documents to tokens for training, in five stages.

Each stage is a function of ``(spark, docs, sf_dir)`` over all that the stage before it kept.  All but
the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portada.llm import bpe
from portada.llm.mixing import mix_sources
from portada.llm.quality_rules import fit_rules, judge
from portada.llm.repeated_spans import remove_repeats
from portada.llm.similar_texts import similar_texts
from portada.session import fresh_work_dir
from portada.tables import load


#: Strings this long that occur more than once are cut.  Passages of over 50 words are longer.
REPEATED_BYTES = 200


def packed(docs: DataFrame) -> DataFrame:
    """Documents as one column ``doc``, beside what the operations read, so that no column of theirs
    can take the place of one of the caller's."""
    return docs.select(F.struct("*").alias("doc"), "doc_id", "text")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fixed or learned quality rules reject.

    Null texts have no words and go.  Without labels only the fixed rules judge.
    """
    rules = fit_rules(docs, load(spark, sf_dir, "labels"))
    # A filter that reads a row number stays above the statistics; pushed below them, it would
    # repeat their expressions for every use.
    judged = judge(packed(docs), rules).withColumn("row", F.monotonically_increasing_id())
    return judged.where("kept AND row >= 0").select("doc.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near copies, that with the smallest id.

    Texts without a word, null ones included, are nobody's copy and stay.
    """
    gone = similar_texts(docs).where("NOT kept").select("row")
    return (packed(docs).withColumn("row", F.monotonically_increasing_id())
            .join(gone, "row", "left_anti").select("doc.*"))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that occur more than once, then documents with nothing left.

    All copies of a passage go, the first included.  Null texts have nothing left.
    """
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("doc")
    text = F.make_valid_utf8(F.col("kept").cast("string"))
    found = (remove_repeats(docs.select(others, "text"), length=REPEATED_BYTES)
             .select("doc", text.alias("text")).where("text <> ''"))
    now = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return found.select([(now[c] if c in now else F.col("doc")[c]).alias(c) for c in docs.columns])


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that small sources count for more, and shuffle them.

    Documents without a source form a source of their own.
    """
    mixed = mix_sources(docs.select(F.struct("*").alias("doc"), "doc_id", "source", "text"))
    return mixed.select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace texts by token ids in ``tokens``; null texts have none."""
    return docs.withColumn("tokens", bpe.encode(F.col("text"))).drop("text")


STAGES = [("keep_good", keep_good), ("keep_one_of_each", keep_one_of_each),
          ("cut_repeats", cut_repeats), ("mix", mix), ("encode", encode)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents table; each result is stored before the next reads it."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_work_dir(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
