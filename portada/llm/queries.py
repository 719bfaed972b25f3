"""The operations of this subpackage over the stored tables, with production settings.

Each function takes a session and the folder that holds the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portada.llm import bpe, language_model, quality_rules
from portada.llm.importance import importance_ranks
from portada.llm.licences import scan_licences
from portada.llm.main_text import extract_main_text
from portada.llm.mixing import mix_sources
from portada.llm.periodic_runs import periodic_runs
from portada.llm.perspectives import perspectives
from portada.llm.quality_net import fit_quality, score_quality
from portada.llm.repeated_spans import remove_repeats
from portada.llm.similar_texts import similar_texts
from portada.llm.similar_vectors import similar_vectors
from portada.tables import load


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document: their number, and digests of the ids and of the decoded text."""
    found = bpe.encoding_digests(load(spark, folder, "documents").select("doc_id", "text"))
    return found.drop("text")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose word shingles are 80 % alike: class, number of links, and which one stays."""
    found = similar_texts(load(spark, folder, "documents"))
    return found.select(found["id"].alias("doc_id"), "class_id", "n_links", "kept")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings of one label with a cosine of 0.98 or more: links, component, which one stays."""
    found = similar_vectors(load(spark, folder, "embeddings"))
    return found.select(found["id"].alias("vec_id"), "n_links", "component_id", "kept")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every stored page, without menus, adverts and other surroundings."""
    found = extract_main_text(load(spark, folder, "pages").select("page_id", "url", "html"))
    return found.drop("html")


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses when strings of 400 bytes that occur more than once are removed."""
    found = remove_repeats(load(spark, folder, "documents").select("doc_id", "text"))
    return found.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def dialogue_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation as a training example for each of its speakers."""
    return perspectives(load(spark, folder, "conversations"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How probable every document is under a model of four fifths of them.

    ``held_out`` marks the documents that the model has not seen.
    """
    docs = load(spark, folder, "documents").select("doc_id", "text")
    model = language_model.fit(docs.where(~language_model.held_out(F.col("doc_id"))))
    found = language_model.score_texts(docs, model)
    return found.withColumn("held_out", language_model.held_out(F.col("doc_id")))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents repeated or dropped so that small sources count for more, in random order."""
    return mix_sources(load(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document and whether fixed and learned quality rules keep it."""
    docs = load(spark, folder, "documents").select("doc_id", "text")
    rules = quality_rules.fit_rules(docs, load(spark, folder, "labels"))
    return quality_rules.judge(docs, rules).drop("text")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Which licences every document names, where, and how surely."""
    return scan_licences(load(spark, folder, "documents").select("doc_id", "text")).drop("text")


def run_digests(docs: DataFrame) -> DataFrame:
    """For every document its longest periodic run, and digests of all runs and of the text without
    their repetitions.

    Of equally long runs the first counts, then the one with the smaller period.
    """
    run = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("less"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]),
                                                   F.lit("\n")))
    return (periodic_runs(docs.select("doc_id", "text")).withColumn("run", run)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"),
                    (-F.col("run.before")).alias("start"), F.col("run.length").alias("length"),
                    (-F.col("run.less")).alias("period"),
                    F.expr("1000 * run.length div -run.less").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))


def learned_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How probably every document is a good one, after labels of three quarters of them.

    ``held_out`` marks the documents whose labels are not used.
    """
    docs = load(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    net = fit_quality(docs.where(~held_out), load(spark, folder, "labels"))
    return score_quality(docs, net).select("doc_id", held_out.alias("held_out"), "score",
                                           (F.col("score") >= 0.7).cast("int").alias("predicted"))


def likeliest_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The tenth of the documents drawn for their likeness to the benchmark texts, and all scores."""
    found = importance_ranks(load(spark, folder, "documents"), load(spark, folder, "benchmark"))
    return found.select(found["id"].alias("doc_id"), "n_features", "weight", "score", "rank")
