"""Training-set, feature, classifier and report jobs over a folder holding ``headlines``.

The training rows are the headline table projected to ``label`` (the category, verbatim) and
``clean_text`` (the cleaned headline), without nulls and without empty text.
"""

from __future__ import annotations

import datetime as dt
import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from portada import tables
from portada.functions.text import UNCATEGORISED, clean_text as clean_text_of
from portada.functions.text import probability_string as probability_string_of
from portada.operators import classify, features, reports, stories, training
from portada.operators.extract import extract_headlines
from portada.session import checkpoint_root, fresh_work_dir
from portada.sources import headline_csv, models
from portada.sources import predictions as sinks

log = logging.getLogger(__name__)

# Penalties on large weights that tuning tries; 0 is the classifier's own setting.
PENALTIES = (0.0, 0.001, 0.01, 0.1)
# Rows that one task fits or scores; scored, with all their vectors, they take about 100 MB.
ROWS_PER_TASK = 50_000


def _headlines(spark: SparkSession, folder: str) -> DataFrame:
    return tables.load(spark, folder, "headlines")


def _training(spark: SparkSession, folder: str, *keep: str) -> DataFrame:
    return training.training_rows(_headlines(spark, folder), *keep)


# -- training rows -------------------------------------------------------------------------------

def clean_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every headline with its cleaned text."""
    return _headlines(spark, folder).select(
        "titular", clean_text_of(F.col("titular")).alias("clean_text"))


def project_training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every headline as ``label, clean_text``, nulls kept."""
    return training.project_training_rows(_headlines(spark, folder))


def drop_null_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Projected training rows without a null label or null cleaned text."""
    return training.drop_null_rows(training.project_training_rows(_headlines(spark, folder)))


def drop_empty_text(spark: SparkSession, folder: str) -> DataFrame:
    """The training set."""
    return _training(spark, folder)


# -- features ------------------------------------------------------------------------------------

def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows with their words: lower-cased, split at each white-space character."""
    return features.tokenize(_training(spark, folder)).select("label", "clean_text", "words")


def remove_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows with their words minus Spark's default English stop words."""
    return features.remove_stop_words(_training(spark, folder)).select(
        "label", "clean_text", "filtered_words")


def hashing_tf(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows with their filtered words counted in 10,000 hashed buckets (sparse arrays)."""
    return features.hashed_counts(_training(spark, folder))


def idf_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Document frequency and inverse document frequency of every hashed bucket, as fitted."""
    return classify.idf_table(classify.fit_tf_idf(_training(spark, folder)))


def tf_idf(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows with their hashed counts scaled by the buckets' inverse document frequency."""
    rows = _training(spark, folder)
    return classify.tf_idf_arrays(classify.fit_tf_idf(rows), rows)


def term_document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Per filtered word: training rows containing it, total occurrences and its bucket."""
    return features.term_document_frequency(_training(spark, folder))


def top_terms_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent non-empty filtered words of each category label."""
    return features.top_terms_per_category(_training(spark, folder))


def index_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Class index of every label: 0 for the most frequent, ties by label."""
    return classify.index_labels(_training(spark, folder))


# -- reports -------------------------------------------------------------------------------------

def category_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows per category label."""
    return reports.category_distribution(_training(spark, folder))


def top_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 most frequent category labels with their rank."""
    return reports.top_categories(_training(spark, folder))


def category_distribution_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows per newspaper and label, with the label's share of the newspaper."""
    return reports.category_distribution_by_source(_training(spark, folder, "periodico"))


def category_trend_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows per partition date and label, with the label's share of the day."""
    rows = training.training_rows(training.partition_date(_headlines(spark, folder)), "date")
    return reports.category_trend_daily(rows)


def daily_headline_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Per newspaper and day: rows, distinct links and rows without a headline."""
    return reports.daily_headline_volume(_headlines(spark, folder))


def headline_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Per link: first and last day seen, days, rows and newspapers."""
    return reports.headline_first_seen(_headlines(spark, folder))


def shared_headlines_across_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Headlines carried by two or more newspapers on the same day."""
    return reports.shared_headlines_across_sources(_headlines(spark, folder))


def approx_distinct_links_per_source(spark: SparkSession, folder: str) -> DataFrame:
    """Per newspaper: rows and an approximate count of distinct links."""
    return reports.approx_distinct_links_per_source(_headlines(spark, folder))


def approx_headline_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per newspaper: approximate median, p90 and p99 headline length."""
    return reports.approx_headline_length_quantiles(_headlines(spark, folder))


def category_label_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Category spellings that differ only in case, accents or outer spaces."""
    return reports.category_label_variants(_headlines(spark, folder))


def repeated_stories(spark: SparkSession, folder: str) -> DataFrame:
    """Per newspaper, rows repeating a story it ran on an earlier day."""
    return reports.repeated_stories(_headlines(spark, folder))


def offsite_links_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Per newspaper, headline links pointing to a host other than its own site."""
    return reports.offsite_links_by_source(_headlines(spark, folder),
                                           tables.load(spark, folder, "site_rules"))


def trending_words_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, the ten words whose share of headlines rose most against the week before."""
    rows = training.training_rows(training.partition_date(_headlines(spark, folder)), "date")
    return reports.trending_words(features.remove_stop_words(rows))


def group_headlines_into_stories(spark: SparkSession, folder: str) -> DataFrame:
    """Headlines that tell one story in similar words: which newspapers ran it, and for how long."""
    return stories.group_headlines_into_stories(_headlines(spark, folder))


def duplicate_headline_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Partitions holding exact duplicate rows, with the number of extra copies."""
    return reports.duplicate_headline_rows(_headlines(spark, folder))


# -- classifier ----------------------------------------------------------------------------------

@dataclass
class Fitted:
    rows: DataFrame         # training rows
    model: PipelineModel
    predictions: DataFrame  # the training rows scored by the model


def spread_rows(rows: DataFrame) -> DataFrame:
    """Spread rows evenly over as many tasks as run at once, or more if each would get too many rows.

    Stored headlines take little room, so a task may read millions, and scored rows are many times as
    large.  More tasks than needed slow the fit down: in each of its passes over the rows, every task
    returns a number for each word bucket and label.
    """
    return rows.repartition(max(rows.sparkSession.sparkContext.defaultParallelism,
                                math.ceil(rows.count() / ROWS_PER_TASK)))


def fit_and_score(rows: DataFrame) -> Fitted:
    """Fit the classifier on ``rows`` and score the same rows."""
    rows = rows.select("label", "clean_text")
    spread = spread_rows(rows).persist(StorageLevel.MEMORY_AND_DISK)
    model = classify.train_classifier(spread)
    spread.unpersist()
    return Fitted(rows=rows, model=model, predictions=classify.predict(model, spread))


def _fitted(spark: SparkSession, folder: str) -> Fitted:
    return fit_and_score(_training(spark, folder))


def logistic_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Training-set fit of the classifier: true label and index, prediction, probabilities."""
    flat = classify.flat_predictions(_fitted(spark, folder).predictions)
    return flat.select("label", "label_index", "prediction", "probability")


def train_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Per label: index, training rows and rows predicted correctly."""
    return classify.per_class_accuracy(_fitted(spark, folder).predictions)


def predict(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows scored by the classifier: class index and class probabilities."""
    return classify.flat_predictions(_fitted(spark, folder).predictions)


def prediction_label_names(spark: SparkSession, folder: str) -> DataFrame:
    """Scored training rows with the predicted class index translated to its label."""
    fitted = _fitted(spark, folder)
    named = classify.with_label_names(fitted.model, fitted.predictions)
    return named.select("clean_text", "label", "predicted_label")


def training_confusion_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per (true label, predicted label) pair on the training rows."""
    named = prediction_label_names(spark, folder)
    return named.groupBy("label", "predicted_label").agg(F.count(F.lit(1)).alias("n"))


def prediction_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Scored rows per predicted class index, in index order."""
    pred = _fitted(spark, folder).predictions
    return (pred.groupBy("prediction").agg(F.count(F.lit(1)).alias("n"))
            .orderBy("prediction"))


def preview_predictions(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The first ``n`` scored rows by clean text, then label."""
    flat = classify.flat_predictions(_fitted(spark, folder).predictions)
    return (flat.orderBy("clean_text", "label").limit(n)
            .select("clean_text", "label", "prediction", "probability"))


def probability_string(spark: SparkSession, folder: str) -> DataFrame:
    """Scored rows with their probabilities rendered as ``[p0,p1,...]`` text."""
    pred = _fitted(spark, folder).predictions
    return pred.select("clean_text", "label",
                       probability_string_of(F.col("probability")).alias("probability_str"))


STAGE_COUNTS = StructType([StructField(c, LongType(), False)
                           for c in ("n_loaded", "n_clean", "n_predicted")])


def stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows after loading, after cleaning and after scoring.

    Cleaned rows are kept until all are counted, so headlines are read and cleaned once; on disk, to
    leave memory to the fit.
    """
    loaded = _headlines(spark, folder)
    cleaned = training.training_rows(loaded).persist(StorageLevel.DISK_ONLY)
    fitted = fit_and_score(cleaned)
    counts = (loaded.count(), fitted.rows.count(), fitted.predictions.count())
    cleaned.unpersist()
    return spark.createDataFrame([counts], STAGE_COUNTS)


def evaluate_on_later_days(headlines: DataFrame, split: dt.date) -> DataFrame:
    """Fit the classifier on the rows dated before ``split``, score later ones, report per label.

    Later rows whose text was fitted are left out.  Row counts, the most frequent labels and ten
    scored rows go to the log, as in the classification job.
    """
    log.info("loaded %d headline rows", headlines.count())
    rows = training.training_rows(training.partition_date(headlines), "date")
    before = spread_rows(rows.where(F.col("date") < F.lit(split)).select("label", "clean_text")) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    later = classify.unseen_rows(rows.where(F.col("date") >= F.lit(split)), before)
    log.info("after cleaning: %d rows to fit", before.count())
    _log_labels(rows)
    if before.isEmpty():
        scored = later.withColumns({"predicted_label": F.lit(None).cast("string"),
                                    "probability": F.lit(None).cast("string")})
    else:
        scored = classify.score_text(classify.train_classifier(before), later)
    scored = scored.select("clean_text", "label", "predicted_label", "probability") \
        .persist(StorageLevel.MEMORY_AND_DISK)
    log.info("scored %d rows", scored.count())
    _log_scored(scored)
    checkpoint_root(headlines.sparkSession)
    found = classify.per_label_results(before, scored).where("label IS NOT NULL").checkpoint()
    before.unpersist()
    scored.unpersist()
    return found


def _log_labels(rows: DataFrame) -> None:
    for row in reports.top_categories(rows).orderBy("rank").collect():
        log.info("label %s: %d rows", row["label"], row["n"])


def _log_scored(scored: DataFrame, rows: int = 10) -> None:
    for row in scored.limit(rows).collect():
        log.info("scored: %s", row.asDict())


def evaluate_classifier_on_later_days(spark: SparkSession, folder: str) -> DataFrame:
    """How well a classifier fitted on days before February 2025 labels the days after."""
    return evaluate_on_later_days(_headlines(spark, folder), dt.date(2025, 2, 1))


def try_penalties(rows: DataFrame, penalties: Sequence[float], parts: int = 3) -> DataFrame:
    """``penalty, n_scored, n_correct, chosen``: cross-validated hits of the classifier per penalty.

    Each of ``parts`` parts is scored by a classifier fitted on the others.  Rows of equal text share a
    part, so no text is scored by a classifier that has seen it.  Words and labels are weighed once for
    a part and serve all penalties.  The smallest of the best penalties is chosen.
    """
    rows = rows.select("label", "clean_text", F.pmod(F.xxhash64("clean_text"), F.lit(parts)).alias("part"))
    rows = spread_rows(rows).persist(StorageLevel.MEMORY_AND_DISK)
    correct = dict.fromkeys(penalties, 0)
    for part in range(parts):
        own, others = (rows.where(where) for where in (F.col("part") == part, F.col("part") != part))
        if own.isEmpty() or others.isEmpty():
            continue
        for penalty, model in classify.train_with_penalties(others, penalties):
            scored = classify.score_text(model, own)
            correct[penalty] += scored.where("predicted_label = label").count()
    best = min(penalties, key=lambda penalty: (-correct[penalty], penalty))
    n_rows = rows.count()
    rows.unpersist()
    return rows.sparkSession.createDataFrame(
        [(penalty, n_rows, correct[penalty], penalty == best) for penalty in penalties],
        "penalty double, n_scored bigint, n_correct bigint, chosen boolean")


def tune_and_save(headlines: DataFrame, path: str) -> DataFrame:
    """Choose the classifier's penalty by cross-validation and save the one fitted with it on all rows.

    Returns :func:`try_penalties`.  ``portada.sources.models.load_classifier`` reads the classifier;
    without training rows none is saved.
    """
    rows = training.training_rows(headlines)
    tried = try_penalties(rows, PENALTIES)
    if not rows.isEmpty():
        penalty = tried.where("chosen").first()["penalty"]
        spread = spread_rows(rows).persist(StorageLevel.MEMORY_AND_DISK)
        [(_, model)] = classify.train_with_penalties(spread, [penalty])
        spread.unpersist()
        models.save_classifier(rows.sparkSession, model, path)
    return tried


def tune_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """How many rows the classifier labels right under each penalty, and which penalty it is saved with."""
    return tune_and_save(_headlines(spark, folder), fresh_work_dir(spark, "tuned-classifier"))


# -- the whole job -------------------------------------------------------------------------------

def run_classification(spark: SparkSession, headlines: DataFrame, output_base: str) -> Fitted:
    """Load, clean, fit, score and save; logs the counts per stage and the class distribution."""
    log.info("loaded %d headline rows", headlines.count())
    fitted = fit_and_score(training.training_rows(headlines))
    log.info("after cleaning: %d training rows", fitted.rows.count())
    _log_labels(fitted.rows)
    predictions = fitted.predictions.persist(StorageLevel.MEMORY_AND_DISK)
    sinks.write_predictions_csv(predictions, output_base)
    sinks.write_probabilities_csv(predictions, output_base)
    saved = sinks.write_predictions_parquet(predictions, output_base)
    log.info("scored %d rows", predictions.count())
    _log_scored(predictions.select("clean_text", "label", "prediction", "probability"))
    for row in predictions.groupBy("prediction").count().orderBy("prediction").toLocalIterator():
        log.info("prediction %s: %d rows", row["prediction"], row["count"])
    predictions.unpersist()
    return Fitted(rows=fitted.rows, model=fitted.model, predictions=spark.read.parquet(saved))


def classify_headline_folder(spark: SparkSession, input_path: str, output_base: str) -> Fitted:
    """The classification job over a stored headline CSV folder (the catalogued table)."""
    return run_classification(spark, headline_csv.scan_headlines(spark, input_path), output_base)


def classify_headlines(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole classification job; return ``clean_text, label, prediction``."""
    out = fresh_work_dir(spark, "classification")
    fitted = run_classification(spark, _headlines(spark, folder), out)
    return fitted.predictions.select("clean_text", "label", "prediction")


def _saved(spark: SparkSession, folder: str) -> tuple[str, Fitted]:
    out = fresh_work_dir(spark, "predictions")
    fitted = _fitted(spark, folder)
    return out, fitted


def write_predictions_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Save predictions as headered CSV and read the folder back as strings."""
    out, fitted = _saved(spark, folder)
    path = sinks.write_predictions_csv(fitted.predictions, out)
    return sinks.read_csv_strings(spark, path, ["clean_text", "label", "prediction"])


def write_probabilities_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Save predictions with rendered probabilities as CSV and read them back."""
    out, fitted = _saved(spark, folder)
    path = sinks.write_probabilities_csv(fitted.predictions, out)
    return sinks.read_csv_strings(spark, path,
                                  ["clean_text", "label", "prediction", "probability_str"])


def write_predictions_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Save every prediction column, vectors included, as Parquet and read it back."""
    out, fitted = _saved(spark, folder)
    path = sinks.write_predictions_parquet(fitted.predictions, out)
    return spark.read.parquet(path).select(
        "label", "clean_text", "words", "filtered_words", "rawFeatures", "features",
        "labelIndex", "rawPrediction", "probability", "prediction")


# -- applying the classifier ---------------------------------------------------------------------

def classify_extracted_headlines(spark: SparkSession, folder: str) -> DataFrame:
    """Label freshly extracted headlines with the classifier trained on the headline table."""
    model = fit_and_score(_training(spark, folder)).model
    extracted = extract_headlines(tables.load(spark, folder, "raw_pages"),
                                  tables.load(spark, folder, "site_rules"))
    rows = (extracted.select("raw_key", "article_pos", "categoria",
                             clean_text_of(F.col("titular")).alias("clean_text"))
            .where(F.col("clean_text") != ""))
    return classify.score_text(model, rows).select(
        "raw_key", "article_pos", "categoria", "clean_text", "predicted_label")


def fill_uncategorised_headlines(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest categories for headlines stored without one, from the categorised rows."""
    headlines = _headlines(spark, folder)
    labelled = training.training_rows(headlines).where(F.col("label") != UNCATEGORISED)
    model = fit_and_score(labelled).model
    missing = (headlines
               .where(F.col("categoria").isNull() | (F.col("categoria") == UNCATEGORISED))
               .withColumn("clean_text", clean_text_of(F.col("titular")))
               .where(F.col("clean_text") != ""))
    return classify.score_text(model, spread_rows(missing)).select(
        "periodico", "year", "month", "day", "titular", "enlace", "predicted_label")


# -- reference SQL (DuckDB) over views named after the tables ------------------------------------

_CLEAN = "lower(regexp_replace(titular, '[^a-zA-ZáéíóúñÁÉÍÓÚÑ ]', '', 'g'))"
_TRAINING = f"""
projected AS (
  SELECT categoria AS label, {_CLEAN} AS clean_text, periodico,
         CAST(strptime(year || '-' || month || '-' || day, '%Y-%m-%d') AS DATE) AS date
  FROM headlines
),
training AS (
  SELECT * FROM projected
  WHERE label IS NOT NULL AND clean_text IS NOT NULL AND clean_text <> ''
)"""
_DATED = """
dated AS (
  SELECT *, CAST(strptime(year || '-' || month || '-' || day, '%Y-%m-%d') AS DATE) AS date
  FROM headlines
)"""

CLEAN_TEXT_SQL = f"SELECT titular, {_CLEAN} AS clean_text FROM headlines"

PROJECT_TRAINING_ROWS_SQL = f"SELECT categoria AS label, {_CLEAN} AS clean_text FROM headlines"

DROP_NULL_ROWS_SQL = f"""SELECT label, clean_text FROM ({PROJECT_TRAINING_ROWS_SQL})
WHERE label IS NOT NULL AND clean_text IS NOT NULL"""

DROP_EMPTY_TEXT_SQL = f"WITH {_TRAINING} SELECT label, clean_text FROM training"

CATEGORY_DISTRIBUTION_SQL = (
    f"WITH {_TRAINING} SELECT label, count(*) AS n FROM training GROUP BY label")

TOP_CATEGORIES_SQL = f"""WITH {_TRAINING},
counts AS (SELECT label, count(*) AS n FROM training GROUP BY label)
SELECT CAST(row_number() OVER (ORDER BY n DESC, label) AS INTEGER) AS rank, label, n
FROM counts ORDER BY n DESC, label LIMIT 20"""

CATEGORY_DISTRIBUTION_BY_SOURCE_SQL = f"""WITH {_TRAINING},
counts AS (SELECT periodico, label, count(*) AS n FROM training GROUP BY periodico, label)
SELECT periodico, label, n, n / sum(n) OVER (PARTITION BY periodico) AS share FROM counts"""

CATEGORY_TREND_DAILY_SQL = f"""WITH {_TRAINING},
counts AS (SELECT date, label, count(*) AS n FROM training GROUP BY date, label)
SELECT date, label, n, n / sum(n) OVER (PARTITION BY date) AS share FROM counts"""

INDEX_LABELS_SQL = f"""WITH {_TRAINING},
counts AS (SELECT label, count(*) AS n FROM training GROUP BY label)
SELECT label, n, CAST(row_number() OVER (ORDER BY n DESC, label) - 1 AS DOUBLE) AS label_index
FROM counts"""

TOKENIZE_SQL = f"""WITH {_TRAINING}
SELECT label, clean_text,
       CASE WHEN rtrim(clean_text, ' ') = '' THEN []::VARCHAR[]
            ELSE string_split(rtrim(clean_text, ' '), ' ') END AS words
FROM training"""

DAILY_HEADLINE_VOLUME_SQL = f"""WITH {_DATED}
SELECT periodico, date, count(*) AS n_rows, count(DISTINCT enlace) AS n_links,
       count(*) FILTER (WHERE titular IS NULL) AS n_null_titular
FROM dated GROUP BY periodico, date"""

HEADLINE_FIRST_SEEN_SQL = f"""WITH {_DATED}
SELECT enlace, min(date) AS first_date, max(date) AS last_date, count(DISTINCT date) AS n_days,
       count(*) AS n_rows, count(DISTINCT periodico) AS n_sources
FROM dated GROUP BY enlace"""

SHARED_HEADLINES_ACROSS_SOURCES_SQL = f"""WITH {_DATED},
carried AS (
  SELECT DISTINCT date, titular, periodico FROM dated
  WHERE titular IS NOT NULL AND titular <> ''
)
SELECT date, titular, count(*) AS n_sources, list_sort(list(periodico)) AS sources
FROM carried GROUP BY date, titular HAVING count(*) >= 2"""

CATEGORY_LABEL_VARIANTS_SQL = """
WITH spellings AS (
  SELECT categoria, count(*) AS n FROM headlines WHERE categoria IS NOT NULL GROUP BY categoria
)
SELECT lower(trim(translate(categoria, 'áéíóúüñÁÉÍÓÚÜÑ', 'aeiouunAEIOUUN'))) AS canonical,
       count(*) AS n_variants, list_sort(list(categoria)) AS variants,
       CAST(sum(n) AS BIGINT) AS n_rows
FROM spellings GROUP BY canonical HAVING count(*) > 1"""

REPEATED_STORIES_SQL = f"""WITH {_DATED},
firsts AS (
  SELECT *, min(date) OVER (PARTITION BY periodico, categoria, titular, enlace) AS first_date
  FROM dated
)
SELECT periodico, count(*) AS n_rows, count(*) FILTER (WHERE date > first_date) AS n_repeats,
       (count(*) FILTER (WHERE date > first_date)) / count(*) AS repeat_share
FROM firsts GROUP BY periodico"""

DUPLICATE_HEADLINE_ROWS_SQL = """
WITH counts AS (
  SELECT periodico, year, month, day, count(*) AS k
  FROM headlines GROUP BY categoria, titular, enlace, periodico, year, month, day
)
SELECT periodico, year, month, day, CAST(sum(k) AS BIGINT) AS n_duplicated_rows,
       CAST(sum(k - 1) AS BIGINT) AS n_extra_copies
FROM counts WHERE k > 1 GROUP BY periodico, year, month, day"""

STAGE_COUNTS_SQL = f"""WITH {_TRAINING}
SELECT (SELECT count(*) FROM headlines) AS n_loaded, (SELECT count(*) FROM training) AS n_clean,
       (SELECT count(*) FROM training) AS n_predicted"""

# Spark's default English stop-word list (the list the classifier removes), in its own order.
ENGLISH_STOP_WORDS = (
    "i me my myself we our ours ourselves you your yours yourself yourselves he him his himself "
    "she her hers herself it its itself they them their theirs themselves what which who whom "
    "this that these those am is are was were be been being have has had having do does did "
    "doing a an the and but if or because as until while of at by for with about against "
    "between into through during before after above below to from up down in out on off over "
    "under again further then once here there when where why how all any both each few more "
    "most other some such no nor not only own same so than too very s t can will just don "
    "should now i'll you'll he'll she'll we'll they'll i'd you'd he'd she'd we'd they'd i'm "
    "you're he's she's it's we're they're i've we've you've they've isn't aren't wasn't "
    "weren't haven't hasn't hadn't don't doesn't didn't won't wouldn't shan't shouldn't "
    "mustn't can't couldn't cannot could here's how's let's ought that's there's what's "
    "when's where's who's why's would"
).split()

_STOP_LIST = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS) + "]"
_FILTERED = f"""
tokens AS (
  SELECT label, clean_text,
         CASE WHEN rtrim(clean_text, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(clean_text, ' '), ' ') END AS words
  FROM training
),
filtered AS (
  SELECT label, clean_text,
         list_filter(words, lambda w: NOT list_contains({_STOP_LIST}, lower(w))) AS filtered_words
  FROM tokens
)"""

REMOVE_STOP_WORDS_SQL = f"""WITH {_TRAINING}, {_FILTERED}
SELECT label, clean_text, filtered_words FROM filtered"""

TOP_TERMS_PER_CATEGORY_SQL = f"""WITH {_TRAINING}, {_FILTERED},
terms AS (SELECT label, unnest(filtered_words) AS term FROM filtered),
counts AS (SELECT label, term, count(*) AS n FROM terms WHERE term <> '' GROUP BY label, term)
SELECT label, CAST(row_number() OVER (PARTITION BY label ORDER BY n DESC, term) AS INTEGER) AS rank,
       term, n
FROM counts
QUALIFY row_number() OVER (PARTITION BY label ORDER BY n DESC, term) <= 10"""


OFFSITE_LINKS_BY_SOURCE_SQL = """
WITH own AS (
  SELECT periodico,
         lower(regexp_extract(base_url, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)', 1)) AS own_host
  FROM site_rules
),
rows AS (
  SELECT h.periodico,
         lower(regexp_extract(h.enlace, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)', 1)) AS host,
         o.own_host
  FROM headlines h JOIN own o USING (periodico)
)
SELECT periodico, count(*) AS n_rows,
       count(*) FILTER (WHERE host <> '' AND host <> own_host) AS n_offsite,
       (count(*) FILTER (WHERE host <> '' AND host <> own_host)) / count(*) AS offsite_share
FROM rows GROUP BY periodico"""
