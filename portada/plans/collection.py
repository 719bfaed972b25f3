"""Collection jobs over a folder holding ``news_sources`` and ``fetch_responses`` tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portada import tables
from portada.functions.keys import utc_date
from portada.operators import fetch, stories
from portada.session import fresh_work_dir
from portada.sources import raw_store
from portada.streaming.days import distinct_days


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return tables.load(spark, folder, "fetch_responses")


def split_fetch_results(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome of every download attempt (``ok``, ``http_error`` or ``exception``)."""
    return fetch.split_fetch_results(_log(spark, folder))


def snapshot_date(spark: SparkSession, folder: str) -> DataFrame:
    """UTC day (``YYYY-MM-DD``) of every download attempt."""
    return fetch.fetch_snapshot_keys(_log(spark, folder)).select("fetch_id", "snapshot_date")


def raw_key(spark: SparkSession, folder: str) -> DataFrame:
    """Raw store key every download attempt is filed under."""
    return fetch.fetch_snapshot_keys(_log(spark, folder)).select("fetch_id", "raw_key")


def fetch_failure_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per newspaper: attempts, successes, HTTP errors, exceptions and failure rate."""
    return fetch.fetch_failure_summary(_log(spark, folder))


def snapshot_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per listed newspaper: days attempted and stored, first and last stored day."""
    return fetch.snapshot_coverage(tables.load(spark, folder, "news_sources"), _log(spark, folder))


def collect_front_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Store the daily snapshots of the download log and return them as stored.

    The snapshot table is partitioned by ``periodico`` and ``fecha``; a later run replaces the
    snapshot of the same source and day and leaves other partitions alone.  Failed attempts
    are written to a report table next to it.
    """
    out = fresh_work_dir(spark, "front-pages")
    log = _log(spark, folder)
    raw_store.write_raw_pages(fetch.collect_front_pages(log), f"{out}/raw")
    fetch.failed_attempts(log).write.mode("overwrite").parquet(f"{out}/failed")
    stored = raw_store.read_raw_pages(spark, f"{out}/raw")
    return stored.select("periodico", "fecha", "raw_key", "html", "fetch_id", "fetched_at")


def download_front_pages(spark: SparkSession, sources: DataFrame, log_path: str, raw_path: str,
                         fetched_at=None, transport=fetch.urllib_transport,
                         timeout: float = 10.0) -> DataFrame:
    """One download run: fetch every source once, log the replies, store the day's snapshots.

    The replies are written to the download log at ``log_path`` first, so the downloads happen
    once per run (a lazy plan would fetch again on every action); the snapshots are then built
    from this run's logged replies and replace the same-day snapshot of each source that
    succeeded.  Failed sources store nothing and keep their earlier snapshot.  Returns this run's
    log rows.
    """
    stamp = fetched_at or dt.datetime.now(dt.timezone.utc)
    run_id = F.lit(int(stamp.timestamp() * 1_000_000))
    fetched = fetch.fetch_pages(sources, transport=transport, timeout=timeout,
                                partitions=spark.sparkContext.defaultParallelism)
    log = fetched.select(
        # Download id: a 64-bit hash of run time, source and URL, the same if a run is redone.
        F.xxhash64(run_id, F.col("periodico"), F.col("url")).alias("fetch_id"),
        "periodico", "url", F.lit(stamp).cast("timestamp").alias("fetched_at"),
        "status", "html", "error", run_id.alias("run_id"))
    # Each run owns its run_id partition of the log, so redoing a run replaces its own rows.
    (log.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_id").parquet(log_path))
    logged = (spark.read.parquet(log_path).where(F.col("run_id") == run_id)
              .select("fetch_id", "periodico", "url", "fetched_at", "status", "html", "error"))
    raw_store.write_raw_pages(fetch.collect_front_pages(logged), raw_path)
    return logged


def fetch_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Download the front page of every listed source once (10 s timeout, no retry)."""
    sources = tables.load(spark, folder, "news_sources")
    # At most about 50 downloads, each of up to 10 s, follow one another in a task.
    tasks = max(spark.sparkContext.defaultParallelism, sources.count() // 50)
    return fetch.fetch_pages(sources, timeout=10.0, partitions=tasks).withColumn(
        "html_chars", F.char_length("html"))


def fetch_pages_replay(spark: SparkSession, folder: str) -> DataFrame:
    """The daily download job for every day of the download log, answered from that log."""
    log = _log(spark, folder)
    days = distinct_days(log.select(utc_date(F.col("fetched_at")).alias("day")), "day")
    return fetch.replay_fetches(tables.load(spark, folder, "news_sources"), log, days)


def front_page_stays(spark: SparkSession, folder: str) -> DataFrame:
    """How long, and how high, each link stayed on a newspaper's front page, from every download."""
    return stories.front_page_stays(_log(spark, folder), tables.load(spark, folder, "site_rules"))


# -- reference SQL (DuckDB) over views named after the tables ------------------------------------

_ATTEMPTS = """
attempts AS (
  SELECT DISTINCT fetch_id, periodico, url, fetched_at, status, html, error
  FROM fetch_responses
),
outcomes AS (
  SELECT *,
         CASE WHEN error IS NOT NULL AND status IS NULL THEN 'exception'
              WHEN status BETWEEN 400 AND 599 THEN 'http_error' ELSE 'ok' END AS outcome,
         CAST(timezone('UTC', fetched_at) AS DATE) AS day
  FROM attempts
)"""

SPLIT_FETCH_RESULTS_SQL = f"""WITH {_ATTEMPTS}
SELECT fetch_id, periodico, fetched_at, status, outcome,
       CASE WHEN outcome = 'ok' THEN CAST(length(html) AS INTEGER) END AS html_chars
FROM outcomes"""

SNAPSHOT_DATE_SQL = f"""WITH {_ATTEMPTS}
SELECT fetch_id, strftime(day, '%Y-%m-%d') AS snapshot_date FROM outcomes"""

RAW_KEY_SQL = f"""WITH {_ATTEMPTS}
SELECT fetch_id, 'headlines/raw/' || periodico || '-' || strftime(day, '%Y-%m-%d') || '.html'
         AS raw_key
FROM outcomes"""

COLLECT_FRONT_PAGES_SQL = f"""WITH {_ATTEMPTS}
SELECT periodico, day AS fecha,
       'headlines/raw/' || periodico || '-' || strftime(day, '%Y-%m-%d') || '.html' AS raw_key,
       html, fetch_id, fetched_at
FROM outcomes WHERE outcome = 'ok'
QUALIFY row_number() OVER (PARTITION BY periodico, day
                           ORDER BY fetched_at DESC, fetch_id DESC) = 1"""

FETCH_FAILURE_SUMMARY_SQL = f"""WITH {_ATTEMPTS}
SELECT periodico, count(*) AS n_attempts,
       count(*) FILTER (WHERE outcome = 'ok') AS n_ok,
       count(*) FILTER (WHERE outcome = 'http_error') AS n_http_error,
       count(*) FILTER (WHERE outcome = 'exception') AS n_exception,
       (count(*) FILTER (WHERE outcome <> 'ok')) / count(*) AS failure_rate
FROM outcomes GROUP BY periodico"""

SNAPSHOT_COVERAGE_SQL = f"""WITH {_ATTEMPTS},
days AS (
  SELECT periodico, day, bool_or(outcome = 'ok') AS stored FROM outcomes GROUP BY periodico, day
),
per_source AS (
  SELECT periodico, count(*) AS days_attempted, count(*) FILTER (WHERE stored) AS days_stored,
         min(day) FILTER (WHERE stored) AS first_day, max(day) FILTER (WHERE stored) AS last_day
  FROM days GROUP BY periodico
)
SELECT s.periodico, coalesce(p.days_attempted, 0) AS days_attempted,
       coalesce(p.days_stored, 0) AS days_stored, p.first_day, p.last_day
FROM (SELECT DISTINCT periodico FROM news_sources) s LEFT JOIN per_source p USING (periodico)"""
