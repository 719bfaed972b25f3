"""Key parsing, snapshot dates and downloading through an injected transport."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from portada.functions.keys import parse_raw_key, partition_columns, raw_key, snapshot_date


def test_parse_raw_key_cases(spark):
    keys = ["headlines/raw/eltiempo-2025-06-01.html", "headlines/raw/eltiempo-2025-6-1.html",
            "headlines/raw/eltiempo-2025-02-30.html", "headlines/raw/el-diario-2025-06-01.html",
            "headlines/raw/eltiempo-2025-06-01-v2.html", "headlines/raw/otro-2025-06-01.html",
            "x/eltiempo-2025-06-01.html.html", "headlines/raw/eltiempo-2025-006-01.html",
            "headlines/raw/sinfecha.html"]
    df = spark.createDataFrame([(k,) for k in keys], "raw_key string")
    periodico, fecha = parse_raw_key(F.col("raw_key"))
    year, month, day = partition_columns(fecha)
    got = [(r[0], None if r[1] is None else (r[2], r[3], r[4]))
           for r in df.select(periodico, fecha, year, month, day).collect()]
    assert got == [
        ("eltiempo", ("2025", "06", "01")), ("eltiempo", ("2025", "06", "01")),
        ("eltiempo", None), ("el", None), ("eltiempo", None), ("otro", ("2025", "06", "01")),
        ("eltiempo", ("2025", "06", "01")), ("eltiempo", None), ("sinfecha", None)]


def test_snapshot_date_is_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Bogota")
    try:
        ts = dt.datetime(2025, 1, 1, 2, 30, tzinfo=dt.timezone.utc)
        df = spark.createDataFrame([(ts, "a b")], "t timestamp, p string")
        row = df.select(snapshot_date(F.col("t")), raw_key(F.col("p"), snapshot_date(F.col("t")))).first()
        assert tuple(row) == ("2025-01-01", "headlines/raw/a b-2025-01-01.html")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _fake_transport(url, headers, timeout):
    """Made-up responses for the test: one page, one HTTP error, one raised error."""
    assert timeout == 10.0 and "User-Agent" in headers
    if "down" in url:
        raise OSError("name resolution failed")
    if "missing" in url:
        return 404, "not found"
    return 200, f"<html>{url}</html>"


def test_download_run_logs_once_and_stores_successes(spark, scratch):
    from portada.plans.collection import download_front_pages
    from portada.sources import raw_store

    sources = spark.createDataFrame(
        [("a", "https://a.example/"), ("b", "https://down.example/"),
         ("c", "https://missing.example/")], "periodico string, url string")
    calls = spark.sparkContext.accumulator(0)

    def counting(url, headers, timeout):
        calls.add(1)
        return _fake_transport(url, headers, timeout)

    run = dt.datetime(2025, 3, 1, 23, 30, tzinfo=dt.timezone.utc)
    logged = download_front_pages(spark, sources, f"{scratch}/log", f"{scratch}/raw",
                                  fetched_at=run, transport=counting)
    assert logged.count() == 3 and logged.select("fetch_id").distinct().count() == 3
    assert calls.value == 3  # reading the log back does not download again
    stored = [(r.periodico, str(r.fecha), r.raw_key)
              for r in raw_store.read_raw_pages(spark, f"{scratch}/raw").collect()]
    assert stored == [("a", "2025-03-01", "headlines/raw/a-2025-03-01.html")]
    # Redoing the same run replaces its log rows instead of adding copies.
    download_front_pages(spark, sources, f"{scratch}/log", f"{scratch}/raw", fetched_at=run,
                         transport=counting)
    assert spark.read.parquet(f"{scratch}/log").count() == 3
