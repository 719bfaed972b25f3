"""Session folders and the approximate reports' error bounds."""

from __future__ import annotations

from pyspark.sql import functions as F

from portada.plans import classification
from portada.session import checkpoint_root, fresh_work_dir


def test_work_dirs_live_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    first, second = fresh_work_dir(spark, "job"), fresh_work_dir(spark, "job")
    assert first != second and first.startswith(root.rstrip("/"))
    assert spark.sparkContext.getCheckpointDir()


def test_approximate_reports_are_within_bounds(spark, data_root):
    folder = str(data_root / "sf0.01")
    headlines = spark.read.parquet(f"{folder}/headlines.parquet")
    exact = {r.periodico: (r.n, r.links) for r in headlines.groupBy("periodico").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("enlace").alias("links")).collect()}
    for row in classification.approx_distinct_links_per_source(spark, folder).collect():
        n, links = exact[row.periodico]
        assert row.n_rows == n
        assert abs(row.approx_links - links) <= 0.1 * links
    lengths = {}
    for r in headlines.where(F.col("titular").isNotNull()).select(
            "periodico", F.char_length("titular").alias("k")).collect():
        lengths.setdefault(r.periodico, []).append(r.k)
    for row in classification.approx_headline_length_quantiles(spark, folder).collect():
        values = sorted(lengths[row.periodico])
        n = len(values)
        assert row.n == n
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1
