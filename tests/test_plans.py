"""Physical plans: one Python stage in extraction, filters and pruning at the scan, and one
shuffle of page bytes in the rebuild."""

from __future__ import annotations

import datetime as dt

from portada import tables
from portada.operators.extract import extract_headlines, extract_headlines_backfill
from portada.operators.reports import headline_first_seen
from portada.schemas import HEADLINES


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _inputs(spark, data_root):
    folder = str(data_root / "sf0.001")
    return tables.load(spark, folder, "raw_pages"), tables.load(spark, folder, "site_rules")


def test_extraction_has_one_python_stage_and_pushes_filters(spark, data_root):
    raw, rules = _inputs(spark, data_root)
    plan = _plan(extract_headlines(raw, rules))
    assert plan.count("MapInArrow") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "StringEndsWith(raw_key,.html)" in plan
    # Only the columns the job needs are read from the page table.
    assert "ReadSchema: struct<raw_key:string,modification_time:timestamp,content:binary>" in plan


def test_rebuild_reuses_the_page_shuffle(spark, data_root):
    raw, rules = _inputs(spark, data_root)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(extract_headlines_backfill(raw, rules))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    lines = plan.splitlines()
    page_shuffles = [ln for ln in lines
                     if "Exchange hashpartitioning(raw_key" in ln and "ReusedExchange" not in ln]
    assert len(page_shuffles) == 1
    assert any("ReusedExchange" in ln for ln in lines)


def _exchanges(spark, df) -> list[tuple[str, str]]:
    """``(input columns, partitioning)`` of every shuffle in the formatted plan."""
    text = spark.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(),
                                                                 "formatted")
    blocks = text.split("\n\n")
    found = []
    for block in blocks:
        lines = block.strip().splitlines()
        if lines and lines[0].endswith(" Exchange"):
            inputs = next((ln for ln in lines if ln.startswith("Input")), "")
            args = next((ln for ln in lines if ln.startswith("Arguments")), "")
            found.append((inputs, args))
    return found


def test_rules_never_move_page_text_by_newspaper(spark, data_root):
    """Without any broadcast the rows are the same, and page text moves once, by key, after each
    task has chosen its latest version."""
    raw, rules = _inputs(spark, data_root)
    expected = sorted(tuple(r) for r in extract_headlines(raw, rules).collect())
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = extract_headlines(raw, rules)
        exchanges = _exchanges(spark, df)
        plan = _plan(df)
        rows = sorted(tuple(r) for r in df.collect())
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert rows == expected
    with_text = [args for inputs, args in exchanges
                 if any(c in inputs for c in ("content", "html", "valueWithExtremum"))]
    assert len(with_text) == 1 and "hashpartitioning(raw_key" in with_text[0]
    assert "partial_max_by" in plan


def test_top_terms_limit_each_label_before_the_shuffle(spark, data_root):
    from portada.plans import classification

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(classification.top_terms_per_category(spark, str(data_root / "sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    lines = [ln for ln in plan.splitlines() if "WindowGroupLimit" in ln or "Exchange" in ln]
    partial = next(i for i, ln in enumerate(lines) if "WindowGroupLimit" in ln and "Partial" in ln)
    label_shuffle = next(i for i, ln in enumerate(lines)
                         if "Exchange hashpartitioning(label" in ln and "term" not in ln)
    assert label_shuffle < partial  # the tree prints parents first: the limit feeds the shuffle


def test_first_seen_sends_each_link_once(spark):
    """Rows without link form a group; newspapers and days that are null or no real day do not count."""
    seen = [("x", "p", "01"), ("x", "p", "01"), ("x", "q", "03"), ("x", None, "02"), ("", "p", "31"),
            (None, "p", "01"), (None, "q", None), ("y", None, "99")]
    headlines = spark.createDataFrame(
        [("c", "t", link, paper, "2025", "01", day) for link, paper, day in seen], HEADLINES)
    found = headline_first_seen(headlines)
    plan = _plan(found)
    assert plan.count("Exchange hashpartitioning") == 1 and "Expand" not in plan

    def day(n):
        return dt.date(2025, 1, n)

    assert {tuple(r) for r in found.collect()} == {
        ("x", day(1), day(3), 3, 4, 2), ("", day(31), day(31), 1, 1, 1),
        (None, day(1), day(1), 1, 2, 2), ("y", None, None, 0, 1, 0)}
