"""The extraction jobs against a plain-Python recomputation over the stored tables.

The small tables are collected and every rule (current version, suffix, strict UTF-8, key
date, exact rule lookup, first anchor, default category, link gluing, partition strings, the
rebuild's winner per partition) is applied row by row; Spark must return the same rows.
"""

from __future__ import annotations

import datetime as dt
import re

import pytest

from portada import tables
from portada.operators.extract import extract_headlines, extract_headlines_backfill
from portada.operators.html_articles import scan_articles

_DATE = re.compile(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}")


def _parse_key(key: str):
    name = key.rsplit("/", 1)[-1].replace(".html", "")
    source, dash, rest = name.partition("-")
    if not dash or not _DATE.fullmatch(rest):
        return source, None
    year, month, day = (int(p) for p in rest.split("-"))
    try:
        return source, dt.date(year, month, day)
    except ValueError:
        return source, None


def _accepted(spark, folder):
    current = {}
    for row in tables.load(spark, folder, "raw_pages").collect():
        best = current.get(row.raw_key)
        if best is None or row.modification_time > best.modification_time:
            current[row.raw_key] = row
    pages = {}
    for key, row in current.items():
        if not key.endswith(".html"):
            continue
        try:
            html = bytes(row.content).decode("utf-8")
        except UnicodeDecodeError:
            continue
        source, day = _parse_key(key)
        if day is not None:
            pages[key] = (source, day, html)
    return pages


def _rows(pages, rules):
    out = []
    for key, (source, day, html) in pages.items():
        if source not in rules:
            continue
        rule, base = rules[source]
        for pos, _nested, category, titular, href in scan_articles(html, rule):
            if href is None:
                continue
            out.append((source, f"{day.year:04d}", f"{day.month:02d}", f"{day.day:02d}", key, pos,
                        "Sin categoría" if category is None else category, titular,
                        href if href.startswith("http") else base + href))
    return sorted(out, key=repr)


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_extraction_matches_row_by_row_rules(spark, data_root, size):
    folder = str(data_root / size)
    raw, rules_df = tables.load(spark, folder, "raw_pages"), tables.load(spark, folder, "site_rules")
    rules = {r.periodico: (r.category_rule, r.base_url) for r in rules_df.collect()}
    pages = _accepted(spark, folder)

    expected = _rows(pages, rules)
    got = sorted((tuple(r) for r in extract_headlines(raw, rules_df).collect()), key=repr)
    assert got == expected and got

    winners = {}
    for key, (source, day, html) in pages.items():
        if key > winners.get((source, day), ("",))[0]:
            winners[(source, day)] = (key, source, day, html)
    rebuilt = _rows({k: (s, d, h) for k, s, d, h in winners.values()}, rules)
    got = sorted((tuple(r) for r in extract_headlines_backfill(raw, rules_df).collect()), key=repr)
    assert got == rebuilt and got
