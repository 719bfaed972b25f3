"""Stories and front page stays, against plain Python."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from portada.functions.text import clean_text
from portada.operators.html_articles import scan_articles
from portada.plans import classification, collection
from portada.schemas import FETCH_RESPONSES, HEADLINES, SITE_RULES
from portada.tables import load

TABLES = pytest.mark.parametrize("size", ["sf0.001", "odd"])


def grouped(rows):
    """Stories of ``(date, titular, clean text, newspaper)`` rows, by comparing every two rows."""
    rows = [(d, t, frozenset(text.split(" ")) - {""}, p) for d, t, text, p in rows if d and text]
    rows = [r for r in rows if r[2]]
    days = defaultdict(set)
    for date, _, words, _ in rows:
        days[date].add(words)
    root = {(d, w): (d, w) for d in days for w in days[d]}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for date, own in days.items():
        for a in own:
            for other in (date, date + dt.timedelta(1)):
                for b in days.get(other, ()):
                    if 10 * len(a & b) >= 6 * len(a | b):
                        root[find((date, a))] = find((other, b))
    found = defaultdict(list)
    for date, titular, words, periodico in rows:
        found[find((date, words))].append((date, titular, periodico))
    return sorted((*min(r[:2] for r in rows), max(r[0] for r in rows), len(rows),
                   len({r[2] for r in rows}), sorted({r[2] for r in rows})) for rows in found.values())


def story_rows(spark, folder):
    date = F.try_to_date(F.concat_ws("-", "year", "month", "day"))
    rows = load(spark, folder, "headlines").select(date, "titular", clean_text(F.col("titular")), "periodico")
    return [tuple(r) for r in rows.collect()]


@TABLES
def test_stories(spark, data_root, size):
    folder = str(data_root / size)
    found = sorted(tuple(r) for r in classification.group_headlines_into_stories(spark, folder).collect())
    assert found == grouped(story_rows(spark, folder))


def test_stories_that_change_from_day_to_day(spark, tmp_path):
    rng = random.Random(3)
    rows = []
    for story in range(12):
        words = [f"{chr(97 + story)}{c}" for c in "abcdefgh"]
        for day in range(1, 20):
            words[rng.randrange(8)] = rng.choice("uvwxyz") * 3
            if rng.random() < 0.8:
                rows.append((None, " ".join(rng.sample(words, len(words))), "x", rng.choice("pqr"),
                             "2025", "01", f"{day:02}"))
    rows += [(None, text, "x", "p", "2025", month, "02") for month in ("01", "13")
             for text in (None, "", "  ", "123", "a b c d e", "a b c", "a b c d", "a")]
    spark.createDataFrame(rows, HEADLINES).write.parquet(f"{tmp_path}/headlines.parquet")
    found = sorted(tuple(r) for r in
                   classification.group_headlines_into_stories(spark, str(tmp_path)).collect())
    assert found == grouped(story_rows(spark, str(tmp_path)))
    assert max((r[2] - r[0]).days for r in found) > 3


def stays(pages):
    """``pages``: newspaper -> list of ``(fetched_at, fetch_id, {link: position})``."""
    found = []
    for periodico, own in pages.items():
        own = sorted(own, key=lambda page: page[:2])
        for i, (at, fetch_id, links) in enumerate(own):
            for link in links:
                if i and link in own[i - 1][2]:
                    continue
                end = i
                while end + 1 < len(own) and link in own[end + 1][2]:
                    end += 1
                gone = own[end + 1][0] if end + 1 < len(own) else None
                found.append((periodico, link, fetch_id, at, own[end][0], gone, end - i + 1,
                              min(page[2][link] for page in own[i:end + 1])))
    return sorted(found, key=str)


def pages_of(log, rules):
    rules = {r["periodico"]: (r["category_rule"], r["base_url"]) for r in rules}
    pages = defaultdict(dict)
    for r in log:
        if r["error"] is None and not 400 <= (r["status"] or 0) <= 599 and r["periodico"] in rules:
            rule, base = rules[r["periodico"]]
            links = {}
            for pos, _, _, _, href in scan_articles(r["html"], rule):
                if href is not None:
                    links.setdefault(href if href.startswith("http") else base + href, pos)
            pages[r["periodico"]][r["fetch_id"]] = (r["fetched_at"], r["fetch_id"], links)
    return {p: list(own.values()) for p, own in pages.items()}


@TABLES
def test_front_page_stays(spark, data_root, size):
    folder = str(data_root / size)
    found = [tuple(r) for r in collection.front_page_stays(spark, folder).collect()]
    assert sorted(found, key=str) == stays(pages_of(load(spark, folder, "fetch_responses").collect(),
                                                    load(spark, folder, "site_rules").collect()))
