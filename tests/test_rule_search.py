"""The search for site rules, against reading every page under every rule."""

import re
from collections import Counter, defaultdict

import pytest

from portada.functions.text import UNCATEGORISED
from portada.operators.html_articles import scan_articles
from portada.operators.pages import accepted_pages
from portada.operators.rule_search import suggest_site_rules
from portada.plans import extraction
from portada.schemas import HEADLINES, SITE_RULES
from portada.tables import load


def searched(pages, site_rules, headlines):
    known = {r["categoria"] for r in headlines} - {None, "", UNCATEGORISED}
    stored = {r["periodico"]: r["category_rule"] for r in site_rules}
    names = {rule for _, html in pages for tag, attrs in re.findall(r"<([a-z]+)([^>]*)>", html, re.I)
             for rule in [*(f"@{a.lower()}" for a in re.findall(r"([\w-]+)\s*=", attrs)),
                          *(f"{tag.lower()}.{c}" for text in re.findall(r"class\s*=\s*[\"']([^\"']*)", attrs, re.I)
                            for c in text.split())]}
    hits, articles, sites = defaultdict(Counter), Counter(), defaultdict(Counter)
    for periodico, html in pages:
        plain = scan_articles(html)
        articles[periodico] += len(plain)
        sites[periodico].update("/".join(r[4].split("/")[:3]) for r in plain if (r[4] or "").startswith("http"))
        for rule in names | {stored.get(periodico)} - {None}:
            n = sum(r[2] in known for r in scan_articles(html, rule))
            hits[periodico][rule] += n

    def top(counts):
        return min(((-n, k) for k, n in counts.items() if n), default=(0, None))

    return {p: (articles[p], stored.get(p), hits[p][stored.get(p)],
                top({r: n for r, n in hits[p].items() if r in names})[1],
                -top({r: n for r, n in hits[p].items() if r in names})[0], top(sites[p])[1])
            for p in articles}


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_suggested_rules(spark, data_root, size):
    folder = str(data_root / size)
    found = {r[0]: tuple(r)[1:] for r in extraction.suggest_site_rules(spark, folder).collect()}
    pages = accepted_pages(load(spark, folder, "raw_pages")).select("periodico", "html").collect()
    assert found == searched([tuple(r) for r in pages], load(spark, folder, "site_rules").collect(),
                             load(spark, folder, "headlines").collect())
    assert all(best >= current for _, _, current, _, best, _ in found.values())


def test_suggested_rules_of_odd_pages(spark):
    # Pages made up for the test, with broken and unusual markup.
    pages = [
        ("moved", "<article data-x='old'><b class='k new'>Cul<i>tura</i></b><a href='http://m/1/2'>t</a>"
                  "<article><b class=new> Cultura </b><b class=new>x</b></article></article>"),
        ("moved", "<article><b class=k>x</b><b class=k>Cultura</b><a href='http://m'></a></article>"),
        ("attribute", "<ARTICLE DATA-Sec='Cultura' id><img class=c alt=Cultura><a href='/x'>Cultura</a></ARTICLE>"),
        ("bare", "<article><span>Cultura</span></article>"), ("empty", ""), ("empty", "<p class=a>Cultura"),
        ("tied", "<article><u class='z y'>Cultura</u><a href=https://b></a></article>"
                 "<article><a href=https://a/></a></article>"),
    ]
    rules = spark.createDataFrame([("moved", "span.old", "x"), ("attribute", "@DATA-SEC", "x"),
                                   ("tied", " U.z ", "x"), ("no pages", "a.b", "x")], SITE_RULES)
    headlines = spark.createDataFrame([(c, "t", "e", "p", "2025", "01", "01") for c in
                                       ("Cultura", None, "", UNCATEGORISED)], HEADLINES)
    table = spark.createDataFrame(pages, "periodico string, html string")
    found = {r[0]: tuple(r)[1:] for r in suggest_site_rules(table, rules, headlines).collect()}
    assert found == {
        "moved": (3, "span.old", 0, "b.new", 2, "http://m"),
        "attribute": (1, "@DATA-SEC", 1, "@data-sec", 1, None),
        "bare": (1, None, 0, None, 0, None), "empty": (0, None, 0, None, 0, None),
        "tied": (2, " U.z ", 1, "u.y", 1, "https://a"),
    }
    none = suggest_site_rules(table, rules, headlines.limit(0)).collect()
    assert len(none) == 5 and not any(r["best_hits"] or r["current_hits"] for r in none)
