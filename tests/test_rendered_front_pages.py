"""Extraction over front pages rendered from the documents table, against a direct computation.

Each document becomes one article of a page keyed by source and day.  The expected rows follow
from the document fields alone; no HTML is parsed to compute them.
"""

from __future__ import annotations

import datetime as dt
import html
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from portada.operators.extract import extract_headlines
from portada.schemas import SITE_RULES

BASES = {"eltiempo": "https://www.eltiempo.com", "publimetro": "https://www.publimetro.co"}
START = dt.date(2024, 12, 27)


def _article(doc_id: int, text: str, lang: str) -> tuple[str, str, str, dict | None]:
    source = "eltiempo" if doc_id % 2 == 0 else "publimetro"
    day = START + dt.timedelta(days=(doc_id // 2) % 10)
    headline = re.sub(r"\s+", " ", text).strip()
    href = f"https://example.org/n/{doc_id}" if doc_id % 3 == 0 else f"/n/{doc_id}"
    inner = "<img>" if doc_id % 17 == 0 else html.escape(headline)
    if doc_id % 11 == 0:
        anchor = f"<span>{inner}</span>"
    elif doc_id % 13 == 0:
        anchor = f"<a>{inner}</a>"
    else:
        anchor = f'<a href="{html.escape(href)}">{inner}</a>'
    has_category = doc_id % 7 != 0
    if source == "eltiempo":
        span = f'<span class="category">{html.escape(lang)}</span>' if has_category else ""
        markup = f"<article>{span}<h2>{anchor}</h2></article>"
    else:
        attr = f' data-taxonomy="{html.escape(lang)}"' if has_category else ""
        markup = f"<article{attr}><h2>{anchor}</h2></article>"
    expected = None
    if doc_id % 11 != 0 and doc_id % 13 != 0:
        titular = "" if doc_id % 17 == 0 else headline.strip()
        if source == "eltiempo" and has_category:
            category = lang.strip()
        elif has_category:
            category = lang
        else:
            category = "Sin categoría"
        link = href if href.startswith("http") else BASES[source] + href
        expected = {"categoria": category, "titular": titular, "enlace": link}
    return source, day.isoformat(), markup, expected


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_rendered_pages_extract_as_computed(spark, data_root, size):
    docs = spark.read.parquet(str(data_root / size / "documents.parquet")).select(
        "doc_id", "text", "lang")
    schema = StructType([StructField("periodico", StringType()), StructField("day", StringType()),
                         StructField("markup", StringType())])
    rows = []
    expected = []
    for doc in docs.collect():
        source, day, markup, want = _article(doc.doc_id, doc.text, doc.lang)
        rows.append((doc.doc_id, source, day, markup))
        if want is not None:
            expected.append((source, day, doc.doc_id, want))
    articles = spark.createDataFrame(rows, "doc_id long, periodico string, day string, markup string")
    pages = (articles.groupBy("periodico", "day")
             .agg(F.array_sort(F.collect_list(F.struct("doc_id", "markup"))).alias("a"))
             .select(F.concat(F.lit("headlines/raw/"), "periodico", F.lit("-"), "day",
                              F.lit(".html")).alias("raw_key"),
                     F.lit(dt.datetime(2025, 1, 10, tzinfo=dt.timezone.utc)).alias("modification_time"),
                     F.concat(F.lit("<html><body><main>"),
                              F.array_join(F.transform("a", lambda x: x["markup"]), "\n"),
                              F.lit("</main></body></html>")).alias("html")))
    raw = pages.select("raw_key", "modification_time",
                       F.octet_length("html").cast("long").alias("length"),
                       F.encode("html", "UTF-8").alias("content"))
    rules = spark.createDataFrame([("eltiempo", "span.category", BASES["eltiempo"]),
                                   ("publimetro", "@data-taxonomy", BASES["publimetro"])],
                                  SITE_RULES)
    got = sorted((r.periodico, f"{r.year}-{r.month}-{r.day}", r.categoria, r.titular, r.enlace)
                 for r in extract_headlines(raw, rules).collect())
    want = sorted((s, d, e["categoria"], e["titular"], e["enlace"]) for s, d, _, e in expected)
    assert got == want
    assert len(got) > 0
