"""Article extraction rules, on single fragments and through the Spark job."""

from __future__ import annotations

import datetime as dt
import html as html_lib

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from portada.operators.extract import extract_headlines
from portada.operators.html_articles import _article_batches, scan_articles
from portada.schemas import RAW_PAGES, SITE_RULES

BASE = "https://news.example"
SC = "Sin categoría"


def first(fragment: str, rule: str = "span.category"):
    rows = scan_articles(f"<html><body><article>{fragment}</article></body></html>", rule)
    return rows


def test_plain_and_class_tokens():
    assert first('<span class="category"> Cultura </span><a href="/a">Hola</a>') == [
        (0, False, "Cultura", "Hola", "/a")]
    assert first('<span class="top category">X</span><a href="/a">T</a>')[0][2] == "X"
    assert first('<span class="category-name">X</span><a href="/a">T</a>')[0][2] is None
    assert first('<span class="category"></span><a href="/a">T</a>')[0][2] == ""


def test_anchor_text_rules():
    assert first('<a href="/a">Gana <b>Cali</b> hoy</a>')[0][3] == "GanaCalihoy"
    assert first('<a href="/a">1 < 2 &amp; 3<!-- x --></a>')[0][3] == "1 < 2 & 3"
    assert first('<A HREF="/a"><b>T')[0][3:] == ("T", "/a")
    assert first('<a href="/i"><img></a><a href="/a">T</a>')[0][3:] == ("", "/i")
    assert first("<h2>T</h2>")[0][3:] == (None, None)
    assert first('<a>X</a><a href="/a">T</a>')[0][3:] == ("X", None)
    assert first("<a href>T</a>")[0][3:] == ("T", "")
    assert first('<a href="x">tab\there\xa0</a>')[0][3] == "tab\there"


def test_script_style_and_comments_hold_no_text():
    frag = '<a href="/a"><script>var s = "</p>";</script>Hi<style>b{}</style><!--c-->!</a>'
    assert first(frag)[0][3] == "Hi!"


def test_templates_and_ruby_notes_hold_text():
    frag = ('<span class="category"><template>Cul</template>tura</span>'
            '<a href="/a"><ruby>T<rp>(</rp><rt>o</rt><rp>)</rp></ruby></a>')
    assert first(frag)[0][2:4] == ("Cultura", "T(o)")


def test_nested_articles_both_report_the_anchor():
    rows = scan_articles('<article><article><a href="/a">T</a></article></article>')
    assert rows == [(0, False, None, "T", "/a"), (1, True, None, "T", "/a")]


def test_end_tag_closes_everything_inside_and_stray_end_is_ignored():
    rows = scan_articles('<article><div><a href="/a">T</div></a>after</article>')
    assert rows[0][3] == "T"
    rows = scan_articles('<article></span><a href="/a">T</a></article>')
    assert rows[0][3:] == ("T", "/a")


def test_attribute_rule():
    rows = scan_articles('<article data-taxonomy=" x "><a href="/a">T</a></article>'
                         '<article DATA-TAXONOMY=""><a href="/b">U</a></article>'
                         '<article><span class="category">C</span><a href="/c">V</a></article>',
                         "@data-taxonomy")
    assert [r[2] for r in rows] == [" x ", "", None]


def _raw(spark, pages: dict[str, str]):
    stamp = dt.datetime(2025, 6, 2, tzinfo=dt.timezone.utc)
    rows = [(k, stamp, len(v.encode()), bytearray(v.encode())) for k, v in pages.items()]
    return spark.createDataFrame(rows, RAW_PAGES)


def test_job_applies_rules_links_and_defaults(spark):
    pages = {
        "headlines/raw/diario-2025-06-01.html":
            '<article><span class="category"> Cultura </span><a href="/a">Hola</a></article>'
            '<article><a href="//example.org/b">T</a></article>'
            '<article><a href="http://example.org/c">U</a></article>'
            '<article><a>X</a><a href="/d">no row</a></article>'
            '<article><a href>V</a></article>',
        "headlines/raw/metro-2025-6-1.html":
            '<article data-taxonomy=" x "><span class="category">C</span><a href="e">W</a></article>'
            '<article><span class="category">C</span><a href="/f">Y</a></article>',
        "headlines/raw/norule-2025-06-01.html": '<article><a href="/g">Z</a></article>',
        "headlines/raw/diario-2025-02-30.html": '<article><a href="/h">bad date</a></article>',
    }
    rules = spark.createDataFrame(
        [("diario", "span.category", BASE), ("metro", "@data-taxonomy", BASE + "/")], SITE_RULES)
    got = {(r.raw_key.split("/")[-1], r.article_pos): (r.categoria, r.titular, r.enlace,
                                                       r.year, r.month, r.day)
           for r in extract_headlines(_raw(spark, pages), rules).collect()}
    assert got == {
        ("diario-2025-06-01.html", 0): ("Cultura", "Hola", BASE + "/a", "2025", "06", "01"),
        ("diario-2025-06-01.html", 1): (SC, "T", BASE + "//example.org/b", "2025", "06", "01"),
        ("diario-2025-06-01.html", 2): (SC, "U", "http://example.org/c", "2025", "06", "01"),
        ("diario-2025-06-01.html", 4): (SC, "V", BASE, "2025", "06", "01"),
        ("metro-2025-6-1.html", 0): (" x ", "W", BASE + "/e", "2025", "06", "01"),
        ("metro-2025-6-1.html", 1): (SC, "Y", BASE + "//f", "2025", "06", "01"),
    }


# Made-up headline text for the round trip; printable characters, markup-sensitive ones included.
_text = st.text(alphabet=st.characters(min_codepoint=32, max_codepoint=0x17F,
                                       blacklist_characters="\x7f"), max_size=30)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), _text), _text, _text), min_size=0, max_size=8))
def test_render_then_scan_round_trip(articles):
    """Rendering escaped articles and scanning them gives back the stripped values."""
    parts = []
    for category, headline, href in articles:
        span = "" if category is None else f'<span class="category">{html_lib.escape(category)}</span>'
        parts.append(f'<article>{span}<h2><a href="{html_lib.escape(href)}">'
                     f'{html_lib.escape(headline)}</a></h2></article>')
    page = "<html><body><main>" + "\n".join(parts) + "</main></body></html>"
    rows = scan_articles(page, "span.category")
    expected = [(i, False, None if c is None else c.strip(), h.strip(), u)
                for i, (c, h, u) in enumerate(articles)]
    assert rows == expected


def test_articles_of_a_large_batch_leave_in_parts():
    page = "".join(f'<article><a href="/{i}">T{i}</a></article>' for i in range(400))
    batch = pa.record_batch([["a", "b", "c", "d", "e", "f", "g"], [page] * 6 + [None]],
                            names=["raw_key", "html"])
    parts = list(_article_batches(iter([batch]), "html", None, None, ["raw_key"], "article"))
    assert [part.num_rows for part in parts] == [1200, 1200]
    rows = [row for part in parts for row in part.to_pylist()]
    assert [(r["raw_key"], r["article_pos"], r["titular"], r["href"]) for r in rows] == [
        (key, i, f"T{i}", f"/{i}") for key in "abcdef" for i in range(400)]
