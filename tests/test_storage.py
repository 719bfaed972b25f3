"""Headline table storage: CSV dialects, partition replacement, raw snapshots, catalog."""

from __future__ import annotations

import datetime as dt
import glob
import os
from portada.schemas import FETCH_RESPONSES, HEADLINES
from portada.sources import catalog, raw_store

ROWS = [
    ("Cult", 'say "hi", ok', "/a", "p1", "2025", "06", "01"),
    ("", "line1\nline2", "/b", "p1", "2025", "06", "01"),
    (None, " padded ", "/c", "p2", "2025", "01", "05"),
    ("x", "back\\slash", "/d", "p2", "2025", "01", "05"),
]


def _table(spark, rows=ROWS):
    return spark.createDataFrame(rows, HEADLINES)


def _key(row):
    return tuple("" if v is None else v for v in row)


def _expected(rows):
    return sorted((tuple(None if v == "" else v for v in r) for r in rows), key=_key)


def test_scan_raw_pages_includes_empty_and_hidden_files(spark, scratch):
    root = f"{scratch}/store"
    os.makedirs(f"{root}/headlines/raw/sub")
    with open(f"{root}/headlines/raw/a-2025-01-01.html", "wb") as f:
        f.write(b"\xef\xbb\xbf<p>x</p>")
    open(f"{root}/headlines/raw/sub/b-2025-01-01.html.bak", "wb").close()
    for name in ("_hidden.html", ".hidden 100%.html"):
        with open(f"{root}/headlines/raw/{name}", "wb") as f:
            f.write(b"h")
    scanned = raw_store.scan_raw_pages(spark, root)
    assert scanned.columns == ["raw_key", "modification_time", "length", "content"]
    got = sorted((r.raw_key, bytes(r.content)) for r in scanned.collect())
    assert all(r.modification_time is not None and r.length == len(r.content)
               for r in scanned.collect())
    assert got == [("headlines/raw/.hidden 100%.html", b"h"),
                   ("headlines/raw/_hidden.html", b"h"),
                   ("headlines/raw/a-2025-01-01.html", b"\xef\xbb\xbf<p>x</p>"),
                   ("headlines/raw/sub/b-2025-01-01.html.bak", b"")]
    assert raw_store.scan_raw_pages(spark, f"{scratch}/missing").count() == 0


def test_page_object_folder_feeds_extraction(spark, scratch):
    from portada.operators.extract import extract_headlines
    from portada.schemas import SITE_RULES

    root = f"{scratch}/store"
    os.makedirs(f"{root}/headlines/raw")
    pages = {"diario-2025-01-05.html": '<article><span class="category">Deportes</span>'
                                       '<a href="/gol">Gol</a></article>',
             "diario-2025-01-06.html.bak": '<article><a href="/x">old</a></article>'}
    for name, html in pages.items():
        with open(f"{root}/headlines/raw/{name}", "w", encoding="utf-8") as f:
            f.write(html)
    rules = spark.createDataFrame([("diario", "span.category", "https://d.example")], SITE_RULES)
    rows = extract_headlines(raw_store.scan_raw_pages(spark, root), rules).collect()
    assert [(r.categoria, r.titular, r.enlace, r.day) for r in rows] == [
        ("Deportes", "Gol", "https://d.example/gol", "05")]


def test_page_objects_in_sub_folders(spark, scratch):
    """Hidden and empty files count, at any depth."""
    names = ["a.html", "_x.html", ".y.html", "one/b.html", "one/deep/er/c.html", "two/_z", "two/d.html"]
    for name in names:
        file = f"{scratch}/headlines/raw/{name}"
        os.makedirs(os.path.dirname(file), exist_ok=True)
        open(file, "w").write("" if name == "two/d.html" else name)
    found = {r["raw_key"]: (r["length"], bytes(r["content"]).decode())
             for r in raw_store.scan_raw_pages(spark, scratch).collect()}
    assert found == {f"headlines/raw/{n}": (0, "") if n == "two/d.html" else (len(n), n) for n in names}
    assert raw_store.scan_raw_pages(spark, f"{scratch}/none").count() == 0
