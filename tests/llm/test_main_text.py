"""Main text of invented pages, and of the page table against a plain reading of its articles."""

import os
import re
import time
from html import unescape

import pyarrow.parquet as pq

from clickweave.llm.main_text import extract_text, main_lines, main_text, page_texts

LONG = "This sentence stands for a paragraph of the story that a reader came for, and it goes on for a while."


def test_article_without_its_surroundings():
    page = f"""<html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
    <header>Logo</header><nav><ul><li><a href="/">Home</a></li></ul></nav><div class="ad">Buy now</div>
    <article><h1>Short   title</h1><p>Hi.<p>{LONG} &amp;&nbsp;more<div class="share">Share</div><form>Mail <input></form>
    <b>bold</b>er<br>end<aside>Also</aside><p>Ok.</article>
    <section id="comments"><p>First! {LONG}</p></section><footer>&copy; {LONG}</footer></body>"""
    assert main_text(page) == f"Short title\nHi.\n{LONG} & more\nbolder end\nOk."


def test_page_that_marks_no_article():
    page = f"<body><div>Menu</div><p>{LONG}</p><p>Yes.</p><div><p>{LONG}</p></div>" + "<div>x</div>" * 6 + "<p>Bye</p>"
    assert main_text(page).startswith(f"{LONG}\nYes.\n{LONG}") or main_text(page).startswith(f"Menu\n{LONG}\nYes.")
    assert "Bye" not in main_text(page)


def test_short_lines_inside_the_text():
    verse = "".join(f"<li>{i}</li>" for i in range(12))
    page = f"<body><p>{LONG}</p><p>{LONG}</p><ul>{verse}</ul><p>{LONG}</p>"
    assert main_text(page).split("\n") == [LONG, LONG, *map(str, range(12)), LONG]
    assert main_lines([200, 200, 4, 4, 4, 300], 80) == (0, 6)
    assert main_lines([4, 4, 4, 4, 200, 200, *[4] * 200, 300, *[4] * 9], 80) == (2, 209)


def test_wrappers_and_headings_named_like_asides():
    for name in ('class="content has-sidebar"', 'class="no-sidebar"', 'id="main-header"', "class=menu"):
        assert main_text(f"<body><div {name}><div class='ad'>Buy</div><article><p>{LONG}</p></article></div>") == LONG
    page = f"""<article><h2 id="related-work">Related work</h2><p id="social">{LONG}</p><div class="related-posts">More</div>
    <p class="share">Share</p><p class="shared-memory">Memory</p></article>"""
    assert main_text(page) == f"Related work\n{LONG}\nMemory"


def test_broken_markup_takes_linear_time():
    # Made up for the test: a megabyte of each kind of markup that is never closed.
    for part in ("<a ", '<a "', "<a x='", "<![CDATA[", "<!--", "<script ", "<div>", "</p>", "<b></p>"):
        page = f"<article><p>{LONG}</p></article>" + part * (1_000_000 // len(part))
        start = time.process_time()
        assert main_text(page).startswith(LONG)
        main_text(page + ">")
        assert time.process_time() - start < 12, part


def test_pages_without_article_tags(sf001):
    pages = pq.read_table(os.path.join(sf001, "pages.parquet"), columns=["html"])["html"].to_pylist()
    plain = [re.sub("<(/?)article>", r"<\1div>", page) for page in pages]
    assert sum(main_text(a) == main_text(b) for a, b in zip(pages, plain)) >= 0.95 * len(pages)


def test_odd_pages():
    assert main_text(None) == main_text("") == main_text("<p> </p>") == main_text("<!-- a > b -->") == ""
    assert main_text("plain text") == "plain text"
    assert main_text("a < b and <b") == "a < b and <b"
    assert main_text("<article><p>a<!-- never closed") == "a"
    assert main_text("<article>" + "<div>" * 3000 + "deep" + "</div>" * 3000) == "deep"


def test_page_table(spark, sf001):
    pages = {r.page_id: r.html for r in spark.read.parquet(os.path.join(sf001, "pages.parquet")).collect()}
    rows = page_texts(spark, sf001).collect()
    assert len(rows) == len(pages)
    for r in rows:
        article = re.search("<article>(.*)</article>", pages[r.page_id], re.DOTALL)[1]
        blocks = [" ".join(unescape(re.sub("<[^>]*>", "", b)).split()) for b in re.split("</?(?:p|h1)>", article)]
        assert r.text == "\n".join(b for b in blocks if b) and r.n_chars == len(r.text)


def test_null_rows(spark):
    pages = spark.createDataFrame([(1, None, None, 0), (None, "u", "<p>a</p>", 0)], "page_id long, url string, html string, text int")
    assert [tuple(r) for r in extract_text(pages).collect()] == [(1, None, ""), (None, "u", "a")]
    assert extract_text(pages.limit(0)).collect() == []


def test_bytes_that_are_not_text(spark):
    pages = spark.range(1).selectExpr("id AS page_id", "'u' AS url", "CAST(X'3C703E61FF62' AS STRING) AS html")
    assert extract_text(pages).first().text == "a\ufffdb"
