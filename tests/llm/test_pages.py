"""Page operators on small made-up pages, odd ones included."""

from __future__ import annotations

import hashlib
import re
import time

import pytest

from tablelens.llm import htmltext, urlfilter, warc

PAGE = """<html><head><title>T</title><script>var t="</p>";</script></head><body class="has-sidebar">
<nav><a href="/">Home</a></nav><header><h1>Site</h1></header><div class="cookie-notice">We use cookies.</div>
<article><h1>Title &amp; more</h1><p><b>First</b> part,<br>second   line<p>Next one<form><input value=1>Send</form>
<ul><li>a<li>b</ul><div id="comments"><p>Nice, very nice, really!</p></div></article><aside>Also read</aside><footer>&copy; Site</footer>"""


@pytest.mark.parametrize("html, text", [
    (PAGE, "Title & more First part, second line Next one a b"), (None, ""), ("", ""), ("plain &lt;text", "plain <text"),
    ("<p>cut &amp", "cut &"), ("<div class='menu'><p>x</p></div>", ""),
    ("<body><div><p>" + "Long, plain text. " * 20 + "</p><p>End.</p></div><div><a href=x>a link</a></div></body>", ("Long, plain text. " * 20) + "End."),
])
def test_main_text(html, text):
    assert htmltext.main_text(html) == text


def test_inline_words_stay_whatever_their_class():
    html = '<p>The <span class="menu-hit">quick</span> <b class="ad">red</b> fox <span hidden>x</span> <a title=\'>\' href="a>b">ran</a>.</p>'
    assert htmltext.main_text(html) == "The quick red fox ran."


@pytest.mark.parametrize("html, text", [("<div>" * 100_000 + "x", "x"), ("<b title='>'>a</i>" * 50_000, "a" * 50_000),
                                        ("<p>a <i " * 50_000, " ".join("a" * 50_000)), ('<q c="' * 50_001, "")])
def test_deep_and_broken_pages_take_seconds(html, text):
    start = time.process_time()
    assert htmltext.main_text(html) == text
    assert time.process_time() - start < 20


def test_pages_without_key(spark, tmp_path):
    page = "long " * 400
    spark.createDataFrame([(1, "u", page), (2, "u", page), (None, "u", page), (None, None, None)], "page_id long, url string, html string") \
        .write.parquet(str(tmp_path / "pages.parquet"))
    got = warc.archived_pages(spark, str(tmp_path)).select("page_id", "payload_bytes", "record_type", "refers_to").collect()
    assert sorted(map(tuple, got), key=str) == [(1, 2000, "revisit", 2), (2, 2000, "response", None), (None, 0, "response", None),
                                                (None, 2000, "response", None)]


TEXT = "Some words, more words and then others. " * 8


@pytest.mark.parametrize("html", [
    "<div class='content-sidebar-wrap'><article><p>{}</p></article><div class='sidebar'><p>Side text.</p></div></div>",
    "<div class='wrapper nav-open'><div class='menu'><p>Menu</p></div><main><p>{}</p></main></div>",
    "<form id='aspnetForm'><div><p>{}</p><label>Mail</label><input><button>Go</button></div></form>",
    "<main><div class='content has-sidebar'><p>{}</p></div><div class='sidebar'><p>Side text.</p></div></main>",
    "<div class='post'><p>{}</p></div><div id='comments'><p>" + TEXT * 3 + "</p></div>",
])
def test_wrappers_named_like_menus_keep_the_article(html):
    assert htmltext.main_text(html.format(TEXT)) == TEXT.strip()


SHORT = "<p>" + "First, second, third. " + "A short section. " * 17 + "</p>"
LONG = SHORT * 4


@pytest.mark.parametrize("html", [
    f"<div><div>{LONG}</div><div>{SHORT}</div></div>",
    f"<div><h3>Title</h3><div>{LONG}</div><blockquote>Quote</blockquote><ul><li>One<li>Two</ul></div>",
    f"<div><section><div>{LONG}</div></section><section><div>{SHORT}{SHORT}{SHORT}</div></section></div>",
    f"<div><div>{LONG}</div><div>Note</div><div>{SHORT}</div></div>",
])
def test_short_parts_beside_the_best_container(html):
    links = "<div><a href=x>more, and more</a></div><ul><li><a href=y>other</a></ul>"
    assert htmltext.main_text(f"<body>{html.removesuffix('</div>')}{links}</div></body>") == " ".join(re.sub("<[^>]*>", " ", html).split())


def test_texts_of_a_table(spark):
    pages = spark.createDataFrame([(1, "u", PAGE, "k"), (None, None, None, None), (1, "u", PAGE, "k")], "page_id long, url string, html string, text string")
    assert sorted(len(r.text) for r in htmltext.extract_texts(pages).collect()) == [0, 49, 49]
    assert htmltext.extract_texts(pages.limit(0)).count() == 0


def test_aliases_inherit_blocks(spark):
    link = '<link rel="canonical" href="{}">'.format
    pages = [(1, "https://A.example.com/de/x", None), (2, "http://a.net/1?x#y", link("https://a.example.com/de/x")),
             (3, "http://b.net/2", '<meta http-equiv="refresh" content="0; url=http://a.net/1?x">'), (4, "http://c.net/3", ""),
             (5, "http://d.net/4", link("http://b.org/")), (6, "http://e.net/", link("http://d.net/4")), (7, "http://e.net/9", link("/")),
             (8, None, None), (9, "no scheme", link("http://x.com/de/")), (10, "http://x.com/de/?q", link("http://b.org/")), (4, "http://c.net/3", "")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = sorted({tuple(r) for r in urlfilter.judge_urls(table, urlfilter.alias_links(table)).collect()})
    assert got == [(1, "a.example.com", "/de/x", "com/de/", "block"), (2, "a.net", "/1", None, "block"), (3, "b.net", "/2", None, "block"),
                   (4, "c.net", "/3", None, "allow"), (5, "d.net", "/4", None, "allow"), (6, "e.net", "/", None, "allow"),
                   (7, "e.net", "/9", None, "allow"), (8, "", "", None, "allow"), (9, "", "", None, "allow"), (10, "x.com", "/de/", "com/de/", "block")]
    assert urlfilter.judge_urls(table.limit(0), urlfilter.alias_links(table.limit(0))).count() == 0


def test_archive_round_trip(spark, tmp_path):
    big = "WARC/1.1\r\nContent-Length: 5\r\n\r\né" * 40
    pages = [(1, "http://a/", big), (2, "http://b/\r\nX: 1", big), (3, None, "small"), (4, "u", "small"), (5, "u", None), (6, "http://c/", big)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archive(table, str(tmp_path / "archive"))
    captures = warc.assemble_captures(warc.read_records(spark, str(tmp_path / "archive"))).collect()
    got = {int(c.capture_id.split(":")[2]): c for c in captures}
    assert len(captures) == len(pages)
    for key, _, html in pages:
        body, response = (html or "").encode(), got[key].response
        assert (response.payload_bytes, response.payload_digest) == (len(body), hashlib.sha1(body).hexdigest())
        assert response.type == ("revisit" if key in (1, 2) else "response")
        assert response.payload == (None if key in (1, 2) else body)
        assert got[key].request.record_id.endswith(":request>")
        assert f"captureKey: {key}" in got[key].metadata.fields
    assert got[1].response.refers_to == got[6].capture_id


def test_empty_archive(spark, tmp_path):
    warc.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "none"))
    assert warc.assemble_captures(warc.read_records(spark, str(tmp_path / "none"))).count() == 0


def test_archive_files_are_bounded_by_bytes(spark, tmp_path):
    sizes = [10, 20, 40_000] + [1_500_000 + n for n in range(9)] + [9_000_000, 9_000_001]
    table = spark.createDataFrame([(n, "u") for n in sizes], "page_id long, url string").coalesce(1).selectExpr(
        "page_id", "url", "repeat('x', CAST(page_id AS INT)) AS html")
    path = str(tmp_path / "sized")
    warc.write_archive(table, path)
    files = spark.read.format("binaryFile").load(path).select("content").toLocalIterator()
    held = [[r["payload_bytes"] for r in warc.parse_records(bytes(f.content)) if r["type"] == "response"] for f in files]
    assert sorted(n for f in held for n in f) == sizes
    assert all(sum(f) <= warc.FILE_BYTES for f in held) and all(len(f) == 1 for f in held if max(f, default=0) > 1 << 23)
