"""Main text of small pages made up for the test."""

import time

from heliograph.llm.html import extracted, main_text

ARTICLE = "<h1>Title</h1><p>First,  with a\n<b>bold</b> word &amp; an <a href='/x'>inner link</a>.<p>Second<br>line, unclosed <b>bold.<p>Be.</p><ul><li>one<li>two</ul>"
TEXT = "Title\nFirst, with a bold word & an inner link.\nSecond line, unclosed bold.\nBe.\none\ntwo"
MENU = "<nav><ul><li><a href='/'>Home</a></li></ul></nav>"


def test_semantic_page():
    page = f"<!DOCTYPE html><html><head><title>T</title><script>var t='</p>';</script></head><body>{MENU}<!-- x --><div class='ad'>Buy, buy, buy, buy, buy.</div><article>{ARTICLE}</article><footer>&copy; me"
    assert main_text(page) == TEXT


def test_page_of_plain_divisions():
    page = (
        f"<body><div id='header'><a href='/'>Site</a></div><div class='menu'><a href='/'>Home</a></div><div class='content'>{ARTICLE}</div>"
        "<div class='sidebar'><p>Latest, greatest, and more.</p></div><div class='cookie-notice'>We use cookies.</div>"
        "<div id='comments'><p>Nice, long, winding comment, by a reader.</p></div><form><p>Your mail, please</p></form></body>"
    )
    assert main_text(page) == TEXT


def test_head_without_end_tag():
    head = "<html><head><meta charset=utf-8><title>T</title><noscript><img src='x'></noscript><style>p {}</style>"
    for start in ("<body>", "<div>", "<body><main>", "</head><body>"):
        assert main_text(head + start + ARTICLE) == TEXT
    assert main_text("<head><title>T</title>Plain, text") == "Plain, text"


def test_wrappers_named_like_furniture():
    comments = "<div id='comments'>" + "<p>Nice, long, winding comment, by a reader.</p>" * 5 + "</div>"
    for name in ("layout with-sidebar", "site no-sidebar", "content has-comments", "elementor-widget-container", "widget", "sidebar-layout"):
        for article in (f"<article>{ARTICLE}</article>", f"<div>{ARTICLE}</div>"):
            side = "<div class='sidebar'><p>Latest, greatest, and more.</p></div>"
            assert main_text(f"<body><div class='{name}'>{article}{comments}</div>{side}</body>") == TEXT
    assert main_text("<body><div class='ad'>Buy, buy, buy, buy, buy.</div><article><p>Short.</p></article>") == "Short."


def test_short_closing_section():
    long = "<p>" + "Many, many words, and more. " * 20 + "</p>"
    for tag in ("section", "div"):
        page = f"<body><div id='header'><a href='/'>Site</a></div><div><{tag}>{long * 5}</{tag}><{tag}><p>The end.</p></{tag}><{tag}><a href='/'>Next page</a></{tag}></div></body>"
        lines = main_text(page).split("\n")
        assert len(lines) == 6 and lines[-1] == "The end."


def test_blocks_in_wrappers_of_their_own():
    texts = [f"Block {i}, with words, commas, and a full stop. " * n for i, n in enumerate((9, 2, 5, 1, 7))]
    for depth in (1, 2, 3, 4):
        wrap = lambda inner: "<div class='elementor-widget-wrap'>" * depth + inner + "</div>" * depth
        blocks = "".join(wrap(f"<p>{t}</p>") for t in texts)
        links = wrap("".join(f"<a href='/{i}'>Another page</a> " for i in range(20)))
        side = "<div class='sidebar'><p>Latest, greatest, and more.</p></div>"
        assert main_text(f"<body>{wrap(links)}<div>{blocks}{links}</div>{side}</body>") == "\n".join(t.strip() for t in texts)


def test_deeply_nested_page():
    start = time.process_time()
    assert main_text("<div>a, " * 50_000) == "\n".join(["a,"] * 50_000)
    assert time.process_time() - start < 10


def test_odd_pages(spark):
    pages = [(1, "u", None), (2, None, ""), (3, "u", "<nav><a href='/'>x</a></nav>"), (4, "u", "plain, text &lt;b&gt;"), (5, "u", "</div></p><p>a" + " b" * 50000), (5, "u", "<p")]
    frame = spark.createDataFrame([(*p, "ignored") for p in pages], "page_id long, url string, html string, text string")
    rows = sorted((r.page_id, r.text[:15], r.n_chars) for r in extracted(frame).collect())
    assert rows[:4] == [(1, "", 0), (2, "", 0), (3, "", 0), (4, "plain, text <b>", 15)]
    assert rows[-1][2] == 100001
    assert extracted(frame.limit(0)).count() == 0
