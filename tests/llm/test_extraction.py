"""Main texts of web pages. All pages are made up for the tests."""

from __future__ import annotations

import pytest

from shopmetrics.llm.extraction import extract_text, main_text

LONG = "The old mill by the river stood empty for years, until a baker bought it, mended the wheel, and lit the ovens again."
AROUND = """<header><a href="/">Home</a><p>Daily paper, since 1901. All the news, every day, for everyone.</p></header>
<nav><ul><li><a href="/a">News</a><li><a href="/b">Sport</a></ul></nav>
<div class="cookie-notice"><p>We use cookies, and so do others. Read more, or accept them all.</p></div>"""
BELOW = """<div id="comments"><p>I liked this a lot, and so did my neighbour. Thank you, more please!</p></div>
<form action="/s"><label>Search</label><input></form><footer>&copy; Daily paper</footer>"""


def page(body: str) -> str:
    return f'<!DOCTYPE html><html><head><title>Mill</title><script>if (a < b) "</p>"</script></head><body>{AROUND}{body}{BELOW}</body></html>'


def test_articles_keep_short_blocks_and_lose_what_surrounds_them():
    article = f"<article><header><h1>The mill</h1></header><p>{LONG}<p>{LONG}<p>Yes.<ul><li>Flour<li>Bread</ul><aside>Also read this, please.</aside><div class='ad'>Buy bread.</div></article>"
    assert main_text(page(article)).split("\n") == ["The mill", LONG, LONG, "Yes.", "Flour", "Bread"]


def test_paths_tell_text_from_links_where_no_element_is_named():
    links = "".join(f"<div><a href='/{i}'>Another page of ours {i}</a></div>" for i in range(30))
    body = f"<div><div><h2>The mill</h2><p>{LONG}</p><p>{LONG}</p><p>Yes.</p></div></div><div><section>{links}</section></div><div>Top</div>"
    assert main_text(page(body)).split("\n") == ["The mill", LONG, LONG, "Yes."]


def test_broken_markup_and_references():
    assert main_text("<article><p><b>One &amp; two<br>three.<p>A&nbsp;<i>f</i>our\n\t five &lt;b&gt; &am</article>") == "One & two three.\nA four five <b> &am"
    assert main_text("<p>a < b, and b > c.") == "a < b, and b > c."
    assert main_text("<article>One.<!-- never ended <p>Two.") == "One."
    assert main_text('<article>One.<p class="x>Two.') == "One.\nTwo."
    assert main_text('<article>One.<p class="x') == "One."
    assert main_text("<article><style>p{}</style>One.<script>never ended") == "One."
    assert main_text("plain text") == "plain text"
    assert main_text("<div>" * 5000 + "Deep.") == "Deep."
    assert main_text("<form><main><p>A page within a form.</main></form>") == "A page within a form."
    assert [main_text(x) for x in (None, "", " \n", "<nav>Home</nav>", "<html><body></body></html>")] == [""] * 5


def test_long_pages_are_read_to_the_end():
    paragraphs = [f"{LONG} {i}" for i in range(20_000)]
    assert main_text(page("<article><p>" + "</p><p>".join(paragraphs) + "</article>")).split("\n") == paragraphs


@pytest.mark.parametrize("count", [0, 3])
def test_every_row_gives_one(spark, count):
    rows = [(1, "u", "<p>One.", "x", 0), (1, "u", "<p>One.", "y", 1), (None, None, None, None, None)][:count]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string, n_chars int")
    found = extract_text(pages)
    assert found.columns == ["page_id", "url", "text"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted([(1, "u", "One."), (1, "u", "One."), (None, None, "")][:count], key=str)
