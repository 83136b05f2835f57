"""Main text of small pages written for the test."""

import time

import pytest

from railpulse.llm.page_text import extract_main_text, main_text

AROUND = """<header><h1>Site</h1></header><nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies, ok?</div>
{}<aside>Most read, today</aside><section id=comments><p>I, for one, disagree</p></section><footer>&copy; us</footer>"""


@pytest.mark.parametrize("html, text", [
    ("", ""), ("plain words", "plain words"), ("<p>a</b> &amp; b<p>c<ul><li>d<li>e</ul>", "a & b c d e"),
    (AROUND.format("<article><h1>Title</h1><p>One,  two\n<b>th</b>ree<br>four</p><script>x('</p>')</script></article>"),
     "Title One, two three four"),
    (AROUND.format("<main><div><p>First, part of it.</p></div><div><p>Second, &eacute; part.</p></div></main>"),
     "First, part of it. Second, é part."),
    ("<div>" * 3000 + "deep", "deep"), ("<p>cut <b>off", "cut off"), ("<nav>only a menu</nav>", "")])
def test_main_text(html, text):
    assert main_text(html) == text


LONG = "<p>" + "A long paragraph, with commas, about one thing. " * 8 + "</p>"


@pytest.mark.parametrize("page", [
    "<article><header><h1>Title</h1></header><div>Lead.</div><section>{}</section><section><p>Short.</p></section></article>",
    "<main><div>{}</div><div><h3>More</h3><table><tr><td>cells<td>here</table><ul><li>item</ul></div></main>",
    "<body><div><div>Lead.</div><div>{}</div><div><p>Short.</p></div></div><div><a href=/>Home</a> <a href=/b>B</a></div>"])
def test_short_parts_beside_a_long_one_are_kept(page):
    text = main_text(page.format(LONG * 10))
    for part in ("Title", "Lead.", "Short.", "More", "cells here", "item"):
        assert (part in text) == (part.split()[0] in page), part
    assert text.count("A long") == 80 and "Home" not in text


@pytest.mark.parametrize("start, end", [
    ("<div class='has-sidebar'>", "</div>"), ("<div id='content-sidebar-wrap'><div class='search-results-page'>", "</div></div>"),
    ("<form action=/page>", "</form>")])
@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_marked_wrappers_keep_the_article(start, end, tag):
    comments = "<div class=comments><article><p>I, for one, disagree</p></article></div>"
    text = main_text(f"{start}<{tag}>{LONG}</{tag}><div class=sidebar><p>Most read</p></div>{end}{comments}<footer>us</footer>")
    assert text.startswith("A long") and text.endswith("one thing.")


@pytest.mark.parametrize("part", [
    '<h2 id="related-work">Here</h2>', '<h2 id="comments">Here</h2>', '<h2 id="navigation">Here</h2>',
    '<p class="notice">Here</p>', '<section id="search-methods"><p>Here</p></section>'])
def test_parts_named_after_the_subject_are_kept(part):
    assert "Here" in main_text(AROUND.format(f"<article>{LONG}{part}{LONG}</article>"))


@pytest.mark.parametrize("part", [
    '<div class="comment-list"><p>Gone</p></div>', '<section id="comments"><p>Gone</p></section>', '<aside>Gone</aside>',
    '<div class="related-stories"><a href=/>Gone</a></div>', '<div class="social share-buttons">Gone</div>'])
def test_parts_around_go_within_an_article_too(part):
    assert "Gone" not in main_text(AROUND.format(f"<article>{LONG}{part}{LONG}</article>"))


@pytest.mark.parametrize("start, end", [("<div>a", ""), ("<b>a", ""), ("<p><i>a</u>", ""), ("<div><p>a</p>", "</div>")])
def test_deep_pages_take_time_in_proportion(start, end):
    """Doubling a page may double the time, with room for noise."""
    times = []
    for depth in (10_000, 20_000):
        began = time.process_time()
        assert len(main_text(start * depth + end * depth)) >= depth
        times.append(time.process_time() - began)
    assert times[1] < 3 * times[0] + 0.2


def test_pages(spark):
    pages = spark.createDataFrame([(1, "u", None, "a"), (2, None, "<p>é" + "x" * 100_000, "b"), (2, None, "<p>y", "b")],
                                  "page_id long, url string, html string, text string")
    found = sorted((row["page_id"], len(row["text"]), row["n_chars"]) for row in extract_main_text(pages).collect())
    assert found == [(1, 0, 0), (2, 1, 1), (2, 100_001, 100_001)]
    assert extract_main_text(pages.limit(0)).isEmpty()
