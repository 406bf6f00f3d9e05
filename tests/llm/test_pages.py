"""Main text comes out whole, and only the main text."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from strata.llm.pages import common_lines, extract_main_text, page_lines

ARTICLE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/a">Menu</a></li></ul></nav><div class="ad">Buy</div><div id="cookie-notice"><p>We use cookies</div>
<article class="post"><h1>A &amp; B</h1><p><b>Bold</b>ly  go<br>now<p>x &lt; y&nbsp;!<aside>More</aside><form><input>Name</form>
<section class="comments"><p>First!</p></section><p title="a > b">Last</p></article>tail<footer>&copy;</footer>"""


@given(st.lists(st.integers(0, 3), max_size=9), st.lists(st.integers(0, 3), max_size=9))
@settings(max_examples=200, deadline=None)
def test_common_lines_are_a_longest_common_subsequence(a, b):
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
    shared = common_lines(np.array(a, int), np.array(b, int))
    chosen = iter(b)
    assert shared.sum() == table[-1][-1]
    assert all(x in chosen for x, s in zip(a, shared, strict=True) if s)


def test_main_text(spark):
    def plain(i):
        return f"<body><p>Welcome to the site</p><div>Story {i}</div><p>Tail {i}</p><div>All rights reserved</div></body>"

    rows = [(1, "https://one.example/en/1?x=2", ARTICLE, "c")]
    rows += [(10 + i, f"http://two.example/news/{i}", plain(i), "c") for i in range(5)]
    rows += [(20, "http://three.example/", plain(20), "c"), (30, None, None, None), (31, "nonsense", "", "c"), (32, "http://two.example/x", "<p>" * 3000 + "a <b", "c")]
    frame = spark.createDataFrame(rows, "page_id bigint, url string, html string, text string")
    got = {r.page_id: r.text for r in extract_main_text(frame).collect()}
    assert got[1] == "A & B Boldly go now x < y ! Last"
    assert [got[10 + i] for i in range(5)] == [f"Story {i} Tail {i}" for i in range(5)]
    assert got[20] == "Welcome to the site Story 20 Tail 20 All rights reserved"
    assert got[30] == got[31] == "" and got[32] == "a <b"
    assert extract_main_text(frame.limit(0)).count() == 0


def test_copies_of_a_page_keep_their_text(spark):
    def plain(i):
        return f"<body><p>Welcome</p><div>Story {i}</div><div>All rights reserved</div></body>"

    rows = [(i, f"http://one.example/a?visit={i}", plain(1)) for i in range(5)]
    rows += [(10, "http://one.example/b", plain(2)), (11, "http://one.example/b/print", plain(2)), (11, "http://one.example/b/print", plain(2))]
    frame = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    got = sorted((r.page_id, r.text) for r in extract_main_text(frame).collect())
    assert got == [(i, "Story 1") for i in range(5)] + [(10, "Story 2"), (11, "Story 2"), (11, "Story 2")]


def article(page):
    return " ".join(line for line, own in zip(*page_lines(page), strict=True) if own)


def test_article_in_a_labelled_wrapper_is_kept():
    story = "<article><h1>Story</h1><p>Text</p></article>"
    for wrapper in ('div class="content with-sidebar"', "form", 'div class="sidebar"', 'div class="no-header" id="search"'):
        assert article(f"<body><{wrapper}><nav>Menu</nav>{story}</{wrapper.split()[0]}><p>End</p></body>") == "Story Text"
    assert article(f"<main><form>Name{story}</form></main>") == "Story Text"
    # Comments and teasers can be articles too.
    for other in ('<div id="comments"><article>First!</article></div>', "<aside><article>Read more</article></aside>"):
        assert article(f"<main>{story}{other}</main>") == article(f"{story}{other}") == "Story Text"
    lines, inside = page_lines("<p>A long plain text</p><aside><article>Read more</article></aside>")
    assert lines == ["A long plain text"] and not any(inside)


def test_sections_are_not_taken_for_furniture():
    kept = ['section id="social-history"', 'section id="search"', 'h2 id="comments"', 'div class="section" id="menu"', 'p class="social-history"']
    gone = ['section class="comments"', 'div id="site-header"', 'div class="x ad-slot-3"', 'div class="comments-area"', 'ul role="navigation"', "nav"]
    for element in kept + gone:
        page = f"<article><p>A</p><{element}>B</{element.split()[0]}></article>"
        assert article(page) == ("A B" if element in kept else "A"), element


def test_text_after_drawings_and_in_formulas_stays():
    def text(page):
        return " ".join(page_lines(page)[0])

    assert text('<p>One <svg class="i" viewBox="0 0 1 1"/> two</p><p>three</p>') == "One two three"
    assert text("<p>One<svg><text>drawn</text></svg> two</p>") == "One two"
    assert text("<p>So <math><msup><mi>x</mi><mn>2</mn></msup><annotation>x^2</annotation></math> grows.</p>") == "So x2 grows."
    assert text("<div><object data='a'><p>no plugin</p></div><p>After</p>") == "After"
    assert text("<p>One</p><script/>var x</script><p>two</p>") == "One two"


def test_results_do_not_depend_on_the_number_of_tasks(spark):
    # Made-up pages without an article; those of a host share their menu and legal lines.
    def page(host, i):
        return f"<div>Menu of {host}</div><div>Own words {host} {i}</div><div>Legal lines of {host}</div>"

    rows = [(100 * h + i, f"http://{host}/{i:03}", page(host, i)) for h, host in enumerate("ab") for i in range(40)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    before = {name: spark.conf.get(name) for name in ("spark.sql.adaptive.enabled", "spark.sql.shuffle.partitions")}
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        for tasks in (1, 7, 20, 60):
            spark.conf.set("spark.sql.shuffle.partitions", str(tasks))
            got = {r.page_id: r.text for r in extract_main_text(frame).collect()}
            assert got == {100 * h + i: f"Own words {host} {i}" for h, host in enumerate("ab") for i in range(40)}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_pages_with_and_without_an_article_are_compared(spark):
    # Made-up site on which all pages but the last mark their article.
    def page(i, tag):
        return f"<div>Our site</div><{tag}><p>Story {i}</p><p>As told before</p></{tag}><div>Legal lines</div>"

    rows = [(i, f"http://one.example/{i}", page(i, "article" if i < 3 else "div")) for i in range(4)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in extract_main_text(frame).collect()}
    assert got == {i: f"Story {i} As told before" for i in range(4)}
