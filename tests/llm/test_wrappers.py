"""Article extraction: wrappers of hosts and the parts that they leave out.  All pages are made up."""

from __future__ import annotations

import pytest

from remitlake.llm import wrappers

ARTICLE = """<!DOCTYPE html><html><head><title>no</title><style>p{}</style><script>var t="</p><article>no";</script></head><body class="ads">
<header><h1>Site</h1></header><nav><ul><li><a href="/">no</a></li></ul></nav><!-- <p>no</p> --><div class="ad">no</div>
<article><header><h1>Big &amp; <i>small</i></h1></header><p>One<br>two &lt;b&gt; &eacute;&#33;<p><b>Three
 four<aside>no</aside><div id="reader-comments">no<p>no</div><form><p>no</p></form><ul><li>a<li>b</ul></article>
<div class="cookie-notice">no</div><footer>no</footer></body></html>"""


def texts(spark, rows):
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, text string")
    found = wrappers.extract_articles(pages).collect()
    assert all(r["n_chars"] == len(r["text"]) for r in found)
    return sorted((r["page_id"] or 0, r["text"]) for r in found)


def test_article_without_its_surroundings(spark):
    rows = [(1, "http://a.example/1", ARTICLE), (2, "http://a.example/2", None), (3, None, ""), (4, "http://a.example/1", ARTICLE),
            (4, "http://a.example/1", ARTICLE), (None, "not a url", "plain < text &amp"), (6, "http://A.example", ARTICLE[:ARTICLE.index("four") + 4])]
    whole = "Big & small\nOne two <b> é!\nThree four\na\nb"
    assert texts(spark, rows) == [(0, "plain < text &"), (1, whole), (2, ""), (3, ""), (4, whole), (4, whole),
                                  (6, "Big & small\nOne two <b> é!\nThree four")]


def test_slots_of_pages_without_a_main_element(spark):
    """The fixed line belongs to the template; the lines that differ between pages are the text."""
    rows = [(k, f"http://b.example/{k}", f"<body><h3>All about us</h3><div><p>Story {k}</p><p>End {k}</p></div></body>") for k in range(1, 5)]
    assert texts(spark, rows) == [(k, f"Story {k}\nEnd {k}") for k in range(1, 5)]


def test_text_that_one_page_has_is_no_template(spark):
    """A lone quote and a page with a layout of its own are kept, also when the page comes twice."""
    rows = [(k, f"http://d.example/{k}", f"<body><h3>All about us</h3><div><p>Story {k}</p></div></body>") for k in range(1, 4)]
    rows += [(4, "http://d.example/4", "<body><h3>All about us</h3><div><p>Story 4</p><blockquote>Quote</blockquote></div></body>")]
    rows += [(5, "http://d.example/5", "<body><table><tr><td>Own layout</td></tr></table></body>")] * 2
    assert texts(spark, rows) == [(1, "Story 1"), (2, "Story 2"), (3, "Story 3"), (4, "Story 4\nQuote"), (5, "Own layout"), (5, "Own layout")]


def test_ids_made_from_headings_drop_nothing(spark):
    """Sections of an article stay whatever their ids; a box with the same text on every page goes, as does one with a telling class."""
    page = """<article><h2 id="related-work">Related work</h2><p>Text {0}</p><section id="search-results"><h3>Search results</h3><p>Found {0}</p>
<p>More</p></section><h2><span id="Comments_on_ads">Comments on ads</span></h2><div class="section" id="social-life">Life {0}</div>
<section id="newsletter-box"><p>no</p><p>no, no</p></section><section class="comments">no {0}</section></article>"""
    assert texts(spark, [(k, f"http://e.example/{k}", page.format(k)) for k in (1, 2)]) == [
        (k, f"Related work\nText {k}\nSearch results\nFound {k}\nMore\nComments on ads\nLife {k}") for k in (1, 2)]


@pytest.mark.parametrize("html, text", [
    ("<p>Hello <script>x</script>world</p>", "Hello world"),
    ("<p>Press <label>the</label> key</p>", "Press the key"),
    ("<p>See <a class='related'>this</a> text</p>", "See this text"),
    ("<p>An <x-term role=note>own</x-term> element<button><div>no</div></button>, here</p>", "An own element, here"),
    ("<p>One<svg><path d='M0'/><title>no</title></svg>word<noscript><p>no</p></noscript>s</p><p>Two</p>", "Onewords\nTwo"),
    ("<p>Open <button>no</p><p>Next</p>", "Open\nNext"),
    ("<div class='social-history'><p>Body</p></div>", "Body"),
    ("<div class='job-search-tips'><p>Body</p></div><p>Rest</p>", "Body\nRest"),
    ("<div class='ad-slot-2'>no</div><div class='x related-posts'>no</div><p>Rest</p>", "Rest"),
    ("<table><tr><td>a<td>b<tr><td>c</table>", "a\nb\nc"),
])
def test_elements_within_a_line_and_telling_names(html, text):
    """Small made-up articles; the head has no end tag."""
    stream = wrappers.page_stream(f"<html><head><title>no</title><body><article>{html}</article><footer>no</footer>")
    assert wrappers.Wrapper.of_page(stream).article(stream) == text


def test_alignment_makes_optional_and_repeated_groups():
    pages = [[("main:/p", "a"), ("main:/h2", "x")], [("main:/p", "b"), ("main:/p", "c")]]
    wrapper = wrappers.Wrapper()
    for page in pages:
        wrapper.align(wrappers.Wrapper.of_page(page))
    assert wrapper.expression() == "(main:/p #)+ (main:/h2)?"


def test_long_page_and_empty_table(spark):
    long = "<article>" + "<p>word</p>" * 50_000 + "</article>" + "<" * 2000
    assert texts(spark, [(1, "http://c.example/", long)]) == [(1, "\n".join(["word"] * 50_000))]
    assert texts(spark, []) == []
