"""Main text of made-up web pages."""

from __future__ import annotations

import pytest

from encore.llm.site_style import main_text, node_importance, read_page

SCHEMA = "page_id long, url string, html string, text string, site string, cut int"


def texts(html: str) -> list[str]:
    return [text for *_, text in read_page(html).blocks]


@pytest.mark.parametrize(
    ("html", "want"),
    [
        ("<p>a<b>b</b>&nbsp;&amp;amp;\n c<br>d<p>e", ["ab &amp; c d", "e"]),
        ("<header>x</header><article><header><h1>T</h1></header><p title='a > b'>y</article><footer>z", ["T", "y"]),
        ("<div class='with-sidebar'><div class='sidebar'>s</div><main>t</main></div>", ["t"]),
        ("<article><p>a <span class='ad'>b<p>c</p><section id='comments'><article>d</article></section></article>", ["a", "c"]),
        ("<script>var t='</p>';</script>a<style>b</style><!-- c --><!-- d", ["a"]),
        ("<ul><li>a<li>b</ul></b></div>1 < 2 <3 <p cla", ["a", "b", "1 < 2 <3"]),
        ("<p>a<script>never closed", ["a"]),
        ("", []),
    ],
)
def test_blocks_of_one_page(html, want):
    assert texts(html) == want


def test_long_broken_pages_take_linear_time():
    assert texts("<div>" * 50_000 + "x" + "</b>" * 50_000) == ["x"]
    assert texts('<a "' * 50_000) == []


def test_what_a_site_repeats_is_cut_without_being_declared(spark):
    rows = [(i, f"http://Site.test/{i}", f"<div>Terms apply</div><div class='body'>Story {'abcdefgh'[i]} of <i>{'stuvwxyz'[i]}</i></div>") for i in range(8)]
    rows += [(20, "http://one.test/", "<div>Terms apply</div>"), (21, None, "<div>Terms apply</div>"), (22, "http://site.test/x", None), (22, "http://site.test/x", "")]
    # A site whose pages are all alike has nothing that stands out, so its text stays.
    rows += [(30 + i, "http://copies.test/", "<div>same</div><p>text</p>") for i in range(5)]
    pages = spark.createDataFrame([(*r, None, "s", 1) for r in rows], SCHEMA)
    got = sorted((r.page_id, r.url, r.text) for r in main_text(pages).filter("url IS NOT NULL").collect())
    want = [(i, u, f"Story {'abcdefgh'[i]} of {'stuvwxyz'[i]}") for i, u, _ in rows[:8]]
    want += [(20, "http://one.test/", "Terms apply"), (22, "http://site.test/x", ""), (22, "http://site.test/x", "")]
    assert got == want + [(30 + i, "http://copies.test/", "same text") for i in range(5)]
    assert main_text(pages.filter("url IS NULL")).first().text == "Terms apply"
    assert main_text(pages.limit(0)).count() == 0


def test_importance_is_the_entropy_of_a_node(spark):
    rows = [(1, "<div class=a>same</div><div class=b>" + x + "</div>") for x in ("p", "q", "r", "r")]
    found = sorted(round(r.importance, 6) for r in node_importance(spark.createDataFrame(rows, "site long, html string")).collect())
    # Two texts on one page each and one on half of four pages: 1 - (0 + 0 + log4(2)) / 3.
    assert found == [0, round(1 - 0.5 / 3, 6)]
