"""Main text of made-up pages with known articles."""

import random

import pytest

from candlelake.llm.page_text import main_text, with_main_text

LONG = "A sentence of some length, as articles have them. It goes on for a while; then it ends."
NOTICE = "<div id='cookie-consent'><p>We use cookies, as everyone does. Please agree, dear reader, and go on.</p></div>"
COMMENTS = f"<section class='comments'><article><p>{LONG} {LONG}</p></article></section>"
MENU = "<nav><ul><li><a href='/a'>First</a></li><li><a href='/b'>Second</a></li></ul></nav>"


@pytest.mark.parametrize("before,after", [
    ("<article>", "</article>"),
    ("<main><div>", "</div></main>"),
    ("<div class='layout'><div class='story'>", "</div></div>"),
    ("<table><tr><td><a href='/x'>x</a></td><td>", "</td></tr></table>"),
])
def test_article_is_found_whole_in_every_layout(before, after):
    body = (f"<h1>A &lt;title&gt;</h1><p>{LONG}\n <b>Bold<br>words</b><p>Short.</p><ul><li>one, two</li><li>three</ul>"
            "<div class='ad'>Buy this, now.</div><aside>Aside, too.</aside><ul><li><a href='/t'>tag</a></li></ul>"
            f"<form><label>Name</label></form><p>{LONG}</p>")
    page = (f"<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t='</p>';</script></head><body>"
            f"<header><h1>Site</h1></header>{MENU}{NOTICE}{before}{body}{after}{COMMENTS}<footer>&copy; Us</footer></body></html>")
    assert main_text(page).split("\n\n") == ["A <title>", f"{LONG} Bold words", "Short.", "one, two", "three", LONG]


def test_unnamed_parts_are_told_apart_by_their_paths():
    page = (f"<div class='x1'><p>Something else, short.</p></div><div class='x2'><p>{LONG}</p><p>Yes.</p><p>{LONG}</p></div>"
            "<div class='x3'><a href='/1'>More</a> <a href='/2'>of this</a></div>")
    assert main_text(page) == f"{LONG}\n\nYes.\n\n{LONG}"


def test_broken_pages():
    assert [main_text(p) for p in (None, "", "<p>", "<!-- x", "<script>x", "a &amp b &am", "x<div class='")] == [
        "", "", "", "", "", "a & b &am", "x"]
    assert main_text("<div>" * 20_000 + "x") == "x"
    assert main_text("<p>a</div></p></td>b</span>") == "a\n\nb"
    rng = random.Random(1)
    parts = ["<p>", "</p>", "<li>", "</ul>", "<ul>", "<td>", "</table>", "<a>", "</a>", "<b", ">", "&", "words, here. ", "<h1>", "<!--", "-->"]
    for _ in range(500):
        assert isinstance(main_text("".join(rng.choices(parts, k=30))), str)


def test_rows_keep_their_columns(spark):
    rows = [(1, "u", f"<p>{LONG}", "old"), (1, "u", f"<p>{LONG}", "old"), (None, None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = with_main_text(pages)
    assert got.columns == ["page_id", "url", "html", "text"]
    assert sorted(r["text"] for r in got.collect()) == ["", LONG, LONG]
    assert with_main_text(pages.limit(0)).count() == 0
