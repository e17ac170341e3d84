"""The main text of pages that the tests build (all of them made up)."""

from __future__ import annotations

import pytest

from drivelake.llm.main_text import extract_main_text, main_text

PROSE = ("The harbour was quiet that morning, and only two boats had left before the fog came in; "
         "nobody on the pier knew when the others would follow.")

PAGES = {
    "an article among menus, adverts and footers": (
        f"<html><head><title>Fog</title><style>p{{}}</style></head><body><nav><ul><li><a href=/>Home"
        f"</a><li><a href=/n>News</a></ul></nav><div class='ad'>{PROSE}</div><article><h1>Fog</h1>"
        f"<p>{PROSE}</p></article><footer>&copy; Harbour News</footer></body></html>",
        f"Fog\n{PROSE}"),
    "plain divisions": (
        f"<body class='has-sidebar'><div id=header><a href=/>Home</a></div>"
        f"<div class='page with-sidebar'><h1>Fog</h1><div class=text><p>{PROSE}<p>{PROSE}</div>"
        f"<div><a href=1>More</a> <a href=2>Yet more</a> <a href=3>All</a></div></div>"
        f"<div class=sidebar>{PROSE}</div></body>", f"Fog\n{PROSE}\n{PROSE}"),
    "reader comments as dense as the article": (
        f"<article><h1>Fog</h1><p>{PROSE}</p><form><label>Mail</label><button>Go</button></form>"
        f"<section id=comments><article class=comment><p>{PROSE}</p><p>{PROSE}</p></article>"
        f"</section></article>", f"Fog\n{PROSE}"),
    "sections of different density": (
        f"<main><section><h2>One</h2><p>Short.</p></section><section><h2>Two</h2><p>{PROSE}</p>"
        f"<p>{PROSE}</p></section></main><div class=cookie-notice>{PROSE}</div>",
        f"One\nShort.\nTwo\n{PROSE}\n{PROSE}"),
    "references, white space and breaks": (
        "<p> a&amp;b \n\t c<br>d&nbsp;&#233; &lt;i&gt; <i>e</i>f</p>", "a&b c d é <i> ef"),
    "tags that are never closed": (
        f"<article><p><b>{PROSE}<br><p>{PROSE}<ul><li>x<li>y", f"{PROSE}\n{PROSE}\nx\ny"),
    "tags in scripts, comments and attributes": (
        "<script>var t = '</p><p>no</p>';</script><!-- <p>no</p> --><p title='a > b'>yes</p>", "yes"),
    "no tags": ("Only 1 < 2 & text", "Only 1 < 2 & text"),
    "no text": ("<div><p> </p><img src=x></div>", ""),
    "a script without end": ("<script>let a = 1", ""),
    "hidden elements": ("<p hidden>no</p><p class='hidden-xs'>yes</p>", "yes"),
}


@pytest.mark.parametrize("name", PAGES)
def test_article_alone_is_kept(name):
    html, text = PAGES[name]
    assert main_text(html) == text


@pytest.mark.parametrize("html", ["<b>" * 50_000, "<p><b>" * 50_000, "<li>" * 50_000,
                                  "<a href=\"x>" * 50_000, "<!--" * 50_000, "< " * 50_000])
def test_broken_markup_takes_no_longer(html):
    assert main_text(html + "x") in ("x", "", html + "x")


def test_pages_keep_their_other_columns(spark):
    long = f"<p>{PROSE}</p>" * 20_000
    rows = [(1, "<p>a</p>", "old", 5), (1, "<p>a</p>", "old", 5), (2, None, None, None),
            (None, "", "x", 1), (3, long, "", 2)]
    pages = spark.createDataFrame(rows, "page_id bigint, html string, text string, number int")
    out = extract_main_text(pages)
    assert out.columns == ["page_id", "number", "text"]
    assert sorted(map(tuple, out.collect()), key=str) == sorted([
        (1, 5, "a"), (1, 5, "a"), (2, None, ""), (None, 1, ""),
        (3, 2, "\n".join([PROSE] * 20_000))], key=str)
    assert extract_main_text(pages.limit(0)).collect() == []
