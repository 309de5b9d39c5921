"""Template removal on small made-up sites, against the text that each page was built from."""

from __future__ import annotations

import pytest

from tessera.llm.html_text import main_text, read_page

NOTICE = '<div class="box"><p>Sign up for our weekly letter.</p><a href="/join">Join</a></div>'


def texts(spark, pages):
    table = spark.createDataFrame([(i, u, h, "x") for i, (u, h) in enumerate(pages)],
                                  "page_id long, url string, html string, text string")
    return {r.page_id: r.text for r in main_text(table).collect()}


def test_notices_that_come_again_are_deleted(spark):
    with_article = [(f"http://a.org/{n}", f"<body><article><h1>News</h1><p>Story number {n}.</p>{NOTICE}"
                     f"<div><p>Only here: {n}</p></div></article></body>") for n in range(30)]
    without = [(f"http://b.org/{n}", f"<body><div>Menu of b</div><div><p>Tale {n}.</p></div>{NOTICE}</body>")
               for n in range(30)]
    few = [(f"http://c.org/{n}", f"<article><p>Note {n}.</p>{NOTICE}</article>") for n in range(4)]
    found = texts(spark, with_article + without + few)
    assert [found[n] for n in range(30)] == [f"News Story number {n}. Only here: {n}" for n in range(30)]
    assert [found[30 + n] for n in range(30)] == [f"Tale {n}." for n in range(30)]
    assert found[60] == "Note 0. Sign up for our weekly letter. Join"


def test_a_template_on_a_small_part_of_a_large_host(spark):
    pages = [(f"http://a.org/{n}", f"<article><p>Story {n}.</p>{NOTICE if n < 6 else ''}</article>") for n in range(300)]
    assert texts(spark, pages) == {n: f"Story {n}." for n in range(300)}


def test_an_article_under_many_addresses_is_no_template(spark):
    page = "<nav>{0}</nav><article><div><p>The same long story.</p></div></article>"
    found = texts(spark, [(f"http://a.org/?from={n}", page.format(n)) for n in range(20)])
    assert set(found.values()) == {"The same long story."}


@pytest.mark.parametrize("name", ["comment-list", "related-posts", "share-buttons", "ad-slot", "comments"])
def test_side_content_inside_an_article(name):
    assert read_page(f'<article><p>Text</p><div class="{name}">More</div></article>', lambda digest: False) == "Text"


def test_teasers_outside_the_main_element():
    page = "<main><article>Text</article></main><article>Read this next</article>"
    assert read_page(page, lambda digest: False) == "Text"


def test_odd_pages(spark):
    assert texts(spark, [(None, None), ("", ""), ("x", "<div" * 5), ("http://a.org", "<div>" * 3000 + "deep")]) == {
        0: "", 1: "", 2: "", 3: "deep"}
    assert main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
