"""Main text of small pages written for the tests."""

from __future__ import annotations

import pytest

from starling.llm.main_text import extract_main_text, main_text

BODY = "<p>The ferry leaves at dawn and returns after dark.</p><p>Take a warm coat with you.</p>"
TEXT = "The ferry leaves at dawn and returns after dark.\n\nTake a warm coat with you."


@pytest.mark.parametrize("page", [
    "<div class='content has-sidebar'>{}</div>",
    "<article class='post social-science'>{}</article>",
    "<div class='post no-comments'>{}</div>",
    "<div class='header-image menu'><main>{}</main></div>",
    "<form id='page'><article>{}</article></form>",
    "<div><div>{}</div></div>",
    "<table><tr><td>{}</td></tr></table>",
])
def test_articles_stay_whatever_surrounds_them(page):
    assert main_text(f"<html><body>{page.format(BODY)}</body></html>") == TEXT


@pytest.mark.parametrize("part", [
    "<div class='left-sidebar'>{}</div>", "<ul id='main-menu'><li>{}</li></ul>",
    "<div class='comment-list'>{}</div>", "<article class='comment'>{}</article>",
    "<div role='navigation'>{}</div>", "<div class='ad'>{}</div>", "<aside>{}</aside>",
    "<form>{}</form>", "<footer>{}</footer>", "<header>{}</header>",
    "<div class='site-header'>{}</div>", "<div class='cookie-notice'>{}</div>",
    "<section class='related-posts'>{}</section>", "<script>{}</script>",
])
def test_parts_around_the_article_go(part):
    other = part.format("<p>Something else that readers did not come for.</p>")
    assert main_text(f"<body>{other}<div class='text-body'>{BODY}</div></body>") == TEXT
    assert main_text(f"<body><div class='text-body'>{BODY}</div>{other}</body>") == TEXT
    assert main_text(f"<body>{other}</body>") == ""


def test_a_title_named_like_a_site_header_stays():
    page = f"<body><article><h1 class='page-header'>Ferries</h1>{BODY}</article></body>"
    assert main_text(page) == f"Ferries\n\n{TEXT}"
    page = f"<body><div><div class='entry-header'><h1>Ferries</h1></div>{BODY}</div></body>"
    assert main_text(page) == f"Ferries\n\n{TEXT}"


def test_no_pages_give_no_rows(spark):
    none = spark.createDataFrame([], "page_id bigint, url string, html string, text string")
    found = extract_main_text(none)
    assert found.count() == 0 and found.columns == ["page_id", "url", "text", "n_chars"]
