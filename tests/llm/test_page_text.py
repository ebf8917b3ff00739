"""Main text of made-up pages."""

import pytest

from tillfeed.llm.html_text import page_text

LONG = "A long sentence of the story, with commas, goes on for a while; then it ends. " * 4
MENU = "<div><ul><li><a href=/a>Home</a><li><a href=/b>Shop</a><li><a href=/c>About us</a></ul></div>"


def lines(*texts):
    return "\n".join(t.strip() for t in texts)


@pytest.mark.parametrize("page, text", [
    (f"{MENU}<div><h1>Title</h1><div><p>{LONG}<p>{LONG}</div></div><div>All rights reserved</div>", lines("Title", LONG, LONG)),
    (f"{MENU}<div><h2>One</h2><p>{LONG}</div><div><h2>Two</h2><p>Short, but told.</div>", lines("One", LONG, "Two", "Short, but told.")),
    (f"<article><p>{LONG}<ul><li><a>Source A</a><li><a>Source B</a><li><a>Source C</a></ul></article>",
     lines(LONG, "Source A", "Source B", "Source C")),
    (f"<article><p>{LONG}<p class=related-work>Others did so too.<div class=related-posts>More to read</div></article>",
     lines(LONG, "Others did so too.")),
    (f"{MENU}<article><p>{LONG}</article><article><p>Second one.</article>", lines(LONG, "Second one.")),
], ids=["title outside", "short section", "list of links", "related work", "two articles"])
def test_whole_articles_are_kept(page, text):
    assert page_text(f"<html><body>{page}</body></html>") == text


def test_the_threshold_decides_which_paths_are_content():
    page = f"<body>{MENU}<div><p>{LONG}</p></div></body>"
    assert page_text(page) == LONG.strip()
    assert page_text(page, threshold=0) == lines("Home", "Shop", "About us", LONG)
