"""Main text of pages without an article element, and of odd pages. All pages are made up."""

import time

from chanmart.llm.html_text import main_text, page_texts

STORY = "A long paragraph of the story that tells what happened and why it matters to all readers. " * 3
MENU = "<div><ul><li><a href=a>Home</a><li><a href=b>News</a><li><a href=c>Shop</a></ul></div>"


def test_title_and_closing_lines_beside_the_text_are_kept():
    page = f"<body>{MENU}<div id=content><h1>Title</h1><p>1 May</p><div class=entry><p>{STORY}<p>{STORY}</div><p>The end.</p></div><div>© 2024 Shop.</div></body>"
    assert main_text(page).split("\n") == ["Title", "1 May", STORY.strip(), STORY.strip(), "The end."]


def test_a_form_around_the_whole_page_does_not_hide_it():
    page = f"<body><form id=aspnet><input type=hidden>{MENU}<div><h1>Title</h1><p>{STORY}<p>{STORY}</div></form><form><label>Your mail address</label><input></form></body>"
    assert main_text(page).split("\n") == ["Title", STORY.strip(), STORY.strip()]


def test_many_open_elements_take_little_time():
    start = time.perf_counter()
    assert main_text("<div>Yes." * 8000).count("Yes.") == 8000
    assert time.perf_counter() - start < 5


def test_table_of_odd_pages(spark):
    rows = [(1, None), (2, ""), (3, "<p>"), (4, f"<main><p>{STORY}</main>"), (4, f"<main><p>{STORY}</main>"), (None, "a &amp; b &#x263A;")]
    pages = spark.createDataFrame([(i, "u", html, "clash") for i, html in rows], "page_id long, url string, html string, text string")
    found = sorted((r.page_id or 0, r.text, r.n_chars) for r in page_texts(pages).collect())
    assert found == [(0, "a & b ☺", 7), (1, "", 0), (2, "", 0), (3, "", 0)] + [(4, STORY.strip(), len(STORY.strip()))] * 2
    assert page_texts(pages.limit(0)).count() == 0
