"""Main text of pages made up for the tests."""

import pytest

from tidelake.llm import page_text

LONG = "Long enough sentences stand here, so that this block has as many words as blocks of articles have, and it goes on for a while."
NAV = "<nav><a href=/>Home</a><a href=/b>News</a></nav>"


@pytest.mark.parametrize(("page", "kept"), [
    # No tag marks the article: words and links of a block and its neighbours tell.
    (f"{NAV}<div><h1>A short headline</h1><p>{LONG}</p><p>{LONG}</p></div><footer>us</footer>", ["A short headline", LONG, LONG]),
    (f"<div><h1>Head</h1><p>{LONG}</p><p>A short one.</p><p>{LONG}</p><h2>Next</h2><p>{LONG}</p></div><div>Copyright us</div>",
     ["Head", LONG, "A short one.", LONG, "Next", LONG]),
    (f"<div><h1>Head</h1><p>{LONG}</p><ul><li><a href=/1>Another story about something else</a><li><a href=/2>Ten things about cats</a></ul></div>", ["Head", LONG]),
    ("<div><a href=/1>Story one</a></div><p>A teaser of more than a dozen words that is there to lure people in.</p><div><a href=/2>Story two</a></div>", []),
    # A class name that only sounds like a part of a page.
    (f'<article><p>{LONG}</p><div class="share-price"><p>Shares fell.</p></div><div class="share-buttons">Tell others</div></article>', [LONG, "Shares fell."]),
    # Comments in a plain section, and a word about comments in an article.
    (f"<article><h1>Head</h1><p>{LONG}</p></article><section><h2>3 Comments</h2><p>{LONG}</p><p>{LONG}</p></section>", ["Head", LONG]),
    (f"<article><h1>Comments on the budget</h1><p>{LONG}</p><p>Comments</p><p>{LONG}</p></article>", ["Comments on the budget", LONG, "Comments", LONG]),
])
def test_main_text_of_varied_pages(page, kept):
    assert page_text.main_text(page) == "\n\n".join(kept)


def test_the_tree_asks_for_links_and_neighbours():
    def asked(tree):
        return {page_text.FEATURES[tree[0]], *asked(tree[2]), *asked(tree[3])} if isinstance(tree, tuple) else set()

    assert {"words", "links", "words_after", "links_before"} <= asked(page_text.default_tree())


def test_tables_of_any_kind(spark):
    page = f"<article>{LONG}</article>"
    rows = [(1, None, "x"), (2, "", "x"), (3, page, "x"), (3, page, "x"), (None, "<p><a href=/>x</a>" * 100_000 + page, None)]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    found = page_text.with_main_text(pages)
    assert found.columns == ["page_id", "text"]
    assert [tuple(r) for r in found.collect()] == [(1, ""), (2, ""), (3, LONG), (3, LONG), (None, LONG)]
    assert page_text.with_main_text(pages.limit(0)).isEmpty()
