"""Main text of made-up pages."""

from __future__ import annotations

import time

import pytest

from tablewright.llm.page_text import extract_pages, main_text

LONG = "A long paragraph, with words and punctuation. It goes on; nobody stops it, and so it ends here."


@pytest.mark.parametrize(("page", "text"), [
    (None, ""), ("", ""), ("<nav><a href=x>Home</a></nav>", ""), ("plain text only.", "plain text only."),
    (f"<body><nav><ul><li><a>Home</a></ul></nav><article><h1>Title</h1><p><b>{LONG}<br><p>Short &amp; sweet.</p></article>"
     "<footer>&copy; us</footer>", f"Title\n{LONG}\nShort & sweet."),
    (f"<div id=main-text><h2>T</h2><p>{LONG}</p><ul><li>one<li>two</ul></div><div class='side sidebar'><p>{LONG}</p></div>"
     f"<section class=comments><article><p>{LONG}</p></article></section>", f"T\n{LONG}\none\ntwo"),
    (f"<script>var x = '</p>';</script><!-- <p>no</p> --><main><p>{LONG}\n\n a  b</p><form><p>{LONG}</p></form></main>",
     f"{LONG} a b"),
    (f'<html class="js sticky-menu"><body class="has-sidebar"><div class="post no-comments"><p>{LONG}</p></div>', LONG),
    (f'<main><p>See <a href="x"">this</a>. {LONG}</p></main>', f"See this. {LONG}"),
    (f'<main><p>{LONG} <span class="ad">Buy <b>now</b></span> And on.</p><p>End.</p></main>', f"{LONG} And on.\nEnd."),
])
def test_main_text(page, text):
    assert main_text(page) == text


def test_deeply_nested_pages_take_linear_time():
    start = time.process_time()
    assert main_text("".join(f"<div>{k}: {LONG}" for k in range(8_000))).count("\n") == 7_999
    assert time.process_time() - start < 5


def test_pages_keep_their_rows(spark):
    rows = [(1, "u", f"<p>{LONG}</p>"), (1, "u", f"<p>{LONG}</p>"), (None, None, None)]
    result = extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted(r.text for r in result) == ["", LONG, LONG]
