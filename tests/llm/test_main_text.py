"""Main text of pages: made-up pages with known articles, and what must never get in."""

from __future__ import annotations

import pytest

from marketlane.llm.main_text import extract_main_text, main_text, page_texts

PROSE = "The committee met on Tuesday and agreed, after a long debate, to open the second hall &amp; both yards."
PLAIN = PROSE.replace("&amp;", "&")


@pytest.mark.parametrize(
    "page, text",
    [
        (None, ""),
        ("", ""),
        ("   \n ", ""),
        (f"<nav><a href='/'>Home</a></nav><article><h1>Hall</h1><p>{PROSE}</p></article><footer>Imprint</footer>", f"Hall\n\n{PLAIN}"),
        (f"<article><p>{PROSE}<p>a\n  b&nbsp;c<br>d</article>", f"{PLAIN}\n\na b c d"),
        (f"<article><p>{PROSE}</p><script>var x = '<p>no</p>';</script><style>p{{}}</style><p>Yes.</p></article>", f"{PLAIN}\n\nYes."),
        (f"<article><p>{PROSE}</p></article><div class='comments'><p>{PROSE}</p></div>", PLAIN),
        (f"<main><p>{PROSE}</p><form><p>Send us your mail address today</p></form></main>", PLAIN),
        (f"<div class='content-sidebar-wrap'><main><p>{PROSE}</p></main><div class='sidebar'><p>{PROSE}</p></div></div>", PLAIN),
        (f"<div id='sidebar-layout'><article><p>{PROSE}</p><div class='comments'><article><p>{PROSE}</p></article></div></article></div>", PLAIN),
        (f"<div class='has-sidebar no-comments'><div class='post'><p>{PROSE}</p></div></div>", PLAIN),
        (f"<article><p>{PROSE}</p></article><div role='dialog'><article><p>{PROSE}</p></article></div>", PLAIN),
        (f"<article><!-- <p>hidden</p> --><p>{PROSE}</p></article>", PLAIN),
    ],
)
def test_pages(page, text):
    assert main_text(page) == text


def test_sample_pages_hold_no_markup(spark, small_dir):
    rows = page_texts(spark, small_dir).collect()
    assert len(rows) == spark.read.parquet(f"{small_dir}/pages.parquet").count()
    assert all(row.n_chars == len(row.text) for row in rows)
    assert sum(row.n_chars > 0 for row in rows) > 0.9 * len(rows)
    assert not any("track(" in row.text or "</p>" in row.text for row in rows)


def test_odd_rows(spark):
    rows = [(1, None, None, "t"), (None, "u", PROSE, "t"), (1, None, None, "t"), (2, "u", "<div>" * 50_000 + PROSE, "t"), (3, "u", "<" * 100_000, "t")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = extract_main_text(pages)
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    assert [row.text for row in found.collect()][:4] == ["", PLAIN, "", PLAIN]
    assert extract_main_text(pages.limit(0)).count() == 0
