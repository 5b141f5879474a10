"""Tests for main-text extraction on synthetic HTML pages with various layouts."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stallbook.llm.html_text import (
    extract_main_text,
    main_text,
    smooth,
    find_content_threshold,
)
from tests.llm.builders import LONG_TEXT, generate_text, table

ONE = generate_text(1, 60)
TWO = generate_text(2, 50)
NOISE = generate_text(3, 25)
STORY = f"<h1>Title</h1><p>{ONE}</p><p>Short.</p><p>{TWO}</p><p>End.</p>"
EXPECTED = f"Title\n{ONE}\nShort.\n{TWO}\nEnd."
MENU = "<ul>" + "<li><a href='/x'>Section</a>" * 6 + "</ul>"
COMMENTS = f"<div><b>reader</b><p>{generate_text(4, 90)}</p></div>" * 3
SOUP_TAGS = "p div a li td nav main h1 svg br".split()

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1><nav>{MENU}</nav></header><article>{STORY}</article>"
    f"<aside><p>{NOISE}</p></aside><footer>{NOISE}</footer>",
    "named": f"<div class='cookieBar'>{NOISE}</div><div id='page' class='has-sidebar'><div class='post'>{STORY}</div>"
    f"<div id='comments'>{COMMENTS}</div></div>",
    "unnamed": f"<div>{MENU}</div><div>{NOISE}</div><div><div>{STORY}</div><div>{COMMENTS}</div></div><div>(c) x</div>",
    "table": f"<table><tr><td>{MENU}<td>{STORY}<td>{MENU}<tr><td>(c) someone</table>",
    "form around the page": f"<form><div class='menu'>{MENU}</div><div>{STORY}</div></form>",
    "bare": f"<div>Site</div>{STORY}<div>(c) someone</div>",
    "sections": f"<div><h1>Title</h1><section><p>{ONE}<p>Short.</section><div class='ad'>{NOISE}</div>"
    f"<section><p>{TWO}<p>End.</section></div><div>{NOISE}</div>",
    "headline apart": f"<div><h1>Title</h1><div><p>{ONE}<p>Short.<p>{TWO}<p>End.</div></div><div>{NOISE}</div>",
    "furniture inside": f"<main><article><header><h1>Title</h1><p>by someone</p></header><p>{ONE}"
    f"<span class='sponsored'>Buy</span></p><script>var end='</p>'</script><p hidden>{NOISE}</p><p>Short.</p>{MENU}"
    f"<form><p>{NOISE}<button>Send</button></form><p>{TWO}<!-- note --></p><p>End.</p>"
    f"<section class='comments'><article>{COMMENTS}</article></section></article></main>",
    "unclosed": f"<nav>{MENU}</nav><article><h1>Title</h2><p><b>{ONE}<br><p>Short.</i></span><p>{TWO}<p>End.",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_including_short_lines(layout):
    assert (
        main_text(
            f"<html><head><title>Site</title><style>p{{}}</style></head><body>{LAYOUTS[layout]}"
        )
        == EXPECTED
    )


def test_prefers_high_text_density_without_markup_hints():
    tag_heavy_html = "".join(
        f"<p><i>{generate_text(n, 1)}</i> <b>{generate_text(n, 1)}</b> <i><b>x</b></i></p>"
        for n in range(200)
    )
    assert (
        main_text(f"<div>{tag_heavy_html}</div><div><p>{ONE}<p>{TWO}</div>")
        == f"{ONE}\n{TWO}"
    )


def test_decodes_entities_and_collapses_whitespace():
    html = "<article><p> a &amp;\n\tb&#33; un<em>bro</em>ken <a href='x'>link</a> &lt;p&gt;</p><ul><li>one<li>two</ul>"
    assert main_text(html) == "a & b! unbroken link <p>\none\ntwo"


def test_smoothing_raises_short_line_between_long_lines_above_threshold():
    smoothed = smooth(np.array([1, 1, 1, 1, 1, 300, 2, 300, 1, 1, 1, 1, 1.0]), sigma=1)
    assert (
        smoothed[6]
        > find_content_threshold(smoothed)
        > max(smoothed[:3].max(), smoothed[-3:].max())
    )


def test_handles_deep_nesting_and_oversized_character_references():
    assert main_text("<div>" * 20_000 + f"{ONE} &#{'9' * 5000};") == f"{ONE} �"


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.builds(
            "<{}{}>".format, st.sampled_from(["", "/"]), st.sampled_from(SOUP_TAGS)
        )
        | st.sampled_from(
            [
                "words ",
                ONE,
                "<a href>",
                "<p hidden>",
                "<article>",
                "<![x",
                "<!--",
                "<",
                "&#x",
                "<div/>",
            ]
        )
    )
)
def test_malformed_html_yields_trimmed_nonempty_lines(fragments):
    text = main_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_returns_one_row_per_page(spark):
    rows = [
        (None, "old"),
        ("", "old"),
        (f"<nav>{MENU}</nav>", None),
        *[(f"<p>{LONG_TEXT} 🙂", "old")] * 2,
    ]
    pages_df = table(spark, rows, html=pa.string(), text=pa.string()).coalesce(1)
    assert [row.n_chars for row in extract_main_text(pages_df).collect()] == [
        0,
        0,
        0,
        *[len(LONG_TEXT) + 2] * 2,
    ]
    assert extract_main_text(pages_df.limit(0)).collect() == []
