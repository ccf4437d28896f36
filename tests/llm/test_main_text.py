"""Tests for main text extraction, using synthetic pages in a variety of markup styles."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from blotter.llm.main_text import extract_main_text, extract_page_text
from tests.helpers import table_to_rows
from tests.llm.samples import PAGE_SCHEMA, make_dataframe, with_clashing_columns

FIRST_PARAGRAPH = (
    "The river rose overnight, and by morning the lower town, its market and two bridges were closed. "
    * 3
    + "Go."
)
SECOND_PARAGRAPH = (
    "Engineers, who had warned of this for years, expect the water to fall by Sunday, they said. "
    * 3
    + "Maybe."
)
ARTICLE = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><h2>Next</h2><p>{SECOND_PARAGRAPH}<p>End.</p>"
TEXT = f"Flood {FIRST_PARAGRAPH} Next {SECOND_PARAGRAPH} End."
LINKS = "".join(
    f"<li><a href='/{number}'>Section number {number}</a>" for number in range(30)
)
READER_COMMENT = "I live there, and it is not nearly as bad as they say."


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1></header><nav>{LINKS}</nav>"
        f"<article>{ARTICLE}</article><aside>{FIRST_PARAGRAPH}</aside><footer>x</footer>",
        f"<div class=k1><ul>{LINKS}</ul></div><div class=k2>{ARTICLE}</div>"
        f"<div class=k3><p>Buy now, pay later.</p></div>",
        f"<div id=w><div class=k2>{ARTICLE}</div>"
        f"<div class=k4>{f'<div class=k5><p>{READER_COMMENT}</p></div>' * 4}</div></div>",
        f"<main>{ARTICLE}<section id=userComments>{f'<article><p>{FIRST_PARAGRAPH}</p></article>' * 9}</section></main>",
        f"<table><tr><td class=l><ul>{LINKS}</ul><td class=m>{ARTICLE}<td class=r>Weather: wet.</table>",
        f"<form><div class='page with-sidebar'><div class=story>{ARTICLE}</div>"
        f"<div class=sidebar>{FIRST_PARAGRAPH}</div></div></form>",
        f"<article class=has-comments>{ARTICLE}<div class=ad-slot>{READER_COMMENT}</div>"
        f"<ul>{LINKS}</ul><form>Name?</form></article>",
        f"<p class=cookie-notice>{FIRST_PARAGRAPH}</p><div hidden>{SECOND_PARAGRAPH}</div>"
        f"<div style='display: none'>{FIRST_PARAGRAPH}</div>{ARTICLE}",
        f"<head><title>T</title><style>p {{}}</style>"
        f"<script>write('<p>{FIRST_PARAGRAPH}</p>')</script><!-- <p>x --><div>{ARTICLE}",
        f"<div class=k1><h1>Flood</h1><div>{FIRST_PARAGRAPH}</div><h2 id=related-news>Next</h2><div>{SECOND_PARAGRAPH}</div><div>End.",
        f"<div class=k1><h1>Site</h1></div><div class=k2>{ARTICLE.replace('</h1>', '</h1><div class=k3>')}</div></div>",
        f"<article>{ARTICLE}<ol class=commentlist><li>{FIRST_PARAGRAPH}</ol></article><div id=sitefooter>{SECOND_PARAGRAPH}</div>",
    ],
)
def test_extracts_only_article_text(page):
    assert extract_page_text(page) == TEXT


def test_keeps_lists_quotes_and_tables_adjacent_to_paragraphs():
    blocks = "<ul><li>one<li>two</ul><blockquote><p>three</blockquote><table><tr><td>4<td>5</table><pre> 6\n7</pre>"
    page = f"<div class=k1><p>{FIRST_PARAGRAPH}{blocks}</div><div class=k2>Hi.</div>"
    assert extract_page_text(page) == f"{FIRST_PARAGRAPH} one two three 4 5 6 7"


def test_joins_inline_elements_and_decodes_character_references():
    page = "<p> a<b>b</b> <a href=x>c</a>&amp;d&#x21;<br>e&nbsp;\n f<script>x</script>g &lt;p&gt; 1 < 2 </p>"
    assert extract_page_text(page) == "ab c&d! e fg <p> 1 < 2"


@pytest.mark.parametrize(
    "page",
    [
        "",
        "<html></html>",
        f"<nav>Home</nav><ul>{LINKS}</ul><footer>{FIRST_PARAGRAPH}</footer>",
    ],
)
def test_page_without_main_content_returns_empty_text(page):
    assert extract_page_text(page) == ""


@pytest.mark.parametrize("opener", ["<a ", "</", "<!--", "<!-- >", "<?"])
def test_drops_unterminated_markup_in_one_pass(opener):
    assert extract_page_text("<p>Cut off" + opener * 200_000) == "Cut off"


def test_handles_deep_nesting_and_oversized_character_references():
    assert (
        extract_page_text(
            "<div><b>" * 20_000 + "deep &#" + "9" * 5000 + ";" + "</i>" * 20_000
        )
        == "deep \ufffd"
    )


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <li> <td> <tr> </b> <b> <svg> </svg> <![ <!-- < & x.".split()
        )
    )
)
def test_normalizes_whitespace_in_malformed_html(fragments):
    text = extract_page_text(" ".join(fragments))
    assert text == " ".join(text.split())


def test_processes_rows_with_null_or_duplicate_ids_independently(spark):
    pages_df = with_clashing_columns(
        make_dataframe(
            spark,
            [(None, None, "é😀"), (1, "u", "<p>a"), (1, "u", "<p>a")],
            PAGE_SCHEMA,
        )
    )
    extracted_df = extract_main_text(
        pages_df.withColumn("text", pages_df.page_id)
    ).select("page_id", "text", "n_chars", "id")
    assert table_to_rows(extracted_df) == [
        (None, "é😀", 2, "mine"),
        (1, "a", 1, "mine"),
        (1, "a", 1, "mine"),
    ]
