"""Tests that the full article is extracted without boilerplate across page layouts. All pages are synthetic."""

import re
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from spend_ledger.llm.html import extract_main_text
from spend_ledger.llm.html.extraction import main_text
from spend_ledger.llm.queries import page_texts, read_table
from tests.llm.support import generate_text
from tests.support import by, make_dataframe, records

ONE, TWO, THREE, NOISE = (generate_text(seed, 60, line_words=99) for seed in range(4))
TITLE = "A title"
SHORT = "Short, but it is the story, really."
BODY = f"<p>{ONE}</p><p>Ok.</p><p>{TWO}</p><p>{THREE}</p>"
ARTICLE = f"{TITLE} {ONE} Ok. {TWO} {THREE}"
MENU = "<ul>" + "<li><a href='/a'>Some other page of this site</a>" * 8 + "</ul>"
COMMENTS = f"<article><p>{NOISE}</p></article>" * 30

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{MENU}</nav>
        <main><article><header><h1>{TITLE}</h1></header>{BODY}
        <footer>{NOISE}</footer></article><section id="comments">{COMMENTS}</section></main><aside>{NOISE}</aside>""",
    "named boxes": f"""<div class="page has-sidebar"><div id="header">{NOISE}</div><div class="cookieBar">{NOISE}</div>
        <div class="post"><h1>{TITLE}</h1><div class="entry">{BODY}</div><div class="ad-slot">{NOISE}</div></div>
        <div class="sidebar"><p>{NOISE}</p></div><div class="comment-list">{COMMENTS}</div></div>""",
    "unnamed boxes": f"""<div>{MENU}</div><div><h1>{TITLE}</h1>{BODY}<div>{MENU}</div></div>
        <div>All rights reserved.</div>""",
    "titled frame": f"<div class='left-sidebar'><div>{MENU}</div><div><h1>{TITLE}</h1>{BODY}</div></div>",
    "header beside the text": f"<main><header><h1>{TITLE}</h1></header><div>{BODY}</div></main>",
    "table": f"""<table><tr><td>{MENU}<td><b>{TITLE}</b><br>{ONE}<br><br>Ok.<br>{TWO}<hr>{THREE}
        <tr><td>All rights reserved.</table>""",
    "sections": f"""<div>{MENU}</div><div><h1>{TITLE}</h1><section><div><p>{ONE}</p></div></section>
        <section><p>Ok.</p></section><section><div><p>{TWO}</p><p>{THREE}</p></div></section></div>""",
    "split by an advert": f"""<h1>{TITLE}</h1><div class="part"><p>{ONE}<p>Ok.<p>{TWO}</div>
        <div class="advert">{NOISE}</div><div class="part"><p>{THREE}</div>""",
    "form around the page": f"""<form><div>{MENU}</div><div><h1>{TITLE}</h1>{BODY}</div></form>""",
    "suspect wrapper": f"<div class='sidebar-layout'><article><h1>{TITLE}</h1>{BODY}</article><div>{NOISE}</div></div>",
    "suspect wrapper and a teaser": f"""<div class="sidebar-layout"><article><h1>{TITLE}</h1>{BODY}</article></div>
        <footer><article><h2>Next</h2><p>{SHORT}</p></article></footer>""",
    "article named for its state": f"""<article class="post comments-open"><header><h1>{TITLE}</h1></header>{BODY}
        <div class="comments"><p>{NOISE}</p></div></article>""",
    "page named for its state": f"""<div class="cookies-accepted"><div>{MENU}</div>
        <main><h1>{TITLE}</h1>{BODY}</main><div class="related"><p>{NOISE}</p></div></div>""",
    "headline in a teaser": f"""<div><h2>{TITLE}</h2>{BODY}</div>
        <div class="related"><article><h1>Next</h1><p>{NOISE}</p></article></div>""",
    "headline over the comments": f"""<div><h2>{TITLE}</h2>{BODY}</div>
        <section id="comments"><h1>Comments</h1>{COMMENTS}</section>""",
    "headline over the comments in main": f"""<main><div><h2>{TITLE}</h2>{BODY}</div>
        <section id="comments"><h1>Comments</h1>{COMMENTS}</section></main>""",
    "lists and quotes": f"""<article><h2 id="comments-on-it">{TITLE}</h2><blockquote>{ONE}</blockquote>
        <ul><li>Ok.<li>{TWO}</ul><pre>{THREE}</pre></article>""",
    "furniture within": f"""<article><h1>{TITLE}</h1><script>let a = "</p><p>" < 1</script><!-- <p>no</p> -->{BODY}
        <form><p>{NOISE}</p></form><p hidden>{NOISE}</p><p style="display: none">no</p><button>Like</button>
        <svg><title>icon</title><path d="M0"/></svg><style>p {{}}</style></article>""",
    "unclosed": f"<ARTICLE title='a > b'><h1>{TITLE}<P><b>{ONE}<br><p>Ok.</i></div><p>{TWO}<p>{THREE}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert (
        main_text(
            f"<!DOCTYPE html><html><head><title>Site</title></head><body>{LAYOUTS[layout]}"
        )
        == ARTICLE
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p> a\n\tb&nbsp;&amp;lt; &#233;&#x1F600; 1 < 2 </p>", "a b &lt; é😀 1 < 2"),
        (
            "<p>un<b>bro</b>ken, with <a href=/x>a link</a>.</p>",
            "unbroken, with a link.",
        ),
        (f"<p>&#{'9' * 5_000}; &#{'0' * 5_000}65;</p>", "\ufffd A"),
        (
            f"<nav>{MENU}</nav><div class=ad>{NOISE}</div><article><p>Hi</p></article>",
            "Hi",
        ),
        (f"<div>{MENU}</div><div class=ad>{NOISE}</div><footer>{NOISE}</footer>", ""),
        (f"<div>Buy now, and save a lot today.</div><div><p>{SHORT}</div>", SHORT),
        ("no markup at all", "no markup at all"),
        ("<p>cut off <a href='x", "cut off"),
    ],
    ids=[
        "references",
        "inline",
        "huge references",
        "tiny article",
        "no article",
        "short",
        "plain text",
        "cut off",
    ],
)
def test_handles_markup_edge_cases(html, text):
    assert main_text(html) == text


def test_preserves_comments_in_highlighted_code():
    code = '<span aria-hidden="true">7</span>x = 1 <span class="token comment"># the start</span>'
    page = f'<article><pre><code>{code}</code></pre><p>Done.<span class="comment-count">3</span></p></article>'
    assert main_text(page) == "x = 1 # the start Done."


def test_handles_very_long_and_deeply_nested_pages():
    assert main_text(f"<p>{ONE}</p>" * 10_000) == " ".join([ONE] * 10_000)
    assert main_text("<div>" * 50_000 + ONE) == ONE
    assert main_text("<font>a " * 50_000 + "</i>" * 50_000) == " ".join("a" * 50_000)
    assert main_text("<a b='" * 100_000) == main_text("<!--" * 100_000) == ""


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            re.findall(
                "<[^<>]*>|[<>&]|Ok", "".join(LAYOUTS.values()) + "</body><td></li>"
            )
        )
    )
)
def test_handles_arbitrary_markup(fragments):
    text = main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_handles_null_pages_duplicate_rows_and_column_name_collisions(spark):
    pages_df = make_dataframe(
        spark, [{"html": html} for html in (None, "", "<p>a", "<p>a")], "html string"
    )
    assert [
        row["text"]
        for row in records(extract_main_text(pages_df.withColumn("text", lit(7))))
    ] == ["", "", "a", "a"]


def test_extracted_text_matches_article_element_for_all_pages(spark, sample_dir):
    actual = by("page_id", page_texts(spark, sample_dir))
    for page_id, html in by(
        "page_id", read_table(spark, sample_dir, "pages"), "html"
    ).items():
        article_html = html.partition("<article>")[2].partition("</article>")[0]
        expected_text = " ".join(unescape(re.sub("<[^>]*>", " ", article_html)).split())
        assert (actual[page_id]["text"], actual[page_id]["n_chars"]) == (
            expected_text,
            len(expected_text),
        )
