"""Tests for main text extraction from synthetic HTML pages with various layouts."""

import re
from html import unescape

import pytest

from martwright.llm.html_extraction import extract_main_text, extract_page_text
from martwright.llm.queries import page_main_texts, read_table
from tests.llm.corpora import LONG_TEXT, index_by_id, documents, make_prose

FIRST, SECOND, THIRD = (make_prose(seed, 70) for seed in range(3))
ARTICLE = f"Title {FIRST} {SECOND} Yes. {THIRD}"
BODY = f"<p>{FIRST}</p><p>{SECOND}</p><p>Yes.</p><p>{THIRD}</p>"
MENU = "<ul>" + "<li><a href='/'>Section, one</a>" * 9 + "</ul>"
COOKIE_NOTICE = "We use biscuits. Accept them, please."
READER_COMMENTS = "".join(
    f"<div><b>Reader</b><p>{make_prose(seed, 30)}</p></div>" for seed in range(10, 14)
)

LAYOUTS = {
    "semantic tags": f"""<header><h1>Site</h1>{MENU}</header><main><article><header><h1>Title</h1>
        </header><div class=body>{BODY}</div><footer>{COOKIE_NOTICE}</footer></article></main>
        <aside><p>{make_prose(5, 300)}</p></aside><form><p>{COOKIE_NOTICE}</p></form>""",
    "named boxes": f"""<div class="page has-sidebar"><div id=cookieBar>{COOKIE_NOTICE}</div>
        <div class=post><h1>Title</h1><div class=text>{BODY}
        <div class="ad ad-2">{COOKIE_NOTICE}</div></div></div>
        <div id=comments>{READER_COMMENTS * 9}</div></div>""",
    "meaningless names": f"""<div class=qx>{MENU}</div><div class=zt><p>{COOKIE_NOTICE}</p></div>
        <div class=wv><h1>Title</h1>{BODY}{MENU}</div><div class=kj>{READER_COMMENTS}</div>""",
    "no names": f"<div>{MENU}</div><div><h1>Title</h1>{BODY}</div><div><p>{COOKIE_NOTICE}</p></div>",
    "table": f"""<table><tr><td>{MENU}<td><h1>Title</h1>{BODY}<tr><td>{COOKIE_NOTICE}</table>""",
    "inside a form": f"<form><nav>{MENU}</nav><div><h1>Title</h1>{BODY}</div></form>",
    "boxes for paragraphs": f"""<div class=story><h1>Title</h1>{BODY.replace("p>", "div>")}</div>
        <div class=end>{COOKIE_NOTICE}</div>""",
    "unclosed tags": f"<article><h1>Title</h1><p><b>{FIRST}<br><p>{SECOND}<p>Yes.<p><i>{THIRD}",
    "lists and quotations": f"""<div class=story><h1>Title</h1><p>{FIRST}</p><blockquote><p>{SECOND}
        </p></blockquote><ul><li>Yes.</ul><p>{THIRD}</p></div><p>{COOKIE_NOTICE}</p>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    head = "<head><title>Site</title><style>p{}</style><script>var t='</p>';</script></head>"
    assert (
        extract_page_text(
            f"<!DOCTYPE html><html>{head}<body><!-- x -->{LAYOUTS[layout]}"
        )
        == ARTICLE
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p> a &amp;lt; b&#33;\n\t c&nbsp;d </p>", "a &lt; b! c d"),
        ("<p>un<b>bro</b><a href=x>ken</a> words<br>next</p>", "unbroken words next"),
        ("<p>seen<span hidden>not</span><i style='display: none'>not</i></p>", "seen"),
        ("<nav>Home</nav><footer>All ours.</footer>", ""),
        ("<p>1 < 2 <![odd]></p></div></p><b", "1 < 2"),
        ("<div>" * 5_000 + "deep", "deep"),
        ("<div class=a>Same.</div><div class=b>Tied.</div>", "Same. Tied."),
    ],
    ids=["references", "inline", "hidden", "only furniture", "broken", "deep", "tie"],
)
def test_decodes_text_and_normalizes_whitespace(html, text):
    assert extract_page_text(html) == text


def test_handles_edge_cases_and_empty_input(spark):
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", f"<p>{LONG_TEXT}"),
        *[(None, "u", "<p>🎁")] * 2,
    ]
    pages = documents(spark, rows, "page_id bigint, url string, html string")
    extracted = extract_main_text(pages.withColumn("text", pages["url"])).collect()
    assert sorted((row.n_chars, row.text) for row in extracted) == [
        (len(text), text) for text in ("", "", "🎁", "🎁", LONG_TEXT)
    ]
    assert extract_main_text(pages.limit(0)).isEmpty()


def test_extracts_article_elements_from_sample_pages(spark, small_dir):
    extracted = index_by_id(page_main_texts(spark, small_dir), "page_id")
    for page in read_table(spark, small_dir, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        expected = " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())
        assert extracted.pop(page.page_id) == (
            page.page_id,
            page.url,
            expected,
            len(expected),
        )
    assert not extracted
