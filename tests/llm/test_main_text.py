"""Test main-text extraction on synthetic HTML pages with various layouts."""

import html
import re

import pytest

from gondola.llm import jobs
from gondola.llm.main_text import extract_main_text, extract_article_text
from gondola.session import small_frame
from tests.llm.corpus import random_text, with_conflicting_columns
from tests.support import data_folder

FIRST = random_text(40, 1)
SECOND = random_text(30, 2)
NOISE = random_text(25, 3)
ARTICLE = f"Title\n{FIRST}\n{SECOND}\nEnd."
BODY = f"<h1>Title</h1><p>{FIRST}</p><p>{SECOND}</p><p>End.</p>"
LINKS = "<ul>" + '<li><a href="/x">Another page of this site</a></li>' * 5 + "</ul>"
LAYOUTS = {
    "declared": f"""<header><h1>Site</h1>{LINKS}</header><main><article>{BODY}</article>
        <section id="comments"><article><p>{NOISE * 9}</p></article></section></main>
        <aside>{NOISE}</aside><form><p>{NOISE}</p></form><footer>{NOISE}</footer>""",
    "named": f"""<div class="cookieBanner">{NOISE}</div><div class="post">{BODY}</div>
        <div class="comment"><p>{NOISE * 9}</p></div><div id="site-footer">{NOISE}</div>""",
    "unnamed": f"""<div>{LINKS}</div><div><p>{NOISE}</p></div><div>{BODY}</div>
        <div><p>{NOISE * 4}</p></div><div>{NOISE}</div>""",
    "interrupted": f"""<div><h1>Title</h1><p>{FIRST}<div class="ad">{NOISE}</div>
        <script>document.write("<p>x</p>")</script><p>{SECOND}</p>{LINKS}<p>End.</div>""",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<td><p>{NOISE}<tr><td>{NOISE}</table>",
    "boxes for paragraphs": f"""<div id="a">{NOISE}</div><div id="b"><h1>Title</h1>
        <div>{FIRST}</div><div>{SECOND}</div><div>End.</div></div><div id="c">{NOISE}</div>""",
    "a box around each paragraph": f"""<div class="text"><div class="post-header"><h1>Title</h1>
        </div><div><p>{FIRST}</div><div><p>{SECOND}</div><div><p>End.</div></div><div>{NOISE}""",
    "teasers as articles": f"""<main><header><h1>Title</h1></header><p>{FIRST}<p>{SECOND}<p>End.
        </main><div><article><h2>More</h2><p>{NOISE}</p></article></div>""",
    "no boxes": f"{LINKS}<h1>Title</h1><p>{FIRST}{LINKS}<p>{SECOND}<p>End.<div>{NOISE}</div>",
    "line breaks": f"<div>{LINKS}</div><div><b>Title</b><br>{FIRST}<br><br>{SECOND}<br>End.</div>",
    "headline apart": f"""<div><h1>Title</h1></div><div><p>{FIRST}<p>{SECOND}<p>End.</div>
        <div><p>{NOISE}</div>""",
    "wrapped": f'<form><div class="with-sidebar"><div>{BODY}</div><nav>{LINKS}</nav></div></form>',
    "article parts": f"""<article><header><h1><a href="/">Title</a></h1></header>
        <div><p>{FIRST}</div><div><blockquote>{SECOND}</blockquote></div><p hidden>{NOISE}</p>
        <ul><li>End.<button>Share</button></ul><footer>{NOISE}</footer></article>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    head = "<!DOCTYPE html><html><head><title>Site</title><style>p{margin:0}</style></head>"
    assert (
        extract_article_text(f"{head}<body>{LAYOUTS[layout]}</body></html>") == ARTICLE
    )


def test_handles_edge_case_html(spark):
    expected = {
        None: "",
        "": "",
        "<div><!-- <p>x</p>": "",
        "<script>never closed <p>x": "",
        "bare  text": "bare text",
        '<P title="a>b">1 < 2 &amp;&#x20;\n w<i>or</i>d &lt;b&gt; &#128512;': "1 < 2 & word <b> 😀",
        "</div></p><p>x<a href='": "x",
        "<p>&#" + "9" * 5000 + ";": "\ufffd",
        "<div>" * 20_000 + "deep": "deep",
        "<p>same" * 30_000: "\n".join(["same"] * 30_000),
        "<div id=a><p>one</p></div><div id=b><p>two</p></div>": "one",
    }
    pages = small_frame(
        spark, [(None, page) for page in expected] * 2, "url string, html string"
    )
    extracted = extract_main_text(
        with_conflicting_columns(pages, "text", "n_chars")
    ).collect()
    assert len(extracted) == 2 * len(expected)
    assert all(
        (row.text, row.n_chars) == (expected[row.html], len(row.text))
        for row in extracted
    )
    assert extract_main_text(pages.limit(0)).count() == 0


def test_extracts_article_element_from_sample_pages(spark):
    data_dir = data_folder("sf0.01")
    pages = jobs.read_table(spark, data_dir, "pages")
    for row in jobs.main_text(spark, data_dir).join(pages, "page_id").collect():
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", row.html)[1]
        )
        lines = (" ".join(html.unescape(block).split()) for block in blocks)
        assert row.text == "\n".join(filter(None, lines))
