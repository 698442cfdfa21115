"""Tests for main text extraction. The HTML pages defined here are synthetic."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from stageloom.llm import queries
from stageloom.llm.html_text import extract_main_text, extract_article
from tests.llm.samples import (
    corpus_dir,
    read_corpus_table,
    create_documents_df,
    preserves_other_columns,
    generate_prose,
)

ONE, TWO, THREE, NOISE = (
    " ".join(generate_prose(seed, 40).split()) + "." for seed in range(4)
)
LINKS = "".join(f'<li><a href="/{n}">{generate_prose(n, 6)}</a>' for n in range(30))

PAGES = {
    "furniture around an article": (
        f"<header><h1>Site</h1></header><nav><ul>{LINKS}</ul></nav>"
        f'<div class="cookie-notice">{NOISE}</div><main><article><h1>Title</h1><p>{ONE}</p>'
        f'<div class="adSlot">{NOISE}</div><form><p>{NOISE}</p></form><p>{TWO}</p>'
        f'<section id="comments">{f"<p>{NOISE}</p>" * 20}</section></article>'
        f"<aside><p>{NOISE}</p></aside></main><footer>{NOISE}</footer>",
        ["Title", ONE, TWO],
    ),
    "no telling names": (
        f"<div><ul>{LINKS}</ul></div><div><div><p>{ONE}<p>{TWO}</div><div>Hello</div></div>"
        f"<div>{f'<p><a href=x>{NOISE}</a></p>' * 9}</div>",
        [ONE, TWO],
    ),
    "siblings of the best container": (
        f"<h2>Title</h2><div><p>{ONE}</p><p>{TWO}</p><p>{ONE}</p></div><div><ul>{LINKS}</ul></div>"
        f"<div><p>{THREE}</p></div><p>{TWO}</p><div>Print</div>",
        ["Title", ONE, TWO, ONE, THREE, TWO],
    ),
    "layout table": (
        f"<table><tr><td><ul>{LINKS}</ul><td>{ONE}<br><br>{TWO}<br>{THREE}</table>",
        [ONE, f"{TWO} {THREE}"],
    ),
    "short blocks, lists and sections stay": (
        f'<div class="has-sidebar"><article><section><p>{ONE}<p>{TWO}</section><h2>A</h2>'
        "<ul><li>b<li>see <a href=x>c</a> too</ul><blockquote><p>d</blockquote><pre>e\n  f</pre>"
        "<table><tr><td>g<td>h</table></article></div>",
        [ONE, TWO, "A", "b", "see c too", "d", "e f", "g", "h"],
    ),
    "references, inline markup and hidden parts": (
        "<title>x</title><style>p{}</style><p> a&amp;b &lt;i&gt;\n&eacute;&#x41;<b>c</b>d<!-- e -->"
        '<script>var s = "</p>";</script><span hidden>f</span><i style="DISPLAY: none">g</i></p>',
        ["a&b <i> éAcd"],
    ),
    "the whole page inside a form": (
        f"<form><nav>{LINKS}</nav><div><p>{ONE}</p><p>{TWO}</p></div><button>Go</button></form>",
        [ONE, TWO],
    ),
    "a wrapper with a misleading name": (
        f'<div class="content sidebar-left"><p>{ONE}<p>{TWO}<div class="sidebar">{NOISE}</div>',
        [ONE, TWO],
    ),
    "a headline in the article's own header": (
        '<header><h1>Site</h1></header><article><header class="entry-header"><h1><span>Title</span>'
        f'</h1><p>Posted today</p></header><p>{ONE}<header class="promo"><h2>Buy</h2></header>',
        ["Title", ONE],
    ),
    "topics that sound like furniture": (
        f'<div>Skip</div><article class="post tag-social category-advertising"><p>{ONE}</article>',
        [ONE],
    ),
    "a heading's anchor and a listing's colours": (
        f'<article><h2 id="related-work">Related work</h2><p>{ONE}'
        '<pre>x = 1 <span class="comment"># why</span></pre></article>',
        ["Related work", ONE, "x = 1 # why"],
    ),
    "stray end tags": (
        "<article><p>a</br>b<br/>c</p>d</p>e</article>",
        ["a b c", "d", "e"],
    ),
    "endless references": (f"<p>&#{'1' * 5000}; &#{'0' * 5000}65;</p>", ["\ufffd A"]),
    "an endless class": (f'<p class="{"a-" * 200_000}">{ONE}</p>', [ONE]),
    "only a form": ("<form><p>Please sign in.</p><input></form>", []),
    "only furniture": (f"<nav>{LINKS}</nav><footer>{NOISE}</footer>", []),
    "no markup": ("just  text", ["just text"]),
    "broken markup": (f"</div><![odd]><p><b>{ONE}</i><p>{TWO}</span>", [ONE, TWO]),
    "formatting across blocks": (f"<b><p>{ONE}</b> {TWO}</p>", [f"{ONE} {TWO}"]),
    "deep nesting": ("<div><span>" * 20_000 + ONE, [ONE]),
}


@pytest.mark.parametrize("name", PAGES)
def test_extracts_expected_blocks(name):
    page, expected_blocks = PAGES[name]
    assert extract_article(page) == "\n\n".join(expected_blocks)


_HTML_FRAGMENTS = (
    "<p> </p> <div> </div> <a> </a> <li> <td> <nav> <form> <article> <h1> </h2> <br> <p/> "
    "<!-- <![ < & x, y."
)


@given(
    st.lists(
        st.sampled_from(_HTML_FRAGMENTS.split()) | st.text(max_size=3), max_size=40
    )
)
def test_arbitrary_markup_produces_whitespace_normalized_blocks(fragments):
    text = extract_article("".join(fragments))
    assert not text or all(
        block == " ".join(block.split()) != "" for block in text.split("\n\n")
    )


def test_edge_case_rows(spark):
    long_page = f"<article>{f'<p>{ONE}</p>' * 5000}</article>"
    expected = {
        None: "",
        "": "",
        "<p>😀 é": "😀 é",
        long_page: "\n\n".join([ONE] * 5000),
    }
    pages_df = create_documents_df(spark, [(None, page) for page in expected] * 2)
    rows = extract_main_text(pages_df.withColumn("html", pages_df.text)).collect()
    assert len(rows) == 8 and preserves_other_columns(rows)
    assert all(
        (row.text, row.n_chars) == (expected[row.html], len(row.text)) for row in rows
    )


def test_empty_table(spark):
    assert extract_main_text(create_documents_df(spark, []), "text").collect() == []


def test_query_extracts_article_from_each_page(spark):
    actual = {
        row.page_id: row.text
        for row in queries.page_articles(spark, corpus_dir()).collect()
    }
    for page in read_corpus_table("pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            html.unescape(re.sub("<.*?>", "", part)) for part in article.split("<p>")
        )
        normalized = (" ".join(block.split()) for block in blocks)
        assert actual[page["page_id"]] == "\n\n".join(filter(None, normalized))
