"""Tests that articles are extracted in full without boilerplate. All pages here are synthetic."""

from __future__ import annotations

import html
import re
import time

import pytest

from feedweir.llm.html_text import extract_article, extract_main_text
from feedweir.llm.queries import page_articles
from tests.llm.corpora import create_documents_df, prose
from tests.support import stored_rows, collect_sorted_tuples

BLOCKS = ["A title", prose(1, 28), "Short.", prose(2, 30), prose(3, 25), "The end."]
BODY = f"<h1>{BLOCKS[0]}</h1>" + "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
LINKS = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(6)) + "</ul>"
)
BOILERPLATE_TEXT = prose(4, 22)
LAYOUTS = {
    "elements": f"<header>{BOILERPLATE_TEXT}</header><nav>{LINKS}</nav><main><article>{BODY}</article>"
    f"<section><p>{BOILERPLATE_TEXT}</section></main><aside>{BOILERPLATE_TEXT}</aside><footer>{BOILERPLATE_TEXT}</footer>",
    "names": f'<div id="cookieNotice">{BOILERPLATE_TEXT}</div><div class="post has-sidebar">{BODY}</div>'
    f'<div class="reader-comments">{f"<p>{BOILERPLATE_TEXT}</p>" * 30}</div>',
    "no hints": f"<div><div>{LINKS}</div></div><div><p>{BOILERPLATE_TEXT}</p></div><div>{BODY}</div>"
    f"<div>{LINKS}</div><div><p>{BOILERPLATE_TEXT}</p></div><div>© Someone</div>",
    "a div each": f"{LINKS}<div>{''.join(f'<div>{block}</div>' for block in BLOCKS)}</div>{LINKS}",
    "wrapped blocks": f'<div class="k1">{BOILERPLATE_TEXT}</div><div><h1>{BLOCKS[0]}</h1></div>'
    + "".join(f'<div class="k2"><p>{block}</p></div>' for block in BLOCKS[1:])
    + f'<div class="k3"><p>{BOILERPLATE_TEXT}</p></div>',
    "bare boxes": f"{LINKS}<div>{''.join(f'<div><p>{b}</p></div>' for b in BLOCKS)}</div>{LINKS}",
    "unnamed comments": f"<section class=a>{BODY}</section><section class=b><h2>Said</h2>"
    + f'<div class="k"><b>Someone</b><p>{BOILERPLATE_TEXT}</p></div>' * 20,
    "interrupted": f"<div>{BODY.replace('<p>The end', LINKS + '<p>The end')}</div><p>{LINKS}©</p>",
    "table": f"<table><tr><td>{LINKS}<td>{'<br><br>'.join(BLOCKS)}<td>{LINKS}</table>",
    "inserts": "<article>"
    + BODY.replace(
        "</p>",
        f'</p><div class="ad"><p>{BOILERPLATE_TEXT}</div><form>Join<input></form>',
    )
    + f"<article>{BOILERPLATE_TEXT}</article><footer>Tags</footer></article>",
    "headed": f"<article><header><h1><a href=/>{BLOCKS[0]}</a></h1>By someone</header>"
    + f"{BODY.partition('</h1>')[2]}</article>",
    "teasers": f"<div>{BODY}</div>" + f"<article>{BOILERPLATE_TEXT}</article>" * 3,
    "in a form": f"<form><article>{BODY}</article><p>{BOILERPLATE_TEXT}</form>",
    "all in a form": f"<form><nav>{LINKS}</nav><div>{BODY}</div><footer>{BOILERPLATE_TEXT}</footer></form>",
    "named heading": f"<article>{BODY.replace('<h1>', '<h1 class=post-header>')}</article>",
    "headed main": f"<main><header>{BODY.replace('</h1>', '</h1>By someone</header>')}</main>",
    "unseen": f'<script>a="</p><p>{BOILERPLATE_TEXT}"</script><!-- <p>{BOILERPLATE_TEXT} -->{BODY}<p hidden>{BOILERPLATE_TEXT}</p>'
    f'<p style="display: none">{BOILERPLATE_TEXT}</p><style>p::after{{content:"<p>x"}}</style>',
}


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("spacing", ["><", ">\n   <"])
def test_extracts_article_from_each_layout(layout, spacing):
    page = f"<!DOCTYPE html><html><head><title>Site</title></head><body>{LAYOUTS[layout]}</html>"
    assert extract_article(page.replace("><", spacing)) == "\n\n".join(BLOCKS)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p> a\n\t b<b>c</b> &amp;lt; &#233;&#x41; <i>1 < 2</i><br>d",
            "a bc &lt; éA 1 < 2 d",
        ),
        ('<P title="a > b">See <A HREF="/">this</A> now</P>', "See this now"),
        ("<p><b>open<br><p>next</div></b></p>last<a href", "open\n\nnext\n\nlast"),
        (f"<p>&#{'9' * 5000};</p>", "�"),
        ("<div><p>equal</p></div><div><p>sizes</p></div>", "equal\n\nsizes"),
        (f"<nav>Home</nav>{LINKS}<footer>{BOILERPLATE_TEXT}</footer>", ""),
        ("<script>never closed <p>text", ""),
        (
            '<pre><code>x = 1 <span class="hljs-comment"># why</span></code></pre>',
            "x = 1 # why",
        ),
        (f"<form><h1>Sign in</h1><p>{BOILERPLATE_TEXT}</p><input></form>", ""),
    ],
    ids=range(9),
)
def test_extracts_text_within_blocks(page, text):
    assert extract_article(page) == text


@pytest.mark.parametrize(
    "piece", ["<div>", "<a ", '<a b="', "<!--", "<", "</b><i>", "<p><b>", "&"]
)
def test_parses_malformed_html_in_linear_time(piece):
    start = time.process_time()
    extract_article(piece * 50_000)
    assert time.process_time() - start < 3


def test_handles_null_empty_long_and_duplicate_pages(spark):
    paragraphs = [prose(n, 30) for n in range(5000)]
    pages = create_documents_df(spark, [None, "", BODY, BODY, "<p>".join(paragraphs)])
    actual = [
        text
        for _, text in collect_sorted_tuples(
            pages.select("doc_id", extract_main_text("text"))
        )
    ]
    assert actual == [
        "",
        "",
        "\n\n".join(BLOCKS),
        "\n\n".join(BLOCKS),
        "\n\n".join(paragraphs),
    ]
    assert collect_sorted_tuples(pages.limit(0).select(extract_main_text("text"))) == []


def test_page_articles_match_reference_on_sample_data(spark, corpus_dir):
    def build_expected_row(page):
        article_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article_html)
        )
        text = "\n\n".join(filter(None, blocks))
        return page["page_id"], page["url"], text, len(text)

    pages = stored_rows(corpus_dir, "pages")
    assert collect_sorted_tuples(page_articles(spark, corpus_dir)) == sorted(
        map(build_expected_row, pages)
    )
