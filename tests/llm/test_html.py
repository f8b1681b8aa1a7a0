"""Tests for main text extraction from synthetic HTML pages with various layouts."""

import html
import re

import pandas as pd

from tests.llm.texts import make_documents_df, collect_sorted
from tillhouse.llm import queries
from tillhouse.llm.html_content import extract_main_text

LONG_PARAGRAPH = "A sentence that goes on for quite a while. " * 6
BODY = f"<p>{LONG_PARAGRAPH}<p>Short.<p>Fish &amp;\n <a href=x>chi</a><b>ps</b>&#33;<p>{LONG_PARAGRAPH}</p>"
ARTICLE = (
    f"Title\n{LONG_PARAGRAPH.strip()}\nShort.\nFish & chips!\n{LONG_PARAGRAPH.strip()}"
)
MENU = "<ul>" + "<li><a href=x>Some link</a>" * 6 + "</ul>"
HEAD = '<head><title>Site</title><style>p{}</style><script>var t = "</p>no";</script></head>'
PAGES = {
    f"{HEAD}<header><h1>Site</h1></header><nav>{MENU}</nav><article><header><h1>Title</h1>"
    f"<p>By someone</header>{BODY}<aside>{LONG_PARAGRAPH}</aside><div class='ad-slot'>Buy</div>"
    f"<section id=comments><article>{LONG_PARAGRAPH * 9}</article></section></article>"
    "<footer>Legal</footer>": ARTICLE,
    f"<div>{MENU}</div><div><div><h1>Title</h1>{BODY}</div><div><p>Tip<p>More{MENU}</div></div>"
    "<div>All rights reserved</div>": ARTICLE,
    f"<body class=has-sidebar><form><div class=cookieBanner>{LONG_PARAGRAPH}</div><h1>Title</h1>"
    f"<div>{BODY}{MENU}</div><button>Send</button></form>": ARTICLE,
    f"<table><tr><td>{MENU}<td><h1>Title</h1>{BODY}<p hidden>no</p></i></table>": ARTICLE,
    f"<main><div class=part><h1>Title</h1>{BODY}</div><div class=part>{BODY}</div></main>": (
        ARTICLE + ARTICLE.removeprefix("Title")
    ),
    f"<div class=a><h1>Title</h1>{BODY}</div><div class=b>{f'<p>{LONG_PARAGRAPH}' * 5}</div>": ARTICLE,
    f"<article class='post has-comments'><h1>Title</h1>{BODY}</article>": ARTICLE,
    f"<div>{LONG_PARAGRAPH}</div><article>Tiny.</article>": "Tiny.",
    "<div>" * 20_000 + "deep": "deep",
    "<p>again" * 20_000: "\n".join(["again"] * 20_000),
    "<![odd[ x ]]>bare &lt;text&gt;<!-- note -->": "bare <text>",
    f"<nav>{MENU}</nav>": "",
    "": "",
    None: "",
}


def test_extracts_main_text_across_layouts_and_edge_cases(spark):
    actual = collect_sorted(
        extract_main_text(make_documents_df(spark, PAGES), html="text")
    )
    assert [row.text for row in actual] == list(PAGES.values())
    assert extract_main_text(make_documents_df(spark, []), html="text").collect() == []


def test_extracts_articles_from_sample_pages(spark, corpus_dir):
    actual = {
        row.page_id: row for row in queries.page_texts(spark, corpus_dir).collect()
    }
    for page in pd.read_parquet(f"{corpus_dir}/pages.parquet").itertuples():
        blocks = re.split("</?(?:p|h1|br)>", re.split("</?article>", page.html)[1])
        lines = (
            " ".join(html.unescape(block.replace("<b>", "")).split())
            for block in blocks
        )
        text = "\n".join(filter(None, lines))
        assert actual[page.page_id] == (page.page_id, page.url, text, len(text))
