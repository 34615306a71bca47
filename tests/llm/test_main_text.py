# All pages in this module are synthetic test data; some are intentionally malformed.
import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from forecourt.llm import plans
from forecourt.llm.main_text import extract_main_text, extract_article
from tests.support.compare import rows

FIRST_PARAGRAPH = "The ferry left at dawn, as it always did, with mail, milk and a few sleepy passengers."
SECOND_PARAGRAPH = "By noon, however, the wind had turned, and the captain chose to wait behind the island."
BOILERPLATE_TEXT = (
    "Buy now, save more, tell your friends, and come back soon for more great offers. "
    * 9
)
ARTICLE_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
LINK_LIST_HTML = "".join(
    f'<li><a href="/{n}">Another story, no. {n}, worth a look</a>' for n in range(30)
)
HTML_FRAGMENTS = "<p>|</p>|<div>|</div>|<li>|<td>|<a href>|</a>|<|>|x| |<!--|'|=".split(
    "|"
)


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1>{BOILERPLATE_TEXT}</header><article>{ARTICLE_HTML}</article><footer>{BOILERPLATE_TEXT}</footer>",
        f'<div class="mainSidebar"><p>{BOILERPLATE_TEXT}</div><div>{ARTICLE_HTML}</div><div id=comments><p>{BOILERPLATE_TEXT}',
        f"<div><ul>{LINK_LIST_HTML}</ul></div><div>{ARTICLE_HTML}</div><div>All rights reserved.</div>",
        f"<main><p>{FIRST_PARAGRAPH}<aside>{BOILERPLATE_TEXT}</aside><form>{BOILERPLATE_TEXT}</form><ul>{LINK_LIST_HTML}</ul><p>{SECOND_PARAGRAPH}</main>",
        f'<div class="text"><p>{FIRST_PARAGRAPH}</div><div class="ad">{BOILERPLATE_TEXT}</div><div class="text"><p>{SECOND_PARAGRAPH}',
        f"<article><section><p>{FIRST_PARAGRAPH}</section><section><div><p>{SECOND_PARAGRAPH}</div></section></article>",
        f"<table><tr><td><ul>{LINK_LIST_HTML}</ul><td>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}</table>",
        f'<P title="a > b">{FIRST_PARAGRAPH}<script>"</p>{BOILERPLATE_TEXT}"</SCRIPT><!-- <p>x --><p hidden>x<p>{SECOND_PARAGRAPH}',
        f'<p>{FIRST_PARAGRAPH}<span class="share"><span>x</span>y</span><button>z</button><p><b>{SECOND_PARAGRAPH}',
        f"<article>{ARTICLE_HTML}</article><section class=comments><article><p>{BOILERPLATE_TEXT}</article>",
        "<div>" * 20_000 + ARTICLE_HTML,
    ],
    ids=range(11),
)
def test_extracts_article_without_boilerplate(page):
    assert extract_article(page) == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"


def test_extracts_article_wrapped_in_form_or_boilerplate_class():
    form_page = f'<form><div class="has-sidebar"><h1>Title</h1><div>{ARTICLE_HTML}</div></div></form>'
    short_article_page = f'<article class="has-comments"><h1>Title</h1>{ARTICLE_HTML}</article><aside>{BOILERPLATE_TEXT}</aside>'
    assert (
        extract_article(form_page)
        == extract_article(short_article_page)
        == f"Title\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    )


def test_splits_blocks_decodes_entities_and_normalizes_whitespace():
    page = """<article><h2>Fish &amp;\n chips</h2><p>un<i>usual</i>&nbsp; <a href=x>link</a>
        &#x263A; &amp;lt; and some more<ul><li>a<li>b</ul>tail</article>"""
    assert (
        extract_article(page)
        == "Fish & chips\nunusual link ☺ &lt; and some more\na\nb\ntail"
    )


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_arbitrary_markup_yields_trimmed_lines(fragments):
    text = extract_article("".join(fragments))
    assert not text or all(line and line == line.strip() for line in text.split("\n"))


def test_handles_edge_case_rows(spark):
    input_pages = [None, "", "<nav>menu</nav>", "plain", "plain", "<p>word " * 50_000]
    pages = spark.createDataFrame([(page,) for page in input_pages], "html string")
    texts = rows(extract_main_text(pages.withColumn("text", lit(0))), "text")
    assert texts == [("",)] * 3 + [("plain",)] * 2 + [("\n".join(["word"] * 50_000),)]
    assert extract_main_text(pages.limit(0)).count() == 0


def test_query_extracts_article_from_each_sample_page(spark, sample):
    pages = dict(rows(plans.read_table(spark, sample, "pages"), "page_id", "html"))
    for page_id, _, text, n_chars in rows(plans.page_texts(spark, sample)):
        article = re.search("<article>(.*)</article>", pages.pop(page_id), re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        assert text == "\n".join(filter(None, blocks)) and n_chars == len(text)
    assert not pages
