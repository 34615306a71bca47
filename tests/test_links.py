"""Tests for link discovery on synthetic pages and the sample dataset."""

import html
import re
from urllib.parse import urljoin

from forecourt.plans import feeds
from forecourt.sources.pages import extract_history_links
from tests.support.compare import rows
from tests.support.rows import read_table

PAGE_URL = "https://site.example:8443/weekly/prices_en?issue=3"
ROOT_URL = "https://site.example:8443"
DECOY_LINKS_HTML = (
    '<!-- <a href="/Prices_History"> --><script>"<a href=/Prices_History>"</script>'
    '<style>/* <a href="/Prices_History"> */</style><link href="/Prices_History">'
    "<![if odd]><![odd]>"
    '<a title="Prices_History" href="/prices_history">Prices_History</a><a name="top"><a href>'
)
LINK_CASES = {
    '<a href="/f/Prices_History.xlsx">': f"{ROOT_URL}/f/Prices_History.xlsx",
    "<A HREF='f/Prices_History.xlsx'>": f"{ROOT_URL}/f/Prices_History.xlsx",
    "<a href=/Prices_History download>": f"{ROOT_URL}/Prices_History",
    '<a title="a > b"\nhref = "../a/./b/../Prices&#95;History">': f"{ROOT_URL}/a/Prices_History",
    '<a href="a//Prices_History/..">': f"{ROOT_URL}/a//",
    '<a href="?a=1&amp;f=Prices_History#top">': f"{ROOT_URL}?a=1&f=Prices_History#top",
    '<a href="//cdn.example/a/../Prices_History">': "https://cdn.example/Prices_History",
    '<a href="HTTPS://cdn.example/../Prices_History?">': "HTTPS://cdn.example/../Prices_History?",
    f'{DECOY_LINKS_HTML}<a href="/1/Prices_History"><a href="/2/Prices_History">': f"{ROOT_URL}/1/Prices_History",
    "<p>filler" * 50_000
    + '<a href="/end/Prices_History">': f"{ROOT_URL}/end/Prices_History",
    '<a href="/Prices_History?a&region=eu&copy=2">': f"{ROOT_URL}/Prices_History?a&region=eu&copy=2",
    '<a href="/Prices_History?&copy/&amp;lt;">': f"{ROOT_URL}/Prices_History?©/&lt;",
    '<a href="/1/Prices_History" href="/2/Prices_History">': f"{ROOT_URL}/1/Prices_History",
    DECOY_LINKS_HTML: None,
    '<!-- never closed <a href="/Prices_History">': None,
    "": None,
    None: None,
}


def test_first_matching_link_is_resolved_against_site_root(tables_of):
    pages = [
        {"page_id": i, "url": PAGE_URL, "html": html}
        for i, html in enumerate(LINK_CASES)
    ]
    links_df = extract_history_links(tables_of(bulletin_pages=pages).bulletin_pages)
    assert sorted(rows(links_df)) == list(enumerate(LINK_CASES.values()))


def find_link_by_regex(page: dict) -> str | None:
    visible_html = re.sub(
        r"(?is)<!--.*?-->|<(script|style)\b.*?</\1>", "", page["html"] or ""
    )
    anchor_pattern = r"""(?is)<a(?=\s)(?:[^>"']|"[^"]*"|'[^']*')*?\shref\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)"""
    hrefs = (
        html.unescape(href.strip("\"'"))
        for href in re.findall(anchor_pattern, visible_html)
    )
    root_url = urljoin(page["url"], "/")
    return next(
        (urljoin(root_url, href) for href in hrefs if "Prices_History" in href), None
    )


def test_sample_links_match_regex_reference(spark, sample):
    pages = read_table(sample, "bulletin_pages")
    expected = {page["page_id"]: find_link_by_regex(page) for page in pages}
    assert dict(rows(feeds.link_discovery(spark, sample))) == expected
