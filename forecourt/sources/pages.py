"""Extract the link to the history workbook, whose URL changes with every bulletin issue."""

import re
from html import unescape
from html.entities import html5
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf

from forecourt.workers import register_pickle_by_value

register_pickle_by_value(__name__)

# Substring that identifies the history workbook's URL.
HISTORY_MARKER = "Prices_History"

URL_PATTERN = re.compile(
    r"(?P<scheme>[A-Za-z][A-Za-z0-9+.-]*:)?(?P<site>//[^/?#]*)?(?P<path>[^?#]*)(?P<rest>.*)",
    re.S,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
CHAR_REFERENCE_PATTERN = re.compile(
    r"(?ai)&(?:#\d+;?|#x[\da-f]+;?|(?P<name>[a-z\d]+;?))(?=(?P<next>=?))"
)


def _decode_char_reference(reference: re.Match) -> str:
    """Decode a character reference in an attribute value.

    A named reference without ``;`` is literal text if followed by ``=`` or an alphanumeric.
    """
    name = reference["name"]
    is_literal = name and (
        name not in html5 or (name[-1] != ";" and reference["next"] == "=")
    )
    return reference[0] if is_literal else unescape(reference[0])


def _first_href(start_tag: str) -> str | None:
    """Return the first ``href`` in a raw anchor start tag.

    The parser's own attributes would decode the ``&reg`` in ``&region=`` and keep the last href.
    """
    for name, *value_groups in ATTRIBUTE_PATTERN.findall(
        start_tag, len("<a"), len(start_tag) - 1
    ):
        if name.lower() == "href":
            return CHAR_REFERENCE_PATTERN.sub(
                _decode_char_reference, "".join(value_groups)
            )
    return None


class _LinkFound(Exception):
    """Raised to stop parsing at the first matching link."""


class _LinkFinder(HTMLParser):
    def __init__(self, marker: str):
        super().__init__()
        self.marker = marker

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        href = _first_href(self.get_starttag_text()) if tag == "a" else None
        if href and self.marker in href:
            raise _LinkFound(href.strip(" \t\n\f\r"))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, like browsers. The base class fails on unknown sections."""
        return self.parse_bogus_comment(i, report)


def _remove_dot_segments(path: str) -> str:
    segments = path.removeprefix("/").split("/")
    resolved_segments = []
    for segment in segments:
        if segment == "..":
            del resolved_segments[-1:]
        elif segment != ".":
            resolved_segments.append(segment)
    if segments[-1] in (".", ".."):
        resolved_segments.append("")
    return "/" + "/".join(resolved_segments)


def _resolve_at_root(page_url: str, href: str) -> str:
    """Resolve ``href`` against the page's origin per RFC 3986, which ``urljoin`` deviates from."""
    page_parts = URL_PATTERN.match(page_url)
    link_parts = URL_PATTERN.match(href)
    if link_parts["scheme"]:
        return href
    authority = link_parts["site"] or re.sub(r"^//.*@", "//", page_parts["site"] or "")
    path = _remove_dot_segments(link_parts["path"]) if link_parts["path"] else ""
    return f"{page_parts['scheme'] or ''}{authority}{path}{link_parts['rest']}"


def _find_first_link(page_url: str, html: str | None, marker: str) -> str | None:
    try:
        _LinkFinder(marker).feed(html or "")
    except _LinkFound as found:
        return _resolve_at_root(page_url, found.args[0])
    return None


def extract_history_links(
    pages_df: DataFrame, marker: str = HISTORY_MARKER
) -> DataFrame:
    """Return the absolute URL of each page's first link containing ``marker``, or null if none."""

    @pandas_udf("string")
    def first_link_udf(urls: pd.Series, htmls: pd.Series) -> pd.Series:
        links = [
            _find_first_link(url, html, marker)
            for url, html in zip(urls, htmls.fillna(""))
        ]
        return pd.Series(links, dtype=object)

    return pages_df.select(
        "page_id", first_link_udf("url", "html").alias("history_url")
    )
