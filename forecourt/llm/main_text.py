"""Extract the main article text from a web page by scoring its DOM tree.

Each paragraph is scored on its length and comma count, and the score propagates to its ancestors
with a weight that decays at each level. A container's score is discounted by its link density. The
highest-scoring container is kept, along with any siblings that appear to continue the article.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

from forecourt.llm.frames import apply_arrow_udf

# HTML elements, grouped by how they are parsed or rendered.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
DOCUMENT_TAGS = set("body head html".split())
RAW_TEXT_TAGS = set(
    "iframe noembed noframes noscript script style textarea title".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | set(
    "address caption dd dt figcaption li p pre summary".split()
)
GROUP_TAGS = set("blockquote dl figure hgroup ol table tbody tfoot thead tr ul".split())
CONTAINER_TAGS = set(
    """article aside center details dialog div fieldset footer form header main menu nav section
    td th""".split()
)
BLOCK_TAGS = PARAGRAPH_TAGS | GROUP_TAGS | CONTAINER_TAGS
# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search for them).
IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}

# Tags, ARIA roles and class name keywords that indicate boilerplate.
BOILERPLATE_TAGS = set(
    """aside audio button canvas datalist dialog footer label menu nav object select svg template
    video""".split()
)
BOILERPLATE_ROLES = set(
    """alert alertdialog banner complementary contentinfo dialog menu menubar navigation
    search""".split()
)
BOILERPLATE_KEYWORDS = set(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment
    comments consent cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo related replies reply share sharing sidebar
    social sponsor sponsored subscribe toolbar widget""".split()
)
ARTICLE_KEYWORDS = set("article body content entry main post story text".split())

MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?
    |<(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>?""",
    re.DOTALL | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
FULL_PARAGRAPH_CHARS = 80
ARTICLE_BONUS = 25
HEADLINE_BONUS = 5
MIN_SIBLING_SCORE_RATIO = 0.2
MIN_SIBLING_SCORE = 10
MAX_LINK_DENSITY = 0.5


@dataclass(eq=False)
class _Node:
    """A DOM element, or a block of ``text`` inside one. Character counts include all descendants."""

    tag: str
    parent: "_Node | None"
    text: str = ""
    chars: int = 0
    link_chars: int = 0
    is_furniture: bool = False
    is_suspect: bool = False
    is_article: bool = False
    has_headline: bool = False
    points: float = 0.0

    @property
    def link_density(self) -> float:
        return self.link_chars / max(self.chars, 1)

    @property
    def merit(self) -> float:
        return self.points * (1 - self.link_density)

    @property
    def score(self) -> float:
        bonus = ARTICLE_BONUS * self.is_article + HEADLINE_BONUS * self.has_headline
        return (self.points + bonus) * (1 - self.link_density)


def _tokenize_html(html: str) -> Iterator[tuple[str, str, str]]:
    """Yield text and tags as (kind, value, attributes), skipping comments, scripts and styles."""
    pos = 0
    while match := MARKUP_PATTERN.search(html, pos):
        yield "text", html[pos : match.start()], ""
        pos, (closing_slash, tag, attributes) = match.end(), match.groups("")
        if (
            (tag := tag.lower()) in RAW_TEXT_TAGS
            and not closing_slash
            and not attributes.endswith("/")
        ):
            end_match = re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE).search(
                html, pos
            )
            pos = end_match.start() if end_match else len(html)
        elif tag:
            yield "end" if closing_slash else "start", tag, attributes
    yield "text", html[pos:], ""


def _create_node(
    tag: str, raw_attributes: str, parent: _Node, in_article: bool
) -> _Node:
    matches = reversed(ATTRIBUTE_PATTERN.findall(raw_attributes))
    attributes = {name.lower(): "".join(value) for name, *value in matches}
    names = " ".join(attributes.get(name, "") for name in ("class", "id", "itemprop"))
    keywords = {word.lower() for word in NAME_WORD_PATTERN.findall(names)}
    role = attributes.get("role", tag)
    is_hidden = "hidden" in attributes or bool(
        HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )
    is_page_header = (
        "header" in {tag, *keywords}
        and not in_article
        and not keywords & ARTICLE_KEYWORDS
    )
    return _Node(
        tag,
        parent,
        is_furniture=is_hidden or tag in BOILERPLATE_TAGS or role in BOILERPLATE_ROLES,
        is_suspect=tag == "form"
        or is_page_header
        or bool(keywords & BOILERPLATE_KEYWORDS),
        is_article=role in ("article", "main") or bool(keywords & ARTICLE_KEYWORDS),
        has_headline=role in ("h1", "main"),
    )


class _DomTree:
    """A page's ``nodes`` in document order, parsed with browser-style tolerance of malformed HTML.

    Inline elements become nodes only if they are boilerplate, in which case their text is dropped.
    """

    def __init__(self, html: str):
        self.nodes = [_Node("div", None)]
        self.open = self.nodes[:]
        self.depths: dict[str, list[int]] = defaultdict(list)
        self.pieces: list[tuple[str, bool]] = []
        self.link_depth = 0
        for kind, value, attributes in _tokenize_html(html):
            if kind == "start":
                self._start(value, attributes)
            elif kind == "end":
                self._end(value)
            elif value and self.open[-1].tag in BLOCK_TAGS:
                self.pieces.append((unescape(value), self.link_depth > 0))
        self._end_block()

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            (self.depths[tag][-1] for tag in tags if self.depths[tag]), default=0
        )

    def _end_block(self) -> None:
        if text := " ".join("".join(fragment for fragment, _ in self.pieces).split()):
            link_text = " ".join(
                "".join(
                    fragment for fragment, in_link in self.pieces if in_link
                ).split()
            )
            self.nodes.append(_Node("", self.open[-1], text, len(text), len(link_text)))
        self.pieces = []

    def _close(self, depth: int) -> None:
        """Close the element at ``depth`` and its open descendants. A depth of 0 closes nothing."""
        while len(self.open) > depth > 0:
            if self.open[-1].tag in BLOCK_TAGS:
                self._end_block()
            self.depths[self.open.pop().tag].pop()
        if self.link_depth > len(self.open):
            self.link_depth = 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in IMPLIED_END_TAGS:
            close_depth, scope_depth = map(self._innermost, IMPLIED_END_TAGS[tag])
            self._close(close_depth if close_depth > scope_depth else 0)
        if tag in BLOCK_TAGS:
            self._close(self._innermost(["p"]))
        if tag in BLOCK_TAGS or tag in ("br", "hr"):
            self._end_block()
        if (
            tag in VOID_TAGS
            or tag in DOCUMENT_TAGS
            or (tag not in BLOCK_TAGS and attributes.endswith("/"))
        ):
            return
        if tag == "a" and "href" in attributes.lower():
            self.link_depth = len(self.open)
        node = _create_node(
            tag, attributes, self.open[-1], self._innermost(["article", "main"]) > 0
        )
        in_code = self._innermost(["pre"]) > 0
        is_boilerplate = node.is_furniture or (node.is_suspect and not in_code)
        if tag in BLOCK_TAGS or is_boilerplate or self.depths[tag]:
            self.depths[tag].append(len(self.open))
            self.open.append(node)
            self.nodes.append(node)

    def _end(self, tag: str) -> None:
        if tag == "a":
            self.link_depth = 0
        self._close(self._innermost(HEADING_TAGS if tag in HEADING_TAGS else [tag]))
        if tag == "p":
            self._end_block()


def _propagate_char_counts(nodes: list[_Node]) -> None:
    for node in nodes:
        if not node.text:
            node.chars = node.link_chars = 0
    for node in reversed(nodes[1:]):
        node.parent.chars += node.chars
        node.parent.link_chars += node.link_chars


def _with_ancestors(nodes: Iterable[_Node]) -> set[_Node]:
    visited = set()
    for node in nodes:
        while node and node not in visited:
            visited.add(node)
            node = node.parent
    return visited


def _get_content_nodes(nodes: list[_Node]) -> list[_Node]:
    """Filter out boilerplate nodes, but keep a form or suspect class that wraps the whole article."""
    _propagate_char_counts(nodes)
    headline_ancestors = _with_ancestors(node for node in nodes if node.has_headline)
    article_ancestors = _with_ancestors(
        node for node in headline_ancestors if node.tag in ("article", "main")
    )
    content_nodes = {nodes[0]: None}
    for node in nodes[1:]:
        wraps_article = node in article_ancestors or (
            node in headline_ancestors and 2 * node.chars > nodes[0].chars
        )
        if (
            node.parent in content_nodes
            and not node.is_furniture
            and (wraps_article or not node.is_suspect)
        ):
            content_nodes[node] = None
    nodes = list(content_nodes)
    _propagate_char_counts(nodes)
    for node in reversed(nodes[1:]):
        node.parent.has_headline |= node.has_headline
    return nodes


def _iter_ancestor_containers(node: _Node) -> Iterator[_Node]:
    while node := node.parent:
        if node.tag in CONTAINER_TAGS:
            yield node


def _find_best_container(blocks: list[_Node]) -> _Node:
    candidates = {}
    for block in blocks:
        num_commas = sum(map(block.text.count, ",，、،"))
        block_score = min(block.chars / 25, 1) + num_commas + min(block.chars / 100, 3)
        for weight, container in zip(
            ANCESTOR_WEIGHTS, _iter_ancestor_containers(block)
        ):
            container.points += weight * block_score
            candidates[container] = None
    best = max(candidates, key=lambda container: container.score)
    # Expand a section to its enclosing article, and move up through wrappers that add no text so
    # that their siblings are treated as siblings of the content.
    enclosing_articles = (
        node
        for node in (best, *_iter_ancestor_containers(best))
        if node.tag == "article"
    )
    best = next(enclosing_articles, best)
    while best.parent and best.parent.chars == best.chars and best.tag != "article":
        best.parent.points = best.points
        best = best.parent
    return best


def _is_article_continuation(sibling: _Node, best: _Node) -> bool:
    """Check whether a sibling of the best container belongs to the same article."""
    if sibling.link_density > MAX_LINK_DENSITY / 2:
        return False
    if sibling.has_headline:
        return not best.has_headline
    if best.tag in ("article", "main"):
        return (
            sibling.tag == best.tag
            and sibling.merit >= MIN_SIBLING_SCORE_RATIO * best.merit
        )
    if best.parent.is_article:
        return True
    if sibling.tag in CONTAINER_TAGS:
        return sibling.merit >= MIN_SIBLING_SCORE_RATIO * best.merit and (
            sibling.is_article or sibling.merit >= MIN_SIBLING_SCORE
        )
    return sibling.tag in HEADING_TAGS or sibling.chars >= FULL_PARAGRAPH_CHARS


def _find_link_lists(nodes: list[_Node]) -> set[_Node]:
    """Return the elements that are mostly link text, not counting link lists nested inside them."""
    link_lists = set()
    excess_link_chars = defaultdict(float)
    for node in reversed(nodes):
        if node.text:
            excess_link_chars[node] = node.link_chars - MAX_LINK_DENSITY * node.chars
        if excess_link_chars[node] > 0 and (
            node.tag in GROUP_TAGS or node.tag in CONTAINER_TAGS
        ):
            link_lists.add(node)
        else:
            excess_link_chars[node.parent] += excess_link_chars[node]
    return link_lists


def extract_article(html: str) -> str:
    """Return the article text of a page, one block per line."""
    nodes = _get_content_nodes(_DomTree(html).nodes)
    blocks = [node for node in nodes if node.text]
    if not blocks or (best := _find_best_container(blocks)).score == 0:
        return ""
    article_nodes = {best}
    link_lists = _find_link_lists(nodes)
    for node in nodes[1:]:
        if node.parent in article_nodes and node not in link_lists:
            article_nodes.add(node)
        elif node.parent is best.parent and _is_article_continuation(node, best):
            article_nodes.add(node)
    return "\n".join(block.text for block in blocks if block in article_nodes)


def _extract_articles(pages: pa.Array) -> pa.Array:
    return pa.array(
        [extract_article(html or "") for html in pages.to_pylist()], pa.string()
    )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add a ``text`` column with the article extracted from each row's ``html``, without a shuffle.

    Menus, page headers and footers, sidebars, notices, ads, forms, scripts, hidden elements and
    user comments are removed. Character references are decoded, whitespace within a block is
    collapsed to a single space, and blocks are joined with newlines; ``<br>`` ends a block.

    A null page or one with no article yields an empty string. Malformed HTML is parsed on a
    best-effort basis, with no limit on length or nesting depth. Rows are processed independently,
    so duplicate rows get identical results.
    """
    return pages.withColumn(
        "text", apply_arrow_udf(_extract_articles, "string", "html")
    )
