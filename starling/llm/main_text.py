"""The main text of a web page, by composite text density.

A page is parsed into a tree.  Elements that never hold the article (menus,
site headers and footers, side bars, notices, adverts, forms, scripts, reader
comments) are left out first, by tag, role or class name.  A name counts as a
whole: ``sidebar`` and ``left-sidebar`` name a side bar, ``has-sidebar`` names what
lies beside it, and ``social-science`` is a subject.  Headings are never left out
by name, nor is an element that turns out to hold the page's ``main`` element, or a
form around a whole article.  Every remaining element gets its *text density*: characters per tag, lowered by the share of
its characters that lie in links.  An element's *density sum* adds up the
densities of its children, and the element with the largest sum is the core of
the article.  The smallest density on the path from the core up to the body is
the threshold: each further element outside the core that reaches it adds the
best subtree within it.  A core inside an ``article`` or ``main`` element is widened
to that element, so short opening and closing blocks stay.

The text keeps whole blocks in page order with ``\\n\\n`` between them; white
space inside a block is one space, and character references are decoded.

Null or blank html gives an empty text.  Unclosed and stray tags are accepted.
Of elements with equal density sums the one with more text is the core, then the
one that ends first.  Repeated pages give the same text each, an empty table an
empty result, and an input column with the name of an added one gives way.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.llm.columns import name, replace_columns

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|svg|iframe|object)\b[^>]*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<[!?][^>]*+>"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:\"[^\"]*+\"|'[^']*+'|[^'\">])*+)>"
    r"|<(?P<close2>/?)(?P<tag2>[a-z][^\s/>]*+)(?P<attributes2>[^>]*+)>",
    re.IGNORECASE | re.DOTALL)
NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu "
    "nav ol option p pre section summary table tbody td tfoot th thead title tr ul".split())
#: Elements that never hold article text.
LEFT_OUT = frozenset("head title nav footer aside form button select menu dialog label input".split())
#: Names in class, id or role that mark such an element, alone or as the last part
#: of a longer name (``main-menu``).
LEFT_OUT_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner nav navigation "
    "navbar menu breadcrumb breadcrumbs sidebar aside footer notice notices cookie "
    "cookies consent popup modal newsletter subscribe signup share sharing social related comment "
    "comments disqus replies pagination pager search widget complementary contentinfo alert".split())
#: Names of site headers; an ``entry-header`` holds the article's title.
SITE_HEADERS = frozenset("header masthead site-header global-header top-header main-header".split())
#: With one of these as last part, the first part says what a longer name is
#: (``comment-list``).
HOLDERS = frozenset(
    "area bar block box buttons container content form group holder inner item items links list "
    "panel posts section slot text thread unit widget wrap wrapper".split())
#: First parts that speak of something beside the element.
BESIDE = frozenset("has with no without hide show".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: A new element of the key closes an open element of the value.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
          "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = frozenset("ul ol dl table div section article main body td th blockquote".split())


class Node:
    """One element: its own blocks of text are kept by position on the page."""

    __slots__ = ("tag", "parent", "children", "text", "start", "end", "out",
                 "chars", "tags", "link_chars", "link_tags", "density", "density_sum")

    def __init__(self, tag: str, parent: Node | None, start: int, out: str | None):
        self.tag, self.parent, self.start, self.end, self.out = tag, parent, start, start, out
        self.children: list[Node] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.density_sum = 0.0


@lru_cache(maxsize=10_000)
def _marks(name: str) -> bool:
    """Whether a class name, id or role says that an element holds no article."""
    parts = [p for p in re.split(r"[^a-z]+", name) if p]
    if not parts or parts[0] in BESIDE:
        return False
    return (name in SITE_HEADERS or parts[-1] in LEFT_OUT_NAMES
            or (parts[0] in LEFT_OUT_NAMES and parts[-1] in HOLDERS))


def _left_out_by(tag: str, attributes: str, parent: Node) -> str | None:
    """What leaves an element out: its tag, a name, or being a form."""
    if parent.out == "tag" or (tag in LEFT_OUT and tag != "form"):
        return "tag"
    if tag == "header":  # an article's own header holds its title
        up = parent
        while up and up.tag not in ("article", "main"):
            up = up.parent
        if up is None:
            return "tag"
    if parent.out or tag == "form":
        return parent.out or "form"
    if attributes and tag not in HEADINGS and tag not in ("html", "body", "main"):
        names = (n for found in NAMES.findall(attributes) for n in "".join(found).lower().split())
        if any(map(_marks, names)):
            return "name"
    return None


def _take_back(tag: str, parent: Node) -> None:
    """Keep the elements around this one if it shows that they hold the article."""
    if (tag == "main" and parent.out in ("form", "name")
            or tag in ("article", "h1") and parent.out == "form"):
        up = parent
        while up and up.out:
            up.out, up = None, up.parent


def parse(html: str) -> tuple[Node, list[tuple[str, Node] | None]]:
    """The tree, and the page's pieces of text with their elements in page
    order; None stands where a block begins or ends."""
    root = node = Node("html", None, 0, None)
    pieces: list[tuple[str, Node] | None] = []

    def leave(to: Node) -> Node:
        """Close the open elements up to and including ``to``."""
        current = node
        while True:
            current.end = len(pieces)
            if current is to:
                return current.parent or root
            current = current.parent

    def opened(tags: frozenset | set, barrier: frozenset | set) -> Node | None:
        current = node
        while current.parent and current.tag not in barrier:
            if current.tag in tags:
                return current
            current = current.parent
        return current if current.parent and current.tag in tags else None

    at = 0
    for m in TOKEN.finditer(html):
        if m.start() > at and not node.out:
            pieces.append((html[at:m.start()], node))
        at = m.end()
        tag = (m["tag"] or m["tag2"] or "").lower()
        if not tag:
            continue
        if m["close"] or m["close2"]:
            if tag in BLOCKS:
                pieces.append(None)
            if found := opened({tag}, frozenset()):
                node = leave(found)
            continue
        if tag in BLOCKS:
            pieces.append(None)
            if found := opened({"p"}, SCOPES):
                node = leave(found)
        if tag in CLOSES and (found := opened(CLOSES[tag], SCOPES - CLOSES[tag])):
            node = leave(found)
        if tag in ("br", "hr"):
            pieces.append((" ", node))
        attributes = m["attributes"] or m["attributes2"] or ""
        _take_back(tag, node)
        child = Node(tag, node, len(pieces), _left_out_by(tag, attributes, node))
        node.children.append(child)
        if tag not in VOID and not attributes.endswith("/"):
            node = child
    if at < len(html) and not node.out:
        pieces.append((html[at:], node))
    leave(root)
    return root, pieces


def measure(root: Node, pieces: list) -> list[Node]:
    """Set densities; the elements with children before their parents."""
    order, stack = [], [root]
    while stack:
        node = stack.pop()
        order.append(node)
        stack.extend(c for c in node.children if not c.out)
    order.reverse()
    for piece in pieces:
        if piece and not piece[1].out:
            piece[1].chars += len(piece[0].strip())
    for node in order:
        for child in node.children:
            if not child.out:
                node.chars += child.chars
                node.tags += child.tags + 1
                node.link_chars += child.link_chars
                node.link_tags += child.link_tags
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.tags + 1
    share = root.link_chars / max(root.chars, 1)
    for node in order:
        chars, tags, links = node.chars, max(node.tags, 1), node.link_chars
        if chars:
            base = math.log(chars / max(chars - links, 1) * links + share * chars + math.e)
            node.density = chars / tags * math.log(
                (chars / max(links, 1)) * (tags / max(node.link_tags, 1)) + 1) / max(math.log(base + 1), 1e-9)
        node.density_sum = sum(c.density for c in node.children if not c.out)
    return order


def article_parts(root: Node, order: list[Node]) -> list[Node]:
    """The elements that hold the article, none inside another."""
    if not root.chars:
        return []

    def best(nodes: list[Node]) -> Node:
        return max(nodes, key=lambda n: (n.density_sum or n.density, n.chars))

    core = best(order)
    threshold, up = core.density, core
    while up.parent:
        up = up.parent
        if up.chars:
            threshold = min(threshold, up.density)
    best_below: dict[int, Node] = {}
    for node in order:
        best_below[id(node)] = best([node, *(best_below[id(c)] for c in node.children if not c.out)])
    found, stack = [core], list(root.children)
    while stack:
        node = stack.pop()
        if node.out or not node.chars:
            continue
        if node.density >= threshold and node.tag not in ("body", "html"):
            found.append(best_below[id(node)])
        else:
            stack.extend(node.children)
    wide = []
    for node in found:
        up = node
        while up:
            if up.tag in ("article", "main"):
                node = up
            up = up.parent
        wide.append(node)
    return wide


def main_text(html: str | None) -> str:
    if not html:
        return ""
    root, pieces = parse(html)
    parts = article_parts(root, measure(root, pieces))
    inside = bytearray(len(pieces))
    for part in parts:
        inside[part.start:part.end] = b"\x01" * (part.end - part.start)
    blocks, block = [], []
    for kept, piece in zip(inside, pieces):
        if piece is None:
            blocks.append("".join(block))
            block = []
        elif kept and not piece[1].out:
            block.append(piece[0])
    blocks.append("".join(block))
    tidy = (" ".join(unescape(b).split()) for b in blocks)
    return "\n\n".join(b for b in tidy if b)


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Every row of ``pages`` with ``text`` and ``n_chars`` in place of the
    html column."""
    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(x) for x in batch], dtype=object)

    with_text = replace_columns(pages, {"text": texts(name(html).cast("string"))})
    return replace_columns(with_text.drop(html), {"n_chars": F.length("text").cast("long")})
