"""Main text of web pages by composite text density.

Every element of a page gets a density: characters per tag, less where much of
the text is links. The element whose children have the greatest sum of
densities lies in the article; the lowest density on its path to the body is
the threshold by which other parts count as article too. The article or main
element around them is taken whole, and a title that stands outside is added.

Names such as "sidebar" tell what is no article, but they also stand on page
wrappers. A part goes by its name only if the article lies elsewhere.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements that are part of a line of text: they make no block and no node of their own.
INLINE = {"abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins",
          "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub",
          "sup", "time", "tt", "u", "var"}
# An open element of these ends where another of its group begins.
SIBLINGS = [{"li"}, {"dt", "dd"}, {"tr"}, {"td", "th"}, {"option"}, {"thead", "tbody", "tfoot"}]
# What an open paragraph contains at most: any other block ends it.
SCOPES = {"li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"table"}, "th": {"table"},
          "thead": {"table"}, "tbody": {"table"}, "tfoot": {"table"}, "option": {"select"}}
# Never article text.
DROPPED = {"head", "title", "script", "style", "noscript", "template", "nav", "footer", "aside", "button", "select",
           "textarea", "iframe", "object", "svg", "canvas", "audio", "video", "dialog", "menu"}
DROPPED_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "menu",
                 "alertdialog"}
# First or last words of class names and ids of such parts.
DROPPED_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "adsense", "banner", "breadcrumb", "breadcrumbs",
    "consent", "cookie", "cookies", "disclaimer", "footer", "gdpr", "login", "masthead", "menu", "modal", "nav", "navbar",
    "navigation", "newsletter", "notice", "overlay", "pager", "pagination", "paywall", "popup", "promo", "promoted", "promotion",
    "recommended", "share", "sharing", "sidebar", "signup", "skip", "social", "sponsor", "sponsored", "subscribe",
    "subscription", "toolbar", "topbar"}
# The same of readers' comments, which may well be longer than the article.
COMMENT_NAMES = {"comment", "comments", "commentlist", "disqus", "replies", "respond", "responses"}
# Names of articles and their sections as often as of other parts: these go if they are lists of links.
UNSURE_NAMES = {"discussion", "related", "search", "widget", "widgets"}
NAMES = DROPPED_NAMES | COMMENT_NAMES | UNSURE_NAMES
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements that hold the article, whatever their class says.
KEPT = {"html", "body", "main", "article", "h1"}


@dataclass
class Node:
    """An element; ``parts`` are its texts and child elements in order."""

    tag: str
    parent: Node | None = None
    dropped: bool = False
    names: frozenset[str] = frozenset()
    in_article: bool = False
    parts: list = field(default_factory=list)
    own_chars: int = 0
    chars: int = 0
    tags: int = 0
    link_chars: int = 0
    link_tags: int = 0
    density: float = 0.0
    density_sum: float = 0.0


def _is_dropped(tag: str, attrs: dict[str, str | None]) -> bool:
    if tag in DROPPED or "hidden" in attrs or attrs.get("aria-hidden") == "true":
        return True
    if (attrs.get("role") or "").lower() in DROPPED_ROLES:
        return True
    return bool(re.search(r"display:\s*none", attrs.get("style") or ""))


def _names(tag: str, attrs: dict[str, str | None], in_article: bool) -> frozenset[str]:
    """The telling words in an element's class names and id; a form is named by its tag.

    Ids of headings and of an article's sections are link targets named after
    what the text is about; only a section of comments is named for what it is.
    """
    found = {tag} & {"form"}
    for key in ("class", "id"):
        known = NAMES
        if key == "id" and tag in HEADINGS:
            continue
        if key == "id" and tag == "section" and in_article:
            known = COMMENT_NAMES
        for name in (attrs.get(key) or "").split():
            words = re.sub(r"([a-z])([A-Z])", r"\1-\2", name).lower().replace("_", "-").split("-")
            if words[0] not in ("has", "no", "with", "without"):
                found |= known & {words[0], words[-1]}
    return frozenset(found)


class _Tree(HTMLParser):
    """Builds the tree of a page, closing what its author left open."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("html")
        # How many elements of each tag are open: none is looked for in vain, however deep the page is.
        self.open = Counter()

    def _close(self, tags: set[str], within: set[str] = frozenset()) -> None:
        """Close the innermost open element of ``tags``, unless one of ``within`` is open inside it."""
        node = self.at
        if not any(self.open[tag] for tag in tags):
            return
        while node is not self.root and node.tag not in within:
            if node.tag in tags:
                while self.at is not node.parent:
                    self.open[self.at.tag] -= 1
                    self.at = self.at.parent
                return
            node = node.parent

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.at.parts.append(" ")
            return
        named = dict(attrs)
        if tag in ("html", "body"):
            return
        dropped = _is_dropped(tag, named)
        names = _names(tag, named, self.at.in_article)
        if tag in INLINE and not dropped and names <= UNSURE_NAMES:
            return
        if tag == "a":
            self._close({"a"})
        elif tag not in INLINE:
            self._close({"p"}, {"article", "section", "div", "td", "th", "li", "blockquote", "aside", "button"})
        for group in SIBLINGS:
            if tag in group:
                self._close(group, SCOPES[tag])
        node = Node(tag, self.at, dropped, names, self.at.in_article or tag in ("article", "main"))
        self.at.parts.append(node)
        if tag not in VOID:
            self.at = node
            self.open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._close({tag})

    def handle_data(self, data: str) -> None:
        self.at.parts.append(data)
        self.at.own_chars += len("".join(data.split()))


def _in_order(root: Node) -> list[Node]:
    """The elements that may hold text, parents first, without those dropped."""
    found, stack = [], [root]
    while stack:
        node = stack.pop()
        found.append(node)
        stack.extend(p for p in reversed(node.parts) if isinstance(p, Node) and not p.dropped)
    return found


def _count(nodes: list[Node]) -> None:
    for node in reversed(nodes):
        node.chars, node.tags, node.link_chars, node.link_tags = node.own_chars, 0, 0, 0
        for part in node.parts:
            if isinstance(part, Node) and not part.dropped:
                node.chars += part.chars
                node.tags += part.tags + 1
                node.link_chars += part.link_chars
                node.link_tags += part.link_tags + (part.tag == "a")
        if node.tag == "a":
            node.link_chars = node.chars


def _unlinked(node: Node) -> int:
    return node.chars - node.link_chars


def _holders(nodes: list[Node]) -> set[int]:
    """The elements around the page's only title, its main element or its longest article."""
    titles = [n for n in nodes if n.tag == "h1" and _unlinked(n)]
    articles = [n for n in nodes if n.tag == "article" and not n.names]
    marks = [n for n in nodes if n.tag == "main" and n.chars] + (titles if len(titles) == 1 else [])
    if articles:
        marks.append(max(articles, key=_unlinked))
    found = set()
    for node in marks:
        while node and id(node) not in found:
            found.add(id(node))
            node = node.parent
    return found


def _drop_named(root: Node) -> None:
    """Drop page headers and what its name tells to be no article, unless the article or most of the text is in it."""
    nodes = _in_order(root)
    _count(nodes)
    holders = _holders(nodes)
    written = any(n.tag in ("article", "main") and _unlinked(n) for n in nodes)
    for node in nodes:
        # An article's own header with its title stays. Outside of articles a title may be the site's.
        if node.tag == "header" and not node.in_article:
            node.dropped = id(node) not in holders or written or (
                node.parent is root and 2 * _unlinked(node) <= _unlinked(root))
    named = [n for n in nodes if n.names and n.tag not in KEPT and id(n) not in holders]
    comments = [n for n in named if n.names & COMMENT_NAMES]
    for node in comments:
        node.dropped = True
    _count(_in_order(root))
    # Comments may be longer than the article, but they are never all there is.
    if not _unlinked(root):
        for node in comments:
            node.dropped = False
        _count(_in_order(root))
    for node in named:
        if node.names <= UNSURE_NAMES:
            node.dropped = node.link_tags > 1 and 2 * node.link_chars > node.chars
        elif not node.names & COMMENT_NAMES:
            node.dropped = 2 * _unlinked(node) <= _unlinked(root)


def _measure(nodes: list[Node]) -> None:
    _count(nodes)
    body = nodes[0]
    of_links = body.link_chars / max(1, body.chars)
    for node in nodes:
        if node.chars:
            tags, links = max(1, node.tags), max(1, node.link_chars)
            # One more than the logarithm, which is 1 on a page without links and no base then.
            base = 1 + math.log(node.chars / max(1, node.chars - node.link_chars) * node.link_chars
                                + of_links * node.chars + math.e)
            ratio = node.chars / links * tags / max(1, node.link_tags)
            node.density = node.chars / tags * max(0.0, math.log(ratio, base))
    for node in nodes[1:]:
        node.parent.density_sum += node.density


def _article(nodes: list[Node]) -> Node:
    """The element around all parts that are dense enough, and around the article or main element they lie in."""
    best = max(nodes, key=lambda n: n.density_sum)
    if not best.density_sum:
        return nodes[0]
    path, node = [], best
    while node:
        path.append(node)
        node = node.parent
    threshold = min(n.density for n in path)
    # How far up the path each element hangs.
    level, top = {id(n): i for i, n in enumerate(path)}, 0
    for node in nodes:
        if id(node) not in level:
            level[id(node)] = level[id(node.parent)]
            if node.density and node.density >= threshold:
                top = max(top, level[id(node)])
    # A section is never the whole.
    while path[top].tag == "section":
        top += 1
    for tag in ("article", "main"):
        around = [n for n in path[top:] if n.tag == tag]
        if around:
            return around[-1]
    return path[top]


def _with_title(article: Node, nodes: list[Node]) -> list:
    """The article, and if it has no title, all from the nearest one before it."""
    titled = set()
    for node in nodes:
        if node.tag == "h1" and _unlinked(node):
            while node and id(node) not in titled:
                titled.add(id(node))
                node = node.parent
    node = article
    while node.parent and id(article) not in titled:
        beside = node.parent.parts
        at = next(i for i, part in enumerate(beside) if part is node)
        for i in range(at - 1, -1, -1):
            if id(beside[i]) in titled:
                # A title right beside its text: their parent holds the article and nothing else.
                return [node.parent] if beside[i].tag == "h1" and node.parent.parent else beside[i:at + 1]
        if beside is not nodes[0].parts and any(isinstance(p, Node) and p.tag in HEADINGS for p in beside[:at]):
            article = node.parent
        node = node.parent
    return [article]


def _blocks(parts: list) -> list[str]:
    blocks, line = [], []

    def end() -> None:
        text = " ".join("".join(line).split())
        if text:
            blocks.append(text)
        line.clear()

    stack = parts[::-1]
    while stack:
        part = stack.pop()
        if part is None:
            end()
        elif isinstance(part, str):
            line.append(part)
        elif not part.dropped:
            block = part.tag not in INLINE and part.tag not in ("a", "img", "wbr")
            if block:
                end()
                stack.append(None)
            stack.extend(reversed(part.parts))
    end()
    return blocks


def main_text(html: str | None) -> str:
    """The article of a page, one line per block; empty if it has none."""
    tree = _Tree()
    tree.feed(html or "")
    tree.close()
    _drop_named(tree.root)
    nodes = _in_order(tree.root)
    _measure(nodes)
    return "\n".join(_blocks(_with_title(_article(nodes), nodes)))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                      html_col: str = "html") -> DataFrame:
    """(id, url, text): the main text of every page. A null page has an empty text; repeated rows give repeated rows."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "url": batch["url"], "text": [main_text(h) for h in batch["html"]]})

    kind = pages.schema[id_col].dataType.simpleString()
    return (pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
            .mapInPandas(run, f"id {kind}, url string, text string"))
