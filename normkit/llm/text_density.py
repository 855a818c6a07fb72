"""Main text of web pages by composite text density.

The page becomes a tree. Parts that are never the article (menus, page headers, footers, sidebars,
notices, adverts, forms, scripts, reader comments) are cut off by tag, role or class name, however long
they are. Only a frame is spared: a form or a named box that holds the page's title or article.

For every remaining node the density is its characters outside links per tag, and its density sum adds
up the densities of its children. Where the page marks its article, the article whose nodes add up to
the most density is the text. Elsewhere the node with the greatest density sum is chosen. From there the
choice climbs towards the body while the parent is at least as dense as the body. Beside the path that
is left, headings and plain paragraphs stay, and so do sections that reach the lowest density on it.

Defined results: a null, empty or tag-only page has an empty text, and so has a page of menus alone; a
page cut off in the middle is read as far as it goes; repeated rows give equal texts; an empty table
stays empty. Time grows in proportion to a page's length, however deep its tags are nested.
"""

from __future__ import annotations

import itertools
import re
from collections import defaultdict
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q ruby s samp small span strike strong sub "
    "sup time tt u var wbr".split()
)
#: Blocks of plain text, which belong to the text beside them.
PLAIN = INLINE | set("blockquote dl figure h1 h2 h3 h4 h5 h6 header hgroup ol p pre table ul".split())
#: Never read as text, whatever they hold.
UNSEEN = set("head title script style noscript template svg canvas iframe object button select textarea".split())
#: What a head may hold; anything else ends it, as in browsers.
HEAD_PARTS = set("head html title base basefont bgsound link meta noframes noscript script style template".split())
WHOLE = set("html body main article".split())

#: How firmly a part is cut off: a loose one is spared if it holds a title or an article, a named one if
#: it holds an article with its title.
LOOSE, NAMED, FIRM = 1, 2, 3
CUT_TAGS = {"nav": FIRM, "footer": FIRM, "aside": FIRM, "menu": FIRM, "form": LOOSE, "dialog": LOOSE}
CUT_ROLES = {
    "navigation": FIRM, "contentinfo": FIRM, "complementary": FIRM, "menu": FIRM, "menubar": FIRM, "banner": NAMED,
    "search": NAMED, "alert": NAMED, "form": LOOSE, "dialog": LOOSE,
}
LOOSE_NAMES = set("form modal popup widget".split())
#: Words that name a side part wherever they stand in a class name.
SIDE_NAMES = set(
    "ad ads advert adverts advertisement breadcrumb breadcrumbs comment commentlist comments consent cookie cookies disqus "
    "footer gdpr masthead menu nav navbar navigation newsletter pager pagination promo recommended related replies sidebar "
    "sponsor sponsored".split()
)
#: Words that do so alone or beside a word for a place or a kind of box, unlike post-header or market-share.
UNSURE_NAMES = set("banner header notice respond share sharing social subscribe".split())
PLACES = set("area bar bottom box buttons container global icons legal links list main page privacy section site top wrapper".split())
#: Names such as has-sidebar or comments-open tell a state of what is around the part.
STATES = set("has with without no open closed enabled disabled".split())

#: Opening one of these closes an open paragraph, as browsers do.
CLOSES_P = set(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu "
    "nav ol p pre section table ul".split()
)
P_SCOPE = ("article", "section", "div", "td", "li", "body", "blockquote")
#: Elements that end one of their kind before them, with the tags that keep an outer one open.
REPEATS = {
    "li": (("li",), ("ul", "ol")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)), "tr": (("tr",), ("table",)),
    "td": (("td", "th"), ("tr", "table")), "th": (("td", "th"), ("tr", "table")), "option": (("option",), ("select",)),
}


class Node:
    __slots__ = ("article", "chars", "children", "cut", "links", "parent", "sum", "tag", "tags", "title", "total", "unseen")

    def __init__(self, tag: str, parent: Node | None, cut: int = 0, unseen: bool = False):
        self.tag, self.parent, self.cut, self.unseen, self.children = tag, parent, cut, unseen, []
        self.chars = self.links = self.tags = 0
        self.sum = self.total = 0.0
        self.title, self.article = tag == "h1", 0

    def density(self) -> float:
        return (self.chars - self.links) / max(1, self.tags)


def named_cut(name: str, first_only: bool = False) -> int:
    """How firmly one class name or id marks a side part."""
    words = re.sub(r"(?<=[a-z])(?=[A-Z])", "-", name).lower().replace("_", "-").split("-")
    if STATES.intersection(words):
        return 0
    if SIDE_NAMES.intersection(words[:1] if first_only else words):
        return NAMED
    if first_only:
        return 0
    if LOOSE_NAMES.intersection(words):
        return LOOSE
    unsure = UNSURE_NAMES.intersection(words)
    return NAMED if unsure and all(word in PLACES or word in UNSURE_NAMES for word in words) else 0


class _Tree(HTMLParser):
    """Builds the tree; ``open`` holds the depths at which each tag is open, so nothing climbs the tree."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("html", None)
        self.path, self.open = [self.root], defaultdict(list)

    def _depth(self, tags) -> int:
        return max((self.open[tag][-1] for tag in tags if self.open.get(tag)), default=0)

    def _close(self, tags, scope=()) -> None:
        """Close the innermost of ``tags`` unless one of ``scope`` was opened inside it."""
        depth = self._depth(tags)
        if depth and depth > self._depth(scope):
            while len(self.path) > depth:
                self.open[self.path.pop().tag].pop()

    def _cut(self, tag: str, attrs: dict[str, str]) -> int:
        if tag in ("html", "body", "main"):
            return 0
        if not attrs and tag != "header":
            return CUT_TAGS.get(tag, 0)
        names = f"{attrs.get('class', '')} {attrs.get('id', '')}".split()
        if tag == "article":  # its names often list topics, as in category-ads
            return max((named_cut(name, first_only=True) for name in names), default=0)
        inside = self.open.get("article") or self.open.get("main")
        if tag == "header" and not inside:
            return FIRM
        if inside:
            names = [name for name in names if name.lower() != "header"]
        firm = [CUT_TAGS.get(tag, 0), CUT_ROLES.get(attrs.get("role", "").lower(), 0), *map(named_cut, names)]
        return max(firm)

    def handle_starttag(self, tag, attrs):
        if tag not in HEAD_PARTS and self.path[-1].tag in HEAD_PARTS:
            self._close(("head",), ("body", "noscript", "template"))
        if tag in CLOSES_P:
            self._close(("p",), P_SCOPE)
        if tag in REPEATS:
            self._close(*REPEATS[tag])
        named = {name: value or "" for name, value in attrs}
        hidden = tag not in WHOLE and ("hidden" in named or named.get("aria-hidden") == "true")
        node = Node(tag, self.path[-1], self._cut(tag, named), tag in UNSEEN or hidden)
        node.parent.children.append(node)
        if tag not in VOID:
            self.open[tag].append(len(self.path))
            self.path.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        self._close((tag,))

    def handle_data(self, data):
        if self.path[-1].tag == "head" and data.strip():
            self._close(("head",))
        self.path[-1].children.append(data)


def _in_order(top: Node, with_cut: bool = False) -> list[Node]:
    """Nodes that can be seen, those cut off only ``with_cut``, parents first."""
    found = [top]
    for node in found:
        found.extend(
            child for child in node.children if isinstance(child, Node) and not child.unseen and (with_cut or not child.cut)
        )
    return found


def _measure(root: Node) -> None:
    """Spare the frames, and add up characters, tags and densities of what is not cut off."""
    for node in reversed(_in_order(root, with_cut=True)):
        node.chars += sum(len("".join(child.split())) for child in node.children if isinstance(child, str))
        if node.tag == "a":
            node.links = node.chars
        if node.tag in ("article", "main") and not node.cut:
            node.article = 2 if node.title else 1
        if (node.cut == LOOSE and (node.title or node.article)) or (node.cut == NAMED and node.article == 2):
            node.cut = 0
        up = node.parent
        if up and not node.cut:
            up.chars, up.links, up.tags = up.chars + node.chars, up.links + node.links, up.tags + node.tags + 1
            up.sum, up.total = up.sum + node.density(), up.total + node.density() + node.total
            up.title, up.article = up.title or node.title, max(up.article, node.article)


def _choose(root: Node) -> Node:
    """Top of the main text; what does not belong to it below is cut off."""
    nodes = _in_order(root)
    articles = [node for node in nodes if node.tag == "article" and node.chars > node.links]
    if articles:
        return max(articles, key=lambda node: node.total + node.density())
    frames = [node for node in nodes if node.tag == "main" and node.chars] or [node for node in nodes if node.tag == "body"]
    frame = max(frames, key=lambda node: node.chars, default=root)
    best = max(_in_order(frame), key=lambda node: node.sum)
    while best is not frame and (best.tag in INLINE or best.parent.density() >= frame.density()):
        best = best.parent
    path = [best]
    while path[-1] is not frame:
        path.append(path[-1].parent)
    least = min(node.density() for node in path)
    for below, node in itertools.pairwise(path):
        for child in node.children:
            if isinstance(child, Node) and child is not below and child.density() < least:
                if child.tag not in PLAIN or 2 * child.links > child.chars:
                    child.cut = FIRM
    return frame


def main_text(html: str | None) -> str:
    tree = _Tree()
    tree.feed(html or "")
    tree.close()
    _measure(tree.root)
    pieces, open_ = [], [_choose(tree.root)]
    while open_:
        item = open_.pop()
        if isinstance(item, str):
            pieces.append(item)
        elif not (item.cut or item.unseen):
            edge = [] if item.tag in INLINE else [" "]
            open_.extend(reversed(edge + item.children + edge))
    return " ".join("".join(pieces).split())


@F.arrow_udf(StringType())
def _main_text(pages: pa.Array) -> pa.Array:
    return pa.array([main_text(page.as_py()) for page in pages], pa.string())


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add ``text`` and its code points ``n_chars``."""
    return pages.withColumn("text", _main_text(F.col(html_col))).withColumn("n_chars", F.length("text").cast("bigint"))
