"""Main text of web pages by composite text density.

Every block of a page's tree gets a density: characters per tag, lowered where
many of them are links. The subtree whose children's densities sum highest is
the core of the article; the lowest density on its way up to the body is the
threshold at which neighbouring blocks still belong to it. Where the core lies
in an article or main element, only text in such elements is considered.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keepsake.llm.tables import read

#: Elements that never hold article text.
SKIPPED = frozenset(
    "head script style noscript template nav footer aside button select textarea svg math iframe object canvas"
    " audio video dialog menu".split()
)
#: Elements of a page's head; anything else ends a head that was left open.
HEAD_PARTS = frozenset("head title base link meta style script noscript template".split())
#: Elements without content or end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that run inside a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rb rp rt s samp small"
    " span strike strong sub sup time tt u var".split()
)
#: What a start tag ends if it is still open.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Elements inside which an open item of an outer list or table stays open.
SCOPES = frozenset("ul ol dl table body html".split())
#: Names, roles and classes of blocks that are never the article, whatever they hold.
EXTRAS = re.compile(
    r"(?:^|[_-])(?:ads?|adverts?|advertisement|adsense|sponsor(?:ed)?|promo|cookies?|consent|notice|popup|comments?"
    r"|disqus|respond|share|sharing|social|newsletter|subscribe|related)(?:$|[_-])",
    re.I,
)
#: Those of the page's frame. Wrappers around frame and article often bear such a name too.
FRAME = re.compile(
    r"(?:^|[_-])(?:banner|modal|sidebar|menu|nav|navbar|navigation|breadcrumbs?|pagination|footer|contentinfo"
    r"|complementary|masthead|(?:site|page|top)-header|search)(?:$|[_-])|^header$",
    re.I,
)
#: Parts of a name by which a block says what it has, not what it is.
STATES = re.compile(r"^(?:no|has|with|without|is|hide|show)[_-]|[_-](?:open|closed|enabled|disabled|on|off)$", re.I)
WRAPPERS = re.compile(r"(?:^|[_-])(?:wrap(?:per)?|content|container|layout|main|page|primary)(?:$|[_-])", re.I)
WHOLE = frozenset(["html", "body", "main"])
ARTICLES = ("article", "main")
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup".split())
#: What a block's element and names say about it.
PLAIN, WRAPPER, FURNITURE, EXTRA = range(4)
#: A form, header or wrapper is the text if it holds more than this share of the page's text outside links.
MOST_TEXT = 0.75


def _kind(tag: str, names: list[str]) -> int:
    """What a block is by its names; an article element can only be an extra, such as a reader's comment."""
    kind = PLAIN
    for name in names:
        if EXTRAS.search(name):
            kind = max(kind, WRAPPER if STATES.search(name) else EXTRA)
        elif tag != "article" and FRAME.search(name):
            kind = max(kind, WRAPPER if STATES.search(name) or WRAPPERS.search(name) else FURNITURE)
    return kind


class _Linked(str):
    """Text inside a link."""


class _Node:
    __slots__ = ("tag", "up", "down", "chars", "tags", "link_chars", "link_tags", "skipped", "kind", "density")

    def __init__(self, tag: str, up: _Node | None, skipped: bool, kind: int = PLAIN):
        self.tag, self.up, self.skipped, self.kind = tag, up, skipped, kind
        self.down: list[_Node | str] = []
        self.chars = self.link_chars = self.link_tags = 0
        self.tags, self.density = 1, 0.0


class _Tree(HTMLParser):
    """Blocks of a page with their text; inline elements count as tags of their block."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.top = self.now = _Node("html", None, False)
        self.blocks = [self.top]
        self.open = Counter()
        self.links = 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "body" or self.now.tag == "head" and tag not in HEAD_PARTS:
            self._end(("head",))
        if tag in VOID:
            if tag in ("br", "hr"):
                self.now.down.append(" ")
            self.now.tags += 1
            return
        if tag in INLINE:
            self.now.tags += 1
            if tag == "a":
                self.links += 1
                self.now.link_tags += 1
            return
        self.links = 0
        self._end(ENDS.get(tag, ()), SCOPES)
        self._end(("p",), SCOPES)
        known = dict(attrs) if attrs else {}
        skipped = self.now.skipped or tag in SKIPPED or "hidden" in known or known.get("aria-hidden") == "true"
        kind = WRAPPER if tag == "form" or tag == "header" and not self.open["article"] else PLAIN
        if not skipped and known and tag not in WHOLE:
            names = " ".join(known.get(k) or "" for k in ("class", "id", "role")).split()
            kind = max(kind, _kind(tag, names))
        node = _Node(tag, self.now, skipped or kind == EXTRA, kind)
        self.now.down.append(node)
        self.blocks.append(node)
        self.open[tag] += 1
        self.now = node

    def updatepos(self, i: int, j: int) -> int:
        """Line numbers are not needed."""
        return j

    def _end(self, tags, scopes=frozenset()) -> None:
        """Close the innermost open block among ``tags``, unless a scope lies in between."""
        if not any(self.open[tag] for tag in tags):
            return
        at = self.now
        while at.tag not in tags:
            if at.tag in scopes:
                return
            at = at.up
        while self.now is not at.up:
            self.open[self.now.tag] -= 1
            self.now = self.now.up

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = max(0, self.links - 1)
        elif tag not in INLINE and tag not in VOID:
            self.links = 0
            self._end((tag,))

    def handle_data(self, data: str) -> None:
        if self.now.tag == "head" and not data.isspace():
            self._end(("head",))
        at = self.now
        if not at.skipped:
            at.down.append(_Linked(data) if self.links else data)
            n = len(data) - data.count(" ")
            at.chars += n
            if self.links:
                at.link_chars += n


def _skip_furniture(blocks: list[_Node]) -> None:
    """Skip furniture, unless it holds all articles or all text of the page, and wrappers that hold neither an article nor most text."""
    if not any(node.kind for node in blocks):
        return
    plain, articles = {}, {}
    for node in reversed(blocks):
        own = plain[id(node)] = plain.get(id(node), 0) + node.chars - node.link_chars
        held = articles[id(node)] = articles.get(id(node), 0) + (node.tag in ARTICLES and not node.skipped)
        if node.up and not node.skipped:
            plain[id(node.up)] = plain.get(id(node.up), 0) + own
            articles[id(node.up)] = articles.get(id(node.up), 0) + held
    text, every = plain[id(blocks[0])], articles[id(blocks[0])]
    for node in blocks:
        held, own = articles[id(node)], plain[id(node)]
        if node.kind == FURNITURE:
            node.skipped |= not (held == every if every else own == text)
        elif node.kind == WRAPPER:
            node.skipped |= not held and own <= MOST_TEXT * text
        if node.up and node.up.skipped:
            node.skipped = True


def _weigh(blocks: list[_Node]) -> None:
    """Sum counts up the tree, then give every block its density."""
    for node in reversed(blocks):
        if node.up and not node.skipped:
            up = node.up
            up.chars += node.chars
            up.tags += node.tags
            up.link_chars += node.link_chars
            up.link_tags += node.link_tags
    linked = _linked_share(blocks[0])
    for node in blocks:
        if node.chars and not node.skipped:
            node.density = _density(node, linked)


def _linked_share(page: _Node) -> float:
    return page.link_chars / max(1, page.chars)


def _density(node: _Node, linked: float) -> float:
    """Composite text density of a block with text, on a page with the given share of text in links."""
    links = max(1, node.link_chars)
    plain = max(1, node.chars - node.link_chars)
    base = log(log(node.chars / plain * links + linked * node.chars + e))
    adjusted = log(max(1.0, node.chars / links * node.tags / max(1, node.link_tags)))
    return node.chars / node.tags * adjusted / base


def _parts(node: _Node, linked: float) -> list[_Node]:
    """The blocks right below a node; text that stands between them forms blocks of its own."""
    parts: list[_Node] = []
    bare = None
    for item in node.down:
        if not isinstance(item, str):
            parts.append(item)
            bare = None
            continue
        if bare is None:
            bare = _Node("", node, node.skipped)
            parts.append(bare)
        bare.down.append(item)
        n = len(item) - item.count(" ")
        bare.chars += n
        if isinstance(item, _Linked):
            bare.link_chars += n
            bare.link_tags += 1
            bare.tags += 1
    for part in parts:
        if not part.tag and part.chars:
            part.density = _density(part, linked)
    return parts


def _collect(node: _Node, blocks: list[str]) -> None:
    """Texts of the blocks below a node, in page order. Works without recursion: pages nest deeply."""
    line: list[str] = []
    todo: list = [node]

    def close() -> None:
        if text := " ".join("".join(line).split()):
            blocks.append(text)
        line.clear()

    while todo:
        item = todo.pop()
        if isinstance(item, str):
            line.append(item)
        elif item is None:
            close()
        elif not item.skipped:
            close()
            todo.append(None)
            todo.extend(reversed(item.down))
    close()


def main_text(html: str | None) -> str:
    """The article of a whole page: its blocks in page order, one per line."""
    tree = _Tree()
    tree.feed(html or "")
    tree.close()
    _skip_furniture(tree.blocks)
    _weigh(tree.blocks)
    sums = [sum(c.density for c in n.down if not isinstance(c, str)) for n in tree.blocks]
    core = tree.blocks[max(range(len(sums)), key=sums.__getitem__)]
    least, path, at = core.density, set(), core
    bounded = False
    while at:
        path.add(id(at))
        least = min(least, at.density)
        bounded = bounded or at.tag in ARTICLES
        at = at.up
    holders = set()
    if bounded:
        for node in tree.blocks:
            if node.tag in ARTICLES and not node.skipped:
                at = node.up
                while at and id(at) not in holders:
                    holders.add(id(at))
                    at = at.up
    linked = _linked_share(tree.top)
    blocks: list[str] = []
    headings: list[_Node] = []
    todo = [(tree.top, False, True)]
    while todo:
        node, inside, whole = todo.pop()
        inside = inside or node.tag in ARTICLES
        if node.skipped:
            continue
        if node is not core and (id(node) in path or bounded and not inside and id(node) in holders):
            todo.extend((part, inside, True) for part in reversed(_parts(node, linked)))
        elif bounded and not inside:
            continue
        # Short text has a low density even without links; inside an article element it still belongs there.
        elif node is core or node.density >= least or inside and whole and not node.link_tags:
            for kept in (*headings, node):
                _collect(kept, blocks)
            headings.clear()
        elif node.tag in HEADINGS:
            headings.append(node)
        elif node.link_tags:
            headings.clear()
            if node.tag:  # a block of many links may still hold paragraphs
                todo.extend((part, inside, False) for part in reversed(_parts(node, linked)))
    return "\n".join(blocks)


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text``, ``n_chars`` for every row of ``pages``.

    NULL and empty pages have an empty text. Repeated rows and NULL ids or
    addresses are kept as they are. Other columns are ignored.
    """

    def run(batches):
        for batch in batches:
            texts = [main_text(None if h is None else h.decode("utf-8", "replace")) for h in batch.column(2).to_pylist()]
            sizes = pa.array(map(len, texts), pa.int64())
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.string()), sizes], names)

    names = ["page_id", "url", "text", "n_chars"]
    slim = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("binary"))
    return slim.mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract(read(spark, source_dir, "pages"))
