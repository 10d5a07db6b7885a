"""The main text of web pages by scoring their element trees.

Every paragraph earns points for its length and its commas, less where its text is mostly
links. It passes them to the element that holds it, and half of them to the next one up.
The element with most points is the article, or the article or main element around it, or, on
pages of plain divisions, the smallest one around it that holds nearly all points. Plain
paragraphs and headings beside it belong to it. So do other siblings that are not mostly links;
beside an article or main element, only those with a good share of its points.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliograph.sources.tables import table_path

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
# Elements that never hold article text.
NEVER = frozenset("script style noscript template head title nav aside footer form button select textarea input iframe object svg canvas dialog menu audio video".split())
ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar toolbar".split())
# Words in class or id that name page furniture.
FURNITURE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|notification|newsletter|subscribe|popup|modal|nav|navbar|navigation"
    r"|menu|breadcrumbs?|sidebar|side|masthead|topbar|footer|comments?|discussion|disqus|replies|respond|related|recommended|share|sharing|social|widget|login|signup|toolbar|pagination)(?:$|[\s_-])"
)
# Names that only tell how a wrapper is laid out, such as "with-sidebar".
LAYOUT = re.compile(r"(?<!\S)(?:(?:\S*[_-])?(?:has|no|with|without)[_-]\S*|elementor-widget(?:-container|-wrap|-text-editor|-theme-post-content)?(?!\S))")
# Readers' comments are often longer than the article, so their text counts less.
DISCUSSION, DISCUSSION_WEIGHT = re.compile(r"comment|discussion|disqus|replies|respond"), 0.2
WHOLE = frozenset("html body main article".split())
# On pages of plain divisions, the article is the smallest element with this share of the points.
MOST_POINTS = 0.9
# Elements that can stand in a head, and those whose content says nothing about its end.
HEAD = frozenset("html head title base basefont bgsound link meta script style noscript noframes template".split())
APART = frozenset("noscript template".split())
# A start tag of the first kind ends an open element of the second.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
HOLDERS = frozenset("ul ol dl table tbody thead tfoot select".split())


class Element:
    __slots__ = ("tag", "parent", "skip", "named", "points", "chars", "linked", "held", "kept")

    def __init__(self, tag: str, parent: "Element | None", skip: bool):
        self.tag, self.parent, self.skip = tag, parent, skip
        # The nearest element around the text that is named like page furniture.
        self.named: Element | None = parent and parent.named
        self.points, self.chars, self.linked = 0.0, 0, 0
        # The points of all text inside, and whether that text belongs to the article.
        self.held, self.kept = 0.0, False

    def inside(self, other: "Element") -> bool:
        at = self
        while at is not None and at is not other:
            at = at.parent
        return at is not None


class Tree(HTMLParser):
    """Collects the blocks of text of a page, each with the element that holds it."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.here = Element("html", None, False)
        self.elements = [self.here]
        self.blocks: list[tuple[Element, str, int]] = []
        self.text: list[str] = []
        self.linked = 0
        self.head: Element | None = None
        # Elements named like furniture, outer ones first, with the weight of their text.
        self.named: dict[Element, float] = {}
        self.stories: dict[str, list[Element]] = {"main": [], "article": []}

    def holder(self) -> Element:
        at = self.here
        while at.tag in INLINE and at.parent is not None:
            at = at.parent
        return at

    def flush(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((self.holder(), text, min(self.linked, len(text))))
        self.text, self.linked = [], 0

    def furniture(self, tag: str, given: dict[str, str]) -> bool:
        if tag in NEVER or tag == "header" and not self.inside("article", "main"):
            return True
        return "hidden" in given or given.get("aria-hidden") == "true" or given.get("role") in ROLES or "display:none" in given.get("style", "").replace(" ", "")

    def open(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        given = {k: (v or "").lower() for k, v in attrs}
        self.here = new = Element(tag, self.here, self.here.skip or self.furniture(tag, given))
        if new.skip:
            return
        self.elements.append(new)
        names = [LAYOUT.sub("", given[k]) for k in ("class", "id") if k in given]
        if not any(FURNITURE.search(n) for n in names):
            if tag in self.stories:
                self.stories[tag].append(new)
        elif tag not in WHOLE:
            new.named = new
            self.named[new] = DISCUSSION_WEIGHT if any(DISCUSSION.search(n) for n in names) else 1.0

    def inside(self, *tags: str) -> bool:
        at = self.here
        while at is not None and at.tag not in tags:
            at = at.parent
        return at is not None

    def close_to(self, tags: set[str], stop: frozenset[str]) -> None:
        """End the nearest open element of ``tags``, unless one of ``stop`` lies between."""
        at = self.here
        while at.parent is not None and at.tag not in tags:
            if at.tag in stop:
                return
            at = at.parent
        if at.parent is not None:
            self.here = at.parent

    def end_head(self) -> None:
        """End an open head, as its end tag may be left out."""
        at = self.here
        while at is not None and at is not self.head:
            if at.tag in APART:
                return
            at = at.parent
        if at is not None:
            self.flush()
            self.here = at.parent
        self.head = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.head is not None and tag not in HEAD:
            self.end_head()
        if tag in INLINE:
            if tag == "br":
                self.text.append(" ")
        else:
            self.flush()
            self.close_to({"p"}, frozenset(self.block_tags))
            if tag in CLOSES:
                self.close_to(CLOSES[tag], HOLDERS)
        if tag not in VOID:
            self.open(tag, attrs)
            if tag == "head":
                self.head = self.here

    # Elements that a paragraph can lie in: an open one above them is not ended from inside.
    block_tags = frozenset("html body div section article main header footer aside nav blockquote li td th dd figure form ul ol table button object".split())

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.flush()
        at = self.here
        while at.parent is not None and at.tag != tag:
            if tag in INLINE and at.tag not in INLINE:
                return
            at = at.parent
        if at.parent is not None:
            self.here = at.parent

    def handle_data(self, data: str) -> None:
        if self.here is self.head and data.strip():
            self.end_head()
        if not self.here.skip:
            self.text.append(data)
            if self.inside_link():
                self.linked += len(data)

    def inside_link(self) -> bool:
        at = self.here
        while at.tag in INLINE and at.parent is not None:
            if at.tag == "a":
                return True
            at = at.parent
        return False


def points_of(text: str, linked: int) -> float:
    return (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - linked / len(text))


def without_furniture(tree: Tree) -> list[tuple[Element, str, int]]:
    """The blocks of a page outside its furniture.

    Wrappers of the whole article may be named like furniture too. Such an element is kept if it
    holds the page's main element or only article, or more points than the text around it.
    """
    own, total, inner = defaultdict(float), defaultdict(float), defaultdict(list)
    for element, text, linked in tree.blocks:
        own[element.named] += points_of(text, linked)
    for element in reversed(tree.named):
        outer = element.parent.named
        total[element] += own[element]
        total[outer] += total[element]
        inner[outer].append(element)
    story = tree.stories["main"] or tree.stories["article"]
    at = story[0].named if len(story) == 1 else None
    if len(story) == 1:
        inner[at] = [e for e in inner[at] if e.inside(story[0])]
    kept, outer = {None}, at
    while outer is not None:
        kept.add(outer)
        outer = outer.parent.named
    while inner[at]:
        most = max(inner[at], key=lambda e: total[e] * tree.named[e])
        if total[most] * tree.named[most] <= own[at]:
            break
        kept.add(most)
        at = most
    return [block for block in tree.blocks if block[0].named in kept]


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, one per line; empty if there is none."""
    tree = Tree()
    tree.feed(html or "")
    tree.close()
    tree.flush()
    blocks = without_furniture(tree)
    if not blocks:
        return ""
    for element, text, linked in blocks:
        points = points_of(text, linked)
        container = element if element.tag in ("div", "section", *WHOLE) else element.parent or element
        container.points += points
        if container.parent is not None:
            container.parent.points += 0.5 * points
        element.chars += len(text)
        element.linked += linked
        element.held += points
    # Elements stand in page order: inner ones hand their sums on before outer ones do.
    for element in reversed(tree.elements):
        if element.parent is not None:
            element.parent.chars += element.chars
            element.parent.linked += element.linked
            element.parent.held += element.held
    best = max(tree.elements, key=lambda e: e.points * (1 - e.linked / max(e.chars, 1)))
    at = best
    while at is not None and at.tag not in ("article", "main"):
        at = at.parent
    if at is None:
        # Page builders wrap each block in elements of its own: take what holds most of the page.
        while best.parent is not None and best.held < MOST_POINTS * tree.elements[0].held:
            best = best.parent
    best = at or best
    wrapped = best.tag not in ("article", "main")
    for element in tree.elements:
        outer = element.parent
        # Plain divisions of links are menus, wherever they stand.
        links = wrapped and element.tag in ("div", "section") and element.linked >= 0.5 * element.chars
        element.kept = element is best or outer is not None and outer.kept and not links
        if element.kept or best.parent is None or outer is not best.parent:
            continue
        # A neighbour of the article is part of it if it reads like text.
        plain = element.tag in ("p", "h1", "h2", "h3", "blockquote", "pre", "ul", "ol", "table")
        enough = wrapped or element.points >= 0.2 * best.points
        element.kept = (plain or enough) and element.linked < 0.3 * element.chars
    return "\n".join(text for element, text, _ in blocks if element.kept)


def extracted(pages: DataFrame) -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars`` (its code points).

    NULL and empty pages, and pages without an article, give an empty text; unclosed and
    stray tags are read as browsers do; repeated rows are kept; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column(2)]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return rows.mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of all ``pages``."""
    return extracted(spark.read.parquet(table_path(source_dir, "pages")))
