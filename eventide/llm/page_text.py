"""The main text of web pages, found by scoring the containers of their paragraphs.

Every paragraph passes points for its length and its commas to the elements
around it, discounted by the share of its text that is links.  The element with
the most points holds the article's longest part; it is kept with the headings,
paragraphs and sections around it that are not mostly links.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from eventide.llm.columns import per_text

_MARKUP = re.compile(r"<(?:[!?]|/?[a-zA-Z])")
#: A comment, or a tag with its attributes.  Only a quote right after "=" opens a quoted value.  Nothing is tried twice.
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))*+)>""", re.S)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = frozenset("script style textarea title noscript template iframe svg".split())
#: Elements that never hold article text.
_ASIDE = frozenset("nav header footer aside button select dialog menu head".split())
_INLINE = frozenset("a abbr b bdi bdo big br cite code em font i img kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements whose names say nothing of their content: themes put words like "sidebar" on the whole page.
_WHOLE = frozenset("html body main article".split())
#: Elements that hold text themselves and pass their points on.
_TEXT = frozenset("p li blockquote pre h1 h2 h3 h4 h5 h6".split())
#: From this share of links on, text beside the article is a list of links.
_LINKS = 0.4
#: Points of a paragraph of a hundred characters.
_PARAGRAPH = 2
#: Words in a class, id or role that mark page furniture.
_FURNITURE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|disqus|footer|header|menu|modal|nav\w*|newsletter|notice|popup|"
    r"promo\w*|related|replies|search|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget|complementary|contentinfo)(?:$|[\s_-])",
    re.I,
)
#: An id of several words, none of them these, may name a section after its headline, like "related-work".
_NEVER_A_HEADLINE = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|comments?|cookies?|disqus|newsletter|popup|promo\w*|replies|sidebar|sponsor\w*|subscribe|widget)(?:$|[\s_-])", re.I)
_NAMES = re.compile(r"""(?:^|[\s"'])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>][^\s>]*))""", re.I)
_SPACE = re.compile(r"\s+")


@dataclass
class Element:
    tag: str
    parent: int
    hidden: bool
    #: A form, or named like page furniture: hidden unless it holds the article.
    doubtful: bool = False
    #: Named like furniture by its id alone: within an article it stays if it reads like text.
    section: bool = False
    score: float = 0.0


def named_like_furniture(attributes: str) -> tuple[bool, bool]:
    """Whether the names in a tag mark page furniture, and whether they may still be a headline's."""
    names: dict[str, str] = {}
    for name, *value in _NAMES.findall(attributes):
        names.setdefault(name.lower(), "".join(value))
    marked = [name for name, value in names.items() if _FURNITURE.search(value)]
    own = names.get("id", "")
    return bool(marked), marked == ["id"] and len(re.findall(r"\w[^\W_]*", own.replace("_", "-"))) > 1 and not _NEVER_A_HEADLINE.search(own)


@dataclass
class Block:
    """A run of text without a block element's border."""

    element: int
    pieces: list[str] = field(default_factory=list)
    in_links: int = 0

    def text(self) -> str:
        return _SPACE.sub(" ", html.unescape("".join(self.pieces))).strip()

    def points(self, text: str) -> float:
        return (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - min(1.0, self.in_links / len(text)))


def parse_page(page: str) -> tuple[list[Element], list[Block]]:
    """The elements of a page and its text blocks in page order; unclosed and stray tags are tolerated."""
    elements, blocks = [Element("", -1, False)], [Block(0)]
    open_now, links, at = [0], 0, 0
    # How many elements of a name are open, and where in `open_now` the block elements are.
    open_names, open_blocks = Counter(), [0]

    def close(depth: int) -> None:
        nonlocal links
        closed = [elements[e].tag for e in open_now[depth:]]
        links -= closed.count("a")
        open_names.subtract(closed)
        del open_now[depth:]
        if open_blocks[-1] >= depth:
            while open_blocks[-1] >= depth:
                open_blocks.pop()
            blocks.append(Block(open_now[-1]))

    def add(text: str) -> None:
        if text and not elements[open_now[-1]].hidden:
            blocks[-1].pieces.append(text)
            blocks[-1].in_links += len(text) if links else 0

    while begin := _MARKUP.search(page, at):
        add(page[at : begin.start()])
        found = _TAG.match(page, begin.start())
        if not found:
            # A tag that the page's end cuts off is no text.
            return elements, blocks
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if found[1]:
            if open_names[tag] > 0:
                close(next(d for d in range(len(open_now) - 1, 0, -1) if elements[open_now[d]].tag == tag))
        elif tag == "br":
            add(" ")
        elif tag in _RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in _VOID:
            if tag not in _INLINE:
                # A paragraph ends where another block begins, a list item at the next one.
                ends = {"p", tag} if tag in ("li", "dt", "dd", "tr", "td", "th", "option") else {"p"}
                if elements[open_now[open_blocks[-1]]].tag in ends:
                    close(open_blocks[-1])
            furniture, headline = named_like_furniture(found[3]) if tag not in _WHOLE and "=" in found[3] else (False, False)
            # The header of an article holds its headline.
            own_header = tag == "header" and open_names["article"] > 0
            # Inline elements are parts of a block, not containers of the article.
            hidden = elements[open_now[-1]].hidden or tag in _ASIDE and not own_header or furniture and tag in _INLINE
            elements.append(Element(tag, open_now[-1], hidden, tag == "form" or furniture, headline))
            if tag not in _INLINE:
                open_blocks.append(len(open_now))
            open_now.append(len(elements) - 1)
            open_names[tag] += 1
            links += tag == "a"
            if tag not in _INLINE:
                blocks.append(Block(len(elements) - 1))
    add(page[at:])
    return elements, blocks


def hide_furniture(elements: list[Element], told: list[tuple[Block, str]]) -> None:
    """Hide doubtful elements, except those around the article and its own sections.

    Such an element holds most of the page's points, and also the page's headline or
    main element, or else nothing outside it reads like a paragraph or is in an
    article element of its own.
    """
    if not any(e.doubtful for e in elements):
        return
    held, chars, links = ([0.0] * len(elements) for _ in range(3))
    for block, text in told:
        held[block.element] += block.points(text)
        chars[block.element] += len(text)
        links[block.element] += min(len(text), block.in_links)
    inside = [False] * len(elements)
    for e in range(1, len(elements)):
        inside[e] = inside[elements[e].parent] or elements[e].tag in ("article", "main")
    for e in range(len(elements) - 1, 0, -1):
        up, element = elements[e].parent, elements[e]
        held[up], chars[up], links[up] = held[up] + held[e], chars[up] + chars[e], links[up] + links[e]
        element.doubtful &= not (element.section and inside[e] and links[e] < _LINKS * chars[e])
    # Elements with more than half of the points lie inside one another; `level` counts those around an element.
    large = [element.doubtful and 2 * held[e] > held[0] for e, element in enumerate(elements)]
    deepest, spine = max((e for e, is_large in enumerate(large) if is_large), default=0), set()
    while deepest > 0:
        spine.add(deepest)
        deepest = elements[deepest].parent
    level, free, article = [0] * len(elements), [True] * len(elements), [False] * len(elements)
    for e in range(1, len(elements)):
        up = elements[e].parent
        level[e], free[e] = level[up] + large[e], free[up] and (large[e] or not elements[e].doubtful)
        article[e] = article[up] or elements[e].tag in ("article", "main") and e not in spine
    headline = max((level[e] for e, element in enumerate(elements) if free[e] and element.tag in ("h1", "main")), default=0)
    outside = min((level[b.element] for b, text in told if free[b.element] and (article[b.element] or b.points(text) >= _PARAGRAPH)), default=len(elements))
    for e in range(1, len(elements)):
        around = large[e] and (level[e] <= headline or level[e] <= outside)
        elements[e].hidden |= elements[elements[e].parent].hidden or elements[e].doubtful and not around


def main_text(page: str | None) -> str:
    """The article of a page: its text blocks, joined by line breaks; empty if there is none."""
    elements, blocks = parse_page(page or "")
    told = [(b, text) for b in blocks if b.pieces and (text := b.text())]
    hide_furniture(elements, told)
    told = [(b, text) for b, text in told if not elements[b.element].hidden]
    # The container of each element: the nearest one around it that is neither inline nor a text element.
    container = list(range(len(elements)))
    for e in range(1, len(elements)):
        if elements[e].tag in _INLINE or elements[e].tag in _TEXT:
            container[e] = container[elements[e].parent]
    for block, text in told:
        points = block.points(text)
        inner = container[block.element]
        share = 1.0
        while inner >= 0 and share > 0.1:
            elements[inner].score += points * share
            inner, share = elements[inner].parent, share / 2
    if not told:
        return ""
    best = max(range(len(elements)), key=lambda e: elements[e].score)
    kept = article_parts(elements, told, best)
    return "\n".join(text for block, text in told if kept[block.element])


def article_parts(elements: list[Element], told: list[tuple[Block, str]], best: int) -> list[bool]:
    """Which elements belong to the article whose longest part is `best`.

    Within an article element that is all but lists of links.  Elsewhere it is what
    has the points of a good part of the article, and headings, paragraphs and
    sections with paragraphs.
    """
    chars, links, paragraphs = [0] * len(elements), [0.0] * len(elements), [False] * len(elements)
    for block, text in told:
        chars[block.element] += len(text)
        links[block.element] += min(len(text), block.in_links)
        paragraphs[block.element] |= elements[block.element].tag in _TEXT
    own = [n > 0 and linked < _LINKS * n for n, linked in zip(chars, links)]
    for e in range(len(elements) - 1, 0, -1):
        up = elements[e].parent
        chars[up], links[up], paragraphs[up] = chars[up] + chars[e], links[up] + links[e], paragraphs[up] or paragraphs[e]
    around, at = [], best
    while at >= 0:
        around.append(at)
        at = elements[at].parent
    # The outermost article element around the best part bounds the article; a headline may stand beside it.
    article = max((i for i, e in enumerate(around) if elements[e].tag == "article"), default=-1)
    within, beside = set(around[1 : article + 1]), set(around[max(1, article + 1) :])
    least = elements[best].score / 5
    kept = [False] * len(elements)
    for e, element in enumerate(elements):
        # Parents come before their children.
        up = element.parent
        if e == best or up >= 0 and kept[up] and up not in within and up not in beside:
            kept[e] = True
        elif e in within or e in beside:
            # Text that stands in the element itself, between its parts.
            kept[e] = own[e] and (e in within or article < 0 and element.tag not in ("", "html", "body"))
        elif up in within or up in beside:
            reads = element.tag == "h1" or links[e] < _LINKS * chars[e]
            part = up in within or element.tag in _TEXT or article < 0 and paragraphs[e]
            kept[e] = reads and part or up == elements[around[max(article, 0)]].parent and element.score >= least
    return kept


def extract_main_text(pages: DataFrame, html_column: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The `keep` columns of every page with `text`, its article, and `n_chars`.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and reader
    comments are left out.  White space inside a block becomes one space and blocks
    are joined by a line break.  A null or empty page has an empty text.  Repeated
    rows are extracted each.
    """

    def extract(texts: pa.Array) -> dict[str, list]:
        found = [main_text(page) for page in texts.to_pylist()]
        return {"text": found, "n_chars": [len(t) for t in found]}

    return per_text(pages, extract, {"text": "string", "n_chars": "bigint"}, html_column, keep)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
