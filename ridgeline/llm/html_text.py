"""Main text of web pages, found by tag-path ratios.

Every piece of text has a path of tags from the root.  Pieces of one kind, such as the
paragraphs of an article, share a path.  Text length and punctuation are summed by
path, smoothed over the paths beside it in the same parent, and fused to one score;
paths that score well against the page's best are content.  The element that holds
this content is the article, and all its text counts, short lines and lists too.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from ridgeline.llm.batches import append_columns

# A comment, an element whose content isn't markup, a declaration, or a tag.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg(?=[\s/>])[^>]*/>"
    r"|<(script|style|noscript|template|iframe|textarea|title|svg|object|select|annotation|annotation-xml)(?=[\s/>])[^>]*>"
    r".*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)",
    re.S | re.I,
)
LABELS = re.compile(r"(?<![\w-])(class|id|role|aria-label)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?")

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set(
    """a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var
    math semantics mrow mi mn mo ms mtext mspace mfrac msqrt mroot mstyle merror mpadded mphantom msub msup msubsup munder mover
    munderover mmultiscripts mtable mtr mtd""".split()
)
SPACES = {"br", "wbr", "img"}
OUTSIDE = set("nav footer aside form button menu dialog head".split())
# Words in class, id or role names of parts that aren't the article.
OUTSIDE_LABELS = set(
    """ad ads advert adverts advertisement advertisements banner sponsor sponsored promo promotion nav navbar navigation
    menu breadcrumb breadcrumbs sidebar aside footer masthead cookie cookies consent notice notices alert popup modal
    newsletter subscribe subscription comment comments disqus replies reply share sharing social related recommended
    widget toolbar pagination pager search login signup copyright complementary contentinfo""".split()
)
# Words that only tell the place or shape of such a part: "top-menu" is one, "share-prices" isn't.
SHAPES = set(
    """site page main global top bottom left right mobile primary secondary header area bar block box button buttons container
    content form icon icons inner item items link links list panel post posts section slot text title unit wrap wrapper""".split()
)
#: Parts that readers write, which look like an article's text.
REPLIES = set("comment comments disqus replies reply".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
# Elements whose open predecessor ends when one of them begins.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
PUNCTUATION = re.compile(r"[.,;:!?…。、！？；：，]")
#: A path is content from this part of the best path's score on.
THRESHOLD = 0.02
#: An element that isn't an article by its name must hold this part of the content to count as one.
HELD = 0.9
#: Elements that say something about all text within them.
TELLING = {"article", "main", "section"} | HEADINGS
DIVISIONS = set("html body div td center".split())


@dataclass(slots=True)
class Element:
    """A block element of the page."""

    tag: str
    parent: Element | None
    #: Its number, by the order in which elements begin.
    place: int
    #: The number of its path of tags; elements with equal paths share it.
    path: int
    #: The telling elements among it and those around it.
    around: frozenset[str]
    outside: bool
    #: The number of the outermost element around it whose id alone speaks against it, or 0.
    doubt: int


@dataclass(slots=True)
class Block:
    element: Element
    text: str
    linked: int

    @property
    def own(self) -> int:
        """Its letters that aren't in links."""
        return max(len(self.text) - self.linked, 0)


def _hidden(attributes: str) -> bool:
    if "hidden" not in attributes.lower() and "display" not in attributes.lower():
        return False
    values = {name.lower(): value.strip("\"'").lower() for name, value in ATTRIBUTE.findall(attributes)}
    return "hidden" in values or values.get("aria-hidden") == "true" or "display:none" in "".join(values.get("style", "").split())


def _labels(attributes: str) -> Iterator[tuple[str, set[str]]]:
    """Labels that as a whole name a part outside the article: the attribute and the label's words."""
    for name, value in LABELS.findall(attributes):
        value = value.strip("\"'")
        for label in [value] if name.lower() == "aria-label" else value.split():
            words = set(re.findall(r"[^\W\d_]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", label).lower()))
            if words <= OUTSIDE_LABELS | SHAPES and not words.isdisjoint(OUTSIDE_LABELS):
                yield name.lower(), words


def _outside(tag: str, attributes: str, around: frozenset[str]) -> tuple[bool, bool]:
    """Whether an element by its name or labels holds something else than the article, and whether that is in doubt.

    Ids are often made from headings, so inside an article or section an id alone doesn't decide.  In a line of
    text, "comment" is a part of a program.
    """
    if tag in OUTSIDE or tag == "header" and "article" not in around and "main" not in around:
        return True, False
    if not attributes:
        return False, False
    if _hidden(attributes):
        return True, False
    if tag in HEADINGS or tag in ("html", "body", "article", "main"):
        return False, False
    labels = [(name, words) for name, words in _labels(attributes) if tag not in INLINE or words.isdisjoint(REPLIES)]
    inside = tag == "section" or tag in INLINE or not {"article", "main", "section"}.isdisjoint(around)
    sure = any(name != "id" or not inside or not words.isdisjoint(REPLIES) for name, words in labels)
    return sure, bool(labels) and not sure


def blocks_of(page: str) -> tuple[list[Block], list[Element]]:
    """The page's blocks of text in order, without elements that are never content, and all its block elements."""
    here = Element("", None, 0, 0, frozenset(), False, 0)
    blocks, elements, paths, open_tags = [], [here], {}, Counter()
    inline_outside: list[str] = []
    parts: list[str] = []
    linked, in_link, at = 0, False, 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append(Block(here, text, linked))
        parts.clear()
        linked = 0

    def take(text: str) -> None:
        nonlocal linked
        if text and not inline_outside and not here.outside:
            parts.append(text)
            linked += len(text) if in_link else 0

    def leave() -> None:
        nonlocal here
        open_tags[here.tag] -= 1
        here = here.parent

    for found in MARKUP.finditer(page):
        take(page[at : found.start()])
        at = found.end()
        tag = (found[3] or "").lower()
        if not tag:
            continue
        closing, attributes = bool(found[2]), found[4] or ""
        if tag in SPACES:
            take(" ")
        elif tag in INLINE:
            in_link = not closing if tag == "a" else in_link
            if inline_outside:
                if tag == inline_outside[0]:
                    inline_outside.pop() if closing else inline_outside.append(tag)
            elif not closing and _outside(tag, attributes, frozenset())[0]:
                inline_outside.append(tag)
        else:
            end_block()
            inline_outside.clear()
            if closing:
                if open_tags[tag]:
                    while here.tag != tag:
                        leave()
                    leave()
                continue
            if here.tag == "p" or here.tag in ENDED_BY.get(tag, ()):
                leave()
            if tag not in VOID:
                outside, doubted = _outside(tag, attributes, here.around)
                around = here.around | {tag} if tag in TELLING and tag not in here.around else here.around
                path, place = paths.setdefault((here.path, tag), len(paths) + 1), len(elements)
                doubt = here.doubt or (place if doubted else 0)
                here = Element(tag, here, place, path, around, here.outside or outside, doubt)
                elements.append(here)
                open_tags[tag] += 1
    take(page[at:])
    end_block()
    return blocks, elements


def _container(blocks: list[Block], weights: list[float], elements: list[Element]) -> Element:
    """The element that holds the content: an article, or the innermost division with nearly all of it."""
    held = [0.0] * len(elements)
    for block, weight in zip(blocks, weights):
        held[block.element.place] += weight
    # Elements begin after those around them.
    for element in reversed(elements[1:]):
        held[element.parent.place] += held[element.place]
    total = sum(weights)
    for name in ("article", "main"):
        for element in elements:
            if element.tag == name and 2 * held[element.place] > total:
                return element
    around = {element.place for element in elements if element.tag in DIVISIONS and held[element.place] >= HELD * total}
    # A title stands above the text, often in a division around it; a linked one names the site.
    title = next((block.element for block in blocks if "h1" in block.element.around and not block.linked), None)
    if title:
        above = set()
        while title:
            above.add(title.place)
            title = title.parent
        around &= above
    return elements[max(around, default=0)]


def _refuted(part: list[Block], content: set[int]) -> bool:
    """Whether a part in doubt is the article's after all: not mostly links, and with a heading or a path of content."""
    if 2 * sum(block.linked for block in part) > sum(len(block.text) for block in part):
        return False
    return not HEADINGS.isdisjoint(part[0].element.around) or any(block.element.path in content for block in part)


def main_text(page: str) -> str:
    """The article's blocks in page order, joined by line feeds; an empty text if there is none."""
    blocks, elements = blocks_of(page)
    inside = [block for block in blocks if "article" in block.element.around]
    if inside:
        # Where most text is in no article element, such elements are teasers of other stories.
        teasers = 2 * sum(block.own for block in inside) < sum(block.own for block in blocks)
        blocks = [block for block in blocks if "article" not in block.element.around] if teasers else inside
    totals: dict[int, list[float]] = {}
    above: dict[int, int] = {}
    for block in blocks:
        total = totals.setdefault(block.element.path, [0.0, 0.0, 0.0])
        above[block.element.path] = block.element.parent.path if block.element.parent else -1
        total[0] += block.own
        total[1] += len(PUNCTUATION.findall(block.text))
        total[2] += 1
    paths = list(totals)
    ratios = [(length / count, marks / count) for length, marks, count in totals.values()]
    scores = {}
    for k, path in enumerate(paths):
        beside = [j for j in (k - 1, k + 1) if 0 <= j < len(paths) and above[paths[j]] == above[path]]
        length, marks = (
            (2 * ratios[k][part] + sum(ratios[j][part] for j in beside)) / (2 + len(beside)) for part in (0, 1)
        )
        scores[path] = length * (1 + marks)
    least = THRESHOLD * max(scores.values(), default=0)
    content = {path for path in paths if scores[path] >= least and scores[path] > 0}
    if not content:
        # An article may be a list of links.
        return "\n".join(block.text for block in blocks if "article" in block.element.around)
    doubted: dict[int, list[Block]] = {}
    for block in blocks:
        if block.element.doubt:
            doubted.setdefault(block.element.doubt, []).append(block)
    dropped = {doubt for doubt, part in doubted.items() if not _refuted(part, content)}
    blocks = [block for block in blocks if block.element.doubt not in dropped]
    holder = _container(blocks, [block.own if block.element.path in content else 0 for block in blocks], elements)
    # Where only the page itself holds all content, links beside it are navigation.
    whole_page = holder.tag in ("", "html", "body")
    held = [False] * len(elements)
    for element in elements:
        held[element.place] = element is holder or element.parent is not None and held[element.parent.place]
    return "\n".join(
        block.text
        for block in blocks
        if block.element.path in content or held[block.element.place] and not (whole_page and 2 * block.linked > len(block.text))
    )


def extract_text(pages: DataFrame, source: str = "html") -> DataFrame:
    """Add ``text``, the main text of each whole page, and ``n_chars``, its length in code points.

    Character references are decoded, and white space inside a block becomes one space.  A null or empty
    page, or one without an article, has an empty text.  Input columns of the new names are replaced.
    """

    def extract(sources: list[str]):
        texts = [main_text(one) for one in sources]
        return texts, [len(one) for one in texts]

    return append_columns(pages, source, "text string, n_chars long", extract)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", F.col("html"))
    return extract_text(pages).select("page_id", "url", "text", "n_chars")
