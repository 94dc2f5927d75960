"""Main text of web pages by scoring their element tree.

Every block of text earns points for its length and its commas, less the share
that stands in links.  It passes them to the elements around it, fewer to the
more distant ones.  The best-scored container is kept whole, with the article
element around it.  Beside it, only what consists mostly of links is left out.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.llm.rows import packed, unpacked

_TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<[!?][^>]*>?"
    r"|<(?P<raw>script|style|noscript|template|textarea|iframe|svg|math|title|select)\b(?:\"[^\"]*\"|'[^']*'|[^'\">])*+>"
    r".*?(?:</(?P=raw)\s*>|$)"
    r"|<(?P<close>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<attributes>(?:\"[^\"]*\"|'[^']*'|[^'\">])*+)>",
    re.I | re.S,
)
_ROLE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_SPACE = re.compile(r"\s+")

# Elements that begin a new block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot "
    "th thead tr ul".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that never hold the article's own text.
DROPPED = frozenset("nav header footer aside menu dialog button label".split())
# Words in class, id or role that mark such elements, unless the main text turns out to be inside.
DROPPED_ROLES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "contentinfo cookie cookies consent disclaimer dialog disqus footer header menu modal nav navbar navigation "
    "newsletter notice pagination popup promo promoted promotion related reply replies respond search share "
    "sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Those whose elements often hold articles of their own or more text than the main one.
OTHER_TEXTS = frozenset("comment comments disqus related replies reply respond".split())
# What may stand beside a role word in an id, as in "site-footer" or "comment-list".  Headings often get
# ids from their text, so "related-work" or "search-trees" names no role.
PART_WORDS = frozenset(
    "area article bar block blog body bottom box container content form global head inner item items left links list "
    "main mobile page panel post posts primary right secondary section site slot story top unit wrap wrapper".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_ROLE_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# An open element of the first kind ends where one of the second begins.
ENDED_BY = {
    "p": BLOCKS,
    "li": frozenset(["li"]),
    "dt": frozenset(["dt", "dd"]),
    "dd": frozenset(["dt", "dd"]),
    "tr": frozenset(["tr", "tbody", "tfoot"]),
    "td": frozenset(["td", "th", "tr", "tbody", "tfoot"]),
    "th": frozenset(["td", "th", "tr", "tbody", "tfoot"]),
    "option": frozenset(["option"]),
}


@dataclass
class Mark:
    """A role word or form tag on an element; `size` counts the unlinked text inside."""

    outer: Mark | None
    other_texts: bool
    size: int = 0
    dropped: bool = True
    hidden: bool = False  # whether it or one around it is dropped

    def chain(self) -> Iterator[Mark]:
        mark: Mark | None = self
        while mark is not None:
            yield mark
            mark = mark.outer


@dataclass
class Element:
    """An open or closed element; `score` gathers the points of the text inside.

    `mark` is the nearest one on the element itself or around it.
    """

    name: str
    parent: Element | None
    dropped: bool = False
    mark: Mark | None = None
    score: float = 0.0
    shadowed: Element | None = None  # the open element of the same name around it
    holder: Element = field(init=False, repr=False)  # the nearest element that forms a block
    ended: Element = field(init=False, repr=False)  # the nearest one that a new block may end

    def __post_init__(self) -> None:
        own = self.parent is None or self.name in BLOCKS
        self.holder = self if own else self.parent.holder
        self.ended = self if own or self.name == "option" else self.parent.ended


@dataclass
class Block:
    """Text between two block borders."""

    element: Element
    parts: list[tuple[str, Mark | None, bool]] = field(default_factory=list)  # text, mark, whether in a link
    linked: int = 0
    text: str = ""


def _role_words(name: str, attributes: str) -> set[str]:
    """Role words in an element's class and role, and in an id that says nothing else."""
    found: set[str] = set()
    for attribute, *values in _ROLE.findall(attributes or ""):
        words = {w.lower() for w in _ROLE_WORD.findall("".join(values))}
        if attribute.lower() != "id" or name not in HEADINGS and words <= DROPPED_ROLES | PART_WORDS:
            found |= words & DROPPED_ROLES
    return found


def _clear_wrappers(blocks: list[Block], articles: list[Element], marks: list[Mark]) -> None:
    """Keep marked elements that are wrappers of the main text.

    They hold the main element, the page's articles or most of its unlinked text.
    Marks come in page order, so those around others come first.
    """
    total = 0
    for block in blocks:
        for raw, mark, in_link in block.parts:
            size = 0 if in_link else len(raw.strip())
            total += size
            if mark:
                mark.size += size
    for m in reversed(marks):
        if m.outer:
            m.outer.size += m.size
    apart = any(a.mark is None for a in articles)
    for article in articles:
        for m in article.mark.chain() if article.mark else ():
            if article.name == "main" or not apart and (len(articles) == 1 or not m.other_texts):
                m.dropped = False
    for m in marks:
        if m.size > total * (0.9 if apart or m.other_texts else 0.5):
            m.dropped = False
        m.hidden = m.dropped or m.outer is not None and m.outer.hidden


def text_blocks(page: str) -> list[Block]:
    """Blocks of text in page order, with dropped elements left out."""
    top = here = Element("", None)
    blocks: list[Block] = []
    articles: list[Element] = []
    marks: list[Mark] = []
    latest: dict[str, Element | None] = {}  # the innermost open element of each name
    block = Block(top)
    links = 0
    at = 0

    def put(raw: str) -> None:
        if raw and not here.dropped:
            block.parts.append((raw, here.mark, links > 0))

    def border() -> Block:
        if block.parts:
            blocks.append(block)
        return Block(here.holder)

    def leave(element: Element) -> Element:
        """Close an open element and all inside it."""
        inner = here
        while inner is not element.parent:
            latest[inner.name] = inner.shadowed
            inner = inner.parent
        return inner

    for m in _TOKEN.finditer(page):
        put(page[at : m.start()])
        at = m.end()
        name = (m["name"] or "").lower()
        if not name:
            continue
        if name == "br":
            put(" ")
        elif m["close"]:
            opened = latest.get(name)
            # An end tag reaches over open inline elements, not out of a block of another kind.
            if opened and (name in BLOCKS or opened.holder is here.holder):
                if name in BLOCKS:
                    block = border()
                here = leave(opened)
                if name in BLOCKS:
                    block = border()
        else:
            if name in BLOCKS:
                block = border()
                if name in ENDED_BY.get(here.ended.name, ()):
                    here = leave(here.ended)
            if name not in EMPTY:
                here = latest[name] = Element(name, here, here.dropped or name in DROPPED, here.mark, shadowed=latest.get(name))
                words = _role_words(name, m["attributes"])
                if name in ("article", "main"):
                    if not words and not here.dropped:
                        articles.append(here)
                elif name == "form" or words and name not in ("body", "html"):
                    here.mark = Mark(here.mark, not words.isdisjoint(OTHER_TEXTS))
                    marks.append(here.mark)
            if name in BLOCKS:
                block = border()
        if name == "a":
            links = 0 if m["close"] else 1
        elif name in BLOCKS:
            links = 0
    put(page[at:])
    border()
    _clear_wrappers(blocks, articles, marks)
    for block in blocks:
        parts = [
            (raw, in_link) for raw, mark, in_link in block.parts
            if mark is None or not mark.hidden
        ]
        block.text = _SPACE.sub(" ", html.unescape("".join(raw for raw, _ in parts))).strip()
        block.linked = sum(len(_SPACE.sub(" ", html.unescape(raw))) for raw, in_link in parts if in_link)
    return [block for block in blocks if block.text]


def _around(element: Element) -> Iterator[Element]:
    while element.parent is not None:
        element = element.parent
        yield element


def main_text(page: str | None) -> str:
    """Blocks of the main text, joined by two line feeds; empty if there are none."""
    blocks = text_blocks(page or "")
    if not blocks:
        return ""
    scored: dict[int, Element] = {}
    for block in blocks:
        commas = block.text.count(",") + block.text.count("，") + block.text.count("、")
        share = min(1.0, block.linked / len(block.text))
        points = (1 + commas + len(block.text) / 100) * (1 - share)
        holder, level = block.element, 1
        if holder.name not in ("div", "section", "article", "main", "body", "td") and holder.parent:
            holder = holder.parent
        while holder is not None and level <= 8:
            holder.score += points / level
            scored[id(holder)] = holder
            holder, level = holder.parent, level * 2
    best = max(scored.values(), key=lambda e: e.score)
    enough = max(10.0, best.score / 5)
    whole = next((e for e in (best, *_around(best)) if e.name in ("article", "main")), best)
    outer = {id(e) for e in _around(whole)}
    # What each block belongs to: the kept container, an element beside it, or text right in an outer element.
    parts = []
    part_of: dict[int, Element] = {}
    excess: Counter[int] = Counter()  # of linked over other text in each part
    for block in blocks:
        part, below = block.element, []
        while id(part) not in part_of and part.parent is not None and outer.isdisjoint((id(part), id(part.parent))):
            below.append(part)
            part = part.parent
        part = part_of.get(id(part), part)
        part_of.update((id(e), part) for e in below)
        parts.append(part)
        excess[id(part)] += 2 * min(block.linked, len(block.text)) - len(block.text)

    def stays(block: Block, part: Element) -> bool:
        if part is whole or block.element.name == "h1" or 2 * block.linked <= len(block.text):
            return True
        return id(part) not in outer and (part.score >= enough or excess[id(part)] <= 0)

    return "\n\n".join(b.text for b, part in zip(blocks, parts) if stays(b, part))


def extract_pages(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Replace the page source by `text`, the page's main text; the other
    columns stay, but for one named text.

    Null and empty pages, and pages without text outside menus and the like,
    give an empty text.  Elements that are never closed end with the page.
    """
    keep = [c for c in pages.columns if c not in (html_col, "text")]
    rows = pages.select(packed(keep).alias("row"), F.col(html_col).alias("html"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch["html"]]
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(texts, pa.string())], ["row", "text"])

    out = rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, text string")
    return out.select(*unpacked(keep), "text")
