"""Main text of web pages, chosen by tag-path ratios.

Blocks of an article share the path of tags that leads to them, while menus,
notices and adverts sit on other paths with little text and punctuation. So
text length and punctuation are summed per path, smoothed along the page,
multiplied, and compared with a threshold to find the paths that hold content.
Everything on these paths is kept, wherever it stands. Headings and short lines on
other paths stay where they stand beside content, unless they are mostly links or
marked as something else.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from dataclasses import dataclass, field
from statistics import pstdev

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Elements whose content is not markup, up to their end tag.
SILENT = "script style title textarea noscript iframe"
# Elements beside the article, and those that show no text of their own.
ASIDE = frozenset("nav footer aside form dialog menu head template select object svg canvas audio video datalist button".split())
# What a page's head may hold; anything else ends it.
HEAD_ONLY = frozenset("meta link base".split())
# Elements that run inside a line of text and do not end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark nobr output picture q rp rt ruby "
    "s samp small source span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end an open one of the same group, as HTML lets authors leave out the end tag.
CLOSES = {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}
BOUNDS = frozenset("ul ol dl table article section main body div".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that hold the whole page, those that hold parts of a text, and those that hold all of it.
PAGE = frozenset(["", "html", "body"])
SECTIONS = PAGE | {"article", "section", "main", "div"}
ARTICLES = frozenset(["article", "main"])
# Words in class, id or role that mark an element as something beside the article.
MARKED = re.compile(
    r"(?<![a-z])(?<!has-)(?<!with-)(?<!no-)(?:ads?|advert\w*|alerts?|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|gdpr|"
    r"masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|pager|pagination|popup|promo|related|replies|respond|search|share|sharing|"
    r"sidebar|social|sponsor\w*|subscribe|toolbar|widget|footer|header)(?![a-z])",
    re.IGNORECASE,
)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:[\s=/]|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.IGNORECASE)
NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.IGNORECASE)
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({'|'.join(SILENT.split())})(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?>[^>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)|<(/?)([a-z][^\s/>]*)([^>]*)(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？،؛؟।]")

# Elements nested deeper belong to the last one, as in browsers.
DEEPEST = 512

# A path is content when its fused ratio reaches this share of the spread over the page.
THRESHOLD = 0.5


@dataclass
class Element:
    tag: str
    marked: bool
    parent: "Element | None"
    path: str = ""
    depth: int = 0

    def child(self, tag: str, marked: bool) -> "Element":
        return Element(tag, self.marked or marked, self, f"{self.path}/{tag}", self.depth + 1)


@dataclass
class Block:
    """Text between two block boundaries, with the elements around it."""

    element: Element
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""

    @property
    def path(self) -> str:
        return self.element.path


def _marked(tag: str, attributes: str, inside: bool) -> bool:
    """Whether an element is beside the article; page headers count only outside of one."""
    if tag in ASIDE or tag == "header" and not inside:
        return True
    if tag in ("html", "body", "article", "main") and not HIDDEN.search(attributes):
        names = " ".join(NAMES.findall(attributes)) if tag == "article" else ""
        return bool(re.search(r"(?<![a-z])comments?(?![a-z])", names, re.IGNORECASE))
    if HIDDEN.search(attributes):
        return True
    found = MARKED.findall(" ".join(NAMES.findall(attributes)))
    return any(not inside or x.lower() != "header" for x in found)


def _blocks(page: str) -> list[Block]:
    root = Element("", False, None)
    stack, blocks, links, inside = [root], [], 0, 0
    block = Block(root)

    def boundary() -> None:
        nonlocal block
        if block.parts:
            blocks.append(block)
        block = Block(stack[-1])

    def pop_to(tags: str, bounds: frozenset[str] = frozenset()) -> None:
        nonlocal inside
        for k in range(len(stack) - 1, 0, -1):
            if stack[k].tag in tags.split():
                inside -= sum(e.tag in ("article", "main") for e in stack[k:])
                del stack[k:]
                return
            if stack[k].tag in bounds:
                return

    def say(text: str) -> None:
        if text:
            block.parts.append(text)
            if links:
                block.linked += len(text)

    end = 0
    for token in TOKEN.finditer(page):
        say(page[end : token.start()])
        end = token.end()
        closing, name, attributes = (token[2], token[3], token[4]) if token[3] else (token[5], token[6], token[7])
        if not name:
            continue
        tag = name.lower()
        if tag == "br":
            block.parts.append(" ")
        elif tag in INLINE:
            if tag == "a":
                links = 0 if closing else 1
        elif closing:
            pop_to(tag)
            links = 0
            boundary()
        else:
            if stack[-1].tag == "head" and tag not in HEAD_ONLY:
                stack.pop()
            pop_to("p", BOUNDS)
            if tag in CLOSES:
                pop_to(CLOSES[tag], BOUNDS)
            links = 0
            if tag not in VOID and len(stack) < DEEPEST:
                stack.append(stack[-1].child(tag, _marked(tag, attributes, inside > 0)))
                inside += tag in ("article", "main")
            boundary()
    say(page[end:])
    boundary()
    for b in blocks:
        b.text = " ".join(html.unescape("".join(b.parts)).split())
    return [b for b in blocks if b.text and not b.element.marked]


def _content_paths(blocks: list[Block]) -> set[str]:
    """Paths whose smoothed length and punctuation ratios, multiplied, reach the threshold."""
    length, marks, count = defaultdict(int), defaultdict(int), defaultdict(int)
    for b in blocks:
        length[b.path] += len(b.text) - min(b.linked, len(b.text))
        marks[b.path] += len(PUNCTUATION.findall(b.text))
        count[b.path] += 1
    ratios = [(length[b.path] / count[b.path], marks[b.path] / count[b.path]) for b in blocks]
    around = [ratios[0], *ratios, ratios[-1]]
    fused = defaultdict(float)
    for b, before, own, after in zip(blocks, around, around[1:], around[2:]):
        smooth = [(x + 2 * y + z) / 4 for x, y, z in zip(before, own, after)]
        fused[b.path] += smooth[0] * smooth[1] / count[b.path]
    spread = pstdev([fused[b.path] for b in blocks])
    return {path for path, value in fused.items() if value >= THRESHOLD * spread}


def _around(element: Element, tags: frozenset[str]) -> Element | None:
    """The innermost element with one of the tags, ``element`` included."""
    while element is not None and element.tag not in tags:
        element = element.parent
    return element


def _beside(blocks: list[Block], content: set[str]) -> list[bool]:
    """Whether each block stands beside content: in the same section, or for headings in the same article.

    A section that is the whole page brings in headings only.
    """
    found = [b.element for b in blocks if b.path in content]
    sections = {id(_around(e, SECTIONS)) for e in found}
    articles = {id(_around(e, ARTICLES)) for e in found} - {id(None)}

    def beside(b: Block) -> bool:
        section = _around(b.element, SECTIONS)
        if b.element.tag in HEADINGS:
            return id(section) in sections or id(_around(b.element, ARTICLES)) in articles
        return id(section) in sections and section.tag not in PAGE and 2 * b.linked <= len(b.text)

    return [beside(b) for b in blocks]


def main_text(page: str | None) -> str:
    """The article's blocks in page order, one per line; empty if the page has none."""
    blocks = _blocks(page or "")
    if not blocks:
        return ""
    content = _content_paths(blocks)
    return "\n".join(b.text for b, beside in zip(blocks, _beside(blocks, content)) if b.path in content or beside)


@F.pandas_udf(T.StringType())
def extract_main_text(pages: pd.Series) -> pd.Series:
    """Main text of each HTML page of a column.

    White space inside a block becomes one space, blocks are joined by one line
    feed, and character references are decoded. Null and empty pages, and pages
    without an article, give an empty text. Each row is judged alone, so
    repeated pages give equal texts, and pages of any length are read whole.
    """
    return pages.map(main_text)
