"""The main text of web pages, separated from boilerplate by a minimum cut.

A page is read into blocks of text with their place in the element tree.  A
small classifier gives each block a cost for being dropped or a cost for being
kept, from the roles of the elements around it, its links, length and
punctuation.  These costs are the capacities to the source and the sink of a
flow network.  Neighbouring blocks, and blocks under the same parent, are joined
by edges that cost something to cut, so a short line inside an article follows
its surroundings.  The blocks that stay on the source's side of the minimum cut
are the main text.
"""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TAG = re.compile(
    r"<!--.*?(?:-->|$)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+(?:>|$)|[^>]*(?:>|$))"
    r"|<[!?/][^>]*(?:>|$)", re.S)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
PART = re.compile(r"[a-z]+")

# Elements whose content is never text of the page.
SILENT = frozenset("script style template noscript title textarea iframe svg canvas".split())
# What ends each silent element.  Most hold plain text, in which other tags mean nothing; the last
# three hold elements, and a closing tag in their comments, scripts and styles does not count.
CLOSING = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.I) for tag in SILENT} | {
    tag: re.compile(rf"</{tag}(?=[\s/>])|<!--.*?(?:-->|$)|<(script|style)(?=[\s/>])[^>]*(?<!/)>",
                    re.I | re.S) for tag in ("template", "svg", "canvas")}
SCRIPT_MARK = re.compile(r"<!--(?:-*>)?|-->|<(/?)script(?=[\s/>])", re.I)
# Elements that begin a new block of text.
BLOCKS = frozenset(
    "address article aside blockquote body button dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre "
    "section select summary table tbody td tfoot th thead tr ul".split())
# Elements that hold one run of text; such blocks lie in the element around them.
LEAVES = frozenset("p li dd dt pre blockquote h1 h2 h3 h4 h5 h6".split())
SELF_CLOSING = frozenset("p li dd dt tr td th option".split())
KEPT_TAGS = frozenset("article main".split())
DROPPED_TAGS = frozenset("nav aside footer menu button select dialog fieldset".split())
KEPT_NAMES = frozenset("article content entry main post story".split())
DROPPED_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies disclaimer footer form login menu modal nav navbar navigation newsletter notice "
    "popup promo promoted related replies reply search share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar widget".split())
# Of these, the parts of a page that often come as articles of their own.
LISTED_NAMES = frozenset(
    "ad ads advert advertisement adverts comment comments promo promoted related replies reply sponsor "
    "sponsored".split())
# In a name such as has-sidebar these say what lies around or inside the element, not what it is.
LAYOUT_WORDS = frozenset("has with no without layout open closed enabled disabled".split())

# Roles of elements.  Below 0 all is boilerplate, but up to LISTED a <main> in it is main content
# again, up to NAMED an <article> too, and in a page-wide form the text of a content element may be.
ARTICLE, MAIN, UNKNOWN, FORM, NAMED, LISTED, BOILERPLATE = 2, 1, 0, -1, -2, -3, -4

ROLE_COST = 900
NEIGHBOUR = 40
SIBLING = 120


@dataclass
class Block:
    """One block of text: the element it lies in and what the classifier looks at.

    ``role`` is 1 in main content, -1 in boilerplate and 0 where that is unknown.
    """

    text: str
    parent: int
    role: int
    links: int


def own_names(attributes: str) -> set[str]:
    """The words of an element's names, without names that tell of the layout."""
    names = " ".join(m[1] or m[2] or m[3] or "" for m in NAMES.finditer(attributes)).lower().split()
    words = [set(PART.findall(name)) for name in names]
    return set().union(*(w for w in words if not w & LAYOUT_WORDS))


def role_of(tag: str, attributes: str, around: int) -> int:
    """The role of an element inside one with the role ``around``."""
    if tag in DROPPED_TAGS or tag == "header" and around <= UNKNOWN:
        return BOILERPLATE
    names = own_names(attributes) if attributes and tag not in ("html", "body") else set()
    if tag in KEPT_TAGS:
        if around >= (LISTED if tag == "main" else NAMED):
            return ARTICLE if tag == "article" else max(around, MAIN)
    elif names & DROPPED_NAMES:
        # What is marked inside an article holds other articles, not this one.
        return BOILERPLATE if around == ARTICLE else min(
            around, LISTED if names & LISTED_NAMES else NAMED)
    elif tag == "form":
        return BOILERPLATE if around == ARTICLE else min(around, NAMED if around == MAIN else FORM)
    elif names & KEPT_NAMES and around in (UNKNOWN, FORM):
        return around + 1
    return around


def script_end(page: str, at: int) -> int:
    """Where the closing tag of the script that starts at ``at`` begins, or the page's end.

    Inside ``<!-- -->`` a script can write out another one, whose closing tag
    does not count.
    """
    depth = 0  # 1 in a comment, 2 in a script that is written there
    for m in SCRIPT_MARK.finditer(page, at):
        if m[0][-1] == ">":
            depth = 0
        elif m[1] is None:
            depth = depth or 1
        elif not m[1]:
            depth = 2 if depth else 0
        elif depth == 2:
            depth = 1
        else:
            return m.start()
    return len(page)


def after_silent(page: str, tag: str, at: int) -> int:
    """Where the page goes on after the silent element whose content starts at ``at``."""
    if tag == "script":
        at = script_end(page, at)
    else:
        while (m := CLOSING[tag].search(page, at)) and not m[0].startswith("</"):
            at = after_silent(page, m[1].lower(), m.end()) if m[1] else m.end()
        at = m.start() if m else len(page)
    return page.find(">", at) + 1 or len(page)


def read_blocks(page: str) -> list[Block]:
    """The page's blocks in order, white space folded and references decoded."""
    blocks: list[Block] = []
    stack = [("", 0, 0)]
    parts: list[str] = []
    links, in_link, made, at = 0, False, 0, 0

    def flush() -> None:
        nonlocal links
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                blocks.append(Block(text, stack[-1][1], max(-1, min(stack[-1][2], 1)), links))
            parts.clear()
        links = 0

    while m := TAG.search(page, at):
        if m.start() > at:
            piece = page[at:m.start()]
            parts.append(piece)
            if in_link:
                links += len(piece)
        at = m.end()
        tag = (m[2] or "").lower()
        if tag in SILENT:
            if not m[1] and not m[3].endswith("/>"):
                at = after_silent(page, tag, at)
        elif tag == "br":
            parts.append(" ")
        elif tag == "a":
            in_link = not m[1]
        elif tag in BLOCKS:
            flush()
            if m[1]:
                in_link = False
                depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == tag), 0)
                if depth:
                    del stack[depth:]
            elif tag != "hr":
                if stack[-1][0] == "p" or tag in SELF_CLOSING and stack[-1][0] == tag:
                    stack.pop()
                made += 1
                place = stack[-1][1] if tag in LEAVES else made
                stack.append((tag, place, role_of(tag, m[3], stack[-1][2])))
    parts.append(page[at:])
    flush()
    return blocks


def evidence(block: Block) -> int:
    """Positive: the cost of dropping the block; negative: of keeping it."""
    words = block.text.count(" ") + 1
    linked = min(block.links / len(block.text), 1.0)
    score = 10 * min(words, 40) - 100 - 400 * linked + 40 * (block.text[-1] in ".!?:;\"'”»…")
    return int(score) + ROLE_COST * block.role


def main_side(costs: list[int], edges: dict[tuple[int, int], int]) -> list[bool]:
    """Which nodes stay with the source of a minimum cut (shortest paths first).

    A positive cost is the node's capacity from the source, a negative one its
    capacity to the sink; ``edges`` holds capacities that count both ways.
    """
    n = len(costs)
    supply = [max(c, 0) for c in costs]
    demand = [max(-c, 0) for c in costs]
    room: list[dict[int, int]] = [{} for _ in range(n)]
    for (a, b), c in edges.items():
        room[a][b] = room[a].get(b, 0) + c
        room[b][a] = room[b].get(a, 0) + c
    while True:
        came = {k: k for k in range(n) if supply[k]}
        queue, end = deque(came), -1
        while queue:
            a = queue.popleft()
            if demand[a]:
                end = a
                break
            for b, c in room[a].items():
                if c and b not in came:
                    came[b] = a
                    queue.append(b)
        if end < 0:
            return [k in came for k in range(n)]
        path = [end]
        while came[path[-1]] != path[-1]:
            path.append(came[path[-1]])
        push = min(supply[path[-1]], demand[end], *(room[a][b] for b, a in zip(path, path[1:])))
        supply[path[-1]] -= push
        demand[end] -= push
        for b, a in zip(path, path[1:]):
            room[a][b] -= push
            room[b][a] += push


def main_text(page: str | None) -> str:
    """The kept blocks of a page, joined by single spaces."""
    blocks = read_blocks(page or "")
    edges: dict[tuple[int, int], int] = {}
    last: dict[int, int] = {}
    for k, block in enumerate(blocks):
        if k:
            edges[k - 1, k] = NEIGHBOUR
        if block.parent in last:
            pair = last[block.parent], k
            edges[pair] = edges.get(pair, 0) + SIBLING
        last[block.parent] = k
    kept = main_side([evidence(b) for b in blocks], edges)
    return " ".join(b.text for b, keep in zip(blocks, kept) if keep)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id, url, text, n_chars`` for every row of ``pages``.

    ``text`` is the main text of the whole ``html``, empty where there is none
    or the page is null; ``n_chars`` counts its code points.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"])

    page_id = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", F.col("url").cast("string"), "html").mapInArrow(
        run, f"page_id {page_id}, url string, text string, n_chars long")
