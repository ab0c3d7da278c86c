"""Main text of web pages by a minimum cut between content and boilerplate.

A page is a row of text blocks. What a block looks like and where it stands
gives its cost as content and as boilerplate: the capacities to the two
terminals of a graph. Blocks next to each other, and children of one element,
are tied by edges, so that a cut which parts them costs more. The minimum cut
is the cheapest labelling of the whole page.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

# Comments, declarations and tags; attribute values may hold a ">".
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][\w:-]*)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)>""", re.DOTALL)
ATTRIBUTE = re.compile(r"""\b(class|id|role|itemprop|hidden|aria-hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.IGNORECASE)
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements whose text is never part of the page's text.
UNREAD = {"script", "style", "title", "noscript", "template", "textarea", "select", "datalist", "button", "svg", "iframe", "object", "canvas"}
ENDS = {tag: re.compile(rf"</{tag}\b[^>]*>", re.IGNORECASE) for tag in UNREAD}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "output", "q", "ruby", "rb", "rp", "rt", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements that end an open one of the same kind, and those that keep it open.
REOPENED = {"p": set(), "li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"table", "tr"}, "th": {"table", "tr"}, "option": {"select"}}

MAIN_TAGS = {"article", "main"}
BOILERPLATE_TAGS = {"nav", "footer", "aside", "form", "menu", "dialog", "header"}
# Words in class names, ids and roles; longer words that begin with them count too.
MAIN_WORDS = ("article", "main", "content", "post", "entry", "story", "body")
BOILERPLATE_WORDS = (
    "advert", "alert", "banner", "breadcrumb", "comment", "complementary", "consent", "contentinfo", "cookie", "disclaimer", "discussion", "disqus", "footer", "gdpr", "header", "login", "masthead",
    "menu", "modal", "navbar", "navigation", "newsletter", "notice", "notification", "overlay", "pager", "pagination", "popup", "promo", "recommend", "related", "replies", "reply", "search", "share",
    "sharing", "sidebar", "signup", "social", "sponsor", "subscribe", "toolbar", "topbar", "widget",
)
SHORT_BOILERPLATE_WORDS = {"ad", "ads", "nav", "toc", "copyright", "responses"}
# A name with one of these words says what else is on the page.
ABOUT_OTHERS = {"with", "has", "no", "without"}
RIGHTS = re.compile(r"^\s*(?:©|\(c\)|copyright\b)|\ball rights reserved\b", re.IGNORECASE)

# Costs. A positive balance speaks for content.
PRIOR, MAIN, OUTSIDE, BOILERPLATE, LINKS, WORDS, RIGHTS_LINE = 4, 30, -30, -80, -30, 10, -30
NEIGHBOURS, SIBLINGS = 8, 4


@dataclass(slots=True)
class Element:
    """An open element; ``main`` and ``boilerplate`` hold if it or one around it is so."""

    tag: str
    main: bool = False
    boilerplate: bool = False
    last_block: int = -1


@dataclass
class Page:
    """Blocks of a page: text, balance of costs, and edges (block, block, capacity)."""

    texts: list[str] = field(default_factory=list)
    balance: list[int] = field(default_factory=list)
    edges: list[tuple[int, int, int]] = field(default_factory=list)


def name_hint(name: str) -> int:
    """1 if a class name or id speaks for content, -1 for boilerplate; the last word that says anything decides."""
    parts = [part.lower() for part in NAME_PARTS.findall(name)]
    if ABOUT_OTHERS.intersection(parts):
        return 0
    for part in reversed(parts):
        if part in SHORT_BOILERPLATE_WORDS or part.startswith(BOILERPLATE_WORDS):
            return -1
        if part.startswith(MAIN_WORDS):
            return 1
    return 0


@lru_cache(maxsize=4096)
def element(tag: str, attributes: str) -> tuple[bool, bool, bool]:
    """Whether an element holds the main text, boilerplate, and whether that is only a heading part."""
    main, boilerplate = tag in MAIN_TAGS, tag in BOILERPLATE_TAGS
    heading = tag == "header"
    if attributes and tag not in ("html", "body"):
        for name, *values in ATTRIBUTE.findall(attributes):
            value, name = "".join(values), name.lower()
            if name == "hidden" or (name == "aria-hidden" and value == "true"):
                boilerplate, heading = True, False
            hints = [(name_hint(part), part) for part in value.split()] if name != "hidden" else []
            for hint, part in hints:
                if hint < 0:
                    heading = (heading or not boilerplate) and "header" in part.lower()
                    boilerplate = True
                main = main or (hint > 0 and name in ("role", "itemprop"))
    return main, boilerplate, heading


def read_page(html: str) -> Page:
    """Cut a page into blocks and weigh them."""
    page, stack = Page(), [Element("")]
    pieces: list[str] = []
    links = at = low = 0
    in_link, depth = False, 1
    inside: list[bool] = []

    def close_block() -> None:
        nonlocal links, low, depth
        text = " ".join("".join(pieces).split())
        pieces.clear()
        linked, links = links, 0
        if not text:
            return
        number, own = len(page.texts), stack[-1]
        balance = PRIOR + LINKS * min(linked, len(text)) // len(text) + min(text.count(" "), 40) * WORDS // 40
        if RIGHTS.search(text):
            balance += RIGHTS_LINE
        if own.boilerplate:
            balance += BOILERPLATE
        inside.append(own.main)
        page.texts.append(text)
        page.balance.append(balance)
        if number:
            # The further apart in the tree, the weaker the tie.
            page.edges.append((number - 1, number, NEIGHBOURS // (1 + depth - low + len(stack) - low)))
            if 0 <= own.last_block < number - 1:
                page.edges.append((own.last_block, number, SIBLINGS))
        own.last_block, low, depth = number, len(stack), len(stack)

    def leave(to: int) -> None:
        nonlocal low
        del stack[to:]
        low = min(low, to)

    while True:
        found = MARKUP.search(html, at)
        piece = html[at : found.start() if found else len(html)]
        if piece:
            piece = unescape(piece) if "&" in piece else piece
            pieces.append(piece)
            links += len(piece) if in_link else 0
        if not found:
            break
        at, closes, tag = found.end(), found[1], (found[2] or "").lower()
        if not tag:
            continue
        if tag in UNREAD:
            if not closes and not found[3].endswith("/"):
                end = ENDS[tag].search(html, at)
                at = end.end() if end else len(html)
        elif tag in INLINE:
            in_link = not closes if tag == "a" else in_link
        elif tag == "br":
            pieces.append(" ")
        elif tag in VOID:
            if tag == "hr":
                close_block()
        elif closes:
            close_block()
            in_link = False
            opened = next((n for n in range(len(stack) - 1, 0, -1) if stack[n].tag == tag), 0)
            if opened:
                leave(opened)
        else:
            close_block()
            in_link = False
            if len(stack) > 1 and stack[-1].tag == "p":
                leave(len(stack) - 1)
            if tag in REOPENED:
                for n in range(len(stack) - 1, 0, -1):
                    if stack[n].tag == tag:
                        leave(n)
                    if n < len(stack) and stack[n].tag in REOPENED[tag]:
                        break
            main, boilerplate, heading = element(tag, found[3].strip())
            # The heading of an article belongs to it.
            around = stack[-1]
            stack.append(Element(tag, main or around.main, around.boilerplate or (boilerplate and not (heading and around.main))))
    close_block()
    if any(inside):
        page.balance = [balance + (MAIN if is_in else OUTSIDE) for balance, is_in in zip(page.balance, inside, strict=True)]
    return page


def minimum_cut(balance: list[int], edges: list[tuple[int, int, int]]) -> list[bool]:
    """Which nodes lie on the source's side of a minimum cut.

    A positive balance is the capacity from the source, a negative one that to
    the sink. Nodes that outweigh all their edges are settled first, and their
    edges go over to the balance of their neighbours. Maximum flow settles the
    rest; nodes that may lie on both sides stay with the source.
    """
    balance, ties = list(balance), [{} for _ in balance]
    for a, b, capacity in edges:
        if capacity and a != b:
            ties[a][b] = ties[a].get(b, 0) + capacity
            ties[b][a] = ties[b].get(a, 0) + capacity
    side: list[bool | None] = [None] * len(balance)
    waiting = deque(range(len(balance)))
    while waiting:
        node = waiting.popleft()
        if side[node] is None and abs(balance[node]) >= sum(ties[node].values()) and (balance[node] or not ties[node]):
            side[node] = balance[node] >= 0
            for other, capacity in ties[node].items():
                balance[other] += capacity if side[node] else -capacity
                del ties[other][node]
                waiting.append(other)
            ties[node] = {}
    rest = [node for node in range(len(balance)) if side[node] is None]
    if rest:
        reached = sink_side(balance, ties, rest)
        for node in rest:
            side[node] = node not in reached
    return side


def sink_side(excess: list[int], ties: list[dict[int, int]], nodes: list[int]) -> set[int]:
    """Push flow along shortest paths from nodes with a surplus to those with a demand; returns the nodes that can still reach a demand."""
    while True:
        # Distances to the nearest demand along edges with capacity left.
        distance = {node: 0 for node in nodes if excess[node] < 0}
        waiting = deque(distance)
        while waiting:
            node = waiting.popleft()
            for other in ties[node]:
                if other not in distance and ties[other][node] > 0:
                    distance[other] = distance[node] + 1
                    waiting.append(other)
        sources = [node for node in nodes if excess[node] > 0 and node in distance]
        if not sources:
            return set(distance)
        # Edges that may still carry flow towards a demand in this round.
        open_edges = {node: [other for other in ties[node] if distance.get(other) == distance[node] - 1] for node in distance}
        for source in sources:
            path = [source]
            while path and excess[source] > 0:
                node = path[-1]
                if excess[node] < 0:
                    steps = list(zip(path, path[1:], strict=False))
                    pushed = min(excess[source], -excess[node], *(ties[a][b] for a, b in steps))
                    for a, b in steps:
                        ties[a][b] -= pushed
                        ties[b][a] += pushed
                    excess[source] -= pushed
                    excess[node] += pushed
                    path = [source]
                elif not open_edges[node]:
                    path.pop()
                    if path:
                        open_edges[path[-1]].pop()
                elif ties[node][open_edges[node][-1]] > 0:
                    path.append(open_edges[node][-1])
                else:
                    open_edges[node].pop()


def main_text(html: str | None) -> str:
    """The main text of one page: its content blocks in order, joined by blanks."""
    page = read_page(html or "")
    return " ".join(text for text, content in zip(page.texts, minimum_cut(page.balance, page.edges), strict=True) if content)


def extract_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """Add the column ``text`` with the main text of each whole page.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and
    reader comments are left out. White space inside a block becomes one blank.
    A page that is null or has no main text gives an empty string. An existing
    column of that name is replaced.
    """
    kept = pages.drop(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([main_text(page.as_py()) for page in batch.column(html)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, text])

    return kept.mapInArrow(run, StructType([*kept.schema.fields, StructField(text, StringType())]))
