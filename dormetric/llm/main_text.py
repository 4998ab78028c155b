"""The main text of web pages, by minimum cut.

A page is a row of text blocks. A small classifier gives each block a cost for
being called content and one for being called boilerplate, from where it stands
(article, menu, footer, ...), its length and its links. Labelling neighbours
and blocks close together in the page's tree differently costs too. The
cheapest labelling is a minimum cut, found as a maximum flow, so a short line
inside an article stays with it and a long advert does not.

Elements named like boilerplate often wrap the whole page (one form, or
``class="has-sidebar"``). Such a name counts for nothing where the element holds
far more prose than the page has elsewhere.
"""

from __future__ import annotations

import heapq
import html
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# The elements in ``raw`` hold plain text up to their end tag or the end of the
# page. Drawings may close their titles and styles at once.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?:title|style)(?=[\s/])[^>]*+(?<=/)>"
    r"|<(?P<raw>script|style|textarea|title|iframe)(?=[\s/>])[^>]*+>.*?(?:</(?P=raw)(?=[\s/>])[^>]*+>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-zA-Z][a-zA-Z0-9:-]*)(?P<attributes>(?:=\s*+(?:\"[^\"]*\"|'[^']*')|[^>])*+)>"
    r"|<[!?/][^>]*+(?:>|\Z)|<[a-zA-Z][^>]*+\Z",
    re.S | re.I,
)
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark meter q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
# Dropped with all they hold where they are closed; left open, they lose their tag only.
DROPPED = frozenset("noscript template svg math object select button".split())
EMPTY = frozenset("area base br col embed hr link meta param source track".split())
ANY_DROPPED = re.compile(rf"</(?:{'|'.join(sorted(DROPPED))})[\s/>]", re.I)
# Elements whose text is hardly ever the article's.
OUTSIDE = frozenset("nav footer aside menu dialog head frameset".split())
HINT = re.compile(r"(?P<kind>class|id|role|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
BAD_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|advertising|banner|breadcrumbs?|comments?|replies|respond|disqus|consent|cookies?|copyright|"
    r"footer|header|masthead|legal|login|signup|menu|navbar|navigation|nav|newsletter|notices?|alert|pager|pagination|popup|modal|overlay|promo|promotion|"
    r"related|recommended|share|sharing|sidebar|side-bar|skip|social|sponsor|sponsored|subscribe|subscription|tags|toolbar|widgets?|complementary|contentinfo|search)"
    r"(?:$|[\s_-]|\d)",
    re.I,
)
# Of these, names of what is written in prose as well but is not the article.
APART = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|advertising|comments?|replies|respond|disqus|consent|cookies?|newsletter|promo|promotion|"
    r"related|recommended|sponsor|sponsored|subscribe|subscription)(?:$|[\s_-]|\d)",
    re.I,
)
# And of what interrupts an article, where an element's class or role says so.
INSERTED = re.compile(
    r"(?:^|[\s_-])(?:alert|breadcrumbs?|complementary|contentinfo|footer|login|menu|modal|nav|navbar|navigation|notices?|overlay|pager|pagination|"
    r"popup|share|sharing|sidebar|side-bar|signup|skip|social|toolbar|widgets?)(?:$|[\s_-]|\d)",
    re.I,
)
TITLED = frozenset("section h1 h2 h3 h4 h5 h6".split())  # their ids are often made from a heading
GOOD_NAME = re.compile(r"(?:^|[\s_-])(?:article|content|main|post|entry|story|body|text)(?:$|[\s_-])", re.I)
NEAR, CLOSE = 1.0, 0.5  # cost of parting neighbours, and blocks of one container


class Block:
    """Text between two breaks, with what the classifier looks at."""

    __slots__ = ("text", "linked", "inside", "place", "container", "doubt")

    def __init__(self, text: str, linked: int, inside: float, place: str, container: int, doubt: int):
        self.text, self.linked, self.inside, self.place, self.container, self.doubt = text, linked, inside, place, container, doubt


class Doubt:
    """An element that looks like boilerplate: its leaning, the words of prose
    it takes to outweigh that, and the number of the doubt around it."""

    __slots__ = ("leaning", "least", "around", "apart", "title", "article", "own", "prose")

    def __init__(self, leaning: float, least: int, around: int, apart: bool = False):
        self.leaning, self.least, self.around, self.apart = leaning, least, around, apart
        self.title = self.article = False  # whether it holds an <h1>, an <article>
        self.own = self.prose = 0.0  # words of prose outside and including further doubts in it


def _dropped(page: str) -> dict[int, int]:
    """Where each closed element of :data:`DROPPED` starts and ends."""
    ends: dict[int, int] = {}
    starts: dict[str, list[int]] = {name: [] for name in DROPPED}
    for token in TOKEN.finditer(page):
        name = (token["name"] or "").lower()
        if name not in DROPPED:
            continue
        if not token["close"]:
            if name not in ("svg", "math") or not token["attributes"].endswith("/"):
                starts[name].append(token.start())
        elif starts[name]:
            ends[starts[name].pop()] = token.end()
    return ends


def blocks(page: str) -> list[Block]:
    """The page's non-empty blocks of text in order. Unclosed elements end with
    the one around them; markup cut off at the end of the page is dropped."""
    out: list[Block] = []
    doubts = [Doubt(0.0, 0, 0)]  # the first stands for none
    # Open elements: name, leaning towards content, doubt, number.
    open_elements: list[tuple[str, float, int, int]] = [("", 0.0, 0, 0)]
    parts: list[str] = []
    linked, links, count, at = 0, 0, 0, 0

    def end_block() -> None:
        nonlocal parts, linked
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                name, leaning, doubt, number = open_elements[-1]
                out.append(Block(text, min(linked, len(text)), leaning, name, number, doubt))
            parts, linked = [], 0

    dropped = _dropped(page) if ANY_DROPPED.search(page) else {}
    for token in TOKEN.finditer(page):
        if token.start() < at:  # in a dropped element
            continue
        if token.start() > at:
            parts.append(page[at : token.start()])
            linked += (token.start() - at) * bool(links)
        at = token.end()
        name = token["name"]
        if name is None:
            continue
        name = name.lower()
        if name in DROPPED:
            at = dropped.get(token.start(), at)
            continue
        if name in INLINE:
            if name == "a":
                links = 0 if token["close"] else 1
            continue
        end_block()
        if name in EMPTY:
            continue
        if token["close"]:
            for i in range(len(open_elements) - 1, 0, -1):
                if open_elements[i][0] == name:
                    del open_elements[i:]
                    break
            links = 0
            continue
        if name == "p" and open_elements[-1][0] == "p":
            open_elements.pop()
        count += 1
        _, leaning, doubt, _ = open_elements[-1]
        new = _doubt(name, token["attributes"], leaning, doubt)
        if new:
            doubts.append(new)
            doubt = len(doubts) - 1
        elif name == "main":  # a page has one, whatever stands around it
            doubt = 0
        doubts[doubt].title |= name == "h1"
        doubts[doubt].article |= name == "article"
        open_elements.append((name, _leaning(name, token["attributes"], leaning), doubt, count))
    if at < len(page):
        parts.append(page[at:])
        linked += (len(page) - at) * bool(links)
    end_block()
    _settle(out, doubts)
    return out


def _names(attributes: str, but: str = "") -> str:
    """What an element is called by its attributes, leaving out those of one kind."""
    return " ".join(a or b or c for kind, a, b, c in HINT.findall(attributes) if kind.lower() != but) if attributes else ""


def _doubt(name: str, attributes: str, around: float, doubt: int) -> Doubt | None:
    """Whether an element looks like boilerplate, given the leaning around it."""
    if name in OUTSIDE or (name == "header" and around < 3):
        return Doubt(-8.0, 200, doubt, apart=True)
    if name not in ("body", "html", "main", "article"):
        named = _names(attributes, but="id" if name in TITLED else "")
        if around >= 6:  # an article's own header holds its headline
            named = re.sub("header", "", named, flags=re.I)
        if named and BAD_NAME.search(named):
            if APART.search(named):
                return Doubt(-6.0, 200, doubt, apart=True)
            slight = around >= 6 and name != "form" and not INSERTED.search(_names(attributes, but="id"))
            return Doubt(-2.0 if slight else -6.0, 50, doubt)
        if name == "section" and around < 6 and BAD_NAME.search(every := _names(attributes)):
            if APART.search(every):
                return Doubt(-6.0, 200, doubt, apart=True)
            return Doubt(-1.0, 0, doubt) if around < 3 else None
    return Doubt(-6.0, 0, doubt) if name == "form" else None


def _leaning(name: str, attributes: str, around: float) -> float:
    """How an element leans towards content, given the one around it."""
    if name in ("article", "main"):
        return max(around, 6.0 if name == "article" else 4.0)
    if around < 3 and GOOD_NAME.search(_names(attributes)):
        return 3.0
    return around


def _settle(found: list[Block], doubts: list[Doubt]) -> None:
    """Gives the blocks in doubt their leaning. The doubt about the element with
    most prose is dropped while that outweighs the prose beyond doubt, so
    wrappers of the page lose theirs and what stands beside its text does not."""
    if len(doubts) == 1:
        return
    for block in found:
        words = block.text.count(" ") + 1
        if words >= 10 or block.place in ("p", "blockquote", "pre"):
            prose = words * (1 - block.linked / len(block.text))
            # Comments and teasers can be longer than the article they stand beside.
            doubts[block.doubt].own += prose if block.doubt or block.inside < 3 else 4 * prose
    within: list[list[int]] = [[] for _ in doubts]
    for i in range(len(doubts) - 1, 0, -1):
        doubt, around = doubts[i], doubts[doubts[i].around]
        doubt.prose += doubt.own
        around.prose += doubt.prose
        around.title |= doubt.title
        around.article |= doubt.article
        within[doubt.around].append(i)
    beyond, dropped = doubts[0].own, {0}
    largest = [(-doubts[i].prose, i) for i in within[0]]
    heapq.heapify(largest)
    while largest:
        i = heapq.heappop(largest)[1]
        doubt = doubts[i]
        least = 0 if doubt.title or doubt.article else doubt.least
        if doubt.prose > least + (50 if doubt.apart and not doubt.title else 5) * beyond:
            dropped.add(i)
            beyond += doubt.own
            for j in within[i]:
                heapq.heappush(largest, (-doubts[j].prose, j))
    leaning = [0.0]
    for i, doubt in enumerate(doubts[1:], 1):
        leaning.append(min(leaning[doubt.around], 0.0 if i in dropped else doubt.leaning))
    for block in found:
        block.inside = leaning[block.doubt] or block.inside


def lean(block: Block) -> float:
    """The classifier: what calling the block boilerplate costs, less what calling it content costs."""
    words = block.text.count(" ") + 1
    score = block.inside + min(words, 40) / 20 - 0.8
    if block.linked:
        score -= 3.0 * block.linked / len(block.text)
    if block.place in ("p", "blockquote", "pre", "h1", "h2", "h3"):
        score += 0.8
    elif block.place in ("li", "td", "th", "dt", "dd"):
        score -= 0.4
    if block.text[-1] in ".!?…:;”\"":
        score += 0.3
    return score


def minimum_cut(leaning: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay on the source side of a minimum cut.

    A positive value is the capacity from the source, a negative one that to
    the sink; edges carry flow both ways. Flow is pushed along shortest paths,
    a whole layer of sources at once (Dinic's method).
    """
    n = len(leaning)
    supply, demand = [max(x, 0.0) for x in leaning], [max(-x, 0.0) for x in leaning]
    out: list[list[int]] = [[] for _ in range(n)]
    head, room = [], []
    for a, b, c in edges:
        out[a].append(len(head))
        out[b].append(len(head) + 1)
        head += [b, a]
        room += [c, c]
    tiny = 1e-9
    while True:
        level = [0 if s > tiny else -1 for s in supply]
        layer = [i for i in range(n) if level[i] == 0]
        reached = False
        while layer and not reached:
            following = []
            for i in layer:
                reached |= demand[i] > tiny
                for e in out[i]:
                    if room[e] > tiny and level[head[e]] < 0:
                        level[head[e]] = level[i] + 1
                        following.append(head[e])
            layer = following
        if not reached:
            return [x >= 0 for x in level]
        tried = [0] * n
        for source in [i for i in range(n) if supply[i] > tiny]:
            path: list[int] = []
            while supply[source] > tiny:
                i = head[path[-1]] if path else source
                if demand[i] > tiny:
                    flow = min([supply[source], demand[i], *[room[e] for e in path]])
                    supply[source] -= flow
                    demand[i] -= flow
                    for e in path:
                        room[e] -= flow
                        room[e ^ 1] += flow
                    path = []
                    continue
                while tried[i] < len(out[i]):
                    e = out[i][tried[i]]
                    if room[e] > tiny and level[head[e]] == level[i] + 1:
                        break
                    tried[i] += 1
                else:
                    if not path:
                        break
                    path.pop()
                    tried[head[path[-1]] if path else source] += 1
                    continue
                path.append(e)


def extract(page: str | None) -> str:
    """The main text: content blocks in page order, joined by single spaces."""
    found = blocks(page or "")
    if not found:
        return ""
    edges = [(i, i + 1, NEAR) for i in range(len(found) - 1)]
    last: dict[int, int] = {}
    for i, block in enumerate(found):
        before = last.get(block.container)
        if before is not None:
            edges.append((before, i, CLOSE))
        last[block.container] = i
    content = minimum_cut([lean(b) for b in found], edges)
    return " ".join(b.text for b, keep in zip(found, content) if keep)


def main_text(page: Column) -> Column:
    """The main text of each page's HTML. Null, empty and text-free pages give
    the empty text; pages of any length are read whole."""

    @F.arrow_udf("string")
    def text(pages: pa.Array) -> pa.Array:
        return pa.array((extract(p.as_py()) for p in pages), pa.string())

    return text(page)
