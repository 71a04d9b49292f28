"""Main text of web pages by minimum-cut labelling.

A page is cut into blocks of text. A linear classifier turns each block's place, links and length into
a cost for calling it content or boilerplate. Neighbours in the page and in the same container pay a
penalty for different labels. The labelling with the least total cost is a minimum cut.
"""

from __future__ import annotations

import re
from collections import deque
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bursa.llm.corpus import read_table, without

#: Comments, elements whose text nobody reads, and tags. A value that begins with a quote may hold a bracket; other
#: quotes in a tag mean nothing. What is left open goes on to the page's end, so no part of a page is searched twice.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|title|textarea|select|button|svg|iframe|object)\b[^>]*>.*?(?:</\1\s*+>|\Z)"
    r"|<[/!?]?[a-z](?:[^>\"'=]++|=\s*+(?:\"[^\"]*\"|'[^']*')?+|[\"'])*+(?:>|\Z)",
    re.S | re.I,
)
NAME = re.compile(r"<(/?)([a-z][a-z0-9-]*)", re.I)
MARKS = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
CONTAINERS = set("address article aside blockquote body details dialog div dl fieldset figure footer form header main nav ol section table ul".split())
BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "nav"}
#: Words in a class, id or role that name a part of the page other than the article.
BOILERPLATE_MARKS = set(
    "ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie"
    " cookies copyright discussion disqus footer legal login menu modal nav navbar navigation newsletter notice notices pagination popup promo"
    " recommended related replies respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
HEADER_MARKS = {"banner", "header", "masthead"}
#: Words in names such as has-sidebar or comments-open, which tell a state and don't name a part.
STATE_WORDS = set("closed disabled enabled has no not open with without".split())

IN_BOILERPLATE, IN_ARTICLE, BESIDE_ARTICLE, NO_ARTICLE = -10.0, 6.0, -6.0, 1.5
PARAGRAPH, SENTENCE_END, LINKED, PER_WORD, MOST_FOR_WORDS, START = 1.0, 0.5, -4.0, 0.1, 2.5, -1.5
NEXT_BLOCK, SAME_CONTAINER = 0.5, 1.0


@dataclass(frozen=True)
class Tag:
    """A tag's name and what its class, id and role say: ``named`` if a whole one of them is a boilerplate word."""

    closes: bool = False
    name: str = ""
    named: bool = False
    marked: bool = False
    header: bool = False


@lru_cache(maxsize=20_000)
def _short_tag(markup: str) -> Tag:
    return _tag(markup)


def _tag(markup: str) -> Tag:
    found = NAME.match(markup)
    if not found:
        return Tag()
    names = {n for groups in MARKS.findall(markup) for n in "".join(groups).lower().split()} if "=" in markup else set()
    parts = [set(re.split(r"[^a-z]+", n)) for n in names]
    words = {w for part in parts if not part & STATE_WORDS for w in part}
    return Tag(bool(found[1]), found[2].lower(), bool(names & BOILERPLATE_MARKS), bool(words & BOILERPLATE_MARKS), bool(words & HEADER_MARKS))


@dataclass(frozen=True)
class Container:
    """An open element, the number of the one around it, and whether it or one around it is of a kind."""

    tag: Tag
    outer: int
    article: bool = False
    aside: bool = False
    named: bool = False


def boilerplate_containers(containers: list[Container], headings: list[int]) -> list[bool]:
    """Whether each container is boilerplate or lies in it. ``headings`` has the containers of top headings.

    Class names don't count on the body, on the main element, nor on what holds the article: its main
    element, its first article outside parts such as comments, or else its first top heading there. On an
    article, only whole names count.
    """
    clear = [not (c.aside or c.named) for c in containers]
    mains = [n for n, c in enumerate(containers) if c.tag.name == "main" and not c.aside][:1]
    articles = [n for n, c in enumerate(containers) if c.tag.name == "article" and clear[n]]
    articles = articles or [n for n in headings if containers[n].article and not containers[n].aside] or [n for n in headings if clear[n]]
    holders = {0}
    for number in mains + articles[:1]:
        while number:
            holders.add(number)
            number = containers[number].outer
    found = [False]
    for number, c in enumerate(containers[1:], 1):
        tag, free = c.tag, number in holders or c.tag.name in ("body", "main")
        marked = not free and (tag.named if tag.name == "article" else tag.marked)
        header = tag.name == "header" or tag.header and not free
        found.append(found[c.outer] or tag.name in BOILERPLATE_TAGS or marked or header and not c.article)
    return found


def text_blocks(html: str) -> list[tuple[str, int, float]]:
    """(text, container, score) of each block in page order; a positive score speaks for content."""
    blocks: list[tuple[str, int, float]] = []
    containers = [Container(Tag(), 0)]
    headings: list[int] = []
    path = [0]
    pieces: list[str] = []
    at = linked = 0
    link_from = None
    paragraph = False

    def close_block() -> None:
        nonlocal linked, link_from
        text = " ".join(unescape("".join(pieces)).split())
        if link_from is not None:
            linked += sum(map(len, pieces[link_from:]))
        if text:
            score = START + min(MOST_FOR_WORDS, PER_WORD * (text.count(" ") + 1)) + LINKED * min(1.0, linked / len(text))
            score += PARAGRAPH * paragraph + SENTENCE_END * (text[-1] in ".!?:;\"'”»…")
            blocks.append((text, path[-1], score))
        pieces.clear()
        linked, link_from = 0, None

    for found in MARKUP.finditer(html):
        if found.start() > at:
            pieces.append(html[at : found.start()])
        at = found.end()
        markup = found[0]
        if found[1] or markup.startswith("<!"):
            continue
        tag = _short_tag(markup) if len(markup) < 500 else _tag(markup)
        closes, name = tag.closes, tag.name
        if name == "a":
            if closes and link_from is not None:
                linked += sum(map(len, pieces[link_from:]))
            link_from = None if closes else len(pieces)
        if name == "br":
            pieces.append(" ")
        if name in INLINE or not name:
            continue
        close_block()
        paragraph = not closes and (name == "p" or name[0] == "h" and name[1:].isdigit())
        if name == "h1" and not closes:
            headings.append(path[-1])
        if name in CONTAINERS:
            if not closes:
                outer = containers[path[-1]]
                free = name in ("body", "main")
                article = outer.article or name in ("article", "main")
                aside = outer.aside or name in BOILERPLATE_TAGS or name == "header" and not article
                containers.append(Container(tag, path[-1], article, aside, outer.named or tag.named and not free))
                path.append(len(containers) - 1)
            else:
                depth = next((i for i in range(len(path) - 1, 0, -1) if containers[path[i]].tag.name == name), len(path))
                del path[depth:]
    pieces.append(html[at:])
    close_block()
    boilerplate = boilerplate_containers(containers, headings)
    has_article = any(c.article and not gone for c, gone in zip(containers, boilerplate))
    elsewhere = BESIDE_ARTICLE if has_article else NO_ARTICLE
    place = [IN_BOILERPLATE * gone + (IN_ARTICLE if c.article else elsewhere) for c, gone in zip(containers, boilerplate)]
    return [(text, number, score + place[number]) for text, number, score in blocks]


def minimum_cut(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Labels that minimise the scores given up plus the weights of edges between different labels.

    A node that outweighs all its edges keeps its own label and passes its edges on to its neighbours'
    scores. Flow is pushed through what remains, from nodes that lean to content to the others.
    """
    scores = list(scores)
    near: list[dict[int, float]] = [{} for _ in scores]
    for a, b, weight in edges:
        near[a][b] = near[b][a] = near[a].get(b, 0.0) + weight
    label: list[bool | None] = [None] * len(scores)
    waiting = deque(range(len(scores)))
    while waiting:
        node = waiting.popleft()
        if label[node] is None and abs(scores[node]) >= sum(near[node].values()):
            label[node] = scores[node] > 0
            for other, weight in near[node].items():
                del near[other][node]
                scores[other] += weight if label[node] else -weight
                waiting.append(other)
            near[node] = {}

    def reach(start: int) -> tuple[dict[int, int], int | None]:
        came, queue = {start: start}, deque([start])
        while queue:
            node = queue.popleft()
            if scores[node] < 0:
                return came, node
            for other, room in near[node].items():
                if room > 1e-9 and other not in came:
                    came[other] = node
                    queue.append(other)
        return came, None

    for start in range(len(scores)):
        while label[start] is None and scores[start] > 1e-9:
            came, end = reach(start)
            if end is None:
                break
            steps, node = [], end
            while node != start:
                steps.append((came[node], node))
                node = came[node]
            flow = min(scores[start], -scores[end], *(near[a][b] for a, b in steps))
            scores[start] -= flow
            scores[end] += flow if -scores[end] > flow + 1e-9 else -scores[end]
            for a, b in steps:
                near[a][b] -= flow
                near[b][a] += flow
    for start in range(len(scores)):
        if label[start] is None and scores[start] > 1e-9:
            for node in reach(start)[0]:
                label[node] = True
    return [bool(x) for x in label]


def main_text(html: str | None) -> str:
    """A page's content blocks, one in each line; empty for a page without any."""
    blocks = text_blocks(html or "")
    edges = [(i - 1, i, NEXT_BLOCK) for i in range(1, len(blocks))]
    last: dict[int, int] = {}
    for i, (_, container, _) in enumerate(blocks):
        if container in last:
            edges.append((last[container], i, SAME_CONTAINER))
        last[container] = i
    content = minimum_cut([score for _, _, score in blocks], edges)
    return "\n".join(text for (text, _, _), kept in zip(blocks, content) if kept)


def main_text_column(html: str) -> Column:
    return F.arrow_udf(lambda pages: pa.array([main_text(p.as_py()) for p in pages], pa.string()), "string")(F.col(html))


def extract_pages(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with ``text`` and its length ``n_chars`` in place of ``html``.

    Null and empty pages give an empty text, and an empty table an empty result. Repeated rows are read one by
    one. The time for a page grows with its length. Result columns replace input columns of the same name.
    """
    kept = without(pages, [html, "text", "n_chars"])
    return pages.select(*kept, main_text_column(html).alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every web page, without menus, notices, adverts, forms and comments."""
    return extract_pages(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
