"""Main text of web pages by wrapper induction.

Pages of a host with the same layout share a template. One page per layout is
the reference; the DOM tree of every other page is aligned with it by simple
tree matching (Yang, "Identifying syntactic differences between two programs",
1991). Pages of a rare layout use the reference of those that begin alike, or
else of the whole host. Reference
nodes whose text is the same on nearly all pages are template, nodes whose text
varies are slots for content. A page loses only text equal to the template's,
and copies of a page count once. What a page says by itself is used as well:
elements that are navigation, forms, adverts or comments by name never hold
content.

Trees hold block-level elements; inline mark-up is part of the text.
"""

from __future__ import annotations

import html as references
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import blake2b
from itertools import accumulate, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.common import map_arrow, stage

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|title)"
    r"\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][\w:-]*)"
    # Quotes only count after an equals sign, and only if they are closed.
    r"""((?:[^<>=]++|=\s*+(?:"[^"]*+"|'[^']*+')|=)*+)>"""
    r"|</?[a-zA-Z!][^<>]*\Z", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""",
                   re.I)
BLOCKS = frozenset("""
    html body main article section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd
    table thead tbody tfoot tr td th blockquote pre figure figcaption address
    nav header footer aside form fieldset details summary dialog menu hgroup
    center select option button label iframe hr br caption""".split())
#: Elements that make up a layout, and what names them.
CONTAINER = (r"(?i)<(?:body|main|article|section|header|nav|aside|footer|form"
             r"|table|div)\b[^>]*")
CLASS = r"""(?i)\bclass\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)"""
VOID = frozenset(["hr", "br"])
#: An element of the key closes open ones of the values.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"),
          "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"),
          "option": ("option",)}
NEVER_CONTENT = frozenset("""nav footer aside form menu select option button
    label dialog iframe fieldset""".split())
#: Words that class names of navigation, adverts, notices and comments have, and
#: words that may stand beside them. Any other word makes a name tell nothing, as
#: in "share-price" or "article-header".
NOT_CONTENT = (
    r"ads?|advert\w*|sponsor\w*|promos?|promotions?|banners?|cookies?|consent"
    r"|notices?|popups?|modals?|newsletters?|subscribe|sidebars?|menus?|nav"
    r"|navbar|navigation|breadcrumbs?|headers?|masthead|footers?|comments?"
    r"|disqus|respond|responses?|repl(?:y|ies)|social|share|sharing|related"
    r"|recommended|login|signup|search|complementary|contentinfo|pagination"
    r"|toolbar")
BESIDE = (r"site|page|main|top|bottom|left|right|side|box|boxes|bar|container"
          r"|wrapper|wrap|inner|outer|area|block|section|list|items?|links?"
          r"|buttons?|form|widgets?|slot|unit|user|reader|global|[0-9]+")
NOT_CONTENT_NAME = re.compile(
    rf"(?<!\S)(?:(?:{BESIDE})[-_]+)*(?:{NOT_CONTENT})"
    rf"(?:[-_]+(?:{BESIDE}|{NOT_CONTENT}))*(?!\S)", re.I)
#: Names that are part of an article inside one.
HEADER = re.compile(r"(?<!\S)(?:headers?|masthead)(?!\S)", re.I)
#: Blocks further down hang from the block at this depth, as in browsers.
DEEPEST = 100


@dataclass
class Node:
    """A block: its name, whether it may hold content, text runs and blocks
    in page order; ``inside``: whether it is part of an article."""

    name: str
    content: bool
    parts: list = field(default_factory=list)
    inside: bool = False

    def blocks(self) -> list["Node"]:
        return [p for p in self.parts if isinstance(p, Node)]

    def own_text(self) -> list[str]:
        return [p for p in self.parts if isinstance(p, str)]


def clean(text: str) -> str:
    return " ".join(references.unescape(text).split())


def text_key(text: str) -> int:
    """A 64-bit hash by which texts are compared."""
    return int.from_bytes(blake2b(text.encode("utf-8", "surrogatepass"),
                                  digest_size=8).digest(), signed=True)


def parse(page: str | None) -> Node:
    """The tree of block-level elements; unclosed and stray tags are taken as
    browsers take them in the common cases."""
    page = page or ""
    root = Node("", True)
    path = [root]
    text: list[str] = []
    at = 0

    def flush() -> None:
        if text and (found := clean("".join(text))):
            if len(path) > DEEPEST:
                path[DEEPEST - 1].parts.append(Node(
                    path[-1].name, path[-1].content, [found]))
            else:
                path[-1].parts.append(found)
        text.clear()

    for token in TOKEN.finditer(page):
        if token.start() > at:
            text.append(page[at:token.start()])
        at = token.end()
        name = (token[3] or "").lower()
        if name not in BLOCKS:
            continue
        if name == "br":
            text.append(" ")
            continue
        flush()
        if token[2]:
            for depth in range(len(path) - 1, 0, -1):
                if path[depth].name.partition(".")[0] == name:
                    del path[depth:]
                    break
            continue
        if path[-1].name.partition(".")[0] == "p":
            path.pop()  # a paragraph ends where a block begins
        if len(path) > 1 and path[-1].name.partition(".")[0] in CLOSES.get(
                name, ()):
            path.pop()
        called = " ".join(sorted(x.strip("\"'") for x in
                                 NAMES.findall(token[4]))) if token[4] else ""
        above = path[-1]
        named = name not in ("body", "html", "article", "main") and called
        if named and above.inside:
            named = HEADER.sub("", called)
        content = (above.content and name not in NEVER_CONTENT
                   and (name != "header" or above.inside)
                   and not (named and NOT_CONTENT_NAME.search(named)))
        node = Node(f"{name}.{called}" if called else name, content,
                    inside=above.inside or name in ("article", "main"))
        if len(path) < DEEPEST:
            above.parts.append(node)
        if name not in VOID:
            path.append(node)
    if at < len(page):
        text.append(page[at:])
    flush()
    return root


def shape(node: Node) -> list:
    """The tree as nested ``[name, children]`` lists."""
    return [node.name, [shape(b) for b in node.blocks()]]


def in_page_order(node: Node) -> list[Node]:
    found, waiting = [], [node]
    while waiting:
        found.append(waiting.pop())
        waiting += reversed(found[-1].blocks())
    return found


class Matcher:
    """Simple tree matching: the largest number of nodes of two trees that can
    be paired in order, level by level.

    Trees are nested ``[name, children]`` lists. Equal trees have one number, so
    two forms are compared once however often they meet. Lists of very many
    siblings are matched piece by piece.
    """

    MOST_CELLS = 1 << 23

    def __init__(self):
        self.numbers: dict[tuple, int] = {}
        self.forms: list[tuple] = []  # name, numbers of the children, nodes
        self.known: dict[tuple[int, int], tuple[int, list]] = {}
        self.references: dict[str, int] = {}

    def form(self, tree: list) -> int:
        key = (tree[0], tuple(map(self.form, tree[1])))
        if key not in self.numbers:
            self.numbers[key] = len(self.forms)
            self.forms.append((*key, 1 + sum(self.forms[c][2]
                                             for c in key[1])))
        return self.numbers[key]

    def size(self, one: int, other: int) -> int:
        """How many nodes of two forms can be paired."""
        if one == other:
            return self.forms[one][2]
        if self.forms[one][0] != self.forms[other][0]:
            return 0
        if (one, other) not in self.known:
            paired = self._children(one, other)
            self.known[one, other] = 1 + sum(
                self.size(a, b) for a, b, *_ in paired), paired
        return self.known[one, other][0]

    def _children(self, one: int, other: int) -> list[tuple]:
        """Paired children of two forms, as form, form, place and place."""
        a, b = self.forms[one][1], self.forms[other][1]
        first, last = 0, 0
        short = min(len(a), len(b))
        while first < short and a[first] == b[first]:
            first += 1
        while last < short - first and a[-1 - last] == b[-1 - last]:
            last += 1
        at = [(i, i) for i in range(first)]
        at += [(len(a) - i, len(b) - i) for i in range(1, last + 1)]
        n, m = len(a) - first - last, len(b) - first - last
        if min(n, m) == 1:  # the usual case: the best partner for one block
            value, i, j = max((self.size(a[i], b[j]), -i, -j)
                              for i in range(first, first + n)
                              for j in range(first, first + m))
            n, at = 0, at + ([(-i, -j)] if value else [])
        pieces = max(1, -(-max(n, m) // int(self.MOST_CELLS ** 0.5)))
        for k in range(pieces if n and m else 0):
            i, j = first + n * k // pieces, first + m * k // pieces
            at += [(i + x, j + y) for x, y in self._best(
                a[i:first + n * (k + 1) // pieces],
                b[j:first + m * (k + 1) // pieces])]
        return [(a[i], b[j], i, j) for i, j in at]

    def _best(self, a: tuple, b: tuple) -> list[tuple[int, int]]:
        rows, row = np.unique(a, return_inverse=True)
        columns, column = np.unique(b, return_inverse=True)
        worth = np.array([[self.size(x, y) for y in columns.tolist()]
                          for x in rows.tolist()], np.int32).reshape(
            len(rows), len(columns))[:, column]
        best = np.zeros((len(a) + 1, len(b) + 1), np.int32)
        for i, kind in enumerate(row.tolist()):
            np.maximum.accumulate(np.maximum(
                best[i, 1:], best[i, :-1] + worth[kind]), out=best[i + 1, 1:])
        found, i, j = [], len(a), len(b)
        while i and j:
            value = worth[row[i - 1], j - 1]
            if value and best[i, j] == best[i - 1, j - 1] + value:
                i, j = i - 1, j - 1
                found.append((i, j))
            elif best[i, j] == best[i - 1, j]:
                i -= 1
            else:
                j -= 1
        return found

    def pairs(self, one: int, other: int) -> list[tuple[int, int]]:
        """Paired nodes as their numbers in page order."""
        found, waiting = [], [(one, other, 0, 0)] if self.size(one, other) \
            else []
        while waiting:
            a, b, at, there = waiting.pop()
            found.append((at, there))
            size = self.forms[a][2]
            if a == b:
                found += zip(range(at + 1, at + size),
                             range(there + 1, there + size))
                continue
            starts = [list(accumulate((self.forms[c][2]
                                       for c in self.forms[form][1]),
                                      initial=place + 1))
                      for form, place in ((a, at), (b, there))]
            waiting += [(x, y, starts[0][i], starts[1][j])
                        for x, y, i, j in self.known[a, b][1]]
        return found

    def texts(self, page: Node, reference: str) -> Iterator[tuple[Node, int]]:
        """The page's nodes with their partner's number in a reference tree."""
        nodes = in_page_order(page)
        if reference not in self.references:
            self.references[reference] = self.form(json.loads(reference))
        for number, partner in self.pairs(self.form(shape(page)),
                                          self.references[reference]):
            yield nodes[number], partner


def main_text(page: str | None, reference: str | None = None,
              constant: list[tuple[int, int]] | None = None,
              matcher: Matcher | None = None) -> str:
    """The content blocks of a page, joined by one space.

    With a reference tree, the text of blocks aligned with its ``constant``
    nodes, given as (number, text key), is left out where it is the same,
    unless nothing would remain. If the page has an article or main
    element, only text inside it is content.
    """
    root = parse(page)
    template: set[int] = set()
    if reference and constant:
        fixed = dict(constant)
        template = {id(node) for node, number in
                    (matcher or Matcher()).texts(root, reference)
                    if number in fixed and fixed[number] == text_key(
                        " ".join(node.own_text()))}

    def texts(node: Node, inside: bool, skip: set[int]) -> Iterator[str]:
        if not node.content:
            return
        inside = inside or node.name.partition(".")[0] in ("article", "main")
        for part in node.parts:
            if isinstance(part, Node):
                yield from texts(part, inside, skip)
            elif inside and id(node) not in skip:
                yield part

    whole = not _has_article(root)
    return (" ".join(texts(root, whole, template))
            or " ".join(texts(root, whole, set())))


def _has_article(node: Node) -> bool:
    return node.content and (
        node.name.partition(".")[0] in ("article", "main")
        or any(map(_has_article, node.blocks())))


def host(url: F.Column) -> F.Column:
    found = F.regexp_extract(url, r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1)
    return F.lower(F.coalesce(found, F.lit("")))


def _with_layout(pages: DataFrame, id_col: str, url_col: str, html_col: str
                 ) -> DataFrame:
    """``(page_id, url, html, layout)``; a layout has the keys of the page's
    containers, of the first three of them, and of its host."""
    names = F.array_distinct(F.transform(
        F.regexp_extract_all(F.coalesce(F.col(html_col), F.lit("")),
                             F.lit(CONTAINER), F.lit(0)),
        lambda tag: F.lower(F.concat(
            F.regexp_extract(tag, r"^<(\w+)", 1), F.regexp_replace(
                F.regexp_extract(tag, CLASS, 1), "[0-9]+", "")))))
    return (pages.select(F.col(id_col).alias("page_id"),
                         F.col(url_col).alias("url"),
                         F.col(html_col).alias("html"),
                         host(F.col(url_col)).alias("host"),
                         names.alias("names"))
            .select("page_id", "url", "html", F.struct(
                F.xxhash64("host", F.lit(2), "names").alias("full"),
                F.xxhash64("host", F.lit(1), F.slice("names", 1, 3))
                .alias("start"),
                F.xxhash64("host", F.lit(0)).alias("host")).alias("layout")))


def induce(own: DataFrame, min_pages: int = 5, same_share: float = 0.9
           ) -> tuple[DataFrame, DataFrame]:
    """``(full, group)`` and ``(group, reference, constant)``.

    The first names the group of pages whose template a full layout uses: the
    closest one with at least ``min_pages`` different pages. The second has
    the tree of the group's reference page and a map from the numbers of the
    nodes whose own text is the same on ``same_share`` of the different pages
    that have them to the key of that text.
    """
    own = own.where(r"html rlike '\\S'").select(
        "html", "layout.*", F.xxhash64("html").alias("page"))
    different = stage(own.drop("html").distinct())
    sizes = stage(different.groupBy("full", "start", "host")
                  .agg(F.count("*").alias("n"), F.min("page").alias("page")))
    levels = F.explode(F.array("full", "start", "host")).alias("group")
    # The reference has the most frequent layout of its group.
    groups = stage(sizes.select(levels, "n", "page").groupBy("group")
                   .agg(F.sum("n").alias("size"),
                        F.max(F.struct("n", "page"))["page"].alias("page"))
                   .where(F.col("size") >= min_pages))
    large = groups.select("group", F.lit(True).alias("large"))
    closest = sizes.select("full", "start", "host")
    for level in ("full", "start", "host"):
        closest = closest.join(large.toDF(level, f"{level}_large"), level,
                               "left")
    closest = stage(closest.select("full", F.coalesce(*[
        F.when(F.col(f"{level}_large"), F.col(level))
        for level in ("full", "start", "host")]).alias("group"))
        .where("group is not null"))
    used = groups.join(closest.select("group").distinct(), "group")
    picked = own.select("html", "page").join(
        stage(used.select("group", "page")), "page")

    def tree(group, html):
        return {"group": group,
                "reference": [json.dumps(shape(parse(h))) for h in html]}

    trees = stage(map_arrow(picked.select("group", "html"), tree,
                            "group long, reference string")
                  .groupBy("group").agg(F.min("reference").alias("reference")))

    def read(group, html, reference):
        matcher = Matcher()
        found = [[{"node": number, "text": text_key(text)}
                  for node, number in matcher.texts(parse(page), tree)
                  if (text := " ".join(node.own_text()))]
                 for page, tree in zip(html, reference)]
        return {"group": group, "page": list(map(text_key, html)),
                "found": found}

    members = stage(sizes.select("full", levels)
                    .join(trees.select("group"), "group"))
    aligned = own.select("full", "html").join(members, "full").join(
        trees, "group")
    texts = (map_arrow(aligned.select("group", "html", "reference"), read,
                       "group long, page long, "
                       "found array<struct<node: int, text: long>>")
             .groupBy("group", "page").agg(F.first("found").alias("found"))
             .select("group", F.explode("found").alias("f"))
             .groupBy("group", "f.node", "f.text").agg(F.count("*").alias("n")))
    constant = (texts.groupBy("group", "node")
                .agg(F.max(F.struct("n", "text")).alias("same"),
                     F.sum("n").alias("all"))
                .where((F.col("all") >= min_pages)
                       & (F.col("same.n") >= same_share * F.col("all")))
                .groupBy("group").agg(F.map_from_entries(F.collect_list(
                    F.struct("node", "same.text"))).alias("constant")))
    return closest, trees.join(constant, "group")


def extract(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
            html_col: str = "html", **induction) -> DataFrame:
    """``(page_id, url, text)`` for every row of ``pages``.

    NULL and empty pages have an empty text. Hosts with few pages are read
    without a template. Repeated rows stay repeated.
    """
    own = _with_layout(pages, id_col, url_col, html_col)
    closest, templates = induce(own, **induction)
    templates = stage(templates)
    id_type = own.schema["page_id"].dataType.simpleString()

    def read(page_id, url, html, reference, constant):
        return {"page_id": page_id, "url": url, "text": list(map(
            main_text, html, reference, constant, repeat(Matcher())))}

    return map_arrow(own.withColumn("full", F.col("layout.full")).join(
        closest, "full", "left").join(templates, "group", "left").select(
        "page_id", "url", "html", "reference", "constant"), read,
        f"page_id {id_type}, url string, text string")
