"""Main text of web pages by wrapper induction.

Pages of one host share a layout. Each page is parsed into a tree of its blocks, and the
trees of a few same-host pages at a time are aligned with one of them by simple tree
matching: the largest set of node pairs that keeps tags, order and nesting. Every aligned
text block is a vote for its slot and wording. The votes are counted over the whole host:
a text that nearly all pages have in a slot is template, slots that vary are content. Parts
that HTML marks as something else (menus, forms, adverts, comments, ...) are left out,
wherever they stand. What a page marks as its article is its text, also paragraphs that other pages share;
of several articles, those that nearly all pages repeat as a whole are template too.

For the alignment, pages travel as outlines, in which hashes stand for texts.

Which pages are aligned with each other depends on their contents alone, not on their order.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from itertools import groupby
from math import isqrt

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.storage import stored

GROUP = 32  # pages aligned with each other, about
CONSTANT_SHARE, LEAST_PAGES = 0.8, 3  # a text is template if this share of so many different pages has it in a slot
DEEPEST = 256  # levels; elements that are nested deeper count as neighbours
OUTLINES = "host string, outline string, subject long"
VOTES = "host string, slot long, text long, subject long"

_TAGS = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|title|textarea|noscript|template|iframe|svg)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>",
    re.S | re.I,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
VOID = set("area base col embed hr input link meta param source track".split())
# an opening tag ends the open block of the second kind
ENDS_ITSELF = {"li": "li", "dt": "dd", "dd": "dd", "tr": "tr", "td": "td", "th": "td", "option": "option"}
NOT_CONTENT = set("nav footer aside form menu dialog select button head object".split())
NOT_CONTENT_NAMES = re.compile(
    r"(?:^|[\s_-])(?:nav|navbar|navigation|menu|footer|sidebar|aside|ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent"
    r"|notice|comments?|replies|disqus|share|sharing|social|related|breadcrumbs?|newsletter|subscribe|popup|modal|widget"
    r"|contentinfo|complementary|search)(?:$|[\s_-])",
    re.I,
)
# An article or main element may be named after the page's features, so only these names tell that it is none.
COMMENT_NAMES = re.compile(r"(?:^|[\s_-])(?:comments?|reply|replies|disqus|related)(?:$|[\s_-])", re.I)
_OPEN_TAG = re.compile(r"<[a-zA-Z/!?]")


class Node:
    __slots__ = ("children", "names", "shape", "size", "tag", "texts")

    def __init__(self, tag: str, names: str = ""):
        self.tag, self.names = tag, names
        self.children: list[Node] = []
        self.texts: list[str] = []  # of a text node: its raw pieces
        self.shape, self.size = -1, 1  # set by a matcher: number of the tree's structure, and its count of nodes

    @property
    def text(self) -> str:
        return " ".join(unescape("".join(self.texts)).split())


def parse(html: str) -> Node:
    """Tree of a page's blocks; inline tags leave no trace, a line break counts as white space.

    A tag that the page's end cuts off is no text. The time grows with the page's length alone.
    """
    if cut := _OPEN_TAG.search(html, html.rfind(">") + 1):
        html = html[: cut.start()]
    root = Node("page")
    stack, block, at = [root], None, 0

    def add(text: str) -> None:
        nonlocal block
        if block is None:
            if text.isspace():
                return
            block = Node("text")
            stack[-1].children.append(block)
        block.texts.append(text)

    for found in _TAGS.finditer(html):
        if found.start() > at:
            add(html[at : found.start()])
        at = found.end()
        tag = found[3]
        if tag is None:
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag == "br" and block is not None:
                block.texts.append(" ")
            continue
        block = None
        if found[2]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    del stack[depth:]
                    break
            continue
        if stack[-1].tag == "p":
            stack.pop()
        if tag in ENDS_ITSELF and ENDS_ITSELF.get(stack[-1].tag) == ENDS_ITSELF[tag]:
            stack.pop()
        names = " ".join(" ".join("".join(n) for n in _NAMES.findall(found[4])).split()) if "=" in found[4] else ""
        node = Node(tag, names)
        stack[-1].children.append(node)
        if tag not in VOID and not found[4].endswith("/") and len(stack) < DEEPEST:
            stack.append(node)
    if at < len(html):
        add(html[at:])
    return root


class Matcher:
    """Matches trees by their structure alone, so what it finds for two structures holds wherever they recur."""

    def __init__(self):
        self.shapes: dict[tuple, int] = {}
        self.found: dict[tuple[int, int], tuple[int, list[tuple[int, int]]]] = {}

    def describe(self, tree: Node) -> None:
        """Numbers the structures of a tree's nodes; needed before it is matched."""
        nodes = [tree]
        for node in nodes:
            nodes += node.children
        for node in reversed(nodes):
            shape = node.tag, node.names, tuple([child.shape for child in node.children])
            node.shape = self.shapes.setdefault(shape, len(self.shapes))
            node.size = 1 + sum([child.size for child in node.children])

    def match(self, a: Node, b: Node) -> tuple[int, list[tuple[int, int]]]:
        """Size of the largest matching of two nodes with equal tag and names, and the places of the matched children."""
        if a.shape == b.shape:
            return a.size, [(i, i) for i in range(len(a.children))]
        if (a.shape, b.shape) in self.found:
            return self.found[a.shape, b.shape]
        rows, columns = a.children, b.children
        # children of equal structure at both ends belong to a largest matching
        shorter, start, end = min(len(rows), len(columns)), 0, 0
        while start < shorter and rows[start].shape == columns[start].shape:
            start += 1
        while end < shorter - start and rows[-1 - end].shape == columns[-1 - end].shape:
            end += 1
        steps = [(i, i) for i in range(start)] + [(len(rows) - i, len(columns) - i) for i in range(1, end + 1)]
        size = 1 + sum(rows[i].size for i, _ in steps)
        rows, columns = rows[start : len(rows) - end], columns[start : len(columns) - end]
        if rows and columns:
            alike: dict[tuple[str, str], dict[int, Node]] = defaultdict(dict)
            for y in columns:
                alike[y.tag, y.names][y.shape] = y
            sizes: dict[int, dict[int, int]] = {}
            for x in rows:
                if x.shape not in sizes:
                    sizes[x.shape] = {shape: self.match(x, y)[0] for shape, y in alike.get((x.tag, x.names), {}).items()}
            gained, pairs = align([x.shape for x in rows], [y.shape for y in columns], sizes)
            size += gained
            steps += [(start + i, start + j) for i, j in pairs]
        self.found[a.shape, b.shape] = size, steps
        return size, steps

    def pairs(self, a: Node, b: Node) -> Iterator[tuple[Node, Node]]:
        """The node pairs of the largest matching of two trees that keeps tags, order and nesting."""
        ahead = [(a, b)]
        while ahead:
            a, b = ahead.pop()
            yield a, b
            ahead += [(a.children[i], b.children[j]) for i, j in self.match(a, b)[1]]


def align(rows: list[int], columns: list[int], sizes: dict[int, dict[int, int]]) -> tuple[int, list[tuple[int, int]]]:
    """(sum, pairs) of the heaviest alignment in order of two lists, where ``sizes`` weighs the pairs that fit.

    Only every few lines of the table are kept and the others made again on the way back, so long lists fit in memory.
    """
    places: dict[int, list[int]] = defaultdict(list)
    for j, column in enumerate(columns):
        places[column].append(j)

    def below(line: np.ndarray, row: int) -> np.ndarray:
        gain = np.zeros(len(columns), np.int64)
        for column, size in sizes[row].items():
            gain[places[column]] = size
        return np.concatenate([[0], np.maximum.accumulate(np.maximum(line[1:], line[:-1] + gain))])

    step, line, kept = isqrt(len(rows)) + 1, np.zeros(len(columns) + 1, np.int64), []
    for i, row in enumerate(rows):
        if i % step == 0:
            kept.append(line)
        line = below(line, row)
    pairs, i, j = [], len(rows), len(columns)
    for top in reversed(range(0, len(rows), step)):
        lines = [kept[top // step]]
        for row in rows[top : top + step]:
            lines.append(below(lines[-1], row))
        while i > top and j:
            own, above = lines[i - top], lines[i - top - 1]
            if own[j] == above[j]:
                i -= 1
            elif own[j] == own[j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                pairs.append((i, j))
    return int(line[-1]), pairs


def is_other(node: Node, in_article: bool) -> bool:
    """Whether HTML marks the node as something other than the main text."""
    if node.tag in NOT_CONTENT or node.tag == "header" and not in_article:
        return True
    names = COMMENT_NAMES if node.tag in ("article", "main") else NOT_CONTENT_NAMES
    return bool(node.names) and node.tag not in ("body", "html") and bool(names.search(node.names))


@dataclass(frozen=True)
class Block:
    """A text that may be content. Its slot is a hash of the tags and names around it."""

    node: Node
    text: str
    slot: int
    article: int  # number of the outermost article or main element around it, 0 if there is none

    @property
    def key(self) -> tuple[int, int]:
        return self.slot, _hash(self.text)


def _hash(text: str, seed: int = 0) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass"), seed) - (1 << 63)


def content_blocks(tree: Node) -> list[Block]:
    """The blocks with text of a page, in page order."""
    found, articles = [], 0
    ahead = [(tree, 0, 0)]
    while ahead:
        node, slot, article = ahead.pop()
        if node.tag == "text":
            if text := node.text:
                found.append(Block(node, text, slot, article))
        elif node is tree or not is_other(node, article > 0):
            inner = _hash(f"{node.tag} {node.names}", slot & (1 << 64) - 1)
            if not article and node.tag in ("article", "main"):
                article = articles = articles + 1
            ahead += [(child, inner, article) for child in reversed(node.children)]
    return found


def outline(html: str) -> tuple[str, int]:
    """A page's tree with a line for each node, and the page's subject.

    A line holds the node's level, tag and names, and the key of a text that may be content. Copies of a page say
    nothing about a template, so pages are told apart by a hash of their longest text, the subject.
    """
    tree = parse(html)
    blocks = {id(b.node): b for b in content_blocks(tree)}
    lines, ahead = [], [(0, tree)]
    while ahead:
        level, node = ahead.pop()
        key = "%d %d" % blocks[id(node)].key if id(node) in blocks else ""
        lines.append(f"{level}\t{node.tag}\t{node.names}\t{key}")
        ahead += [(level + 1, child) for child in reversed(node.children)]
    return "\n".join(lines), _hash(max((b.text for b in blocks.values()), key=len, default=""))


def read_outline(lines: str) -> Node:
    """The tree of an outline; its text nodes hold their keys."""
    path: list[Node] = []
    for line in lines.split("\n"):
        level, tag, names, key = line.split("\t")
        node = Node(tag, names)
        if key:
            node.texts.append(key)
        del path[int(level) :]
        if path:
            path[-1].children.append(node)
        path.append(node)
    return path[0]


def aligned_votes(pages: list[tuple[str, int]]) -> Iterator[tuple[int, int, int]]:
    """(slot, text, subject) of the blocks that align with the first page's, from outlines and subjects."""
    trees = [read_outline(lines) for lines, _ in pages]
    matcher = Matcher()
    for tree in trees:
        matcher.describe(tree)
    for tree, (_, subject) in zip(trees, pages, strict=True):
        for _, own in matcher.pairs(trees[0], tree):
            if own.texts:
                slot, text = own.texts[0].split()
                yield int(slot), int(text), subject


def main_text(html: str, template: set[tuple[int, int]]) -> str:
    """The text of a page without the blocks in ``template``, or with them if there are no others.

    Articles stay or go as a whole: one goes if all its blocks are template. Pages that share most of their
    articles' text are near copies, which says nothing about a template, so all their articles stay.
    """
    blocks = content_blocks(parse(html))
    articles = [b for b in blocks if b.article]
    own = {b.article for b in articles if b.key not in template}
    kept = [b for b in articles if b.article in own]
    if 2 * sum(len(b.text) for b in kept) <= sum(len(b.text) for b in articles):
        kept = articles
    return "\n".join(b.text for b in kept or [b for b in blocks if b.key not in template] or blocks)


def host_templates(pages: DataFrame) -> DataFrame:
    """(host, template) from pages (host, html): the slots and texts that most of a host's pages share."""

    def outlined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines, subjects = zip(*(outline(html.as_py()) for html in batch.column(1)), strict=True) if batch.num_rows else ((), ())
            columns = [batch.column(0), pa.array(lines, pa.string()), pa.array(subjects, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["host", "outline", "subject"])

    outlines = pages.where("html <> ''").select("host", "html").mapInArrow(outlined, OUTLINES).distinct()
    distinct = stored(outlines.withColumn("print", F.xxhash64("outline", "subject")), "outlines")
    groups = distinct.groupBy("host").agg(F.ceil(F.count("print") / GROUP).alias("groups"))
    dealt = distinct.join(groups, "host").withColumn("part", F.pmod("print", "groups"))

    def voted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True))
        for (host, _), group in groupby(rows, key=lambda row: row[:2]):
            votes = set(aligned_votes([row[2:] for row in group]))
            columns = zip(*votes, strict=True) if votes else [[]] * 3
            yield pa.RecordBatch.from_arrays(
                [pa.array([host] * len(votes), pa.string()), *(pa.array(c, pa.int64()) for c in columns)], ["host", "slot", "text", "subject"]
            )

    ordered = dealt.repartition("host", "part").sortWithinPartitions("host", "part", "print", "outline").select("host", "part", "outline", "subject")
    votes = stored(ordered.mapInArrow(voted, VOTES).distinct(), "votes")
    shared = votes.groupBy("host", "slot", "text").agg(F.count("subject").alias("pages"))
    all_pages = votes.select("host", "slot", "subject").distinct().groupBy("host", "slot").agg(F.count("subject").alias("of"))
    constant = shared.join(all_pages, ["host", "slot"]).where((F.col("pages") >= LEAST_PAGES) & (F.col("pages") >= CONSTANT_SHARE * F.col("of")))
    # no longer than a page: each entry is on most pages of the host
    return constant.groupBy("host").agg(F.collect_list(F.struct("slot", "text")).alias("template"))


def extract_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """(key, url, text) for every row; a null or empty page has an empty text, a page without URL an empty host."""

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column(2), batch.column(3).to_pylist(), strict=True)
            texts = [main_text(html.as_py() or "", {(t["slot"], t["text"]) for t in template or []}) for html, template in rows]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["key", "url", "text"])

    host = F.lower(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")))
    rows = pages.select(host.alias("host"), F.col(key).cast("long").alias("key"), F.col(url).alias("url"), F.col(html).alias("html"))
    templates = stored(host_templates(rows.select("host", "html")), "templates")
    known = rows.join(templates, "host", "left").select("key", "url", "html", "template")
    return known.mapInArrow(extracted, "key long, url string, text string")
