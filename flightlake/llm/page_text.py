"""Main text of web pages by wrapper induction.

Pages of one host come from the same template. Each page is reduced to a tree
of its block elements in which like siblings are one node, so that pages of
different length get the same tree. The distinct trees of a host are aligned by
simple tree matching into one wrapper. A wrapper node whose text is the same on
all pages is template; the nodes whose text varies are content slots.

Some template parts vary as well: menus, adverts, footers. They are told by
their element, or by a class, id or role that as a whole names such a part.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.llm.blocks import text_blocks
from flightlake.session import checkpoint_root

#: A node is template if its text is the same on so many different pages.
MIN_PAGES = 3

#: Elements nested deeper share one node of the tree; their text is kept.
MAX_DEPTH = 60

#: Distinct layouts with template nodes that are sent to every task; more of them are joined by key.
BROADCAST_LAYOUTS = 1_000_000

# A quote opens a value only after an equals sign; elsewhere it is a character like any other.
_ATTRIBUTES = r"""(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+"""
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|select|title)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    rf"|<!\[CDATA\[|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)({_ATTRIBUTES})>"
    r"|</?[a-zA-Z][^<>]*\Z",  # a tag cut off at the end of the page
    re.S | re.I,
)
_MARK = re.compile(r"""(?<![^\s"'/])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr br input source track picture audio video".split()
)
_VOID = frozenset("hr meta link base area col embed param br img input source track wbr".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_OUTSIDE = frozenset("head nav header footer aside form button dialog menu".split())
#: Elements that hold the article or name a part of it, whatever they are called.
_INSIDE = frozenset("html body main article".split()) | _HEADINGS
_OUTSIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments cookie cookies consent footer "
    "header masthead menu modal nav navbar navigation newsletter notice notices popup promo promotion related share "
    "sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that say where or how large a part is, not what it holds.
_PLACE_WORDS = frozenset(
    "area bar block bottom box column container footer global group inner left links list lower main outer page panel "
    "posts primary right secondary section site slot top unit upper wrap wrapper".split()
)
#: A start tag that ends an open element of these kinds, up to the nearest other container.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
         "option": {"option"}}
_SPACE = re.compile(r"\s+")


class _Node:
    __slots__ = ("label", "outside", "children", "number")

    def __init__(self, label: str, outside: bool) -> None:
        self.label, self.outside, self.children, self.number = label, outside, {}, 0


def names_outside(name: str) -> bool:
    """Whether a class, id or role as a whole names a part outside the article.

    ``ad-box`` and ``site_header`` do; ``no-sidebar``, ``tag-ads`` and ``related-work`` say something else.
    """
    words = re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", name).lower())
    return not _OUTSIDE_WORDS.isdisjoint(words) and all(w in _OUTSIDE_WORDS or w in _PLACE_WORDS for w in words)


def parse(page: str) -> tuple[str, list[tuple[int, str]]]:
    """The tree of a page as text, and its text blocks ``(node, text)`` in page order.

    The tree is written as ``label(children)``; nodes are numbered in that order.
    A label is the element with its classes, but for classes with digits, which
    tend to name one page. Parts outside the main text are left out of both.
    """
    root = _Node("", False)
    stack = [("", root)]
    still_open: Counter[str] = Counter()
    blocks: list[tuple[_Node, str]] = []
    text: list[str] = []

    def end_block() -> None:
        if text:
            node = stack[-1][1]
            if not node.outside and (joined := _SPACE.sub(" ", html.unescape("".join(text))).strip()):
                blocks.append((node, joined))
            text.clear()

    def close() -> str:
        tag = stack.pop()[0]
        still_open[tag] -= 1
        return tag

    at = 0
    for found in _TOKEN.finditer(page):
        if found.start() > at:
            text.append(page[at : found.start()])
        at = found.end()
        closing, tag, attributes = found.group(2), found.group(3), found.group(4)
        if tag is None:
            continue
        tag = tag.lower()
        if tag in _INLINE:
            if tag == "br":
                text.append(" ")
            continue
        end_block()
        if closing:
            while still_open[tag] and close() != tag:
                pass
            continue
        if tag in _VOID:
            continue
        if stack[-1][0] == "p" or stack[-1][0] in _HEADINGS:
            close()
        elif tag in _ENDS:
            while stack[-1][0] in _ENDS[tag]:
                close()
        marks = [(kind.lower(), name) for kind, *values in _MARK.findall(attributes) for name in "".join(values).split()]
        parent = stack[-1][1]
        outside = tag in _OUTSIDE or (tag not in _INSIDE and any(names_outside(name) for _, name in marks))
        classes = sorted({name for kind, name in marks if kind == "class" and re.fullmatch(r"[A-Za-z_-]+", name)})
        label = ".".join([tag, *classes])
        if len(stack) > MAX_DEPTH and not outside:
            node = parent
        else:
            node = parent.children.get((label, outside))
        if node is None:
            node = parent.children[label, outside] = _Node(label, parent.outside or outside)
        stack.append((tag, node))
        still_open[tag] += 1
    if page[at:]:
        text.append(page[at:])
    end_block()

    parts: list[str] = []
    count = 0

    def write(node: _Node) -> None:  # at most MAX_DEPTH deep, as nothing outside is written
        nonlocal count
        node.number, count = count, count + 1
        parts.append(re.sub(r"[()]", "", node.label) + "(")
        for child in node.children.values():
            if not child.outside:
                write(child)
        parts.append(")")

    write(root)
    return "".join(parts), [(node.number, block) for node, block in blocks]


def read_tree(written: str) -> list:
    """``[label, number, children]`` of a written tree."""
    top: list = ["", -1, []]
    stack, number = [top], 0
    for label, bracket in re.findall(r"([^()]*)([()])", written):
        if bracket == "(":
            node = [label, number, []]
            number += 1
            stack[-1][2].append(node)
            stack.append(node)
        else:
            stack.pop()
    return top[2][0]


def tree_match(a: list, b: list) -> tuple[int, list[tuple[list, list]]]:
    """Simple tree matching: the size of the largest ordered top-down match, and its node pairs.

    Nodes match if their labels are equal and their parents match.
    """
    if a[0] != b[0]:
        return 0, []
    best = [[(0, None)] * (len(b[2]) + 1) for _ in range(len(a[2]) + 1)]
    for i, left in enumerate(a[2], 1):
        for j, right in enumerate(b[2], 1):
            size, pairs = tree_match(left, right)
            options = [(best[i - 1][j][0], "up"), (best[i][j - 1][0], "left")]
            if size:
                options.append((best[i - 1][j - 1][0] + size, pairs))
            best[i][j] = max(options, key=lambda option: option[0])
    pairs, i, j = [(a, b)], len(a[2]), len(b[2])
    while i and j:
        way = best[i][j][1]
        if way == "up":
            i -= 1
        elif way == "left":
            j -= 1
        else:
            pairs += way
            i, j = i - 1, j - 1
    return 1 + best[len(a[2])][len(b[2])][0], pairs


def _merge(wrapper: list, tree: list, slots: dict[int, int]) -> None:
    """Aligns a page tree with the wrapper, adds what the wrapper lacks, and notes each node's slot."""
    matched = {id(node): slot for slot, node in tree_match(wrapper, tree)[1]}

    def place(node: list) -> None:
        slot = matched[id(node)]
        slots[node[1]] = id(slot)
        at = 0
        for child in node[2]:
            if id(child) in matched:
                at = next(k for k, own in enumerate(slot[2]) if own is matched[id(child)]) + 1
            else:
                matched[id(child)] = new = [child[0], -1, []]
                slot[2].insert(at, new)
                at += 1
            place(child)

    place(tree)


def induce_wrapper(layouts: pd.DataFrame) -> pd.DataFrame:
    """Template nodes of every tree of one host.

    ``layouts``: a row ``(host, tree, node, low, high, pages)`` per node that
    has text, with the least and greatest digest of its text. Text that is the
    same everywhere is template only if other text varies: on a host that
    repeats one page there is nothing to tell them apart by.
    """
    wrapper = ["", -1, []]
    slot_of = {}
    pages = layouts.groupby("tree")["pages"].max().reset_index().sort_values(["pages", "tree"], ascending=[False, True])
    for written in pages["tree"]:
        slots: dict[int, int] = {}
        _merge(wrapper, read_tree(written), slots)
        slot_of.update({(written, node): slot for node, slot in slots.items()})
    slot = [slot_of[tree, node] for tree, node in zip(layouts["tree"], layouts["node"])]
    slots = layouts.groupby(slot).agg(low=("low", "min"), high=("high", "max"), pages=("pages", "sum"))
    constant = (slots["low"] == slots["high"]) & (slots["pages"] >= MIN_PAGES)
    varies = bool((slots["low"] != slots["high"]).any())
    template = layouts[[varies and bool(constant[own]) for own in slot]]
    found = [(*key, own["node"].tolist()) for key, own in template.groupby(["host", "tree"])]
    return pd.DataFrame(found, columns=["host", "tree", "template"], dtype=object)


def page_texts(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Per page: ``id_col``, ``url_col``, ``text`` and ``n_chars`` of the main text.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by newlines in page order. A null or empty
    page has an empty text. Pages without a host are not compared with others.
    Rows are kept one by one, repeated ones included.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, own in text_blocks(batches):
            parsed = [parse(page) for page in own]
            blocks = [[{"node": node, "text": text} for node, text in found] for _, found in parsed]
            digests = []
            for _, found in parsed:
                texts: dict[int, list[str]] = {}
                for node, text in found:
                    texts.setdefault(node, []).append(text)
                digests.append(
                    [{"node": n, "digest": xxhash.xxh3_64_intdigest("\n".join(t)) >> 1} for n, t in texts.items()]
                )
            yield pa.RecordBatch.from_arrays(
                [*rows.columns[:-1], pa.array([tree for tree, _ in parsed], pa.string()),
                 pa.array(blocks, pa.list_(pa.struct([("node", pa.int32()), ("text", pa.string())]))),
                 pa.array(digests, pa.list_(pa.struct([("node", pa.int32()), ("digest", pa.int64())])))],
                [*rows.schema.names[:-1], "tree", "blocks", "digests"],
            )

    host = F.lower(F.regexp_extract(F.col(url_col), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    rows = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(host, F.lit("")).alias("host"), F.col(html_col).alias("html")
    )
    kinds = ", ".join(f"{c} {t}" for c, t in rows.dtypes[:-1])
    parsed = rows.mapInArrow(
        run,
        f"{kinds}, tree string, blocks array<struct<node:int,text:string>>, digests array<struct<node:int,digest:bigint>>",
    )
    # Copies of a page are one page. Pages are read again for their texts, which takes less than storing them.
    different = parsed.where("host <> ''").groupBy("host", "tree", F.xxhash64("digests").alias("page")).agg(F.first("digests").alias("digests"))
    layouts = (
        different.select("host", "tree", F.inline("digests"))
        .groupBy("host", "tree", "node")
        .agg(F.min("digest").alias("low"), F.max("digest").alias("high"), F.count(F.lit(1)).alias("pages"))
    )
    checkpoint_root(pages.sparkSession)
    templates = layouts.groupBy("host").applyInPandas(induce_wrapper, "host string, tree string, template array<int>").checkpoint()
    if templates.count() <= BROADCAST_LAYOUTS:
        templates = F.broadcast(templates)
    content = F.filter("blocks", lambda block: ~F.array_contains(F.coalesce("template", F.array().cast("array<int>")), block["node"]))
    text = F.array_join(F.transform(content, lambda block: block["text"]), "\n")
    return (
        parsed.join(templates, ["host", "tree"], "left")
        .select(F.col("id").alias(id_col), F.col("url").alias(url_col), text.alias("text"))
        .withColumn("n_chars", F.length("text").cast("long"))
    )
