"""Main text of web pages by wrapper induction.

Pages of one host come from one template. Their trees of block elements are aligned by simple tree matching and
merged into the host's wrapper, which records for each node whether its text was the same on all pages. Constant
nodes outside articles are template if enough different pages have them, copies of one article counting as one page. Among
the varying slots, those whose element or class names a menu, a footer, an advert and the like are furniture, and the rest
is content. If the wrapper has an article element, only that counts.

Wrappers are merged within each task first and then per host, so a host with most of the pages is no burden. Null and
empty pages give an empty text; pages without a host, and hosts of few pages, go by element and class names alone;
markup that is never closed ends with its parent. Repeated rows each get their text. Time grows with a page's length, and
blocks nested beyond a fixed depth are read as parts of the one at that depth, so long and deep pages are no danger.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halyard.llm.tables import stored

#: Different pages that must agree before a constant text counts as template.
LEAST_PAGES = 5
#: Bytes of all wrappers up to which they are broadcast.
BROADCAST_BYTES = 16 << 20

SKIPPED = "script style noscript template textarea svg iframe object select button".split()
FURNITURE = frozenset("head nav header footer aside form dialog menu".split() + SKIPPED)
BLOCKS = frozenset(
    "html body main article section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th caption "
    "blockquote pre figure figcaption address fieldset details summary hr center".split()
) | FURNITURE
ARTICLE = frozenset(("article", "main"))
#: Words in a class, id or role that mark furniture.
NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu|breadcrumbs?|side-?bar|footer|header|masthead|cookies?|consent|"
    r"notice|popup|modal|comments?|disqus|replies|related|recommended|share|social|newsletter|subscribe|signup|login|search|"
    r"navigation|contentinfo|complementary)(?:$|[\s_-])", re.I
)
#: Names of containers that only say which furniture stands beside or in them.
BESIDE = re.compile(r"(?:^|(?<=\s))(?:has|no|with|without|hide|show)[_-][^\s]+", re.I)
#: Names that mark an advert also on an inline element.
ADVERT = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*)(?:$|[\s_-])", re.I)
#: Elements that never have an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Blocks nested more deeply are taken as parts of the one at this depth.
DEEPEST = 150
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<close>/?)(?P<tag>[a-zA-Z][a-zA-Z0-9-]*+)(?P<rest>(?:[^<>\"']|\"[^\"]*+\"|'[^']*+')*+)>|<[!?][^>]*+>", re.S
)
ENDS = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in SKIPPED}
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


class Node:
    """A block element: its name, whether it is furniture, and its texts and blocks in order."""

    __slots__ = ("tag", "key", "furniture", "content")

    def __init__(self, tag: str, rest: str = "", inside: bool = False):
        names = " ".join(sorted(names_in(rest)))
        self.tag, self.key = tag, f"{tag} {re.sub('[0-9]+', '', names)}".strip()
        if tag == "header" and inside:  # an article's own header holds its title
            names = re.sub("header", "", names, flags=re.I)
        named = tag not in ("html", "body", "main") and bool(names and NAMES.search(BESIDE.sub("", names)))
        self.furniture = named or (tag in FURNITURE and not (tag == "header" and inside))
        self.content: list[str | Node] = []


def names_in(rest: str) -> list[str]:
    """Classes, ids and roles among an element's attributes."""
    return [a or b or c for a, b, c in NAMED.findall(rest)] if "=" in rest else []


def parse(page: str) -> Node:
    """The tree of a page's block elements; inline markup leaves only its text, inline adverts nothing."""
    root = Node("")
    stack, at = [root], 0
    flat: list[tuple[str, bool]] = []  # open elements without a node: deeply nested blocks and inline adverts; is it furniture?
    hidden = articles = 0
    endless: set[str] = set()  # skipped elements that are never closed from here on
    while match := TOKEN.search(page, at):
        if match.start() > at and not hidden:
            stack[-1].content.append(page[at : match.start()])
        at = match.end()
        tag = (match["tag"] or "").lower()
        if tag in ENDS and not match["close"] and tag not in endless:
            if end := ENDS[tag].search(page, at):
                at = end.end()
                continue
            endless.add(tag)
        if tag == "br" or tag == "img":
            stack[-1].content.append(" ")
        if match["close"]:
            place = next((i for i in range(len(flat) - 1, -1, -1) if flat[i][0] == tag), None)
            if place is not None:
                if tag in BLOCKS:
                    stack[-1].content.append(Node("hr"))
                hidden -= sum(gone for _, gone in flat[place:])
                del flat[place:]
            elif tag in BLOCKS:
                depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), None)
                if depth is not None:
                    articles -= sum(node.tag in ARTICLE for node in stack[depth:])
                    del stack[depth:]
                    flat, hidden = [], 0
            continue
        if tag not in BLOCKS:
            if tag and tag not in VOID and any(ADVERT.search(name) for name in names_in(match["rest"])):
                flat.append((tag, True))
                hidden += 1
            continue
        if not flat and (tag in ("p", "li", "dt", "dd", "tr", "td", "th") or stack[-1].tag == "p"):  # these end an open one
            if stack[-1].tag == tag or stack[-1].tag == "p":
                stack.pop()
        node = Node(tag, match["rest"], articles > 0)
        if flat or len(stack) > DEEPEST:
            stack[-1].content.append(Node("hr"))
            if tag != "hr":
                flat.append((tag, node.furniture))
                hidden += node.furniture
            continue
        stack[-1].content.append(node)
        if tag != "hr":
            stack.append(node)
            articles += tag in ARTICLE
    if not hidden:
        stack[-1].content.append(page[at:])
    return root


def clean(text: str) -> str:
    """Character references decoded, white space turned into single spaces."""
    return " ".join(html.unescape(text).split())


def own_text(node: Node) -> str:
    return clean("".join(x if isinstance(x, str) else " " for x in node.content))


def grouped(node: Node) -> list[list[Node]]:
    """The node's blocks, neighbours of the same kind together."""
    groups: list[list[Node]] = []
    for child in node.content:
        if isinstance(child, Node):
            if groups and groups[-1][0].key == child.key:
                groups[-1].append(child)
            else:
                groups.append([child])
    return groups


def wrapper_of(nodes: list[Node], page: int = 0) -> list:
    """Wrapper [key, pages, constant, children] of one page's blocks of the same kind; page is a digest of its content.

    ``constant`` is None if the text varies, else its digest and the smallest digests of the pages that have it. As many
    as LEAST_PAGES are kept, which tells whether so many different pages agree, in whatever order wrappers are merged.
    """
    texts = {own_text(node) for node in nodes}
    wrapper = [nodes[0].key, 1, [xxhash.xxh64_intdigest(texts.pop()), [page]] if len(texts) == 1 else None, []]
    for node in nodes:
        own = [wrapper_of(group, page) for group in grouped(node)]
        wrapper[3] = own if node is nodes[0] else joined(wrapper[3], own, 0)
    return wrapper


def matching(a: list, b: list) -> int:
    """Size of the largest match of two trees that keeps order and depth."""
    if a[0] != b[0]:
        return 0
    row = [0] * (len(b[3]) + 1)
    for x in a[3]:
        before = row[:]
        for j, y in enumerate(b[3], 1):
            row[j] = max(row[j - 1], before[j], before[j - 1] + matching(x, y))
    return row[-1] + 1


def aligned(a: list, b: list) -> list[tuple[int, int]]:
    """Pairs of positions of the best alignment of two lists of wrappers; -1 where one has no partner."""
    if [x[0] for x in a] == [y[0] for y in b]:
        return [(i, i) for i in range(len(a))]
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    sizes = [[matching(x, y) for y in b] for x in a]
    for i in range(len(a) - 1, -1, -1):
        for j in range(len(b) - 1, -1, -1):
            best[i][j] = max(best[i + 1][j], best[i][j + 1], best[i + 1][j + 1] + sizes[i][j])
    pairs, i, j = [], 0, 0
    while i < len(a) or j < len(b):
        if i < len(a) and j < len(b) and sizes[i][j] and best[i][j] == best[i + 1][j + 1] + sizes[i][j]:
            pairs.append((i, j))
            i, j = i + 1, j + 1
        elif j == len(b) or i < len(a) and best[i][j] == best[i + 1][j]:
            pairs.append((i, -1))
            i += 1
        else:
            pairs.append((-1, j))
            j += 1
    return pairs


def agreed(a: list | None, b: list | None) -> list | None:
    """The constant of two merged nodes."""
    if a is None or b is None or a[0] != b[0]:
        return None
    return [a[0], a[1] if a[1] == b[1] else sorted({*a[1], *b[1]})[:LEAST_PAGES]]


def joined(a: list, b: list, pages: int = 1) -> list:
    """Two lists of wrappers merged; pages is 0 where both come from the same page."""
    return [
        a[i] if j < 0 else b[j] if i < 0
        else [a[i][0], a[i][1] + b[j][1] * pages, agreed(a[i][2], b[j][2]), joined(a[i][3], b[j][3], pages)]
        for i, j in aligned(a, b)
    ]


def counted(wrapper: list) -> list:
    """The finished wrapper: constant texts by their digest alone, and the number of different pages that have them."""
    key, pages, constant, children = wrapper
    return [key, len(constant[1]) if constant else pages, constant and constant[0], [counted(child) for child in children]]


def main_text(root: Node, wrapper: list | None) -> str:
    """The content blocks of a parsed page, one a line."""
    blocks: list[str] = []

    def varies(node: list) -> bool:
        return node[2] is None or any(map(varies, node[3]))

    def walk(nodes: list[Node], known: list | None, within: bool = False) -> None:
        slots = known[3] if known else []
        for node in nodes:
            inside = within or node.tag == "article"
            template = not inside and known is not None and known[1] >= LEAST_PAGES and known[2] is not None
            if node.furniture:
                continue
            groups = grouped(node)
            partner = {}
            if slots:
                own = slots if [g[0].key for g in groups] == [s[0] for s in slots] else [wrapper_of(g) for g in groups]
                partner = {i: slots[j] for i, j in aligned(own, slots) if i >= 0 and j >= 0}
            of = {id(child): partner.get(i) for i, group in enumerate(groups) for child in group}
            text: list[str] = []
            for part in [*node.content, None]:
                if isinstance(part, str):
                    text.append(part)
                    continue
                block = clean("".join(text))
                text = []
                if block and not template:
                    blocks.append(block)
                if part is not None:
                    walk([part], of[id(part)], inside)

    def articles(node: Node, known: list | None) -> Iterator[tuple[Node, list | None]]:
        for group in grouped(node):
            slot = next((s for s in known[3] if s[0] == group[0].key), None) if known else None
            for child in group:
                if child.tag in ARTICLE and not child.furniture:
                    yield child, slot
                elif not child.furniture:
                    yield from articles(child, slot)

    for node, known in list(articles(root, wrapper)) or [(root, wrapper)]:
        walk([node], known if known and varies(known) else None)  # a host that repeats one page has no slots
    return "\n".join(blocks)


def partial_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One merged wrapper for each host of a partition."""
    wrappers: dict[str, list] = {}
    for batch in batches:
        for host, page in zip(batch.column(0).to_pylist(), batch.column(1)):
            root = parse(page.as_py())
            own = [wrapper_of([root], xxhash.xxh64_intdigest(main_text(root, None)))]
            wrappers[host] = joined(wrappers[host], own) if host in wrappers else own
    yield pa.RecordBatch.from_arrays([pa.array(wrappers, pa.string()), pa.array(map(json.dumps, wrappers.values()), pa.string())], ["host", "wrapper"])


def merged_wrappers(rows: pd.DataFrame) -> pd.DataFrame:
    """The wrapper of one host from those of all partitions."""
    total: list | None = None
    for wrapper in map(json.loads, rows["wrapper"]):
        total = wrapper if total is None else joined(total, wrapper)
    return pd.DataFrame({"host": rows["host"].iloc[:1], "wrapper": [json.dumps([counted(node) for node in total])]})


def page_texts(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """The pages' own columns as a struct ``row``, and their main text."""
    host = F.regexp_extract(F.lower(F.col(url)), r"^[a-z][a-z0-9+.-]*://([^/?#]+)", 1)
    rows = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("row"), F.nullif(host, F.lit("")).alias("host"))
    known = rows.select("host", F.col("row")[page].alias("page")).where("host is not null and page is not null")
    parts = known.mapInArrow(partial_wrappers, "host string, wrapper string")
    wrappers = stored(parts.groupBy("host").applyInPandas(merged_wrappers, "host string, wrapper string"), "wrappers")
    size = wrappers.agg(F.sum(F.octet_length("wrapper"))).first()[0] or 0

    @F.arrow_udf("string")
    def extract(texts: pa.Array, templates: pa.Array) -> pa.Array:
        held: dict[str, list | None] = {None: None}
        out = []
        for text, template in zip(texts, templates):
            template = template.as_py()
            if template not in held:
                held[template] = json.loads(template)[0]
            out.append(main_text(parse(text.as_py() or ""), held[template]))
        return pa.array(out, pa.string())

    joined_rows = rows.join(F.broadcast(wrappers) if size <= BROADCAST_BYTES else wrappers, "host", "left")
    return joined_rows.select("row", extract.asNondeterministic()(F.col("row")[page], F.col("wrapper")).alias("text"))


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return page_texts(pages).select("row.page_id", "row.url", "text", F.char_length("text").cast("bigint").alias("n_chars"))
