"""The main text of web pages: boosted trees judge the nodes of the document tree.

Each block-level element is described by its tag, the words in its class and id, its depth, its subtree's text, links
and paragraphs, and its siblings. The trees learn which nodes are page furniture from elements whose tag or attributes
say so, seen once with and once without those signs, so that density and structure count too. Decoding goes from the
root down: below a rejected node nothing is kept.
"""

from __future__ import annotations

import html as html_module
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsmart.llm.boosting import BoostedTrees, fit_trees

SAMPLE_PAGES = 3000
TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|<!--|<[!?][^>]*>""")
ATTRIBUTE = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements whose content is never text of the page: up to their own end tag, or at most up to that of a block around them.
RAW = frozenset("head script style noscript title iframe textarea".split())
HIDDEN = frozenset("template svg math object canvas select button audio video".split())
ENDED_BY_SAME = frozenset(("button", "select"))
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
FURNITURE_TAGS = frozenset("aside dialog footer form header menu nav".split())
CONTENT_TAGS = frozenset("article main".split())
TEXT_TAGS = frozenset("blockquote dd figcaption h1 h2 h3 h4 h5 h6 p pre td".split())
FURNITURE_WORDS = frozenset("""ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo
    cookie cookies copyright disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter notice pager pagination
    popup promo recommended related respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split())
CONTENT_WORDS = frozenset("article body content entry main post story text".split())
ENDED_BY_NEXT = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}


@dataclass
class Node:
    tag: str
    words: int  # 1: its attributes name page furniture, 2: they name content
    parent: int
    depth: int
    chars: int = 0
    linked: int = 0
    tags: int = 0
    paragraphs: int = 0
    children: Counter = field(default_factory=Counter)
    place: int = 0  # 0: no content element in the page, 1: inside one, 2: outside, 3: around one


def _attribute_words(attributes: str) -> int:
    words = {w.lower() for m in ATTRIBUTE.finditer(attributes) for w in WORD.findall(m[1] or m[2] or m[3] or "")} if "=" in attributes else ()
    return 1 if FURNITURE_WORDS & set(words) else 2 if CONTENT_WORDS & set(words) else 0


def parse(page: str) -> tuple[list[Node], list[tuple[int, str]]]:
    """The page's block-level nodes in order, and its blocks of text with the node that each stands in.

    Tags that are never closed or opened are tolerated. Inline tags don't part a block; a line break is white space.
    """
    nodes, blocks, text = [Node("", 0, -1, 0)], [], []
    current, at, links = 0, 0, 0
    hidden: list[str] = []  # the open hidden element and the elements open in it

    def add(raw: str) -> None:
        if raw and not hidden:
            text.append(raw)
            n = len(raw.strip())
            nodes[current].chars += n
            nodes[current].linked += n if links else 0

    def is_open(name: str) -> bool:
        up = current
        while up > 0 and nodes[up].tag != name:
            up = nodes[up].parent
        return up > 0

    def flush() -> None:
        if text:
            own = " ".join(html_module.unescape("".join(text)).split())
            if own:
                blocks.append((current, own))
            text.clear()

    while match := TAG.search(page, at):
        add(page[at : match.start()])
        at = match.end()
        closing, name, attributes = (match[1], match[2], match[3]) if match[2] else (match[4], match[5], match[6])
        if not name:
            if match[0] == "<!--":
                end = page.find("-->", at)
                at = end + 3 if end >= 0 else len(page)
            continue
        name = name.lower()
        if hidden and name not in RAW:
            if name in hidden and (closing or name in ENDED_BY_SAME):
                del hidden[len(hidden) - 1 - hidden[::-1].index(name) :]
                if closing:
                    continue
            elif closing and name in BLOCKS and is_open(name):
                hidden.clear()
        if name in HIDDEN or hidden and name in BLOCKS:
            if not closing and not attributes.endswith("/"):
                hidden.append(name)
        elif hidden and name not in RAW:
            continue
        elif name in RAW:
            if not closing and not attributes.endswith("/"):
                end = re.compile(rf"</{name}\s*>" if name != "head" else r"</head\s*>|<body\b|<article\b", re.I).search(page, at)
                at = (end.start() if name == "head" and not end[0].startswith("</") else end.end()) if end else len(page)
        elif name == "a":
            links = max(0, links - 1) if closing else 1
        elif name == "br":
            text.append(" ")
        elif name in BLOCKS:
            flush()
            links = 0
            if closing:
                up = current
                while up > 0 and nodes[up].tag != name:
                    up = nodes[up].parent
                current = nodes[up].parent if up > 0 else current
            else:
                if name in ENDED_BY_NEXT.get(nodes[current].tag, ()):
                    current = nodes[current].parent
                nodes[current].children[name] += 1
                nodes.append(Node(name, _attribute_words(attributes), current, nodes[current].depth + 1))
                current = len(nodes) - 1
                if name == "hr":
                    current = nodes[current].parent
        else:
            nodes[current].tags += 1
    add(page[at:])
    flush()
    return nodes, blocks


def _is_content(node: Node) -> bool:
    return node.tag in CONTENT_TAGS


def describe(nodes: list[Node]) -> list[tuple[int, ...]]:
    """Small integer features of each node."""
    any_content = any(map(_is_content, nodes))
    for node in nodes[1:] if any_content else ():
        node.place = 1 if _is_content(node) or nodes[node.parent].place == 1 else 2
    for node in reversed(nodes[1:]):
        up = nodes[node.parent]
        up.chars, up.linked, up.tags = up.chars + node.chars, up.linked + node.linked, up.tags + node.tags + 1
        up.paragraphs += node.paragraphs + (node.tag == "p")
        if up.place != 1 and (node.place == 3 or node.place == 1):
            up.place = 3
    rows = []
    for node in nodes:
        alike = nodes[node.parent].children[node.tag] if node.parent >= 0 else 0
        kind = 1 if node.tag in FURNITURE_TAGS else 2 if _is_content(node) else 3 if node.tag in TEXT_TAGS else 4 if node.tag in ("li", "ul", "ol") else 0
        rows.append((kind, node.words, node.place, min(node.depth, 7), min(node.chars.bit_length(), 12), 4 * node.linked // max(node.chars, 1),
                     min((node.chars // (node.tags + 1)).bit_length(), 8), min(node.paragraphs, 3), min(alike, 3)))
    return rows


def _lessons(nodes: list[Node], rows: list[tuple[int, ...]]) -> Iterator[tuple[tuple[int, ...], int]]:
    """Feature rows with 1 for page furniture, as far as tags and attributes tell; also with these signs hidden."""
    furniture = [False] * len(nodes)
    for i, (node, row) in enumerate(zip(nodes, rows)):
        own = node.words == 1 or node.tag in FURNITURE_TAGS and not (node.tag == "header" and node.place == 1)
        furniture[i] = own or node.parent >= 0 and furniture[node.parent]
        if i and node.chars and (furniture[i] or node.place in (1, 3) or node.words == 2):
            yield row, int(furniture[i])
            if node.place != 3:
                yield (row[0] if row[0] in (3, 4) else 0, 0, 0, *row[3:]), int(furniture[i])


class NodeJudge:
    """Whether nodes are page furniture; equal feature rows are scored once."""

    def __init__(self, model: BoostedTrees):
        self._model, self._known = model, {}

    def __call__(self, rows: list[tuple[int, ...]]) -> list[bool]:
        if new := list({r for r in rows if r not in self._known}):
            self._known.update(zip(new, (self._model.score(np.array(new)) > 0.5).tolist()))
        return [self._known[r] for r in rows]


def main_text(page: str, judge: NodeJudge) -> str:
    """The page's main text: blocks in page order, joined by an empty line."""
    nodes, blocks = parse(page)
    if not blocks:
        return ""
    dropped = judge(describe(nodes))
    dropped[0] = False
    for i, node in enumerate(nodes[1:], 1):
        dropped[i] = dropped[i] and node.place != 3 or dropped[node.parent]
    return "\n\n".join(text for node, text in blocks if not dropped[node])


def fit_node_model(pages: DataFrame, sample_pages: int = SAMPLE_PAGES, page_id: str = "page_id", html: str = "html") -> BoostedTrees:
    """Boost trees on the nodes of about `sample_pages` pages, chosen by a hash of their id."""
    share = min(1.0, sample_pages / max(pages.count(), 1))
    sample = pages.where(F.pmod(F.xxhash64(page_id), F.lit(1 << 30)) < int(share * (1 << 30))).select(F.col(html).alias("html"))

    def lessons(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter = Counter()
            for page in batch.column(0):
                nodes, _ = parse(page.as_py() or "")
                seen.update(_lessons(nodes, describe(nodes)))
            yield pa.RecordBatch.from_arrays([pa.array([list(r) for r, _ in seen], pa.list_(pa.int32())), pa.array([y for _, y in seen], pa.int32()),
                                              pa.array(list(seen.values()), pa.int64())], ["row", "furniture", "n"])

    tally = sample.mapInArrow(lessons, "row array<int>, furniture int, n long").groupBy("row").agg(
        F.sum(F.col("n") * F.col("furniture")).alias("positive"), F.sum("n").alias("total")).toPandas()
    if not len(tally):
        return BoostedTrees(-1.0)
    return fit_trees(np.array(tally["row"].tolist()), tally["positive"].to_numpy(float), tally["total"].to_numpy(float))


def extract_main_text(pages: DataFrame, model: BoostedTrees | None = None, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """page_id, url, main text and its length in code points, of every whole page; a NULL or empty page has none."""
    model = model or fit_node_model(pages, page_id=page_id, html=html)

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = NodeJudge(model)
        for batch in batches:
            texts = [main_text(page.as_py() or "", judge) for page in batch.column("html")]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                             ["page_id", "url", "text", "n_chars"])

    own = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.col(html).alias("html"))
    return own.mapInArrow(extracted, f"page_id {dict(own.dtypes)['page_id']}, url string, text string, n_chars long")
