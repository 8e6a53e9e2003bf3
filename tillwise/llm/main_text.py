"""Main text of web pages by composite text density.

Every node of a page's tree has a density: its characters for each tag, less where they stand in links.
The node whose children have the largest sum of densities holds the content. If it lies in an article, all
articles at least as dense as the whole body are kept; otherwise all parts of the page that are so dense.
Headings stay with the part that follows them.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.textarrays import Chunk, add_columns, documents

#: Elements whose content is never text of the page.
_RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg", "select"}
# A quote opens a value only after an equals sign. No part of these patterns is ever tried twice, so one pass reads any page.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP = re.compile(rf"<!--.*?(?:-->|\Z)|<({'|'.join(sorted(_RAW))})(?=[\s/>]){_ATTRIBUTES}(?<!/)>.*?(?:</\1\s*>|\Z)"
                     rf"|<(/?)([a-zA-Z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)|<[!?][^>]*+(?:>|\Z)", re.S | re.I)
#: Names that say how a page is laid out, not what an element holds.
_LAYOUT = re.compile(r"(?<!\S)(?:with|without|has|no)-\S+")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
           "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements that an opening tag of the same kind ends.
_ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
         "option": {"option"}}
_HOLDERS = {"ul", "ol", "dl", "table", "div", "section", "article", "main", "body", "blockquote"}
#: Elements that never hold the article, and words of a class, id or role that say the same.
_BESIDE = {"nav", "footer", "aside", "form", "button", "dialog", "menu", "head", "object", "canvas", "audio", "video"}
_BESIDE_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary",
                 "contentinfo", "cookie", "cookies", "disqus", "footer", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "popup",
                 "promo", "related", "share", "sidebar", "social", "sponsor", "sponsored", "subscribe", "widget"}
#: Words that say nothing of what a named element holds.
_PLAIN_NAMES = {"", "area", "bar", "block", "bottom", "box", "container", "global", "inner", "left", "list", "page", "right", "section", "site",
                "top", "wrap", "wrapper"}
_KEPT = {"html", "body", "main", "article", "h1", "h2", "h3", "h4", "h5", "h6"}

_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}


class Node:
    __slots__ = ("tag", "parent", "content", "chars", "tags", "linked", "links", "density", "total", "named", "hinted")

    def __init__(self, tag: str, parent: Node | None):
        self.tag, self.parent, self.content = tag, parent, []
        self.chars = self.tags = self.linked = self.links = 0
        self.density = self.total = 0.0
        self.named = self.hinted = False


def _beside(tag: str, attributes: str, inside: Node) -> bool:
    """Whether an element stands beside the article. A header within an article is its title."""
    if tag in _BESIDE:
        return True
    if tag == "header":
        while inside and inside.tag not in ("article", "main"):
            inside = inside.parent
        return inside is None
    return False


def _named_beside(tag: str, attributes: str) -> tuple[bool, bool]:
    """Whether an element's class, id or role names something beside the article, and whether a part of a name does,
    as in ``share-price``, which alone says little."""
    if tag in _KEPT or "=" not in attributes:
        return False, False
    names = " ".join(map("".join, _NAMES.findall(attributes))).lower()
    words = [set(re.split(r"[^a-z]+", name)) - _PLAIN_NAMES for name in _LAYOUT.sub("", names).split()]
    return any(w and w <= _BESIDE_NAMES for w in words), any(w & _BESIDE_NAMES for w in words)


def parse(page: str) -> tuple[Node, list[Node]]:
    """The page's tree without what stands beside the article, and its nodes, parents first. Missing end tags
    are taken as HTML does."""
    root = Node("html", None)
    node, nodes, at, skipped, opened = root, [root], 0, None, Counter()

    def close(tag: str, until: set[str]) -> None:
        nonlocal node, skipped
        if not opened[tag]:
            return
        up = node
        while up is not root and up.tag != tag and up.tag not in until:
            up = up.parent
        if up.tag == tag and up is not root:
            while node is not up.parent:
                skipped = None if node is skipped else skipped
                opened[node.tag] -= 1
                node = node.parent

    for found in _MARKUP.finditer(page, 0, page.rfind(">") + 1):
        if found.start() > at and not skipped:
            node.content.append(html.unescape(page[at:found.start()]))
        at = found.end()
        end, tag, attributes = found[2], (found[3] or "").lower(), found[4] or ""
        if not tag or tag in _RAW:
            continue
        if end:
            close(tag, set() if tag in _HOLDERS or tag in _BESIDE else _HOLDERS)
            continue
        for other in _ENDS.get(tag, {"p"} if tag not in _INLINE else ()):
            close(other, _HOLDERS)
        child = Node(tag, node)
        if not skipped:
            if _beside(tag, attributes, node):
                skipped = child if tag not in _VOID else None
                node.content.append("\n" if tag in _INLINE else Node("hr", node))
            else:
                child.named, child.hinted = _named_beside(tag, attributes)
                node.content.append(child)
                nodes.append(child)
        if tag not in _VOID:
            node = child
            opened[tag] += 1
    if not skipped:
        node.content.append(html.unescape(page[at:]))
    return root, _without_named(nodes)


def _without_named(nodes: list[Node]) -> list[Node]:
    """Drop the elements that are named as beside the article, but for those that hold it: the page's only article,
    or most of the text outside links of the article or page around them. Where only a part of the name says so, most of
    the element's text must be links too."""
    if not any(node.hinted for node in nodes):
        return nodes
    plain, full, holds, frame, within = {}, {}, set(), {}, set()
    for node in reversed(nodes):
        full[node] = sum(len("".join(x.split())) if isinstance(x, str) else full.get(x, 0) for x in node.content)
        plain[node] = 0 if node.tag == "a" else sum(len("".join(x.split())) if isinstance(x, str) else plain.get(x, 0) for x in node.content)
        node.named = node.named or node.hinted and 2 * plain[node] < full[node]
        if node.tag in ("article", "main") or node in holds:
            holds.add(node.parent)
    for node in nodes:
        up = node.parent
        frame[node] = up if up is None or up.tag in ("article", "main") else frame[up] or nodes[0]
        if node.named or up in within:
            within.add(node)
    outside = any(node.tag in ("article", "main") and node not in within for node in nodes)
    kept, gone = [], set()
    for node in nodes:
        around = frame[node]
        if node.parent in gone:
            gone.add(node)
        elif node.named and not ((around.tag in ("article", "main") or not outside) and (
                2 * plain[node] > plain[around] or node in holds and not outside)):
            gone.add(node)
        else:
            kept.append(node)
    for node in {x.parent for x in gone} - gone:
        node.content = [x if x not in gone else "\n" if x.tag in _INLINE else Node("hr", node) for x in node.content]
    return kept


def _measure(nodes: list[Node]) -> None:
    """Densities of all nodes, from the leaves up."""
    for node in reversed(nodes):
        for part in node.content:
            if isinstance(part, str):
                node.chars += len("".join(part.split()))
            else:
                node.chars, node.tags = node.chars + part.chars, node.tags + part.tags + 1
                node.linked, node.links = node.linked + part.linked, node.links + part.links
                node.total += part.density
        if node.tag == "a":
            node.linked, node.links = node.chars, node.links + 1
        node.density = node.chars / max(node.tags, 1)
    share = nodes[0].linked / max(nodes[0].chars, 1)
    for node in nodes:
        if node.chars and node.links:  # the more of it is links, the less it counts
            base = math.log(node.chars / max(node.chars - node.linked, 1) * node.linked + share * node.chars + math.e)
            adjusted = math.log(max(node.chars / max(node.linked, 1) * max(node.tags, 1) / node.links, 1)) / max(math.log(base), 1)
            node.density *= min(adjusted, 1)
    for node in nodes:
        node.total = sum(part.density for part in node.content if not isinstance(part, str))


def _blocks(node: Node) -> list[str]:
    """The text of each block in page order."""
    blocks, line, todo = [], [], [node]
    while todo:
        part = todo.pop()
        if isinstance(part, str):
            line.append(part)
        elif part is None or part.tag not in _INLINE:
            if text := " ".join("".join(line).split()):
                blocks.append(text)
            line = []
            if part:
                todo += [None, *reversed(part.content)]
        else:
            if part.tag == "br":
                line.append(" ")
            todo += reversed(part.content)
    return [*blocks, *filter(None, [" ".join("".join(line).split())])]


def _dense_parts(body: Node, least: float, best: Node, articles: bool) -> list[Node]:
    """The largest parts below the body with a density of at least ``least``, in page order, and the headings before
    them. With ``articles``, only articles count; otherwise short parts stay too, unless they are mostly links. The best node is
    always in one of them."""
    holders, node = set(), best
    while node:
        holders.add(node)
        node = node.parent
    if not articles and (best is body or body not in holders):
        return [body]
    found, todo = [], [body]
    while todo:
        node = todo.pop()
        whole = node.tag == "article" if articles else node is not body
        dense = node.density >= least or not articles and node not in holders and node.chars > 2 * node.linked
        if whole and (dense or node in holders and (articles or node is best)) or node.tag in _HEADINGS:
            found.append(node)
        elif articles:
            todo += [x for x in reversed(node.content) if isinstance(x, Node)]
        elif node.tag != "":
            todo += reversed(_parts(node, holders))
    last = max(i for i, x in enumerate(found) if x.tag not in _HEADINGS or x in holders)
    return found[:last + 1]


def _parts(node: Node, apart: set[Node]) -> list[Node]:
    """A node's blocks, and each run of text and inline elements between them as a nameless node."""
    parts = []
    for part in node.content:
        if isinstance(part, Node) and (part.tag not in _INLINE or part in apart):
            parts.append(part)
            continue
        if not parts or parts[-1].tag:
            parts.append(Node("", node))
        run = parts[-1]
        run.content.append(part)
        if isinstance(part, str):
            run.chars += len("".join(part.split()))
        else:
            run.chars, run.tags, run.linked = run.chars + part.chars, run.tags + part.tags + 1, run.linked + part.linked
        run.density = (run.chars - run.linked) / max(run.tags, 1)
    return parts


def main_text(page: str | None) -> str:
    """The article's blocks, joined by two line ends; empty for an empty page or one without text."""
    if not page:
        return ""
    root, nodes = parse(page)
    _measure(nodes)
    best = max(nodes, key=lambda n: n.total)
    if not best.total:  # text without markup
        return "\n\n".join(_blocks(root))
    body = next((n for n in nodes if n.tag == "body"), root)
    up = best
    while up and up.tag != "article":
        up = up.parent
    return "\n\n".join(text for part in _dense_parts(body, body.density, best, up is not None) for text in _blocks(part))


def extract_main_text(df: DataFrame, html_column: str = "html") -> DataFrame:
    """Add ``text``, the main text of each page, and ``n_chars``, its length in characters."""
    def compute(chunk: Chunk):
        raw = chunk.data.tobytes()
        texts = [main_text(raw[a:b].decode("utf-8", "replace")) for a, b in zip(chunk.offsets[:-1].tolist(), chunk.offsets[1:].tolist())]
        return pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())

    return add_columns(df, html_column, "text string, n_chars long", compute)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(documents(spark, folder, "pages")).select("page_id", "url", "text", "n_chars")
