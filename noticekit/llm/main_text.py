"""Extract the main text of web pages by removing what a site repeats around it.

Every element subtree of a page is hashed and counted per host. Subtrees that recur on many
different pages of a host are its template and are deleted, as are elements that
declare themselves menus, adverts, forms and the like. What stays of the article is the text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Collection, Iterable, Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noticekit.session import new_work_dir

# A subtree is template once it stands on this many different pages of a host, however many pages the host has.
LEAST_PAGES = 5
# Template subtrees of all hosts that each executor may hold at once, eight bytes each; more are joined with the pages.
HELD_SUBTREES = 2_000_000
# What tells different pages apart: the host and 128 bits of the markup.
_PAGE = ["host", "h1", "h2"]

_UNREAD = {"script", "style", "textarea", "title", "noscript", "template", "iframe"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark", "q",
           "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "img"}
_PROSE = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "ul", "ol", "li", "dl", "dt", "dd", "table", "thead",
          "tbody", "tr", "td", "th", "figure", "figcaption"}
_ASIDE = {"nav", "footer", "aside", "form", "head", "button", "select", "svg", "canvas", "object", "audio", "video", "dialog", "menu"}
_ASIDE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alertdialog", "alert", "form", "menu", "menubar"}
_ASIDE_NAMES = {"ad", "ads", "adsense", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
                "consent", "cookie", "cookies", "disqus", "footer", "gdpr", "menu", "modal", "nav", "navbar", "navigation", "newsletter",
                "notice", "notices", "notification", "pagination", "popup", "promo", "related", "respond", "share", "sharing", "sidebar",
                "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
# A class or id that is exactly one of these names a block beside the text, however long that block is.
_SURE_NAMES = {"ad", "ads", "adsense", "advert", "adverts", "advertisement", "comment", "comments", "disqus", "respond", "related", "sponsored"}
# Names that begin so tell a state or topic of what they stand on: has-sidebar, no-comments, category-social.
_STATES = {"has", "no", "not", "with", "without", "is", "category", "tag"}
# An opening tag of one of these ends an open element of the same group.
_SIBLINGS = ({"li"}, {"dt", "dd"}, {"tr"}, {"td", "th"}, {"option"})

# Outside of quotes a tag ends at the next "<" at the latest, so tags that never close cost no more than their length.
_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/<>]*)([^<>\"']*(?:(?:\"[^\"]*\"|'[^']*')[^<>\"']*)*)>", re.S)
_NAMING = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_NAME_PART = re.compile(r"[A-Za-z]+")


class Element:
    """An element with its text and elements in order.

    ``kind`` is ``article``, ``main`` or empty. ``aside`` tells that it is no part of an article's text,
    ``page_head`` that it is none outside of articles.
    """

    __slots__ = ("tag", "kind", "children", "aside", "page_head", "fixed", "sure", "size", "holds_article")

    def __init__(self, tag: str, attributes: str = ""):
        self.tag, self.children, self.size = tag, [], 0
        self.sure = self.holds_article = False
        names: set[str] = set()
        role = ""
        for kind, *values in _NAMING.findall(attributes) if attributes else ():
            value = "".join(values).lower()
            if kind.lower() == "role":
                role = value
                continue
            for name in value.split():
                parts = _NAME_PART.findall(name)
                if parts and (len(parts) == 1 or parts[0] not in _STATES):
                    names.update(parts)
                    self.sure |= name in _SURE_NAMES
        self.kind = next((kind for kind in ("article", "main") if kind == tag or kind == role), "") if role or tag in ("article", "main") else ""
        self.page_head = tag == "header" or "header" in names
        # A form may wrap a whole page, so it is judged by what it holds, as names are.
        self.fixed = tag in _ASIDE and tag != "form" or role in _ASIDE_ROLES and role != "form"
        self.aside = self.fixed or tag != "body" and (tag == "form" or role == "form" or not names.isdisjoint(_ASIDE_NAMES))


def _keep_wrappers(elements: list[tuple[Element, Element]]) -> None:
    """Clear ``aside`` and ``page_head`` of elements that only by their name are beside the text they hold.

    These hold an article or main element, or most of the text of their article or page.
    ``elements`` are in page order, each with its parent.
    """
    for node, parent in reversed(elements):
        for child in node.children:
            if child.__class__ is str:
                node.size += len(child.strip())
        if node.fixed:
            continue
        parent.holds_article |= node.holds_article or node.kind == "main" or node.kind == "article" and not node.aside
        if node.holds_article or not (node.aside and node.sure):
            parent.size += node.size
    around: dict[int, Element] = {}
    for node, parent in elements:
        region = parent if parent.kind else around.get(id(parent), parent)
        around[id(node)] = region
        if node.holds_article:
            node.page_head = False
        if node.aside and not node.fixed and (node.holds_article or not node.sure and 2 * node.size > region.size):
            node.aside = False


def parse(page: str) -> Element:
    """The element tree of a page; end tags that are missing or stray are tolerated."""
    root = Element("html")
    stack, elements, at, size = [root], [], 0, len(page)
    while at < size:
        found = _MARKUP.search(page, at)
        text = page[at: found.start() if found else size]
        if text:
            stack[-1].children.append(html.unescape(text) if "&" in text else text)
        if not found:
            break
        at = found.end()
        closing, tag, attributes = found.groups()
        if not tag:
            continue
        tag = tag.lower()
        if closing:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    del stack[depth:]
                    break
            continue
        if tag in _UNREAD:
            end = re.compile(f"</{re.escape(tag)}[^>]*>", re.I).search(page, at)
            at = end.end() if end else size
            continue
        if tag not in _INLINE and tag not in _VOID:
            # A block ends an open paragraph, and an item ends the item before it.
            ends = {"p"} | next((group for group in _SIBLINGS if tag in group), set())
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag in ends:
                    del stack[depth:]
                    break
                if stack[depth].tag not in _INLINE:
                    break
        element = Element(tag, attributes)
        elements.append((element, stack[-1]))
        stack[-1].children.append(element)
        if tag not in _VOID and not attributes.endswith("/"):
            stack.append(element)
    _keep_wrappers(elements)
    return root


def _subtrees(root: Element, articles: list[Element]) -> Iterator[tuple[Element, int]]:
    """Block elements that may belong to a template, with the hash of their subtree, children first.

    What holds an article is no template, and neither are an article's own paragraphs.
    """
    # An explicit stack: pages may be nested deeper than Python may recurse.
    hashes: dict[int, int | None] = {}
    opaque = {id(article) for article in articles if article is not root}
    todo = [(root, False)]
    while todo:
        node, ready = todo.pop()
        below = [child for child in node.children if child.__class__ is Element]
        if id(node) in opaque:
            below = [child for child in below if child.tag not in _PROSE and child.tag not in _INLINE]
        if not ready and below:
            todo.append((node, True))
            todo.extend([(child, False) for child in below])
            continue
        inner = [hashes.pop(id(child)) for child in below]
        if id(node) in opaque or None in inner:
            hashes[id(node)] = None
            continue
        texts = [child for child in node.children if child.__class__ is str]
        parts = f"{node.tag}\0{inner}\0{' '.join(' '.join(texts).split())}"
        own = hashes[id(node)] = int.from_bytes(blake2b(parts.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)
        if node.tag not in _INLINE and node.tag not in _VOID and node is not root:
            yield node, own


def _articles(root: Element) -> list[Element]:
    """The outermost article elements, else the main element, else the whole page."""
    found: dict[str, list[Element]] = {"article": [], "main": []}
    todo = [root]
    while todo:
        node = todo.pop()
        if (node.aside or node.page_head) and node.tag != "article":
            continue
        kind = node.kind
        if kind and not (kind == "article" and node.aside):
            found[kind].append(node)
        if kind != "article":
            todo.extend(c for c in reversed(node.children) if isinstance(c, Element))
    return found["article"] or found["main"][:1] or [root]


def _text(page: Element, roots: list[Element], dropped: Collection[int] = ()) -> str:
    """Text of a page's articles ``roots`` without asides and elements with an id in ``dropped``, white space made single."""
    whole = roots[0] is page
    out: list[str] = []
    todo: list[Element | str] = list(reversed(roots))
    while todo:
        node = todo.pop()
        if isinstance(node, str):
            out.append(node)
        elif id(node) not in dropped and (node in roots or not (node.aside or whole and node.page_head)):
            edge = "" if node.tag in _INLINE else "\n"
            out.append(edge)
            todo.append(edge)
            todo.extend(reversed(node.children))
    return " ".join("".join(out).split())


def host_of(url: Column) -> Column:
    """Host name of a URL in lower case; empty for a null or relative one."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]*)", 1), F.lit("")))


def _hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


_host_hash = lru_cache(10_000)(_hash)


def _page_subtrees(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        contents, subtrees = [], []
        for page, host in zip(batch.column("html").to_pylist(), batch.column("host").to_pylist()):
            root = parse(page or "")
            roots, key = _articles(root), _host_hash(host)
            contents.append(_hash(_text(root, roots)))
            subtrees.append(sorted({own ^ key for _, own in _subtrees(root, roots)}))
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(name) for name in _PAGE), pa.array(contents, pa.int64()), pa.array(subtrees, pa.list_(pa.int64()))],
            names=[*_PAGE, "content", "subtrees"])


def _with_subtrees(pages: DataFrame) -> DataFrame:
    """``_PAGE``, the hash of the ``content`` and the hashes of the ``subtrees`` of each page; these differ between hosts."""
    return pages.select(*_PAGE, "html").mapInArrow(_page_subtrees, "host string, h1 long, h2 long, content long, subtrees array<long>")


def site_templates(pages: DataFrame) -> DataFrame:
    """Hashes of the ``subtree``s that stand on many pages of a host with different articles."""
    # Copies of a page count once: what they share is their article, not the template.
    seen = _with_subtrees(pages).select("host", "content", "subtrees").dropDuplicates(["host", "content"])
    return (seen.select(F.explode("subtrees").alias("subtree")).groupBy("subtree").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= LEAST_PAGES).select("subtree"))


def _main_text(page: str, host: str, template: np.ndarray) -> str:
    """Text of a page; ``template`` is in ascending order."""
    root = parse(page)
    roots = _articles(root)
    if not len(template):
        return _text(root, roots)
    nodes = list(_subtrees(root, roots))
    own = np.array([own for _, own in nodes], np.int64) ^ _host_hash(host)
    known = template[np.minimum(template.searchsorted(own), len(template) - 1)] == own
    return _text(root, roots, {id(nodes[i][0]) for i in np.flatnonzero(known).tolist()})


def extract_main_text(pages: DataFrame, held_subtrees: int = HELD_SUBTREES) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page.

    The text is the article's: character references decoded, white space within a block made one
    space, blocks in page order joined by one space. Paragraphs, headings, lists and tables inside
    an article always stay, however often a site repeats them. A null or empty page has an
    empty text; pages without a host share one template.
    """
    spark = pages.sparkSession
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", host_of(F.col("url")).alias("host"),
                        F.xxhash64("html").alias("h1"), F.xxhash64(F.lit(1), "html").alias("h2"))
    folder = new_work_dir(spark, "site-templates")
    site_templates(rows).write.parquet(folder)
    templates = spark.read.schema("subtree long").parquet(folder)
    held = None
    if templates.count() <= held_subtrees:
        held = spark.sparkContext.broadcast(np.sort(templates.toArrow().column("subtree").to_numpy()))
        rows = rows.select("page_id", "url", "html", "host")
    else:
        found = (_with_subtrees(rows).dropDuplicates(_PAGE).select(*_PAGE, F.explode("subtrees").alias("subtree"))
                 .join(templates, "subtree").groupBy(*_PAGE).agg(F.sort_array(F.collect_list("subtree")).alias("template")))
        rows = rows.join(found, _PAGE, "left").select("page_id", "url", "html", "host", "template")

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [held.value] * batch.num_rows if held else [np.array(t or (), np.int64) for t in batch.column("template").to_pylist()]
            texts = [_main_text(page or "", host, template) for page, host, template in
                     zip(batch.column("html").to_pylist(), batch.column("host").to_pylist(), own)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                names=["page_id", "url", "text", "n_chars"])

    return rows.mapInArrow(extract, "page_id long, url string, text string, n_chars long")
