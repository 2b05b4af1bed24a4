"""Main text of web pages, with the boilerplate found by a style tree per site.

The pages of a host are merged into one tree: nodes that have the same path of
tags, classes and ids are one element node. How much its presentation (the
sequence of its children) and its content (its text) vary over the pages, as an
entropy between 0 and 1, is its importance. Menus, banners and other branches
that look and read alike all over a site have little and are removed from
every page. What a page marks as its article, and what tags and classes openly
declare as menu, advert, form and so on, is taken at its word, so a host with
a single page works too.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.storage import table

MIN_IMPORTANCE = 0.2
#: Different pages of a host that must have an element before its importance counts.
MIN_PAGES = 4
#: Parts into which each host's pages are dealt when they meet what is known of the host.
HOST_PARTS = 64
#: Weight of the content in an element's importance; the rest is its presentation's.
CONTENT_WEIGHT = 0.9

#: Elements that never hold main text.
NOISE_TAGS = frozenset("head nav footer aside form button select datalist dialog menu script style noscript template iframe object canvas svg textarea title audio video".split())
#: Words in a class, id or role that declare boilerplate.
NOISE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies disqus "
    "footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices popup promo promoted related respond search share "
    "sharing sidebar signup social sponsor sponsored subscribe toolbar widget widgets".split()
)
#: First words of class names that say what a page is about or has elsewhere, as in category-social or has-sidebar.
ABOUT = frozenset("category cat tag topic type format status has with without no not".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript iframe template".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Text elements of an article, which are content however often they recur.
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre li dl dt dd td th tr tbody thead table ul ol figure figcaption br hr".split()) | INLINE
#: An opening tag ends an open element of these, up to the nearest of the second set.
CLOSES = {"li": ("li", "ul ol"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr td th", "table"), "td": ("td th", "tr table"), "th": ("td th", "tr table"), "option": ("option", "select")}

#: As in browsers, quotes count after an equals sign, and what is still open at the end of the page runs up to it.
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z)|<[!?][^>]*+(?:>|\Z)""", re.DOTALL)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_WORD = re.compile("[a-z]+")


def _declared(names: list[list[str]]) -> bool:
    """Whether the words of a class, id or role name declare boilerplate."""
    return any(words and words[0] not in ABOUT and not NOISE_WORDS.isdisjoint(words) for words in names)


class Node:
    """An open element: its tag, its place in the style tree, and hashes of its children's tags and of its text so far."""

    __slots__ = ("tag", "path", "noise", "article", "first", "style", "content")

    def __init__(self, tag: str, path: int, noise: bool, article: bool, first: int):
        self.tag, self.path, self.noise, self.article, self.first, self.style, self.content = tag, path, noise, article, first, 0, 0


def _open(parent: Node, tag: str, attributes: str, first: int) -> Node:
    names = [_WORD.findall(name) for m in _NAMES.finditer(attributes) for name in (m[2] or m[3] or m[4] or "").lower().split()] if attributes else []
    words = [w for name in names for w in name]
    article = tag in ("article", "main") or "main" in words
    noise = tag in NOISE_TAGS or (tag == "header" and not parent.article) or (tag not in ("html", "body", "main", "article") and _declared(names))
    path = hash((parent.path, xxhash.xxh3_64_intdigest(" ".join([tag, *words])))) if tag not in INLINE else parent.path
    return Node(tag, path, parent.noise or noise, parent.article or article, first)


def walked(page: str, closed) -> Iterator[tuple[Node, str | None]]:
    """Pieces of text of a page with the element they stand in; block ends and line breaks come as None.

    closed is called with every element when it ends.
    """
    stack, at, count = [Node("", 0, False, False, 0)], 0, 0

    def close() -> None:
        node = stack.pop()
        stack[-1].content = hash((stack[-1].content, node.content))
        closed(node)

    while at < len(page):
        m = _TOKEN.search(page, at)
        if text := page[at : m.start() if m else len(page)]:
            stack[-1].content = hash((stack[-1].content, xxhash.xxh3_64_intdigest(text)))
            yield stack[-1], html.unescape(text)
        if not m:
            break
        at = m.end()
        if not m[2]:
            continue
        tag, block = m[2].lower(), m[2].lower() not in INLINE
        if block:
            yield stack[-1], None
        if m[1]:
            if any(n.tag == tag for n in reversed(stack)):
                while stack[-1].tag != tag:
                    close()
                close()
            continue
        ends, within = CLOSES.get(tag, ("p" if block and tag != "br" else "", "article section div td th li blockquote"))
        for k in range(len(stack) - 1, 0, -1) if ends else ():
            if stack[k].tag in ends.split():
                while len(stack) > k:
                    close()
                break
            if stack[k].tag in within.split():
                break
        stack[-1].style = hash((stack[-1].style, xxhash.xxh3_64_intdigest(tag)))
        count += 1
        node = _open(stack[-1], tag, m[3], count)
        if tag in RAW:
            end = re.compile(rf"</{tag}\b[^>]*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in VOID:
            stack.append(node)
    while len(stack) > 1:
        close()


def _removable(node: Node) -> bool:
    """Whether the site's other pages may decide on an element: not on what its page declares to be noise or prose of an article."""
    return not node.noise and node.tag not in ("html", "body", "article", "main") and not (node.article and node.tag in PROSE)


def main_text(page: str | None, low: frozenset[int] = frozenset()) -> str:
    """The page's article, or without one all its text, less boilerplate and the elements whose paths are in low.

    Each block is a line; white space in it becomes one space. A null or empty
    page has no text.
    """
    parts: dict[bool, list[str]] = {True: [], False: []}
    for node, text in walked(page or "", lambda _: None):
        if text is None:
            parts[True].append("\n")
            parts[False].append("\n")
        elif not node.noise and node.path not in low:
            parts[node.article].append(" ".join(text.split("\n")))
    for article in (True, False):
        if lines := [" ".join(line.split()) for line in "".join(parts[article]).split("\n") if line.strip()]:
            return "\n".join(lines)
    return ""


def _tree_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Elements of the pages with the looks and contents they have there, counted for each host.

    first and last are the smallest and largest hash of the pages counted: equal ones are copies of one page.
    """
    for batch in batches:
        seen: dict[tuple[str, int, bool, int], tuple[int, int, int]] = {}
        for host, page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            looks: dict[int, tuple[int, int]] = {}

            def add(node: Node, looks: dict[int, tuple[int, int]] = looks) -> None:
                if _removable(node):
                    style, content = looks.get(node.path, (0, 0))
                    looks[node.path] = hash((style, node.style)), hash((content, node.content))

            for _ in walked(page, add):
                pass
            own = xxhash.xxh3_64_intdigest(page) >> 1
            for path, values in looks.items():
                for is_content, value in enumerate(values):
                    key = host, path, bool(is_content), value
                    n, first, last = seen.get(key, (0, own, own))
                    seen[key] = n + 1, min(first, own), max(last, own)
        columns = list(zip(*((*key, *counts) for key, counts in seen.items()), strict=True)) or [()] * 7
        kinds = [pa.string(), pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
        names = ["host", "path", "is_content", "value", "pages", "first", "last"]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)


def host_of(url: Column) -> Column:
    """Host name in a URL; null if there is none."""
    host = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.when(host != "", host)


def site_importance(pages: DataFrame) -> DataFrame:
    """Importance of each element node of each host's merged tree, from 0 (alike on all pages) to 1 (different on each).

    pages has `host` and `html`. Returns `host`, `path`, `pages` and `importance`.
    """
    rows = pages.where("host is not null and html is not null").mapInArrow(_tree_rows, "host string, path long, is_content boolean, value long, pages long, first long, last long")
    # What only copies of one page have counts once, so a page that was stored many times makes no boilerplate.
    pages_with = F.when(F.min("first") == F.max("last"), 1).otherwise(F.sum("pages"))
    values = rows.groupBy("host", "path", "is_content", "value").agg(pages_with.alias("n"))
    # The entropy of shares n/m is log m less the mean of log n; in units of log m it lies between 0 and 1.
    m, mean = F.sum("n"), F.sum(F.col("n") * F.log("n")) / F.sum("n")
    each = values.groupBy("host", "path", "is_content").agg(m.alias("pages"), F.when(m > 1, 1 - mean / F.log(m)).otherwise(1.0).alias("entropy"))
    weight = F.when(F.col("is_content"), CONTENT_WEIGHT).otherwise(1 - CONTENT_WEIGHT)
    return each.groupBy("host", "path").agg(F.max("pages").alias("pages"), F.sum(weight * F.col("entropy")).alias("importance"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """`page_id`, `url` and `text` (the main text) of every row of pages.

    pages has `page_id`, `url` and `html`; other columns are ignored. A null or
    empty page has an empty text. Pages without a host are read on their own.
    Repeated rows each get the text of their page.
    """
    pages = pages.select("page_id", "url", F.col("html").cast("string").alias("html"), host_of(F.col("url").cast("string")).alias("host"))
    low = site_importance(pages.select("host", "html")).where((F.col("pages") >= MIN_PAGES) & (F.col("importance") < MIN_IMPORTANCE))
    low = low.groupBy("host").agg(F.collect_set("path").alias("low")).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))))
    pages = pages.withColumn("part", F.pmod(F.xxhash64("page_id", "url"), F.lit(HOST_PARTS)).cast("int"))

    def extract(page: pa.Array, low: pa.Array) -> pa.Array:
        return pa.array([main_text(p, frozenset(paths or ())) for p, paths in zip(page.to_pylist(), low.to_pylist(), strict=True)], pa.string())

    return pages.join(low, ["host", "part"], "left").select("page_id", "url", F.arrow_udf(extract, "string")("html", "low").alias("text"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page with its length in characters."""
    return extract_main_text(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
