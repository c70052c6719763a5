"""The main text of web pages, without site furniture.

Two things tell furniture from text. Elements that say what they are (menus, footers, forms, adverts,
comments) go wherever they stand. What remains is checked against the rest of its site: element subtrees are
hashed, Spark counts on how many different pages of a host each one recurs, and those found on several go too,
however large the host is. Copies of a page count as one, so that its own text is not taken for a template.
Pages are parsed once to hash and once to extract; only the hashes of recurring subtrees are joined back.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.tables import extended, read_table, written

FEWEST_PAGES = 4  # different pages of a host on which a subtree recurs before it counts as a template

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:\"[^\"]*\"|'[^']*')?+)*+)>|<[!?][^>]*>|</?[a-zA-Z][^>]*\Z", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:[\s=]|$)", re.I)
WORD = re.compile(r"[a-z]+")

RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "xmp"}  # no markup inside
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
FURNITURE = {
    "head", "nav", "footer", "aside", "form", "button", "select", "menu", "dialog", "svg", "object", "audio", "video", "canvas",
}
FURNITURE_NAMES = set(
    """ad ads adsense advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies disqus footer gdpr menu modal nav navbar navigation newsletter notice popup promo
    promoted promotion related respond search share sharing sidebar signup social sponsor sponsored subscribe""".split()
)
PROSE = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "blockquote", "pre", "dt", "dd", "td", "th", "tr", "figcaption"}
BLOCK = PROSE | set(
    "address article body caption center details div dl fieldset figure header hr html main ol section summary table tbody tfoot thead ul".split()
)
CLOSES_ITSELF = {"li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}}
KEPT_NAMES = {"html", "body", "main", "article"}  # their class describes the page, not the element


class Element:
    __slots__ = ("tag", "furniture", "children", "main")

    def __init__(self, tag: str, furniture: bool = False, main: bool = False) -> None:
        self.tag, self.furniture, self.main = tag, furniture, main
        self.children: list[Element | str] = []


def _open(tag: str, attributes: str) -> Element:
    words: set[str] = set()
    if "=" in attributes:
        for value in NAMES.findall(attributes):
            words.update(WORD.findall(value.lower()))
    named = bool(words & FURNITURE_NAMES) and (tag not in KEPT_NAMES or tag == "article" and bool(words & {"comment", "comments"}))
    hidden = tag not in KEPT_NAMES and HIDDEN.search(attributes) is not None
    return Element(tag, tag in FURNITURE or named or hidden, tag in ("article", "main") or "main" in words and "role" in attributes)


def parse(html: str) -> Element:
    """The element tree of a page. Elements left open end with their parent, stray end tags are ignored."""
    root = Element("html")
    stack, at = [root], 0
    while found := TOKEN.search(html, at):
        if found.start() > at:
            stack[-1].children.append(html[at : found.start()])
        at, tag = found.end(), (found[2] or "").lower()
        if not tag:
            continue
        if found[1]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    del stack[depth:]
                    break
                if tag not in BLOCK and stack[depth].tag in BLOCK:
                    break  # an inline end tag does not end the block around it
            continue
        if tag in BLOCK:
            bounds = CLOSES_ITSELF.get(tag)  # an open paragraph ends here, and so does an open element of the same list
            for depth in range(len(stack) - 1, 0, -1):
                open_tag = stack[depth].tag
                if open_tag == "p" or bounds and open_tag == tag:
                    del stack[depth:]
                    if not bounds or open_tag == tag:
                        break
                elif open_tag in BLOCK and (not bounds or open_tag in bounds):
                    break
        if tag in RAW:
            end = re.compile(rf"</{tag}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        element = _open(tag, found[3])
        stack[-1].children.append(element)
        if tag not in VOID and not found[3].endswith("/"):
            stack.append(element)
    if at < len(html):
        stack[-1].children.append(html[at:])
    return root


def _mains(element: Element) -> list[Element]:
    """The outermost articles of a page, or else its outermost main elements."""
    articles, mains = [], []
    stack = [(element, False)]
    while stack:
        e, inside = stack.pop()
        if e.furniture:
            continue
        if e.main and e.tag == "article":
            articles.append(e)
            continue
        if e.main and not inside:
            mains.append(e)
        stack += [(c, inside or e.main) for c in reversed(e.children) if isinstance(c, Element)]
    return articles or mains


def _subtrees(root: Element) -> Iterator[tuple[int, Element, int]]:
    """Hash and text length of each element that is not named furniture, children first."""
    hashes: dict[int, tuple[int, int]] = {}
    stack = [(root, False)]
    while stack:
        element, ready = stack.pop()
        if not ready:
            stack.append((element, True))
            stack += [(c, False) for c in element.children if isinstance(c, Element) and not c.furniture]
            continue
        parts, length = [element.tag], 0
        for child in element.children:
            if isinstance(child, str):
                text = " ".join(child.split())
                parts.append(text)
                length += len(text)
            elif not child.furniture:
                inner = hashes[id(child)]
                parts.append(f"\0{inner[0]}")
                length += inner[1]
        hashes[id(element)] = (xxhash.xxh3_64_intdigest("\1".join(parts).encode()) >> 1, length)
        yield hashes[id(element)][0], element, length


def template_candidates(root: Element) -> dict[int, list[Element]]:
    """Containers that go if they recur across the site, by hash.

    Headings, paragraphs, list items and table cells are text even where other pages repeat them; only a recurring
    container takes them along. A container with more than half of a page's text stays.
    """
    found: dict[int, list[Element]] = {}
    trees, kept = list(_subtrees(root)), {id(m) for m in _mains(root)}
    for value, element, length in trees:
        if element.tag in BLOCK - PROSE and 0 < length <= trees[-1][2] / 2 and id(element) not in kept:
            found.setdefault(value, []).append(element)
    return found


def blocks(element: Element) -> list[str]:
    """The text blocks below an element, in page order, white space collapsed."""
    found: list[str] = []
    line: list[str] = []

    def end() -> None:
        if text := " ".join("".join(line).split()):
            found.append(text)
        line.clear()

    stack: list[Element | str | None] = [element]
    while stack:
        item = stack.pop()
        if item is None:
            end()
        elif isinstance(item, str):
            line.append(unescape(item) if "&" in item else item)
        elif not item.furniture:
            if item.tag in BLOCK:
                end()
                stack.append(None)
            elif item.tag == "br":
                line.append(" ")
            stack += reversed(item.children)
    end()
    return found


def extract(html: str, templates: set[int] = frozenset()) -> str:
    """The main text of a page: its article if it has one, else its body, less the site's recurring subtrees."""
    root = parse(html)
    if templates:
        for value, elements in template_candidates(root).items():
            for element in elements:
                element.furniture = element.furniture or value in templates
    mains = _mains(root)
    if not mains:  # then a header holds the site's name, not the article's
        stack = [root]
        while stack:
            element = stack.pop()
            element.furniture = element.furniture or element.tag == "header"
            stack += [c for c in element.children if isinstance(c, Element)]
    return "\n".join(text for m in mains or [root] for text in blocks(m))


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [
            (page, host, value, content)
            for page, host, html in zip(*(c.to_pylist() for c in batch.columns), strict=True)
            for content in [xxhash.xxh3_64_intdigest((html or "").encode()) >> 1]
            for value in template_candidates(parse(html or ""))
        ]
        columns = list(zip(*rows, strict=True)) or [(), (), (), ()]
        kinds, names = (pa.int64(), pa.string(), pa.int64(), pa.int64()), ["page_id", "host", "subtree", "content"]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)


def with_main_text(pages: DataFrame) -> DataFrame:
    """`pages` (page_id, url, html, others) with column `text`.

    Null or empty html gives an empty text. Pages without a url count as one site. Every row stays; rows that
    repeat a page_id are treated alike, and pages without one lose named furniture only.
    """
    pages = pages.drop("text")
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1))
    sites = pages.select("page_id", host.alias("host"), "html")
    subtrees = written(sites.mapInArrow(_hashed, "page_id long, host string, subtree long, content long"))
    recurring = (
        subtrees.groupBy("host", "subtree")
        .agg(F.count_distinct("content").alias("pages"))
        .where(F.col("pages") >= FEWEST_PAGES)
        .select("host", "subtree")
    )
    marked = subtrees.join(recurring, ["host", "subtree"]).groupBy("page_id").agg(F.collect_set("subtree").alias("_templates"))
    joined = pages.join(written(marked.withColumnRenamed("page_id", "_page")), F.col("page_id") == F.col("_page"), "left").drop("_page")
    names = joined.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = zip(batch.column(names.index("html")).to_pylist(), batch.column(names.index("_templates")).to_pylist(), strict=True)
            texts = [extract(html or "", set(templates or ())) for html, templates in both]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], names=[*names[:-1], "text"])

    return joined.mapInArrow(run, extended(pages.schema, text="string"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = with_main_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
