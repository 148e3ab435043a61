"""Main text of web pages, by merging the pages of a site into a style tree.

A node of the tree is an element of the pages' layout: its path of tags, classes and ids, with digits left out. For every node
Spark counts on how many of the site's pages it occurs, with which presentation (the order of its children) and
with which texts. Menus, notices and adverts look and read alike on many pages, articles do not. So a node is as important
as the entropy of its presentation, or the rarity of its texts, is high. Nodes far below the site's mean are cut from every page.

Elements whose tag, class, id or role declares them a menu, footer, sidebar, form, advert or comment are cut
without being measured, since a site with few pages says little about them. Paragraphs and headings inside
a declared article stay for the same reason.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.staging import prepare_workers, stage

#: Pages that must show a node before its importance is judged, and the least share of the site's mean importance.
LEAST_PAGES, LEAST_SHARE = 4, 0.5

# A comment, a declaration, or a tag with its attributes. A tag that the next one or the end cuts off is one, too.
_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/<>]*)((?:[^<>"']|"[^"<]*"|'[^'<]*'|["'])*+)>?""", re.S)
_ATTRIBUTE = re.compile(r"""([a-zA-Z-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")

_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = frozenset("script style title textarea xmp iframe noembed noframes".split())
_BOILERPLATE = frozenset("aside button canvas datalist dialog footer form head menu nav noscript object select svg template".split())
_KEPT_IN_ARTICLE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre".split())
_ARTICLE = frozenset(("article", "main"))
#: An opening tag ends an open element of the same row: a paragraph ends before any block, the others before their like.
_ENDS = {"li": "li", "dt": "dd dt", "dd": "dd dt", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}
_ENDS = {tag: frozenset(ended.split()) for tag, ended in _ENDS.items()}

#: Words in a class, id or role that declare an element to be no part of the text.
_NAMED = frozenset(
    """ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments consent contentinfo cookie
    cookies discussion disqus footer gdpr menu modal nav navbar navigation newsletter notice notices pager pagination popup promo
    related replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget""".split()
)
#: These may also name the layout around an article, which then stays.
_LAYOUT = frozenset("banner menu nav navbar navigation sidebar notice notices search toolbar widget footer".split())


@dataclass
class _Element:
    tag: str
    node: int
    style: int = 0
    cut: str = ""  # "", "layout" if only a class name that may stand for a whole layout says so, or "yes"
    article: bool = False


@dataclass
class Page:
    """The texts of a page by node, in order, and the presentation of each node that has text."""

    blocks: list[tuple[int, bool, str]] = field(default_factory=list)  # node, whether it stays unmeasured, text
    styles: set[tuple[int, int]] = field(default_factory=set)


def _hash(text: str, seed: int = 0) -> int:
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "surrogatepass"), seed)


def _declared(tag: str, attributes: str, in_article: bool) -> tuple[str, str]:
    """The name of an element in the tree, and whether it declares itself no part of the text."""
    if tag in _BOILERPLATE or (tag == "header" and not in_article) or "hidden" in attributes.split():
        return tag, "yes"
    if "=" not in attributes:
        return tag, ""
    found = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(attributes)}
    names = " ".join(found.get(k, "") for k in ("class", "id", "role"))
    words = set(re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", names).lower()))
    named = words & _NAMED if tag not in ("html", "body", "main") else set()
    cut = "" if not named else "layout" if named <= _LAYOUT else "yes"
    return f"{tag}.{re.sub('[0-9]+', '', names)}", cut


def read_page(html: str) -> Page:
    """Read a page's blocks of text without what is declared to be no part of it.

    Character references are decoded and white space becomes one blank. Unclosed and unopened tags do no harm.
    """
    page = Page()
    stack = [_Element("", 0)]
    open_tags: Counter[str] = Counter()
    parts: list[str] = []
    texts: set[int] = set()
    at = 0

    def innermost() -> int:
        return next(i for i in range(len(stack) - 1, -1, -1) if stack[i].tag not in _INLINE)

    def end_block() -> None:
        if parts:
            text = " ".join("".join(parts).split())
            parts.clear()
            if text:
                top = stack[innermost()]
                page.blocks.append((top.node, top.article and top.tag in _KEPT_IN_ARTICLE, text))
                texts.add(top.node)

    def close(n: int) -> None:
        for element in stack[n:]:
            open_tags[element.tag] -= 1
            page.styles.add((element.node, element.style))
        del stack[n:]

    while at < len(html):
        m = _MARKUP.search(html, at)
        piece = html[at : m.start() if m else len(html)]
        if piece and not stack[-1].cut:
            parts.append(unescape(piece) if "&" in piece else piece)
        if not m:
            break
        at = m.end()
        if m[2] is None:
            continue
        tag = m[2].lower()
        inline = tag in _INLINE
        if not inline and tag != "br":
            end_block()
        if m[1]:
            if open_tags[tag] > 0:
                close(next(i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag))
            continue
        if tag in _RAW:
            end = re.compile(f"</{tag}", re.I).search(html, at)
            at = end.start() if end else len(html)
            continue
        if tag == "br":
            parts.append(" ")
        if not inline and tag not in _EMPTY:
            ended = _ENDS.get(tag, frozenset())
            while stack[n := innermost()].tag == "p" or stack[n].tag in ended:
                close(n)
        top = stack[-1]
        top.style = _hash(tag, top.style)
        if tag in _EMPTY:
            continue
        name, cut = _declared(tag, m[3], top.article)
        if inline and not cut:
            continue
        is_article = tag in _ARTICLE
        if top.cut and not (top.cut == "layout" and is_article and not cut):
            cut = "yes" if "yes" in (top.cut, cut) else "layout"
        stack.append(_Element(tag, _hash(name, top.node), cut=cut, article=top.article or is_article))
        open_tags[tag] += 1
    end_block()
    close(1)
    page.styles = {s for s in page.styles if s[0] in texts}
    return page


def _signed(values: list[int]) -> pa.Array:
    return pa.array(np.array(values, np.uint64).view(np.int64))


_PRESENT, _STYLE, _TEXT = 0, 1, 2


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """On how many pages of a batch each node occurs, with each presentation and each text, and its number of characters."""
    for batch in batches:
        pages: Counter[tuple[int, int, int, int]] = Counter()
        chars: defaultdict[tuple[int, int, int, int], int] = defaultdict(int)
        for site, html in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            page = read_page(html.as_py() or "")
            pages.update({(site, node, _STYLE, style) for node, style in page.styles})
            pages.update({(site, node, _PRESENT, 0) for node, _, _ in page.blocks})
            pages.update({(site, node, _TEXT, _hash(re.sub("[0-9]+", "", text))) for node, _, text in page.blocks})
            for node, _, text in page.blocks:
                chars[site, node, _PRESENT, 0] += len(text)
        keys = list(pages)
        yield pa.record_batch(
            [
                pa.array([k[0] for k in keys], pa.int64()),
                _signed([k[1] for k in keys]),
                pa.array([k[2] for k in keys], pa.int32()),
                _signed([k[3] for k in keys]),
                pa.array([pages[k] for k in keys], pa.int64()),
                pa.array([chars.get(k, 0) for k in keys], pa.int64()),
            ],
            ["site", "node", "kind", "feature", "pages", "chars"],
        )


def node_importance(pages: DataFrame) -> DataFrame:
    """The importance of every node of every site, from 0 to 1, for a table of `site` (long) and `html`.

    With m pages that show the node, entropies are taken to the base m: that of its presentations, and of each text that of
    its spread over the pages. Returns `site, node, pages, chars, importance`. A node of one page has importance 1.
    """
    found = pages.mapInArrow(_features, "site long, node long, kind int, feature long, pages long, chars long")
    found = found.groupBy("site", "node", "kind", "feature").agg(F.sum("pages").alias("n"), F.sum("chars").alias("chars"))

    def over(kind: int, value: Column) -> Column:
        return F.sum(F.when(F.col("kind") == kind, value))

    n = F.col("n")
    nodes = found.groupBy("site", "node").agg(
        over(_PRESENT, n).alias("pages"),
        over(_PRESENT, F.col("chars")).alias("chars"),
        over(_STYLE, n).alias("styled"),
        over(_STYLE, n * F.log(n)).alias("style_logs"),
        over(_TEXT, F.lit(1)).alias("texts"),
        over(_TEXT, F.log(n)).alias("text_logs"),
    )
    base = F.log("pages")
    presentation = F.least(F.lit(1.0), (F.log("styled") - F.col("style_logs") / F.col("styled")) / base)
    content = 1 - F.col("text_logs") / F.col("texts") / base
    importance = F.when(F.col("pages") > 1, 1 - (1 - presentation) * (1 - content)).otherwise(1.0)
    return nodes.select("site", "node", "pages", "chars", importance.alias("importance"))


def unimportant_nodes(nodes: DataFrame, least_pages: int = LEAST_PAGES, least_share: float = LEAST_SHARE) -> DataFrame:
    """Per site, the nodes on at least `least_pages` pages whose importance is below `least_share` of the site's mean by characters."""
    mean = nodes.groupBy("site").agg((F.sum(F.col("importance") * F.col("chars")) / F.sum("chars")).alias("mean"))
    low = nodes.filter(F.col("pages") >= least_pages).join(mean, "site").filter(F.col("importance") < least_share * F.col("mean"))
    return low.groupBy("site").agg(F.collect_list("node").alias("cut"))


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        cut: dict[int | None, set[int]] = {None: set()}
        for site, html, nodes in zip(batch.column(2).to_pylist(), batch.column(3), batch.column(4), strict=True):
            if site not in cut:
                cut[site] = {v & 0xFFFFFFFFFFFFFFFF for v in nodes.as_py() or ()}
            out.append(" ".join(text for node, stays, text in read_page(html.as_py() or "").blocks if stays or node not in cut[site]))
        yield pa.record_batch([batch.column(0), batch.column(1), pa.array(out, pa.string())], ["page_id", "url", "text"])


def host_of(url: Column) -> Column:
    """A url's host in lower case; empty without `://` or for null."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def main_text(pages: DataFrame, id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """The main text of every page, whole and in page order, without menus, notices, adverts, forms, comments and markup.

    Returns one row per input row: `page_id`, `url` and `text`, whose blocks are joined by one blank. Null or empty html
    gives an empty text. Pages without a host belong to no site, so only declared parts are cut from them. Repeated
    rows count as pages of their own. Other columns are ignored.
    """
    prepare_workers(pages.sparkSession)
    host = host_of(F.col(url))
    rows = pages.select(
        F.col(id).alias("page_id"), F.col(url).alias("url"), F.when(host != "", F.xxhash64(host)).alias("site"), F.col(html).alias("html")
    )
    cut = stage(unimportant_nodes(stage(node_importance(rows.filter("site IS NOT NULL").select("site", "html")), "style-tree")), "cut-nodes")
    found = rows.join(cut, "site", "left").select("page_id", "url", "site", "html", "cut")
    types = dict(rows.dtypes)
    return found.mapInArrow(_texts, f"page_id {types['page_id']}, url string, text string")
