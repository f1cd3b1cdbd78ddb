"""The main text of web pages, by removal of what a site repeats on its pages.

Every page is cut into elements. An element's shape is its tag, its classes and the shapes of the elements in it;
a menu or footer keeps its shape from page to page while its words change. Spark counts for every host on how
many different pages each shape stands, and what recurs on many of them is the site's template and is removed.

The article of a page is judged more carefully, because articles share shapes and may quote each other: in it,
only an element that recurs with the same words, that holds no paragraph, heading, quotation or table, and that is
less than half of the article can be template. Copies of an article count as one page.

Hosts with few pages have no template to find. There, and for what varies on every page, elements whose tag or
class says that they are no article text (``nav``, ``footer``, ``class="cookie-notice"``) are removed as well.
"""

from __future__ import annotations

import html
import re
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimsmith.llm.storage import written

#: Different pages of a host that an element must stand on to be part of its template.
MIN_PAGES = 5
#: Most template elements that are sent to every task at once.
MAX_BROADCAST_SHAPES = 2_000_000

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+>|[^>]*+>?)", re.S)
_ATTRIBUTE = re.compile(r"""(?:^|\s)(class|id|role|hidden|aria-hidden)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+)))?(?=[\s/>]|$)""", re.I)
_WORD = re.compile(r"[a-z]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no markup.
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
#: Elements that run within a line of text; all others start a block.
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark meter nobr output q rp rt ruby
                      s samp small span strike strong sub sup time tt u var wbr img""".split())
MAIN = frozenset(("article", "main"))
#: Text that an article is made of.
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre table figure dl".split())
#: Elements that never hold article text.
NEVER = frozenset("""head script style template noscript iframe object svg canvas audio video map nav footer aside form button select textarea
                     dialog menu input title xmp noembed noframes""".split())
#: Words of a class, id or role that mark an element as no article text.
MARKS = frozenset("""ad ads advert adverts advertisement advertising sponsor sponsored promo banner cookie cookies consent gdpr notice
                     comment comments respond disqus nav navigation navbar menu menubar breadcrumb breadcrumbs sidebar complementary
                     contentinfo footer masthead newsletter subscribe subscription popup modal related share sharing social
                     pagination pager search toolbar widget""".split())
#: A start tag that ends an open element of these kinds, as the end tag may be left out.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"),
          "option": ("option",), "body": ("head",)}
#: Elements that such a start tag does not reach beyond.
HOLDS = frozenset("ul ol dl table select article main section div body html".split())


class Element(NamedTuple):
    """An element with its place in the list of text pieces, and what decides whether it stays."""

    tag: str
    start: int
    end: int
    in_main: bool
    holds_main: bool
    marked: bool
    prose: bool
    shape: int


def _marked(tag: str, attributes: str) -> tuple[bool, str]:
    """Whether tag or attributes mark an element as no article text, and its classes."""
    marked, classes = tag in NEVER, ""
    for name, *values in _ATTRIBUTE.findall(attributes) if len(attributes) > 1 else ():
        name, value = name.lower(), "".join(values).lower()
        if name in ("hidden", "aria-hidden"):
            marked |= value != "false"
            continue
        if name == "class":
            classes = value
        for words in map(_WORD.findall, value.split()):
            # "has-sidebar" marks what stands beside a sidebar.
            marked |= bool(words) and words[0] not in ("has", "no", "with", "without") and not MARKS.isdisjoint(words)
    return marked, classes


def parse(page: str) -> tuple[list[str], list[Element]]:
    """The text pieces of a page and its elements, inner ones first. Damaged markup is read as browsers do, roughly."""
    pieces: list[str] = []
    elements: list[Element] = []
    # Open elements: tag, start, marked, classes, shapes inside, prose inside, main inside, inside main.
    stack = [["#page", 0, False, "", [], False, False, False]]

    def close():
        tag, start, marked, classes, inside, prose, holds_main, in_main = stack.pop()
        above = stack[-1]
        if tag not in INLINE:
            pieces.append(" ")
            shape = xxhash.xxh64_intdigest(f"{tag}.{classes}({inside})") >> 1
            prose = prose or tag in PROSE
            elements.append(Element(tag, start, len(pieces), in_main, holds_main, marked, prose, shape))
            # Rows of equal elements, such as the entries of a menu, count as one.
            if not above[4] or above[4][-1] != shape:
                above[4].append(shape)
        elif marked:
            elements.append(Element(tag, start, len(pieces), in_main, holds_main, True, prose, 0))
        above[5] |= prose
        above[6] |= holds_main or (tag in MAIN and not marked)

    at, n = 0, len(page)
    while at < n:
        found = _TOKEN.search(page, at)
        if not found:
            pieces.append(page[at:])
            break
        if found.start() > at:
            pieces.append(page[at:found.start()])
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if found[1]:
            depth = len(stack) - 1
            while depth and stack[depth][0] != tag:
                # The end of an inline element does not end a block.
                depth = 0 if tag in INLINE and stack[depth][0] not in INLINE else depth - 1
            while depth and len(stack) > depth:
                close()
            continue
        if tag not in INLINE:
            pieces.append(" ")
            ends = CLOSES.get(tag, ())
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] in ends or stack[depth][0] == "p" and tag != "br":
                    while len(stack) > depth:
                        close()
                    break
                if stack[depth][0] in HOLDS:
                    break
        if tag in VOID:
            continue
        marked, classes = _marked(tag, found[3])
        stack.append([tag, len(pieces), marked and tag not in ("body", "html"), classes, [], False, False,
                      stack[-1][7] or stack[-1][0] in MAIN and not stack[-1][2]])
        if tag in RAW:
            end = re.compile(f"</{tag}(?=[\\s/>])", re.I).search(page, at)
            at = end.start() if end else n
    while len(stack) > 1:
        close()
    return pieces, elements


def _candidates(pieces: list[str], elements: list[Element]) -> tuple[str, list[tuple[int, Element]]]:
    """What tells copies of a page apart from other pages, and the elements that may be template, with their keys."""
    has_main = any(e.tag in MAIN and not e.marked for e in elements)
    length = [0]
    for p in pieces:
        length.append(length[-1] + len(p))
    size = lambda e: length[e.end] - length[e.start]
    mains = [e for e in elements if e.tag in MAIN and not e.marked and not e.in_main]
    own = "".join("".join(pieces[e.start:e.end]) for e in mains) if has_main else "".join(pieces)
    found = []
    for e in elements:
        if e.shape == 0 or e.holds_main or e.tag in MAIN and not e.marked or e.tag in ("html", "body", "head"):
            continue
        if has_main and not e.in_main and e.tag not in PROSE:
            found.append((e.shape, e))
        elif not (has_main and e.in_main and e.prose) and 2 * size(e) < len(own):
            text = " ".join("".join(pieces[e.start:e.end]).split())
            if text:
                found.append((xxhash.xxh64_intdigest(f"{e.shape} {text}") >> 1, e))
    return own, found


def main_text(page: str | None, template: set[int] | frozenset[int] = frozenset()) -> str:
    """The text of a page without template elements and marked ones. Blocks are joined by one space."""
    if not page:
        return ""
    pieces, elements = parse(page)
    _, found = _candidates(pieces, elements) if template else ("", [])
    gone = [(e.start, e.end) for key, e in found if key in template]
    gone += [(e.start, e.end) for e in elements if e.marked and not e.holds_main]
    # A site's header goes, an article's own stays.
    gone += [(e.start, e.end) for e in elements if e.tag == "header" and not e.in_main and not e.holds_main]
    kept, at = [], 0
    for start, end in sorted(gone):
        if start > at:
            kept += pieces[at:start]
        at = max(at, end)
    text = "".join(kept + pieces[at:])
    return " ".join((html.unescape(text) if "&" in text else text).split())


def host(url: str):
    """The host of a web address in small letters; null if there is none."""
    found = F.regexp_extract(F.lower(url), r"^\s*[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.when(found != "", found)


def templates(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """host and shape of every element that recurs on ``min_pages`` different pages of a host.

    Pages with the same article count as one. Rows are added up before the shuffle and dealt out by host, shape
    and article, so a host with very many pages is no burden to one task.
    """
    def elements(batches):
        for batch in batches:
            hosts, shapes, articles = [], [], []
            for site, page in zip(batch.column("_host").to_pylist(), batch.column("html").to_pylist()):
                own, found = _candidates(*parse(page))
                keys = {key for key, _ in found}
                hosts += [site] * len(keys)
                shapes += keys
                articles += [xxhash.xxh64_intdigest(own) >> 1] * len(keys)
            yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(shapes, pa.int64()), pa.array(articles, pa.int64())],
                                             ["_host", "shape", "article"])

    found = pages.select(host("url").alias("_host"), "html").where("_host IS NOT NULL AND html IS NOT NULL").mapInArrow(
        elements, "_host string, shape bigint, article bigint")
    return found.distinct().groupBy("_host", "shape").count().where(F.col("count") >= min_pages).select("_host", "shape")


def main_texts(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """page_id, url, text and n_chars of every page (page_id, url, html).

    A null or empty page has an empty text. Pages without a host are compared with no others. Repeated rows
    each give a row, an empty table gives none, and other columns are ignored.
    """
    found = written(templates(pages, min_pages), "page-templates")
    sites = found.groupBy("_host").agg(F.collect_set("shape").alias("_template"))
    if found.count() <= MAX_BROADCAST_SHAPES:
        sites = F.broadcast(sites)
    joined = pages.select("page_id", "url", "html", host("url").alias("_host")).join(sites, "_host", "left")

    def extract(batches):
        for batch in batches:
            known: dict[str | None, frozenset] = {}
            sites, shapes, texts = batch.column("_host").to_pylist(), batch.column("_template"), []
            for i, page in enumerate(batch.column("html").to_pylist()):
                if sites[i] not in known:
                    known[sites[i]] = frozenset(shapes[i].as_py() or ())
                texts.append(main_text(page, known[sites[i]]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    kinds = ", ".join(f"{c} {pages.schema[c].dataType.simpleString()}" for c in ("page_id", "url"))
    return joined.select("page_id", "url", "html", "_host", "_template").mapInArrow(extract, f"{kinds}, text string, n_chars bigint")
