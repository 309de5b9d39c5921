"""The main text of web pages, after removing each site's templates.

Element subtrees are hashed, and the hashes are counted per host. A subtree that many
different pages of a host have is part of its template (menus, notices, sign-up boxes) and is
deleted, together with elements that never hold the article.
"""

from __future__ import annotations

import html
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.url_filter import host_and_path
from tessera.sources.sinks import settle

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+>|[^>]*(?:>|\Z))"""
                 r"|<[!?/][^>]*(?:>|\Z)", re.S)
ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt",
          "u", "var", "wbr"}
MAIN = {"article", "main"}
# Never part of an article; a header may be one when it stands inside.
ASIDE = {"head", "nav", "footer", "aside", "form", "button", "select", "svg", "canvas", "object", "dialog", "menu"}
_ASIDE_WORD = (r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|comments?|replies|sidebar|menu|nav\w*"
               r"|breadcrumbs?|newsletter|popup|share|social|related|notice|footer|complementary)")
_PART_WORD = (r"(?:list|items?|posts?|articles?|stories|links?|buttons?|icons?|bar|box|slot|unit|block|widget|section"
              r"|area|form|thread|container|wrap(?:per)?)")
# A whole name that starts with such a word and goes on with more of them or with words for parts of a
# page: cookie-banner and comment-list, but not no-sidebar or comments-open.
ASIDE_NAME = re.compile(rf"(?<!\S){_ASIDE_WORD}(?:[_-]+(?:{_ASIDE_WORD}|{_PART_WORD}))*(?!\S)", re.I)
# Their names tell how the page looks, not what they hold.
NEVER_ASIDE = {"html", "body", "main"}
# Inside an article only these can belong to a template. A paragraph, heading or quotation that comes
# again on other pages is text.
GROUPS = {"div", "section", "ul", "ol", "dl", "table", "figure", "details", "header", "center"}
# Elements whose start ends an open one of the same kind, if nothing from the second set lies between.
SELF_CLOSING = {"p": {"p"}, "li": {"li"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}, "dt": {"dt", "dd"},
                "dd": {"dt", "dd"}, "option": {"option"}}
SCOPE = {"ul", "ol", "table", "div", "article", "section", "main", "body", "dl", "select"}


class _Element:
    __slots__ = ("tag", "aside", "inside", "has_main", "texts", "marks")

    def __init__(self, tag: str, aside: bool, inside: bool) -> None:
        self.tag, self.aside, self.inside, self.has_main = tag, aside, inside, tag in MAIN
        self.texts: list[str] = []
        self.marks: list[str] = []


def _read(source: str, is_template: Callable[[int, bool], bool]) -> tuple[str, bool]:
    """The page's main text, and whether it comes from a main element or article.

    ``is_template`` is asked for the hash of each subtree that may be deleted, and whether it is inside one.
    Text inside a block gets single spaces, and blocks follow each other after one space. The
    main element wins over articles outside it, and these over everything else on the page; a
    page with neither gives what is left.
    """
    found: dict[str, list[str]] = {"main": [], "article": []}
    stack = [_Element("", False, False)]

    def close() -> None:
        element = stack.pop()
        parent = stack[-1]
        text = "".join(element.texts)
        digest = xxhash.xxh3_64_intdigest(f"<{element.tag}>{' '.join(''.join(element.marks).split())}")
        parent.marks.append(f"<{digest:x}>")
        parent.has_main |= element.has_main
        if element.aside or not text.strip():
            return
        deletable = element.tag in GROUPS if element.inside else element.tag not in ("html", "body")
        if deletable and not element.has_main and is_template(digest, element.inside):
            return
        gap = "" if element.tag in INLINE else " "
        parent.texts += (gap, text, gap)
        if element.tag in MAIN and not element.inside:
            found[element.tag].append(text)

    def add(text: str) -> None:
        if text:
            text = html.unescape(text)
            stack[-1].texts.append(text)
            stack[-1].marks.append(text)

    at = 0
    while match := TAG.search(source, at):
        add(source[at:match.start()])
        at = match.end()
        ending, tag, rest = match.group(1), (match.group(2) or "").lower(), match.group(3)
        if not tag:
            continue
        if ending:
            if any(e.tag == tag for e in stack):
                while stack[-1].tag != tag:
                    close()
                close()
        elif tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*(?:>|\Z)", re.I).search(source, at)
            at = end.end() if end else len(source)
        elif tag in VOID:
            if tag not in INLINE:
                stack[-1].texts.append(" ")
        else:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag in SELF_CLOSING.get(tag, ()):
                    while len(stack) > depth:
                        close()
                    break
                if stack[depth].tag in SCOPE:
                    break
            inside = stack[-1].inside or stack[-1].tag in MAIN
            names = " ".join(a.strip("\"'") for a in ATTRIBUTE.findall(rest))
            named = bool(names and tag not in NEVER_ASIDE and ASIDE_NAME.search(names))
            aside = tag in ASIDE or named or (tag == "header" and not inside)
            # What stands inside side content goes with it, but for an article.
            stack.append(_Element(tag, aside or (stack[-1].aside and tag not in MAIN), inside))
    add(source[at:])
    while len(stack) > 1:
        close()
    article = " ".join(found["main"]) or " ".join(found["article"])
    return " ".join((article or "".join(stack[0].texts)).split()), bool(article)


def read_page(source: str, is_template: Callable[[int], bool]) -> str:
    """The page's main text without the subtrees whose hash ``is_template`` accepts."""
    return _read(source, lambda digest, inside: is_template(digest))[0]


def subtree_hashes(source: str) -> tuple[str, set[int]]:
    """The main text with templates, and hashes of the subtrees in it that could belong to one."""
    found: dict[bool, set[int]] = {True: set(), False: set()}

    def note(digest: int, inside: bool) -> bool:
        found[inside].add(digest)
        return False

    text, from_article = _read(source, note)
    return text, found[from_article]


def template_hits(pages: DataFrame, min_pages: int) -> DataFrame:
    """Per (host, page) the hashes of its subtrees that at least ``min_pages`` pages of the host have.

    ``page`` is a hash of the source. Pages with the same main text count once, so an article
    served under several addresses is no template.
    """
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, sources, texts, subtrees = [], [], [], []
            for host, page, source in zip(*(column.to_pylist() for column in batch.columns)):
                text, found = subtree_hashes(source or "")
                hosts += [host] * len(found)
                sources += [page] * len(found)
                texts += [xxhash.xxh3_64_intdigest(text) - (1 << 63)] * len(found)
                subtrees += [h - (1 << 63) for h in found]
            yield pa.RecordBatch.from_arrays(
                [pa.array(hosts, pa.string()), *(pa.array(c, pa.int64()) for c in (sources, texts, subtrees))],
                ["host", "page", "text", "subtree"])

    found = settle(pages.select("host", "page", "html").mapInArrow(
        hashes, "host string, page long, text long, subtree long").distinct(), "html_subtrees")
    common = settle(found.groupBy("host", "subtree").agg(F.count_distinct("text").alias("pages"))
                    .filter(F.col("pages") >= min_pages).select("host", "subtree"), "html_templates")
    return found.join(common, ["host", "subtree"]).groupBy("host", "page").agg(F.collect_set("subtree").alias("template"))


def main_text(pages: DataFrame, source: str = "html", url: str = "url", key: str = "page_id",
              min_pages: int = 5) -> DataFrame:
    """Per page: key, url and ``text``, the article without the site's template.

    A subtree belongs to the template if at least ``min_pages`` pages of the host with
    different main texts have it. Inside an article that holds for groups of elements only,
    never for a single paragraph or heading. A missing or empty page gives an empty text, an
    empty table no rows; pages are read whole, whatever their length; cut-off markup is
    dropped and its open elements end with the page. Pages without a host form one site.
    Repeated rows give equal texts; other columns are ignored.
    """
    host, _ = host_and_path(url)
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), host.alias("host"),
                        F.xxhash64(source).alias("page"), F.col(source).alias("html"))
    hits = settle(template_hits(rows, min_pages), "html_hits")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for source_, template in zip(batch.column("html"), batch.column("template")):
                known = {h + (1 << 63) for h in template.as_py() or ()}
                texts.append(read_page(source_.as_py() or "", known.__contains__))
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("url"), pa.array(texts, pa.string())],
                                             [key, "url", "text"])

    kind = pages.schema[key].dataType.simpleString()
    return rows.join(hits, ["host", "page"], "left").select("key", "url", "html", "template").mapInArrow(
        extract, f"`{key}` {kind}, url string, text string")
