"""Main text of web pages by deducing the template that pages of a host share.

1. Every page is cut into tokens: the paths of its container elements, and its
   text blocks, menus and articles included. Pages with the same tokens are copies and count once.
2. Across the pages of one host, each token has an occurrence vector (how often
   it occurs on which page). Tokens with equal vectors form an equivalence class.
   The vector is kept as a sum of hashes, so it is built by partial
   aggregation and no task gathers a host's pages.
3. A class is valid if it holds markup and occurs on at least half of the host's
   pages, three or more. The valid classes are the
   host's template, and text in them is part of it (menus, notices).
4. What is left stands in the template's slots. Slots for adverts, comments and other text that changes from page to
   page but isn't the article's are dropped by the name of their element; all others, in
   page order, are the main text, however much text each has.
5. If the template would take most of an article that holds most of a page's text, the host's pages are near copies, and
   the article stays whole.

White space inside a block becomes one space, and blocks are joined by line feeds.

Defined results: a null or empty page has an empty text; pages without a usable
URL share the host ''; repeated pages get equal texts; on hosts with fewer than three
pages only element names tell a template; extra columns are carried through.
"""

from __future__ import annotations

import hashlib
import html as entities
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.llm.common import broadcast_if_small, stored

#: Elements whose content is never text of the page.
SILENT = frozenset(("script", "style", "noscript", "template", "svg", "math", "iframe", "object", "canvas", "title", "textarea"))
#: Elements that hold menus, page footers, sidebars and forms.
CHROME = frozenset(("nav", "footer", "aside", "form", "menu", "dialog", "button", "select", "head"))
#: Words in an element's class, id or role that name a part outside the main text.
CHROME_WORDS = frozenset((
    "ad", "ads", "advert", "adverts", "advertisement", "sponsored", "promo", "banner", "nav", "navbar", "navigation",
    "menu", "breadcrumb", "breadcrumbs", "sidebar", "footer", "header", "masthead", "cookie", "cookies", "consent",
    "notice", "popup", "modal", "newsletter", "subscribe", "signup", "login", "share", "sharing", "social", "related",
    "recommended", "comment", "comments", "replies", "complementary", "contentinfo", "search", "widget",
))
CONTAINERS = frozenset(("html", "body", "div", "section", "article", "main", "header", "table", "ul", "ol", "dl")) | CHROME
INLINE = frozenset((
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
    "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
))
VOID = frozenset(("area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"))
ARTICLE = frozenset(("article", "main"))
#: Elements that hold the whole page, whatever their classes name.
WHOLE = frozenset(("html", "body", "main"))

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(" + "|".join(sorted(SILENT)) + r")\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>"']|"[^"]*"|'[^']*')*)>""",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"""\shidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.IGNORECASE)

#: A tag that the page ends in the middle of.
_UNFINISHED = re.compile(r"<[!/?a-zA-Z][^<>]*\Z")

TOKENS = "array<struct<token:string,markup:boolean>>"


def _label(tag: str, attributes: str, in_article: bool) -> tuple[str, bool]:
    """An element's name with its classes and ids, and whether it lies outside the main text.

    The header of an article has its title; any other belongs to the page.
    """
    names = " ".join("".join(m) for m in _NAMES.findall(attributes)).lower() if attributes else ""
    named = CHROME_WORDS.intersection(re.split(r"[^a-z]+", names)) if names and tag not in WHOLE else frozenset()
    outside = named - {"header"} if in_article else named or tag == "header"
    return f"{tag}.{names}" if names else tag, tag in CHROME or bool(outside) or bool(attributes and _HIDDEN.search(attributes))


def blocks(page: str | None) -> tuple[list[tuple[str, bool, bool]], list[str]]:
    """The text blocks of a page as (text, in an article, in chrome), and the paths of its containers."""
    found, paths, text = [], [], []
    stack = [("", "", False, False)]  # tag, path, in an article, in chrome
    at = 0
    page = page or ""

    def close_block() -> None:
        said = " ".join(entities.unescape("".join(text)).split())
        text.clear()
        if said:
            found.append((said, *stack[-1][2:]))

    for m in _TOKEN.finditer(page):
        text.append(page[at : m.start()])
        at = m.end()
        tag = m.group(3)
        if tag is None:
            continue
        tag = tag.lower()
        if tag in INLINE and not (tag == "span" and m.group(4)):
            if tag == "br":
                text.append(" ")
            continue
        if tag == "span":
            if not _label(tag, m.group(4), stack[-1][2])[1]:
                continue
        elif tag not in VOID or tag == "hr":
            close_block()
        if m.group(2):
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if depth:
                del stack[depth:]
        elif tag not in VOID:
            _, path, in_article, in_chrome = stack[-1]
            label, chrome = _label(tag, m.group(4), in_article)
            if tag in CONTAINERS or chrome:
                stack.append((tag, f"{path}/{label}", in_article or tag in ARTICLE, in_chrome or chrome))
                paths.append(stack[-1][1])
    text.append(_UNFINISHED.sub("", page[at:]))
    close_block()
    return found, paths


def text_mark(said: str) -> str:
    """A short stand-in for a text block, equal for equal blocks."""
    return hashlib.blake2b(said.encode("utf-8", "replace"), digest_size=16).hexdigest()


def page_tokens(page: str | None) -> list[dict]:
    """Container paths and the marks of all text blocks."""
    found, paths = blocks(page)
    return [{"token": p, "markup": True} for p in paths] + [{"token": text_mark(said), "markup": False} for said, *_ in found]


def main_text(page: str | None, template: frozenset[str] = frozenset()) -> str:
    """The text of a page's slots. ``template`` has the marks of the text blocks in the host's template."""
    found = [(said, in_article) for said, in_article, in_chrome in blocks(page)[0] if not in_chrome]
    slots = [block for block in found if text_mark(block[0]) not in template] if template else found

    def sizes(some: list[tuple[str, bool]]) -> tuple[int, int]:
        return sum(len(said) for said, in_article in some if in_article), sum(len(said) for said, _ in some)

    (article, whole), (left, _) = sizes(found), sizes(slots)
    if 2 * article >= whole and 2 * left < article:
        slots = [block for block in found if block[1]]
    return "\n".join(said for said, _ in slots)


def host_templates(pages: DataFrame, min_pages: int = 3) -> DataFrame:
    """Per host: ``template``, the marks of the text blocks in valid equivalence classes with markup.

    ``pages`` hold ``_host`` and ``html``.
    """

    @F.pandas_udf(TOKENS)
    def tokens(pages: pd.Series) -> pd.Series:
        return pages.map(page_tokens)

    cut = stored(pages.select("_host", tokens("html").alias("tokens")), "page-tokens").withColumn("_page", F.xxhash64("tokens"))
    per_page = (
        cut.dropDuplicates(["_host", "_page"])
        .select("_host", "_page", F.explode("tokens").alias("t"))
        .groupBy("_host", "_page", "t")
        .agg(F.count(F.lit(1)).alias("times"))
    )
    vectors = per_page.groupBy("_host", "t").agg(
        F.bit_xor(F.xxhash64("_page", "times")).alias("vector"), F.count(F.lit(1)).alias("on_pages")
    )
    sizes = cut.groupBy("_host").agg(F.approx_count_distinct("_page", 0.02).alias("pages"))
    frequent = vectors.where(F.col("on_pages") >= min_pages).join(sizes, "_host").where(
        F.col("on_pages") >= 0.5 * F.col("pages")
    )
    classes = frequent.groupBy("_host", "vector", "on_pages").agg(
        F.max("t.markup").alias("valid"), F.collect_list(F.when(~F.col("t.markup"), F.col("t.token"))).alias("texts")
    )
    return (
        classes.where("valid AND size(texts) > 0")
        .groupBy("_host")
        .agg(F.flatten(F.collect_list("texts")).alias("template"))
    )


def extract_main_text(pages: DataFrame, html: str = "html", url: str = "url") -> DataFrame:
    """``pages`` with ``text``, the main text of each."""
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    pages = pages.withColumn("_host", host)
    seen = pages.select("_host", F.col(html).alias("html"))

    @F.pandas_udf("string")
    def text(pages: pd.Series, templates: pd.Series) -> pd.Series:
        return pd.Series([main_text(p, frozenset(() if t is None else t)) for p, t in zip(pages, templates)], dtype=object)

    return (
        pages.join(broadcast_if_small(host_templates(seen)), "_host", "left")
        .withColumn("text", text(F.col(html), F.col("template")))
        .drop("_host", "template")
    )


def page_texts(pages: DataFrame) -> DataFrame:
    """Per page: its id, URL, main text and the text's length in code points."""
    out = extract_main_text(pages.select("page_id", "url", "html"))
    return out.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
