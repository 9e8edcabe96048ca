"""Main text of web pages, without their site's template.

Every element outside the article is hashed with all it contains. Elements that
recur on many pages of a host belong to its template and are deleted, as are
elements whose tag or class marks them as menus, adverts, forms and the like.
Inside the article only a whole class name does that, or the part of one that
names reader comments or notices.
The site's template reaches into articles too: a block that recurs in many different
articles of a host, such as a row of share links or an invitation to subscribe, is
deleted. Headlines and paragraphs never are, and copies of an article count once, so an
article that a site shows on many pages stays whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from xxhash import xxh3_64_intdigest

from tenantcast.llm.text_blocks import map_texts
from tenantcast.operators.relational import checked_broadcast
from tenantcast.session import new_work_dir

_TOKEN = re.compile(r"<!--.*?(?:-->|$)|<(script|style|noscript|template|svg|title|textarea|iframe)\b.*?(?:</\1\s*>|$)"
                    r"|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>?|<[!?][^>]*>?|<|[^<]+", re.S | re.I)
_MARKS = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
# Elements without content.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that stand inside a line of text.
INLINE = set("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
# Elements that never hold the article's text.
FURNITURE = set("nav footer aside form button select option dialog menu head".split())
# Words in a class, id or role that mark furniture.
FURNITURE_WORDS = set("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies "
                      "disqus footer header menu nav navbar navigation newsletter notice pagination popup promo related "
                      "share sharing sidebar social sponsored subscribe widget".split())
# Inside an article, headers hold its headline, and ids of these elements are link targets named after their subject.
ARTICLE_WORDS = FURNITURE_WORDS - {"header"}
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
TARGETS = HEADINGS | {"section"}
# First or last parts of class names that mark reader comments and notices, inside an article too.
REMARKS = re.compile(r"(?:comments?|commentlist|alert|notice)(?:[-_].*)?|(?!has|no|with|without).*[-_](?:comments|commentlist|alert|notice)")
# A form that holds one of these is wrapped around the page.
PAGE_PARTS = set("article main nav h1".split())
# Elements inside an article that can belong to the template.
BLOCKS = set("div section ul header".split())
# An element that begins closes an open one of its own kind, up to the given parents.
REPEATING = {"p": {"div", "article", "section", "td", "li", "blockquote", "main", "body"}, "li": {"ul", "ol"},
             "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}, "dt": {"dl"}, "dd": {"dl"}, "option": {"select"}}


class Element:
    """``furniture`` holds outside the article, ``intruder`` inside it too."""

    __slots__ = ("tag", "furniture", "intruder", "has_article", "children", "code")

    def __init__(self, tag: str, furniture: bool = False, intruder: bool = False):
        self.tag, self.furniture, self.intruder, self.has_article, self.children, self.code = tag, furniture, intruder, False, [], 0


def _marked(tag: str, attributes: str) -> tuple[bool, bool]:
    """Whether a class, id or role marks furniture outside an article, and whether it does so inside one."""
    part = whole = False
    for name, *values in _MARKS.findall(attributes):
        value = "".join(values).lower()
        part |= not FURNITURE_WORDS.isdisjoint(re.split(r"[^a-z0-9]+", value))
        if not (name.lower() == "id" and tag in TARGETS):
            names = value.split()
            whole |= not ARTICLE_WORDS.isdisjoint(names) or any(map(REMARKS.fullmatch, names))
    return part or whole, whole


def parse(html: str) -> Element:
    """Tree of a page. Children are elements, or strings for text; unclosed elements end with their parent."""
    root = Element("")
    open_elements = [root]
    for token in _TOKEN.finditer(html):
        tag = token.group(3)
        if tag is None:
            text = token.group()
            if text[0] != "<" or text == "<":
                open_elements[-1].children.append(unescape(text))
            continue
        tag = tag.lower()
        if token.group(2):
            for i in range(len(open_elements) - 1, 0, -1):
                if open_elements[i].tag == tag:
                    del open_elements[i:]
                    break
            continue
        for i in range(len(open_elements) - 1, 0, -1) if tag in REPEATING else ():
            if open_elements[i].tag == tag:
                del open_elements[i:]
                break
            if open_elements[i].tag in REPEATING[tag]:
                break
        part, whole = _marked(tag, token.group(4)) if token.group(4) else (False, False)
        if tag in ("body", "html", "main") or tag == "article" and not any(e.tag == "article" for e in open_elements):
            part = whole = False
        if part and any(e.tag in ("pre", "code") for e in open_elements):
            part = whole = False  # names of syntax colours
        if tag in PAGE_PARTS:
            for e in open_elements:
                if e.tag == "form":
                    e.furniture = e.intruder = False
        outer_header = tag == "header" and not any(e.tag in ("article", "main") for e in open_elements)
        element = Element(tag, tag in FURNITURE or outer_header or part, tag in FURNITURE or whole)
        if tag == "article" and not any(e.furniture for e in open_elements):
            for e in open_elements:
                e.has_article = True
        open_elements[-1].children.append(element)
        if tag not in VOID and not token.group().endswith("/>"):
            open_elements.append(element)
    return root


def _walk(root: Element) -> Iterator[tuple[Element, bool]]:
    """Elements below ``root``, children first, and whether all their children have been seen."""
    stack = [(root, False)]
    while stack:
        element, done = stack.pop()
        yield element, done
        if not done:
            stack.append((element, True))
            stack += [(c, False) for c in element.children if isinstance(c, Element)]


def hash_subtrees(root: Element) -> tuple[set[int], int]:
    """Give every element the hash of its whole subtree; return those that can be template, and a hash of the story.

    Elements inside an article are returned as the complement of their hash, a negative
    number. The story is the longest text in the page's articles, by which copies are known.
    """
    for element, done in _walk(root):
        if done:
            inner = "\0".join([" ".join(c.split()) if isinstance(c, str) else f"<{c.code}" for c in element.children])
            element.code = xxh3_64_intdigest(f"{element.tag}\0{inner}") >> 1
    found, longest, stack = set(), "", [(root, False)]
    while stack:
        element, inside = stack.pop()
        for child in element.children:
            if isinstance(child, str):
                longest = max(longest, child, key=len) if inside else longest
                continue
            within = inside or child.tag == "article" or child.tag == "main" and not child.has_article
            stack.append((child, within))
            if not child.children or child.has_article:
                continue
            if not within:
                found.add(child.code)
            elif inside and child.tag in BLOCKS and not _only_headings(child):
                found.add(~child.code)
    return found, xxh3_64_intdigest(" ".join(longest.split())) >> 1


def _only_headings(element: Element) -> bool:
    return all(not c.strip() if isinstance(c, str) else c.tag in HEADINGS for c in element.children)


def _articles(root: Element, strict: bool) -> list[Element]:
    """Outermost articles; those in elements that only a part of a name marks as furniture, unless ``strict``."""
    articles, stack = [], [root]
    while stack:
        element = stack.pop()
        if element.furniture if strict else element.intruder:
            continue
        if element.tag in ("article", "main"):
            articles.append(element)
        else:
            stack += [c for c in reversed(element.children) if isinstance(c, Element)]
    return articles


def main_text(root: Element, template: set[int]) -> str:
    """Text of the articles, or of the page if it marks none, with one space between blocks."""
    articles = _articles(root, True) or _articles(root, False)
    pieces = []
    for top in articles or [root]:
        # A main element without an article is one itself.
        stack = [(top, top.tag == "article" or top.tag == "main" and not top.has_article)]
        while stack:
            part, inside = stack.pop()
            if isinstance(part, str):
                pieces.append(part)
            elif not (part.intruder if inside else part.furniture) and (part.has_article or (~part.code if inside else part.code) not in template):
                edge = [] if part.tag in INLINE else [(" ", inside)]
                inside = inside or part.tag == "article"
                stack += edge + [(c, inside) for c in reversed(part.children)] + edge
    return " ".join("".join(pieces).split())


def extract_text(df: DataFrame, keep: Sequence[str] = ("page_id", "url"), html: str = "html", url: str = "url",
                 min_pages: int = 10, min_share: float = 0.2) -> DataFrame:
    """``text`` and ``n_chars`` of every page beside its ``keep`` columns.

    An element outside the article is template if at least ``min_pages`` pages of
    the host and ``min_share`` of them hold it; a block inside articles, if that many
    different articles do. Null pages give an empty text; pages without a readable host
    share one. Repeated rows get repeated results. The templates go to the session's shared folder.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col(f"`{url}`"), r"^[a-zA-Z]+://([^/?#]*)", 1)), F.lit(""))
    pages = df.withColumn("page_host", host)

    def setup_codes():
        def compute(pages: pa.Array):
            found = [hash_subtrees(parse(p or "")) for p in pages.to_pylist()]
            return pa.array([list(codes) for codes, _ in found], pa.list_(pa.int64())), [story for _, story in found]
        return compute

    seen = map_texts(pages, html, ["page_host"], "codes array<long>, story long", setup_codes)
    elements = seen.select("page_host", "story", F.explode("codes").alias("code")).withColumn("story", F.when(F.col("code") < 0, F.col("story")))
    held = F.when(F.col("code") < 0, F.count_distinct("story")).otherwise(F.count("*"))
    sizes = pages.groupBy("page_host").agg(F.count("*").alias("host_pages"))
    template = (elements.groupBy("page_host", "code").agg(held.alias("n")).filter(F.col("n") >= min_pages)
                .join(sizes, "page_host").filter(F.col("n") >= F.col("host_pages") * min_share))
    # A host has few template elements: at most 1 / min_share times as many as an average page has elements.
    saved = new_work_dir(df.sparkSession, "page-templates")
    template.groupBy("page_host").agg(F.collect_list("code").alias("template_codes")).write.parquet(saved)
    templates = checked_broadcast(df.sparkSession.read.parquet(saved))

    def setup_text():
        def compute(pages: pa.Array, template: pa.Array):
            texts = []
            for page, codes in zip(pages.to_pylist(), template.to_pylist()):
                root = parse(page or "")
                if codes:
                    hash_subtrees(root)
                texts.append(main_text(root, set(codes or ())))
            return texts, [len(t) for t in texts]
        return compute

    return map_texts(pages.join(templates, "page_host", "left"), html, keep, "text string, n_chars long", setup_text, also=["template_codes"])
