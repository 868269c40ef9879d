"""Main text of web pages by removal of site templates.

Menus, footers and notices are the parts of a page that its site repeats:

1. Each page is parsed into elements, and each element's source is hashed.
2. Spark counts, for each host, with how many different articles a hash occurs.
   Pages with equal text, menus and the like aside, are one article.
3. Elements that occur with many articles of their host are deleted with all
   that they hold.  An article's content is exempt: paragraphs, headings, lists
   and tables inside <article> or <main> stay however often a site repeats them.
4. What a site shows only once is recognised by its mark-up: navigation,
   forms, adverts, comments and the like, by element, role, class or id.

The text that remains, of the article where the page has one, is returned
block by block.
"""

from __future__ import annotations

import re
from html import unescape
from urllib.parse import urlsplit

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.llm.storage import saved
from reelframe.sources.tables import load

# An element is a template if so many of its host's articles come with it, and this share of them.
TEMPLATE_ARTICLES, TEMPLATE_SHARE = 5, 0.2
BROADCAST_ROWS = 200_000

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol li dl dt dd table thead tbody tfoot tr".split())
MAIN = frozenset(("article", "main"))
BLOCK = PROSE | MAIN | frozenset(
    "address body center details div fieldset figcaption figure html section summary".split())
# Parts of a table row; white space stands between them.
CELLS = frozenset(("td", "th"))
# Elements whose content is code or data, up to their own end tag.
RAW = frozenset("script style title textarea noscript template iframe svg object canvas select".split())
NOISE = frozenset("nav footer aside form menu dialog button head".split())
# A whole class name or id: one of these words, perhaps with the place before it and the kind of box behind it.
NOISE_NAME = re.compile(
    r"(?:^|\s)(?:(?:site|page|main|post|entry|left|right|top|bottom|primary|secondary|global|mobile|user)[_-]?)?"
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|menu|modal|nav|navbar|"
    r"navigation|newsletter|notices?|pagination|popup|promo\w*|related|repl(?:y|ies)|respond|share|sharing|sidebar|social|"
    r"sponsor\w*|subscribe|toolbar|widget)"
    r"(?:[_-]?(?:area|bar|block|box|buttons?|container|content|form|icons?|inner|items?|links?|list|menu|notice|posts?|"
    r"section|slot|thread|unit|wrap|wrapper|\d+))*(?=\s|$)", re.I)
NOISE_ROLE = frozenset("navigation banner contentinfo complementary search dialog alert menu menubar toolbar".split())
TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+|[^>]*)>|<[!?/][^>]*>|<[a-zA-Z!?/][^>]*\Z",
    re.S)
ATTRIBUTE = re.compile(r"([\w:-]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>\"']+)))?")
SPACE = re.compile(r"\s+")


class Element:
    __slots__ = ("tag", "start", "end", "children", "prose", "core", "noise", "heading", "paragraphs")

    def __init__(self, tag: str, start: int, noise: bool):
        self.tag, self.start, self.end, self.noise = tag, start, start, noise
        self.children: list = []       # elements, and (start, end) of text
        self.prose = tag in PROSE or tag in MAIN     # or holds such an element
        self.core = tag == "h1" or tag in MAIN       # or holds such an element
        self.heading = tag in ("h1", "main")         # or holds such an element
        self.paragraphs = 0                          # characters inside its p elements


def _lower(html: str) -> str:
    """``html`` in lower case with every character in its place; a few letters get longer in lower case."""
    lower = html.lower()
    return lower if len(lower) == len(html) else "".join(c.lower() if c.isascii() else c for c in html)


def _is_noise(tag: str, attributes: str, inside_main: bool) -> bool:
    if tag in NOISE or tag == "header" and not inside_main:
        return True
    if not attributes.strip(" /"):
        return False
    for name, *values in ATTRIBUTE.findall(attributes):
        value, name = "".join(values), name.lower()
        if (name in ("class", "id") and tag not in ("body", "html", "main") and NOISE_NAME.search(value)
                or name == "role" and value.lower() in NOISE_ROLE or name == "hidden"
                or name == "aria-hidden" and value.lower() == "true"
                or name == "style" and "display:none" in value.replace(" ", "").lower()):
            return True
    return False


def parse(html: str) -> Element:
    """The page's elements; inline mark-up is left out and text refers to its place in ``html``."""
    root = Element("#page", 0, False)
    stack, at, lower = [root], 0, None
    noisy: list[Element] = []

    def close(depth: int, end: int) -> None:
        while len(stack) > depth:
            done = stack.pop()
            done.end = end
            stack[-1].prose |= done.prose
            stack[-1].core |= done.core
            stack[-1].heading |= done.heading
            stack[-1].paragraphs += end - done.start if done.tag == "p" else done.paragraphs

    search = TAG.search
    while match := search(html, at):
        if match.start() > at:
            stack[-1].children.append((at, match.start()))
        at, tag = match.end(), (match[2] or "").lower()
        if not tag:
            continue
        if match[1]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    close(depth, at)
                    break
            continue
        if tag in RAW:
            if tag == "svg" and match[3].endswith("/"):
                continue
            lower = lower or _lower(html)
            end = lower.find("</" + tag, at)
            at = len(html) if end < 0 else end
            if end >= 0:
                close_at = html.find(">", at)
                at = len(html) if close_at < 0 else close_at + 1
            continue
        if tag in VOID or tag in CELLS:
            stack[-1].children.append(None)
            if tag in VOID:
                continue
        noise = _is_noise(tag, match[3], any(e.tag in MAIN for e in stack))
        if tag in BLOCK or tag == "header" or noise or stack[-1].noise:
            if tag in BLOCK and stack[-1].tag in ("p", "h1", "h2", "h3", "h4", "h5", "h6") or tag == "li" == stack[-1].tag:
                close(len(stack) - 1, match.start())
            element = Element(tag, match.start(), noise)
            if noise:
                noisy.append(element)
            stack[-1].children.append(element)
            stack.append(element)
    if at < len(html):
        stack[-1].children.append((at, len(html)))
    close(1, len(html))
    for element in noisy:
        # What holds most of the page's paragraphs, under its heading, is no noise, whatever its name.
        if (element.heading or element.tag == "form") and 2 * element.paragraphs > root.paragraphs:
            element.noise = False
    return root


def _elements(element: Element, inside_main: bool = False):
    """(element, whether it may be a template) for all below ``element``."""
    todo = [(element, inside_main)]
    while todo:
        element, inside = todo.pop()
        for child in element.children:
            if isinstance(child, Element):
                # What holds an article, or prose inside one, is no template.
                holds_main = child.prose if inside else child.core
                yield child, not holds_main
                if holds_main:
                    todo.append((child, inside or child.tag in MAIN))


def _hash(html: str, element: Element) -> int:
    return xxhash.xxh3_64_intdigest(html[element.start:element.end].encode("utf-8", "replace")) - (1 << 63)


def template_hashes(html: str, root: Element) -> list[int]:
    """Hashes of the page's elements that may be templates, the outermost only."""
    return sorted({_hash(html, e) for e, may_go in _elements(root) if may_go})


def extract(html: str, root: Element, templates: frozenset[int] = frozenset()) -> str:
    """The text of ``html``, parsed as ``root``, without the elements whose hashes are in ``templates``."""
    gone = {id(e) for e, may_go in _elements(root) if may_go and templates and _hash(html, e) in templates}
    # The outermost articles, if the page has any.
    mains, todo = [], [root]
    while todo:
        for child in reversed(todo.pop().children):
            if isinstance(child, Element) and not child.noise and id(child) not in gone:
                (mains if child.tag in MAIN else todo).append(child)
    blocks: list[str] = []
    piece: list[str] = []

    def flush() -> None:
        text = SPACE.sub(" ", unescape("".join(piece))).strip()
        if text:
            blocks.append(text)
        piece.clear()

    for main in sorted(mains, key=lambda e: e.start) or [root]:
        walk = [iter(main.children)]
        while walk:
            child = next(walk[-1], flush)
            if child is flush:
                flush()
                walk.pop()
            elif child is None:
                piece.append(" ")
            elif isinstance(child, tuple):
                piece.append(html[child[0]:child[1]])
            else:
                if child.tag in BLOCK or child.tag == "header":
                    flush()
                if not child.noise and id(child) not in gone:
                    walk.append(iter(child.children))
    return "\n\n".join(blocks)


def _host(url: str | None) -> str:
    try:
        return (urlsplit(url or "").hostname or "").lower()
    except ValueError:
        return ""


def _hashed(batches):
    for pdf in batches:
        hashes, articles = [], []
        for html in pdf.html:
            root = parse(html or "")
            hashes.append(template_hashes(html or "", root))
            articles.append(xxhash.xxh3_64_intdigest(extract(html or "", root).encode("utf-8", "replace")) - (1 << 63))
        yield pd.DataFrame({"key": pdf.key, "host": [_host(u) for u in pdf.url], "article": articles, "hashes": hashes})


def _extracted(batches):
    for pdf in batches:
        text = [extract(h or "", parse(h or ""), frozenset() if t is None else frozenset(t)) for h, t in zip(pdf.html, pdf.templates)]
        yield pd.DataFrame({"page_id": pdf.page_id, "url": pdf.url, "text": text})


def main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for each row of ``pages`` (page_id, url, html).

    Blocks are joined by an empty line.  A page without text, or without
    html, gives an empty one.  Pages whose url has no host count as one site.
    Repeated rows give repeated results, and count once for their site.
    """
    id_type = pages.schema["page_id"].dataType
    # Ids travel as text, since a batch with a null would turn longs into floats.
    pages = pages.select(F.col("page_id").cast("string"), "url", "html", F.xxhash64("url", "html").alias("key"))
    hashed = saved(pages.mapInPandas(_hashed, "key long, host string, article long, hashes array<long>"), "elements")
    per_host = hashed.groupBy("host").agg(F.countDistinct("article").alias("articles"))
    each = hashed.select("key", "host", "article", F.explode("hashes").alias("hash"))
    templates = (each.groupBy("host", "hash").agg(F.countDistinct("article").alias("n")).filter(F.col("n") >= TEMPLATE_ARTICLES)
                 .join(per_host, "host").filter(F.col("n") >= F.col("articles") * TEMPLATE_SHARE).select("host", "hash"))
    found = saved(each.join(templates, ["host", "hash"]).groupBy("key").agg(F.collect_set("hash").alias("templates")), "templates")
    # A small table goes to the pages; a large one meets them in a shuffle.
    found = F.broadcast(found) if found.count() <= BROADCAST_ROWS else found
    texts = pages.join(found, "key", "left").mapInPandas(_extracted, "page_id string, url string, text string")
    return texts.withColumn("page_id", F.col("page_id").cast(id_type))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's main text and its length in characters."""
    return main_text(load(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
