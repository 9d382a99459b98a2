"""Extract the main text of web pages by deducing each host's template.

Elements and text blocks are tokens. Those that occur equally often on every
page of a host share an occurrence vector and form an equivalence class. A
class with enough tokens and pages belongs to the template; a host with several
layouts has classes for each. Classes nest by the elements around them, and the
elements whose text varies from page to page are the template's slots. Roles
that markup states (articles, menus, footers, adverts and so on) count first.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.lake import stored
from leadflow.llm.tables import pages
from leadflow.llm.url_filter import host_of

#: A class has so many tokens at least, on so many pages and on this share of the host's pages.
LEAST_TOKENS, LEAST_PAGES, LEAST_SHARE = 2, 10, 0.01
#: An element is a slot if it holds so many texts of its own for each page that has it.
VARYING = 0.1

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)>""", re.S)
ATTRIBUTE = re.compile(r"""([a-zA-Z-]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
#: Longer numbers in names tell elements of one kind apart, not kinds.
NUMBER = re.compile(r"[0-9]{2,}")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not text of the page.
UNREAD = frozenset("script style noscript template iframe object svg math canvas audio video textarea select head title".split())
#: Content up to their own end tag is not markup.
RAW = frozenset("script style textarea title iframe noscript".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
#: Elements that close an open one of these kinds.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Elements and words in class, id or role that mark what isn't the article.
ASIDE_TAGS = frozenset("nav footer aside form button menu dialog".split())
ASIDE_WORDS = frozenset("""ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies disqus footer form menu modal nav navbar navigation newsletter notice notification pager pagination popup
    promo promoted promotion recommended related replies respond search share sharing sidebar signup social sponsor sponsored subscribe
    subscription toolbar widget""".split())
#: Also these, unless they stand inside an article.
HEAD_WORDS = frozenset("header masthead".split())


class Block(NamedTuple):
    text: str
    path: str          # elements around it, with their classes
    element: int       # number of the innermost of them on the page
    article: int       # 2 in an article element, 1 in a main element, else 0
    linked: int        # characters inside links

    @property
    def plain(self) -> bool:
        """Whether most of the text is outside links."""
        return len(self.text) > 2 * self.linked


def _attributes(text: str) -> dict[str, str]:
    return {m[1].lower(): (m[2] or "").strip("\"'") for m in ATTRIBUTE.finditer(text)}


def _set_aside(tag: str, attributes: dict[str, str], article: int) -> bool:
    """Whether an element holds something other than the article."""
    if tag in UNREAD or tag in ASIDE_TAGS or (tag == "header" and not article) or "hidden" in attributes:
        return True
    if tag in ("html", "body", "article", "main") or not attributes:
        return False
    if re.search(r"display\s*:\s*none", attributes.get("style", "")):
        return True
    for name in f"{attributes.get('class', '')} {attributes.get('id', '')} {attributes.get('role', '')}".split():
        words = set(re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1-\2", name).lower()))
        if words & ASIDE_WORDS and not words & {"has", "with", "no", "without"} or words & HEAD_WORDS and not article:
            return True
    return False


def blocks_of(page: str) -> Iterator[Block]:
    """Text blocks of a page in order, without those that markup sets aside.

    Missing and crossed end tags are taken as browsers take them: a block
    closes an open paragraph, and an end tag closes what it contains.
    """
    stack: list[tuple[str, str, int, int, bool]] = [("", "", 0, 0, False)]  # tag, path, number, article, set aside
    text: list[str] = []
    linked = at = elements = 0
    in_link = False

    def block() -> Iterator[Block]:
        nonlocal linked
        if text:
            if words := " ".join(html.unescape("".join(text)).split()):
                yield Block(words, *stack[-1][1:4], linked)
            text.clear()
        linked = 0

    while m := MARKUP.search(page, at):
        if m.start() > at and not stack[-1][4]:
            text.append(page[at:m.start()])
            linked += in_link and m.start() - at
        at = m.end()
        tag = (m[2] or "").lower()
        if not tag:
            continue
        if m[1]:
            if tag == "a":
                in_link = False
            place = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if tag not in INLINE:
                yield from block()
            if place:
                del stack[place:]
            continue
        if tag in VOID:
            if tag in ("br", "hr"):
                text.append(" ")
            continue
        closed = m[3].endswith("/") and tag not in ("p", "div")
        if tag in RAW:
            end = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        own = _attributes(m[3])
        if tag in INLINE:
            in_link = in_link or tag == "a"
            if stack[-1][4] or own and _set_aside(tag, own, stack[-1][3]):
                stack.append((tag, *stack[-1][1:4], True))
            continue
        yield from block()
        while stack[-1][0] == "p" or stack[-1][0] in INLINE or stack[-1][0] in CLOSES.get(tag, ()):
            stack.pop()
        if closed:
            continue
        _, path, number, article, aside = stack[-1]
        role = own.get("role", "")
        article = max(article, 2 if tag == "article" else 1 if tag == "main" or role == "main" else 0)
        if tag != "p":
            elements += 1
            name = ".".join([tag, *sorted(own.get("class", "").split())[:2]]) + (f"#{own['id']}" if "id" in own else "")
            path, number = f"{path}/{NUMBER.sub('0', name)}", elements
        stack.append((tag, path, number, article, aside or _set_aside(tag, own, article)))
    if at < len(page) and not stack[-1][4]:
        text.append(page[at:])
    yield from block()


def _mark(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


@lru_cache(maxsize=50_000)
def element_marks(path: str) -> tuple[int, ...]:
    """Hashes of an element's path and of those around it, the innermost first; the page's body comes last."""
    names = [name for name in path.split("/")[1:] if name != "html" and not name.startswith("body")]
    return tuple(_mark("/".join(names[:n])) for n in range(len(names), -1, -1))


def _tokens(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per page and token, with how often it occurs there. A text's token
    has its element and its hash, an element's only itself."""
    for part in parts:
        for at in range(0, part.num_rows, 500):
            rows: list[tuple[int, int, int | None, bool, int]] = []
            for i, page in enumerate(part.column("html").slice(at, 500).to_pylist()):
                blocks = [(element_marks(b.path)[0], b) for b in blocks_of(page or "")]
                count = Counter((element, None, False) for element, _ in {(element, b.element) for element, b in blocks})
                count.update((element, _mark(b.text), b.plain) for element, b in blocks)
                rows += [(at + i, *token, n) for token, n in count.items()]
            if rows:
                place, element, text, plain, n = zip(*rows)
                yield pa.RecordBatch.from_arrays([part.column("host").take(pa.array(place)), part.column("page").take(pa.array(place)),
                                                  pa.array(element, pa.int64()), pa.array(text, pa.int64()), pa.array(plain), pa.array(n, pa.int64())],
                                                 ["host", "page", "element", "text", "plain", "n"])


def host_templates(paged: DataFrame) -> DataFrame:
    """(host, fixed, slots) from (host, page, html): hashes of the elements of the host's template.

    A token's occurrence vector is kept as a sum of hashes of (page, count), so
    equal vectors are found by grouping. ``slots`` are the elements of valid
    classes whose text varies, ``fixed`` the others. As a class needs a share
    of the host's pages, a template is small however many pages there are.
    """
    sizes = paged.groupBy("host").agg(F.count(F.lit(1)).alias("pages")).where(F.col("pages") >= LEAST_PAGES)
    tokens = paged.mapInArrow(_tokens, "host string, page long, element long, text long, plain boolean, n long")
    seen = stored(tokens.groupBy("host", "element", "text", "plain").agg(
        F.count(F.lit(1)).alias("on_pages"), F.expr("bit_xor(xxhash64(page, n))").alias("vector")), "pages-tokens")
    common = stored(seen.where(F.col("on_pages") >= LEAST_PAGES).join(sizes, "host").where(F.col("on_pages") >= LEAST_SHARE * F.col("pages")),
                    "pages-common")
    valid = common.groupBy("host", "vector", "on_pages").agg(F.count(F.lit(1)).alias("tokens")).where(F.col("tokens") >= LEAST_TOKENS)
    classed = stored(common.join(valid, ["host", "vector", "on_pages"]), "pages-classes")

    def texts(rows: DataFrame, name: str) -> DataFrame:
        return rows.where("text IS NOT NULL AND plain").groupBy("host", "element").agg(F.count(F.lit(1)).alias(name))

    varying = F.coalesce("all_texts", F.lit(0)) - F.coalesce("class_texts", F.lit(0))
    elements = (classed.where("text IS NULL").join(texts(seen, "all_texts"), ["host", "element"], "left")
                       .join(texts(classed, "class_texts"), ["host", "element"], "left")
                       .withColumn("slot", varying >= VARYING * F.col("on_pages")))
    return stored(elements.groupBy("host").agg(F.expr("collect_list(element) FILTER (WHERE NOT slot)").alias("fixed"),
                                               F.expr("collect_list(element) FILTER (WHERE slot)").alias("slots")), "pages-templates")


def main_text(page: str, fixed: frozenset[int] = frozenset(), slots: frozenset[int] = frozenset()) -> str:
    """The article's blocks, joined by a space.

    What markup states to be the article is kept whole. Elsewhere a block is
    kept if it stands in a slot, at any depth, or if its element isn't part of
    the template and it isn't a list of links. Where no slot has text, all
    blocks that markup doesn't set aside are kept.
    """
    found = list(blocks_of(page))
    level = max((b.article for b in found), default=0)
    kept = [b for b in found if b.article == level]
    if not level and slots:
        def in_slot(b: Block) -> bool:
            element, *around = element_marks(b.path)
            return element in slots or not slots.isdisjoint(around[:-1]) or (element not in fixed and b.plain)
        kept = [b for b in kept if in_slot(b)] or kept
    return " ".join(b.text for b in kept)


def _extracted(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in parts:
        for at in range(0, part.num_rows, 500):
            rows = part.slice(at, 500)
            texts = [main_text(page or "", frozenset(fixed or ()), frozenset(slots or ())) for page, fixed, slots in
                     zip(*(rows.column(c).to_pylist() for c in ("html", "fixed", "slots")))]
            yield pa.RecordBatch.from_arrays([rows.column("page_id"), rows.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                             ["page_id", "url", "text", "n_chars"])


def extract_text(pages: DataFrame, host: Column | None = None) -> DataFrame:
    """page_id, url, text and n_chars (code points) of the article on every page (page_id, url, html).

    White space inside a block becomes one space, and so does the border
    between blocks. A null or empty page has an empty text. Repeated rows give
    repeated results, other columns are left out, and pages of any length are
    read whole. ``host`` tells which pages share a template, by default the
    host of the url; a host with fewer than ten pages has none.
    """
    own = pages.select("page_id", "url", "html", (host_of(F.col("url")) if host is None else host).alias("host"))
    templates = host_templates(own.select("host", F.xxhash64("page_id", "url").alias("page"), "html"))
    return own.join(templates, "host", "left").select("page_id", "url", "html", "fixed", "slots") \
              .mapInArrow(_extracted, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(pages(spark, root))
