"""Main text of web pages, by deducing the template that the pages of a host share.

A host's pages come from a template with slots that are filled per page. The template's
tokens give themselves away: they occur equally often on each page.

1. Every page becomes tokens: its elements, each named by its path from the root, and its
   blocks of text, each named by its words and the path they stand in.
2. *Occurrence vectors.* For each host and token, the counts on all pages form a vector. Its
   fingerprint is an order-free combination of one hash per page, so a host with a third of
   all pages is summed up in every partition before anything is shuffled. Repeated rows are
   one page.
3. *Equivalence classes.* Tokens of a host with the same vector form a class. A class is
   valid when it has enough elements and most of the host's pages; a story that a few pages
   carry in a layout of their own is no template. Blocks of text in a valid class are the
   template's own words: they go, whatever their elements' names, unless they stand in the
   article, whose text stays whole.
4. *Nesting.* The valid classes' elements, nested by their paths, are the template. Each
   block of text belongs to the slot of the innermost template element around it.
5. The text that varies in the slots is the page's main text, but for two further hints:
   slots that are mostly links, over all pages of the host, are menus, and names tell headers,
   footers, sidebars, notices, adverts, forms and comments.

Where the text outside of article elements outweighs the text inside, the story stands outside,
and the article elements are cards that point to other pages.

A page of nothing but the template's words, as when all pages of a host are copies, has no
slot that varies. It keeps what the hints leave.

Hosts with few pages show no vectors worth comparing; they take the template of all pages
together.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import scratch_path

#: A class is valid with this many tokens and pages, if those are more than half of the host's.
#: Hosts with fewer pages are pooled.
MIN_CLASS_TOKENS = 3
MIN_PAGES = 5

#: Below so many levels an element only counts as one of its own if its name marks furniture:
#: the paths of tags that are never closed would grow with the square of their number.
MAX_DEPTH = 100

#: A slot whose text is to a larger share inside links is a menu.
MAX_LINK_SHARE = 0.6

#: So many paths of menus, template texts or repeated pages are sent to all tasks at most (about
#: 100 bytes each).
BROADCAST_PATHS = 200_000

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|iframe|textarea|select|title|head)\b[^>]*+>.*?"
    r"(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[!?/][^>]*+>", re.S | re.I)
_NAMED = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_MAYBE_HIDDEN = re.compile(r"hidden|display", re.I)
_NO_DISPLAY = re.compile(r"(?:^|[;\s])display\s*:\s*none", re.I)
_DIGITS = re.compile(r"[0-9]+")

#: Elements without content, and elements that don't interrupt a block of text.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small "
    "span strike strong sub sup time tt u var wbr img".split())
#: A new element of the key ends an open element of the value.
ENDS = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"),
        "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
#: Elements that a paragraph cannot hold: they end it.
ENDS_P = frozenset(
    "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr "
    "main nav ol pre section table ul".split())

#: Elements and words of class, id and role names that mark page furniture.
FURNITURE = (
    "nav footer aside form button dialog menu navbar navigation breadcrumb breadcrumbs sidebar "
    "widget cookie cookies consent notice banner popup modal newsletter subscribe signup ad ads "
    "advert adverts advertisement advertising sponsor sponsored promo related recommended share "
    "sharing social comment comments disqus replies respond login search toolbar pagination "
    "complementary contentinfo gdpr alert").split()
#: These mark furniture only outside of the article: an article has a heading of its own.
HEADINGS = "header masthead topbar".split()
ARTICLE = "article main".split()
#: Ends the names of hidden elements; no class, id or role has it in a path.
HIDDEN = " hidden"


def _named(words: list[str]) -> re.Pattern:
    return re.compile(r"(?:^|[._\s-])(?:" + "|".join(words) + r")(?:$|[._\s-])")


_FURNITURE, _HEADINGS = _named(FURNITURE), _named(HEADINGS)
_ARTICLE = re.compile(rf"/(?:{'|'.join(ARTICLE)})(?=[/. ]|$)")


def is_hidden(attributes: str) -> bool:
    """By the attributes hidden and aria-hidden="true", or by a style that displays nothing."""
    for name, *values in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values)
        if (name == "hidden" or name == "aria-hidden" and value.strip().lower() == "true"
                or name == "style" and _NO_DISPLAY.search(value)):
            return True
    return False


@lru_cache(1 << 16)
def names_furniture(name: str, in_article: bool) -> bool:
    """Whether an element's own names say that it isn't part of the article."""
    return (name.endswith(HIDDEN) or bool(_FURNITURE.search(name))
            or not in_article and bool(_HEADINGS.search(name)))


def furniture_paths(blocks: list[tuple[str, str, int]]) -> set[str]:
    """The paths of a page's ``blocks`` that lie in an element named as furniture.

    Names of elements around the article say nothing about it, such as a body with the class
    has-sidebar. On a page without an article that holds for elements around most of the text."""
    chars: Counter = Counter()
    for path, text, _ in blocks:
        chars[path] += len(text)
    inner = {path: max((m.end() for m in _ARTICLE.finditer(path)), default=0) for path in chars}
    with_article = any(inner.values())
    around: Counter = Counter()
    for path, n in chars.items():
        if inner[path] or not with_article:
            # Up to the article itself, with its names.
            end = path.find("/", inner[path]) if inner[path] else len(path)
            parts = path[:end if end >= 0 else len(path)].split("/")
            for k in range(2, len(parts) + 1):
                around["/".join(parts[:k])] += n
    most = sum(n for path, n in chars.items() if inner[path] or not with_article) / 2
    out = set()
    for path in chars:
        own, in_article = "", False
        for name in path.split("/")[1:]:
            own += "/" + name
            if around[own] <= most and names_furniture(name, in_article):
                out.add(path)
                break
            in_article = in_article or bool(_ARTICLE.match("/" + name))
    return out


def read_page(html: str) -> tuple[Counter, list[tuple[str, str, int]]]:
    """(elements by path with their counts, blocks of text as (path, text, characters in links)).

    Follows browsers in broken markup as far as text goes: unclosed paragraphs and list items
    end where the next one begins, and stray end tags are ignored."""
    elements: Counter = Counter()
    blocks, stack = [], [""]
    tags: list[str] = ["#root"]
    text: list[str] = []
    links = in_link = at = 0

    def end_block() -> None:
        nonlocal links
        joined = " ".join(unescape("".join(text)).split())
        if joined:
            blocks.append((stack[-1], joined, min(links, len(joined))))
        text.clear()
        links = 0

    for m in _MARKUP.finditer(html):
        if m.start() > at:
            text.append(html[at:m.start()])
            links += in_link * (m.start() - at)
        at = m.end()
        tag = m[3]
        if tag is None:
            continue
        tag, closing = tag.lower(), bool(m[2])
        if tag == "a":
            in_link = int(not closing)
        if tag in INLINE:
            continue
        end_block()
        if closing:
            if tag in tags:
                cut = len(tags) - 1 - tags[::-1].index(tag)
                del tags[cut:], stack[cut:]
                in_link = 0
            continue
        ended = ENDS.get(tag, ("p",) if tag in ENDS_P else ())
        if tags[-1] in ended:
            if tag == "tr" and tags[-1] != "tr" and "tr" in tags:
                cut = len(tags) - 1 - tags[::-1].index("tr")
                del tags[cut:], stack[cut:]
            else:
                tags.pop(), stack.pop()
        attributes = m[4]
        name = tag
        if attributes:
            named = [f"{n[1] or n[2] or n[3]}" for n in _NAMED.findall(attributes)]
            name += "".join("." + ".".join(sorted(_DIGITS.sub("", v.lower()).split()))
                            for v in named)
            if _MAYBE_HIDDEN.search(attributes) and is_hidden(attributes):
                name += HIDDEN
        name = name.replace("/", "-")
        path = stack[-1]
        if len(stack) <= MAX_DEPTH or names_furniture(name, True) and name not in path:
            path = f"{path}/{name}"
        elements[path] += 1
        if tag not in VOID:
            tags.append(tag)
            stack.append(path)
    if at < len(html):
        text.append(html[at:])
    end_block()
    return elements, blocks


PAGE_SCHEMA = ("row long, page long, page_id long, url string, host string, "
               "elements array<struct<path: string, n: int>>, "
               "blocks array<struct<path: string, text: string, links: int, named: boolean, "
               "n: int>>")
PAGE_KEYS = ["row", "page", "page_id", "url", "host"]
_ELEMENTS = pa.list_(pa.struct([("path", pa.string()), ("n", pa.int32())]))
_BLOCKS = pa.list_(pa.struct([("path", pa.string()), ("text", pa.string()),
                              ("links", pa.int32()), ("named", pa.bool_()), ("n", pa.int32())]))


def judged_blocks(blocks: list[tuple[str, str, int]]) -> list[dict]:
    """The blocks as rows: ``named`` as furniture or not, and ``n``, how often the page has the
    block (0 for all but the first of equal ones)."""
    named, times = furniture_paths(blocks), Counter((path, text) for path, text, _ in blocks)
    return [{"path": path, "text": text, "links": links, "named": path in named,
             "n": times.pop((path, text), 0)} for path, text, links in blocks]


def read_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(0, batch.num_rows, 500):
            part = batch.slice(k, 500)
            pages = [read_page(html or "") for html in part.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([
                *map(part.column, PAGE_KEYS),
                pa.array([[{"path": p, "n": n} for p, n in e.items()] for e, _ in pages],
                         _ELEMENTS),
                pa.array([judged_blocks(b) for _, b in pages], _BLOCKS)],
                [*PAGE_KEYS, "elements", "blocks"])


def text_token(path: Column, text: Column) -> Column:
    return F.xxhash64(path, text)


def distinct_pages(read: DataFrame) -> DataFrame:
    """The first row of each page."""
    repeated = (read.groupBy("page").agg(F.min("row").alias("first"), F.count("*").alias("times"))
                .where("times > 1").select("page", "first"))
    if repeated.count() <= BROADCAST_PATHS:
        repeated = F.broadcast(repeated)
    return read.join(repeated, "page", "left").where("first IS NULL OR row = first").drop("first")


def valid_classes(read: DataFrame) -> DataFrame:
    """(host, paths, texts) of each valid class: its elements and its blocks of text.

    The host * stands for all pages together. As its tokens are on most pages, a host's classes
    are no larger than twice a page."""
    pages = distinct_pages(read)
    elements = pages.select("host", "page", F.inline("elements")).select(
        "host", "page", "path", F.lit(None).cast("long").alias("token"), "n")
    texts = (pages.select("host", "page", F.inline("blocks")).where("n > 0")
             .select("host", "page", F.lit(None).cast("string").alias("path"),
                     text_token(F.col("path"), F.col("text")).alias("token"), "n"))
    vectors = (elements.unionByName(texts).groupBy("host", "path", "token")
               .agg(F.expr("bit_xor(xxhash64(page, n))").alias("vector"),
                    F.count("*").alias("pages")))
    # Hosts are pooled by summing up their vectors: pages belong to one host each.
    pooled = (vectors.groupBy("path", "token").agg(F.expr("bit_xor(vector)").alias("vector"),
                                                   F.sum("pages").alias("pages"))
              .withColumn("host", F.lit("*")))
    sizes = (read.select("host", "page").distinct()
             .select(F.explode(F.array("host", F.lit("*"))).alias("host"))
             .groupBy("host").agg(F.count("*").alias("all_pages")))
    return (vectors.unionByName(pooled).where(F.col("pages") >= MIN_PAGES)
            .join(sizes, "host").where("2 * pages > all_pages")
            .groupBy("host", "vector", "pages")
            .agg(F.collect_list("path").alias("paths"), F.collect_list("token").alias("texts"))
            .where(F.size("paths") >= MIN_CLASS_TOKENS).select("host", "paths", "texts"))


def template_slots(read: DataFrame, valid: DataFrame) -> DataFrame:
    """(host, path, slot, links, chars) for every path with text: the template element whose
    slot it belongs to, and how much of the slot's text is in links."""
    # A template's elements are on most pages, so it is no larger than twice a page.
    template = (valid.select("host", F.explode("paths").alias("path"))
                .groupBy("host").agg(F.collect_list("path").alias("template")))
    texts = (read.select("host", F.inline("blocks")).groupBy("host", "path")
             .agg(F.sum(F.length("text")).alias("chars"), F.sum("links").alias("links")))
    general = template.where(F.col("host") == "*").first()
    around = F.filter(F.coalesce("template", F.array(*map(F.lit, general.template if general
                                                          else [""]))),
                      lambda t: F.startswith(F.concat("path", F.lit("/")), F.concat(t, F.lit("/"))))
    placed = (texts.join(template, "host", "left")
              .withColumn("slot", F.coalesce(F.array_max(F.transform(
                  around, lambda t: F.struct(F.length(t).alias("n"), t.alias("t"))))["t"],
                  F.lit(""))))
    slots = placed.groupBy("host", "slot").agg(F.sum("chars").alias("chars"),
                                               F.sum("links").alias("links"))
    return placed.select("host", "path", "slot").join(slots, ["host", "slot"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars for every row of ``pages`` (page_id, url, html).

    Blocks of text keep their page order, one a line, with character references decoded and
    white space turned into single spaces. Text that the host's template repeats on every page
    is left out. A NULL or empty page, or one without main text, has an empty text. When article
    elements hold most of a page's text, only text inside of them counts, and all of that.
    Repeated rows get equal texts and change no other page's."""
    spark = pages.sparkSession
    path = scratch_path(spark, "pages")
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)),
                      F.lit(""))
    (pages.select(F.monotonically_increasing_id().alias("row"),
                  F.xxhash64("page_id", "url", "html").alias("page"),
                  F.col("page_id").cast("long"), "url", host.alias("host"), "html")
     .mapInArrow(read_pages, PAGE_SCHEMA).write.parquet(path))
    read = spark.read.schema(PAGE_SCHEMA).parquet(path)
    valid_classes(read).write.parquet(f"{path}-classes")
    valid = spark.read.schema("host string, paths array<string>, texts array<long>").parquet(
        f"{path}-classes")
    in_article = F.rlike("path", F.lit(_ARTICLE.pattern))
    menu = (F.col("links") > F.col("chars") * MAX_LINK_SHARE) & ~in_article
    menus = (template_slots(read, valid).where(menu).groupBy("host")
             .agg(F.collect_set("path").alias("menus")))
    fixed = valid.groupBy("host").agg(F.flatten(F.collect_list("texts")).alias("fixed"))
    menus.join(fixed, "host", "full").write.parquet(f"{path}-verdicts")
    verdicts = spark.read.schema("host string, menus array<string>, fixed array<long>").parquet(
        f"{path}-verdicts")
    general = verdicts.where(F.col("host") == "*").select("fixed").first()
    # Few entries: every task gets them all and the texts stay where they are. Many: a join.
    n_entries = verdicts.agg(F.sum(F.size(F.coalesce("menus", F.array()))
                                   + F.size(F.coalesce("fixed", F.array())))).first()[0] or 0
    if n_entries <= BROADCAST_PATHS:
        verdicts = F.broadcast(verdicts)
    left = F.filter("blocks", lambda b: ~b["named"] & ~F.coalesce(
        F.array_contains("menus", b["path"]), F.lit(False)))
    everywhere = F.array(*map(F.lit, general.fixed if general else [])).cast("array<long>")
    article = F.lit(_ARTICLE.pattern)
    own = F.filter("left", lambda b: F.rlike(b["path"], article))
    varied = F.filter("left", lambda b: ~F.array_contains(
        "fixed", text_token(b["path"], b["text"])))
    outside = F.filter("varied", lambda b: ~F.rlike(b["path"], article))

    def chars(blocks: str) -> Column:
        return F.aggregate(blocks, F.lit(0), lambda n, b: n + F.length(b["text"]))

    return (read.select("page_id", "url", "host", "blocks").join(verdicts, "host", "left")
            .withColumn("fixed", F.coalesce("fixed", everywhere))
            .withColumn("left", left).withColumn("own", own)
            .withColumn("varied", varied).withColumn("outside", outside)
            .withColumn("text", F.array_join(F.transform(
                F.when(chars("outside") > chars("own"), F.col("outside"))
                .when(F.size("own") > 0, F.col("own")).otherwise(F.col("left")),
                lambda b: b["text"]), "\n"))
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))
