"""Extract the main text of web pages with templates deduced from each host's pages.

Elements and texts of a page are tokens. Tokens that occur equally often on
every page of a host share an occurrence vector and form a class. Copies of a
page count as one page, since what they repeat is their article. A class
that holds elements and spans enough pages is part of the host's template,
which nests by the elements' paths: its texts are fixed wording, and the
element through which most varying text flows is the slot for the article.
Elements that HTML or their names declare as menus, forms, adverts, comments
and the like are left out on every page, also on hosts with few pages. Names
are only hints: an element around an article or most of the text stays.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mandiflow.llm.tables import read, stored
from mandiflow.operators.joins import bounded_broadcast
from mandiflow.session import ship_package

#: A class belongs to the template if it spans this many pages, and this share of its host's.
LEAST_PAGES = 8
LEAST_SHARE = 0.3
#: The slot is narrowed to an inner element while that holds this share of the varying text.
SLOT_SHARE = 0.7
#: Pages are copies if they share the longest texts that make up this share of each.
COPY_SHARE = 0.9

TEXTS = "page_id long, url string, text string, n_chars long"

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|iframe|textarea|select|object|svg|canvas|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|</?[a-zA-Z!?][^>]*>", re.S | re.I)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

_HEADING = re.compile(r"/h[1-6](?:\.[^/]*)?$")

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup "
                    "time tt u var wbr br img".split())
_CONTAINER = frozenset("body div section article main td center".split())
_LEFT_OUT = frozenset("head nav footer aside button menu dialog".split())
#: Words in a class, id or role that hint at something other than the article.
_LEFT_OUT_NAMES = frozenset(
    "ad ads advert adverts advertisement banner sponsor sponsored promo cookie cookies consent notice alert sidebar menu nav navbar navigation "
    "breadcrumb breadcrumbs comment comments reply replies share social related newsletter subscribe popup modal footer masthead pagination "
    "copyright disclaimer widget".split())
_COMMENT_NAMES = frozenset("comment comments reply replies".split())


class Block(NamedTuple):
    path: tuple[str, ...]  # the containers around it, from the outermost
    text: str
    element: str  # the path of all elements around it


def _hinted(name: str, attributes: str) -> tuple[bool, bool]:
    """Whether an element's name, class, id or role hints that it is not the article, and whether it is called comments outright."""
    if name in ("html", "body", "main") or "=" not in attributes:
        return name == "form", False
    names = {w for m in _NAMED.finditer(attributes) for w in (m[1] or m[2] or m[3] or "").lower().split()}
    words = {w for n in names for w in re.split(r"[^a-z]+", n)}
    hinted = name == "form" or not words.isdisjoint(_COMMENT_NAMES if name == "article" else _LEFT_OUT_NAMES)
    return hinted, not names.isdisjoint(_COMMENT_NAMES)


def page_blocks(html: str) -> tuple[list[Block], Counter]:
    """The text blocks of a page outside the elements to leave out, and how often each element path occurs.

    An element with a hinting name is left out unless it is around an article
    or main element, or holds most text of the page or of its articles.
    Comments often outgrow the article, so their length does not count.
    """
    blocks: list[tuple[Block, list[int], bool]] = []  # with the hinted elements around it, and whether it is in an article
    paths: Counter = Counter()
    stack: list[tuple[str, str, int]] = []  # open elements: name, name with class, and number if hinted, else -1
    hidden: list[int] = []  # depths at which left-out elements began
    comments: list[bool] = []  # of each hinted element
    shown: set[int] = set()  # hinted elements that stay
    parts: list[str] = []
    at = 0

    def flush() -> None:
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            block = Block(tuple(label for name, label, _ in stack if name in _CONTAINER), text, "/".join(label for _, label, _ in stack))
            blocks.append((block, [h for *_, h in stack if h >= 0], any(name == "article" and h < 0 for name, _, h in stack)))

    for m in _MARKUP.finditer(html):
        if not hidden:
            parts.append(html[at : m.start()])
        at = m.end()
        name = (m[3] or "").lower()
        if not name:
            continue
        if name in _INLINE:
            if name == "br" and not hidden:
                parts.append(" ")
            continue
        if not hidden:
            flush()
        if m[2]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            if depth is not None:
                del stack[depth:]
        elif name == "body":
            stack = [(name, name, -1)]
            hidden.clear()
        elif name not in _VOID:
            if stack and stack[-1][0] == name and name in ("p", "li", "dt", "dd", "tr", "td", "th", "option"):
                stack.pop()
                while hidden and hidden[-1] > len(stack):
                    hidden.pop()
            named = _NAMED.search(m[4]) if m[4] else None
            label = f"{name}.{next(filter(None, named.groups()), '')}".replace("/", "|") if named else name
            hinted, comment = (False, False) if hidden else _hinted(name, m[4])
            if hinted:
                comments.append(comment)
            elif name in ("article", "main") and not hidden:
                shown.update(h for *_, h in stack if h >= 0)
            outside = name == "header" and not any(n in ("article", "main") for n, *_ in stack)
            stack.append((name, label, len(comments) - 1 if hinted else -1))
            paths["/".join(label for _, label, _ in stack)] += 1
            if not hidden and (name in _LEFT_OUT or outside):
                hidden.append(len(stack))
        while hidden and hidden[-1] > len(stack):
            hidden.pop()
    if not hidden:
        parts.append(html[at:])
        flush()
    if comments:
        rest = [b for b in blocks if not any(comments[h] and h not in shown for h in b[1])]
        for scope in (rest, [b for b in rest if b[2]]):
            held: Counter = Counter()
            for block, around, _ in scope:
                held.update(dict.fromkeys(around, len(block.text)))
            total = sum(len(block.text) for block, *_ in scope)
            shown.update(h for h, chars in held.items() if 2 * chars > total)
    return [block for block, around, _ in blocks if shown.issuperset(around)], paths


def _text_key(text: str) -> int:
    return int(np.frombuffer(hashlib.blake2b(text.encode(), digest_size=8).digest(), np.int64)[0])


def _content(blocks: list[Block]) -> int:
    """A hash of a page's longest texts, which copies share even if a date or a counter differs."""
    left = COPY_SHARE * sum(len(b.text) for b in blocks)
    longest = []
    for text in sorted((b.text for b in blocks), key=lambda t: (-len(t), t)):
        if left <= 0:
            break
        longest.append(text)
        left -= len(text)
    return _text_key("\n".join(longest))


def _host() -> Column:
    return F.lower(F.coalesce(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit("")))


_TOKENS = "host string, kind string, path string, key long, content long, count long, chars long"
_TOKEN_TYPES = [pa.string()] * 3 + [pa.int64()] * 4


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page's distinct tokens: its paths (key 0), containers with the text in them, texts, and the texts' places, with the page's content and their count."""
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            rows = []
            for host, html in zip(*(c.to_pylist() for c in batch.slice(at, 256).columns), strict=True):
                blocks, paths = page_blocks(html or "")
                page = _content(blocks)
                flow: Counter = Counter()
                for b in blocks:
                    for depth in range(1, len(b.path) + 1):
                        flow["/".join(b.path[:depth])] += len(b.text)
                rows.append((host, "page", "", 0, page, 1, 0))
                rows += [(host, "element", path, 0, page, n, 0) for path, n in paths.items()]
                rows += [(host, "flow", path, 0, page, 1, chars) for path, chars in flow.items()]
                texts = [(_text_key(b.text), b.element, len(b.text)) for b in blocks]
                rows += [(host, "text", "", key, page, n, 0) for key, n in Counter(key for key, *_ in texts).items()]
                rows += [(host, "place", path, key, page, n, n * chars) for (key, path, chars), n in Counter(texts).items()]
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), _TOKEN_TYPES, strict=True)],
                                             names=["host", "kind", "path", "key", "content", "count", "chars"])


def deduce_templates(pages: DataFrame) -> DataFrame:
    """``host, slot, fixed, framed`` for hosts with enough different pages.

    These are the path of the article's element, the keys of the fixed texts,
    and of those among them whose elements never hold a text that varies.
    """
    ship_package(pages.sparkSession)
    tokens = stored(pages.select(_host().alias("host"), "html").mapInArrow(_tokens, _TOKENS)
                    .groupBy("host", "kind", "path", "key", "content").agg(F.max("count").alias("count"), F.max("chars").alias("chars"))
                    .groupBy("host", "kind", "path", "key")
                    .agg(F.bit_xor(F.xxhash64("content", "count")).alias("vector"), F.count("*").alias("n"), F.sum("chars").alias("chars")),
                    "templates")
    hosts = tokens.where("kind = 'page'").select("host", F.col("n").alias("pages")).where(F.col("pages") >= LEAST_PAGES)
    common = tokens.join(bounded_broadcast(hosts), "host").where((F.col("n") >= LEAST_PAGES) & (F.col("n") >= LEAST_SHARE * F.col("pages")))
    classes = common.where("kind in ('element', 'text')").groupBy("host", "vector", "n").agg(
        F.max(F.col("kind") == "element").alias("valid"), F.collect_list(F.when(F.col("kind") == "text", F.col("key"))).alias("keys"))
    keys = stored(classes.where("valid").select("host", F.explode("keys").alias("key")), "templates")
    places = tokens.where("kind = 'place'").join(bounded_broadcast(keys.withColumn("fixed", F.lit(True))), ["host", "key"], "left")
    frames = places.groupBy("host", "path").agg(F.count("*").alias("texts"), F.count("fixed").alias("fixed"), F.max("n").alias("n")).where(
        (F.col("texts") == F.col("fixed")) & (F.col("n") >= LEAST_PAGES)).select("host", "path", F.lit(True).alias("frame"))
    places = stored(places.where("fixed").join(frames, ["host", "path"], "left").select("host", "path", "key", "chars", "frame"), "templates")
    fixed = (places.groupBy("host", "key").agg((F.count("*") == F.count("frame")).alias("framed")).groupBy("host")
             .agg(F.collect_list("key").alias("fixed"), F.collect_list(F.when(F.col("framed"), F.col("key"))).alias("framed")))
    # the text that varies in a container is all its text without the fixed ones
    steps = F.filter(F.split("path", "/"), lambda label: F.substring_index(label, ".", 1).isin(*_CONTAINER))
    places = places.select("host", "chars", steps.alias("steps")).where(F.size("steps") > 0)
    around = F.transform(F.sequence(F.lit(1), F.size("steps")), lambda n: F.array_join(F.slice("steps", 1, n), "/"))
    still = places.select("host", F.explode(around).alias("path"), "chars").groupBy("host", "path").agg(F.sum("chars").alias("still"))
    flows = (common.where("kind = 'flow'").join(still, ["host", "path"], "left")
             .select("host", "path", (F.col("chars") - F.coalesce("still", F.lit(0))).alias("chars")).where("chars > 0"))
    most = flows.groupBy("host").agg(F.max("chars").alias("most"))
    slot = flows.join(most, "host").where(F.col("chars") >= SLOT_SHARE * F.col("most")).groupBy("host").agg(
        F.max_by("path", F.struct(F.size(F.split("path", "/")), "chars", "path")).alias("slot"))
    return stored(slot.join(fixed, "host", "full"), "templates")


def _declared(label: str) -> bool:
    return label.split(".")[0] in ("article", "main")


def article_text(html: str, slot: str | None = None, fixed: frozenset[int] = frozenset(), framed: frozenset[int] = frozenset()) -> str:
    """The article of one page, block by block, without the template's fixed texts.

    It is what lies in the template's slot; a slot inside an article or main
    element stands for all of that element, and one around such elements for
    them. If the page has more than twice as much text in article and main
    elements elsewhere, it is laid out otherwise, and these are taken. Without
    a slot it is all in article or main elements, or else on the page.

    Authors repeat headings and phrases too. So in article and main elements
    only ``framed`` texts are removed, and only where they stand around the
    varying text: between varying texts they are headings, as is an ``h1`` to
    ``h6`` before the first of them.
    """
    blocks, _ = page_blocks(html)
    declared = [b for b in blocks if any(map(_declared, b.path))]
    chosen = declared or blocks
    if slot:
        within = tuple(slot.split("/"))
        within = within[: next((i + 1 for i, label in enumerate(within) if _declared(label)), None)]
        inside = [b for b in blocks if b.path[: len(within)] == within]
        inside = [b for b in inside if any(map(_declared, b.path))] or inside
        if inside and 2 * sum(len(b.text) for b in inside) >= sum(len(b.text) for b in declared):
            chosen = inside
    keys = [_text_key(b.text) for b in chosen]
    varying = [i for i, key in enumerate(keys) if key not in fixed]
    first, last = (varying[0], varying[-1]) if varying else (len(keys), -1)
    kept = []
    for i, (block, key) in enumerate(zip(chosen, keys, strict=True)):
        if any(map(_declared, block.path)):
            heading = i < last and (i > first or _HEADING.search(block.element))
            gone = key in framed and not heading
        else:
            gone = key in fixed
        if not gone:
            kept.append(block.text)
    return "\n".join(kept)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages(page_id, url, html)``.

    A null page gives an empty text; pages without a usable address share a
    host of their own; repeated rows come back as often.
    """
    templates = bounded_broadcast(deduce_templates(pages))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [article_text(html or "", slot, frozenset(fixed or ()), frozenset(framed or ()))
                         for html, slot, fixed, framed in zip(*(part.column(i).to_pylist() for i in (2, 3, 4, 5)), strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string()),
                                                  pa.array(list(map(len, texts)), pa.int64())], names=["page_id", "url", "text", "n_chars"])

    return (pages.select(F.col("page_id").cast("long"), "url", "html", _host().alias("host")).join(templates, "host", "left")
            .select("page_id", "url", "html", "slot", "fixed", "framed").mapInArrow(extract, TEXTS))


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_pages(read(spark, tables_dir, "pages"))
