"""Main text of web pages by the maximum-scoring run of words and tags.

A page is read as one stream of words and tags. Words score above zero, tags
below; words in elements that hold no article text score below zero as well.
One linear scan finds the contiguous run with the highest total, which is the
article. The scores come from labelled pages: those whose author marked the
article with exactly one ``article`` or ``main`` element.
"""

from __future__ import annotations

import html
import math
import re
import sys
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.saved import saved

cloudpickle.register_pickle_by_value(sys.modules[__name__])

COMMON_KEYS = 5000  # most elements whose scores go to every task, those on most pages; all others are joined
SLIGHT = 0.01  # what any tag costs at least
STRONGEST = 6.0
MOST_ASIDE = 1.5  # most that one text outside articles costs; it is never returned, so an article may go on after it

TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>""",
    re.DOTALL,
)
NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
ABOUT_OTHERS = re.compile(r"(?<!\S)(?:has|with|no|without)-\S+")  # such a class says what lies inside or beside an element
RAW = {"script", "style", "template", "noscript", "textarea", "iframe", "svg", "title", "select", "object", "canvas"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
PARAGRAPHS = {"p", "h1", "h2", "h3", "h4", "h5", "h6"}  # a new one ends an open one
ARTICLE = {"article", "main"}
# Elements and class words that hold no article text by their meaning.
ASIDE_ELEMENTS = set("nav footer aside form header menu dialog button head".split())
ASIDE_WORDS = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer header login menu"
    " modal nav navbar navigation newsletter notice pagination popup promo related replies search share sharing sidebar signup social"
    " sponsor sponsored subscribe toolbar widget".split()
)
MOST_WORDS = 0.5  # an element with more of a page's words than this is not ruled out by its meaning alone
PRIOR_WORDS = 20  # such an element counts as if so many words outside articles had been seen in it


class Item(NamedTuple):
    """A tag, or a run of text with the keys of the elements around it."""

    tag: str
    text: str
    around: tuple[str, ...]


def element_key(name: str, attributes: str) -> str:
    """An element's name with the words of its class, id and role; digits and names like ``has-sidebar`` don't count."""
    found = " ".join(a or b or c for a, b, c in NAMES.findall(attributes)) if "=" in attributes else ""
    words = sorted(set(re.findall(r"[a-z]+", ABOUT_OTHERS.sub("", found.lower()))))
    return ".".join([name, *words])


def read_items(page: str) -> list[Item]:
    """The page as tags and texts; comments, scripts and other raw elements are left out."""
    items: list[Item] = []
    stack: list[tuple[str, str]] = []
    around: tuple[str, ...] = ()
    at = 0
    while at < len(page):
        tag = TAG.search(page, at)
        text = page[at : tag.start() if tag else len(page)]
        if text:
            items.append(Item("", text, around))
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or tag[5] or "").lower()
        if not name:
            continue
        if tag[1] or tag[4]:
            depth = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == name), None)
            if depth is not None:
                del stack[depth:]
        elif name in RAW:
            close = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.IGNORECASE).search(page, at)
            at = close.end() if close else len(page)
            continue
        else:
            if name in PARAGRAPHS and (open_at := next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] not in INLINE), None)) is not None and stack[open_at][0] in PARAGRAPHS:
                del stack[open_at:]
            if name not in VOID and not (tag[3] or tag[6] or "").endswith("/"):
                stack.append((name, element_key(name, tag[3] or tag[6] or "")))
        around = tuple(key for _, key in stack)
        items.append(Item(name, "", around))
    return items


def count_page(page: str) -> Counter:
    """(key, inside) -> words and ("<name>", inside) -> tags of a labelled page; empty for others.

    Outside the article, text counts for the outermost element that doesn't
    also hold the article. Tags in menus and the like don't count: links and
    lists would otherwise stand for text outside articles.
    """
    items = read_items(page)
    marks = [k for k, i in enumerate(items) if i.tag in ARTICLE and i.around and i.around[-1].split(".")[0] == i.tag and (k == 0 or len(items[k - 1].around) < len(i.around))]
    counts: Counter = Counter()
    if len(marks) != 1:
        return counts
    holders = items[marks[0]].around
    depth = len(holders)
    before: tuple[str, ...] = ()
    for item in items:
        inside = item.around[:depth] == holders
        within, before = max(item.around, before, key=len), item.around  # an end tag belongs to the element that it closes
        if item.tag:
            if inside or not any(map(prior_outside, within)):
                counts[f"<{item.tag}>", inside] += 1
            continue
        words = len(item.text.split())
        apart = next((k for k, (a, b) in enumerate(zip(item.around, holders)) if a != b), len(holders))
        for key in set(item.around[depth:]) if inside else item.around[apart : apart + 1]:
            counts[key, inside] += words
    return counts


def learn_counts(pages: DataFrame) -> DataFrame:
    """Uses of each tag and words of each element in the labelled pages of ``pages`` (html): key, inside, outside, pages."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        seen: Counter = Counter()
        for batch in batches:
            for page in batch.column("html"):
                found = count_page(page.as_py() or "")
                total.update(found)
                seen.update({key for key, _ in found})
        rows = [(key, total[key, True], total[key, False], n) for key, n in seen.items()]
        types = (pa.string(), pa.int64(), pa.int64(), pa.int64())
        yield pa.record_batch([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)], ["key", "inside", "outside", "pages"])

    counts = pages.select("html").mapInArrow(count, "key string, inside long, outside long, pages long").groupBy("key")
    return saved(counts.agg(*[F.sum(c).alias(c) for c in ("inside", "outside", "pages")]), "element-counts")


def learned_weight(key: str, inside: int, outside: int) -> float:
    """Log-odds of being inside an article."""
    return math.log((inside + 0.5 + prior_inside(key)) / (outside + 0.5 + prior_outside(key)))


def prior_outside(key: str) -> float:
    """Pseudo-count of words outside articles for elements that hold none by their meaning."""
    name, *words = key.split(".")
    return PRIOR_WORDS * (name in ASIDE_ELEMENTS or not ASIDE_WORDS.isdisjoint(words))


def prior_inside(key: str) -> float:
    """Pseudo-count of words inside articles for all other elements."""
    return 0.0 if prior_outside(key) else 1.0


def element_weights(items: list[Item], weights: dict[str, float]) -> dict[str, float]:
    """Learned score of the words of each element around ``items``, or the one that its meaning suggests."""
    held: Counter = Counter()
    for item in items:
        if item.text:
            words = len(item.text.split())
            held.update(dict.fromkeys({*item.around, ""}, words))
    found = {key: weights[key] if key in weights else learned_weight(key, 0, 0) for key in held}
    return {key: 0.0 if key not in weights and held[key] > MOST_WORDS * held[""] else found[key] for key in held}


def extract(page: str, weights: dict[str, float]) -> str:
    """Main text of one page: blocks joined by line feeds, white space runs as one space."""
    items = read_items(page)
    known: dict[tuple[str, ...], float] = {}
    elements = element_weights(items, weights)
    best, best_span, total, start = 0.0, (0, 0), 0.0, 0
    for k, item in enumerate(items):
        if item.tag in INLINE:
            continue  # part of the text around it
        if item.tag:
            total -= max(SLIGHT, min(STRONGEST, -weights.get(f"<{item.tag}>", 0.0)))
        else:
            if item.around not in known:
                known[item.around] = min([0.0, *(elements[key] for key in item.around if key.split(".")[0] not in ("html", "body"))])
            words = len(item.text.split())
            total += words if known[item.around] >= 0 else max(-MOST_ASIDE, words * known[item.around])
        if total <= 0:
            total, start = 0.0, k + 1
        elif total > best:
            best, best_span = total, (start, k + 1)
    blocks, parts = [], []
    for item in [*items[slice(*best_span)], Item("p", "", ())]:
        if not item.tag:
            if known[item.around] >= 0:
                parts.append(item.text)
        elif item.tag == "br":
            parts.append(" ")
        elif item.tag not in INLINE:
            blocks.append(" ".join(html.unescape("".join(parts)).split()))
            parts = []
    return "\n".join(filter(None, blocks))


def page_counts(pages: DataFrame, counts: DataFrame, common: dict[str, float]) -> DataFrame:
    """Counts of the elements of each page that are not in ``common``: name (SHA-256 of the page), learned."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, keys = [], []
            for name, page in zip(batch.column("name").to_pylist(), batch.column("html"), strict=True):
                items = read_items(page.as_py() or "")
                rare = {key for item in items for key in ([f"<{item.tag}>"] if item.tag else item.around)} - common.keys()
                names += [name] * len(rare)
                keys += rare
            yield pa.record_batch([pa.array(names, pa.string()), pa.array(keys, pa.string())], ["name", "key"])

    found = pages.select("name", "html").mapInArrow(find, "name string, key string").distinct()
    return found.join(counts, "key").groupBy("name").agg(F.collect_list(F.struct("key", "inside", "outside")).alias("learned"))


def extract_pages(pages: DataFrame, counts: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars for every row of ``pages`` (page_id, url, html).

    ``counts`` comes from :func:`learn_counts`. Null and empty pages, and
    pages without words, give an empty text. Repeated rows give equal rows;
    other columns are ignored.
    """
    top = counts.orderBy(F.desc("pages"), "key").limit(COMMON_KEYS + 1).collect()
    common = {r["key"]: learned_weight(r["key"], r["inside"], r["outside"]) for r in top[:COMMON_KEYS]}
    kind = pages.schema["page_id"].dataType.simpleString()
    pages = pages.select("page_id", "url", "html")
    if len(top) > COMMON_KEYS:
        pages = pages.withColumn("name", F.sha2("html", 256))
        pages = pages.join(page_counts(pages, counts, common), "name", "left").drop("name")
    else:
        pages = pages.withColumn("learned", F.lit(None).cast("array<struct<key:string,inside:bigint,outside:bigint>>"))

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page, learned in zip(batch.column("html"), batch.column("learned"), strict=True):
                own = {r["key"]: learned_weight(**r) for r in learned.as_py() or []}
                texts.append(extract(page.as_py() or "", common | own if own else common))
            yield pa.record_batch(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    return pages.mapInArrow(extract_batches, f"page_id {kind}, url string, text string, n_chars long")
