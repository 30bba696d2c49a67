"""Main text of web pages as the maximum-scoring run of words and tags.

A page is a sequence of words and tags. A word scores by the element it stands
in, a tag by its name and first class; elements that hold main text score
positive, others negative. One linear scan finds the contiguous run with the
highest sum, and what stands in negative elements inside it (adverts, forms) goes.
Since it goes anyway, it costs nothing inside an article. On pages that name no
article, a stretch of it costs at most ``CUT_COST`` words, and a tag always costs
less than a word, so only shorter texts beside it can be lost.

The weights come from labelled pages: pages whose markup names their article.
They are log odds of an element inside against outside of it, fitted on at most
``TRAINING_PAGES`` pages. Headers, promotions and links to share count as outside,
unless these pages show them inside. Elements whose tag or any class name stands for
menus, sidebars, footers, notices, adverts, forms or comments are never main text,
not even inside an article.

Scripts, styles, comments and the head never count. Character references are
decoded, white space inside a block becomes one space, and blocks are joined by a
line feed. Null or empty pages, and pages without words, have an empty text.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanlens.llm.common import small_batches

TRAINING_PAGES = 2000
TAG_COST = 0.25
CUT_COST = 5.0
ARTICLE_TAGS = frozenset({"article", "main"})
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split())
#: Never main text, wherever they stand.
CUT_TAGS = frozenset("nav aside footer form button select menu dialog iframe".split())
CUT_CLASSES = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies "
    "footer form login menu modal nav navbar navigation newsletter notice popup search sidebar subscribe".split())
#: These also count as one part of a longer class name, like ``site-footer``.
CUT_PARTS = frozenset("advert advertisement sponsored breadcrumb breadcrumbs comment comments cookie cookies footer navbar newsletter sidebar".split())
#: Main text only where the labelled pages show it.
OUTSIDE_TAGS = frozenset("header fieldset".split())
OUTSIDE_CLASSES = frozenset("header promo related share sharing social widget".split())
#: Elsewhere an id is mostly the anchor of a heading or section.
NAMED_BY_ID = frozenset("div ul ol table".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose start closes an open element of the same kind.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|head|template|noscript|textarea|svg|title)\b[^<>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:\"[^\"]*\"|'[^']*'|[^<>\"'])*)>|<[!?][^<>]*>|[^<]+|<", re.S | re.I)
_NAMES = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)


def _named(tag: str, attributes: str) -> str:
    """The element with the name that tells most: one that stands for menus, comments and the like, or else its first."""
    names = [n for kind, *values in _NAMES.findall(attributes) if kind.lower() != "id" or tag in NAMED_BY_ID for n in "".join(values).lower().split()]
    for name in names:
        telling = name if name in CUT_CLASSES else next((part for part in re.split("[-_]+", name) if part in CUT_PARTS), None)
        if telling:
            return f"{tag}.{telling}"
    return f"{tag}.{names[0]}" if names else tag


def events(page: str, weights: dict[str, float]) -> Iterator[tuple[str, str, str, bool]]:
    """(kind, element, text, inside an article): kind ``text``, ``inline`` or ``tag``; element is the nearest block, named
    with its class, and after a slash where it ends."""
    stack: list[tuple[str, str]] = []
    article = 0
    for token in _TOKEN.finditer(page):
        closes, tag, attributes = token.group(2), token.group(3), token.group(4)
        if tag is None:
            raw = token.group()
            if token.group(1) is None and not raw.startswith(("<!", "<?")):
                yield "text", stack[-1][1] if stack else "", raw, article > 0
            continue
        tag = tag.lower()
        if tag in INLINE:
            yield "inline", tag, " " if tag == "br" else "", article > 0
            continue
        if closes:
            at = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            element = tag
            if at is not None:
                element = stack[at][1]
                article -= sum(t in ARTICLE_TAGS for t, _ in stack[at:])
                del stack[at:]
            yield "tag", "/" + element, "", article > 0
            continue
        if tag in SELF_CLOSING and stack and stack[-1][0] == tag:
            stack.pop()
        element = _named(tag, attributes) if attributes else tag
        # A plain block inside a menu or an advert is part of it.
        if stack and tag not in ARTICLE_TAGS and _outside(stack[-1][1], weights):
            element = stack[-1][1]
        if tag not in VOID:
            stack.append((tag, element))
            article += tag in ARTICLE_TAGS
        yield "tag", element, "", article > 0


def _outside(element: str, weights: dict[str, float]) -> bool:
    tag, _, name = element.partition(".")
    if tag in CUT_TAGS or name in CUT_CLASSES:
        return True
    return (tag in OUTSIDE_TAGS or name in OUTSIDE_CLASSES) and weights.get(element, -1.0) <= 0


def element_counts(page: str) -> Counter:
    """Words per element inside (True) and outside (False) of the labelled article; empty for pages without a label."""
    counts: Counter = Counter()
    labelled = False
    for kind, element, text, inside in events(page, {}):
        labelled |= inside
        if kind == "text":
            counts[element, inside] += len(text.split())
        elif kind == "tag":
            counts["<" + element, inside] += 1
    return counts if labelled else Counter()


def fit_weights(pages: DataFrame, most: int = TRAINING_PAGES) -> dict[str, float]:
    """Score of a word in each element and of each tag, from labelled pages."""
    chosen = pages.where("html is not null").select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(most)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in small_batches(batches):
            for page in batch.column("html").to_pylist():
                total.update(element_counts(page))
        keys = list(total)
        yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in keys], pa.string()), pa.array([i for _, i in keys], pa.bool_()),
                                          pa.array([total[k] for k in keys], pa.int64())], ["element", "inside", "n"])

    counts = (
        pages.select("page_id", "html").join(F.broadcast(chosen), "page_id").select("html").mapInArrow(rows, "element string, inside boolean, n long")
        .groupBy("element").agg(F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)).alias("a"), F.sum(F.when(F.col("inside"), 0).otherwise(F.col("n"))).alias("b"))
        .where("a + b >= 5").orderBy(F.desc(F.expr("a + b")), "element").limit(5000).collect()
    )
    weights = {}
    for r in counts:
        odds = math.log((r.a + 0.5) / (r.b + 0.5))
        weights[r.element] = max(-TAG_COST, min(odds, 0.0)) if r.element[0] == "<" else max(-1.0, min(odds, 1.0))
    return weights


def _score(weights: dict[str, float], element: str) -> float:
    """Of one word in ``element``; what stands for menus and the like is outside unless the pages show otherwise."""
    return -1.0 if _outside(element, weights) else weights.get(element, 1.0)


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """Text of the best run of a page."""
    found = list(events(page or "", weights))
    labelled = any(inside for *_, inside in found)
    best = total = spent = 0.0
    begin, span = 0, (0, 0)
    for i, (kind, element, text, inside) in enumerate(found):
        if kind == "inline":
            continue
        word = _score(weights, element.removeprefix("/"))
        score = word * len(text.split()) if kind == "text" else weights.get("<" + element, -TAG_COST if word < 0 else -0.1)
        if word < 0 and inside:
            score = 0.0
        elif word < 0 and not labelled:
            score = max(score, spent - CUT_COST)
            spent -= score
        elif score > 0:
            spent = 0.0
        total += score
        if total > best:
            best, span = total, (begin, i + 1)
        elif total < 0:
            total, begin = 0.0, i + 1
    blocks, block = [], []
    for kind, element, text, _ in found[slice(*span)]:
        if kind == "tag":
            blocks.append("".join(block))
            block = []
        elif kind == "inline" or _score(weights, element) > 0:
            block.append(text)
    blocks.append("".join(block))
    return "\n".join(x for x in (" ".join(html.unescape(b).split()) for b in blocks) if x)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of every page."""
    weights = fit_weights(pages)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = [main_text(p, weights) for p in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    kinds = [pages.schema[c].dataType.simpleString() for c in ("page_id", "url")]
    return pages.select("page_id", "url", "html").mapInArrow(rows, f"page_id {kinds[0]}, url {kinds[1]}, text string")


def page_texts(spark, data_dir: str) -> DataFrame:
    """Main text of every page with its length in characters."""
    return extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
