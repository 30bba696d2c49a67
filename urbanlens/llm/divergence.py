"""How far the word use of each source departs from the other sources of its language.

Each language keeps the terms that enough of its documents hold. A source gives each of
them a smoothed whole-number probability p, and two sources differ in a term by
floor((p - q)^2 / q). All arithmetic is exact.

A source's probability depends on the term's count there alone. So a block of terms
becomes a matrix with one column for each source and count level, holding ones where
the term has that count. Its product with its transpose is the joint table of levels for
every pair of sources: how many terms have the one count here and the other there. Each
cell is priced once. Blocks are halved until their columns are few, so rare terms, which
share few levels, go through in large blocks.

Texts are counted in place, and only counts travel. Null texts, languages and sources
count as empty text. A language without kept terms has divergence 0 between its sources.
Repeated rows count each time. An empty table gives no rows.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from urbanlens.llm.common import materialize, small_batches

LEAST_DOCUMENTS = 3
SCALE = 1_000_000_000
TOP_TERMS = 200
BLOCK_TERMS = 4096
_COLUMNS = 1024
_SLICE_BYTES = 1 << 20
_HELD_TERMS = 400_000
#: Terms are runs of ASCII letters and bytes of other characters; capital letters A to Z become small.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def _words(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text in lists of limited size."""
    text, start = text.translate(_LETTERS), 0
    while start < len(text):
        end = text.find(b" ", start + _SLICE_BYTES)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts, documents = defaultdict(Counter), defaultdict(Counter)

    def rows():
        for (lang, source), found in counts.items():
            held = documents[lang, source]
            columns = [pa.array([lang]).take(pa.array(np.zeros(len(found), np.int32))), pa.array([source]).take(pa.array(np.zeros(len(found), np.int32))),
                       pa.array(list(found), pa.binary()).view(pa.string()), pa.array(list(found.values()), pa.int64()), pa.array([held[t] for t in found], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "documents"])
        counts.clear(), documents.clear()

    for batch in small_batches(batches):
        texts = batch.column("text").cast(pa.binary())
        for text, lang, source in zip(texts, batch.column("lang").to_pylist(), batch.column("source").to_pylist()):
            seen: set[bytes] = set()
            for words in _words(text.as_py()):
                counts[lang, source].update(words)
                seen.update(words)
            documents[lang, source].update(seen)
        if sum(map(len, counts.values())) > _HELD_TERMS:
            yield from rows()
    yield from rows()


def term_counts(docs: DataFrame, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """(lang, source, term, n, everywhere) of the terms that ``least`` documents of their language hold."""
    texts = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")))
    term = Window.partitionBy("lang", "term")
    return (
        texts.mapInArrow(_count, "lang string, source string, term string, n long, documents long")
        .repartition("lang", "term")
        .groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
        .withColumn("held", F.sum("documents").over(term)).withColumn("everywhere", F.sum("n").over(term))
        .where(F.col("held") >= least).select("lang", "source", "term", "n", "everywhere")
    )


def _price(levels: np.ndarray, column_source: np.ndarray, totals: list[int], joint: np.ndarray, value: np.ndarray) -> None:
    """Add to ``value`` the divergence of every pair of sources over the terms of a joint table."""
    p = np.array([1 + SCALE * (n + 1) // totals[s] for n, s in zip(levels.tolist(), column_source.tolist())], np.int64)
    cells = (p[:, None] - p) ** 2 // p * joint.astype(np.int64)
    first = np.flatnonzero(np.diff(column_source, prepend=-1))
    value += np.add.reduceat(np.add.reduceat(cells, first, axis=0), first, axis=1)


def pair_values(counts: np.ndarray, totals: list[int]) -> np.ndarray:
    """Divergence of every source (row) from every other over terms with ``counts`` (terms x sources)."""
    value = np.zeros((len(totals), len(totals)), np.int64)
    waiting = [counts[np.argsort(counts.sum(1), kind="stable")]]
    while waiting:
        block = waiting.pop()
        levels = int(block.max()) + 1
        columns, at = np.unique(block + levels * np.arange(len(totals)), return_inverse=True)
        if len(columns) > max(_COLUMNS, 2 * len(totals)) and len(block) > 1:
            waiting += [block[: len(block) // 2], block[len(block) // 2 :]]
            continue
        hot = np.zeros((len(block), len(columns)), np.float32)
        hot[np.repeat(np.arange(len(block)), len(totals)), at.ravel()] = 1
        _price(columns % levels, columns // levels, totals, hot.T @ hot, value)
    return value


def _compare(terms: pa.Table, sources: pa.Table) -> pa.Table:
    sources = sources.combine_chunks().sort_by("source")
    names, totals = sources.column("source").combine_chunks(), sources.column("total").to_pylist()
    rows, places = np.unique(terms.column("term").to_numpy(zero_copy_only=False).astype(object), return_inverse=True) if terms.num_rows else ((), ())
    value = np.zeros((len(names), len(names)), np.int64)
    if len(rows):
        counts = np.zeros((len(rows), len(names)), np.int64)
        counts[places, np.asarray(pc.index_in(terms.column("source").combine_chunks(), names))] = np.asarray(terms.column("n").combine_chunks())
        value = pair_values(counts, totals)
    a, b = np.nonzero(~np.eye(len(names), dtype=bool))
    lang = sources.column("lang").combine_chunks().take(pa.array(np.zeros(len(a), np.int64)))
    return pa.table({"lang": lang, "source": names.take(pa.array(a)), "item": names.take(pa.array(b)), "value": value[a, b]})


def source_divergence(docs: DataFrame, top: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank): part ``pair`` compares with each other source of the language, part
    ``term`` names the ``top`` terms that the source uses more than its language does."""
    counts = materialize(term_counts(docs))
    kept = counts.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("n").alias("everything"))
    used = counts.groupBy("lang", "source").agg(F.sum("n").alias("used"))
    groups = materialize(
        docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source"))).distinct()
        .join(used, ["lang", "source"], "left").join(kept, "lang", "left").na.fill(0)
        .select("lang", "source", "terms", (F.col("used") + F.col("terms")).alias("total"), (F.col("everything") + F.col("terms")).alias("total_everywhere")))

    blocks = F.floor(F.col("terms") / BLOCK_TERMS) + 1
    dealt = counts.join(groups.select("lang", "source", "terms"), ["lang", "source"]).select(
        "lang", F.pmod(F.xxhash64("term"), blocks).alias("block"), "term", "source", "n")
    everywhere = groups.select("lang", "source", "total", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("block"))
    pairs = (
        dealt.groupBy("lang", "block").cogroup(everywhere.groupBy("lang", "block"))
        .applyInArrow(_compare, "lang string, source string, item string, value long")
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    )
    probability = lambda n, total: F.expr(f"1 + cast({SCALE} as decimal(10, 0)) * ({n} + 1) div {total}")
    own = (
        counts.join(groups, ["lang", "source"])
        .withColumn("p", probability("n", "total")).withColumn("q", probability("everywhere", "total_everywhere"))
        .where("p > q").select("lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div q").alias("value"))
    )
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    part = lambda rows, name: rows.withColumn("rank", rank).select("lang", "source", F.lit(name).alias("part"), "item", "value", "rank")
    return part(pairs, "pair").union(part(own, "term").where(F.col("rank") <= top))


def source_audit(spark, data_dir: str) -> DataFrame:
    """Divergence between the sources of all documents, and the terms that set each source apart."""
    return source_divergence(spark.read.parquet(f"{data_dir}/documents.parquet"))
