"""Near-duplicate documents by SimHash fingerprints, found through Golay-code keys.

A fingerprint has 64 bits; bit i is set where it is set in more than half of the
hashes of the text's word shingles. Two documents are linked where their
fingerprints differ in at most two bits.

Candidates come without comparing all pairs. The fingerprint is cut into three
segments. Of two differing bits at most two segments are touched, so one segment
is equal, and its right neighbour differs in two bits at most. That neighbour is
read as a word of the perfect (23, 12) Golay code: the codewords nearest to the
word and to its one-bit changes have one or six indices, and two words within two
bits share an index. A key is the equal segment with one such index; fingerprints
that meet under a key are verified bit by bit.

Equal fingerprints are one row before any join. Where a key gathers more than
``CROWD`` fingerprints, these are linked through the words one bit around them
instead: all fingerprints around one word lie within two bits of each other, so
each links to the smallest, and no pairs are made.

Null texts count as empty; texts without words have fingerprint zero and link
like any other. Rows with a null or repeated id each get a row in the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanlens.llm.common import materialize, small_batches
from urbanlens.operators.components import connected_components

SHINGLE_WORDS = 3
SEED = 42
CROWD = 64
#: Bits of the three segments, from the lowest.
SEGMENTS = (22, 21, 21)
GOLAY_POLYNOMIAL = 0xAE3

_LANES = np.array([sum(((v >> j) & 1) << (8 * j) for j in range(8)) for v in range(256)], np.uint64)


def shingle_hashes(text: str, words: int = SHINGLE_WORDS) -> list[int]:
    parts = text.encode().lower().split()
    if not parts:
        return []
    joined, digest = b" ".join(parts), xxhash.xxh64_intdigest
    if len(parts) <= words:
        return [digest(joined, SEED)]
    sizes = np.fromiter(map(len, parts), np.int64, len(parts)) + 1
    ends = np.cumsum(sizes)
    starts = (ends - sizes)[: 1 - words].tolist()
    return [digest(joined[a:b], SEED) for a, b in zip(starts, (ends[words - 1 :] - 1).tolist())]


def fingerprint(hashes: list[int]) -> int:
    """Bits set in more than half of the hashes, as a signed 64-bit integer."""
    counts = np.zeros(64, np.int64)
    values = np.array(hashes, np.uint64).view(np.uint8).reshape(-1, 8)
    for at in range(0, len(values), 255 * 256):
        lanes = _LANES[values[at : at + 255 * 256]]
        sums = np.add.reduceat(lanes, np.arange(0, len(lanes), 255), axis=0)
        counts += sums.view(np.uint8).reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint) of every document."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            values = [fingerprint(shingle_hashes(t or "", words)) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values, pa.int64())], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(rows, f"doc_id {kind}, fingerprint long")


@lru_cache(maxsize=1)
def _golay() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of the upper 12 bits, and the error of weight three or less per remainder."""

    def remainder(word: int) -> int:
        for bit in range(22, 10, -1):
            if word >> bit & 1:
                word ^= GOLAY_POLYNOMIAL << (bit - 11)
        return word

    upper = np.array([remainder(i << 11) for i in range(1 << 12)], np.int64)
    errors = np.zeros(1 << 11, np.int64)
    bits = [1 << i for i in range(23)]
    for a in range(23):
        for b in range(a, 23):
            for c in range(b, 23):
                error = bits[a] | bits[b] | bits[c]
                errors[remainder(error)] = error
    return upper, errors


def codeword_indices(words: np.ndarray, bits: int) -> np.ndarray:
    """Indices of the codewords nearest to each word and to its one-bit changes."""
    upper, errors = _golay()
    near = words[:, None] ^ np.array([0, *(1 << i for i in range(bits))], np.int64)
    return (near ^ errors[upper[near >> 11] ^ (near & 0x7FF)]) >> 11


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        prints = np.asarray(batch.column("fingerprint"), np.int64)
        rest, segments = prints.view(np.uint64), []
        for bits in SEGMENTS:
            segments.append((rest & np.uint64((1 << bits) - 1)).astype(np.int64))
            rest = rest >> np.uint64(bits)
        for at in range(3):
            near = np.sort(codeword_indices(segments[(at + 1) % 3], SEGMENTS[(at + 1) % 3]), 1)
            row, column = np.nonzero(np.diff(near, axis=1, prepend=-1))
            key = (at << 40) | (segments[at][row] << 12) | near[row, column]
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(prints[row])], ["key", "fingerprint"])


def near_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within two bits of each other."""
    keys = materialize(prints.mapInArrow(_keys, "key long, fingerprint long"))
    crowded = keys.groupBy("key").count().where(F.col("count") > CROWD).select("key")
    few = keys.join(crowded, "key", "left_anti")
    left, right = few.withColumnRenamed("fingerprint", "a"), few.withColumnRenamed("fingerprint", "b")
    pairs = left.join(right, "key").where("a < b and bit_count(a ^ b) <= 2").select("a", "b")
    around = (
        keys.join(crowded, "key", "left_semi").select("fingerprint").distinct()
        .select("fingerprint", F.explode(F.expr(
            "concat(array(fingerprint), transform(sequence(0, 63), i -> fingerprint ^ shiftleft(1L, i)))")).alias("word"))
    )
    least = around.groupBy("word").agg(F.min("fingerprint").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    stars = around.join(least, "word").where("fingerprint <> b").select(F.col("fingerprint").alias("a"), "b")
    return pairs.union(stars).distinct()


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint, component_id): the component's smallest doc_id, null if all of its ids are."""
    prints = materialize(fingerprints(docs, words))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"))
    roots = connected_components(near_links(distinct.select("fingerprint"))).withColumnRenamed("node", "fingerprint")
    classes = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = classes.groupBy("root").agg(F.min("least_id").alias("component_id"))
    return (
        prints.join(classes.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint")
        .select("doc_id", "fingerprint", "component_id")
    )


def near_duplicate_classes(spark, data_dir: str) -> DataFrame:
    """Every document with its fingerprint and the smallest id of its near-duplicate class."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicates(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate class, the one with the smallest id.

    Of rows that repeat an id one stays. Rows without an id stay.
    """
    classes = near_duplicates(docs.select("doc_id", "text"))
    others = classes.where("doc_id <> component_id").select("doc_id").distinct()
    kept = docs.join(others, "doc_id", "left_anti")
    repeated = docs.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id")
    return (
        kept.join(repeated, "doc_id", "left_anti")
        .union(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
        .select(*(F.col(f"`{c}`") for c in docs.columns))
    )
