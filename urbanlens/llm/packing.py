"""Packing documents into training sequences next to their lexical neighbours.

Documents become token ids, each closed by an end id. They are ordered by the
rarest tokens that they share with others, so related ones meet wherever they
stood in the table, and cut into shards of about ``SHARD_TOKENS`` tokens. Each
shard has an inverted index with BM25 weights, whose document frequencies come
from the whole table. The document that opens a sequence is the query; its best
neighbours not used yet fill the sequence, and the one that doesn't fit is cut and
opens the next sequence. When nothing left is like the query, the next document in
order is the new one. So only the last sequence of a shard can be short.

Every token id lies in exactly one piece. Null texts count as empty: their only
token is the end id. Repeated rows are packed like any others. An empty table
gives no pieces.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanlens.llm.common import materialize, small_batches

SEQUENCE_TOKENS = 2048
SHARD_TOKENS = 2_000_000
TASK_SHARDS = 4
QUERY_TERMS = 24
K1, B = 1.2, 0.75
END_ID = 1
VOCABULARY = "byte_bpe_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


@lru_cache(maxsize=2)
def load_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level BPE vocabulary of a rank file; the end-of-text string is its next id."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def tokenize(docs: DataFrame, path: str) -> DataFrame:
    """(doc_id, ids): the token ids of each text and the end id, as little-endian 16-bit integers."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(path)
        if encoding.n_vocab > 1 << 16:
            raise ValueError("the vocabulary has more than 65,536 ids")
        end = np.array([END_ID], np.uint16).tobytes()
        for batch in small_batches(batches):
            ids = []
            for text in batch.column("text").to_pylist():
                special = {END_OF_TEXT} if text and END_OF_TEXT in text else set()
                ids.append(encoding.encode_to_numpy(text, allowed_special=special, disallowed_special=()).astype(np.uint16).tobytes() + end
                           if text else end)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(rows, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids binary")


def document_frequencies(tokens: DataFrame) -> tuple[np.ndarray, int, int]:
    """Documents that hold each token id, over the whole table; documents; tokens."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, docs, total = np.zeros(1 << 16, np.int64), 0, 0
        for batch in small_batches(batches):
            for data in batch.column("ids").to_pylist():
                ids = np.frombuffer(data, np.uint16)
                seen = np.zeros(1 << 16, bool)
                seen[ids] = True
                counts[np.flatnonzero(seen)] += 1
                docs, total = docs + 1, total + len(ids)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array([*used, -1, -2], pa.int32()), pa.array([*counts[used], docs, total], pa.int64())], ["id", "n"])

    sums = {r.id: r.n for r in tokens.select("ids").mapInArrow(rows, "id int, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()}
    docs, total = sums.pop(-1, 0), sums.pop(-2, 0)
    counts = np.zeros(1 << 16, np.int64)
    counts[list(sums)] = list(sums.values())
    return counts, docs, total


def by_content(tokens: DataFrame, frequency: np.ndarray, total: int) -> DataFrame:
    """The documents ordered by their two rarest token ids that other documents hold too, in partitions of a few shards."""
    rank = np.where(frequency > 1, frequency, np.iinfo(np.int64).max)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            first, second = [], []
            for data in batch.column("ids").to_pylist():
                ids = np.frombuffer(data, np.uint16)
                # Equally rare ids count in the order of their numbers.
                ranks = rank[ids].astype(np.float64) * (1 << 16) + ids
                rarest = ids[np.argmin(ranks)]
                first.append(rarest), second.append(ids[np.argmin(np.where(ids == rarest, np.inf, ranks))])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("ids"), pa.array(first, pa.int32()), pa.array(second, pa.int32())],
                                             ["doc_id", "ids", "rarest", "second"])

    kind = tokens.schema["doc_id"].dataType.simpleString()
    keyed = tokens.select("doc_id", "ids").mapInArrow(rows, f"doc_id {kind}, ids binary, rarest int, second int")
    order = ["rarest", "second", "doc_id"]
    return keyed.repartitionByRange(total // (TASK_SHARDS * SHARD_TOKENS) + 1, *order).sortWithinPartitions(*order)


class ShardIndex:
    """BM25 weights of one shard's documents, by token id."""

    def __init__(self, docs: list[np.ndarray], idf: np.ndarray, mean_tokens: float):
        terms, weights, self.queries = [], [], []
        for ids in docs:
            counts = np.bincount(ids)
            term = np.flatnonzero(counts)
            tf = counts[term]
            weight = idf[term] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * len(ids) / mean_tokens))
            best = np.argpartition(-weight, QUERY_TERMS)[:QUERY_TERMS] if len(term) > QUERY_TERMS else slice(None)
            terms.append(term), weights.append(weight.astype(np.float32)), self.queries.append(term[best])
        owners = np.repeat(np.arange(len(docs), dtype=np.int32), [len(t) for t in terms])
        every = np.concatenate(terms).astype(np.uint16)
        order = np.argsort(every, kind="stable")
        self.owners, self.weights = owners[order], np.concatenate(weights)[order]
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(every, minlength=1 << 16))])

    def neighbours(self, doc: int, unused: np.ndarray, most: int) -> list[int]:
        """The ``most`` unused documents with the highest scores for ``doc``, best first."""
        spans = [slice(self.starts[t], self.starts[t + 1]) for t in self.queries[doc].tolist()]
        scores = np.bincount(np.concatenate([self.owners[s] for s in spans]), np.concatenate([self.weights[s] for s in spans]), len(unused))
        scores *= unused
        best = np.argpartition(-scores, most)[:most] if len(scores) > most else np.arange(len(scores))
        return [d for d in best[np.argsort(-scores[best], kind="stable")].tolist() if scores[d] > 0]


def pack_shard(docs: list[np.ndarray], idf: np.ndarray, mean_tokens: float, size: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) of one shard."""
    index, unused, following = ShardIndex(docs, idf, mean_tokens), np.ones(len(docs), bool), 0
    sequence = offset = 0
    query, near, most = -1, iter(()), 16
    for _ in range(len(docs)):
        doc = next((d for d in near if unused[d]), -1)
        if doc < 0 and query >= 0:
            near, most = iter(index.neighbours(query, unused, most)), 2 * most
            doc = next(near, -1)
        if doc < 0:
            while not unused[following]:
                following += 1
            doc = query = following
            most = 16
        unused[doc], start = False, 0
        while start < len(docs[doc]):
            length = min(len(docs[doc]) - start, size - offset)
            yield doc, start, length, sequence, offset
            start, offset = start + length, offset + length
            if offset == size:
                # What follows opens the next sequence, and is its query.
                sequence, offset, query, near, most = sequence + 1, 0, doc, iter(()), 16


def pack(docs: DataFrame, vocabulary: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """(doc_id, start, length, ids, doc_tokens, sequence_id, offset): the pieces of all
    sequences, ``ids`` as little-endian unsigned 32-bit integers."""
    tokens = materialize(tokenize(docs, vocabulary))
    frequency, count, total = document_frequencies(tokens)
    idf = np.log(1 + (count - frequency + 0.5) / (frequency + 0.5)).astype(np.float32)
    mean = total / max(count, 1)
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                        ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, ids, tokens_held, first = [], [], 0, None
        for batch in small_batches(batches):
            for part, doc_id, data in zip(*(batch.column(c).to_pylist() for c in ("part", "doc_id", "ids"))):
                first = part << 40 if first is None else first
                held.append(np.frombuffer(data, np.uint16)), ids.append(doc_id)
                tokens_held += len(data) // 2
                if tokens_held >= SHARD_TOKENS:
                    first = yield from shard(held, ids, first)
                    held, ids, tokens_held = [], [], 0
        if held:
            yield from shard(held, ids, first)

    def shard(held, ids, first):
        pieces = list(pack_shard(held, idf, mean, size))
        for at in range(0, len(pieces), 4096):
            doc, start, length, sequence, offset = zip(*pieces[at : at + 4096])
            data = [held[d][s : s + n].astype("<u4").tobytes() for d, s, n in zip(doc, start, length)]
            columns = ([ids[d] for d in doc], start, length, data, [len(held[d]) for d in doc], [first + x for x in sequence], offset)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
        return first + pieces[-1][3] + 1

    ddl = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return by_content(tokens, frequency, total).select(F.spark_partition_id().cast("long").alias("part"), "doc_id", "ids").mapInArrow(rows, ddl)


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The pieces of all sequences with a checksum of their ids in place of the ids."""
    pieces = pack(docs, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_documents(spark, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, one row per piece."""
    return packed_pieces(spark.read.parquet(f"{data_dir}/documents.parquet"))
