"""Repeated passages: every byte covered by a long string that occurs more than once.

Windows of the threshold length are compared by hashes of keys inside them
(minimisers), in passes whose keys grow longer. No suffixes are sorted:

1. Every window of ``length`` bytes is represented by one shorter key inside it,
   the key with the smallest hash. Neighbouring windows share a key, so a run of
   windows is one row. Equal windows have equal keys, so a run whose key occurs
   once holds no repeated window and drops out.
2. Where the whole bytes below a run (its hull) occur again, all of its windows
   are repeated and the run is settled.
3. The other runs go to the next pass, whose keys are longer and whose runs are
   shorter. In the last pass key, hull and window are the same, and equal groups
   are exactly the repeated windows.

Runs meet by key in a shuffle. Rows that a task already finds equal in its own
batch are settled there, and only one of them is sent on, so a passage that a
third of all documents share arrives as a few rows per batch. Hashes have 64 bits.

Equal texts are compared once: with two or more copies of at least ``length``
bytes, every byte is repeated. Null texts count as empty. An empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from urbanlens.llm.common import slices, small_batches, text_key

LENGTH = 200
#: Key bytes of each pass but the last; the last pass compares whole windows.
DEPTHS = (100, 185)
SLICE_BYTES = 1 << 18
_POSITION = np.uint64((1 << 26) - 1)
_MULTIPLIER = 0x9E3779B97F4A7C15

_RUNS = pa.schema([
    ("key", pa.int64()), ("hull", pa.int64()), ("text_id", pa.int64()), ("first", pa.int32()),
    ("last", pa.int32()), ("repeated", pa.bool_()), ("open", pa.bool_()),
])
_RUNS_DDL = "key long, hull long, text_id long, first int, last int, repeated boolean, open boolean"
_SPANS_DDL = "text_id long, n_bytes long, starts array<long>, ends array<long>, kept binary"


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash multiplier and of its inverse, modulo 2^64."""
    up, down = np.full(size, _MULTIPLIER, np.uint64), np.full(size, pow(_MULTIPLIER, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


_BYTE_CODES = _mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))


class _Hashes:
    """Hashes of any substrings of a buffer, from one table of prefix sums."""

    def __init__(self, data: np.ndarray):
        size = 1 << max(19, int(len(data)).bit_length())
        self.up, self.down = _powers(size)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * self.up[: len(data)], out=self.sums[1:])

    def every(self, length: int) -> np.ndarray:
        n = len(self.sums) - length
        return _mix((self.sums[length:] - self.sums[:n]) * self.down[:n])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mix((self.sums[end] - self.sums[start]) * self.down[start] + (end - start).astype(np.uint64))


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values, in linear time."""
    n = len(values) - width + 1
    if width == 1:
        return values
    table = np.concatenate([values, np.full(-len(values) % width, ~np.uint64(0), np.uint64)]).reshape(-1, width)
    ahead = np.minimum.accumulate(table, 1).ravel()
    behind = np.minimum.accumulate(table[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def _runs(data: np.ndarray, live: np.ndarray, length: int, depth: int) -> tuple[np.ndarray, ...]:
    """Runs of live windows with a common key: first, last, key, hull."""
    hashes = _Hashes(data)
    keys = hashes.every(depth)
    if depth == length:
        first = np.flatnonzero(live)
        return first, first, keys[first], keys[first]
    ranked = (keys & ~_POSITION) | np.arange(len(keys), dtype=np.uint64)
    chosen = (_smallest(ranked, length - depth + 1) & _POSITION).astype(np.int64)
    change = chosen[1:] != chosen[:-1]
    first = np.flatnonzero(live & np.concatenate([[True], change | ~live[:-1]]))
    last = np.flatnonzero(live & np.concatenate([change | ~live[1:], [True]]))
    return first, last, keys[chosen[first]], hashes.of(first, last + length)


def _combine(key: np.ndarray, hull: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Settle what a batch can settle: per run whether to ask elsewhere, repeated, open."""
    order = np.lexsort((hull, key))
    k, h = key[order], hull[order]
    new_key = np.concatenate([[True], k[1:] != k[:-1]])
    new_hull = new_key | np.concatenate([[True], h[1:] != h[:-1]])
    again = ~new_hull | np.concatenate([~new_hull[1:], [False]])
    # The third and later hulls of a key need no answer: their windows are compared in the next pass.
    count = np.cumsum(new_hull)
    nth = count - np.maximum.accumulate(np.where(new_key, count, 0))
    ask, open_ = new_hull & (nth < 2), new_hull & (nth >= 2)
    out = [np.empty(len(key), bool) for _ in range(3)]
    for target, values in zip(out, (ask, again, open_)):
        target[order] = values
    return tuple(out)


def _merged(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Union of intervals [start, end) as sorted maximal intervals."""
    if not len(start):
        return start, end
    order = np.argsort(start, kind="stable")
    start, end = start[order], np.maximum.accumulate(end[order])
    new = np.concatenate([[True], start[1:] > end[:-1]])
    return start[new], end[np.concatenate([np.flatnonzero(new)[1:] - 1, [len(end) - 1]])]


def _pieces(batch: pa.RecordBatch, length: int):
    """(row, offset of the piece in its text, bytes): long texts in overlapping pieces."""
    for row, text in enumerate(batch.column("text").to_pylist()):
        data = (text or "").encode()
        for at in range(0, max(len(data) - length + 1, 0), SLICE_BYTES):
            yield row, at, data[at : at + SLICE_BYTES + length - 1]


def _live_windows(batch: pa.RecordBatch, row: int, at: int, n: int, live: np.ndarray, start: int) -> None:
    for first, last, open_ in zip(*(batch.column(c)[row].as_py() for c in ("firsts", "lasts", "opens"))):
        if open_ and last >= at and first < at + n:
            live[start + max(first - at, 0) : start + min(last - at + 1, n)] = True


def _ask(length: int, depth: int, later: bool):
    """Turn texts into runs; in later passes only of the windows still open."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            ids = np.asarray(batch.column("text_id"), np.int64)
            yield from settled(batch, ids)
            pieces = list(_pieces(batch, length))
            for part in slices(np.array([len(p[2]) for p in pieces], np.int64), SLICE_BYTES):
                yield from runs(batch, ids, pieces[part])

    def settled(batch, ids):
        if later:
            lists = [batch.column(c).to_pylist() for c in ("firsts", "lasts", "repeats")]
            found = [(i, f, l) for i, *x in zip(ids.tolist(), *lists) for f, l, r in zip(*x) if r]
        else:
            counts, texts = batch.column("copies").to_pylist(), batch.column("text").to_pylist()
            found = [(i, 0, n - length) for i, c, t in zip(ids.tolist(), counts, texts)
                     if c > 1 and (n := len((t or "").encode())) >= length]
        if found:
            i, f, l = (np.array(x, np.int64) for x in zip(*found))
            yield from output(np.zeros(len(i), bool), i, f, l, np.zeros(len(i), np.uint64), np.zeros(len(i), np.uint64),
                              np.ones(len(i), bool), np.zeros(len(i), bool))

    def runs(batch, ids, pieces):
        sizes = np.array([len(p[2]) for p in pieces], np.int64)
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        data = np.frombuffer(b"".join(p[2] for p in pieces), np.uint8)
        live = np.zeros(len(data) - length + 1, bool)
        for (row, at, text), start in zip(pieces, starts.tolist()):
            n = len(text) - length + 1
            if later:
                _live_windows(batch, row, at, n, live, start)
            else:
                live[start : start + n] = True
        if not live.any():
            return
        first, last, key, hull = _runs(data, live, length, depth)
        piece = np.searchsorted(starts, first, "right") - 1
        shift = np.array([p[1] for p in pieces], np.int64)[piece] - starts[piece]
        ask, repeated, open_ = _combine(key, hull)
        text_ids = ids[np.array([p[0] for p in pieces])[piece]]
        first, last = first + shift, last + shift
        # Runs settled here join into one where they touch.
        done = np.flatnonzero(repeated & ~ask & ~open_)
        joins = np.zeros(len(done), bool)
        joins[1:] = (done[1:] == done[:-1] + 1) & (first[done[1:]] == last[done[:-1]] + 1) & (piece[done[1:]] == piece[done[:-1]])
        heads = np.flatnonzero(~joins)
        if len(done):
            last[done[heads]] = last[done[np.concatenate([heads[1:] - 1, [len(done) - 1]])]]
        keep = np.ones(len(first), bool)
        keep[done[joins]] = False
        yield from output(*(x[keep] for x in (ask, text_ids, first, last, key, hull, repeated, open_)))

    def output(ask, text_ids, first, last, key, hull, repeated, open_):
        # A row that asks nothing gets a key of its own, so it is spread evenly and meets no other.
        own = _mix(text_ids.view(np.uint64) ^ _mix(first.astype(np.uint64) + np.uint64(1)))
        key = np.where(ask, key, own).view(np.int64)
        columns = (key, hull.view(np.int64), text_ids, first.astype(np.int32), last.astype(np.int32), repeated, open_)
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _RUNS)], schema=_RUNS)

    return rows


def _answered(runs: DataFrame) -> DataFrame:
    """Per text, its runs that are repeated or still open after all runs have met by key."""
    in_order, group = Window.partitionBy("key").orderBy("hull"), Window.partitionBy("key")
    before, after = F.lag("hull").over(in_order), F.lead("hull").over(in_order)
    first_of_hull = before.isNull() | (before != F.col("hull"))
    again = F.coalesce(before == F.col("hull"), F.lit(False)) | F.coalesce(after == F.col("hull"), F.lit(False))
    return (
        runs.select("text_id", "first", "last", "open", "repeated", "key", "hull",
                    again.alias("again"), first_of_hull.alias("leads"))
        .withColumn("mixed", F.min("hull").over(group) != F.max("hull").over(group))
        .select("text_id", "first", "last", (F.col("repeated") | F.col("again")).alias("repeated"),
                (F.col("open") | (F.col("mixed") & F.col("leads"))).alias("open"))
        .where("repeated or open")
        .groupBy("text_id")
        .agg(F.collect_list(F.struct("first", "last", "repeated", "open")).alias("runs"))
        .select("text_id", F.col("runs.first").alias("firsts"), F.col("runs.last").alias("lasts"),
                F.col("runs.repeated").alias("repeats"), F.col("runs.open").alias("opens"))
    )


def _cut(length: int, whole_characters: bool):
    """Repeated byte spans of each text, and its other bytes; a character that a span cuts in two can go with the span."""
    schema = pa.schema([("text_id", pa.int64()), ("n_bytes", pa.int64()), ("starts", pa.list_(pa.int64())),
                        ("ends", pa.list_(pa.int64())), ("kept", pa.binary())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sizes, starts, ends, kept = [], [], [], []
            for text, *found in zip(*(batch.column(c).to_pylist() for c in ("text", "firsts", "lasts", "repeats"))):
                data = (text or "").encode()
                spans = [(f, l + length) for f, l, r in zip(*found) if r] if found[0] else []
                start, end = _merged(*(np.array(x, np.int64) for x in (zip(*spans) if spans else ((), ()))))
                start, end = start.tolist(), end.tolist()
                sizes.append(len(data)), starts.append(start), ends.append(end)
                rest = b"".join(data[a:b] for a, b in zip([0, *end], [*start, len(data)]))
                kept.append(rest.decode("utf-8", "ignore").encode() if whole_characters and start else rest)
            columns = (batch.column("text_id"), sizes, starts, ends, kept)
            yield pa.RecordBatch.from_arrays(
                [c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return rows


def repeated_spans(docs: DataFrame, length: int = LENGTH, depths: tuple[int, ...] | None = None,
                   text: str = "text", whole_characters: bool = False) -> DataFrame:
    """One row per distinct text: ``text_id`` (its content key), ``n_bytes``, the
    maximal repeated byte spans as ``starts`` and ``ends``, and the ``kept`` bytes."""
    depths = (*(depths or (d * length // LENGTH for d in DEPTHS)), length)
    texts = (
        docs.select(text_key(text).alias("text_id"), F.col(text).alias("text"))
        .groupBy("text_id")
        .agg(F.first("text").alias("text"), F.count(F.lit(1)).alias("copies"))
    )
    found = _answered(texts.mapInArrow(_ask(length, depths[0], False), _RUNS_DDL))
    for depth in depths[1:]:
        marked = texts.join(found.hint("shuffle_hash"), "text_id")
        found = _answered(marked.mapInArrow(_ask(length, depth, True), _RUNS_DDL))
    return texts.join(found.hint("shuffle_hash"), "text_id", "left").mapInArrow(_cut(length, whole_characters), _SPANS_DDL)


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """The documents without their repeated passages, in the columns they came with.

    A character that a span cuts in two goes with the span. Documents without a
    repeated passage stay as they are, also when their text is null or empty;
    documents of which nothing is left go. ``n_chars``, where there is one, follows the text.
    """
    spans = repeated_spans(docs, length, whole_characters=True).where(F.size("starts") > 0)
    kept = spans.select(F.col("text_id").alias("_text_id"), F.col("kept").cast("string").alias("_kept"))
    joined = docs.join(kept.hint("shuffle_hash"), text_key() == F.col("_text_id"), "left").where("_kept is null or _kept <> ''")
    text = F.coalesce("_kept", "text")
    new = {"text": text}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(F.col("_kept").isNull(), F.col("n_chars")).otherwise(F.length("_kept")).cast(docs.schema["n_chars"].dataType)
    return joined.select(*(new.get(c, F.col(f"`{c}`")).alias(c) for c in docs.columns))


def repeated_span_digests(spark, data_dir: str) -> DataFrame:
    """Per document: bytes, repeated bytes of strings of 200 bytes, spans, and a digest of the rest."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    spans = repeated_spans(docs)
    removed = F.aggregate(F.zip_with("starts", "ends", lambda a, b: b - a), F.lit(0).cast("long"), lambda x, y: x + y)
    digests = spans.select("text_id", "n_bytes", removed.alias("n_removed"), F.size("starts").cast("long").alias("n_spans"),
                           F.sha2("kept", 256).alias("kept_sha256"))
    return docs.select("doc_id", text_key().alias("text_id")).join(digests, "text_id").drop("text_id")
