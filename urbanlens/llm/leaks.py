"""Benchmark questions inside documents, also with other numbers, names or units.

Texts become templates: numbers, units and names (capitalised words inside a
sentence) turn into typed placeholders, other words lose case and punctuation.
Windows of ``WINDOW`` template words are hash-joined between documents and
benchmark items. A window counts if its slots are consistent: a name or number
that the question repeats in it is repeated in the document too. Different ones
may become the same. Where the windows together hold the whole question, all
count. Those of the same alignment form one passage.

Windows with fewer than ``PLAIN`` ordinary words say too little as templates.
Where an item has such, windows of up to ``LONG_WINDOW`` words are joined as well. An
item shorter than a window is joined as a whole, as a template if it has ``FEW``
ordinary words. Windows with slots and short items are also joined by their words in
lower case. So verbatim copies are always found, and an item of one word is found
wherever that word stands. Null texts count as empty. Repeated rows of either table give their result once per pair of ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanlens.llm.common import materialize, small_batches

WINDOW = 8
PLAIN = 5
FEW = 3
LONG_WINDOW = 16
#: Size of the table by which tasks drop windows that no item has, before these are joined.
TABLE_BITS = 23
UNITS = frozenset(
    "mm cm m km mg g kg t ml l s sec min h hr hrs ms inch inches ft feet yd mile miles oz lb lbs gallon gallons "
    "meter meters metre metres gram grams kilogram kilograms liter liters litre litres second seconds minute minutes "
    "hour hours day days week weeks month months year years usd eur gbp dollar dollars euro euros cent cents percent "
    "pound pounds mph kph km/h m/s % $ € £ ° °c °f".split()
)

_NUMBER = regex.compile(r"[$€£]?[+-]?\d[\d.,:/]*(?:%|\p{L}{1,3})?")
_EDGE = regex.compile(r"^[^\p{L}\p{N}$€£%°]+|[^\p{L}\p{N}$€£%°]+$")
_JUNK = regex.compile(r"^[%$€£°]{2,}|[%$€£°]{2,}$")
# Low bits of a code: 1 a capitalised word, 2 ends a sentence, 4 a slot already.
_CAPITAL, _END, _SLOT, _FLAGS = 1, 2, 4, 7
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _word(token: str) -> str:
    return _EDGE.sub("", _JUNK.sub("", token)).lower()


def _code(word: str) -> int:
    return xxhash.xxh64_intdigest(word, 7) >> 1 & ~_FLAGS


_NUM, _UNIT, _NAME = _code("<number>"), _code("<unit>"), _code("<name>")


class _Codes(dict):
    """From a token to its template code with flags; 0 for tokens without a word."""

    def __missing__(self, token: str) -> int:
        # Most tokens are plain words, at most with a mark behind.
        word = token if token.isalpha() else token.rstrip(".,;:!?")
        if word.isalpha():
            small = word.lower()
            code = _UNIT | _SLOT if small in UNITS else _code(small) | (_CAPITAL if word[0].isupper() else 0)
        else:
            word = _EDGE.sub("", _JUNK.sub("", token))
            if not word:
                code = 0
            elif _NUMBER.fullmatch(word):
                code = _NUM | _SLOT
            elif word.lower() in UNITS:
                code = _UNIT | _SLOT
            else:
                code = _code(word.lower()) | (_CAPITAL if word[0].isupper() else 0)
        if code and word is not token and token.rstrip("\"')]}»”*#&$%")[-1:] in (".", "!", "?", ":", "…"):
            code |= _END
        if len(self) > 250_000:
            self.clear()
        self[token] = code
        return code


def template(tokens: list[str], codes: _Codes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Template code, code in lower case, token index and slot flag of every word."""
    raw = np.fromiter(map(codes.__getitem__, tokens), np.int64, len(tokens))
    at = np.flatnonzero(raw)
    raw = raw[at]
    inside = np.concatenate([[False], raw[:-1] & _END == 0])[: len(raw)]
    name = (raw & _CAPITAL > 0) & inside
    plain = raw & ~_FLAGS
    code = np.where(name, _NAME, plain)
    for i in np.flatnonzero(raw & _SLOT).tolist():
        plain[i] = _code(_word(tokens[at[i]]))
    return code, plain, at, name | (raw & _SLOT > 0)


def _hashes(code: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` words."""
    n = max(len(code) - size + 1, 0)
    values, total = code.view(np.uint64), np.zeros(n, np.uint64)
    for i in range(size):
        total = (total ^ (total >> np.uint64(29))) * _MULTIPLIER + values[i : i + n]
    return total.view(np.int64)


def windows(code: np.ndarray, plain: np.ndarray, slot: np.ndarray, sizes: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and size (in words) and hash of each window: as a template if it says enough, by its words if it has slots.

    Besides the usual windows there are those of the given ``sizes``.
    """
    found = [np.zeros((3, 0), np.int64)]
    slots = np.concatenate([[0], np.cumsum(slot)])
    for size in {WINDOW, *sizes}:
        if len(code) >= size:
            inside = slots[size:] - slots[:-size]
            enough = inside <= WINDOW - PLAIN if size == WINDOW else (inside > 0) & ((size - inside >= FEW) | (size > WINDOW))
            for values, chosen in ((code, enough), (plain, (inside > 0) | (size < WINDOW))):
                if size <= WINDOW or values is code:
                    start = np.flatnonzero(chosen)
                    found.append(np.stack([start, np.full(len(start), size), _hashes(values, size)[start]]))
    return tuple(np.concatenate(found, 1))


def extra_sizes(slot: np.ndarray) -> list[int]:
    """Sizes of further windows that an item needs: its own if it is short, and a longer one where slots are dense."""
    if 0 < len(slot) < WINDOW:
        return [len(slot)]
    slots = np.concatenate([[0], np.cumsum(slot)])
    dense = len(slot) >= WINDOW and (slots[WINDOW:] - slots[:-WINDOW] > WINDOW - PLAIN).any()
    return [min(len(slot), LONG_WINDOW)] if dense and len(slot) > WINDOW else []


def _template_windows(table: DataFrame, key: str, sizes: list[int] | None = None, wanted: np.ndarray | None = None) -> DataFrame:
    """(id, start, size, hash) of all windows, or of those whose hash may be ``wanted``; without ``sizes`` a text chooses its own."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = _Codes()
        for batch in small_batches(batches):
            ids, held, total = batch.column("id"), [], 0
            for i, text in enumerate(batch.column("text")):
                code, plain, _, slot = template((text.as_py() or "").split(), codes)
                found = np.stack(windows(code, plain, slot, extra_sizes(slot) if sizes is None else sizes))
                if wanted is not None:
                    place = found[2].view(np.uint64) >> np.uint64(64 - TABLE_BITS)
                    found = found[:, (wanted[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) > 0]
                held.append((np.full(found.shape[1], i), found))
                total += found.shape[1]
                if total > 200_000:
                    yield output(ids, held)
                    held, total = [], 0
            if held:
                yield output(ids, held)

    def output(ids, held):
        start, size, code = np.concatenate([f for _, f in held], 1)
        return pa.RecordBatch.from_arrays(
            [ids.take(pa.array(np.concatenate([i for i, _ in held]))), pa.array(start.astype(np.int32)), pa.array(size.astype(np.int32)), pa.array(code)],
            ["id", "start", "size", "hash"])

    kind = table.schema[key].dataType.simpleString()
    return table.select(F.col(key).alias("id"), "text").mapInArrow(rows, f"id {kind}, start int, size int, hash long")


def _bit_table(items: DataFrame) -> np.ndarray:
    """A table of 2^``TABLE_BITS`` bits, set where an item has a hash; its size doesn't depend on the items."""
    place = F.shiftrightunsigned("hash", 64 - TABLE_BITS)
    words = items.groupBy(F.shiftright(place, 6).cast("int").alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(hash, {64 - TABLE_BITS}) & 63 as int))")).alias("bits"))
    table = np.zeros(1 << (TABLE_BITS - 6), np.int64)
    for r in words.toLocalIterator():
        table[r.word] = r.bits
    return table.view(np.uint64)


def _words(text: str) -> tuple[list[str], list[int]]:
    """The words of a text as they are joined, and which of them are slots."""
    tokens = text.split()
    _, _, at, slot = template(tokens, _Codes())
    return [tokens[i] for i in at.tolist()], np.flatnonzero(slot).tolist()


def passage(question: str, document: str, spans: list[dict], shift: int) -> tuple[int, int, bool] | None:
    """First word in the document, words and exactness of what the windows ``spans`` share; None if none counts."""
    (ours, slots), (theirs, _) = _words(question), _words(document)
    pairs = {i: (_word(ours[i]), _word(theirs[i + shift])) for i in slots if 0 <= i + shift < len(theirs)}
    covered = lambda spans: {i for s in spans for i in range(s["start"], min(s["start"] + s["size"], len(ours)))}

    def consistent(span: dict) -> bool:
        """Whether each slot value in the window stands for one value of the document."""
        found = {pairs[i] for i in covered([span]) if i in pairs}
        return len(found) == len({a for a, _ in found})

    if len(covered(spans)) < len(ours):
        spans = [s for s in spans if consistent(s)]
    places = covered(spans)
    return (min(places) + shift, len(places), all(a == b for i, (a, b) in pairs.items() if i in places)) if places else None


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, start, words, exact): passages of benchmark items inside documents.

    ``start`` is the word of the document where the passage begins, ``words`` the
    template words it covers, ``exact`` whether its slots hold the same values.
    """
    items = materialize(_template_windows(benchmark, "item_id"))
    sizes = sorted(r.size for r in items.select(F.col("size")).distinct().collect() if r.size != WINDOW)
    span = F.struct("start", "size").alias("span")
    hits = _template_windows(docs, "doc_id", sizes, _bit_table(items)).join(
        items.select("hash", "size", F.col("id").alias("item_id"), span), ["hash", "size"]).withColumn("shift", F.col("start") - F.col("span.start"))
    passages = hits.groupBy(F.col("id").alias("doc_id"), "item_id", "shift").agg(F.collect_set("span").alias("spans"))
    texts = docs.select("doc_id", F.col("text").alias("document")).join(passages, "doc_id").join(
        benchmark.select("item_id", F.col("text").alias("question")), "item_id")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [passage(*row) for row in zip(*(batch.column(c).to_pylist() for c in ("question", "document", "spans", "shift")))]
            start, words, exact = zip(*(f or (None, None, None) for f in found)) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("item_id"), pa.array(start, pa.int32()), pa.array(words, pa.int32()), pa.array(exact, pa.bool_()),
            ], ["doc_id", "item_id", "start", "words", "exact"]).filter(pa.array([f is not None for f in found], pa.bool_()))

    kinds = [t.schema[c].dataType.simpleString() for t, c in ((docs, "doc_id"), (benchmark, "item_id"))]
    return texts.mapInArrow(rows, f"doc_id {kinds[0]}, item_id {kinds[1]}, start int, words int, exact boolean").distinct()


def benchmark_leaks(spark, data_dir: str) -> DataFrame:
    """Every passage of a benchmark item that a document holds, re-parameterised ones included."""
    return find_leaks(*(spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "benchmark")))


def drop_leaking(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without a passage of a benchmark item, in the columns they came with."""
    return docs.join(find_leaks(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
