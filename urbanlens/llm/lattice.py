"""Near-duplicate embeddings by lattice hashing.

Vectors are scaled to length one and projected to eight random dimensions per table.
The nearest point of the E8 lattice there is the vector's cell; a vector close to the
border of a neighbouring cell is entered in that one too. Vectors of equal label that
share a cell are compared, and linked where their cosine reaches the threshold. The
cells grow with the distance that the threshold allows, so six tables find practically
every link (over 0.999 of those at the threshold itself).

Equal vectors are one row with a count before they are hashed. A crowded cell is dealt to
blocks and compared block by block. Links are counted where they are found and never
listed: a pair that shares several cells counts in the first one. For the components
a task only tells which vectors of a cell hang together.

Vectors that are null, zero, or hold null or non-finite components link with nothing,
nor do rows without a label or an id. Shorter vectors count as padded with zeros.
Rows that repeat an id each get a row; their links lead to the same component. An
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanlens.llm.common import finite_vectors, materialize, matrix, small_batches, whole_groups
from urbanlens.operators.components import connected_components

COSINE = 0.98
TABLES = 6
#: Cell size in multiples of the distance that two linked vectors can have.
CELL = 6.0
#: Distance to a neighbouring cell, in cell sizes, up to which a vector is entered there too.
MARGIN = 0.06
#: Most vectors of a cell in one block.
BLOCK = 1000
#: Most crowded cells that are sent to every executor; more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000
_TILE = 256
_SALTS = 16


@lru_cache(maxsize=1)
def neighbours() -> np.ndarray:
    """The 240 shortest vectors of E8: two entries of one, or eight halves with an even number of minus signs."""
    whole = [[a if k == i else b if k == j else 0.0 for k in range(8)] for i, j in combinations(range(8), 2) for a, b in product((1.0, -1.0), repeat=2)]
    halves = [signs for signs in product((0.5, -0.5), repeat=8) if sum(s < 0 for s in signs) % 2 == 0]
    return np.array(whole + halves)


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """Nearest whole-number points whose entries have an even sum."""
    point = np.rint(x)
    rest = x - point
    odd = np.flatnonzero(point.sum(1) % 2)
    worst = np.abs(rest[odd]).argmax(1)
    point[odd, worst] += np.where(rest[odd, worst] >= 0, 1, -1)
    return point


def nearest_point(x: np.ndarray) -> np.ndarray:
    """The nearest E8 lattice point of each row."""
    whole, half = _nearest_even(x), _nearest_even(x - 0.5) + 0.5
    return np.where((((x - whole) ** 2).sum(1) <= ((x - half) ** 2).sum(1))[:, None], whole, half)


@lru_cache(maxsize=4)
def _projections(width: int) -> np.ndarray:
    """One 8-dimensional projection per table, at right angles as far as the width allows."""
    random, columns = np.random.default_rng(8), []
    while sum(c.shape[1] for c in columns) < 8 * TABLES:
        columns.append(np.linalg.qr(random.normal(size=(width, width // 8 * 8)))[0])
    return np.concatenate(columns, 1)[:, : 8 * TABLES]


def _unit(column: pa.Array, width: int) -> np.ndarray:
    values = matrix(column, width)
    # Scaled twice, so that squares neither overflow nor vanish.
    values /= np.abs(values).max(1, keepdims=True)
    return values / np.sqrt((values**2).sum(1, keepdims=True))


def cells(unit: np.ndarray, labels: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) of every cell that a vector is entered in."""
    width = unit.shape[1]
    projected = unit @ _projections(width) * (np.sqrt(width / 8) / (CELL * np.sqrt(2 - 2 * cosine) / np.sqrt(8)))
    factors = np.random.default_rng(9).integers(1, 1 << 62, (TABLES, 9)).astype(np.uint64) * np.uint64(2) + np.uint64(1)
    rows, keys = [], []
    for table in range(TABLES):
        x = projected[:, 8 * table : 8 * table + 8]
        point = nearest_point(x)
        row, near = np.nonzero((1 - (x - point) @ neighbours().T) / np.sqrt(2) <= MARGIN)
        row = np.concatenate([np.arange(len(x)), row])
        entered = np.concatenate([point, point[row[len(x) :]] + neighbours()[near]])
        key = ((2 * entered).astype(np.int64).astype(np.uint64) * factors[table, :8]).sum(1, dtype=np.uint64) + labels[row].astype(np.uint64) * factors[table, 8]
        key = (key ^ (key >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
        rows.append(row), keys.append(key.view(np.int64))
    return np.concatenate(rows), np.concatenate(keys)


def _enter(width: int, cosine: float, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, 2000):
        row, key = cells(_unit(batch.column("vector"), width), np.asarray(batch.column("label")), cosine)
        order = np.lexsort((key, row))
        starts = np.searchsorted(row[order], np.arange(batch.num_rows + 1)).astype(np.int32)
        keys = pa.ListArray.from_arrays(pa.array(starts), pa.array(key[order]))
        yield pa.RecordBatch.from_arrays([*batch.columns, keys], [*batch.schema.names, "keys"])


def _hang_together(linked: np.ndarray) -> np.ndarray:
    """For each row of a link matrix the first row that it is connected with."""
    root = np.arange(len(linked))
    linked = linked | np.eye(len(linked), dtype=bool)
    while True:
        least = np.where(linked, root, len(root)).min(1)
        least = least[least]
        if (least == root).all():
            return root
        root = least


def _link(width: int, cosine: float, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per vector and cell: links not counted in an earlier cell, and the smallest id it hangs together with."""
    for tile in whole_groups(batches, "cell", _TILE):
        ids, bucket, block, copies = (np.asarray(tile.column(c)) for c in ("id", "bucket", "block", "copies"))
        order = np.argsort(ids, kind="stable")
        ids, bucket, block, copies = ids[order], bucket[order], block[order], copies[order]
        unit = _unit(tile.column("vector"), width)[order]
        cross = np.asarray(tile.column("cross"))[order]
        linked = (unit @ unit.T >= cosine) & (bucket[:, None] == bucket) & (ids[:, None] != ids)
        linked &= ~cross[:, None] | (block[:, None] != block)
        touched = np.flatnonzero(linked.any(1))
        if not len(touched):
            continue
        linked = linked[np.ix_(touched, touched)]
        root = _hang_together(linked)
        lists = tile.column("keys").take(pa.array(order[touched]))
        lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
        row, keys = np.repeat(np.arange(len(touched)), np.diff(np.asarray(lists.offsets))), np.asarray(lists.flatten())
        # Pairs with a common key below that of this cell were counted there.
        earlier = keys < bucket[touched][row]
        _, column, shared = np.unique(keys[earlier], return_inverse=True, return_counts=True)
        name = np.cumsum(shared > 1) - 1
        several = shared[column] > 1
        has = np.zeros((len(touched), int((shared > 1).sum())), np.float32)
        has[row[earlier][several], name[column[several]]] = 1
        new = linked & (has @ has.T == 0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[touched]), pa.array(ids[touched][root]), pa.array(new @ copies[touched])], ["id", "root", "links"])


def link_near_vectors(vectors: DataFrame, vector: str = "embedding", cosine: float = COSINE) -> DataFrame:
    """(vec_id, n_links, component_id) of every row; vectors with different labels are never linked."""
    content = F.transform("vector", lambda x: x + F.lit(0).cast("float"))
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col(vector).alias("vector")).withColumn("vector", content)
    usable = finite_vectors(rows.where("vec_id is not null and label is not null"), "vector").where(F.exists("vector", lambda x: x != 0))
    distinct = materialize(usable.groupBy("label", "vector").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")))
    width = max(distinct.agg(F.max(F.size("vector"))).first()[0] or 0, 8)
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in distinct.schema)
    entered = materialize(distinct.mapInArrow(partial(_enter, width, cosine), f"{kinds}, keys array<long>").withColumn("keys", F.array_distinct("keys")))

    crowded = materialize(entered.select(F.explode("keys").alias("bucket")).groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > BLOCK))
    if crowded.count() <= BROADCAST_ROWS:
        crowded = F.broadcast(crowded)
    blocks = F.coalesce(F.ceil(F.col("n") / BLOCK), F.lit(1)).cast("int")
    placed = (
        entered.withColumn("bucket", F.explode("keys")).join(crowded, "bucket", "left")
        .withColumn("block", F.pmod(F.xxhash64("id"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select("id", "vector", "keys", "copies", "bucket", "block", (F.col("block") != F.col("other")).alias("cross"),
                F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other")).alias("cell"))
    )
    found = materialize(placed.repartition("cell").sortWithinPartitions("cell").mapInArrow(partial(_link, width, cosine), "id long, root long, links long"))

    roots = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    # A vector with very many copies is met by its copies in several parts.
    part = lambda c: F.pmod(F.xxhash64(c), F.lit(_SALTS))
    key = [F.xxhash64("label", "vector").alias("key"), F.xxhash64("vector", "label").alias("check")]
    answers = (
        distinct.select("id", "copies", *key).join(links, "id", "left").join(roots.withColumnRenamed("node", "id"), "id", "left")
        .select("key", "check", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("root", "id").alias("component_id"),
                F.explode(F.when(F.col("copies") > 1, F.sequence(F.lit(0), F.lit(_SALTS - 1)).cast("array<long>")).otherwise(F.array(part("id")))).alias("part"))
    )
    keyed = rows.select("vec_id", *(F.when(F.col("vec_id").isNotNull() & F.col("label").isNotNull(), k).alias(n) for k, n in zip(key, ("key", "check"))),
                        part("vec_id").alias("part"))
    return keyed.join(answers, ["key", "check", "part"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))


def near_vector_classes(spark, data_dir: str) -> DataFrame:
    """Every embedding with its number of near duplicates, its component, and whether it stays."""
    return link_near_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet")).withColumn("kept", F.col("vec_id") == F.col("component_id"))
