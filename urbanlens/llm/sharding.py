"""Shards of equal size that keep linked documents together, by balanced label propagation.

Documents with equal texts are linked. Every document starts in a shard that its
id decides. In each round the members of a group move to the shard that holds
most of their neighbours, as far as that shard has room: the largest groups move
first. Equal documents are interchangeable, so a group is a count per shard, and
a group larger than a shard fills one after the other. Documents without links
then fill what is left, which makes row counts exact: they differ by one at most.

No group is gathered in one task: rows are dealt to parts by their id, about as many
as the square root of the row count. Members are numbered inside their part, and a
table of one row per group and part says where each part begins, so neither a part nor
the parts of one group outgrow a task. Null texts count as empty texts, and link like
these. Repeated rows are placed like any other equal texts. An empty table gives no rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from urbanlens.llm.common import materialize, text_key

SHARDS = 16
ROUNDS = 8


def with_part(rows: DataFrame, parts: int, name: str) -> DataFrame:
    """Deal the rows to ``parts`` parts by their id; ``name`` makes one dealing differ from the next."""
    return rows.withColumn("_part", F.pmod(F.xxhash64("doc_id", F.lit(name)), F.lit(parts)))


def part_offsets(rows: DataFrame, key: str) -> DataFrame:
    """(key, _part, _before, _all): rows of the key in earlier parts, and in all parts."""
    group = Window.partitionBy(key)
    before = group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    return rows.groupBy(key, "_part").agg(F.count(F.lit(1)).alias("_n")).select(
        key, "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"), F.sum("_n").over(group).alias("_all"))


def numbered(rows: DataFrame, offsets: DataFrame, key: str, name: str) -> DataFrame:
    """Add ``name``: a number from 0 without gaps inside each value of ``key``, and the other columns of ``offsets``."""
    inside = Window.partitionBy(key, "_part").orderBy("doc_id")
    return (
        rows.withColumn("_inside", F.row_number().over(inside))
        .join(offsets, [key, "_part"])
        .withColumn(name, F.col("_before") + F.col("_inside") - 1)
        .drop("_before", "_inside", "_part", "_all")
    )


def _at(values: list, index: str) -> F.Column:
    return F.element_at(F.array(*map(F.lit, values)), (F.col(index) + 1).cast("int"))


def _move(pieces: DataFrame, capacity: list[int]) -> DataFrame | None:
    """One round over (group, shard, n). None if nothing can move."""
    load = {r.shard: r.n for r in pieces.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
    room = [max(c - load.get(i, 0), 0) for i, c in enumerate(capacity)]
    target = pieces.where(_at(room, "shard") > 0).groupBy("group").agg(F.max(F.struct("n", "shard")).alias("best"))
    wishes = (
        pieces.join(target, "group").where("shard <> best.shard and (n, shard) < (best.n, best.shard)")
        .select("group", "shard", "n", F.col("best.shard").alias("target"), F.floor(F.log2("best.n")).cast("int").alias("level"))
    )
    # At most one row per shard and power of two.
    demand = wishes.groupBy("target", "level").agg(F.sum("n").alias("n")).orderBy(F.desc("level")).collect()
    share: dict[int, list[tuple[int, float]]] = {}
    for r in demand:
        taken = min(r.n, room[r.target])
        room[r.target] -= taken
        if taken:
            share.setdefault(r.target, []).append((r.level, taken / r.n))
    if not share:
        return None
    part = F.coalesce(*(F.when((F.col("target") == t) & (F.col("level") == level), F.lit(s)) for t, all_ in share.items() for level, s in all_))
    chance = F.pmod(F.xxhash64("group", "shard"), F.lit(1 << 20)) / F.lit(1 << 20)
    moves = wishes.withColumn("moved", F.least("n", F.floor(F.col("n") * part + chance))).where("moved > 0")
    return materialize(
        pieces.union(moves.select("group", "shard", -F.col("moved"))).union(moves.select("group", "target", "moved"))
        .groupBy("group", "shard").agg(F.sum("n").alias("n")).where("n > 0")
    )


def assign_shards(docs: DataFrame, shards: int = SHARDS, rounds: int = ROUNDS) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot): ``slot`` counts from 0 without gaps in its shard."""
    text = F.coalesce("text", F.lit(""))
    nodes = materialize(docs.select(
        "doc_id", text_key().alias("group"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32")))
    total = nodes.count()
    parts = math.isqrt(total) + 1
    capacity = [total // shards + (i < total % shards) for i in range(shards)]
    nodes = with_part(nodes, parts, "member")
    offsets = materialize(part_offsets(nodes, "group"))
    # Each document starts in the shard of its part; only groups of two or more can move.
    start = F.pmod("_part", F.lit(shards)).cast("int")
    pieces = materialize(nodes.groupBy("group", start.alias("shard")).agg(F.count(F.lit(1)).alias("n"))
                         .join(offsets.where("_all > 1").select("group").distinct(), "group"))
    for _ in range(rounds):
        moved = _move(pieces, capacity)
        if moved is None:
            break
        pieces = moved
    # Each group's members take its places in order; at most one place per shard.
    places = pieces.groupBy("group").agg(F.sort_array(F.collect_list(F.struct("shard", "n"))).alias("places"))
    members = materialize(numbered(nodes, offsets.join(places, "group", "left"), "group", "member").withColumn("shard", F.expr(
        "aggregate(places, struct(member as rest, -1 as shard), (a, p) -> struct(a.rest - p.n as rest,"
        " if(a.rest >= 0 and a.rest < p.n, p.shard, a.shard) as shard), a -> a.shard)")).drop("places", "group", "member"))
    columns = ["doc_id", "size", "text_crc32", "shard", "slot"]
    linked = with_part(members.where("shard is not null"), parts, "slot")
    placed = materialize(numbered(linked, part_offsets(linked, "shard"), "shard", "slot").select(*columns))
    fits = (F.col("shard") >= 0) & (F.col("slot") < F.when(F.col("shard") >= 0, _at(capacity, "shard")))
    settled = placed.where(fits)
    used = {r.shard: r["count"] for r in settled.groupBy("shard").count().collect()}
    others = members.where("shard is null").select("doc_id", "size", "text_crc32").union(
        placed.where(~fits).select("doc_id", "size", "text_crc32"))
    shard, slot, before = F.lit(None).cast("int"), F.lit(None).cast("long"), 0
    for i, c in enumerate(capacity):
        inside = (F.col("place") >= before) & (F.col("place") < before + c - used.get(i, 0))
        shard, slot = F.when(inside, F.lit(i)).otherwise(shard), F.when(inside, F.col("place") - before + used.get(i, 0)).otherwise(slot)
        before += c - used.get(i, 0)
    others = with_part(others.withColumn("all", F.lit(0)), parts, "place")
    rest = numbered(others, part_offsets(others, "all"), "all", "place")
    return settled.union(rest.select("doc_id", "size", "text_crc32", shard.alias("shard"), slot.alias("slot")))


def document_shards(spark, data_dir: str) -> DataFrame:
    """All documents in 16 shards whose row counts differ by one at most."""
    return assign_shards(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
