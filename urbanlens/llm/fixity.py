"""Fixity audit of archive replicas by Merkle trees over records and offset ranges.

Each record has a digest. Records whose offsets fall into the same range of
``RANGE_BYTES`` form a node, ``FANOUT`` neighbouring nodes form the next one, up to
one root per archive file. Two replicas compare roots first, and go down only
below nodes that differ, down to ranges. Their records are matched by id and digest:
where a record is missing or has another length, all later ones of its file have
moved, but are whole.

A node's children are bounded by the range and the fan-out, never by the size of
a file. Null payloads have the digest of an empty one. Repeated rows count as
records of their own: a replica with one copy less differs. Two empty replicas agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from urbanlens.llm.common import materialize

RANGE_BYTES = 1 << 18
FANOUT = 16
FILE_RECORDS = 1000


def warc_records(pages: DataFrame) -> DataFrame:
    """(file, offset, length, record_id, digest): pages as response records, ``FILE_RECORDS`` ids to a file.

    ``pages`` has page_id, url and html. Offsets are those the records have when written one after the other.
    """
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    head = F.concat_ws("\r\n", F.lit("WARC/1.1"), F.lit("WARC-Type: response"), F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
                       F.concat(F.lit("WARC-Target-URI: "), F.coalesce("url", F.lit(""))), F.concat(F.lit("Content-Length: "), F.octet_length(payload).cast("string")), F.lit("\r\n"))
    record = F.concat(F.encode(head, "UTF-8"), payload, F.lit(b"\r\n\r\n"))
    sized = pages.select(F.floor(F.coalesce("page_id", F.lit(-1)) / FILE_RECORDS).alias("file"), F.col("page_id").alias("record_id"),
                         F.octet_length(record).cast("long").alias("length"), F.sha2(record, 256).alias("digest"))
    before = Window.partitionBy("file").orderBy("record_id", "digest").rowsBetween(Window.unboundedPreceding, -1)
    return sized.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0))).select("file", "offset", "length", "record_id", "digest")


def _nodes(children: DataFrame, node: F.Column) -> DataFrame:
    """Digest of the ordered children of each node."""
    return children.groupBy("file", node.alias("node")).agg(
        F.sha2(F.concat_ws("", F.transform(F.sort_array(F.collect_list(F.struct("offset", "digest"))), lambda x: x.digest)), 256).alias("digest"),
        F.min("offset").alias("offset"))


def hash_tree(records: DataFrame, levels: int) -> list[DataFrame]:
    """Nodes of each level, (file, node, digest, offset), ranges first and roots last."""
    tree = [_nodes(records, F.floor(F.col("offset") / RANGE_BYTES))]
    for _ in range(levels):
        tree.append(_nodes(tree[-1], F.floor(F.col("node") / FANOUT)))
    return tree


def audit(one: DataFrame, other: DataFrame) -> DataFrame:
    """(file, offset, record_id, state, digest, other_digest) of the records that differ.

    ``state`` is ``changed``, ``missing`` (only in ``one``) or ``added`` (only in ``other``);
    ``offset`` is that in ``one``, for added records that in ``other``.
    """
    one, other = materialize(one), materialize(other)
    ranges = max((r[0] or 0) // RANGE_BYTES for r in (x.agg(F.max("offset")).first() for x in (one, other)))
    levels = 0
    while ranges:
        ranges, levels = ranges // FANOUT, levels + 1
    trees = [hash_tree(x, levels) for x in (one, other)]
    suspect = None
    for ours, theirs in zip(*map(reversed, trees)):
        if suspect is not None:
            parents = suspect.withColumnRenamed("node", "parent")
            ours, theirs = (x.withColumn("parent", F.floor(F.col("node") / FANOUT)).join(parents, ["file", "parent"], "left_semi") for x in (ours, theirs))
        pair = ours.select("file", "node", "digest").join(theirs.select("file", "node", F.col("digest").alias("other_digest")), ["file", "node"], "full")
        suspect = materialize(pair.where("not digest <=> other_digest").select("file", "node"))
    def inside(records: DataFrame) -> DataFrame:
        """Records in ranges that differ; copies of one are numbered."""
        near = records.withColumn("node", F.floor(F.col("offset") / RANGE_BYTES)).join(suspect, ["file", "node"], "left_semi")
        near = near.select("file", F.coalesce("record_id", F.lit(-1)).alias("key"), "record_id", "digest", "offset")
        return near.withColumn("copy", F.row_number().over(Window.partitionBy("file", "key", "digest").orderBy("offset")))

    def unmatched(ours: DataFrame, theirs: DataFrame) -> DataFrame:
        left = ours.join(theirs, ["file", "key", "digest", "copy"], "left_anti")
        return left.withColumn("nth", F.row_number().over(Window.partitionBy("file", "key").orderBy("offset"))).drop("copy")

    ours, theirs = inside(one), inside(other)
    lost, new = unmatched(ours, theirs), unmatched(theirs, ours)
    new = new.select("file", "key", "nth", *(F.col(c).alias(f"other_{c}") for c in ("record_id", "digest", "offset")))
    state = F.when(F.col("other_digest").isNull(), "missing").when(F.col("digest").isNull(), "added").otherwise("changed")
    return lost.join(new, ["file", "key", "nth"], "full").select(
        "file", F.coalesce("offset", "other_offset").alias("offset"), F.coalesce("record_id", "other_record_id").alias("record_id"),
        state.alias("state"), "digest", "other_digest")
