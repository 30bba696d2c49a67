"""Records that span several lines of a text file, read by many tasks.

Spark splits a text file at line ends, so a task can start inside a record: in a
quoted cell of a CSV file, or in an object of an indented JSON array. Whether a line
begins a record depends on everything before it, but only through one number: the
quotes seen so far, or the brackets still open. Each split adds up its own lines, a
prefix sum over the splits gives the number at the start of each, and from there
every split finds its records by itself. The lines at the head of a split that end
the record of an earlier one are sent back to it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urbanlens.checkpoints import materialize

SPLIT = ["file", "split"]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """(file, split, at, line): the lines of all files below ``path``, in the order (split, at) inside a file.

    Lines end at line feeds; a carriage return before one stays.
    """
    return spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("at"), F.col("value").alias("line"))


def join_lines(lines: DataFrame, step: Column, begins: Callable[[Column], Column], sums: DataFrame | None = None) -> DataFrame:
    """(file, split, record, text): lines joined to records, numbered from 1 in the split where they begin.

    ``step`` is what a line adds to the running number of its file, ``begins`` tells
    from that number whether the next line begins a record. The lines are shuffled
    once, by split; what crosses splits is at most one record each. ``sums`` gives each
    split's sum of ``step`` as ``_sum`` where it is known, and saves a pass over the lines.
    """
    earlier = (Window.unboundedPreceding, -1)
    splits = Window.partitionBy("file").orderBy("split").rowsBetween(*earlier)
    in_order = Window.partitionBy(*SPLIT).orderBy("at")
    lines = lines.withColumn("_step", step.cast("long"))
    if sums is None:
        sums = lines.groupBy(*SPLIT).agg(F.sum("_step").alias("_sum"))
    starts = sums.select(
        *SPLIT, F.coalesce(F.sum("_sum").over(splits), F.lit(0)).alias("_start"))
    running = F.col("_start") + F.coalesce(F.sum("_step").over(in_order.rowsBetween(*earlier)), F.lit(0))

    def joined(starts: DataFrame) -> DataFrame:
        return (
            lines.join(starts, SPLIT)
            .withColumn("_begins", begins(running).cast("int"))
            .withColumn("record", F.sum("_begins").over(in_order))
            .groupBy(*SPLIT, "record")
            .agg(F.array_join(F.array_sort(F.collect_list(F.struct("at", "line"))).line, "\n").alias("text"))
        )

    pieces = joined(starts)
    # Heads without a beginning belong to the last record that begins in an earlier split.
    # Only splits that start inside a record have one, so the others aren't joined for it.
    inside = joined(starts.where(~begins(F.col("_start")))).groupBy(*SPLIT).agg(
        F.max("record").alias("last"), F.max(F.when(F.col("record") == 0, F.col("text"))).alias("head"))
    owner = F.last(F.when(begins(F.col("_start")) | (F.col("last") > 0), F.col("split")), ignorenulls=True).over(splits)
    tails = (
        starts.join(inside, SPLIT, "left")
        .withColumn("owner", owner).where("head is not null and owner is not null")
        .groupBy("file", F.col("owner").alias("split"))
        .agg(F.array_join(F.array_sort(F.collect_list(F.struct("split", "head"))).head, "\n").alias("tail"))
    )
    last = F.col("record") == F.max("record").over(Window.partitionBy(*SPLIT))
    return pieces.where("record > 0").join(tails, SPLIT, "left").select(
        *SPLIT, "record", F.when(last & F.col("tail").isNotNull(), F.concat_ws("\n", "text", "tail")).otherwise(F.col("text")).alias("text"))


def _quotes() -> Column:
    return F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))


def csv_splits(lines: DataFrame) -> DataFrame:
    """What headers and records need to know of each split of CSV files, found in one pass and stored.

    ``_sum`` counts its quotes and ``top`` is its first line's ``at``. In the split that
    begins a file, ``first`` is the first line that isn't blank.
    """
    filled = F.when((F.col("split") == 0) & ~F.col("line").isin("", "\r"), F.struct("at", "line"))
    # Selected first, so that only lines that may be headers are sorted with their text.
    return materialize(
        lines.select(*SPLIT, "at", _quotes().alias("quotes"), filled.alias("filled"))
        .groupBy(*SPLIT).agg(F.sum("quotes").cast("long").alias("_sum"), F.min("at").alias("top"), F.min("filled").alias("first")))


def csv_records(lines: DataFrame, splits: DataFrame) -> DataFrame:
    """Records of CSV files, header included: a line begins one where the quotes before it are even in number.

    ``splits`` comes from :func:`csv_splits`.
    """
    return join_lines(lines, _quotes(), lambda n: n % 2 == 0, splits.select(*SPLIT, "_sum")).where("text <> '' and text <> '\\r'")


def first_csv_records(lines: DataFrame, splits: DataFrame) -> DataFrame:
    """(file, record, text): the record of ``csv_records`` that comes first in each file.

    It is mostly the first line that isn't blank, for which no lines need joining. Where
    that line leaves a quote open, the file's records are joined to find it.
    """
    tops = splits.where("first is not null").select("file", (F.col("first.at") - F.col("top") + 1).alias("record"), "first.line")
    is_open = _quotes() % 2 == 1
    found = tops.where(~is_open).select("file", "record", F.col("line").alias("text"))
    unfinished = tops.where(is_open).select("file")
    if unfinished.isEmpty():
        return found
    joined = csv_records(lines, splits).where("split = 0").join(F.broadcast(unfinished), "file")
    return found.union(joined.groupBy("file").agg(F.min(F.struct("record", "text")).alias("first")).select("file", "first.*"))


def json_array_pieces(spark: SparkSession, path: str) -> DataFrame:
    """Pieces of files that hold one JSON array each: whole objects, parted by commas, mostly one in a piece.

    JSON strings hold no line ends, so brackets outside of strings can be counted
    line by line. A line like ``}, {`` is cut after the comma.
    """
    lines = read_lines(spark, path)
    parts = F.split(F.regexp_replace("line", r"^([\s\]}]*[\]}]\s*,)(?=\s*[\[{])", "$1\n"), "\n")
    lines = lines.select(*SPLIT, "at", F.posexplode(parts).alias("part", "line")).withColumn("at", F.struct("at", "part")).drop("part")
    outside = F.regexp_replace(F.regexp_replace("line", r"\\.", ""), '"[^"]*"', "")
    count = lambda brackets: F.length(F.regexp_replace(outside, f"[^{brackets}]", ""))
    return join_lines(lines, count(r"\[{") - count(r"\]}"), lambda n: n <= 1)
