"""Reading delimited text files stored line by line, each file with its own delimiter.

Input is a table of raw lines: ``file_id``, ``line_no`` (1-based) and ``raw``
bytes. Line 1 of each file is its header. The delimiter of a file is the
candidate that occurs most often in its header (the earlier candidate wins a
tie). Fields are split on the delimiter outside double quotes; quoted fields
lose their quotes and doubled quotes become one. Lines with more fields than
the header are skipped, shorter ones padded with nulls, empty fields are null.

Everything runs as column expressions on the lines; the only shuffle joins each
line to its file's header.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Candidate delimiters, in order of preference on a tie.
DELIMITERS = (";", ",", "\t", "|")


def _outside_quotes(delim: str) -> str:
    # The delimiter followed by an even number of quotes up to the end of line.
    return re.escape(delim) + '(?=(?:[^"]*"[^"]*")*[^"]*$)'


def _count(text: Column, delim: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(delim), F.lit("")))


def detect_delimiter(header: Column, candidates: Sequence[str] = DELIMITERS) -> Column:
    """The candidate occurring most often in ``header``; the earlier one on a tie."""
    counts = [_count(header, d) for d in candidates]
    expr = None
    for i, d in enumerate(candidates[:-1]):
        cond = F.lit(True)
        for j in range(i + 1, len(candidates)):
            cond = cond & (counts[i] >= counts[j])
        expr = F.when(cond, F.lit(d)) if expr is None else expr.when(cond, F.lit(d))
    return expr.otherwise(F.lit(candidates[-1]))


def split_fields(line: Column, delim: Column, candidates: Sequence[str] = DELIMITERS) -> Column:
    """Fields of ``line`` split on ``delim`` outside double quotes, unquoted, empty as null."""
    expr = None
    for d in candidates:
        parts = F.split(line, _outside_quotes(d), -1)
        expr = F.when(delim == d, parts) if expr is None else expr.when(delim == d, parts)

    def unquote(f: Column) -> Column:
        inner = F.regexp_replace(f.substr(F.lit(2), F.length(f) - 2), '""', '"')
        value = F.when(f.rlike('^"[\\s\\S]*"$') & (F.length(f) >= 2), inner).otherwise(f)
        return F.nullif(value, F.lit(""))

    return F.transform(expr, unquote)


def scan_delimited_lines(
    lines: DataFrame, columns: Sequence[str], encoding: str = "ISO-8859-1"
) -> DataFrame:
    """Typed-as-text records from raw delimited lines, per file's own delimiter.

    ``columns`` name the first header fields by position. Returns file_id,
    line_no and those columns.
    """
    decoded = lines.select(
        "file_id", "line_no", F.decode(F.col("raw"), encoding).alias("line")
    )
    headers = decoded.where(F.col("line_no") == 1).select("file_id", F.col("line").alias("_header"))
    records = split_by_header(decoded.where(F.col("line_no") > 1), headers, columns)
    return records.withColumn("line_no", F.col("line_no").cast("int"))


def split_by_header(lines: DataFrame, headers: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fields of each ``line`` by the header (``_header``) of its ``file_id``, beside the other columns."""
    ids = [c for c in lines.columns if c != "line"]
    headers = headers.withColumn("_delim", detect_delimiter(F.col("_header")))
    headers = headers.withColumn("_n_fields", F.size(split_fields(F.col("_header"), F.col("_delim"))))
    joined = lines.where(F.col("line") != "").join(headers, "file_id").where(F.col("line") != F.col("_header"))
    fields = joined.select(
        *ids, "_n_fields", split_fields(F.col("line"), F.col("_delim")).alias("_f")
    ).where(F.size("_f") <= F.col("_n_fields"))
    return fields.select(*ids, *[F.get(F.col("_f"), i).alias(name) for i, name in enumerate(columns)])


def read_delimited_files(
    spark: SparkSession, folder: str, columns: Sequence[str], encoding: str = "ISO-8859-1"
) -> DataFrame:
    """Records of all delimited files below ``folder``, each by its first non-empty line as header.

    The text source keeps a line's bytes as they are, so decoding them here is
    exact, and large files split. Returns ``file_id`` (the path) and the columns.
    """
    place = F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id().alias("at"))
    lines = spark.read.option("recursiveFileLookup", "true").text(folder).select(
        F.col("_metadata.file_path").alias("file_id"), place.alias("place"),
        F.decode(F.col("value").cast("binary"), encoding).alias("line"))
    headers = lines.where(F.col("line") != "").groupBy("file_id").agg(F.min_by("line", "place").alias("_header"))
    return split_by_header(lines.drop("place"), headers, columns)
