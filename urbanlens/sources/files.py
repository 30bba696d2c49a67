"""CSV and JSON sources and sinks.

CSV files are written the way spreadsheet users expect them: a header, nulls as
empty cells, quotes doubled inside quoted cells, no trimming, and optionally a
UTF-8 byte-order mark. JSON is written as JSON Lines with explicit nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from urbanlens.checkpoints import materialize
from urbanlens.sources.records import csv_records, csv_splits, first_csv_records, json_array_pieces, read_lines

BOM = "\ufeff"

# Options shared by the CSV reader and writer.
_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

# Tokens read as missing values, besides the empty cell.
NA_TOKENS = ("", "NA", "N/A", "NaN", "nan", "null", "NULL", "None", "#N/A", "n/a", "<NA>")


def write_csv(df: DataFrame, path: str, bom: bool = False, mode: str = "overwrite") -> None:
    """Write ``df`` as headed CSV files under ``path``.

    With ``bom`` the first header cell starts with a UTF-8 byte-order mark, so
    every part file opens correctly in spreadsheet tools.
    """
    out = df
    if bom and df.columns:
        first = df.columns[0]
        out = df.withColumnRenamed(first, BOM + first)
    (
        out.write.mode(mode)
        .options(**_CSV_OPTIONS)
        .option("nullValue", "")
        .option("emptyValue", "")
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed UTF-8 CSV, with or without a byte-order mark, into the named and typed columns.

    Empty cells and the usual missing-value tokens become null, as do columns that
    a file lacks and values that don't fit the type.
    """
    known = lambda field: F.when(~F.col(field.name).isin(*NA_TOKENS), F.col(field.name))
    return read_text_csv(spark, path, [f.name for f in schema.fields]).select(
        *[(known(f) if isinstance(f.dataType, T.StringType) else known(f).try_cast(f.dataType)).alias(f.name) for f in schema.fields])


def read_text_csv(spark: SparkSession, path: str, columns: list[str], keep: tuple[str, ...] = ()) -> DataFrame:
    """The named columns of headed UTF-8 CSV as unchanged text, whatever their order in each file.

    Names are compared without regard to case. Empty cells and columns that a file
    lacks are null. Quoted cells may span lines; large files are read by many tasks
    all the same. ``keep`` passes on ``file``, ``split`` and ``record``, which give a
    record's place: its file, and the order (split, record) in it.
    """
    lines = read_lines(spark, path)
    splits = csv_splits(lines)
    first = materialize(first_csv_records(lines, splits).withColumn("text", F.ltrim("text", F.lit(BOM))))
    # There is one header per file, so it is broadcast: a join by file would put a whole file in one task.
    # No header has more fields than commas and one.
    commas = first.agg(F.max(F.length("text") - F.length(F.replace("text", F.lit(","), F.lit(""))))).first()[0] or 0
    names = F.transform("_cells", F.lower)
    place = lambda name: F.nullif(F.array_position(names, F.lit(name.lower())), F.lit(0)) - 1
    headers = _with_cells(first, commas + 1).select(
        "file", F.col("record").alias("_header"), F.array(*[place(c).cast("int") for c in columns]).alias("_places"))
    cells = _with_cells(
        csv_records(lines, splits).join(F.broadcast(headers), "file").where((F.col("split") > 0) | (F.col("record") > F.col("_header"))), commas + 1)
    return cells.select(*keep, *[
        F.nullif(F.get("_cells", F.get("_places", F.lit(i))), F.lit("")).alias(c) for i, c in enumerate(columns)])


def _with_cells(records: DataFrame, n: int) -> DataFrame:
    """Add ``_cells``: the first ``n`` cells of each record's ``text``.

    ``inline`` and ``explode`` keep the optimizer from copying the parse, or the array of all cells, into
    every expression and filter that uses a cell. Such code is too long for Java to compile.
    """
    names = [f"c{i}" for i in range(n)]
    row = F.from_csv(F.regexp_replace("text", r"\r\z", ""), ", ".join(f"{c} string" for c in names),
                     {**_CSV_OPTIONS, "header": "false", "multiLine": "true"})
    return records.select("*", F.inline(F.array(row))).select(
        *[c for c in records.columns if c != "text"], F.explode(F.array(F.array(*names))).alias("_cells"))


def write_json(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as UTF-8 JSON Lines, keeping null fields as explicit nulls."""
    df.write.mode(mode).option("ignoreNullFields", "false").option("encoding", "UTF-8").json(path)


def read_json_array_files(spark: SparkSession, path: str, item_schema: T.StructType) -> DataFrame:
    """Records of files that each hold one JSON array of objects, with ``file`` and 0-based ``position``.

    A file whose records stand on lines of their own is read by many tasks. The
    records are written once to the checkpoint folder, where they are counted per
    split; those counts give the positions.
    """
    pieces = json_array_pieces(spark, path)
    body = F.btrim(F.col("text"), F.lit(" \t\r\n,[]" + BOM))
    items = F.when(body != "", F.from_json(F.concat(F.lit("["), body, F.lit("]")), T.ArrayType(item_schema)))
    parsed = pieces.select("file", "split", "record", items.alias("items")).withColumn("n", F.greatest(F.size("items"), F.lit(0)))
    inside = Window.partitionBy("file", "split").orderBy("record").rowsBetween(Window.unboundedPreceding, -1)
    counted = materialize(parsed.withColumn("_before", F.coalesce(F.sum("n").over(inside), F.lit(0))).where("n > 0"))
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counted.groupBy("file", "split").agg(F.sum("n").alias("_n")).select(
        "file", "split", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    exploded = counted.join(offsets, ["file", "split"]).select("file", "_before", "_offset", F.posexplode("items").alias("at", "item"))
    return exploded.select("file", (F.col("_offset") + F.col("_before") + F.col("at")).cast("int").alias("position"), "item.*")
