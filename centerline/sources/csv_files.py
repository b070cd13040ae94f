"""Reading landed call CSV files as text, with each record's line number.

All values are read as strings, so identifiers such as ``007`` keep their
zeros. The header row of each file names the columns; repeated header names
become ``name_1``, ``name_2``. Every file in one batch must carry the same
header, because later steps bind columns by position. Line numbers come from
each record's position in its file (header is line 1).

Quoted fields may hold line breaks, so where a record begins depends on all
quotes before it. Files are still read in splits: a line either keeps the state
(inside quotes or not), flips it or fixes it, so the lines of a split add up to
one such effect, and the effects of the splits before give each split its start.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from centerline.functions.text import null_tokens_to_null
from centerline.operators.roles import unique_headers

# A value no upload contains, so the reader never turns text into null
# itself; null tokens are mapped afterwards, exactly as listed.
_NO_NULL = "\u0000no-null\u0000"


def csv_headers(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """The header line of every file (one row per file)."""
    lines = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", pattern)
             .text(folder).select("value", F.col("_metadata.file_path").alias("file_path"),
                                  F.col("_metadata.file_block_start").alias("block"),
                                  F.monotonically_increasing_id().alias("_id")))
    # Rows of a split keep file order, so the smallest id in the first split
    # is the file's first line.
    firsts = lines.where(F.col("block") == 0).groupBy("file_path").agg(
        F.min_by("value", "_id").alias("header"))
    return firsts


def scan_csv(spark: SparkSession, folder: str, pattern: str = "*.csv",
             delimiter: str = ",") -> DataFrame:
    """Every record of the CSV files under ``folder`` as text, with upload_file and line_number.

    Raises when files of the batch have different headers.
    """
    headers = csv_headers(spark, folder, pattern).select("header").distinct().take(2)
    if not headers:
        raise ValueError(f"no CSV files under {folder}")
    if len(headers) > 1:
        raise ValueError("files of one batch carry different headers; bind columns per file")
    import csv
    names = unique_headers(next(csv.reader([headers[0]["header"]], delimiter=delimiter)))
    options = {"sep": delimiter, "escape": '"', "nullValue": _NO_NULL, "emptyValue": "", "maxCharsPerColumn": "-1"}
    rows = csv_records(spark, folder, pattern, delimiter).where("line_number > 1").select(
        F.from_csv("record", F.lit(", ".join(f"_c{i} string" for i in range(len(names)))), options).alias("r"),
        "upload_file", "line_number")
    return rows.select(*[null_tokens_to_null(F.col(f"r._c{i}")).alias(n) for i, n in enumerate(names)],
                       "upload_file", "line_number")


def _unclosed(delimiter: str) -> str:
    """Matches a line that ends inside quotes, if it begins outside."""
    other = f"[^{re.escape(delimiter)}]"
    quoted = '"[^"]*+(?:""[^"]*+)*+'
    return f'^(?:(?:{quoted}"{other}*+|(?!"){other}*+){re.escape(delimiter)})*+{quoted}$'


def _states(out: Column, inside: Column, order: str, keys: list[str]) -> tuple[Column, Column]:
    """(state that a row fixes, less the flips so far, else null; flips before it) within each group.

    ``out`` and ``inside`` say whether a row ends inside quotes if it begins outside, or inside.
    """
    before = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    through = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    flips = (out & ~inside).cast("int")
    fixed = F.when(out == inside, F.pmod(out.cast("int") - F.sum(flips).over(through), F.lit(2)))
    return fixed, F.coalesce(F.sum(flips).over(before), F.lit(0))


def _begins(fixed: str, flips: str, entry: int, order: str, keys: list[str]) -> Column:
    """Whether a row begins inside quotes, for a group that begins outside (0) or inside (1)."""
    before = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return F.pmod(F.coalesce(F.last(fixed, ignorenulls=True).over(before), F.lit(entry)) + F.col(flips), F.lit(2)) == 1


def csv_records(spark: SparkSession, folder: str, pattern: str = "*.csv", delimiter: str = ",") -> DataFrame:
    """(upload_file, line_number, record): each record's text, line breaks in quotes included.

    Blank lines between records are left out and don't count. A quote that is
    never closed takes the rest of its file into one record.
    """
    split, file = ["upload_file", "_block"], ["upload_file"]
    lines = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", pattern).option("lineSep", "\n")
             .text(folder).select("value", F.col("_metadata.file_path").alias("upload_file"),
                                  F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_id")))
    lines = lines.withColumn("_out", F.col("value").rlike(_unclosed(delimiter))).withColumn(
        "_in", F.concat(F.lit('"'), "value").rlike(_unclosed(delimiter)))
    fixed, flips = _states(F.col("_out"), F.col("_in"), "_id", split)
    lines = lines.withColumns({"_fixed": fixed, "_flips": flips})
    text = F.regexp_replace("value", "\r$", "") != ""
    lines = lines.withColumns({f"_in{k}": _begins("_fixed", "_flips", k, "_id", split) for k in (0, 1)})
    end = lambda k: F.when(F.col(f"_in{k}"), F.col("_in")).otherwise(F.col("_out"))
    blocks = lines.groupBy(*split).agg(*[F.max_by(end(k), "_id").alias(f"_end{k}") for k in (0, 1)],
                                       *[F.count_if(~F.col(f"_in{k}") & text).alias(f"_records{k}") for k in (0, 1)])
    fixed, flips = _states(F.col("_end0"), F.col("_end1"), "_block", file)
    blocks = blocks.withColumns({"_fixed": fixed, "_flips": flips})
    blocks = blocks.withColumn("_entry", _begins("_fixed", "_flips", 0, "_block", file))
    earlier = Window.partitionBy(*file).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(*split, "_entry", F.coalesce(F.sum(
        F.when(F.col("_entry"), F.col("_records1")).otherwise(F.col("_records0"))).over(earlier), F.lit(0)).alias("_before"))

    placed = lines.join(blocks, split).withColumn("_inside", F.when(F.col("_entry"), F.col("_in1")).otherwise(F.col("_in0")))
    through = Window.partitionBy(*split).orderBy("_id").rowsBetween(Window.unboundedPreceding, 0)
    placed = placed.withColumn("line_number", F.col("_before") + F.sum((~F.col("_inside") & text).cast("int")).over(through))
    whole = ~F.col("_inside") & ~F.col("_out")
    several = placed.where(~whole).groupBy("upload_file", "line_number").agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("_block", "_id", "value"))), lambda x: x["value"]), "\n").alias("value"))
    return placed.where(whole & text).select("upload_file", "line_number", "value").unionByName(several).select(
        "upload_file", "line_number", F.regexp_replace("value", "\r$", "").alias("record"))
