"""Reading job inputs delivered as CSV files.

Tap feeds arrive as headered CSV files whose column order may differ from
file to file, so each file's own header must bind its columns by name. Files
are read as numbered lines and parsed with the extract rules of
:mod:`faretap.sources.extracts` (quoted fields, null spellings, typed
columns, bad lines set aside).

Line numbers are exact without reading a file in one task: every row carries
its split's start offset and a per-task row counter, a small per-split table
gives how many lines earlier splits of the same file hold, and the number is
that offset plus the row's place in its split. The feed position of a record
is the file's rank by path times 2^32 plus its line number, unless the file
carries a ``src_order`` column of its own.

Lookups (routes, shelters, assignments) are plain headered CSV files and are
read with Spark's CSV reader, all columns as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faretap.schemas import FEED_INPUTS, INPUT_COLUMNS, NULL_TOKENS, ORDER_COLUMN, RAW_TYPES
from faretap.sources.extracts import parsed_lines


def decoded(path: Column) -> Column:
    """A file's address with its %-escapes resolved; a plus sign is no escape there."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def numbered_lines(spark: SparkSession, path: str | list[str], full_path: bool = False) -> DataFrame:
    """(file_name, line_no, line) of every line of the text files at ``path``.

    With ``full_path`` the name holds the folders too, which tells files of the
    same name apart.
    Lines split on LF only, so a final CR stays on its line.
    """
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
    )
    splits = raw.groupBy("_path", "_block").agg(F.min("_row").alias("_first_row"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    # One row per split; it is derived from a full scan, so instead of a
    # counted broadcast the join is left to adaptive execution.
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    return raw.join(splits, ["_path", "_block"]).select(
        (decoded(F.col("_path")) if full_path else decoded(F.regexp_extract("_path", r"([^/]+)$", 1))).alias("file_name"),
        (F.col("_before") + F.col("_row") - F.col("_first_row") + 1).cast("bigint").alias("line_no"),
        "line",
    )


def read_feed_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A tap feed from headered CSV files, columns bound by each file's header."""
    lines = numbered_lines(spark, path, full_path=True)
    rows = parsed_lines(lines, extra=[ORDER_COLUMN]).where(F.col("reason").isNull())
    # Ranking file names orders one row per file (the file list), not lines.
    files = lines.select("file_name").distinct().withColumn(
        "_file_rank", F.dense_rank().over(Window.orderBy("file_name")).cast("bigint")
    )
    derived = F.shiftleft(F.col("_file_rank"), 32) + F.col("line_no")
    rows = rows.join(files, "file_name").withColumn(
        ORDER_COLUMN, F.coalesce(F.col(ORDER_COLUMN).try_cast("bigint"), derived)
    )
    return rows.select(*INPUT_COLUMNS[name])


def read_lookup_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A lookup from headered CSV files, all text, null spellings as null."""
    df = spark.read.option("header", True).option("escape", '"').option("nullValue", "").csv(path)
    cols = []
    for c in INPUT_COLUMNS[name]:
        v = F.when(F.col(c).isin(NULL_TOKENS), F.lit(None).cast("string")).otherwise(F.col(c))
        want = RAW_TYPES.get(c, "string")
        cols.append((v if want == "string" else v.cast(want)).alias(c))
    return df.select(*cols)


def read_tap_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """One job input from CSV: feeds by per-file header, lookups by header."""
    if name in FEED_INPUTS.values():
        return read_feed_csv(spark, path, name)
    return read_lookup_csv(spark, path, name)
