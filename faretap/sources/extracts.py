"""Reading delivered CSV extract files line by line.

Operators deliver tap extracts as headered CSV files whose column order varies
(and may carry an extra ``source_system`` column). The lines arrive as a table
of (file_name, line_no, line), so the whole parse is a set of DataFrame
expressions: no row leaves the JVM.

Rules:

* a final CR on a line is dropped and empty lines are skipped;
* line 1 of each file is its header; the feed is ``halte`` when the header
  names ``shelter_name_var``, else ``bus``;
* fields split on commas outside double quotes; a quoted field loses its
  quotes and doubled quotes become one;
* a field that is empty or one of the null spellings is null;
* fields bind to the header by name; absent columns are null;
* balances and fare are integers, coordinates decimals, the two flags
  true/false in any case; everything else stays text as delivered.

A data line is rejected, with a reason, when its field count differs from
the header's (``field_count``), when a numeric field is not a number of its
type (``bad_number``), or when a flag is neither true nor false
(``bad_boolean``), checked in that order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faretap.schemas import (
    BOOLEAN_COLUMNS,
    DECIMAL_COLUMNS,
    FEED_COLUMNS,
    HALTE_COLUMNS,
    BUS_COLUMNS,
    INTEGER_COLUMNS,
    NULL_TOKENS,
)

# Commas followed by an even number of double quotes up to the end of the
# line lie outside quoted fields.
_FIELD_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*\z)'
_QUOTED = r'(?s)^"(.*)"\z'
_INTEGER = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Every column a tap extract may carry, in output order.
SCAN_COLUMNS = ["uuid", "waktu_transaksi", "shelter_name_var", "terminal_name_var", "armada_id_var",
                "no_body_var"] + [c for c in HALTE_COLUMNS[4:]]
SCAN_TYPES = {
    **{c: "int" for c in INTEGER_COLUMNS},
    **{c: "double" for c in DECIMAL_COLUMNS},
    **{c: "boolean" for c in BOOLEAN_COLUMNS},
}


def clean_lines(feed_lines: DataFrame) -> DataFrame:
    """Lines without their final CR, empty lines removed."""
    text = F.regexp_replace("line", r"\r\z", "")
    return feed_lines.select("file_name", "line_no", text.alias("text")).where(F.col("text") != "")


def _unquote(field: Column) -> Column:
    inner = F.regexp_extract(field, _QUOTED, 1)
    return F.when(field.rlike(_QUOTED), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def _null_token(field: Column) -> Column:
    return F.when((field == "") | field.isin(NULL_TOKENS), F.lit(None).cast("string")).otherwise(field)


def split_fields(text: Column) -> Column:
    """CSV fields of a line: quote-aware split, unquoted, null spellings null."""
    return F.transform(F.split(text, _FIELD_SPLIT, -1), lambda f: _null_token(_unquote(f)))


def headers(lines: DataFrame) -> DataFrame:
    """(file_name, header, feed) per file, from its line 1."""
    return lines.where(F.col("line_no") == 1).select(
        "file_name",
        F.transform(F.split("text", _FIELD_SPLIT, -1), _unquote).alias("header"),
    ).withColumn(
        "feed", F.when(F.array_contains("header", "shelter_name_var"), "halte").otherwise("bus")
    )


def _bound(fields: Column, header: Column, name: str) -> Column:
    return F.get(fields, F.array_position(header, F.lit(name)).cast("int") - 1)


def parsed_lines(feed_lines: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Every data line with its fields bound by header name (as text), the
    typed values, and the reject reason (null for a good line). ``extra``
    names more header columns to carry as text."""
    lines = clean_lines(feed_lines)
    # One header per file, derived from the whole line table: counting it up
    # front would cost a full extra scan, so the join carries no hint and
    # adaptive execution broadcasts it once its measured size is known.
    hdr = headers(lines)
    data = lines.where(F.col("line_no") > 1).join(hdr, "file_name")
    data = data.withColumn("fields", split_fields(F.col("text")))
    raw = {c: _bound(F.col("fields"), F.col("header"), c) for c in SCAN_COLUMNS}
    typed = {}
    bad_number = F.lit(False)
    bad_boolean = F.lit(False)
    for c, kind in SCAN_TYPES.items():
        v = raw[c]
        if kind == "int":
            val = F.when(v.rlike(_INTEGER), v.try_cast("int"))
            bad_number = bad_number | (v.isNotNull() & val.isNull())
        elif kind == "double":
            val = F.when(v.rlike(_DECIMAL), v.try_cast("double"))
            bad_number = bad_number | (v.isNotNull() & val.isNull())
        else:
            low = F.lower(v)
            val = F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))
            bad_boolean = bad_boolean | (v.isNotNull() & val.isNull())
        typed[c] = val
    reason = (
        F.when(F.size("fields") != F.size("header"), F.lit("field_count"))
        .when(bad_number, F.lit("bad_number"))
        .when(bad_boolean, F.lit("bad_boolean"))
    )
    cols = [typed.get(c, raw[c]).alias(c) for c in SCAN_COLUMNS]
    more = [_bound(F.col("fields"), F.col("header"), c).alias(c) for c in (extra or [])]
    return data.select("file_name", "line_no", "feed", *cols, *more, reason.alias("reason"))


def scan_extracts(feed_lines: DataFrame) -> DataFrame:
    """Typed tap rows of every good data line."""
    return parsed_lines(feed_lines).where(F.col("reason").isNull()).drop("reason")


def rejected_lines(feed_lines: DataFrame) -> DataFrame:
    """(file_name, line_no, reason) of every data line that cannot be read."""
    return parsed_lines(feed_lines).where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "reason"
    )


def header_check(feed_lines: DataFrame) -> DataFrame:
    """Per file: feed, whether the expected columns appear in order, missing
    and extra columns (sorted), and the number of data lines."""
    lines = clean_lines(feed_lines)
    hdr = lines.where(F.col("line_no") == 1).select(
        "file_name", F.split("text", ",", -1).alias("header")
    )
    halte = F.array(*[F.lit(c) for c in FEED_COLUMNS["halte"]])
    bus = F.array(*[F.lit(c) for c in BUS_COLUMNS])
    feed = F.when(F.array_contains("header", "shelter_name_var"), "halte").otherwise("bus")
    expected = F.when(feed == "halte", halte).otherwise(bus)
    h = F.col("header")
    in_order = F.filter(h, lambda x: F.array_contains(expected, x)) == F.filter(
        expected, lambda x: F.array_contains(h, x)
    )
    counts = lines.where(F.col("line_no") > 1).groupBy("file_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("data_lines")
    )
    return (
        hdr.select(
            "file_name",
            feed.alias("feed"),
            in_order.alias("in_order"),
            F.array_sort(F.array_except(expected, h)).alias("missing_columns"),
            F.array_sort(F.array_except(h, expected)).alias("extra_columns"),
        )
        .join(counts, "file_name", "left")
        .fillna(0, subset=["data_lines"])
    )
