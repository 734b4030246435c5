"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faretap.sinks.warehouse import new_run_dir

# A word is a run of characters other than ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The input table ``name`` of ``source_dir``."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def materialise(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    This cuts lineage: a lost executor costs a re-read, not a recomputation,
    and several consumers share one evaluation.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs`` plus ``__row``, a number of its own for every row.

    The table is written first, so a row has the same number each time it is read.
    """
    return materialise(docs.withColumn("__row", F.monotonically_increasing_id()), "rows")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, however often
    ``body`` refers to it (also inside nested lambdas)."""
    return F.transform(F.array(value), body)[0]


def null_safe_key(column: str) -> list[Column]:
    """Two plain equi-join keys that match like a null-safe comparison."""
    return [F.coalesce(F.col(column).cast("string"), F.lit("")), F.col(column).isNull()]


def words_of(text: Column) -> Column:
    """The words of ``text`` in order; null text has none."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), F.lit(0))


def word_count(text: Column) -> Column:
    """The number of words in ``text``; 0 when null."""
    return F.size(words_of(text)).cast("long")
