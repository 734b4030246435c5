"""Reading the five job inputs.

Inputs are the two tap feeds (station gates and on-board readers), the daily
bus-to-route assignments and the two fixed lookups. Each is resolved by name
under a source folder, in a fixed order, and columns are bound by name: extra
columns are ignored and a missing one fails the read, so a malformed delivery
stops the job before anything is written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faretap.schemas import INPUT_COLUMNS, INPUT_NAMES, RAW_TYPES


class InputError(RuntimeError):
    """An input is missing, unreadable or lacks an expected column."""


def input_path(source_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{source_dir.rstrip('/')}/{name}.{fmt}"


def read_input(spark: SparkSession, source_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one input by name and bind its expected columns by name.

    Parquet inputs keep their stored types; CSV inputs are read as text and
    cast by name (see :mod:`faretap.sources.csv_files`).
    """
    path = input_path(source_dir, name, fmt)
    try:
        if fmt == "parquet":
            df = spark.read.parquet(path)
        elif fmt == "csv":
            from faretap.sources.csv_files import read_tap_csv

            df = read_tap_csv(spark, path, name)
        else:
            raise InputError(f"unsupported input format {fmt!r}")
        missing = [c for c in INPUT_COLUMNS[name] if c not in df.columns]
        if missing:
            raise InputError(f"input {name} lacks columns {missing}")
        return df.select(*[_typed(df, c) for c in INPUT_COLUMNS[name]])
    except InputError:
        raise
    except Exception as exc:  # surfaced as one error type for the job
        raise InputError(f"cannot read input {name} at {path}: {exc}") from exc


def _typed(df: DataFrame, name: str):
    want = RAW_TYPES.get(name, "string")
    if df.schema[name].dataType.simpleString() == want:
        return F.col(name)
    return F.col(name).cast(want).alias(name)


@dataclass
class Inputs:
    """The five job inputs as lazily read DataFrames."""

    routes: DataFrame
    shelter_corridor: DataFrame
    realisasi_bus: DataFrame
    transaksi_halte: DataFrame
    transaksi_bus: DataFrame

    def feed(self, feed: str) -> DataFrame:
        return self.transaksi_halte if feed == "halte" else self.transaksi_bus


def read_inputs(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> Inputs:
    """Resolve all five inputs, failing on the first missing or unreadable one."""
    return Inputs(**{name: read_input(spark, source_dir, name, fmt) for name in INPUT_NAMES})


def input_row_counts(inputs: Inputs) -> DataFrame:
    """One row per input with its delivered row count, repeats included.

    Each count is a separate aggregate over one input; the five one-row
    results are unioned, so nothing but five numbers reaches the driver.
    """
    parts = [
        getattr(inputs, name).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("source"), F.col("rows")
        )
        for name in INPUT_NAMES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
