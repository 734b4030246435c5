"""Ordered neighbours and running sums per key without one task per key.

A window partitioned by a key sends every row of that key to one task, so a
key holding a large share of the data (a shared or default card number, say)
becomes one long task. These helpers split each key into ordered buckets
(for taps, minutes of the day): the window runs per (key, bucket), and the
rows at bucket edges are stitched together through a small per-bucket table,
whose window holds at most one row per bucket of a key. Results equal those of
the plain window over the key, because buckets are monotone in the order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def minute_of_day(ts: Column) -> Column:
    """Minute of the day of a zone-less timestamp: the ordering bucket within
    a card and day, monotone in time and free of any time zone."""
    return F.hour(ts) * 60 + F.minute(ts)


def minute_number(ts: Column) -> Column:
    """Minutes from a fixed day to a zone-less timestamp: an ordering bucket that
    runs on across midnight."""
    return F.unix_date(F.to_date(ts)) * 1440 + minute_of_day(ts)


def _edge_struct(order: list[str], values: list[str]) -> Column:
    """Order columns first (so min/max pick the edge row), then the values."""
    return F.struct(
        *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
        *[F.col(v).alias(f"_v_{v}") for v in values],
    )


def next_row(df: DataFrame, keys: list[str], bucket: Column, order: list[str], values: list[str],
             prefix: str = "next_") -> DataFrame:
    """``df`` with ``prefix + v`` holding each row's next row's values in
    ``order`` within ``keys`` (null for the last row); ``bucket`` must not
    decrease along ``order``."""
    b = "_bucket"
    data = df.withColumn(b, bucket)
    inner = Window.partitionBy(*keys, b).orderBy(*order)
    data = data.withColumn("_has_next", F.lead(F.lit(True)).over(inner))
    for v in values:
        data = data.withColumn(prefix + v, F.lead(v).over(inner))
    firsts = data.groupBy(*keys, b).agg(F.min(_edge_struct(order, values)).alias("_first"))
    across = Window.partitionBy(*keys).orderBy(b)
    firsts = firsts.select(*keys, b, F.lead("_first").over(across).alias("_next_first"))
    joined = data.join(firsts, [*keys, b], "left")
    out = joined.select(
        *[c for c in data.columns if c not in ("_has_next",) and not c.startswith(prefix)],
        *[
            F.when(F.col("_has_next").isNull(), F.col("_next_first")[f"_v_{v}"]).otherwise(F.col(prefix + v)).alias(prefix + v)
            for v in values
        ],
    )
    return out.drop(b)


def prev_row(df: DataFrame, keys: list[str], bucket: Column, order: list[str], values: list[str],
             prefix: str = "prev_") -> DataFrame:
    """``df`` with ``prefix + v`` holding each row's previous row's values."""
    b = "_bucket"
    data = df.withColumn(b, bucket)
    inner = Window.partitionBy(*keys, b).orderBy(*order)
    data = data.withColumn("_has_prev", F.lag(F.lit(True)).over(inner))
    for v in values:
        data = data.withColumn(prefix + v, F.lag(v).over(inner))
    lasts = data.groupBy(*keys, b).agg(F.max(_edge_struct(order, values)).alias("_last"))
    across = Window.partitionBy(*keys).orderBy(b)
    lasts = lasts.select(*keys, b, F.lag("_last").over(across).alias("_prev_last"))
    joined = data.join(lasts, [*keys, b], "left")
    out = joined.select(
        *[c for c in data.columns if c not in ("_has_prev",) and not c.startswith(prefix)],
        *[
            F.when(F.col("_has_prev").isNull(), F.col("_prev_last")[f"_v_{v}"]).otherwise(F.col(prefix + v)).alias(prefix + v)
            for v in values
        ],
    )
    return out.drop(b)


def running_sum(df: DataFrame, keys: list[str], bucket: Column, order: list[str], value: str,
                name: str) -> DataFrame:
    """``df`` with ``name`` = sum of ``value`` over rows up to each row in
    ``order`` within ``keys``."""
    b = "_bucket"
    data = df.withColumn(b, bucket)
    inner = Window.partitionBy(*keys, b).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    data = data.withColumn("_inner_sum", F.sum(value).over(inner))
    totals = data.groupBy(*keys, b).agg(F.sum(value).alias("_bucket_sum"))
    across = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*keys, b, F.coalesce(F.sum("_bucket_sum").over(across), F.lit(0)).alias("_before"))
    return data.join(totals, [*keys, b], "left").withColumn(
        name, F.col("_before") + F.col("_inner_sum")
    ).drop("_inner_sum", "_before", b)
