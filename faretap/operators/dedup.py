"""Keep the first delivered record of each transaction id.

A feed resends records: the same uuid can repeat with identical content, and a
failed tap may be followed by its retry under the same id. The job keeps, per
feed, the record with the smallest feed position for each uuid, whatever its
status; all null uuids count as one value.

Plan: one aggregate by uuid takes each column from the record with the smallest
position. It combines in each task before the shuffle, so a hot key (for example
the null uuid holding a large share of a feed) collapses to one row per task
instead of landing whole in one task. Every record is shuffled once, with only the
columns that later steps use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faretap.schemas import ORDER_COLUMN


def first_positions(df: DataFrame, key: str = "uuid", order: str = ORDER_COLUMN) -> DataFrame:
    """(key, smallest position) per key; the null key forms one group."""
    return df.groupBy(key).agg(F.min(order).alias(order))


def keep_first(df: DataFrame, key: str = "uuid", order: str = ORDER_COLUMN) -> DataFrame:
    """Rows of ``df`` that hold the smallest ``order`` of their ``key``.

    ``order`` must be unique per row, and rows without it are left out; the columns
    of ``df`` are returned in their original order.
    """
    values = [F.min_by(c, order).alias(c) for c in df.columns if c not in (key, order)]
    firsts = df.where(F.col(order).isNotNull()).groupBy(key).agg(F.min(order).alias(order), *values)
    return firsts.select(*df.columns)
