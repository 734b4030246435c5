"""Joining taps to lookups with a size-checked broadcast.

The route master and the shelter lookup are fixed-size tables, and the
assignments grow only with the fleet, not with the taps. A lookup is broadcast
only after a bounded count proves it small; past the bound the join is left to
a shuffle join, where adaptive execution splits skewed keys. The count stops
after ``max_rows + 1`` rows, so checking a large table costs little.
"""

from __future__ import annotations

import weakref
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faretap.schemas import ORDER_COLUMN

# Lookups up to this many rows are broadcast to every task.
BROADCAST_MAX_ROWS = 2_000_000


# Results of size checks per DataFrame object, so a lookup reused across many
# deliveries or micro-batches of one job is counted once.
_checked: "weakref.WeakKeyDictionary[DataFrame, dict]" = weakref.WeakKeyDictionary()


def is_bounded(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Whether ``df`` holds at most ``max_rows`` rows. Counts combine in
    each task, where a limit would send that many rows of every task to one."""
    try:
        known = _checked.setdefault(df, {})
    except TypeError:
        known = {}
    if max_rows not in known:
        known[max_rows] = df.count() <= max_rows
    return known[max_rows]


def has_null_key(df: DataFrame, keys: list[str]) -> bool:
    """Whether any row of ``df`` has a null in one of ``keys``; remembered per
    DataFrame object like the size checks."""
    try:
        known = _checked.setdefault(df, {})
    except TypeError:
        known = {}
    tag = ("null", tuple(keys))
    if tag not in known:
        cond = F.lit(False)
        for k in keys:
            cond = cond | F.col(k).isNull()
        known[tag] = not df.where(cond).isEmpty()
    return known[tag]


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when it holds at most ``max_rows`` rows."""
    return F.broadcast(df) if is_bounded(df, max_rows) else df


def null_safe_equal(left: Column, right: Column) -> Column:
    """Join key equality where a null key matches only a null key."""
    return left.eqNullSafe(right)


def _null_safe_join(left: DataFrame, right: DataFrame, pairs: list[tuple[str, str]], how: str, null_keys: bool | None) -> DataFrame:
    """A join where a null key matches only a null key.

    A null-safe comparison sends all rows with a null key to one task. When
    ``right`` has no null key (``null_keys``, checked if not given), such a row can
    match nothing. A plain comparison then gives the same result, and one more key,
    the hash of a column of many values where a key is null, spreads these rows over
    all tasks.
    """
    def any_null(df: DataFrame, columns: list[str]) -> Column:
        return reduce(lambda a, b: a | b, [df[c].isNull() for c in columns])

    if has_null_key(right, [r for _, r in pairs]) if null_keys is None else null_keys:
        return left.join(right, reduce(lambda a, b: a & b, [null_safe_equal(left[lk], right[rk]) for lk, rk in pairs]), how)
    varied = ORDER_COLUMN if ORDER_COLUMN in left.columns else left.columns[0]
    keyed = left.withColumn("_spread", F.when(any_null(left, [lk for lk, _ in pairs]), F.xxhash64(varied)).otherwise(0))
    lookup = right.withColumn("_whole", F.when(any_null(right, [rk for _, rk in pairs]), 1).otherwise(0).cast("bigint"))
    same = reduce(lambda a, b: a & b, [keyed[lk] == lookup[rk] for lk, rk in pairs])
    return keyed.join(lookup, same & (keyed["_spread"] == lookup["_whole"]), how).drop("_spread", "_whole")


def anti_join_null_safe(left: DataFrame, right: DataFrame, pairs: list[tuple[str, str]],
                        null_keys: bool | None = None) -> DataFrame:
    """Rows of ``left`` with no row of ``right`` equal on every pair of keys, where a
    null key matches only a null key."""
    return _null_safe_join(left, right, pairs, "left_anti", null_keys)


def left_join_null_safe(left: DataFrame, right: DataFrame, pairs: list[tuple[str, str]],
                        null_keys: bool | None = None) -> DataFrame:
    """Left join on pairs of keys where a null key matches only a null key."""
    return _null_safe_join(left, right, pairs, "left", null_keys)
