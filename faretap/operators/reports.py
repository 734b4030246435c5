"""The three daily customer reports and their control totals.

Every report groups customer taps by day, one attribute and gate direction,
and measures taps (``jumlah_pelanggan``: rows with a non-null uuid, so taps,
not people) and revenue (``total_amount``: the fare sum, nulls as 0). Each
report drops rows whose own keys are null, so totals can differ between
reports by design; :func:`reconcile` shows where.

All aggregates are partial/final hash aggregates: a hot key is combined
map-side before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faretap.operators.sql_fragments import KEPT_FEEDS_SQL, measure_sql, routed_sql
from faretap.schemas import MEASURES, REPORT_KEYS


def count_taps(customers: DataFrame, place: str) -> DataFrame:
    """Customer taps of one feed, counted per day, gate direction, card type, fare and
    ``place`` (the shelter or bus that gives the route).

    The reports of these counts equal those of the taps, so the feed is read and
    deduplicated once for all of them. Taps that no report takes, those without a
    day or a direction, are left out.
    """
    return (
        customers.where(F.col("tanggal").isNotNull() & F.col("gate_in_boo").isNotNull())
        .groupBy("tanggal", "gate_in_boo", "card_type_var", "fare_int", place)
        .agg(F.count("uuid").alias(MEASURES[0]), F.sum("fare_int").alias(MEASURES[1]))
    )


def measure(df: DataFrame, keys: list[str], count_col: str = "uuid", amount_col: str = "fare_int",
            names: tuple[str, str] = ("jumlah_pelanggan", "total_amount")) -> DataFrame:
    """Group by ``keys`` (rows with a null key dropped) and measure taps and
    amount, sorted by the keys. ``df`` holds taps or the counts of :func:`count_taps`."""
    not_null = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    counted = set(MEASURES) <= set(df.columns)
    taps, amount = (F.sum(MEASURES[0]), F.sum(MEASURES[1])) if counted else (F.count(count_col), F.sum(amount_col))
    return (
        df.where(not_null)
        .groupBy(*keys)
        .agg(
            taps.alias(names[0]),
            F.coalesce(amount, F.lit(0)).cast("bigint").alias(names[1]),
        )
        .orderBy(*keys)
    )


def report_card_type(taps: DataFrame) -> DataFrame:
    """Daily customer taps and revenue per card type (exact text) and gate."""
    return measure(taps, REPORT_KEYS["card_type"])


def report_fare(taps: DataFrame) -> DataFrame:
    """Daily customer taps and revenue per fare level and gate."""
    return measure(taps.withColumn("tarif", F.col("fare_int")), REPORT_KEYS["fare"])


def report_route(routed: DataFrame) -> DataFrame:
    """Daily customer taps and revenue per attributed route and gate."""
    return measure(routed, REPORT_KEYS["route"])


def daily_totals(taps: DataFrame) -> DataFrame:
    """Daily customer taps and revenue per gate: the shared control total."""
    return measure(taps, ["tanggal", "gate_in_boo"])


def _day_totals(report: DataFrame, prefix: str) -> DataFrame:
    return report.groupBy("tanggal", "gate_in_boo").agg(
        F.sum("jumlah_pelanggan").cast("bigint").alias(f"{prefix}_taps"),
        F.sum("total_amount").cast("bigint").alias(f"{prefix}_amount"),
    )


def reconcile(card_type: DataFrame, fare: DataFrame, route: DataFrame) -> DataFrame:
    """Per day and gate, each report's taps and amount and whether they agree.

    A day missing from a report counts 0 there.
    """
    parts = [
        _day_totals(card_type, "card_type"),
        _day_totals(fare, "fare"),
        _day_totals(route, "route"),
    ]
    keys = ["tanggal", "gate_in_boo"]
    joined = parts[0].join(parts[1], keys, "full_outer").join(parts[2], keys, "full_outer")
    value_cols = [f"{p}_{m}" for p in ("card_type", "fare", "route") for m in ("taps", "amount")]
    joined = joined.fillna(0, subset=value_cols)
    agree = (
        (F.col("card_type_taps") == F.col("fare_taps"))
        & (F.col("fare_taps") == F.col("route_taps"))
        & (F.col("card_type_amount") == F.col("fare_amount"))
        & (F.col("fare_amount") == F.col("route_amount"))
    )
    return joined.select(*keys, *value_cols, agree.alias("agree")).orderBy(*keys)


# ---------------------------------------------------------------- SQL statements of the reports


REPORT_CARD_TYPE_SQL = f"WITH {KEPT_FEEDS_SQL}\n" + measure_sql("taps", REPORT_KEYS["card_type"])
REPORT_FARE_SQL = f"WITH {KEPT_FEEDS_SQL}\n" + measure_sql(
    "taps", REPORT_KEYS["fare"], {"tarif": "fare_int"}
)
REPORT_ROUTE_SQL = f"WITH {KEPT_FEEDS_SQL}, {routed_sql()}\n" + measure_sql(
    "routed", REPORT_KEYS["route"]
)
REPORT_ROUTE_STANDARDIZED_SQL = f"WITH {KEPT_FEEDS_SQL}, {routed_sql(True)}\n" + measure_sql(
    "routed", REPORT_KEYS["route"]
)
DAILY_TOTALS_SQL = f"WITH {KEPT_FEEDS_SQL}\n" + measure_sql("taps", ["tanggal", "gate_in_boo"])

RECONCILE_REPORTS_SQL = f"""WITH {KEPT_FEEDS_SQL}, {routed_sql()},
ct AS (SELECT tanggal, gate_in_boo, count(uuid) AS t, coalesce(sum(fare_int), 0) AS a FROM taps
       WHERE tanggal IS NOT NULL AND card_type_var IS NOT NULL AND gate_in_boo IS NOT NULL GROUP BY 1, 2),
fa AS (SELECT tanggal, gate_in_boo, count(uuid) AS t, coalesce(sum(fare_int), 0) AS a FROM taps
       WHERE tanggal IS NOT NULL AND fare_int IS NOT NULL AND gate_in_boo IS NOT NULL GROUP BY 1, 2),
ro AS (SELECT tanggal, gate_in_boo, count(uuid) AS t, coalesce(sum(fare_int), 0) AS a FROM routed
       WHERE tanggal IS NOT NULL AND gate_in_boo IS NOT NULL GROUP BY 1, 2),
k AS (SELECT tanggal, gate_in_boo FROM ct UNION SELECT tanggal, gate_in_boo FROM fa UNION SELECT tanggal, gate_in_boo FROM ro)
SELECT k.tanggal, k.gate_in_boo,
       CAST(coalesce(ct.t, 0) AS BIGINT) AS card_type_taps, CAST(coalesce(ct.a, 0) AS BIGINT) AS card_type_amount,
       CAST(coalesce(fa.t, 0) AS BIGINT) AS fare_taps, CAST(coalesce(fa.a, 0) AS BIGINT) AS fare_amount,
       CAST(coalesce(ro.t, 0) AS BIGINT) AS route_taps, CAST(coalesce(ro.a, 0) AS BIGINT) AS route_amount,
       coalesce(ct.t, 0) = coalesce(fa.t, 0) AND coalesce(fa.t, 0) = coalesce(ro.t, 0)
       AND coalesce(ct.a, 0) = coalesce(fa.a, 0) AND coalesce(fa.a, 0) = coalesce(ro.a, 0) AS agree
FROM k LEFT JOIN ct USING (tanggal, gate_in_boo) LEFT JOIN fa USING (tanggal, gate_in_boo)
LEFT JOIN ro USING (tanggal, gate_in_boo) ORDER BY 1, 2"""


def _ordered_sql(name: str, sql: str) -> str:
    keys = ", ".join(REPORT_KEYS[name])
    cols = {
        "card_type": "tanggal, card_type_var, NULL AS route_code, NULL AS route_name, NULL::INTEGER AS tarif",
        "route": "tanggal, NULL AS card_type_var, route_code, route_name, NULL::INTEGER AS tarif",
        "fare": "tanggal, NULL AS card_type_var, NULL AS route_code, NULL AS route_name, tarif",
    }[name]
    return (
        f"SELECT '{name}' AS report, CAST(row_number() OVER (ORDER BY {keys}) AS INTEGER) AS position, "
        f"{cols}, gate_in_boo, jumlah_pelanggan, total_amount FROM ({sql})"
    )


# The three reports with each row's position in its report's key order.
ORDER_REPORTS_SQL = " UNION ALL ".join(
    _ordered_sql(n, s) for n, s in (("card_type", REPORT_CARD_TYPE_SQL), ("route", REPORT_ROUTE_SQL), ("fare", REPORT_FARE_SQL))
)
