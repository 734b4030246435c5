"""What a card's taps tell over time: its balance, and whether its rider stays."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faretap.operators.journeys import ORDER
from faretap.operators.sequences import minute_number, prev_row
from faretap.operators.sql_fragments import KEPT_FEEDS_SQL


def balance_audit(taps: DataFrame) -> DataFrame:
    """Per day, the taps whose fare doesn't fit their balances, and what happened to
    balances between two taps of a card: top-ups, and charges without a tap.

    A missing balance on either side of a step, or in a tap, says nothing. Taps
    without a card or a time are left out.
    """
    known = taps.where("card_number_var is not null and waktu_transaksi is not null")
    steps = prev_row(known, ["card_number_var"], minute_number(F.col("waktu_transaksi")), ORDER, ["balance_after_int"])
    before, fare, after, last = (F.col(c).cast("bigint") for c in (
        "balance_before_int", "fare_int", "balance_after_int", "prev_balance_after_int"))
    change = before - last
    return steps.withColumn("_change", change).groupBy("tanggal").agg(
        F.count(F.lit(1)).alias("taps"),
        F.count_if(before - fare != after).alias("wrong_taps"),
        F.count_if(F.col("_change") > 0).alias("topups"),
        F.sum(F.greatest(F.coalesce("_change", F.lit(0)), F.lit(0))).alias("topup_amount"),
        F.count_if(F.col("_change") < 0).alias("missing_charges"),
        F.sum(F.greatest(-F.coalesce("_change", F.lit(0)), F.lit(0))).alias("missing_amount"))


def retention(taps: DataFrame) -> DataFrame:
    """Cards by the week (from Monday) of their first tap, and how many of them tap
    again ``weeks_after`` later. Repeated taps of a card in a week combine before
    anything is gathered by card."""
    week = F.date_sub("tanggal", F.weekday("tanggal"))
    weeks = taps.where("card_number_var is not null and tanggal is not null").select("card_number_var", week.alias("week")).distinct()
    cards = weeks.groupBy("card_number_var").agg(F.min("week").alias("cohort_week"), F.collect_list("week").alias("weeks"))
    active = cards.select("cohort_week", F.explode("weeks").alias("week")).groupBy(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_after")).agg(F.count(F.lit(1)).alias("cards"))
    size = F.max(F.when(F.col("weeks_after") == 0, F.col("cards"))).over(Window.partitionBy("cohort_week"))
    return active.withColumn("share", F.col("cards") / size)


# ---------------------------------------------------------------- SQL statements

_BOTH_SQL = f"""WITH {KEPT_FEEDS_SQL},
both_feeds AS (
  SELECT 'halte' AS feed, src_order, card_number_var, tanggal, waktu_ts, balance_before_int, fare_int, balance_after_int
  FROM halte_kept WHERE is_pelanggan
  UNION ALL
  SELECT 'bus', src_order, card_number_var, tanggal, waktu_ts, balance_before_int, fare_int, balance_after_int
  FROM bus_kept WHERE is_pelanggan
)"""
CARD_BALANCE_AUDIT_SQL = f"""{_BOTH_SQL},
steps AS (
  SELECT tanggal, CAST(balance_before_int AS BIGINT) - fare_int != balance_after_int AS wrong,
         CAST(balance_before_int AS BIGINT)
         - lag(balance_after_int) OVER (PARTITION BY card_number_var ORDER BY waktu_ts, feed, src_order) AS change
  FROM both_feeds WHERE card_number_var IS NOT NULL AND waktu_ts IS NOT NULL
)
SELECT tanggal, count(*) AS taps, count(*) FILTER (wrong) AS wrong_taps, count(*) FILTER (change > 0) AS topups,
       CAST(coalesce(sum(change) FILTER (change > 0), 0) AS BIGINT) AS topup_amount,
       count(*) FILTER (change < 0) AS missing_charges,
       CAST(coalesce(-sum(change) FILTER (change < 0), 0) AS BIGINT) AS missing_amount
FROM steps GROUP BY tanggal"""

CARD_RETENTION_SQL = f"""{_BOTH_SQL},
weeks AS (
  SELECT DISTINCT card_number_var, CAST(date_trunc('week', tanggal) AS DATE) AS week
  FROM both_feeds WHERE card_number_var IS NOT NULL AND tanggal IS NOT NULL
),
cohorts AS (SELECT *, min(week) OVER (PARTITION BY card_number_var) AS cohort_week FROM weeks)
SELECT cohort_week, CAST((week - cohort_week) / 7 AS INTEGER) AS weeks_after, count(*) AS cards,
       count(*) / first_value(count(*)) OVER (PARTITION BY cohort_week ORDER BY week) AS share
FROM cohorts GROUP BY cohort_week, week"""
