"""Service-planning views: load anomalies, ridership forecast, route imputation.

* Shelter-day anomalies compare each day's customer taps at a shelter with
  that shelter's own typical day (median and median absolute deviation,
  weekdays and weekends apart), a robust score that one extreme day cannot
  drag along. A shelter with few days borrows its spread from the network.
* The forecast gives each route and gate its recent share of the network's
  typical day of that weekday.
* Route imputation gives bus taps that match no assignment as written the route
  their bus was assigned that day under another spelling, or else the route it
  ran most often, or else the route that station taps near the same position
  most often belong to, at that hour if there are any.

All are aggregates over taps or report rows with windows only over already
aggregated, per-key-bounded rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faretap.functions import standardize_body_number
from faretap.operators.lookups import anti_join_null_safe, checked_broadcast, left_join_null_safe
from faretap.schemas import UNKNOWN_ROUTE

ANOMALY_THRESHOLD = 3.5
# The network's relative spread counts as much as this many days of a shelter's own.
NETWORK_SPREAD_DAYS = 4
FORECAST_HORIZON_DAYS = 7
# A day counts half as much as one that is this many days younger.
FORECAST_HALF_LIFE_DAYS = 14
# Position cells for route imputation: coordinates rounded to this many
# decimals (0.01 degree is about one kilometre).
CELL_DECIMALS = 2


def shelter_day_counts(halte_customers: DataFrame) -> DataFrame:
    """Taps of each shelter on each day with taps anywhere, from the shelter's
    first tap day on; a day on which it had none counts zero."""
    counts = (
        halte_customers.where(F.col("tanggal").isNotNull() & F.col("shelter_name_var").isNotNull())
        .groupBy("tanggal", "shelter_name_var")
        .agg(F.count(F.lit(1)).cast("bigint").alias("taps"))
    )
    days = F.array(*[F.lit(r[0]) for r in counts.select("tanggal").distinct().collect()]).cast("array<date>")
    first = counts.groupBy("shelter_name_var").agg(F.min("tanggal").alias("_first"))
    calendar = first.select("shelter_name_var", F.explode(F.filter(days, lambda d: d >= F.col("_first"))).alias("tanggal"))
    return (
        calendar.join(counts, ["tanggal", "shelter_name_var"], "left")
        .fillna(0, ["taps"])
        .withColumn("weekend", F.dayofweek("tanggal").isin(1, 7))
    )


def load_anomalies(counts: DataFrame, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Score every shelter-day against its shelter's median day (robust z)."""
    keys = ["shelter_name_var", "weekend"]
    med = counts.groupBy(*keys).agg(
        F.percentile_approx("taps", 0.5, 10000).alias("baseline"), F.count(F.lit(1)).alias("baseline_days")
    )
    dev = counts.join(med, keys).withColumn("_absdev", F.abs(F.col("taps") - F.col("baseline")))
    mad = dev.groupBy(*keys).agg(
        F.percentile_approx("_absdev", 0.5, 10000).alias("mad"), F.first("baseline").alias("_typical"))
    relative = mad.where("_typical > 0").agg(F.percentile_approx(F.col("mad") / F.col("_typical"), 0.5)).first()[0] or 0.0
    own, borrowed = F.col("baseline_days"), F.lit(NETWORK_SPREAD_DAYS)
    spread = (own * F.col("mad") + borrowed * F.lit(relative) * F.col("baseline")) / (own + borrowed)
    scored = dev.join(mad.drop("_typical"), keys).withColumn(
        "score", (F.col("taps") - F.col("baseline")) / F.greatest(F.lit(1.4826) * spread, F.lit(1.0))
    )
    return scored.select(
        "tanggal",
        "shelter_name_var",
        "taps",
        F.col("baseline").cast("bigint").alias("baseline"),
        F.col("mad").cast("bigint").alias("mad"),
        F.round("score", 3).alias("score"),
        (F.abs("score") > threshold).alias("anomaly"),
    )


def forecast_ridership(report_rows: DataFrame, last_day: dt.date, horizon: int = FORECAST_HORIZON_DAYS,
                       half_life: int = FORECAST_HALF_LIFE_DAYS) -> DataFrame:
    """Forecast taps per day, route and gate for ``horizon`` days after
    ``last_day`` from all route-report rows up to ``last_day``.

    forecast = the route and gate's share of all taps x the network's median day
    of that weekday, recent days weighing more in both. Shares stay right on days
    that a report covers only in part, and medians pass over them, so no day has
    to be left out. A weekday without any day yet takes the median of all days.
    """
    age = F.date_diff(F.lit(last_day), F.col("tanggal"))
    past = report_rows.where(F.col("tanggal") <= F.lit(last_day)).withColumn("_weight", F.pow(F.lit(2.0), -age / half_life))
    # One row per day, then one per weekday.
    daily = past.groupBy("tanggal", "_weight").agg(F.sum("jumlah_pelanggan").alias("_taps"))
    median = F.percentile("_taps", F.lit(0.5), F.ceil(F.col("_weight") * 1000))
    weekdays = daily.groupBy(F.dayofweek("tanggal").alias("dow")).agg(median.alias("_day"))
    network = daily.agg(median.alias("_any_day"), F.sum(F.col("_weight") * F.col("_taps")).alias("_all")).first()
    shares = past.groupBy("route_code", "route_name", "gate_in_boo").agg(
        F.try_divide(F.sum(F.col("_weight") * F.col("jumlah_pelanggan")), F.lit(network["_all"]).cast("double")).alias("_share"),
        F.count_distinct("tanggal").alias("basis_days"))
    # Each route and gate row expands into its own horizon days.
    horizon_days = F.sequence(F.lit(last_day + dt.timedelta(days=1)), F.lit(last_day + dt.timedelta(days=horizon)))
    ahead = shares.withColumn("tanggal", F.explode(horizon_days)).withColumn("dow", F.dayofweek("tanggal"))
    typical = F.coalesce(F.col("_day"), F.lit(network["_any_day"]).cast("double"))
    return ahead.join(F.broadcast(weekdays), "dow", "left").select(
        "tanggal", "route_code", "route_name", "gate_in_boo",
        F.round(F.col("_share") * typical, 2).alias("forecast_taps"), F.col("basis_days").cast("int").alias("basis_days"),
    )


def routes_of_the_day(assignments: DataFrame) -> DataFrame:
    """(_run_day, _run_bus, by_assignment): the route each bus was assigned on each
    day, under any spelling of its number (ties: smaller code)."""
    return (
        assignments.select(F.col("tanggal_realisasi").alias("_run_day"),
                           standardize_body_number("bus_body_no").alias("_run_bus"), "rute_realisasi")
        .groupBy("_run_day", "_run_bus").agg(F.min("rute_realisasi").alias("by_assignment"))
    )


def impute_bus_routes(bus_customers: DataFrame, assignments: DataFrame, routes: DataFrame,
                      halte_routed: DataFrame) -> DataFrame:
    """Predicted routes of customer bus taps that match no assignment.

    ``halte_routed`` holds station taps with time, coordinates and their attributed
    ``route_code``.
    """
    taps = bus_customers.where(F.col("tanggal").isNotNull())
    raw_keys = assignments.select(F.col("tanggal_realisasi").alias("_d"), F.col("bus_body_no").alias("_b")).distinct()
    unmatched = anti_join_null_safe(taps, raw_keys, [("tanggal", "_d"), ("no_body_var_std", "_b")])
    # The route each bus ran on the most days (ties: smaller code).
    runs = (
        assignments.select(standardize_body_number("bus_body_no").alias("_bus"), "rute_realisasi", "tanggal_realisasi")
        .groupBy("_bus", "rute_realisasi")
        .agg(F.count_distinct("tanggal_realisasi").alias("_days"))
    )
    rank = Window.partitionBy("_bus").orderBy(F.col("_days").desc(), F.col("rute_realisasi"))
    usual = runs.withColumn("_r", F.row_number().over(rank)).where(F.col("_r") == 1).select(
        "_bus", F.col("rute_realisasi").alias("by_history")
    )
    # The route most station taps in the same position cell belong to, by hour and overall.
    cell = [F.round("p_latitude_flo", CELL_DECIMALS).alias("_lat"), F.round("p_longitude_flo", CELL_DECIMALS).alias("_lon")]
    hour = F.hour("waktu_transaksi").alias("_hour")
    located = halte_routed.where(
        (F.col("route_code") != UNKNOWN_ROUTE) & F.col("p_latitude_flo").isNotNull() & (F.col("p_latitude_flo") != 0)
    )
    hourly = located.groupBy(*cell, hour, "route_code").agg(F.count(F.lit(1)).alias("_n"))

    def busiest(keys: list[str], name: str) -> DataFrame:
        counts = hourly.groupBy(*keys, "route_code").agg(F.sum("_n").alias("_n"))
        return counts.groupBy(*keys).agg(F.min(F.struct(-F.col("_n"), "route_code"))["route_code"].alias(name))

    out = unmatched.select("src_order", "tanggal", "no_body_var_std", *cell, hour)
    out = left_join_null_safe(out, routes_of_the_day(assignments), [("tanggal", "_run_day"), ("no_body_var_std", "_run_bus")])
    out = left_join_null_safe(out, usual, [("no_body_var_std", "_bus")])
    out = out.join(busiest(["_lat", "_lon", "_hour"], "by_hour"), ["_lat", "_lon", "_hour"], "left")
    out = out.join(busiest(["_lat", "_lon"], "by_cell"), ["_lat", "_lon"], "left")
    out = out.withColumn("by_position", F.coalesce("by_hour", "by_cell"))
    predicted = F.coalesce("by_assignment", "by_history", "by_position")
    r = checked_broadcast(routes.select(F.col("route_code").alias("_code"), "route_name"))
    out = out.withColumn("predicted_route", predicted).join(r, F.col("predicted_route") == r["_code"], "left")
    return out.select(
        "src_order",
        "tanggal",
        "no_body_var_std",
        "predicted_route",
        "route_name",
        F.when(F.col("by_assignment").isNotNull(), "assignment")
        .when(F.col("by_history").isNotNull(), "bus_history")
        .when(F.col("by_position").isNotNull(), "position")
        .alias("method"),
    )
