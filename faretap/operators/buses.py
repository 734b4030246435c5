"""Where buses were, how full they were and how often they came.

Trackers report each arrival of a bus at a stop. An on-board tap belongs to the
stop where its bus last arrived, which is an as-of join with a tolerance. It runs
as one window over taps and arrivals together, in slots of the tolerance's length:
every arrival also enters the next slot, so a tap finds its arrival within its own
slot and no task needs a bus's whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faretap.functions import parse_tap_time, standardize_body_number
from faretap.operators.sequences import minute_number, minute_of_day, prev_row
from faretap.operators.sql_fragments import KEPT_FEEDS_SQL, body_number_sql, parse_time_sql, service_day_sql
from faretap.schemas import ORDER_COLUMN

# A tap takes its bus's last stop only if the bus arrived there this recently.
LAST_STOP_MINUTES = 60


def known_visits(visits: DataFrame) -> DataFrame:
    """(visit_id, arrived, bus, stop_name) of arrivals with a time, a bus and a stop."""
    return visits.select(
        "visit_id", parse_tap_time("arrived_at").alias("arrived"), standardize_body_number("bus_body_no").alias("bus"), "stop_name"
    ).dropna(subset=["arrived", "bus", "stop_name"])


def single_visits(visits: DataFrame) -> DataFrame:
    """:func:`known_visits` with one arrival per bus and time, that with the largest
    visit_id, and its day ``tanggal``."""
    latest = known_visits(visits).groupBy("bus", "arrived").agg(F.max(F.struct("visit_id", "stop_name")).alias("v"))
    return latest.select("v.visit_id", "arrived", "bus", "v.stop_name", F.to_date("arrived").alias("tanggal"))


def locate_taps(taps: DataFrame, visits: DataFrame, minutes: int = LAST_STOP_MINUTES) -> DataFrame:
    """``taps`` (with ``no_body_var_std`` and ``waktu_transaksi``) plus ``visit_id``
    and ``stop_name`` of their bus's latest arrival at or before the tap, at most
    ``minutes`` earlier; both null when there is none. Of arrivals at the same time
    the largest visit_id counts.

    Taps without a bus or a time match nothing; their feed position takes the place
    of the slot, so they spread over all tasks.
    """
    def slot(at: Column) -> Column:
        return F.floor(minute_number(at) / minutes)

    known = F.col("no_body_var_std").isNotNull() & F.col("waktu_transaksi").isNotNull()
    placed = taps.select(
        "*", F.when(known, F.col("no_body_var_std")).alias("_bus"),
        F.when(known, slot(F.col("waktu_transaksi"))).otherwise(F.col(ORDER_COLUMN)).alias("_slot"),
        F.col("waktu_transaksi").alias("_at"), F.lit(True).alias("_is_tap"))
    arrivals = known_visits(visits).select(
        F.col("bus").alias("_bus"), F.explode(F.array(slot(F.col("arrived")), slot(F.col("arrived")) + 1)).alias("_slot"),
        F.col("arrived").alias("_at"), F.lit(False).alias("_is_tap"), F.struct("arrived", "visit_id", "stop_name").alias("_visit"))
    along = Window.partitionBy("_bus", "_slot").orderBy("_at", "_is_tap", "_visit.visit_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    joined = placed.unionByName(arrivals, allowMissingColumns=True).withColumn("_last", F.last("_visit", ignorenulls=True).over(along))
    recent = F.timestamp_diff("MICROSECOND", F.col("_last.arrived"), F.col("_at")) <= minutes * 60_000_000
    found = F.when(F.col("_bus").isNotNull() & recent, F.col("_last"))
    return joined.where("_is_tap").select(
        *taps.columns, found["visit_id"].alias("visit_id"), found["stop_name"].alias("stop_name"))


def bus_loads(visits: DataFrame, riders: DataFrame) -> DataFrame:
    """Riders on board as a bus leaves each of its stops.

    ``riders`` (visit_id, destination) board at a visit and leave at the same bus's
    first later visit that day to the stop named ``destination``. Those for whom
    there is none are ``unknown`` and don't count towards ``load``. Riders are
    counted by visit and destination before they meet the other visits.
    """
    stops = single_visits(visits)
    boarded = riders.where("visit_id is not null").groupBy("visit_id", "destination").agg(F.count(F.lit(1)).alias("n"))
    boarded = boarded.join(stops.select("visit_id", "bus", "tanggal", "arrived"), "visit_id")
    later = stops.select("bus", "tanggal", F.col("stop_name").alias("destination"), F.col("arrived").alias("_left"),
                         F.col("visit_id").alias("_off"))
    reached = boarded.join(later, ["bus", "tanggal", "destination"]).where("_left > arrived").groupBy(
        "visit_id", "destination").agg(F.min_by("_off", "_left").alias("off"), F.first("n").alias("n"))
    on = boarded.groupBy("visit_id").agg(F.sum("n").alias("boarded"))
    through = reached.groupBy("visit_id").agg(F.sum("n").alias("through"))
    off = reached.groupBy(F.col("off").alias("visit_id")).agg(F.sum("n").alias("alighted"))
    counted = stops.join(on, "visit_id", "left").join(through, "visit_id", "left").join(off, "visit_id", "left").fillna(
        0, subset=["boarded", "through", "alighted"])
    so_far = Window.partitionBy("bus", "tanggal").orderBy("arrived").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counted.select(
        "visit_id", "boarded", (F.col("boarded") - F.col("through")).alias("unknown"), "alighted",
        F.sum(F.col("through") - F.col("alighted")).over(so_far).alias("load"))


def stop_waits(visits: DataFrame, assignments: DataFrame) -> DataFrame:
    """Arrivals per day, route and stop, the longest gap between two of them in
    minutes, and the average wait of riders who come at random moments.

    More riders fall into long gaps, so the average wait is the sum of the squared
    gaps over twice their sum. It is null without a gap above 0.
    """
    runs = assignments.select(F.col("tanggal_realisasi").alias("tanggal"), standardize_body_number("bus_body_no").alias("bus"),
                              F.col("rute_realisasi").alias("route_code")).distinct()
    arrivals = single_visits(visits).join(runs, ["tanggal", "bus"])
    keys = ["tanggal", "route_code", "stop_name"]
    spaced = prev_row(arrivals, keys, minute_of_day(F.col("arrived")), ["arrived", "visit_id"], ["arrived"])
    gap = F.timestamp_diff("MICROSECOND", F.col("prev_arrived"), F.col("arrived")) / 60e6
    return spaced.withColumn("gap", gap).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("arrivals"), F.max("gap").alias("longest_gap"),
        F.when(F.sum("gap") > 0, F.sum(F.col("gap") * F.col("gap")) / (2 * F.sum("gap"))).alias("mean_wait"))


def route_productivity(bus_customers: DataFrame, assignments: DataFrame) -> DataFrame:
    """Buses assigned to each route and day, those without a tap, and the taps and
    fares of the others. A bus with several routes that day counts in each."""
    runs = assignments.select(F.col("tanggal_realisasi").alias("tanggal"), F.col("rute_realisasi").alias("route_code"),
                              standardize_body_number("bus_body_no").alias("bus")).distinct()
    carried = bus_customers.where("tanggal is not null and no_body_var_std is not null").groupBy(
        "tanggal", F.col("no_body_var_std").alias("bus")).agg(
            F.count(F.lit(1)).alias("taps"), F.sum(F.coalesce("fare_int", F.lit(0))).alias("amount"))
    totals = runs.join(carried, ["tanggal", "bus"], "left").groupBy("tanggal", "route_code").agg(
        F.count("bus").alias("buses"), F.count_if(F.col("bus").isNotNull() & F.col("taps").isNull()).alias("silent_buses"),
        F.coalesce(F.sum("taps"), F.lit(0)).alias("taps"), F.coalesce(F.sum("amount"), F.lit(0)).alias("amount"))
    return totals.withColumn("taps_per_bus", F.col("taps") / F.when(F.col("buses") > 0, F.col("buses")))


# ---------------------------------------------------------------- SQL statements

_VISITS_SQL = f"""visits AS (
  SELECT visit_id, {parse_time_sql('arrived_at')} AS arrived, {body_number_sql('bus_body_no')} AS bus, stop_name
  FROM bus_stop_visits WHERE stop_name IS NOT NULL AND bus_body_no IS NOT NULL AND {parse_time_sql('arrived_at')} IS NOT NULL
),
single_visits AS (
  SELECT *, CAST(arrived AS DATE) AS day FROM visits
  QUALIFY row_number() OVER (PARTITION BY bus, arrived ORDER BY visit_id DESC) = 1
)"""
LOCATED_SQL = f"""{_VISITS_SQL},
located AS (
  SELECT t.src_order, first(v.visit_id ORDER BY v.arrived DESC, v.visit_id DESC) AS visit_id,
         first(v.stop_name ORDER BY v.arrived DESC, v.visit_id DESC) AS stop_name
  FROM (SELECT * FROM bus_kept WHERE is_pelanggan) t
  LEFT JOIN visits v ON v.bus = t.no_body_var_std AND v.arrived <= t.waktu_ts
                    AND v.arrived >= t.waktu_ts - INTERVAL {LAST_STOP_MINUTES} MINUTE
  GROUP BY t.src_order
)"""
LOCATE_BUS_TAPS_SQL = f"WITH {KEPT_FEEDS_SQL}, {LOCATED_SQL} SELECT * FROM located"

STOP_WAITS_SQL = f"""WITH {_VISITS_SQL},
runs AS (
  SELECT DISTINCT {service_day_sql('tanggal_realisasi')} AS day, {body_number_sql('bus_body_no')} AS bus, rute_realisasi FROM realisasi_bus
),
gaps AS (
  SELECT v.day, r.rute_realisasi, v.stop_name,
         epoch(v.arrived - lag(v.arrived) OVER (PARTITION BY v.day, r.rute_realisasi, v.stop_name ORDER BY v.arrived)) / 60 AS gap
  FROM single_visits v JOIN runs r ON r.day = v.day AND r.bus = v.bus
)
SELECT day AS tanggal, rute_realisasi AS route_code, stop_name, count(*) AS arrivals, max(gap) AS longest_gap,
       CASE WHEN sum(gap) > 0 THEN sum(gap * gap) / (2 * sum(gap)) END AS mean_wait
FROM gaps GROUP BY ALL"""

ROUTE_PRODUCTIVITY_SQL = f"""WITH {KEPT_FEEDS_SQL},
runs AS (
  SELECT DISTINCT {service_day_sql('tanggal_realisasi')} AS tanggal, rute_realisasi AS route_code,
         {body_number_sql('bus_body_no')} AS bus FROM realisasi_bus
),
carried AS (
  SELECT tanggal, no_body_var_std AS bus, count(*) AS taps, sum(coalesce(fare_int, 0)) AS amount
  FROM bus_kept WHERE is_pelanggan GROUP BY ALL
)
SELECT tanggal, route_code, count(bus) AS buses, count(*) FILTER (bus IS NOT NULL AND taps IS NULL) AS silent_buses,
       CAST(coalesce(sum(taps), 0) AS BIGINT) AS taps, CAST(coalesce(sum(amount), 0) AS BIGINT) AS amount,
       coalesce(sum(taps), 0) / nullif(count(bus), 0) AS taps_per_bus
FROM runs LEFT JOIN carried USING (tanggal, bus) GROUP BY ALL"""
