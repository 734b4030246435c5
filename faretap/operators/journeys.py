"""Journeys, origin-destination counts and trips from paired card taps.

A journey is a customer tap-in followed, as the card's very next tap, by a
tap-out, however long the ride and also across midnight. Its origin and
destination are where the two taps happened: the shelter of a station tap, and for
an on-board tap the stop where the bus last arrived. Shelters also carry their
corridor. A tap-in without a tap-out gets its destination from where the card is
used next. Trips chain a card's successive journeys, also across midnight: the next
journey joins the trip when it starts at most ``transfer_minutes`` after the
previous one ended. Chaining "until no more journeys join" is a fixed point that a single
ordered pass reaches, so it is a running sum over the card's journeys rather
than repeated joins.

The ordered steps use :mod:`faretap.operators.sequences`, which bucket each
card's taps by minute, so even a card holding a large share of all taps is
spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faretap.operators.buses import LOCATED_SQL
from faretap.operators.lookups import checked_broadcast, null_safe_equal
from faretap.operators.sequences import minute_number, minute_of_day, next_row, prev_row, running_sum
from faretap.operators.sql_fragments import KEPT_FEEDS_SQL

TRANSFER_MINUTES = 60
# The order of a card's taps.
ORDER = ["waktu_transaksi", "feed", "src_order"]


def card_taps(halte_customers: DataFrame, bus_customers: DataFrame, shelter_corridor: DataFrame) -> DataFrame:
    """Customer taps of both feeds with a card, a time and a direction, each
    with its place and, for shelters, the corridor. On-board taps come with the
    ``visit_id`` and ``stop_name`` of their bus's last arrival, and may bring the
    route of their bus as ``corridor``."""
    shelters = checked_broadcast(
        shelter_corridor.select(F.col("shelter_name_var").alias("_s"), F.col("corridor_code").cast("string").alias("corridor"))
    )
    halte = halte_customers.join(shelters, null_safe_equal(halte_customers["shelter_name_var"], shelters["_s"]), "left")
    cols = ["card_number_var", "tanggal", "waktu_transaksi", "src_order", "gate_in_boo", "fare_int"]
    h = halte.select(*cols, F.lit("halte").alias("feed"), F.col("shelter_name_var").alias("place"), "corridor",
                     F.lit(None).cast("bigint").alias("visit_id"))
    route = F.col("corridor") if "corridor" in bus_customers.columns else F.lit(None).cast("string").alias("corridor")
    b = bus_customers.select(*cols, F.lit("bus").alias("feed"), F.col("stop_name").alias("place"), route, "visit_id")
    return h.unionByName(b).where(
        F.col("card_number_var").isNotNull() & F.col("waktu_transaksi").isNotNull() & F.col("gate_in_boo").isNotNull()
    )


def pair_journeys(taps: DataFrame, max_minutes: int | None = None) -> DataFrame:
    """Tap-ins paired with the card's next tap when that is a tap-out, at most
    ``max_minutes`` later if given."""
    paired = next_row(
        taps,
        keys=["card_number_var"],
        bucket=minute_number(F.col("waktu_transaksi")),
        order=ORDER,
        values=["waktu_transaksi", "gate_in_boo", "feed", "place", "corridor", "fare_int"],
    )
    duration = F.timestamp_diff("SECOND", F.col("waktu_transaksi"), F.col("next_waktu_transaksi"))
    journeys = paired.where(F.col("gate_in_boo") & (F.col("next_gate_in_boo") == F.lit(False)))
    if max_minutes is not None:
        journeys = journeys.where(duration <= max_minutes * 60)
    return journeys.select(
        "card_number_var",
        "tanggal",
        F.col("waktu_transaksi").alias("tap_in_time"),
        F.col("next_waktu_transaksi").alias("tap_out_time"),
        duration.cast("bigint").alias("duration_s"),
        F.col("feed").alias("origin_feed"),
        F.col("place").alias("origin"),
        F.col("corridor").alias("origin_corridor"),
        F.col("next_feed").alias("destination_feed"),
        F.col("next_place").alias("destination"),
        F.col("next_corridor").alias("destination_corridor"),
        (F.coalesce("fare_int", F.lit(0)) + F.coalesce("next_fare_int", F.lit(0))).cast("bigint").alias("fare"),
    )


def ride_ends(taps: DataFrame) -> DataFrame:
    """Where the rider of each tap-in got off, with the ``basis`` of that.

    ``tap_out``: the card's next tap is a tap-out, there. ``next``: the card's next
    tap-in the same day is there. ``return``: it is the day's last tap-in, and the
    rider went back to where the day's first was. ``none``: that place is unknown,
    equals the origin, or is the tap-in itself; then ``destination`` is null.
    """
    paired = next_row(taps, ["card_number_var"], minute_number(F.col("waktu_transaksi")), ORDER, ["gate_in_boo", "place"], "then_")
    ins = paired.where("gate_in_boo")
    day = ["card_number_var", "tanggal"]
    following = next_row(ins, day, minute_of_day(F.col("waktu_transaksi")), ORDER, ["src_order", "place"], "next_")
    first = ins.groupBy(*day).agg(F.min(F.struct(*ORDER, "place")).alias("first"))
    tapped_out = F.col("then_gate_in_boo").eqNullSafe(False)
    is_last = F.col("next_src_order").isNull()
    is_first = (F.col("first.src_order") == F.col("src_order")) & (F.col("first.feed") == F.col("feed"))
    guess = F.when(~is_last, F.col("next_place")).when(~is_first, F.col("first.place"))
    guess = F.when(~guess.eqNullSafe(F.col("place")), guess)
    return following.join(first, day).select(
        "feed", "src_order", "card_number_var", "tanggal", F.col("place").alias("origin"),
        F.when(tapped_out, F.col("then_place")).otherwise(guess).alias("destination"),
        F.when(tapped_out, "tap_out").when(guess.isNull(), "none").when(is_last, "return").otherwise("next").alias("basis"),
        "visit_id")


def od_matrix(journeys: DataFrame) -> DataFrame:
    """Daily journey counts and fares between places and between corridors."""
    places = journeys.groupBy(
        "tanggal", F.col("origin"), F.col("destination")
    ).agg(F.count(F.lit(1)).cast("bigint").alias("journeys"), F.sum("fare").cast("bigint").alias("fare"))
    corridors = (
        journeys.where(F.col("origin_corridor").isNotNull() & F.col("destination_corridor").isNotNull())
        .groupBy("tanggal", F.col("origin_corridor").alias("origin"), F.col("destination_corridor").alias("destination"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("journeys"), F.sum("fare").cast("bigint").alias("fare"))
    )
    return places.withColumn("level", F.lit("place")).unionByName(
        corridors.withColumn("level", F.lit("corridor"))
    ).select("tanggal", "level", "origin", "destination", "journeys", "fare")


def chain_trips(journeys: DataFrame, transfer_minutes: int = TRANSFER_MINUTES) -> DataFrame:
    """Trips of successive journeys with at most ``transfer_minutes`` between
    one journey's tap-out and the next one's tap-in, with the different routes on
    which their journeys began."""
    keys = ["card_number_var"]
    bucket = minute_number(F.col("tap_in_time"))
    order = ["tap_in_time", "tap_out_time", "origin", "destination"]
    with_prev = prev_row(journeys, keys, bucket, order, ["tap_out_time"])
    gap = F.timestamp_diff("SECOND", F.col("prev_tap_out_time"), F.col("tap_in_time"))
    flagged = with_prev.withColumn("_new", F.when(gap.isNull() | (gap > transfer_minutes * 60), 1).otherwise(0))
    starts = running_sum(flagged, keys, bucket, order, "_new", "trip_no").withColumn(
        "trip_no", F.col("trip_no").cast("int")
    )
    return starts.groupBy("card_number_var", "trip_no").agg(
        F.min("tanggal").alias("tanggal"),
        F.min("tap_in_time").alias("trip_start"),
        F.max("tap_out_time").alias("trip_end"),
        F.count(F.lit(1)).cast("bigint").alias("journeys"),
        (F.count(F.lit(1)) - 1).cast("bigint").alias("transfers"),
        F.min_by("origin", "tap_in_time").alias("origin"),
        F.max_by("destination", "tap_out_time").alias("destination"),
        F.sum("fare").cast("bigint").alias("fare"),
        F.array_sort(F.collect_set("origin_corridor")).alias("routes"),
    )


# ---------------------------------------------------------------- SQL statements

# A card's taps in order, the place of each, and whether a tap-in has its tap-out.
RIDES_SQL = f"""WITH {KEPT_FEEDS_SQL}, {LOCATED_SQL},
card_taps AS (
  SELECT 'halte' AS feed, src_order, card_number_var, tanggal, waktu_ts, gate_in_boo, shelter_name_var AS place, NULL AS visit_id
  FROM halte_kept WHERE is_pelanggan
  UNION ALL
  SELECT 'bus', b.src_order, card_number_var, tanggal, waktu_ts, gate_in_boo, l.stop_name, l.visit_id
  FROM bus_kept b JOIN located l ON l.src_order = b.src_order WHERE is_pelanggan
),
ordered AS (
  SELECT *, lead(gate_in_boo) OVER w AS then_in, lead(place) OVER w AS then_place
  FROM card_taps WHERE card_number_var IS NOT NULL AND waktu_ts IS NOT NULL AND gate_in_boo IS NOT NULL
  WINDOW w AS (PARTITION BY card_number_var ORDER BY waktu_ts, feed, src_order)
),
guessed AS (
  SELECT *, lead(1) OVER w IS NULL AS is_last, row_number() OVER w = 1 AS is_first,
         CASE WHEN lead(1) OVER w IS NOT NULL THEN lead(place) OVER w WHEN row_number() OVER w > 1
              THEN first_value(place) OVER w END AS guess
  FROM ordered WHERE gate_in_boo
  WINDOW w AS (PARTITION BY card_number_var, tanggal ORDER BY waktu_ts, feed, src_order)
),
alightings AS (
  SELECT feed, src_order, card_number_var, tanggal, place AS origin, nullif(guess, place) AS destination,
         CASE WHEN nullif(guess, place) IS NULL THEN 'none' WHEN is_last THEN 'return' ELSE 'next' END AS basis, visit_id
  FROM guessed WHERE then_in IS DISTINCT FROM false
)"""
INFER_ALIGHTINGS_SQL = f"{RIDES_SQL} SELECT * EXCLUDE (visit_id) FROM alightings"

BUS_LOADS_SQL = f"""{RIDES_SQL},
riders AS (
  SELECT row_number() OVER () AS rider, visit_id, destination FROM (
    SELECT visit_id, destination FROM alightings WHERE feed = 'bus'
    UNION ALL SELECT visit_id, then_place FROM guessed WHERE feed = 'bus' AND then_in = false)
  WHERE visit_id IS NOT NULL
),
ends AS (
  SELECT r.rider, r.visit_id, first(o.visit_id ORDER BY o.arrived) AS off
  FROM riders r JOIN single_visits v ON v.visit_id = r.visit_id
  LEFT JOIN single_visits o ON o.bus = v.bus AND o.day = v.day AND o.stop_name = r.destination AND o.arrived > v.arrived
  GROUP BY ALL
),
counted AS (
  SELECT v.*, (SELECT count(*) FROM ends e WHERE e.visit_id = v.visit_id) AS boarded,
         (SELECT count(*) FROM ends e WHERE e.visit_id = v.visit_id AND e.off IS NULL) AS unknown,
         (SELECT count(*) FROM ends e WHERE e.off = v.visit_id) AS alighted
  FROM single_visits v
)
SELECT visit_id, boarded, unknown, alighted,
       CAST(sum(boarded - unknown - alighted) OVER (PARTITION BY bus, day ORDER BY arrived) AS BIGINT) AS load
FROM counted"""
