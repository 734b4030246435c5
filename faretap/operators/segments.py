"""Rider segments: cards grouped by the hours at which they travel.

A card's profile is the share of its taps in each hour. Segments come from
k-means: every card joins the nearest centre, and a centre moves to the mean of its
cards, until nearly all cards are nearest to the mean of their own segment. Equal
profiles are counted once with their number of cards, and each round is one
aggregation to a row per segment, so neither cards nor profiles reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faretap.sinks.warehouse import stored

HOURS = 24
SEGMENTS = 5
# Share of cards that have to be nearest to their own segment's mean.
SETTLED = 0.995
# Distances that differ by less are equal.
TOLERANCE = 1e-6


def card_profiles(taps: DataFrame) -> DataFrame:
    """(card_number_var, taps, profile) per card of ``taps`` with a time."""
    hour = F.hour("waktu_transaksi")
    known = taps.where("card_number_var is not null and waktu_transaksi is not null")
    counted = known.groupBy("card_number_var").agg(
        F.count(F.lit(1)).alias("taps"), F.array(*[F.count_if(hour == h) for h in range(HOURS)]).alias("by_hour"))
    return counted.select("card_number_var", "taps", F.transform("by_hour", lambda n: n / F.col("taps")).alias("profile"))


def _distance(centre: Column) -> Column:
    squares = F.zip_with("profile", centre, lambda a, b: (a - b) * (a - b))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))


def _nearest(centres: list[list[float]]) -> Column:
    """The distance ``d`` and number ``i`` of the nearest centre; of equally near
    ones, the first."""
    return F.array_min(F.array(*[F.struct(_distance(F.lit(c)).alias("d"), F.lit(i).alias("i")) for i, c in enumerate(centres)]))


def _first_centres(profiles: DataFrame, segments: int) -> list[list[float]]:
    """Frequent profiles that lie far apart; fewer if there are fewer profiles."""
    centres: list[list[float]] = []
    while len(centres) < segments:
        away = _nearest(centres)["d"] if centres else F.lit(1.0)
        row = profiles.withColumn("away", away).where("away > 0").orderBy(F.desc(F.col("away") * F.col("away") * F.col("cards")), "profile").first()
        if row is None:
            break
        centres.append(list(row["profile"]))
    return centres


def rider_segments(taps: DataFrame, segments: int = SEGMENTS, settled: float = SETTLED) -> DataFrame:
    """(card_number_var, segment, taps): the segment, from 0, of every card.

    Cards with equal profiles share a segment. No segment is empty unless there
    are fewer different profiles than segments.
    """
    cards = stored(card_profiles(taps), "card-profiles")
    profiles = stored(cards.groupBy("profile").agg(F.count(F.lit(1)).alias("cards")), "profiles")
    centres = _first_centres(profiles, segments)
    if not centres:
        return cards.select("card_number_var", F.lit(0).alias("segment"), "taps")
    sums = F.array(*[F.sum(F.col("profile")[h] * F.col("cards")) for h in range(HOURS)])
    # ``centres`` are the means of the segments that ``before`` made, if it is given.
    before: list[list[float]] | None = None
    while True:
        near = profiles.withColumn("near", _nearest(centres))
        stays = F.lit(False)
        if before is not None:
            near = near.withColumn("own", F.element_at(F.lit(centres), _nearest(before)["i"] + 1))
            stays = _distance(F.col("own")) <= F.col("near.d") + TOLERANCE
        found = near.groupBy(F.col("near.i").alias("segment")).agg(
            F.sum("cards").alias("cards"), sums.alias("sums"), F.sum(F.when(stays, F.col("cards")).otherwise(0)).alias("stay")).collect()
        if before is not None and sum(r["stay"] for r in found) >= settled * sum(r["cards"] for r in found):
            return cards.select("card_number_var", _nearest(before)["i"].alias("segment"), "taps")
        means = list(centres)
        for row in found:
            means[row["segment"]] = [x / row["cards"] for x in row["sums"]]
        before = centres
        empty = set(range(len(centres))) - {row["segment"] for row in found}
        if empty:
            # An empty segment starts again at the profile farthest from all centres.
            means[min(empty)] = list(profiles.orderBy(F.desc(_nearest(means)["d"]), "profile").first()["profile"])
            before = None
        centres = means
