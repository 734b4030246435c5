"""Data-quality audits of the feeds and lookups.

These jobs explain what the cleaning and the reports do to the data: how many
records dedup removed, which ids repeat and whether the copies are resends,
which lookups have duplicate or null keys, which taps miss their assignment or
shelter, and which stored values would break the warehouse column lengths.
All are aggregates or joins over the whole feeds; none collects a group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faretap.functions import (
    is_customer,
    parse_tap_time,
    standardize_body_number,
)
from faretap.operators.dedup import keep_first
from faretap.operators.lookups import anti_join_null_safe, checked_broadcast, null_safe_equal
from faretap.operators.sql_fragments import (
    KEPT_FEEDS_SQL,
    body_number_sql,
    customer_sql,
    parse_time_sql,
    service_day_sql,
)
from faretap.schemas import FACT_LENGTHS, ORDER_COLUMN

# White space at both ends, Unicode spaces included.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def normalize_text(c) -> "F.Column":
    """Lower-cased text with white space trimmed at both ends."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(c, _EDGE_SPACE, ""))


def row_count_audit(raw: DataFrame, feed: str) -> DataFrame:
    """Rows read, duplicates removed, rows loaded and customer taps of a feed."""
    read = raw.agg(F.count(F.lit(1)).alias("rows_read")).withColumn("feed", F.lit(feed))
    loaded = (
        keep_first(raw)
        .agg(
            F.count(F.lit(1)).alias("rows_loaded"),
            F.count_if(is_customer("status_var")).alias("customer_taps"),
        )
        .withColumn("feed", F.lit(feed))
    )
    return read.join(loaded, "feed").select(
        "feed",
        F.col("rows_read").cast("bigint"),
        (F.col("rows_read") - F.col("rows_loaded")).cast("bigint").alias("duplicates_removed"),
        F.col("rows_loaded").cast("bigint"),
        F.col("customer_taps").cast("bigint"),
    )


def duplicate_uuid_summary(raw: DataFrame, feed: str) -> DataFrame:
    """One row per repeated uuid (null uuids form one group): copies, the kept
    record, its status, and whether all copies are identical resends."""
    others = [c for c in raw.columns if c != ORDER_COLUMN]
    groups = (
        raw.groupBy("uuid")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min(ORDER_COLUMN).alias("kept_src_order"),
            F.count_distinct(F.struct(*others)).alias("_variants"),
        )
        .where(F.col("copies") >= 2)
    )
    kept = raw.select(F.col(ORDER_COLUMN).alias("kept_src_order"), F.col("status_var").alias("kept_status"))
    return groups.join(kept, "kept_src_order").select(
        F.lit(feed).alias("feed"),
        "uuid",
        F.col("copies").cast("bigint"),
        "kept_src_order",
        "kept_status",
        (F.col("_variants") == 1).alias("identical"),
    )


def cross_feed_uuid_overlap(halte_raw: DataFrame, bus_raw: DataFrame) -> DataFrame:
    """Non-null uuids kept in both feeds, with positions and customer flags."""

    def side(raw: DataFrame, name: str) -> DataFrame:
        return keep_first(raw).where(F.col("uuid").isNotNull()).select(
            "uuid",
            F.col(ORDER_COLUMN).alias(f"{name}_src_order"),
            is_customer("status_var").alias(f"{name}_customer"),
        )

    return side(halte_raw, "halte").join(side(bus_raw, "bus"), "uuid").select(
        "uuid", "halte_src_order", "bus_src_order", "halte_customer", "bus_customer"
    )


def key_profile(df: DataFrame, name: str, keys: list[str], delivered: DataFrame | None = None) -> DataFrame:
    """Row count, distinct/duplicated/null key counts and exact repeats of a
    lookup. Keys come from ``df``; exact repeats are counted over the rows as
    delivered (``delivered``, by default ``df``)."""
    key_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).withColumn("_null", key_null)
    stats = per_key.agg(
        F.sum("n").alias("rows"),
        F.count_if(~F.col("_null")).alias("distinct_keys"),
        F.count_if(~F.col("_null") & (F.col("n") >= 2)).alias("duplicated_keys"),
        F.coalesce(F.sum(F.when(F.col("_null"), F.col("n"))), F.lit(0)).alias("null_keys"),
    ).withColumn("lookup", F.lit(name))
    delivered = df if delivered is None else delivered
    distinct_rows = (
        delivered.groupBy(*delivered.columns).agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.count(F.lit(1)).alias("distinct_rows"))
        .withColumn("lookup", F.lit(name))
    )
    return stats.join(distinct_rows, "lookup").select(
        "lookup",
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.col("distinct_keys").cast("bigint"),
        F.col("duplicated_keys").cast("bigint"),
        F.col("null_keys").cast("bigint"),
        (F.coalesce(F.col("rows"), F.lit(0)) - F.col("distinct_rows")).cast("bigint").alias("exact_repeats"),
    )


def assignment_conflicts(assignments: DataFrame) -> DataFrame:
    """Buses with two or more assignment rows on a day, after standardising
    body numbers, with the distinct routes named and whether they differ."""
    return (
        assignments.withColumn("bus_body_std", standardize_body_number("bus_body_no"))
        .groupBy("tanggal_realisasi", "bus_body_std")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            F.sort_array(F.collect_set("rute_realisasi")).alias("routes"),
        )
        .where(F.col("rows") >= 2)
        .withColumn("conflict", F.size("routes") > 1)
    )


def unmatched_bus_taps(bus_customers: DataFrame, assignments: DataFrame) -> DataFrame:
    """Customer bus taps whose bus and day match no assignment, per day and
    standard body number, and whether standardising the assignments would
    match them."""
    taps = bus_customers.where(F.col("tanggal").isNotNull())
    # Assignment keys grow with the fleet: no hint, Spark picks the join.
    raw_keys = assignments.select(
        F.col("tanggal_realisasi").alias("_day"), F.col("bus_body_no").alias("_bus")
    ).distinct()
    unmatched = anti_join_null_safe(taps, raw_keys, [("tanggal", "_day"), ("no_body_var_std", "_bus")])
    grouped = unmatched.groupBy("tanggal", "no_body_var_std").agg(
        F.count(F.lit(1)).cast("bigint").alias("taps"),
        F.coalesce(F.sum("fare_int"), F.lit(0)).cast("bigint").alias("amount"),
    )
    std_keys = (
        assignments.select(
            F.col("tanggal_realisasi").alias("_day"),
            standardize_body_number("bus_body_no").alias("_bus"),
        )
        .distinct()
        .withColumn("_hit", F.lit(True))
    )
    flagged = grouped.join(
        std_keys,
        null_safe_equal(grouped["tanggal"], std_keys["_day"])
        & null_safe_equal(grouped["no_body_var_std"], std_keys["_bus"]),
        "left",
    )
    return flagged.select(
        "tanggal",
        "no_body_var_std",
        "taps",
        "amount",
        F.coalesce(F.col("_hit"), F.lit(False)).alias("match_if_standardized"),
    )


def unknown_shelters(halte_customers: DataFrame, shelter_corridor: DataFrame) -> DataFrame:
    """Shelter names of customer station taps that miss the lookup, with
    volumes and the lookup name they most likely mean."""
    names = checked_broadcast(shelter_corridor.select(F.col("shelter_name_var").alias("_name")))
    misses = halte_customers.join(
        names, null_safe_equal(halte_customers["shelter_name_var"], names["_name"]), "left_anti"
    )
    grouped = misses.groupBy("shelter_name_var").agg(
        F.count(F.lit(1)).cast("bigint").alias("taps"),
        F.coalesce(F.sum("fare_int"), F.lit(0)).cast("bigint").alias("amount"),
    )
    near = checked_broadcast(
        shelter_corridor.where(F.col("shelter_name_var").isNotNull())
        .groupBy(normalize_text("shelter_name_var").alias("_norm"))
        .agg(F.min("shelter_name_var").alias("near_match"))
    )
    out = grouped.withColumn("_norm", normalize_text("shelter_name_var"))
    return out.join(near, out["_norm"] == near["_norm"], "left").select(
        "shelter_name_var", "taps", "amount", "near_match"
    )


def card_type_variants(kept: DataFrame) -> DataFrame:
    """Distinct raw card type spellings of kept rows, their normalised form,
    row counts and how many spellings share the normalised form."""
    per = (
        kept.where(F.col("card_type_var").isNotNull())
        .groupBy("card_type_var")
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
        .withColumn("normalized", normalize_text("card_type_var"))
    )
    return per.withColumn(
        "spellings", F.count(F.lit(1)).over(Window.partitionBy("normalized")).cast("bigint")
    ).select("card_type_var", "normalized", "rows", "spellings")


def body_number_variants(bus_raw: DataFrame, assignments_raw: DataFrame) -> DataFrame:
    """Per standard body number, its raw spellings and rows in the tap feed
    and in the assignments."""

    def side(df: DataFrame, col: str, prefix: str) -> DataFrame:
        return (
            df.select(F.col(col).alias("_raw"), standardize_body_number(col).alias("no_body_var_std"))
            .where(F.col("no_body_var_std").isNotNull())
            .groupBy("no_body_var_std")
            .agg(
                F.count(F.lit(1)).cast("bigint").alias(f"{prefix}_rows"),
                F.count_distinct("_raw").cast("bigint").alias(f"{prefix}_spellings"),
            )
        )

    taps = side(bus_raw, "no_body_var", "tap")
    assigned = side(assignments_raw, "bus_body_no", "assignment")
    cols = ["tap_rows", "tap_spellings", "assignment_rows", "assignment_spellings"]
    return taps.join(assigned, "no_body_var_std", "full_outer").fillna(0, subset=cols).select(
        "no_body_var_std", *cols
    )


def fact_length_violations(cleaned: DataFrame, feed: str) -> DataFrame:
    """Values of a cleaned feed longer than their warehouse column, one pass."""
    limits = FACT_LENGTHS[feed]
    checks = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.length(c).alias("value_length"),
                F.lit(n).alias("max_length"),
            )
            for c, n in limits.items()
        ]
    )
    return (
        cleaned.select(
            F.lit(feed).alias("feed"),
            ORDER_COLUMN,
            F.explode(F.filter(checks, lambda s: s["value_length"] > s["max_length"])).alias("v"),
        )
        .select("feed", ORDER_COLUMN, "v.column_name", "v.value_length", "v.max_length")
    )


def bad_time_rows(raw: DataFrame, feed: str) -> DataFrame:
    """Delivered records whose tap time is missing or does not parse."""
    return raw.where(parse_tap_time("waktu_transaksi").isNull()).select(
        F.lit(feed).alias("feed"),
        ORDER_COLUMN,
        "uuid",
        F.col("waktu_transaksi").alias("waktu_raw"),
        is_customer("status_var").alias("is_pelanggan"),
    )


# ---------------------------------------------------------------- SQL statements of the audits

_TRIM_LOWER = r"lower(regexp_replace({c}, '^[\s\x{{0B}}\x{{1C}}-\x{{1F}}\x{{85}}\pZ]+|[\s\x{{0B}}\x{{1C}}-\x{{1F}}\x{{85}}\pZ]+$', '', 'g'))"


def _norm_sql(c: str) -> str:
    return _TRIM_LOWER.format(c=c)


ROW_COUNT_AUDIT_SQL = f"""WITH {KEPT_FEEDS_SQL},
r AS (SELECT 'halte' AS feed, count(*) AS rows_read FROM transaksi_halte
      UNION ALL SELECT 'bus', count(*) FROM transaksi_bus),
k AS (SELECT 'halte' AS feed, count(*) AS rows_loaded, count(*) FILTER (WHERE is_pelanggan) AS customer_taps FROM halte_kept
      UNION ALL SELECT 'bus', count(*), count(*) FILTER (WHERE is_pelanggan) FROM bus_kept)
SELECT feed, rows_read, rows_read - rows_loaded AS duplicates_removed, rows_loaded, customer_taps
FROM r JOIN k USING (feed)"""

_HALTE_OTHERS = ", ".join(c for c in ["uuid", "waktu_transaksi", "shelter_name_var", "terminal_name_var",
                                     "card_number_var", "card_type_var", "balance_before_int", "fare_int",
                                     "balance_after_int", "transcode_txt", "gate_in_boo", "p_latitude_flo",
                                     "p_longitude_flo", "status_var", "free_service_boo", "insert_on_dtm"])
_BUS_OTHERS = _HALTE_OTHERS.replace("shelter_name_var, terminal_name_var", "armada_id_var, no_body_var")

DUPLICATE_UUID_SUMMARY_SQL = " UNION ALL ".join(
    f"""SELECT '{feed}' AS feed, g.uuid, g.copies, g.kept_src_order, t.status_var AS kept_status, g.identical
FROM (SELECT uuid, count(*) AS copies, min(src_order) AS kept_src_order,
             count(DISTINCT struct_pack({others})) = 1 AS identical
      FROM transaksi_{feed} GROUP BY uuid HAVING count(*) >= 2) g
JOIN transaksi_{feed} t ON t.src_order = g.kept_src_order"""
    for feed, others in (("halte", _HALTE_OTHERS), ("bus", _BUS_OTHERS))
)

CROSS_FEED_UUID_OVERLAP_SQL = f"""WITH {KEPT_FEEDS_SQL}
SELECT h.uuid, h.src_order AS halte_src_order, b.src_order AS bus_src_order,
       h.is_pelanggan AS halte_customer, b.is_pelanggan AS bus_customer
FROM halte_kept h JOIN bus_kept b ON h.uuid = b.uuid"""


def _key_profile_sql(name: str, source: str, keys: list[str], delivered: str | None = None) -> str:
    key_null = " OR ".join(f"{k} IS NULL" for k in keys)
    key_list = ", ".join(keys)
    return f"""SELECT '{name}' AS lookup, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows,
       count(*) FILTER (WHERE NOT is_null) AS distinct_keys,
       count(*) FILTER (WHERE NOT is_null AND n >= 2) AS duplicated_keys,
       CAST(coalesce(sum(n) FILTER (WHERE is_null), 0) AS BIGINT) AS null_keys,
       CAST(coalesce(sum(n), 0) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {delivered or source})) AS BIGINT) AS exact_repeats
FROM (SELECT {key_list}, count(*) AS n, ({key_null}) AS is_null FROM {source} GROUP BY ALL)"""


LOOKUP_KEY_VALIDATION_SQL = " UNION ALL ".join(
    [
        _key_profile_sql("routes", "routes", ["route_code"]),
        _key_profile_sql("shelter_corridor", "shelter_corridor", ["shelter_name_var"]),
        _key_profile_sql(
            "realisasi_bus",
            f"(SELECT {service_day_sql('tanggal_realisasi')} AS tanggal_realisasi, bus_body_no, rute_realisasi FROM realisasi_bus)",
            ["tanggal_realisasi", "bus_body_no"],
            "realisasi_bus",
        ),
    ]
)

ASSIGNMENT_CONFLICTS_SQL = f"""
SELECT {service_day_sql('tanggal_realisasi')} AS tanggal_realisasi, {body_number_sql('bus_body_no')} AS bus_body_std,
       count(*) AS rows, list_sort(list_distinct(list(rute_realisasi))) AS routes,
       len(list_distinct(list(rute_realisasi))) > 1 AS conflict
FROM realisasi_bus GROUP BY 1, 2 HAVING count(*) >= 2"""

UNMATCHED_BUS_TAPS_SQL = f"""WITH {KEPT_FEEDS_SQL},
raw_keys AS (SELECT DISTINCT {service_day_sql('tanggal_realisasi')} AS day, bus_body_no AS bus FROM realisasi_bus),
std_keys AS (SELECT DISTINCT {service_day_sql('tanggal_realisasi')} AS day, {body_number_sql('bus_body_no')} AS bus FROM realisasi_bus),
t AS (SELECT * FROM bus_kept b WHERE is_pelanggan AND tanggal IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM raw_keys k WHERE k.day IS NOT DISTINCT FROM b.tanggal
                      AND k.bus IS NOT DISTINCT FROM b.no_body_var_std))
SELECT tanggal, no_body_var_std, count(*) AS taps, CAST(coalesce(sum(fare_int), 0) AS BIGINT) AS amount,
       EXISTS (SELECT 1 FROM std_keys k WHERE k.day IS NOT DISTINCT FROM t.tanggal
               AND k.bus IS NOT DISTINCT FROM t.no_body_var_std) AS match_if_standardized
FROM t GROUP BY tanggal, no_body_var_std"""

UNKNOWN_SHELTERS_SQL = f"""WITH {KEPT_FEEDS_SQL},
miss AS (SELECT * FROM halte_kept h WHERE is_pelanggan AND NOT EXISTS (
           SELECT 1 FROM shelter_corridor s WHERE s.shelter_name_var IS NOT DISTINCT FROM h.shelter_name_var))
SELECT m.shelter_name_var, m.taps, m.amount,
       (SELECT min(s.shelter_name_var) FROM shelter_corridor s
        WHERE {_norm_sql('s.shelter_name_var')} = {_norm_sql('m.shelter_name_var')}) AS near_match
FROM (SELECT shelter_name_var, count(*) AS taps, CAST(coalesce(sum(fare_int), 0) AS BIGINT) AS amount
      FROM miss GROUP BY shelter_name_var) m"""

CARD_TYPE_VARIANTS_SQL = f"""WITH {KEPT_FEEDS_SQL},
k AS (SELECT card_type_var FROM halte_kept UNION ALL SELECT card_type_var FROM bus_kept),
g AS (SELECT card_type_var, {_norm_sql('card_type_var')} AS normalized, count(*) AS rows
      FROM k WHERE card_type_var IS NOT NULL GROUP BY card_type_var)
SELECT card_type_var, normalized, rows, count(*) OVER (PARTITION BY normalized) AS spellings FROM g"""

BODY_NUMBER_VARIANTS_SQL = f"""
WITH t AS (SELECT {body_number_sql('no_body_var')} AS s, count(*) AS tap_rows, count(DISTINCT no_body_var) AS tap_spellings
           FROM transaksi_bus GROUP BY 1),
a AS (SELECT {body_number_sql('bus_body_no')} AS s, count(*) AS assignment_rows, count(DISTINCT bus_body_no) AS assignment_spellings
      FROM realisasi_bus GROUP BY 1)
SELECT coalesce(t.s, a.s) AS no_body_var_std, coalesce(tap_rows, 0) AS tap_rows, coalesce(tap_spellings, 0) AS tap_spellings,
       coalesce(assignment_rows, 0) AS assignment_rows, coalesce(assignment_spellings, 0) AS assignment_spellings
FROM (SELECT * FROM t WHERE s IS NOT NULL) t FULL OUTER JOIN (SELECT * FROM a WHERE s IS NOT NULL) a ON t.s = a.s"""


def _length_checks_sql(feed: str, limits: dict[str, int]) -> str:
    parts = []
    for c, n in limits.items():
        parts.append(
            f"SELECT '{feed}' AS feed, src_order, '{c}' AS column_name, CAST(length({c}) AS INTEGER) AS value_length, "
            f"{n} AS max_length FROM {feed}_kept WHERE length({c}) > {n}"
        )
    return " UNION ALL ".join(parts)


VALIDATE_FACT_LENGTHS_SQL = f"""WITH {KEPT_FEEDS_SQL}
{_length_checks_sql('halte', FACT_LENGTHS['halte'])}
UNION ALL {_length_checks_sql('bus', FACT_LENGTHS['bus'])}"""

BAD_TIME_QUARANTINE_SQL = " UNION ALL ".join(
    f"""SELECT '{feed}' AS feed, src_order, uuid, waktu_transaksi AS waktu_raw, {customer_sql()} AS is_pelanggan
FROM transaksi_{feed} WHERE ({parse_time_sql('waktu_transaksi')}) IS NULL"""
    for feed in ("halte", "bus")
)
