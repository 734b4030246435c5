"""Cleaning of the tap feeds and the bus assignments.

Cleaning a feed keeps the first record of each uuid, flags customer taps,
parses the two time columns and, for on-board taps, adds the standard body
number. Records are cleaned but never dropped for bad values: a tap whose time
does not parse is stored with a null time and simply falls out of the reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faretap.functions import (
    is_customer,
    parse_service_day,
    parse_tap_time,
    standardize_body_number,
)
from faretap.operators.dedup import keep_first
from faretap.operators.sql_fragments import (
    KEPT_FEEDS_SQL,
    body_number_sql,
    customer_sql,
    parse_time_sql,
    service_day_sql,
)
from faretap.schemas import BUS_FACT_COLUMNS, HALTE_FACT_COLUMNS, ORDER_COLUMN


def flag_and_parse(raw: DataFrame, feed: str) -> DataFrame:
    """Per-row cleaning without deduplication: customer flag, parsed times,
    and for the bus feed the standard body number."""
    out = raw.withColumns(
        {
            "waktu_transaksi": parse_tap_time("waktu_transaksi"),
            "insert_on_dtm": parse_tap_time("insert_on_dtm"),
            "is_pelanggan": is_customer("status_var"),
        }
    )
    if feed == "bus":
        out = out.withColumn("no_body_var_std", standardize_body_number("no_body_var"))
    return out


def clean_feed(raw: DataFrame, feed: str, keep_position: bool = True) -> DataFrame:
    """Deduplicate a raw feed and clean it into the stored fact shape.

    With ``keep_position`` the feed position stays as the first column, so
    later steps can still refer to the delivered record.
    """
    # Parsed times take less room in the shuffle than their texts.
    cleaned = keep_first(flag_and_parse(raw, feed))
    columns = HALTE_FACT_COLUMNS if feed == "halte" else BUS_FACT_COLUMNS
    return cleaned.select(*([ORDER_COLUMN] if keep_position else []), *columns)


def clean_assignments(realisasi: DataFrame) -> DataFrame:
    """Assignments with the service day parsed; a bad day fails the job."""
    return realisasi.select(
        parse_service_day("tanggal_realisasi").alias("tanggal_realisasi"),
        "bus_body_no",
        "rute_realisasi",
    )


def check_assignments(realisasi: DataFrame) -> int:
    """Parse every assignment day now, raising on the first bad one.

    Returns the number of assignment rows. The aggregate references the parsed
    column, so the parse cannot be pruned away.
    """
    row = clean_assignments(realisasi).agg(
        F.count(F.lit(1)).alias("n"), F.count("tanggal_realisasi").alias("parsed")
    ).first()
    return int(row["n"])


def customer_rows(cleaned: DataFrame) -> DataFrame:
    """Customer taps of a cleaned feed, with their calendar day ``tanggal``."""
    return cleaned.where(F.col("is_pelanggan")).withColumn(
        "tanggal", F.to_date("waktu_transaksi")
    )


TAP_SHAPE = ["feed", ORDER_COLUMN, "uuid", "tanggal", "card_type_var", "fare_int", "gate_in_boo"]


def customer_taps(halte_clean: DataFrame, bus_clean: DataFrame) -> DataFrame:
    """Union of both feeds' customer taps in one dated shape.

    A uuid kept in both feeds appears twice; nothing is dropped for nulls.
    """
    halte = customer_rows(halte_clean).withColumn("feed", F.lit("halte")).select(*TAP_SHAPE)
    bus = customer_rows(bus_clean).withColumn("feed", F.lit("bus")).select(*TAP_SHAPE)
    return halte.unionByName(bus)


# ---------------------------------------------------------------- SQL statements of the cleaning steps

DEDUP_KEEP_FIRST_SQL = f"""WITH {KEPT_FEEDS_SQL}
SELECT 'halte' AS feed, uuid, src_order FROM halte_kept
UNION ALL SELECT 'bus', uuid, src_order FROM bus_kept"""

FLAG_CUSTOMERS_SQL = f"""
SELECT 'halte' AS feed, src_order, {customer_sql()} AS is_pelanggan FROM transaksi_halte
UNION ALL SELECT 'bus', src_order, {customer_sql()} FROM transaksi_bus"""

PARSE_TIMESTAMPS_SQL = " UNION ALL ".join(
    f"""SELECT '{feed}' AS feed, src_order,
       {parse_time_sql('waktu_transaksi')} AS waktu_transaksi,
       {parse_time_sql('insert_on_dtm')} AS insert_on_dtm,
       CAST({parse_time_sql('waktu_transaksi')} AS DATE) AS tanggal
FROM transaksi_{feed}"""
    for feed in ("halte", "bus")
)

PARSE_ASSIGNMENT_DATE_SQL = f"""
SELECT {service_day_sql('tanggal_realisasi')} AS tanggal_realisasi, bus_body_no, rute_realisasi
FROM realisasi_bus"""

STANDARDIZE_BODY_NUMBERS_SQL = f"""
SELECT src_order, no_body_var, {body_number_sql('no_body_var')} AS no_body_var_std
FROM transaksi_bus"""

CUSTOMER_TAPS_SQL = f"WITH {KEPT_FEEDS_SQL}\nSELECT * FROM taps"

FILTER_CUSTOMERS_SQL = f"""WITH {KEPT_FEEDS_SQL}
SELECT 'halte' AS feed, src_order, uuid FROM halte_kept WHERE is_pelanggan
UNION ALL SELECT 'bus', src_order, uuid FROM bus_kept WHERE is_pelanggan"""

PROJECT_COMMON_SQL = f"WITH {KEPT_FEEDS_SQL}\nSELECT feed, tanggal, card_type_var, fare_int, gate_in_boo, uuid FROM taps"
