"""Runnable jobs of the fare-card tap warehouse.

Each job takes a Spark session and the folder holding the input tables
(``transaksi_halte``, ``transaksi_bus``, ``realisasi_bus``, ``routes``,
``shelter_corridor`` and, for the extract checks, ``feed_lines``) and returns
a DataFrame. Jobs that write tables or files take a work folder too; when none
is given they use a fresh folder under the session's shared checkpoint folder
(``spark.checkpoint.dir``).
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faretap.functions import is_customer, parse_tap_time, standardize_body_number
from faretap.functions.pseudonyms import token
from faretap.operators import attribution, buses, cards, cleaning, journeys, planning, quality, reports, ridership, segments
from faretap.operators.dedup import keep_first
from faretap.operators.lookups import checked_broadcast, is_bounded, left_join_null_safe, null_safe_equal
from faretap.plans import daily, incremental
from faretap.schemas import BUS_FACT_COLUMNS, FACT_TABLES, HALTE_FACT_COLUMNS, ORDER_COLUMN, REPORT_TABLES
from faretap.sinks.csv_report import report_records, write_report_csv
from faretap.sinks.warehouse import Warehouse, new_run_dir, stored
from faretap.sources import extracts
from faretap.sources.csv_files import numbered_lines
from faretap.sources.tables import input_row_counts, read_input, read_inputs
from faretap.streaming import ingest


# ---------------------------------------------------------------- helpers


def cleaned_feed(spark: SparkSession, source_dir: str, feed: str) -> DataFrame:
    """A feed deduplicated by uuid and cleaned, feed position kept."""
    name = "transaksi_halte" if feed == "halte" else "transaksi_bus"
    return cleaning.clean_feed(read_input(spark, source_dir, name), feed)


def _customers(spark: SparkSession, source_dir: str, feed: str) -> DataFrame:
    return cleaning.customer_rows(cleaned_feed(spark, source_dir, feed))


def _customer_taps(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.customer_taps(
        cleaned_feed(spark, source_dir, "halte"), cleaned_feed(spark, source_dir, "bus")
    )


def _routed(spark: SparkSession, source_dir: str, standardize: bool = False,
            extra: list[str] | None = None) -> DataFrame:
    return attribution.routed_taps(
        _customers(spark, source_dir, "halte"),
        _customers(spark, source_dir, "bus"),
        cleaning.clean_assignments(read_input(spark, source_dir, "realisasi_bus")),
        read_input(spark, source_dir, "routes"),
        read_input(spark, source_dir, "shelter_corridor"),
        standardize_assignments=standardize,
        extra=extra,
    )


# ---------------------------------------------------------------- reports


def computed_report(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Report ``name`` (card_type, fare or route) computed from the inputs, not written."""
    if name == "route":
        return reports.report_route(_routed(spark, source_dir))
    build = reports.report_card_type if name == "card_type" else reports.report_fare
    return build(_customer_taps(spark, source_dir))


def _publish(spark: SparkSession, source_dir: str, name: str, warehouse, csv_dir: str | None) -> DataFrame:
    """Write a report as table and as ``report_<name>.csv``; returns the table."""
    warehouse = warehouse or _fresh_warehouse(spark)
    warehouse.replace_report(name, computed_report(spark, source_dir, name))
    report = warehouse.report(name)
    write_report_csv(spark, name, report, csv_dir or new_run_dir(spark, "reports"))
    return report


def report_card_type(spark: SparkSession, source_dir: str, warehouse=None, csv_dir: str | None = None) -> DataFrame:
    """Daily customer taps and revenue per card type and gate direction, written as
    table and CSV file."""
    return _publish(spark, source_dir, "card_type", warehouse, csv_dir)


def report_fare(spark: SparkSession, source_dir: str, warehouse=None, csv_dir: str | None = None) -> DataFrame:
    """Daily customer taps and revenue per fare level and gate direction, written as
    table and CSV file."""
    return _publish(spark, source_dir, "fare", warehouse, csv_dir)


def report_route(spark: SparkSession, source_dir: str, warehouse=None, csv_dir: str | None = None) -> DataFrame:
    """Daily customer taps and revenue per route and gate direction, written as table
    and CSV file; bus taps match assignments by the raw assignment body number."""
    return _publish(spark, source_dir, "route", warehouse, csv_dir)


def report_route_standardized(spark: SparkSession, source_dir: str) -> DataFrame:
    """The route report with body numbers standardised on both sides."""
    return reports.report_route(_routed(spark, source_dir, standardize=True))


def daily_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily customer taps and revenue per gate direction over both feeds."""
    return reports.daily_totals(_customer_taps(spark, source_dir))


def reconcile_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day and gate, the three reports' totals and whether they agree."""
    c = daily.clean_transactions(read_inputs(spark, source_dir))
    built = daily.build_reports(c.halte, c.bus, c.assignments, c.routes, c.shelter_corridor)
    return reports.reconcile(built["card_type"], built["fare"], built["route"])


# ---------------------------------------------------------------- cleaning steps


def _both_feeds(fn) -> DataFrame:
    return fn("halte").unionByName(fn("bus"))


def dedup_keep_first(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per feed, the uuid and position of the first record of each uuid."""
    def one(feed: str) -> DataFrame:
        raw = read_input(spark, source_dir, "transaksi_halte" if feed == "halte" else "transaksi_bus")
        return keep_first(raw).select(F.lit(feed).alias("feed"), "uuid", ORDER_COLUMN)

    return _both_feeds(one)


def flag_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer flag of every delivered record, before deduplication."""
    def one(feed: str) -> DataFrame:
        raw = read_input(spark, source_dir, "transaksi_halte" if feed == "halte" else "transaksi_bus")
        return raw.select(F.lit(feed).alias("feed"), ORDER_COLUMN,
                          is_customer("status_var").alias("is_pelanggan"))

    return _both_feeds(one)


def parse_timestamps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parsed tap and insert times and tap day of every delivered record."""
    def one(feed: str) -> DataFrame:
        raw = read_input(spark, source_dir, "transaksi_halte" if feed == "halte" else "transaksi_bus")
        return raw.select(
            F.lit(feed).alias("feed"),
            ORDER_COLUMN,
            parse_tap_time("waktu_transaksi").alias("waktu_transaksi"),
            parse_tap_time("insert_on_dtm").alias("insert_on_dtm"),
        ).withColumn("tanggal", F.to_date("waktu_transaksi"))

    return _both_feeds(one)


def parse_assignment_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assignments with parsed service days; a bad day fails the job."""
    return cleaning.clean_assignments(read_input(spark, source_dir, "realisasi_bus"))


def standardize_body_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Standard body number of every on-board tap record."""
    raw = read_input(spark, source_dir, "transaksi_bus")
    return raw.select(ORDER_COLUMN, "no_body_var",
                      standardize_body_number("no_body_var").alias("no_body_var_std"))


def customer_taps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both feeds' kept customer taps in one dated shape."""
    return _customer_taps(spark, source_dir)


def attribute_bus_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each kept customer bus tap with the route its bus ran that day."""
    bus = attribution.attribute_bus(
        _customers(spark, source_dir, "bus"),
        cleaning.clean_assignments(read_input(spark, source_dir, "realisasi_bus")),
        checked_broadcast(read_input(spark, source_dir, "routes")),
    )
    return bus.select(ORDER_COLUMN, "tanggal", "no_body_var_std", "route_code", "route_name")


def attribute_halte_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each kept customer station tap with its shelter corridor's route."""
    halte = attribution.attribute_halte(
        _customers(spark, source_dir, "halte"),
        read_input(spark, source_dir, "shelter_corridor"),
        checked_broadcast(read_input(spark, source_dir, "routes")),
    )
    return halte.select(ORDER_COLUMN, "shelter_name_var", "route_code", "route_name")


# ---------------------------------------------------------------- audits


def _raw(spark: SparkSession, source_dir: str, feed: str) -> DataFrame:
    return read_input(spark, source_dir, "transaksi_halte" if feed == "halte" else "transaksi_bus")


def row_count_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per feed: rows read, duplicates removed, rows loaded, customer taps."""
    return _both_feeds(lambda f: quality.row_count_audit(_raw(spark, source_dir, f), f))


def duplicate_uuid_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per feed, each repeated uuid with copies, kept record and resend check."""
    return _both_feeds(lambda f: quality.duplicate_uuid_summary(_raw(spark, source_dir, f), f))


def cross_feed_uuid_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """uuids kept in both feeds, which every report counts twice."""
    return quality.cross_feed_uuid_overlap(_raw(spark, source_dir, "halte"), _raw(spark, source_dir, "bus"))


def lookup_key_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated and null join keys of the three lookups."""
    routes = read_input(spark, source_dir, "routes")
    shelters = read_input(spark, source_dir, "shelter_corridor")
    raw_assignments = read_input(spark, source_dir, "realisasi_bus")
    assignments = cleaning.clean_assignments(raw_assignments)
    return (
        quality.key_profile(routes, "routes", ["route_code"])
        .unionByName(quality.key_profile(shelters, "shelter_corridor", ["shelter_name_var"]))
        .unionByName(
            quality.key_profile(
                assignments, "realisasi_bus", ["tanggal_realisasi", "bus_body_no"], delivered=raw_assignments
            )
        )
    )


def assignment_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buses with more than one assignment row on a day, with the routes."""
    return quality.assignment_conflicts(
        cleaning.clean_assignments(read_input(spark, source_dir, "realisasi_bus"))
    )


def unmatched_bus_taps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer bus taps without an assignment that day, per day and bus."""
    return quality.unmatched_bus_taps(
        _customers(spark, source_dir, "bus"),
        cleaning.clean_assignments(read_input(spark, source_dir, "realisasi_bus")),
    )


def unknown_shelters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shelter names of customer station taps missing from the lookup."""
    return quality.unknown_shelters(
        _customers(spark, source_dir, "halte"), read_input(spark, source_dir, "shelter_corridor")
    )


def card_type_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw card type spellings of kept rows and what they would merge to."""
    cols = ["card_type_var"]
    kept = cleaned_feed(spark, source_dir, "halte").select(*cols).unionByName(
        cleaned_feed(spark, source_dir, "bus").select(*cols)
    )
    return quality.card_type_variants(kept)


def body_number_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw spellings of each standard body number in taps and assignments."""
    return quality.body_number_variants(
        _raw(spark, source_dir, "bus"), read_input(spark, source_dir, "realisasi_bus")
    )


def validate_fact_lengths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned fact values longer than their warehouse column."""
    return _both_feeds(
        lambda f: quality.fact_length_violations(cleaned_feed(spark, source_dir, f), f)
    )


def bad_time_quarantine(spark: SparkSession, source_dir: str, warehouse=None) -> DataFrame:
    """Delivered records whose tap time is missing or unparseable, written as table
    ``bad_time_quarantine``."""
    rows = _both_feeds(lambda f: quality.bad_time_rows(_raw(spark, source_dir, f), f))
    return (warehouse or _fresh_warehouse(spark)).write_table("bad_time_quarantine", rows)


# ---------------------------------------------------------------- ridership


def _customer_rows_both(spark: SparkSession, source_dir: str, cols: list[str]) -> DataFrame:
    def one(feed: str) -> DataFrame:
        return _customers(spark, source_dir, feed).withColumn("feed", F.lit(feed)).select(*cols)

    return _both_feeds(one)


def top_shelters_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten busiest shelters of each day by customer station taps."""
    return ridership.top_shelters_daily(_customers(spark, source_dir, "halte"))


def hourly_ridership_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer taps and revenue by feed, hour of day and gate direction."""
    cols = ["feed", "waktu_transaksi", "gate_in_boo", "uuid", "fare_int"]
    return ridership.hourly_profile(_customer_rows_both(spark, source_dir, cols))


def card_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per card: taps, spend, active days, first and last tap."""
    cols = ["card_number_var", "fare_int", "waktu_transaksi"]
    return ridership.card_activity(_customer_rows_both(spark, source_dir, cols))


def late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per tap day and feed, customer taps that reached the back office late."""
    cols = ["feed", "tanggal", "insert_on_dtm"]
    return ridership.late_arrivals(_customer_rows_both(spark, source_dir, cols))


def approx_distinct_cards_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct cards with customer taps per day, both feeds."""
    taps = _customer_rows_both(spark, source_dir, ["tanggal", "card_number_var"])
    return ridership.distinct_cards(taps.where(F.col("tanggal").isNotNull()), ["tanggal"])


def approx_distinct_cards_by_route(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct cards per day and attributed route."""
    routed = _routed(spark, source_dir, extra=["card_number_var"]).where(
        F.col("tanggal").isNotNull() & F.col("gate_in_boo").isNotNull()
    )
    return ridership.distinct_cards(routed, ["tanggal", "route_code"])


def approx_shelter_heavy_hitters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shelters carrying at least one percent of customer station taps."""
    return ridership.shelter_heavy_hitters(_customers(spark, source_dir, "halte"))


def extract_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the five inputs, failing on the first unreadable one."""
    return input_row_counts(read_inputs(spark, source_dir))


# ---------------------------------------------------------------- warehouse and publishing


def _fresh_warehouse(spark: SparkSession):
    return Warehouse.fresh(spark)


def run_daily_etl(spark: SparkSession, source_dir: str, warehouse=None, csv_dir: str | None = None) -> DataFrame:
    """Full daily refresh; returns rows written per target table.

    Without arguments, tables go to a new database and CSV files to a new
    folder under the shared work folder.
    """
    warehouse = warehouse or _fresh_warehouse(spark)
    csv_dir = csv_dir or new_run_dir(spark, "reports")
    return daily.run_daily_etl(spark, source_dir, warehouse, csv_dir)


def load_warehouse(spark: SparkSession, source_dir: str, warehouse=None, csv_dir: str | None = None) -> DataFrame:
    """Store both cleaned feeds, then replace and publish each report."""
    warehouse = warehouse or _fresh_warehouse(spark)
    csv_dir = csv_dir or new_run_dir(spark, "reports")
    return daily.load_warehouse(spark, daily.clean_transactions(read_inputs(spark, source_dir)), warehouse, csv_dir)


def publish_release(spark: SparkSession, source_dir: str, warehouse=None) -> DataFrame:
    """Both fact tables and the three reports as one checked release that replaces
    the former one at a single moment, or not at all."""
    return daily.publish_release(spark, source_dir, warehouse or _fresh_warehouse(spark))


def replace_reports(spark: SparkSession, source_dir: str, warehouse=None) -> DataFrame:
    """Replace each report table with freshly computed rows."""
    warehouse = warehouse or _fresh_warehouse(spark)
    c = daily.clean_transactions(read_inputs(spark, source_dir))
    for name, rows in daily.build_reports(c.halte, c.bus, c.assignments, c.routes, c.shelter_corridor).items():
        warehouse.replace_report(name, rows)
    return daily.written_rows(warehouse, list(REPORT_TABLES.values()), label="table_name")


def csv_report_sink(spark: SparkSession, source_dir: str, csv_dir: str | None = None) -> DataFrame:
    """Write report_<name>.csv for each report; returns the header and records of the
    written files, read back and numbered."""
    csv_dir = csv_dir or new_run_dir(spark, "reports")
    c = daily.clean_transactions(read_inputs(spark, source_dir))
    for name, rows in daily.build_reports(c.halte, c.bus, c.assignments, c.routes, c.shelter_corridor).items():
        write_report_csv(spark, name, rows, csv_dir)
    return report_records(numbered_lines(spark, f"{csv_dir}/report_*.csv"))


def _store_facts(spark: SparkSession, source_dir: str, feed: str, warehouse=None) -> DataFrame:
    warehouse = warehouse or _fresh_warehouse(spark)
    warehouse.create_fact_table(feed)
    warehouse.append_facts(feed, cleaned_feed(spark, source_dir, feed))
    return warehouse.facts(feed)


def store_halte_facts(spark: SparkSession, source_dir: str, warehouse=None) -> DataFrame:
    """Store the cleaned station feed as the halte fact table; returns it."""
    return _store_facts(spark, source_dir, "halte", warehouse)


def store_bus_facts(spark: SparkSession, source_dir: str, warehouse=None) -> DataFrame:
    """Store the cleaned on-board feed as the bus fact table; returns it."""
    return _store_facts(spark, source_dir, "bus", warehouse)


def clean_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both cleaned feeds in one table (feed column added, body number null
    for station taps), after checking every assignment day parses."""
    inputs = read_inputs(spark, source_dir)
    cleaning.check_assignments(inputs.realisasi_bus)
    c = daily.clean_transactions(inputs)
    return c.halte.withColumn("feed", F.lit("halte")).unionByName(
        c.bus.withColumn("feed", F.lit("bus")), allowMissingColumns=True
    )


def build_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three reports in one long table, one ``report`` value each."""
    c = daily.clean_transactions(read_inputs(spark, source_dir))
    built = daily.build_reports(c.halte, c.bus, c.assignments, c.routes, c.shelter_corridor)
    out = None
    for name, rows in built.items():
        part = rows.withColumn("report", F.lit(name))
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out.select(
        "report", "tanggal", "card_type_var", "route_code", "route_name", "tarif", "gate_in_boo",
        "jumlah_pelanggan", "total_amount",
    )


# ---------------------------------------------------------------- incremental loads


def _lookups(spark: SparkSession, source_dir: str):
    return (
        cleaning.clean_assignments(read_input(spark, source_dir, "realisasi_bus")),
        read_input(spark, source_dir, "routes"),
        read_input(spark, source_dir, "shelter_corridor"),
    )


def incremental_fact_merge(spark: SparkSession, source_dir: str, batches: int = 4, warehouse=None) -> DataFrame:
    """Merge each feed into the fact tables as ``batches`` consecutive
    deliveries; returns the stored (feed, uuid, src_order)."""
    warehouse = warehouse or _fresh_warehouse(spark)
    feeds = {f: _raw(spark, source_dir, f) for f in ("halte", "bus")}
    incremental.apply_deliveries(spark, warehouse, feeds, batches)
    return incremental.stored_keys(warehouse)


def incremental_report_refresh(spark: SparkSession, source_dir: str, batches: int = 4, warehouse=None) -> DataFrame:
    """Merge deliveries and rebuild only the report days each one touches;
    returns the card-type report table after the last delivery."""
    warehouse = warehouse or _fresh_warehouse(spark)
    feeds = {f: _raw(spark, source_dir, f) for f in ("halte", "bus")}
    incremental.apply_deliveries(spark, warehouse, feeds, batches, lookups=_lookups(spark, source_dir))
    return warehouse.report("card_type")


def rebuild_report_days(spark: SparkSession, source_dir: str, first_day=None, last_day=None,
                        warehouse=None) -> DataFrame:
    """Rebuild the reports for tap days in [first_day, last_day] (by default
    every tap day) from the feeds in ``source_dir``; returns the recomputed
    card-type rows."""
    warehouse = warehouse or _fresh_warehouse(spark)
    taps = cleaned_feed(spark, source_dir, "halte"), cleaned_feed(spark, source_dir, "bus")
    if first_day is None or last_day is None:
        # Repeated records count too: a day that only they name gets no rows.
        delivered = _both_feeds(lambda f: cleaning.customer_rows(
            cleaning.flag_and_parse(_raw(spark, source_dir, f), f)).select("tanggal"))
        span = delivered.agg(F.min("tanggal"), F.max("tanggal")).first()
        first_day = first_day or span[0]
        last_day = last_day or span[1]
    if first_day is None:
        return spark.createDataFrame([], "tanggal date, card_type_var string, gate_in_boo boolean, "
                                         "jumlah_pelanggan bigint, total_amount bigint")
    incremental.rebuild_report_days(warehouse, first_day, last_day, *_lookups(spark, source_dir), taps)
    return warehouse.report("card_type").where(F.col("tanggal").between(F.lit(first_day), F.lit(last_day)))


# ---------------------------------------------------------------- delivered CSV extracts


def csv_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed tap rows of every readable data line of the delivered extracts."""
    return extracts.scan_extracts(read_input(spark, source_dir, "feed_lines"))


def csv_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Data lines of the delivered extracts that cannot be read, with reason."""
    return extracts.rejected_lines(read_input(spark, source_dir, "feed_lines"))


def feed_header_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each extract file's header checked against its feed's column list."""
    return extracts.header_check(read_input(spark, source_dir, "feed_lines"))


# ---------------------------------------------------------------- streams


def _ingest(spark: SparkSession, source_dir: str, warehouse, on_days=None, feeds=("halte", "bus"),
            max_files: int | None = None):
    query = ingest.start_tap_ingest(
        spark, source_dir, warehouse, new_run_dir(spark, "stream-checkpoint"), on_days=on_days, feeds=feeds,
        max_files=max_files,
    )
    ingest.run_to_end(query)
    warehouse.refresh()


def stream_tap_ingest(spark: SparkSession, source_dir: str, warehouse=None,
                      max_files: int | None = None) -> DataFrame:
    """Stream both feeds into the fact tables, one row per uuid and feed;
    returns the stored (feed, uuid, src_order). ``max_files`` bounds the files
    each micro-batch takes."""
    warehouse = warehouse or _fresh_warehouse(spark)
    _ingest(spark, source_dir, warehouse, max_files=max_files)
    return incremental.stored_keys(warehouse)


def _stream_reports(spark: SparkSession, source_dir: str, report: str, warehouse=None) -> DataFrame:
    warehouse = warehouse or _fresh_warehouse(spark)
    _ingest(spark, source_dir, warehouse, ingest.report_refresher(*_lookups(spark, source_dir)))
    if not warehouse.exists(f"report_{report}"):
        warehouse.create_report_table(report)
    return warehouse.report(report)


def stream_report_card_type(spark: SparkSession, source_dir: str, warehouse=None) -> DataFrame:
    """Card-type report kept current by the tap stream; returns the table."""
    return _stream_reports(spark, source_dir, "card_type", warehouse)


def stream_report_fare(spark: SparkSession, source_dir: str, warehouse=None) -> DataFrame:
    """Fare report kept current by the tap stream; returns the table."""
    return _stream_reports(spark, source_dir, "fare", warehouse)


def stream_report_route(spark: SparkSession, source_dir: str, warehouse=None) -> DataFrame:
    """Route report kept current by the tap stream; returns the table."""
    return _stream_reports(spark, source_dir, "route", warehouse)


def stream_shelter_hourly_load(spark: SparkSession, source_dir: str, warehouse=None) -> DataFrame:
    """Hourly customer taps per shelter kept current by the station stream."""
    warehouse = warehouse or _fresh_warehouse(spark)
    ingest.create_hourly_table(warehouse)
    _ingest(spark, source_dir, warehouse, ingest.hourly_refresher(), feeds=("halte",))
    return spark.table(warehouse.table(ingest.HOURLY_TABLE)).select("window_start", "shelter_name_var", "taps")


def stream_validation_quarantine(spark: SparkSession, source_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Check every streamed tap record; failing rows go to a quarantine table."""
    quarantine_dir = quarantine_dir or new_run_dir(spark, "quarantine")
    query = ingest.start_validation_quarantine(
        spark, source_dir, quarantine_dir, new_run_dir(spark, "stream-checkpoint")
    )
    ingest.run_to_end(query)
    return spark.read.parquet(quarantine_dir).select("feed", ORDER_COLUMN, "reasons")


# ---------------------------------------------------------------- journeys and planning


def _located_bus_taps(spark: SparkSession, source_dir: str) -> DataFrame:
    return buses.locate_taps(_customers(spark, source_dir, "bus"), read_input(spark, source_dir, "bus_stop_visits"))


def _card_taps(spark: SparkSession, source_dir: str, bus_taps: DataFrame | None = None) -> DataFrame:
    return journeys.card_taps(
        _customers(spark, source_dir, "halte"),
        _located_bus_taps(spark, source_dir) if bus_taps is None else bus_taps,
        read_input(spark, source_dir, "shelter_corridor"),
    )


def card_journeys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each card's tap-in paired with its next tap when that is a tap-out:
    origin, destination, duration and fare."""
    return journeys.pair_journeys(_card_taps(spark, source_dir))


def od_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily journey counts between places and between corridors."""
    return journeys.od_matrix(journeys.pair_journeys(_card_taps(spark, source_dir)))


def trip_chaining(spark: SparkSession, source_dir: str) -> DataFrame:
    """A card's successive journeys chained into trips with transfers; on-board
    taps take the route their bus was assigned that day."""
    runs = planning.routes_of_the_day(cleaning.clean_assignments(read_input(spark, source_dir, "realisasi_bus")))
    bus_taps = left_join_null_safe(_located_bus_taps(spark, source_dir), runs.withColumnRenamed("by_assignment", "corridor"),
                                   [("tanggal", "_run_day"), ("no_body_var_std", "_run_bus")])
    return journeys.chain_trips(journeys.pair_journeys(_card_taps(spark, source_dir, bus_taps)))


def infer_alightings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where riders got off after tap-ins without a tap-out, from where their card
    is used next."""
    return journeys.ride_ends(_card_taps(spark, source_dir)).where("basis != 'tap_out'").drop("visit_id")


def locate_bus_taps(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stop where each customer on-board tap's bus last arrived."""
    return _located_bus_taps(spark, source_dir).select(ORDER_COLUMN, "visit_id", "stop_name")


def bus_loads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Riders on board each bus as it leaves each stop."""
    riders = journeys.ride_ends(_card_taps(spark, source_dir)).where("feed = 'bus'")
    return buses.bus_loads(read_input(spark, source_dir, "bus_stop_visits"), riders.select("visit_id", "destination"))


def stop_waits(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long riders wait at each stop for the next bus of each route, per day."""
    return buses.stop_waits(read_input(spark, source_dir, "bus_stop_visits"),
                            cleaning.clean_assignments(read_input(spark, source_dir, "realisasi_bus")))


def route_productivity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assigned buses of each route and day against the customers they carried."""
    return buses.route_productivity(_customers(spark, source_dir, "bus"),
                                    cleaning.clean_assignments(read_input(spark, source_dir, "realisasi_bus")))


def card_balance_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day, top-ups, unrecorded charges and wrongly booked fares."""
    cols = ["feed", ORDER_COLUMN, "card_number_var", "tanggal", "waktu_transaksi", "balance_before_int", "fare_int",
            "balance_after_int"]
    return cards.balance_audit(_customer_rows_both(spark, source_dir, cols))


def card_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly cohorts of new cards and how many still travel in later weeks."""
    return cards.retention(_customer_rows_both(spark, source_dir, ["card_number_var", "tanggal"]))


def rider_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every card in one of five segments by the hours at which it travels."""
    return segments.rider_segments(_customer_rows_both(spark, source_dir, ["card_number_var", "waktu_transaksi"]))


def pseudonymize_taps(spark: SparkSession, source_dir: str, secret: str | None = None, warehouse=None) -> DataFrame:
    """Both cleaned feeds for outside analysts, with tokens for card numbers and ids,
    written as table ``released_taps``. The same ``secret`` gives the same tokens in
    every run; without one, the run takes a random secret that nobody keeps."""
    warehouse = warehouse or _fresh_warehouse(spark)
    secret = secret or secrets.token_hex(32)

    def one(feed: str) -> DataFrame:
        taps = cleaned_feed(spark, source_dir, feed)
        place = {"shelter_name_var": F.lit(None).cast("string")} if feed == "bus" else {"no_body_var_std": F.lit(None).cast("string")}
        return taps.withColumns(place).select(
            F.lit(feed).alias("feed"), ORDER_COLUMN, token("uuid", secret, "uuid").alias("uuid_token"),
            token("card_number_var", secret, "card").alias("card_token"), "waktu_transaksi", "shelter_name_var",
            "no_body_var_std", "card_type_var", "fare_int", "gate_in_boo", "is_pelanggan")

    return warehouse.write_table("released_taps", _both_feeds(one))


def shelter_load_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shelter-days scored against the shelter's usual day; ``anomaly`` flags
    strong departures."""
    return planning.load_anomalies(planning.shelter_day_counts(_customers(spark, source_dir, "halte")))


def forecast_daily_ridership(spark: SparkSession, source_dir: str, last_day=None, horizon: int = 7) -> DataFrame:
    """Taps per day, route and gate forecast for the ``horizon`` days after the
    last day of the route report (or after ``last_day``)."""
    # The forecast reads the history several times.
    history = stored(computed_report(spark, source_dir, "route"), "route-report")
    if last_day is None:
        last_day = history.agg(F.max("tanggal")).first()[0]
    if last_day is None:
        return spark.createDataFrame([], "tanggal date, route_code string, route_name string, "
                                         "gate_in_boo boolean, forecast_taps double, basis_days int")
    return planning.forecast_ridership(history, last_day, horizon)


def impute_bus_route(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted routes of customer bus taps whose bus has no assignment that day."""
    routes = checked_broadcast(read_input(spark, source_dir, "routes"))
    halte = attribution.attribute_halte(
        _customers(spark, source_dir, "halte"), read_input(spark, source_dir, "shelter_corridor"), routes
    )
    return planning.impute_bus_routes(
        _customers(spark, source_dir, "bus"),
        cleaning.clean_assignments(read_input(spark, source_dir, "realisasi_bus")),
        routes,
        halte,
    )


# ---------------------------------------------------------------- single steps of the refresh


def create_tables(spark: SparkSession, source_dir: str, warehouse=None) -> DataFrame:
    """Check the inputs, then drop and recreate the five empty warehouse
    tables; returns their columns and declared types."""
    daily.validate_inputs(read_inputs(spark, source_dir))
    warehouse = warehouse or _fresh_warehouse(spark)
    for feed in ("halte", "bus"):
        warehouse.create_fact_table(feed)
    for report in REPORT_TABLES:
        warehouse.create_report_table(report)
    rows = []
    for t in list(FACT_TABLES.values()) + list(REPORT_TABLES.values()):
        described = spark.sql(f"DESCRIBE TABLE {warehouse.table(t)}").collect()
        columns = []
        for r in described:
            if not r["col_name"] or r["col_name"].startswith("#"):
                break
            columns.append((r["col_name"], r["data_type"]))
        rows.extend((t, i + 1, name, dtype) for i, (name, dtype) in enumerate(columns))
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string")


def append_transactions(spark: SparkSession, source_dir: str, warehouse=None) -> DataFrame:
    """Append both cleaned feeds, customers or not, to fresh fact tables;
    returns the rows each table holds."""
    warehouse = warehouse or _fresh_warehouse(spark)
    for feed in ("halte", "bus"):
        warehouse.create_fact_table(feed)
        warehouse.append_facts(feed, cleaned_feed(spark, source_dir, feed))
    return daily.written_rows(warehouse, list(FACT_TABLES.values()))


def filter_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kept records of both feeds that are customer taps."""
    return _both_feeds(
        lambda f: _customers(spark, source_dir, f).select(F.lit(f).alias("feed"), ORDER_COLUMN, "uuid")
    )


def project_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both cleaned feeds in their stored column order, tagged by feed."""
    halte = cleaned_feed(spark, source_dir, "halte").select(*HALTE_FACT_COLUMNS).withColumn("feed", F.lit("halte"))
    bus = cleaned_feed(spark, source_dir, "bus").select(*BUS_FACT_COLUMNS).withColumn("feed", F.lit("bus"))
    return halte.unionByName(bus, allowMissingColumns=True)


def project_common(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer taps of both feeds narrowed to the shape the card-type and
    fare reports aggregate."""
    cols = ["feed", "tanggal", "card_type_var", "fare_int", "gate_in_boo", "uuid"]
    return _customer_taps(spark, source_dir).select(*cols)


def _with_corridor(spark: SparkSession, source_dir: str) -> DataFrame:
    taps = _customers(spark, source_dir, "halte")
    shelters = checked_broadcast(read_input(spark, source_dir, "shelter_corridor").select(
        F.col("shelter_name_var").alias("_s"), F.col("corridor_code").cast("string").alias("route_code_shelter")))
    return taps.join(shelters, null_safe_equal(taps["shelter_name_var"], shelters["_s"]), "left")


def join_halte_corridor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer station taps with their shelter's corridor, as text, under
    the name ``route_code_shelter``; null when the shelter is unknown."""
    return _with_corridor(spark, source_dir).select(ORDER_COLUMN, "shelter_name_var", "route_code_shelter")


def rename_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer station taps under the names the reports use: the shelter's corridor
    as ``route_code_shelter``, the fare as ``tarif``."""
    return _with_corridor(spark, source_dir).withColumnRenamed("fare_int", "tarif").select(
        ORDER_COLUMN, "route_code_shelter", "tarif")


def join_bus_assignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer bus taps with the route code their bus ran that day (raw
    assignment body numbers); one row per matching assignment."""
    taps = _customers(spark, source_dir, "bus")
    a = cleaning.clean_assignments(read_input(spark, source_dir, "realisasi_bus"))
    pairs = [("tanggal", "tanggal_realisasi"), ("no_body_var_std", "bus_body_no")]
    return left_join_null_safe(taps, a, pairs).select(ORDER_COLUMN, "tanggal", "no_body_var_std", "rute_realisasi")


def fill_unknown_route(spark: SparkSession, source_dir: str) -> DataFrame:
    """Route-attributed customer taps of both feeds, with a missing route code
    or name filled as UNKNOWN; the rows the route report aggregates."""
    return _routed(spark, source_dir)


def order_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three reports in one table with each row's ``position`` in its
    report's key order (dates, route codes as text, fares as numbers, false
    before true). Positions are numbered in one group per report; a report
    holds a few rows per day, not per tap."""
    c = daily.clean_transactions(read_inputs(spark, source_dir))
    built = daily.build_reports(c.halte, c.bus, c.assignments, c.routes, c.shelter_corridor)
    out = None
    for name, rows in built.items():
        keys = reports.REPORT_KEYS[name]
        ranked = rows.withColumn("position", F.row_number().over(Window.partitionBy(F.lit(name)).orderBy(*keys)))
        part = ranked.withColumn("report", F.lit(name))
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out.select(
        "report", "position", "tanggal", "card_type_var", "route_code", "route_name", "tarif", "gate_in_boo",
        "jumlah_pelanggan", "total_amount",
    )


def align_route_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer station taps with their shelter's corridor code as text and
    the route code it names in the route master (null when none)."""
    taps = _customers(spark, source_dir, "halte")
    shelter_corridor = read_input(spark, source_dir, "shelter_corridor")
    shelters = shelter_corridor.select(
        F.col("shelter_name_var").alias("_shelter"), F.col("corridor_code").cast("string").alias("route_code_shelter")
    )
    routes = checked_broadcast(read_input(spark, source_dir, "routes").select(F.col("route_code").cast("string")))
    lookup = shelters.join(routes, null_safe_equal(shelters["route_code_shelter"], routes["route_code"]), "left")
    if is_bounded(shelter_corridor):
        lookup = F.broadcast(lookup)
    joined = taps.join(lookup, null_safe_equal(taps["shelter_name_var"], lookup["_shelter"]), "left")
    return joined.select(ORDER_COLUMN, "route_code_shelter", "route_code")
