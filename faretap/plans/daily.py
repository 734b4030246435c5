"""The daily full refresh.

One run reads the five inputs, checks them, rebuilds both fact tables from the
whole feeds, rebuilds the three report tables from the stored facts, and
publishes each report as a CSV file. Every run rebuilds every target from the
full inputs, so reruns on the same inputs give equal tables.

Every table is built beside the current one and takes its place once all are
complete, so a missing or malformed input leaves the previous tables in place. Reports are computed from the stored fact tables,
which cuts the lineage after the dedup shuffle: the expensive cleaning runs
once per run, not once per report.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faretap.operators import attribution, cleaning, quality, reports
from faretap.operators.sql_fragments import KEPT_FEEDS_SQL
from faretap.schemas import BUS_FACT_COLUMNS, FACT_TABLES, HALTE_FACT_COLUMNS, MEASURES, ORDER_COLUMN, REPORT_TABLES
from faretap.sinks.csv_report import write_report_csv
from faretap.sinks.releases import Releases
from faretap.sinks.warehouse import Warehouse, stored
from faretap.sources.tables import Inputs, input_row_counts, read_inputs


# The tables of a full refresh.
TARGETS = [FACT_TABLES["halte"], FACT_TABLES["bus"], *REPORT_TABLES.values()]


@dataclass
class CleanedInputs:
    """Cleaned feeds (fact shape, feed position kept) and parsed assignments."""

    halte: DataFrame
    bus: DataFrame
    assignments: DataFrame
    routes: DataFrame
    shelter_corridor: DataFrame


def clean_transactions(inputs: Inputs) -> CleanedInputs:
    """Dedup by id, flag customers, parse times and body numbers and days."""
    return CleanedInputs(
        halte=cleaning.clean_feed(inputs.transaksi_halte, "halte"),
        bus=cleaning.clean_feed(inputs.transaksi_bus, "bus"),
        assignments=cleaning.clean_assignments(inputs.realisasi_bus),
        routes=inputs.routes,
        shelter_corridor=inputs.shelter_corridor,
    )


def build_reports(
    halte: DataFrame,
    bus: DataFrame,
    assignments: DataFrame,
    routes: DataFrame,
    shelter_corridor: DataFrame,
    standardize_assignments: bool = False,
) -> dict[str, DataFrame]:
    """The three daily reports from cleaned (deduplicated) feeds.

    Each feed is counted once, now; the counts are kept in the shared folder and all
    three reports are summed from them.
    """
    halte_c = stored(reports.count_taps(cleaning.customer_rows(halte), "shelter_name_var"), "tap-counts")
    bus_c = stored(reports.count_taps(cleaning.customer_rows(bus), "no_body_var_std"), "tap-counts")
    cols = ["tanggal", "card_type_var", "fare_int", "gate_in_boo", *MEASURES]
    taps = halte_c.select(*cols).unionByName(bus_c.select(*cols))
    routed = attribution.routed_taps(
        halte_c, bus_c, assignments, routes, shelter_corridor, standardize_assignments,
        shape=attribution.ROUTED_COUNTS_SHAPE,
    )
    return {
        "card_type": reports.report_card_type(taps),
        "route": reports.report_route(routed),
        "fare": reports.report_fare(taps),
    }


def validate_inputs(inputs: Inputs) -> DataFrame:
    """Force every input to be read and every assignment day to parse.

    Returns the per-input row counts, already computed.
    """
    cleaning.check_assignments(inputs.realisasi_bus)
    counts = input_row_counts(inputs)
    rows = counts.collect()
    return inputs.routes.sparkSession.createDataFrame(
        [(r["source"], int(r["rows"])) for r in rows], "source string, rows bigint"
    )


def load_warehouse(
    spark: SparkSession,
    cleaned: CleanedInputs,
    warehouse: Warehouse,
    csv_dir: str | None,
    standardize_assignments: bool = False,
) -> DataFrame:
    """Store both feeds, then build, replace and publish each report.

    All tables are built beside the current ones and take their place at the end, so
    a load that fails, on an over-long value for example, leaves the current tables
    whole. Returns (target, rows): rows each table holds afterwards.
    """
    loading = warehouse.beside()
    try:
        for feed, df in (("halte", cleaned.halte), ("bus", cleaned.bus)):
            loading.create_fact_table(feed)
            loading.append_facts(feed, df)
        built = build_reports(
            loading.facts("halte"),
            loading.facts("bus"),
            cleaned.assignments,
            cleaned.routes,
            cleaned.shelter_corridor,
            standardize_assignments,
        )
        for name, rows in built.items():
            loading.replace_report(name, rows)
        warehouse.take_over(loading, list(FACT_TABLES.values()))
        for name in built:
            # A renamed table loses its partitions, and a report is small enough to copy.
            warehouse.replace_report(name, loading.report(name))
    finally:
        loading.drop(TARGETS)
    if csv_dir is not None:
        for name in built:
            write_report_csv(spark, name, warehouse.report(name), csv_dir)
    return written_rows(warehouse, TARGETS)


def written_rows(warehouse: Warehouse, targets: list[str], label: str = "target") -> DataFrame:
    """(target, rows) per stored table, counted from the tables themselves."""
    parts = [
        warehouse.spark.table(warehouse.table(t)).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
        .select(F.lit(t).alias(label), "rows")
        for t in targets
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_daily_etl(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse,
    csv_dir: str | None,
    fmt: str = "parquet",
) -> DataFrame:
    """Full refresh: validate inputs, reset and load facts, publish reports."""
    inputs = read_inputs(spark, source_dir, fmt)
    validate_inputs(inputs)
    return load_warehouse(spark, clean_transactions(inputs), warehouse, csv_dir)


def publish_release(spark: SparkSession, source_dir: str, warehouse: Warehouse) -> DataFrame:
    """The five tables of the full refresh as one release of ``warehouse``.

    They are built beside the current release and checked: a text longer than its
    warehouse column keeps the release from being published. Returns (target, rows,
    published): the rows built for each table and whether the release is current.
    """
    inputs = read_inputs(spark, source_dir)
    validate_inputs(inputs)
    cleaned = clean_transactions(inputs)
    releases = Releases(warehouse)
    release = releases.begin()
    facts = {
        "halte": releases.add(release, FACT_TABLES["halte"], cleaned.halte.select(*HALTE_FACT_COLUMNS)),
        "bus": releases.add(release, FACT_TABLES["bus"], cleaned.bus.select(*BUS_FACT_COLUMNS)),
    }
    built = build_reports(facts["halte"], facts["bus"], cleaned.assignments, cleaned.routes, cleaned.shelter_corridor)
    for name, rows in built.items():
        releases.add(release, REPORT_TABLES[name], rows)
    counts = [(t, releases.table_of(release, t).count()) for t in TARGETS]
    passed = all(
        quality.fact_length_violations(rows.withColumn(ORDER_COLUMN, F.lit(None).cast("bigint")), feed).isEmpty()
        for feed, rows in facts.items())
    if passed:
        releases.switch(release, TARGETS)
    else:
        releases.withdraw(release, TARGETS)
    return spark.createDataFrame([(t, n, passed) for t, n in counts], "target string, rows bigint, published boolean")


# ---------------------------------------------------------------- SQL statements of the refresh


def _count_sql(label: str, source: str) -> str:
    return f"SELECT '{label}' AS target, count(*) AS rows FROM ({source})"


_REPORT_SOURCES = {
    "report_card_type": reports.REPORT_CARD_TYPE_SQL,
    "report_route": reports.REPORT_ROUTE_SQL,
    "report_fare": reports.REPORT_FARE_SQL,
}
_FACT_COUNTS = [
    "SELECT 'dummy_transaksi_halte' AS target, count(*) AS rows FROM (SELECT DISTINCT uuid FROM transaksi_halte)",
    "SELECT 'dummy_transaksi_bus', count(*) FROM (SELECT DISTINCT uuid FROM transaksi_bus)",
]
# Rows each refresh target holds afterwards: one per distinct uuid of each
# feed (null counting once), and the rows of each report.
RUN_DAILY_ETL_SQL = " UNION ALL ".join(
    _FACT_COUNTS + [_count_sql(name, sql) for name, sql in _REPORT_SOURCES.items()]
)
LOAD_WAREHOUSE_SQL = RUN_DAILY_ETL_SQL
PUBLISH_RELEASE_SQL = f"SELECT *, true AS published FROM ({RUN_DAILY_ETL_SQL})"
REPLACE_REPORTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows FROM ({sql})" for name, sql in _REPORT_SOURCES.items()
)
EXTRACT_SOURCES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS source, count(*) AS rows FROM {name}"
    for name in ["routes", "shelter_corridor", "realisasi_bus", "transaksi_halte", "transaksi_bus"]
)


def _facts_sql(feed: str) -> str:
    from faretap.schemas import BUS_FACT_COLUMNS, HALTE_FACT_COLUMNS

    cols = HALTE_FACT_COLUMNS if feed == "halte" else BUS_FACT_COLUMNS
    rename = {"waktu_transaksi": "waktu_ts AS waktu_transaksi", "insert_on_dtm": "insert_ts AS insert_on_dtm"}
    return f"WITH {KEPT_FEEDS_SQL}\nSELECT " + ", ".join(rename.get(c, c) for c in cols) + f" FROM {feed}_kept"


STORE_HALTE_FACTS_SQL = _facts_sql("halte")
STORE_BUS_FACTS_SQL = _facts_sql("bus")

APPEND_TRANSACTIONS_SQL = " UNION ALL ".join(_FACT_COUNTS)


def _project_sql() -> str:
    from faretap.schemas import BUS_FACT_COLUMNS, HALTE_FACT_COLUMNS

    rename = {"waktu_transaksi": "waktu_ts AS waktu_transaksi", "insert_on_dtm": "insert_ts AS insert_on_dtm"}
    halte = ", ".join(rename.get(c, c) for c in HALTE_FACT_COLUMNS)
    bus = ", ".join(rename.get(c, c) for c in BUS_FACT_COLUMNS)
    return (
        f"WITH {KEPT_FEEDS_SQL}\n"
        f"SELECT {halte}, 'halte' AS feed, NULL AS armada_id_var, NULL AS no_body_var, NULL AS no_body_var_std "
        f"FROM halte_kept UNION ALL BY NAME SELECT {bus}, 'bus' AS feed FROM bus_kept"
    )


# Both cleaned feeds in their stored column order, tagged by feed.
PROJECT_WAREHOUSE_SQL = _project_sql()
