"""The warehouse: two fact tables and three report tables in one database.

Fact tables hold the cleaned feeds, one row per transaction id, in a fixed
shape with declared text lengths; a value longer than its column fails the
load. Report tables hold the daily reports and are partitioned by day, so a
range of days can be replaced without touching the others.

Tables live in a catalog database. Without an explicit location the database
sits under the session's warehouse folder (``spark.sql.warehouse.dir``), which
on a cluster is shared storage.
"""

from __future__ import annotations

import uuid as _uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faretap.schemas import (
    BUS_FACT_COLUMNS,
    FACT_LENGTHS,
    FACT_TABLES,
    HALTE_FACT_COLUMNS,
    REPORT_KEYS,
    REPORT_TABLES,
    fact_ddl,
    report_columns,
    report_ddl,
)

WORK_SUBDIR = "faretap-work"
# For tables with a row per tap: transaction ids are long texts of few characters,
# which take about half the room this way.
COMPRESSED = "OPTIONS (compression 'zstd')"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared work folder, from ``spark.checkpoint.dir``.

    When the session names none, a folder under the warehouse folder is set
    as the checkpoint folder, so lineage cuts still land on shared storage.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        try:
            d = spark.sparkContext.getCheckpointDir()
        except Exception:
            d = None
    if not d:
        d = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{WORK_SUBDIR}/checkpoints"
        spark.conf.set("spark.checkpoint.dir", d)
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder name for one run's files, under the shared folder."""
    return f"{shared_dir(spark)}/{label}-{_uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, so that several
    steps share one computation and a lost executor costs a read."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Give a session setting another value for the ``with`` block only."""
    former = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, former)


def with_length_checks(df: DataFrame, feed: str) -> DataFrame:
    """Fail the load on any text value longer than its fact column.

    The check is a per-row expression evaluated while the rows are written, so
    it costs no extra pass; trailing spaces count toward the length.
    """
    checks = {}
    for c, n in FACT_LENGTHS[feed].items():
        if c in df.columns:
            checks[c] = F.when(
                F.length(c) > n,
                F.raise_error(F.concat(F.lit(f"value of {c} longer than {n} characters: "), F.col(c))),
            ).otherwise(F.col(c))
    return df.withColumns(checks)


class Warehouse:
    """Fact and report tables of one catalog database."""

    # Follows the name of every table.
    suffix = ""

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark = spark
        self.database = database
        where = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "faretap") -> "Warehouse":
        """A new, empty database for one run, stored under the shared folder."""
        name = f"{label}_{_uuid.uuid4().hex[:12]}"
        return cls(spark, name, location=f"{shared_dir(spark)}/{name}.db")

    def bound_to(self, spark: SparkSession) -> "Warehouse":
        """The same database seen through another session, such as the one a
        streaming micro-batch runs in; each session caches table listings."""
        other = object.__new__(Warehouse)
        other.spark = spark
        other.database = self.database
        other.suffix = self.suffix
        return other

    def refresh(self) -> None:
        """Drop this session's cached listings of every table in the database."""
        for t in self.spark.catalog.listTables(self.database):
            self.spark.catalog.refreshTable(f"{self.database}.{t.name}")

    def table(self, name: str) -> str:
        return f"`{self.database}`.`{name}{self.suffix}`"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}{self.suffix}")

    # ------------------------------------------------------------ loading beside the current tables

    def beside(self) -> "Warehouse":
        """The same database with other names for its tables, in which a load can
        build them while the current ones stay in use."""
        other = self.bound_to(self.spark)
        other.suffix = f"__{_uuid.uuid4().hex[:12]}"
        return other

    def take_over(self, loaded: "Warehouse", names: list[str]) -> None:
        """Put tables without partitions that ``loaded`` (from :meth:`beside`) built in
        place of the current ones, one after the other; see
        :mod:`faretap.sinks.releases` for a switch of all at one moment."""
        for name in names:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.table(name)}")
            self.spark.sql(f"ALTER TABLE {loaded.table(name)} RENAME TO {self.table(name)}")

    def drop(self, names: list[str]) -> None:
        for name in names:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.table(name)}")

    def write_table(self, name: str, rows: DataFrame) -> DataFrame:
        """Replace table ``name`` with ``rows`` and return it."""
        rows.write.mode("overwrite").format("parquet").saveAsTable(self.table(name))
        return self.spark.table(self.table(name))

    # ------------------------------------------------------------ facts

    def create_fact_table(self, feed: str) -> None:
        """Drop and recreate an empty fact table with declared lengths."""
        name = self.table(FACT_TABLES[feed])
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.spark.sql(f"CREATE TABLE {name} ({fact_ddl(feed)}) USING parquet {COMPRESSED}")

    def append_facts(self, feed: str, cleaned: DataFrame) -> None:
        """Append cleaned rows, bound by name, with the length checks."""
        cols = HALTE_FACT_COLUMNS if feed == "halte" else BUS_FACT_COLUMNS
        with_length_checks(cleaned.select(*cols), feed).write.insertInto(self.table(FACT_TABLES[feed]))

    def facts(self, feed: str) -> DataFrame:
        cols = HALTE_FACT_COLUMNS if feed == "halte" else BUS_FACT_COLUMNS
        return self.spark.table(self.table(FACT_TABLES[feed])).select(*cols)

    # ------------------------------------------------------------ reports

    def create_report_table(self, report: str) -> None:
        """Drop and recreate an empty report table, partitioned by day."""
        name = self.table(REPORT_TABLES[report])
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.spark.sql(
            f"CREATE TABLE {name} ({report_ddl(report)}) USING parquet PARTITIONED BY (tanggal)"
        )

    def replace_report(self, report: str, rows: DataFrame) -> None:
        """Replace the report table, schema included, with ``rows``."""
        # One file per day: a report holds a few rows per day, so clustering by
        # day before the write avoids one small file per task and day.
        rows.select(*report_columns(report)).repartition("tanggal").write.mode("overwrite").partitionBy("tanggal").format(
            "parquet"
        ).saveAsTable(self.table(REPORT_TABLES[report]))

    def replace_report_days(self, report: str, rows: DataFrame, days: list) -> None:
        """Replace the listed days of a report table with ``rows``.

        The new rows are written aside and put in place of the old ones when all
        are there; only then are listed days dropped that have no rows any more.
        Other days are not touched.
        """
        name = self.table(REPORT_TABLES[report])
        if not self.exists(REPORT_TABLES[report]):
            self.create_report_table(report)
        data_cols = [c for c in report_columns(report) if c != "tanggal"]
        # A day has a few rows, so more tasks than days would only cost time.
        tasks = max(1, min(len(days), int(self.spark.conf.get("spark.sql.shuffle.partitions"))))
        rows = rows.select(*data_cols, "tanggal").repartition(tasks, "tanggal").persist()
        try:
            filled = {r[0] for r in rows.select("tanggal").distinct().collect()}
            with setting(self.spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
                rows.write.insertInto(name, overwrite=True)
        finally:
            rows.unpersist()
        specs = ", ".join(f"PARTITION (tanggal = DATE'{day}')" for day in days if day not in filled)
        if specs:
            self.spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {specs}")

    def report(self, report: str) -> DataFrame:
        keys = REPORT_KEYS[report]
        return self.spark.table(self.table(REPORT_TABLES[report])).select(
            *report_columns(report)
        ).orderBy(*keys)

    def row_count(self, name: str) -> int:
        return self.spark.table(self.table(name)).count()
