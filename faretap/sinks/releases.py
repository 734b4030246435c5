"""Publishing several tables as one release that becomes current at one moment.

Every release adds its rows to the release tables, in partitions of its own, where
no reader sees them. A release becomes current by a single row in the table
``releases``; the views under the published names always show the partitions of
the latest release listed there. A run that fails before that row leaves the former
release current and whole, and can simply be repeated.

A query that reads several views sees one release. To read one release over several
queries, take its number from ``current`` and use ``tables_of``. Old releases stay
until their partitions are dropped with ``ALTER TABLE ... DROP PARTITION``.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faretap.sinks.warehouse import Warehouse

RELEASES = "releases"


class Releases:
    """The releases of one warehouse database."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {warehouse.table(RELEASES)} (release BIGINT) USING parquet")

    @staticmethod
    def held_in(name: str) -> str:
        """The table that holds every release of ``name``."""
        return f"{name}_releases"

    def current(self) -> int | None:
        """The number of the current release, if there is any."""
        return self.spark.table(self.warehouse.table(RELEASES)).agg(F.max("release")).first()[0]

    def begin(self) -> int:
        """A number for a new release, above all earlier ones."""
        return max(time.time_ns(), (self.current() or 0) + 1)

    def add(self, release: int, name: str, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as table ``name`` of ``release`` and return them as stored."""
        held = self.warehouse.table(self.held_in(name))
        (rows.withColumn("release", F.lit(release).cast("bigint")).write.mode("append").partitionBy("release")
         .format("parquet").saveAsTable(held))
        return self.table_of(release, name)

    def table_of(self, release: int, name: str) -> DataFrame:
        """Table ``name`` as it is in ``release``."""
        return self.spark.table(self.warehouse.table(self.held_in(name))).where(F.col("release") == release).drop("release")

    def switch(self, release: int, names: list[str]) -> None:
        """Make ``release`` current for all ``names`` at once."""
        for name in names:
            held, view = self.held_in(name), self.warehouse.table(name)
            columns = ", ".join(f"`{c}`" for c in self.spark.table(self.warehouse.table(held)).columns if c != "release")
            self.spark.sql(
                f"CREATE VIEW IF NOT EXISTS {view} AS SELECT {columns} FROM {self.warehouse.table(held)} "
                f"WHERE release = (SELECT max(release) FROM {self.warehouse.table(RELEASES)})")
        row = self.spark.range(1, numPartitions=1).select(F.lit(release).cast("bigint").alias("release"))
        row.write.insertInto(self.warehouse.table(RELEASES))

    def withdraw(self, release: int, names: list[str]) -> None:
        """Drop what was added for ``release``, which isn't current."""
        for name in names:
            self.spark.sql(f"ALTER TABLE {self.warehouse.table(self.held_in(name))} DROP IF EXISTS PARTITION (release = {release})")
