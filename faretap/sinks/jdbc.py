"""Publishing the report tables to an external relational database.

Each report replaces the table of the same name in the target database
(schema included), written in parallel over JDBC connections. Connection
settings are passed in by the caller; nothing here names a server.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from faretap.schemas import REPORT_TABLES


def export_report(rows: DataFrame, report: str, url: str, properties: dict[str, str],
                  partitions: int = 4, batch_size: int = 10_000) -> None:
    """Replace ``report_<report>`` in the database at ``url`` with ``rows``.

    A report holds a few rows per day, so a handful of connections suffice;
    ``partitions`` caps them so the database is not flooded.
    """
    (
        rows.coalesce(partitions)
        .write.mode("overwrite")
        .option("batchsize", batch_size)
        .option("truncate", "false")
        .jdbc(url, REPORT_TABLES[report], properties=properties)
    )


def export_reports(reports: dict[str, DataFrame], url: str, properties: dict[str, str]) -> None:
    """Replace all three report tables in the target database."""
    for name, rows in reports.items():
        export_report(rows, name, url, properties)
