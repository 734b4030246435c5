"""Streaming pickup of delivered CSV extract files.

Extract files land in a folder in any order. The stream carries only the paths
of new files; their numbered lines are read as in the batch extract reader, a
large file by many tasks, and parsed with the same rules. Readable lines are
appended to a raw tap table and rejected lines, with their reason, to a
quarantine table. Both appends are anti-joins on (file_name, line_no), and the
file source's checkpoint remembers which files were read, so a restart after a
stop neither loses nor repeats a line.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from faretap.sinks.warehouse import Warehouse
from faretap.sources.csv_files import numbered_lines
from faretap.sources.extracts import parsed_lines

RAW_TABLE = "extract_taps"
REJECT_TABLE = "extract_rejects"
REJECT_COLUMNS = ["file_name", "line_no", "reason", "file_path"]
FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def extract_files_stream(spark: SparkSession, landing_dir: str, max_files: int | None = None) -> DataFrame:
    """The ``path`` of each new file in ``landing_dir``; contents are not read."""
    reader = spark.readStream.format("binaryFile").schema(FILE_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(landing_dir).select("path")


def _literal(path: str) -> str:
    """``path`` with the characters escaped that would make it a pattern."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


def _empty_like(spark: SparkSession, df: DataFrame) -> DataFrame:
    return spark.createDataFrame([], df.schema)


def _named_twice(parsed: DataFrame) -> DataFrame:
    """``parsed`` lines whose ``file_name`` is the full path: the path moves to
    ``file_path``, which tells files of the same name apart."""
    return parsed.withColumns({"file_path": F.col("file_name"), "file_name": F.regexp_extract("file_name", r"([^/]+)$", 1)})


def ensure_tables(warehouse: Warehouse) -> None:
    spark = warehouse.spark
    probe = _named_twice(parsed_lines(spark.createDataFrame([], "file_name string, line_no bigint, line string")))
    if not warehouse.exists(RAW_TABLE):
        _empty_like(spark, probe.drop("reason")).write.format("parquet").saveAsTable(warehouse.table(RAW_TABLE))
    if not warehouse.exists(REJECT_TABLE):
        _empty_like(spark, probe.select(*REJECT_COLUMNS)).write.format("parquet").saveAsTable(
            warehouse.table(REJECT_TABLE)
        )


def _new_lines(batch: DataFrame, stored: DataFrame) -> DataFrame:
    keys = stored.select("file_path", "line_no")
    return batch.join(keys, ["file_path", "line_no"], "left_anti").select(*stored.columns)


def merge_extract_batch(warehouse: Warehouse, files: DataFrame) -> None:
    """Parse the files (path) of one micro-batch and append new lines."""
    warehouse = warehouse.bound_to(files.sparkSession)
    spark = warehouse.spark
    paths = [_literal(row["path"]) for row in files.collect()]
    if not paths:
        return
    parsed = _named_twice(parsed_lines(numbered_lines(spark, paths, full_path=True))).persist()
    try:
        raw_name, rej_name = warehouse.table(RAW_TABLE), warehouse.table(REJECT_TABLE)
        good = parsed.where(F.col("reason").isNull()).drop("reason")
        _new_lines(good, spark.table(raw_name)).write.insertInto(raw_name)
        bad = parsed.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)
        _new_lines(bad, spark.table(rej_name)).write.insertInto(rej_name)
    finally:
        parsed.unpersist()


def start_extract_ingest(spark: SparkSession, landing_dir: str, warehouse: Warehouse, checkpoint_dir: str,
                         available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Start the stream that reads new extract files into the raw tap table."""
    ensure_tables(warehouse)
    writer = (
        extract_files_stream(spark, landing_dir, max_files)
        .writeStream.foreachBatch(lambda df, _batch_id: merge_extract_batch(warehouse, df))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
