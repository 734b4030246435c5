"""Report CSV files.

Each report is published as ``report_<name>.csv``: a header line with the
column names, then one line per report row ordered by the report's keys.
Dates print as yyyy-MM-dd, booleans as True/False, integers as plain digits,
text as stored (untrimmed); a field holding a comma, a double quote or a line
break is enclosed in double quotes with inner quotes doubled. Lines end with
LF. Nulls print as empty fields.

Lines are rendered with native expressions. A report holds one row per day
and key, not per tap, so the single file is written by one task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, StringType

from faretap.schemas import REPORT_KEYS, report_columns


def _field(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, BooleanType):
        text = F.when(c, F.lit("True")).when(~c, F.lit("False"))
    elif isinstance(dtype, DateType):
        text = F.date_format(c, "yyyy-MM-dd")
    elif isinstance(dtype, StringType):
        text = F.when(
            c.rlike('[,"\r\n]'), F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
        ).otherwise(c)
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(""))


def report_lines(report: str, rows: DataFrame) -> DataFrame:
    """(report, line_no, line) of one report's CSV file, header at line 1."""
    cols = report_columns(report)
    keys = REPORT_KEYS[report]
    rendered = rows.select(
        F.concat_ws(",", *[_field(rows, c) for c in cols]).alias("line"),
        F.row_number().over(Window.partitionBy(F.lit(report)).orderBy(*keys)).alias("_n"),
    )
    body = rendered.select(
        F.lit(report).alias("report"), (F.col("_n") + 1).cast("int").alias("line_no"), "line"
    )
    header = rows.sparkSession.createDataFrame(
        [(report, 1, ",".join(cols))], "report string, line_no int, line string"
    )
    return header.unionByName(body)


def write_lines_file(spark: SparkSession, lines: DataFrame, folder: str, file_name: str) -> str:
    """Write ``lines`` (ordered by ``line_no``) as one text file ``folder/file_name``.

    Spark writes a part file into a staging folder that this call creates; the
    part file then takes the final name in one step, in place of the file of an
    earlier run, and the staging folder is removed. A run that fails before
    leaves the earlier file whole.
    """
    folder = folder.rstrip("/")
    target = f"{folder}/{file_name}"
    staging = f"{folder}/_staging_{file_name}_{uuid.uuid4().hex[:12]}"
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path_cls = jvm.org.apache.hadoop.fs.Path
    target_path = path_cls(target)
    fs = target_path.getFileSystem(conf)
    staging_path = path_cls(staging)
    (
        lines.coalesce(1)
        .sortWithinPartitions("line_no")
        .select("line")
        .write.option("lineSep", "\n")
        .text(staging)
    )
    parts = [s.getPath() for s in fs.listStatus(staging_path) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {staging}, found {len(parts)}")
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    qualified = fs.makeQualified(target_path)
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(qualified.toUri(), conf).rename(
        fs.makeQualified(parts[0]), qualified, options)
    fs.delete(staging_path, True)
    return target


def write_report_csv(spark: SparkSession, report: str, rows: DataFrame, folder: str) -> str:
    """Publish one report as ``folder/report_<report>.csv``."""
    return write_lines_file(spark, report_lines(report, rows), folder, f"report_{report}.csv")


def report_records(lines: DataFrame) -> DataFrame:
    """(report, line_no, line) of the numbered lines of report files, where a text
    with line breaks is one record again: while a quote is open, the next line
    belongs to it. The windows run over one report each, a few rows per day."""
    so_far = Window.partitionBy("file_name").orderBy("line_no")
    quotes = F.regexp_count("line", F.lit('"'))
    closed = F.coalesce(F.sum(quotes).over(so_far.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) % 2 == 0
    numbered = lines.withColumn("_closed", closed).withColumn("_record", F.count_if(F.col("_closed")).over(so_far))
    parts = F.array_sort(F.collect_list(F.struct("line_no", "line")))
    return numbered.groupBy("file_name", "_record").agg(F.array_join(F.transform(parts, lambda p: p["line"]), "\n").alias("line")).where(
        "line != ''").select(
            F.regexp_extract("file_name", r"^report_(.*)\.csv$", 1).alias("report"), F.col("_record").cast("int").alias("line_no"), "line")


# ---------------------------------------------------------------- SQL statement of the rendered lines


def _field_sql(col: str, kind: str) -> str:
    if kind == "date":
        return f"strftime({col}, '%Y-%m-%d')"
    if kind == "boolean":
        return f"CASE WHEN {col} THEN 'True' WHEN NOT {col} THEN 'False' ELSE '' END"
    if kind == "string":
        return (
            f"coalesce(CASE WHEN regexp_matches({col}, '[,\"\\r\\n]') "
            f"THEN '\"' || replace({col}, '\"', '\"\"') || '\"' ELSE {col} END, '')"
        )
    return f"coalesce(CAST({col} AS VARCHAR), '')"


def _lines_sql(report: str, source_sql: str) -> str:
    from faretap.schemas import REPORT_TYPES

    cols = report_columns(report)
    keys = ", ".join(REPORT_KEYS[report])
    body = " || ',' || ".join(_field_sql(c, REPORT_TYPES[c]) for c in cols)
    return (
        f"SELECT '{report}' AS report, 1 AS line_no, '{','.join(cols)}' AS line "
        f"UNION ALL SELECT '{report}', CAST(row_number() OVER (ORDER BY {keys}) + 1 AS INTEGER), {body} "
        f"FROM ({source_sql}) r"
    )


def _sink_sql() -> str:
    from faretap.operators import reports

    parts = {
        "card_type": reports.REPORT_CARD_TYPE_SQL,
        "route": reports.REPORT_ROUTE_SQL,
        "fare": reports.REPORT_FARE_SQL,
    }
    return " UNION ALL ".join(f"SELECT * FROM ({_lines_sql(n, s)})" for n, s in parts.items())


# Every line of the three report files: header first, rows in key order.
CSV_REPORT_SINK_SQL = _sink_sql()
