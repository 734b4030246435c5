import os

import pytest
from pyspark.sql import functions as F

from faretap import jobs
from faretap.plans.daily import run_daily_etl
from faretap.sinks.csv_report import report_lines, write_report_csv
from faretap.sinks.warehouse import Warehouse
from faretap.sources.tables import InputError
from tests.helpers import feed_df, sorted_rows


def test_daily_refresh_is_repeatable_and_publishes_csv(spark, data_dir, scratch):
    sf = f"{data_dir}/sf0.001"
    w1, w2 = Warehouse.fresh(spark, "t"), Warehouse.fresh(spark, "t")
    out1 = {r[0]: r[1] for r in run_daily_etl(spark, sf, w1, f"{scratch}/csv1").collect()}
    out2 = {r[0]: r[1] for r in run_daily_etl(spark, sf, w2, f"{scratch}/csv2").collect()}
    assert out1 == out2
    assert out1["report_card_type"] == jobs.report_card_type(spark, sf).count()
    assert out1["dummy_transaksi_halte"] == jobs.dedup_keep_first(spark, sf).where("feed = 'halte'").count()
    for name in ("card_type", "route", "fare"):
        assert sorted_rows(w1.report(name)) == sorted_rows(w2.report(name))
        path = f"{scratch}/csv1/report_{name}.csv"
        with open(path, newline="") as fh:
            text = fh.read()
        assert text.endswith("\n") and "\r" not in text
        expected = [r["line"] for r in report_lines(name, w1.report(name)).orderBy("line_no").collect()]
        assert text.split("\n")[:-1] == expected
    # a rerun on the same inputs keeps every table equal
    again = {r[0]: r[1] for r in run_daily_etl(spark, sf, w1, f"{scratch}/csv3").collect()}
    assert again == out1


def test_missing_input_fails_before_any_table_changes(spark, data_dir, scratch):
    sf = f"{data_dir}/sf0.001"
    w = Warehouse.fresh(spark, "t")
    run_daily_etl(spark, sf, w, None)
    before = w.row_count("report_fare")
    with pytest.raises(InputError):
        run_daily_etl(spark, f"{scratch}/nowhere", w, None)
    assert w.row_count("report_fare") == before


def test_bad_assignment_day_fails_before_reset(spark, data_dir, scratch):
    src = f"{scratch}/inputs"
    for t in ["transaksi_halte", "transaksi_bus", "routes", "shelter_corridor"]:
        spark.read.parquet(f"{data_dir}/sf0.001/{t}.parquet").write.parquet(f"{src}/{t}.parquet")
    spark.createDataFrame([("2/30/2026", "KLG4590", "R1")],
                          "tanggal_realisasi string, bus_body_no string, rute_realisasi string") \
        .write.parquet(f"{src}/realisasi_bus.parquet")
    w = Warehouse.fresh(spark, "t")
    run_daily_etl(spark, f"{data_dir}/sf0.001", w, None)
    before = w.row_count("dummy_transaksi_bus")
    with pytest.raises(Exception, match="unparseable assignment date"):
        run_daily_etl(spark, src, w, None)
    assert w.row_count("dummy_transaksi_bus") == before


def test_fact_load_fails_on_overlong_value(spark):
    w = Warehouse.fresh(spark, "t")
    w.create_fact_table("bus")
    from faretap.operators.cleaning import clean_feed

    # made-up body number whose standard form is longer than ten characters
    bad = clean_feed(feed_df(spark, "bus", [{"uuid": "x", "src_order": 1, "no_body_var": "ABCDEFGH123456"}]), "bus")
    with pytest.raises(Exception, match="longer than 10"):
        w.append_facts("bus", bad)


def test_csv_quoting_and_formats(spark, scratch):
    rows = spark.createDataFrame(
        [("2026-05-01", "R1", 'Lingkar "Malam", Kota', True, 3, 10500),
         ("2026-05-01", "10", "  spaced ", False, 1, 0)],
        "tanggal string, route_code string, route_name string, gate_in_boo boolean, "
        "jumlah_pelanggan bigint, total_amount bigint",
    ).withColumn("tanggal", F.to_date("tanggal"))
    path = write_report_csv(spark, "route", rows, scratch)
    with open(path) as fh:
        lines = fh.read().split("\n")
    assert lines[0] == "tanggal,route_code,route_name,gate_in_boo,jumlah_pelanggan,total_amount"
    assert lines[1] == "2026-05-01,10,  spaced ,False,1,0"
    assert lines[2] == '2026-05-01,R1,"Lingkar ""Malam"", Kota",True,3,10500'
    assert not any(n.startswith("_staging") for n in os.listdir(scratch))
    write_report_csv(spark, "route", rows.where("route_code = '10'"), scratch)
    with open(path) as fh:
        assert fh.read().split("\n")[:-1] == lines[:2]
    assert not any(n.startswith("_staging") for n in os.listdir(scratch))


def test_created_tables_declare_lengths_and_wide_measures(spark, data_dir):
    rows = {(r[0], r[2]): r[3] for r in jobs.create_tables(spark, f"{data_dir}/sf0.001").collect()}
    assert rows[("dummy_transaksi_bus", "no_body_var_std")] == "varchar(10)"
    assert rows[("dummy_transaksi_halte", "shelter_name_var")] == "varchar(100)"
    assert rows[("dummy_transaksi_halte", "insert_on_dtm")] == "timestamp_ntz"
    assert rows[("report_route", "jumlah_pelanggan")] == "bigint"
    assert rows[("report_fare", "tarif")] == "int"
