import datetime as dt

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from faretap import jobs
from faretap.sinks.warehouse import Warehouse
from tests.helpers import sorted_rows


def test_day_refresh_equals_full_reports(spark, data_dir):
    sf = f"{data_dir}/sf0.001"
    got = sorted_rows(jobs.incremental_report_refresh(spark, sf, batches=2))
    assert got == sorted_rows(jobs.report_card_type(spark, sf))


def test_stream_reports_and_quarantine_match_batch(spark, data_dir):
    sf = f"{data_dir}/sf0.001"
    assert sorted_rows(jobs.stream_report_route(spark, sf)) == sorted_rows(jobs.report_route(spark, sf))
    q = sorted_rows(jobs.stream_validation_quarantine(spark, sf))
    bad = sorted_rows(jobs.bad_time_quarantine(spark, sf).select("feed", "src_order"))
    assert {(r[0], r[1]) for r in q if "bad_time" in r[2]} == set(bad)


def test_rebuild_reads_the_given_feeds(spark, data_dir):
    w = Warehouse.fresh(spark, "t")
    jobs.rebuild_report_days(spark, f"{data_dir}/sf0.001", warehouse=w)
    jobs.rebuild_report_days(spark, f"{data_dir}/sf0.01", warehouse=w)
    for name, job in (("card_type", jobs.report_card_type), ("fare", jobs.report_fare), ("route", jobs.report_route)):
        assert sorted_rows(w.report(name)) == sorted_rows(job(spark, f"{data_dir}/sf0.01"))


def test_streamed_records_are_not_kept_whole(spark, data_dir, monkeypatch):
    kept = []
    persist = DataFrame.persist
    monkeypatch.setattr(DataFrame, "persist", lambda df, *a: kept.append(df.columns) or persist(df, *a))
    jobs.stream_report_route(spark, f"{data_dir}/sf0.001")
    assert kept and not [columns for columns in kept if "card_number_var" in columns]


def test_report_days_are_written_in_no_more_tasks_than_days(spark, monkeypatch):
    kept = []
    persist = DataFrame.persist
    monkeypatch.setattr(DataFrame, "persist", lambda df, *a: kept.append(df.rdd.getNumPartitions()) or persist(df, *a))
    day = dt.date(2026, 5, 1)
    rows = spark.createDataFrame([(day, "CityCard", True, 1, 1)], "tanggal date, card_type_var string, "
                                 "gate_in_boo boolean, jumlah_pelanggan bigint, total_amount bigint")
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    try:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        Warehouse.fresh(spark, "t").replace_report_days("card_type", rows, [day])
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert kept == [1]


def test_rebuild_finds_its_days_without_dedup(spark, data_dir, monkeypatch):
    cleaned = []
    monkeypatch.setattr(jobs, "cleaned_feed", lambda s, d, f, clean=jobs.cleaned_feed: cleaned.append(f) or clean(s, d, f))
    jobs.rebuild_report_days(spark, f"{data_dir}/sf0.001")
    assert cleaned == ["halte", "bus"]


def test_replacing_days_leaves_the_other_days(spark):
    def rows(*days):
        return spark.createDataFrame([(dt.date(2026, 5, d), kind, True, 1, 1) for d, kind in days],
                                     "tanggal date, card_type_var string, gate_in_boo boolean, "
                                     "jumlah_pelanggan bigint, total_amount bigint")

    w = Warehouse.fresh(spark, "t")
    w.replace_report_days("card_type", rows((1, "old"), (2, "old"), (3, "old")), [dt.date(2026, 5, d) for d in (1, 2, 3)])
    w.replace_report_days("card_type", rows((2, "new")), [dt.date(2026, 5, 2), dt.date(2026, 5, 3)])
    assert [(r.tanggal.day, r.card_type_var) for r in w.report("card_type").collect()] == [(1, "old"), (2, "new")]
