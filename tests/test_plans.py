"""Physical-plan properties of the main jobs."""

import contextlib
import io

import pytest

from faretap import jobs
from faretap.operators import cleaning
from faretap.plans import daily
from faretap.sinks.warehouse import stored
from faretap.sources.tables import read_input


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


REPORTS = ["card_type", "fare", "route"]
JOBS = [
    "report_route_standardized", "dedup_keep_first",
    "duplicate_uuid_summary", "unmatched_bus_taps", "card_activity", "approx_distinct_cards_daily",
    "csv_scan", "card_journeys", "trip_chaining", "impute_bus_route",
]


@pytest.mark.parametrize("name", REPORTS + JOBS)
def test_no_python_in_plan(spark, data_dir, name):
    sf = f"{data_dir}/sf0.001"
    text = plan_text(jobs.computed_report(spark, sf, name) if name in REPORTS else getattr(jobs, name)(spark, sf))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in text


def test_dedup_is_an_aggregate_not_a_window(spark, data_dir):
    text = plan_text(jobs.dedup_keep_first(spark, f"{data_dir}/sf0.001"))
    assert "Window" not in text
    assert "partial_min" in text


def exchanges(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_dedup_shuffles_each_record_once(spark, data_dir):
    raw = read_input(spark, f"{data_dir}/sf0.001", "transaksi_halte")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for large feeds
        assert exchanges(cleaning.clean_feed(raw, "halte")) == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_ordered_reports_shuffle_taps_once_and_their_counts_once(spark, data_dir, monkeypatch):
    shuffles = []
    monkeypatch.setattr(daily, "stored", lambda df, label: shuffles.append(exchanges(df)) or stored(df, label))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for large feeds
        jobs.order_reports(spark, f"{data_dir}/sf0.001")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert shuffles == [2, 2]


def test_route_report_broadcasts_lookups_and_prunes_columns(spark, data_dir):
    text = plan_text(jobs.computed_report(spark, f"{data_dir}/sf0.001", "route"))
    assert "BroadcastHashJoin" in text
    assert "SinglePartition" not in text
    # the bus feed scan reads only the columns the report needs
    bus_scan = [line for line in text.splitlines() if line.startswith("ReadSchema") and "no_body_var" in line]
    assert bus_scan and all("card_number_var" not in line and "p_latitude_flo" not in line for line in bus_scan)


@pytest.mark.parametrize("name", ["build_reports", "reconcile_reports", "order_reports", "forecast_daily_ridership"])
def test_feeds_are_not_read_again_for_each_report(spark, data_dir, name):
    text = plan_text(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert "transaksi_" not in text and "uuid" not in text


def test_journeys_do_not_window_over_whole_cards(spark, data_dir):
    text = plan_text(jobs.card_journeys(spark, f"{data_dir}/sf0.001"))
    windows = [line for line in text.splitlines() if "windowspecdefinition(card_number_var#" in line]
    assert windows and all("_bucket" in line for line in windows if "lead(" in line)


def test_results_do_not_depend_on_the_session_time_zone(spark, data_dir):
    sf = f"{data_dir}/sf0.001"
    names = ["report_card_type", "late_arrivals", "card_journeys", "stream_shelter_hourly_load"]
    before = spark.conf.get("spark.sql.session.timeZone")
    seen = {}
    try:
        for tz in ["UTC", "America/New_York", "Asia/Kolkata"]:
            spark.conf.set("spark.sql.session.timeZone", tz)
            for n in names:
                rows = sorted(tuple(str(x) for x in r) for r in getattr(jobs, n)(spark, sf).collect())
                seen.setdefault(n, rows)
                assert rows == seen[n], (n, tz)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
