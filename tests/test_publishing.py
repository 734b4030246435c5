"""Loads and releases that fail leave the published tables whole; rows are made up."""

import pytest

from faretap import jobs
from faretap.plans.daily import TARGETS
from faretap.sinks.releases import Releases
from faretap.sinks.warehouse import Warehouse
from tests.helpers import feed_df, sorted_rows


@pytest.fixture()
def inputs(spark, data_dir, scratch):
    """Copies the lookups; builds a source folder with given bus taps."""
    def build(name, bus_rows):
        folder = f"{scratch}/{name}"
        for t in ("routes", "shelter_corridor", "realisasi_bus"):
            spark.read.parquet(f"{data_dir}/sf0.001/{t}.parquet").write.parquet(f"{folder}/{t}.parquet")
        feed_df(spark, "halte", [{"uuid": "h", "src_order": 1}]).write.parquet(f"{folder}/transaksi_halte.parquet")
        feed_df(spark, "bus", bus_rows).write.parquet(f"{folder}/transaksi_bus.parquet")
        return folder

    return build


GOOD = [{"uuid": "a", "src_order": 1}, {"uuid": "b", "src_order": 2}]
TOO_LONG = [{"uuid": "c", "src_order": 1, "no_body_var": "ABCDEFGH123456"}]


def _tables(spark, warehouse):
    return {t: sorted_rows(spark.table(warehouse.table(t))) for t in TARGETS}


def test_failed_load_leaves_the_tables_whole(spark, inputs, scratch):
    warehouse = Warehouse.fresh(spark, "t")
    jobs.run_daily_etl(spark, inputs("good", GOOD), warehouse, f"{scratch}/csv")
    before = _tables(spark, warehouse)
    assert len(before["dummy_transaksi_bus"]) == 2 and all(before.values())
    with pytest.raises(Exception, match="longer than 10"):
        jobs.run_daily_etl(spark, inputs("long", TOO_LONG), warehouse, f"{scratch}/csv")
    assert _tables(spark, warehouse) == before
    assert len(spark.catalog.listTables(warehouse.database)) == 5
    jobs.run_daily_etl(spark, inputs("fewer", GOOD[:1]), warehouse, f"{scratch}/csv")
    assert len(_tables(spark, warehouse)["dummy_transaksi_bus"]) == 1


def test_release_is_published_whole_or_not_at_all(spark, inputs):
    warehouse = Warehouse.fresh(spark, "t")
    good, long = inputs("good", GOOD), inputs("long", TOO_LONG)
    first = jobs.publish_release(spark, good, warehouse).collect()
    assert {r.published for r in first} == {True} and {r.target for r in first} == set(TARGETS)
    before = _tables(spark, warehouse)
    assert all(before.values())
    assert {r.target: r.rows for r in first} == {t: len(rows) for t, rows in before.items()}
    failed = jobs.publish_release(spark, long, warehouse).collect()
    assert {r.published for r in failed} == {False} and {r.target: r.rows for r in failed}["dummy_transaksi_bus"] == 1
    assert _tables(spark, warehouse) == before
    releases = Releases(warehouse)
    old = releases.current()
    # A run that stops before the switch stays invisible.
    releases.add(releases.begin(), "report_fare", releases.table_of(old, "report_fare"))
    assert _tables(spark, warehouse) == before
    jobs.publish_release(spark, inputs("fewer", GOOD[:1]), warehouse)
    assert len(_tables(spark, warehouse)["dummy_transaksi_bus"]) == 1
    assert sorted_rows(releases.table_of(old, "dummy_transaksi_bus")) == before["dummy_transaksi_bus"]


def test_reports_and_quarantine_are_written(spark, data_dir, scratch):
    sf = f"{data_dir}/sf0.001"
    warehouse = Warehouse.fresh(spark, "t")
    for name in ("card_type", "fare", "route"):
        got = getattr(jobs, f"report_{name}")(spark, sf, warehouse, scratch)
        assert sorted_rows(got) == sorted_rows(warehouse.report(name))
        with open(f"{scratch}/report_{name}.csv") as file:
            assert len(file.read().splitlines()) == got.count() + 1
    rows = jobs.bad_time_quarantine(spark, sf, warehouse)
    assert sorted_rows(rows) == sorted_rows(spark.table(warehouse.table("bad_time_quarantine")))


def test_text_with_line_breaks_is_one_record(spark, inputs, scratch):
    card = 'made "up"\n\ncard'
    source = inputs("breaks", [{"uuid": "a", "src_order": 1, "card_type_var": card}, {"uuid": "b", "src_order": 2}])
    rows = {r.line_no: r.line for r in jobs.csv_report_sink(spark, source, f"{scratch}/csv").where("report = 'card_type'").collect()}
    assert sorted(rows) == [1, 2, 3]
    assert rows[3] == '2026-05-01,"made ""up""\n\ncard",True,1,3500'
