"""Bus and card views against their SQL statements, run by DuckDB, and on small
hand-made tables; all rows of those are made up."""

import datetime as dt
import os

import duckdb
import pytest

from faretap import jobs
from faretap.operators import buses, cards, journeys
from tests.helpers import sorted_rows

VIEWS = {
    "infer_alightings": (jobs.infer_alightings, journeys.INFER_ALIGHTINGS_SQL),
    "locate_bus_taps": (jobs.locate_bus_taps, buses.LOCATE_BUS_TAPS_SQL),
    "bus_loads": (jobs.bus_loads, journeys.BUS_LOADS_SQL),
    "stop_waits": (jobs.stop_waits, buses.STOP_WAITS_SQL),
    "route_productivity": (jobs.route_productivity, buses.ROUTE_PRODUCTIVITY_SQL),
    "card_balance_audit": (jobs.card_balance_audit, cards.CARD_BALANCE_AUDIT_SQL),
    "card_retention": (jobs.card_retention, cards.CARD_RETENTION_SQL),
}
T0 = dt.datetime(2026, 5, 1, 23, 30)
VISITS = "visit_id long, arrived_at string, bus_body_no string, stop_name string"


def rounded(rows):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("name", VIEWS)
def test_view_equals_its_sql_statement(spark, data_dir, name):
    folder = os.path.join(data_dir, "sf0.001")
    job, sql = VIEWS[name]
    con = duckdb.connect()
    for table in ("transaksi_halte", "transaksi_bus", "realisasi_bus", "bus_stop_visits"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
    expected = rounded(con.execute(sql).fetchall())
    assert expected
    assert rounded(tuple(r) for r in job(spark, folder).collect()) == expected


def test_taps_take_the_last_stop_within_the_hour(spark):
    at = lambda minutes: T0 + dt.timedelta(minutes=minutes)
    taps = spark.createDataFrame(
        [(1, "KLG-001", at(0)), (2, "KLG-001", at(60)), (3, "KLG-001", at(61)), (4, None, at(5)), (5, "KLG-001", None),
         (6, "KLG-002", at(5)), (7, "KLG-001", at(-1))], "src_order long, no_body_var_std string, waktu_transaksi timestamp_ntz")
    visits = spark.createDataFrame(
        [(1, str(T0), "klg1", "A"), (2, str(T0), "KLG-001", "B"), (3, "no time", "KLG-001", "C"), (4, str(at(1)), None, "D"),
         (5, str(at(1)), "KLG-001", None)], VISITS)
    got = {r.src_order: (r.visit_id, r.stop_name) for r in buses.locate_taps(taps, visits).collect()}
    none = (None, None)
    assert got == {1: (2, "B"), 2: (2, "B"), 3: none, 4: none, 5: none, 6: none, 7: none}


def test_load_falls_to_zero_and_unknown_riders_stay_out(spark):
    visits = spark.createDataFrame(
        [(i, f"2026-05-01 08:{i:02}:00", "KLG001", stop) for i, stop in enumerate("ABCB")], VISITS)
    riders = spark.createDataFrame([(0, "B"), (0, "B"), (1, "B"), (0, "A"), (2, None), (None, "B")], "visit_id long, destination string")
    assert sorted_rows(buses.bus_loads(visits, riders)) == [(0, 3, 1, 0, 2), (1, 1, 0, 2, 1), (2, 1, 1, 0, 1), (3, 0, 0, 1, 0)]


def test_average_wait_weighs_long_gaps(spark):
    visits = spark.createDataFrame(
        [(i, f"2026-05-01 08:{m:02}:00", "KLG001", "A") for i, m in enumerate((0, 10, 40))] + [(9, "2026-05-01 09:00:00", "KLG001", "B")],
        VISITS)
    runs = spark.createDataFrame([(dt.date(2026, 5, 1), b, "R1") for b in ("KLG-001", "klg001")],
                                 "tanggal_realisasi date, bus_body_no string, rute_realisasi string")
    day = dt.date(2026, 5, 1)
    assert sorted_rows(buses.stop_waits(visits, runs)) == [(day, "R1", "A", 3, 30.0, 12.5), (day, "R1", "B", 1, None, None)]
