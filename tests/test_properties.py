"""Property tests over generated feeds (all values made up)."""

from hypothesis import given, settings
from hypothesis import strategies as st

from faretap.operators import attribution, cleaning, reports
from faretap.operators.dedup import keep_first
from tests.helpers import feed_df, sorted_rows

_tap = st.fixed_dictionaries({
    "uuid": st.one_of(st.none(), st.sampled_from(["u1", "u2", "u3", "u4", "u5", "u6"])),
    "status_var": st.sampled_from(["S", "s", " S", "F", None]),
    "waktu_transaksi": st.sampled_from(["2026-05-01 08:00:00", "2026-05-02 09:30:00.5", "2026-05-03 23:59:59"]),
    "card_type_var": st.sampled_from(["CityCard", "TapKa", " TapKa"]),
    "fare_int": st.sampled_from([0, 2000, 3500]),
    "gate_in_boo": st.booleans(),
    "shelter_name_var": st.sampled_from(["Halte A", "Halte B", "Halte Z"]),
    "no_body_var": st.sampled_from(["KLG-001", "KLG-002", "klg 3"]),
})


def _feed(spark, feed, taps):
    return feed_df(spark, feed, [{**t, "src_order": i} for i, t in enumerate(taps)])


@settings(max_examples=8, deadline=None)
@given(st.lists(_tap, min_size=1, max_size=25), st.lists(_tap, min_size=1, max_size=25))
def test_dedup_is_idempotent_and_reports_reconcile(spark, halte_taps, bus_taps):
    halte_raw, bus_raw = _feed(spark, "halte", halte_taps), _feed(spark, "bus", bus_taps)
    once = keep_first(halte_raw)
    assert sorted_rows(keep_first(once)) == sorted_rows(once)
    h, b = cleaning.clean_feed(halte_raw, "halte"), cleaning.clean_feed(bus_raw, "bus")
    taps = cleaning.customer_taps(h, b)
    # unique lookup keys and no null report keys: all three reports agree
    routes = spark.createDataFrame([("1", "One"), ("R2", "Two")], "route_code string, route_name string")
    shelters = spark.createDataFrame([("Halte A", "1", "K1"), ("Halte B", "2", "K2")],
                                     "shelter_name_var string, corridor_code string, corridor_name string")
    assignments = cleaning.clean_assignments(spark.createDataFrame(
        [("5/1/2026", "KLG-001", "R2"), ("5/2/2026", "KLG-002", "R2")],
        "tanggal_realisasi string, bus_body_no string, rute_realisasi string"))
    routed = attribution.routed_taps(cleaning.customer_rows(h), cleaning.customer_rows(b), assignments, routes, shelters)
    out = reports.reconcile(reports.report_card_type(taps), reports.report_fare(taps), reports.report_route(routed))
    assert all(r["agree"] for r in out.collect())
