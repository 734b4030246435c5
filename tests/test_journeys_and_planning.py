import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from faretap import jobs
from faretap.functions import standardize_body_number
from faretap.operators import attribution, cleaning, journeys, planning
from faretap.operators.sequences import next_row, prev_row, running_sum
from faretap.sources.tables import read_input
from tests.helpers import sorted_rows

T0 = dt.datetime(2026, 5, 1, 8, 0, 0)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["hot", "a", "b"]), st.integers(0, 600), st.integers(0, 9)),
                min_size=1, max_size=60, unique_by=lambda t: (t[0], t[1])))
def test_bucketed_sequences_equal_plain_windows(spark, rows):
    data = [(k, T0 + dt.timedelta(seconds=s * 7), v) for k, s, v in rows]
    df = spark.createDataFrame(data, "k string, t timestamp_ntz, v int")
    bucket = F.date_trunc("minute", "t")
    w = Window.partitionBy("k").orderBy("t")
    plain = df.select("k", "t", "v", F.lead("v").over(w).alias("next_v"), F.lag("v").over(w).alias("prev_v"),
                      F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("run"))
    got = next_row(df, ["k"], bucket, ["t"], ["v"])
    got = prev_row(got, ["k"], bucket, ["t"], ["v"])
    got = running_sum(got, ["k"], bucket, ["t"], "v", "run")
    assert sorted_rows(got.select("k", "t", "v", "next_v", "prev_v", "run")) == sorted_rows(plain)


def _taps(spark, rows):
    """Made-up card taps: (card, minute offset, gate_in, feed, place, corridor, fare)."""
    data = [
        (c, (T0 + dt.timedelta(minutes=m)).date(), T0 + dt.timedelta(minutes=m), i, g, fare, f, p, cor)
        for i, (c, m, g, f, p, cor, fare) in enumerate(rows)
    ]
    return spark.createDataFrame(
        data,
        "card_number_var string, tanggal date, waktu_transaksi timestamp_ntz, src_order bigint, "
        "gate_in_boo boolean, fare_int int, feed string, place string, corridor string",
    )


def test_journeys_and_trips(spark):
    taps = _taps(spark, [
        ("c1", 0, True, "halte", "X", "1", 3500), ("c1", 30, False, "halte", "Y", "2", 0),
        ("c1", 45, True, "bus", "KLG-001", None, 3500), ("c1", 70, False, "halte", "Z", "3", 0),
        ("c1", 200, True, "halte", "Z", "3", 3500), ("c1", 210, True, "halte", "Z", "3", 3500),
        ("c1", 230, False, "halte", "X", "1", 0),
        ("c2", 0, False, "halte", "X", "1", 0), ("c2", 5, True, "halte", "X", "1", 2000),
    ])
    j = journeys.pair_journeys(taps)
    got = sorted((r.origin, r.destination, r.duration_s, r.fare) for r in j.collect())
    assert got == [("KLG-001", "Z", 25 * 60, 3500), ("X", "Y", 30 * 60, 3500), ("Z", "X", 20 * 60, 3500)]
    trips = sorted((r.trip_no, r.journeys, r.transfers, r.origin, r.destination) for r in journeys.chain_trips(j).collect())
    assert trips == [(1, 2, 1, "X", "Z"), (2, 1, 0, "Z", "X")]
    assert sorted(r.routes for r in journeys.chain_trips(j).collect()) == [["1"], ["3"]]
    od = {(r.level, r.origin, r.destination): r.journeys for r in journeys.od_matrix(j).collect()}
    assert od[("place", "X", "Y")] == 1 and od[("corridor", "3", "1")] == 1


def test_long_rides_and_rides_across_midnight_are_paired(spark):
    taps = _taps(spark, [("c1", 0, True, "halte", "X", "1", 3500), ("c1", 600, False, "halte", "Y", "2", 0),
                         ("c1", 950, True, "halte", "Y", "2", 3500), ("c1", 970, False, "halte", "X", "1", 0)])
    got = sorted((r.tap_in_time, r.duration_s) for r in journeys.pair_journeys(taps).collect())
    assert got == [(T0, 600 * 60), (T0 + dt.timedelta(minutes=950), 20 * 60)]
    assert journeys.pair_journeys(taps, max_minutes=60).count() == 1


def test_anomaly_flags_only_the_spike(spark):
    rows = [("S1", dt.date(2026, 5, d), 5) for d in range(4, 30) if dt.date(2026, 5, d).weekday() < 5]
    rows = [(s, d, 50 if d == dt.date(2026, 5, 13) else n) for s, d, n in rows]
    counts = spark.createDataFrame(rows, "shelter_name_var string, tanggal date, taps bigint").withColumn(
        "weekend", F.dayofweek("tanggal").isin(1, 7))
    flagged = [r.tanggal for r in planning.load_anomalies(counts).where("anomaly").collect()]
    assert flagged == [dt.date(2026, 5, 13)]


def test_forecast_beats_flat_mean_on_held_out_week(spark, data_dir):
    sf = f"{data_dir}/sf0.1"
    history = jobs.report_route(spark, sf)
    last = history.agg(F.max("tanggal")).first()[0]
    cut = last - dt.timedelta(days=7)
    fc = planning.forecast_ridership(history.where(F.col("tanggal") <= cut), cut, 7)
    keys = ["tanggal", "route_code", "route_name", "gate_in_boo"]
    actual = history.where(F.col("tanggal") > cut).select(*keys, F.col("jumlah_pelanggan").alias("actual"))
    flat = history.where(F.col("tanggal").between(cut - dt.timedelta(days=27), cut)).groupBy(
        "route_code", "route_name", "gate_in_boo").agg((F.sum("jumlah_pelanggan") / 28).alias("flat"))
    joined = actual.join(fc, keys, "full_outer").join(flat, ["route_code", "route_name", "gate_in_boo"], "left").fillna(
        0, subset=["actual", "forecast_taps", "flat"])
    err = joined.agg(F.sum(F.abs(F.col("actual") - F.col("forecast_taps"))).alias("ours"),
                     F.sum(F.abs(F.col("actual") - F.col("flat"))).alias("flat"),
                     F.sum("actual").alias("total")).first()
    assert err["ours"] < err["flat"]
    assert err["ours"] <= 0.5 * err["total"]


def test_forecast_over_two_years_beats_the_last_weeks_mean(spark, data_dir):
    history = spark.read.parquet(f"{data_dir}/sf0.01/report_history.parquet")
    keys = ["tanggal", "route_code", "route_name", "gate_in_boo"]
    errors = {"ours": 0.0, "flat": 0.0}
    for cut in (dt.date(2025, 9, 14), dt.date(2026, 3, 1)):
        until = history.where(F.col("tanggal") <= cut)
        forecast = planning.forecast_ridership(until, cut, 7)
        flat = until.where(F.col("tanggal") > cut - dt.timedelta(days=28)).groupBy(*keys[1:]).agg(
            (F.sum("jumlah_pelanggan") / 28).alias("flat"))
        actual = history.where(F.col("tanggal").between(cut + dt.timedelta(days=1), cut + dt.timedelta(days=7)))
        row = actual.join(forecast, keys, "left").join(flat, keys[1:], "left").fillna(0).agg(
            F.sum(F.abs(F.col("jumlah_pelanggan") - F.col("forecast_taps"))).alias("ours"),
            F.sum(F.abs(F.col("jumlah_pelanggan") - F.col("flat"))).alias("flat")).first()
        errors = {k: errors[k] + row[k] for k in errors}
    assert errors["ours"] < errors["flat"]


def test_route_imputation_finds_hidden_assignments(spark, data_dir):
    """A fifth of the bus-days lose their assignment; their taps must get it back far
    more often than by naming the most common route."""
    sf = f"{data_dir}/sf0.1"
    assigned = cleaning.clean_assignments(read_input(spark, sf, "realisasi_bus"))
    bus_day = F.xxhash64("tanggal_realisasi", standardize_body_number("bus_body_no"))
    hidden, known = assigned.where(F.pmod(bus_day, F.lit(5)) == 0), assigned.where(F.pmod(bus_day, F.lit(5)) != 0)
    taps = jobs._customers(spark, sf, "bus")
    stations = attribution.attribute_halte(jobs._customers(spark, sf, "halte"), read_input(spark, sf, "shelter_corridor"),
                                           read_input(spark, sf, "routes"))
    predicted = planning.impute_bus_routes(taps, known, read_input(spark, sf, "routes"), stations)
    truth = planning.routes_of_the_day(hidden)
    scored = predicted.join(truth, (F.col("tanggal") == F.col("_run_day")) & (F.col("no_body_var_std") == F.col("_run_bus")))
    scored = scored.select("predicted_route", "by_assignment").persist()
    most_common = scored.groupBy("by_assignment").count().agg(F.max("count")).first()[0]
    assert scored.where("predicted_route = by_assignment").count() > 2 * most_common
    scored.unpersist()


def test_position_is_read_by_hour(spark):
    day = dt.date(2026, 5, 1)
    at = {h: dt.datetime(2026, 5, 1, h) for h in (8, 12, 20)}
    taps = spark.createDataFrame([(n, day, "NEW-001", -6.7, 107.6, at[h]) for n, h in enumerate((8, 12, 20))],
                                 "src_order long, tanggal date, no_body_var_std string, p_latitude_flo double, "
                                 "p_longitude_flo double, waktu_transaksi timestamp_ntz")
    stations = spark.createDataFrame([(-6.7, 107.6, "1", at[8])] * 3 + [(-6.7, 107.6, "2", at[20])] * 2,
                                     "p_latitude_flo double, p_longitude_flo double, route_code string, "
                                     "waktu_transaksi timestamp_ntz")
    runs = spark.createDataFrame([], "tanggal_realisasi date, bus_body_no string, rute_realisasi string")
    routes = spark.createDataFrame([("1", "One"), ("2", "Two")], "route_code string, route_name string")
    out = planning.impute_bus_routes(taps, runs, routes, stations).orderBy("src_order").collect()
    assert [(r.predicted_route, r.method) for r in out] == [("1", "position"), ("1", "position"), ("2", "position")]


def test_shelter_with_few_days_can_be_flagged(spark):
    rows = [("New", dt.date(2026, 5, d), n) for d, n in ((4, 20), (5, 21), (6, 400))]
    rows += [("Old", dt.date(2026, 5, d), 100 + d % 3 * 10) for d in (4, 5, 6, 7, 8, 11, 12, 13)]
    counts = spark.createDataFrame(rows, "shelter_name_var string, tanggal date, taps bigint").withColumn("weekend", F.lit(False))
    flagged = [(r.shelter_name_var, r.taps) for r in planning.load_anomalies(counts).where("anomaly").collect()]
    assert flagged == [("New", 400)]


def test_closed_shelter_is_flagged(spark):
    days = [d for d in (dt.date(2026, 5, n) for n in range(4, 30)) if d.weekday() < 5]
    taps = [(s, d) for s in ("S1", "S2") for d in days for _ in range(5) if (s, d) != ("S1", dt.date(2026, 5, 13))]
    counts = planning.shelter_day_counts(spark.createDataFrame(taps, "shelter_name_var string, tanggal date"))
    flagged = [(r.shelter_name_var, r.tanggal, r.taps) for r in planning.load_anomalies(counts).where("anomaly").collect()]
    assert flagged == [("S1", dt.date(2026, 5, 13), 0)]


def test_route_imputation_prefers_the_assignment_of_the_day(spark):
    d = [dt.date(2026, 5, n) for n in range(1, 5)]
    taps = spark.createDataFrame([(1, d[0], "BRT-053", 0.0, 0.0), (2, d[3], "BRT-053", 0.0, 0.0)],
                                 "src_order long, tanggal date, no_body_var_std string, "
                                 "p_latitude_flo double, p_longitude_flo double").withColumn("waktu_transaksi", F.lit(T0))
    runs = spark.createDataFrame([(d[0], "BRT53_A", "2"), (d[1], "BRT-053", "1"), (d[2], "BRT-053", "1")],
                                 "tanggal_realisasi date, bus_body_no string, rute_realisasi string")
    routes = spark.createDataFrame([("1", "One"), ("2", "Two")], "route_code string, route_name string")
    stations = spark.createDataFrame([], "p_latitude_flo double, p_longitude_flo double, route_code string, "
                                         "waktu_transaksi timestamp_ntz")
    out = planning.impute_bus_routes(taps, runs, routes, stations).orderBy("src_order").collect()
    assert [(r.predicted_route, r.method) for r in out] == [("2", "assignment"), ("1", "bus_history")]
