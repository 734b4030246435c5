import datetime as dt

from faretap.operators import attribution, cleaning, reports
from faretap.operators.dedup import keep_first
from faretap.plans import daily
from tests.helpers import feed_df, sorted_rows


def brute_keep_first(rows):
    best = {}
    for r in rows:
        k = r["uuid"]
        if k not in best or r["src_order"] < best[k]["src_order"]:
            best[k] = r
    return sorted(r["src_order"] for r in best.values())


def test_keep_first_with_hot_null_key_and_retries(spark):
    rows = [{"uuid": None, "src_order": i} for i in range(10, 40)]  # a hot null key
    rows += [
        {"uuid": "a", "src_order": 5, "status_var": "F"},
        {"uuid": "a", "src_order": 7, "status_var": "S"},
        {"uuid": "b", "src_order": 3},
        {"uuid": "b", "src_order": 2},
        {"uuid": "B", "src_order": 1},
    ]
    df = feed_df(spark, "halte", rows)
    for parts in (1, 3, 7):
        got = sorted(r[0] for r in keep_first(df.repartition(parts)).select("src_order").collect())
        assert got == brute_keep_first(rows)
    kept_a = keep_first(df).where("uuid = 'a'").select("status_var").collect()
    assert [r[0] for r in kept_a] == ["F"]


def _taps(spark, halte_rows, bus_rows):
    h = cleaning.clean_feed(feed_df(spark, "halte", halte_rows), "halte")
    b = cleaning.clean_feed(feed_df(spark, "bus", bus_rows), "bus")
    return h, b


def test_report_null_rules(spark):
    halte_rows = [
        {"uuid": "u1", "src_order": 1, "card_type_var": None, "fare_int": 3500},
        {"uuid": "u2", "src_order": 2, "fare_int": None, "card_type_var": "TapKa"},
        {"uuid": "u3", "src_order": 3, "waktu_transaksi": "not-a-time"},
        {"uuid": None, "src_order": 4, "fare_int": 2000},
        {"uuid": None, "src_order": 5, "fare_int": 9999},
        {"uuid": "x", "src_order": 6, "gate_in_boo": None},
    ]
    bus_rows = [{"uuid": "u1", "src_order": 1, "fare_int": 3500}]
    h, b = _taps(spark, halte_rows, bus_rows)
    taps = cleaning.customer_taps(h, b)
    card = {(r[1], r[2]): (r[3], r[4]) for r in reports.report_card_type(taps).collect()}
    # u1 in both feeds counts twice in total, but the halte copy has a null card type;
    # the first null-uuid row adds its fare and no count; the second is a duplicate.
    assert card == {("CityCard", True): (1, 3500 + 2000), ("TapKa", True): (1, 0)}
    fare = {(r[1], r[2]): (r[3], r[4]) for r in reports.report_fare(taps).collect()}
    assert fare == {(3500, True): (2, 7000), (2000, True): (0, 2000)}


def test_route_attribution_modes_and_fan_out(spark):
    day = "2026-05-01 08:00:00"
    bus_rows = [
        {"uuid": "b1", "src_order": 1, "no_body_var": "KLG4590", "waktu_transaksi": day},
        {"uuid": "b2", "src_order": 2, "no_body_var": "klg-77", "waktu_transaksi": day},
        {"uuid": "b3", "src_order": 3, "no_body_var": "ZZZ1", "waktu_transaksi": day},
    ]
    halte_rows = [
        {"uuid": "h1", "src_order": 1, "shelter_name_var": "Halte A"},
        {"uuid": "h2", "src_order": 2, "shelter_name_var": "halte a "},
        {"uuid": "h3", "src_order": 3, "shelter_name_var": None},
        {"uuid": "h4", "src_order": 4, "shelter_name_var": "Halte C"},
    ]
    h, b = _taps(spark, halte_rows, bus_rows)
    assignments = cleaning.clean_assignments(spark.createDataFrame(
        [("5/1/2026", "KLG4590", "R1"), ("5/1/2026", "KLG-077", "R1"), ("5/1/2026", "KLG-077", "R1"),
         ("5/1/2026", "ZZZ-001", "R9")],
        "tanggal_realisasi string, bus_body_no string, rute_realisasi string"))
    routes = spark.createDataFrame([("1", 'Lingkar "Malam", Kota'), ("R1", "Feeder")],
                                   "route_code string, route_name string")
    shelters = spark.createDataFrame([("Halte A", "1", "K1"), (None, "R1", "K?"), ("Halte C", "15", "K15")],
                                     "shelter_name_var string, corridor_code string, corridor_name string")
    hc, bc = cleaning.customer_rows(h), cleaning.customer_rows(b)

    def counts(standardize):
        routed = attribution.routed_taps(hc, bc, assignments, routes, shelters, standardize)
        return {(r[1], r[2]): r[4] for r in reports.report_route(routed).collect()}

    default = counts(False)
    # b1 matches nothing raw (assignment is not standard); b2 matches the repeated
    # standard spelling twice; b3 matches a route missing from the master.
    assert default[("R1", "Feeder")] == 2 + 1  # b2 twice, h3 via the null shelter name
    assert default[("UNKNOWN", "UNKNOWN")] == 1 + 1 + 1 + 1  # b1, b3, h2, h4
    assert default[("1", 'Lingkar "Malam", Kota')] == 1
    standardized = counts(True)
    assert standardized[("R1", "Feeder")] == 1 + 2 + 1  # b1 now matches too
    assert standardized[("UNKNOWN", "UNKNOWN")] == 3
    assert sum(default.values()) == sum(standardized.values())


def test_reports_match_sql_statements(spark, data_dir):
    import duckdb

    from faretap import jobs

    sf = f"{data_dir}/sf0.001"
    con = duckdb.connect()
    for t in ["transaksi_halte", "transaksi_bus", "realisasi_bus", "routes", "shelter_corridor"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf}/{t}.parquet'")
    for job, sql in [
        (jobs.report_card_type, reports.REPORT_CARD_TYPE_SQL),
        (jobs.report_fare, reports.REPORT_FARE_SQL),
        (jobs.report_route, reports.REPORT_ROUTE_SQL),
        (jobs.report_route_standardized, reports.REPORT_ROUTE_STANDARDIZED_SQL),
        (jobs.reconcile_reports, reports.RECONCILE_REPORTS_SQL),
    ]:
        got = [tuple(r) for r in job(spark, sf).collect()]
        exp = [tuple(r) for r in con.execute(sql).fetchall()]
        assert got == exp  # same rows in the same (key) order


def test_bus_null_keys_match_only_null_keys(spark):
    day = "2026-05-01 08:00:00"
    bus_rows = [
        {"uuid": "n1", "src_order": 1, "no_body_var": None, "waktu_transaksi": day},
        {"uuid": "k1", "src_order": 2, "no_body_var": "KLG-001", "waktu_transaksi": day},
        {"uuid": "t1", "src_order": 3, "no_body_var": "KLG-001", "waktu_transaksi": "bad"},
    ]
    b = cleaning.customer_rows(cleaning.clean_feed(feed_df(spark, "bus", bus_rows), "bus"))
    routes = spark.createDataFrame([("R1", "One"), ("R2", "Two")], "route_code string, route_name string")
    schema = "tanggal_realisasi string, bus_body_no string, rute_realisasi string"
    plain = cleaning.clean_assignments(spark.createDataFrame([("5/1/2026", "KLG-001", "R1")], schema))
    with_null = plain.unionByName(spark.createDataFrame([(dt.date(2026, 5, 1), None, "R2")], plain.schema))
    got = {r["uuid"]: r["route_code"] for r in attribution.attribute_bus(b, plain, routes).collect()}
    assert got == {"n1": "UNKNOWN", "k1": "R1", "t1": "UNKNOWN"}
    got = {r["uuid"]: r["route_code"] for r in attribution.attribute_bus(b, with_null, routes).collect()}
    assert got == {"n1": "R2", "k1": "R1", "t1": "UNKNOWN"}


def test_reports_of_counts_equal_reports_of_taps(spark):
    halte_rows = [{"uuid": None if i == 0 else f"u{i}", "src_order": i, "fare_int": [None, 0, 3500][i % 3],
                   "card_type_var": [None, "TapKa"][i % 2], "shelter_name_var": [None, "Halte A", "Halte B", "Halte A"][i % 4],
                   "gate_in_boo": [True, False, None][i % 5 % 3]} for i in range(40)]
    bus_rows = [{"uuid": f"u{i}", "src_order": i, "no_body_var": [None, "KLG4590", "ABC12"][i % 3]} for i in range(20)]
    h, b = _taps(spark, halte_rows, bus_rows)
    # Two assignments of one bus and day: each of its taps counts for both routes.
    assignments = spark.createDataFrame(
        [(dt.date(2026, 5, 1), "KLG-4590", "R1"), (dt.date(2026, 5, 1), "KLG-4590", "R2"), (dt.date(2026, 5, 1), None, "R1")],
        "tanggal_realisasi date, bus_body_no string, rute_realisasi string")
    routes = spark.createDataFrame([("R1", "One"), ("R2", "Two")], "route_code string, route_name string")
    shelters = spark.createDataFrame([("Halte A", "R2", "Two")], "shelter_name_var string, corridor_code string, corridor_name string")
    built = daily.build_reports(h, b, assignments, routes, shelters)
    taps = cleaning.customer_taps(h, b)
    routed = attribution.routed_taps(cleaning.customer_rows(h), cleaning.customer_rows(b), assignments, routes, shelters)
    assert sorted_rows(built["card_type"]) == sorted_rows(reports.report_card_type(taps))
    assert sorted_rows(built["fare"]) == sorted_rows(reports.report_fare(taps))
    assert sorted_rows(built["route"]) == sorted_rows(reports.report_route(routed))


def test_null_safe_anti_join_both_paths(spark):
    from faretap.operators.lookups import anti_join_null_safe

    left = spark.createDataFrame([(1, "a"), (2, None), (3, "b")], "id int, k string")
    plain = spark.createDataFrame([("a",)], "rk string")
    with_null = spark.createDataFrame([("a",), (None,)], "rk string")
    assert sorted(r[0] for r in anti_join_null_safe(left, plain, [("k", "rk")]).collect()) == [2, 3]
    assert sorted(r[0] for r in anti_join_null_safe(left, with_null, [("k", "rk")]).collect()) == [3]


def test_null_safe_left_join_both_paths(spark):
    from faretap.operators.lookups import left_join_null_safe

    left = spark.createDataFrame([(1, "a"), (2, None), (3, "b")], "id int, k string")
    plain = spark.createDataFrame([("a", "x")], "rk string, v string")
    with_null = spark.createDataFrame([("a", "x"), (None, "y")], "rk string, v string")
    got = sorted((r["id"], r["v"]) for r in left_join_null_safe(left, plain, [("k", "rk")]).collect())
    assert got == [(1, "x"), (2, None), (3, None)]
    got = sorted((r["id"], r["v"]) for r in left_join_null_safe(left, with_null, [("k", "rk")]).collect())
    assert got == [(1, "x"), (2, "y"), (3, None)]
