from faretap.sources import extracts

HALTE_HEADER = ("uuid,waktu_transaksi,shelter_name_var,terminal_name_var,card_number_var,card_type_var,"
                "balance_before_int,fare_int,balance_after_int,transcode_txt,gate_in_boo,p_latitude_flo,"
                "p_longitude_flo,status_var,free_service_boo,insert_on_dtm")
# Shuffled bus header with an extra column.
BUS_HEADER = ("source_system,no_body_var,uuid,waktu_transaksi,armada_id_var,card_number_var,card_type_var,"
              "balance_before_int,fare_int,balance_after_int,transcode_txt,gate_in_boo,p_latitude_flo,"
              "p_longitude_flo,status_var,free_service_boo,insert_on_dtm")


def _lines(spark):
    # made-up extract lines, deliberately dirty
    rows = [
        ("h.csv", 1, HALTE_HEADER + "\r"),
        ("h.csv", 2, 'u1,2026-05-01 08:00:00,"Pasar ""Kaget"", Barat",GT-1,0012,NA,100,3500,96500,TX1,True,-6.1,107.2,S,false,\r'),
        ("h.csv", 3, "u2,2026-05-01 09:00:00,Halte B,GT-2,0099,TapKa,100,3.5rb,96500,TX1,True,-6.1,107.2,S,False,x\r"),
        ("h.csv", 4, "u3,2026-05-01 09:00:00,Halte B,GT-2,0099,TapKa,100,3500,96500,TX1,maybe,-6.1,107.2,S,False,x\r"),
        ("h.csv", 5, "u4,2026-05-01 09:00:00,Halte B\r"),
        ("h.csv", 6, "\r"),
        ("b.csv", 1, BUS_HEADER),
        ("b.csv", 2, "SYS, klg 7 ,u9,2026-05-02 10:00:00,OP1,N/A,<NA>,,0,,TX2,TRUE,nan,,s,None,"),
        ("b.csv", 3, ""),
    ]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_scan_binds_by_name_and_sets_bad_lines_aside(spark):
    lines = _lines(spark)
    good = {(r["file_name"], r["line_no"]): r.asDict() for r in extracts.scan_extracts(lines).collect()}
    assert set(good) == {("h.csv", 2), ("b.csv", 2)}
    h = good[("h.csv", 2)]
    assert h["feed"] == "halte" and h["shelter_name_var"] == 'Pasar "Kaget", Barat'
    assert h["card_number_var"] == "0012" and h["card_type_var"] is None and h["fare_int"] == 3500
    assert h["free_service_boo"] is False and h["insert_on_dtm"] is None and h["armada_id_var"] is None
    b = good[("b.csv", 2)]
    assert b["feed"] == "bus" and b["no_body_var"] == " klg 7 " and b["uuid"] == "u9"
    assert b["card_number_var"] is None and b["balance_before_int"] is None and b["fare_int"] == 0
    assert b["gate_in_boo"] is True and b["p_latitude_flo"] is None and b["free_service_boo"] is None
    rejects = {(r[0], r[1]): r[2] for r in extracts.rejected_lines(lines).collect()}
    assert rejects == {("h.csv", 3): "bad_number", ("h.csv", 4): "bad_boolean", ("h.csv", 5): "field_count"}


def test_header_check(spark):
    got = {r["file_name"]: r.asDict() for r in extracts.header_check(_lines(spark)).collect()}
    assert got["h.csv"]["feed"] == "halte" and got["h.csv"]["in_order"] is True
    assert got["h.csv"]["missing_columns"] == [] and got["h.csv"]["extra_columns"] == []
    assert got["h.csv"]["data_lines"] == 4
    assert got["b.csv"]["feed"] == "bus" and got["b.csv"]["in_order"] is False
    assert got["b.csv"]["extra_columns"] == ["source_system"] and got["b.csv"]["data_lines"] == 1


def _brute_force(rows):
    """Plain-Python reading of extract lines with the csv module."""
    import csv
    import re

    from faretap.schemas import BUS_COLUMNS, HALTE_COLUMNS, NULL_TOKENS

    files = {}
    for f, n, line in rows:
        files.setdefault(f, []).append((n, line[:-1] if line.endswith("\r") else line))
    good, bad, checks = {}, {}, {}
    for f, lines in files.items():
        lines = [(n, t) for n, t in lines if t != ""]
        first = dict(lines)[1]
        header = next(csv.reader([first]))
        feed = "halte" if "shelter_name_var" in header else "bus"
        expected = HALTE_COLUMNS if feed == "halte" else BUS_COLUMNS
        plain = first.split(",")
        checks[f] = (feed, [c for c in plain if c in expected] == [c for c in expected if c in plain],
                     sorted(set(expected) - set(plain)), sorted(set(plain) - set(expected)),
                     sum(1 for n, _ in lines if n > 1))
        for n, t in lines:
            if n == 1:
                continue
            fields = [None if (x == "" or x in NULL_TOKENS) else x for x in next(csv.reader([t]))]
            if len(fields) != len(header):
                bad[(f, n)] = "field_count"
                continue
            rec = {c: (fields[header.index(c)] if c in header else None) for c in extracts.SCAN_COLUMNS}
            reason = None
            for c, kind in extracts.SCAN_TYPES.items():
                v = rec[c]
                if v is None or kind == "boolean":
                    continue
                if kind == "int":
                    ok = re.fullmatch(r"[+-]?[0-9]+", v) and -2**31 <= int(v) < 2**31
                    rec[c] = int(v) if ok else None
                else:
                    ok = re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", v)
                    rec[c] = float(v) if ok else None
                reason = reason or (None if ok else "bad_number")
            if reason is None:
                for c, kind in extracts.SCAN_TYPES.items():
                    if kind == "boolean" and rec[c] is not None:
                        if rec[c].lower() not in ("true", "false"):
                            reason = "bad_boolean"
                            break
                        rec[c] = rec[c].lower() == "true"
            if reason:
                bad[(f, n)] = reason
            else:
                good[(f, n)] = (feed,) + tuple(rec[c] for c in extracts.SCAN_COLUMNS)
    return good, bad, checks


def test_delivered_extracts_match_python_csv_reading(spark, data_dir):
    lines = spark.read.parquet(f"{data_dir}/sf0.1/feed_lines.parquet")
    good, bad, checks = _brute_force([tuple(r) for r in lines.collect()])
    assert {(r[0], r[1]): tuple(r[2:]) for r in extracts.scan_extracts(lines).collect()} == good
    assert {(r[0], r[1]): r[2] for r in extracts.rejected_lines(lines).collect()} == bad
    got = {r[0]: (r[1], r[2], list(r[3]), list(r[4]), r[5]) for r in extracts.header_check(lines).collect()}
    assert got == checks
