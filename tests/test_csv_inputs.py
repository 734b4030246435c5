import os

from faretap import jobs
from faretap.plans.daily import run_daily_etl
from faretap.sinks.warehouse import Warehouse
from faretap.sources.csv_files import numbered_lines, read_feed_csv
from faretap.sources.tables import read_input
from tests.helpers import sorted_rows
from faretap.streaming.csv_ingest import RAW_TABLE, start_extract_ingest

HEADER_A = ("uuid,waktu_transaksi,shelter_name_var,terminal_name_var,card_number_var,card_type_var,"
            "balance_before_int,fare_int,balance_after_int,transcode_txt,gate_in_boo,p_latitude_flo,"
            "p_longitude_flo,status_var,free_service_boo,insert_on_dtm")
HEADER_B = ("shelter_name_var,uuid,waktu_transaksi,terminal_name_var,card_number_var,card_type_var,"
            "balance_before_int,fare_int,balance_after_int,transcode_txt,gate_in_boo,p_latitude_flo,"
            "p_longitude_flo,status_var,free_service_boo,insert_on_dtm,source_system")


def test_feed_files_bind_each_header_by_name(spark, scratch):
    folder = os.path.join(scratch, "transaksi_halte.csv")
    os.makedirs(folder)
    # made-up delivered extracts: CRLF in one file, a reordered header with an
    # extra column in the other, a quoted name with a comma and a bad line
    with open(os.path.join(folder, "a.csv"), "w", newline="") as fh:
        fh.write(HEADER_A + "\r\n")
        fh.write('u1,2026-05-01 08:00:00,"Halte, Barat",GT1,0012,CityCard,100,3500,96500,TX1,True,-6.1,107.2,S,False,\r\n')
        fh.write("u2,2026-05-01 09:00:00,Halte B,GT2,0013,TapKa,100,3.5rb,96500,TX1,True,-6.1,107.2,S,False,\r\n")
    with open(os.path.join(folder, "b.csv"), "w", newline="") as fh:
        fh.write(HEADER_B + "\n")
        fh.write("Halte C,u1,2026-05-02 10:00:00,GT3,0014,NA,200,2000,198000,TX2,false,,,s,,NULL,SYS\n")
    df = read_input(spark, scratch, "transaksi_halte", fmt="csv")
    rows = sorted_rows(df.select("src_order", "uuid", "shelter_name_var", "card_number_var", "card_type_var", "fare_int"))
    assert rows == [
        ((1 << 32) + 2, "u1", "Halte, Barat", "0012", "CityCard", 3500),
        ((2 << 32) + 2, "u1", "Halte C", "0014", None, 2000),
    ]
    kept = jobs.cleaning.clean_feed(df, "halte").select("shelter_name_var").collect()
    assert [r[0] for r in kept] == ["Halte, Barat"]


def test_line_numbers_survive_many_splits(spark, scratch):
    path = os.path.join(scratch, "big.txt")
    with open(path, "w") as fh:
        for i in range(1, 20001):
            fh.write(f"line {i}\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        rows = numbered_lines(spark, path).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == 20000
    assert all(r["line"] == f"line {r['line_no']}" for r in rows)


def test_daily_refresh_from_csv_equals_parquet(spark, data_dir, scratch):
    sf = f"{data_dir}/sf0.001"
    src = os.path.join(scratch, "csv")
    for t in ["transaksi_halte", "transaksi_bus", "realisasi_bus", "routes", "shelter_corridor"]:
        (spark.read.parquet(f"{sf}/{t}.parquet").write.option("header", True).option("escape", '"')
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .csv(f"{src}/{t}.csv"))
    w_csv, w_pq = Warehouse.fresh(spark, "t"), Warehouse.fresh(spark, "t")
    a = sorted_rows(run_daily_etl(spark, src, w_csv, None, fmt="csv"))
    b = sorted_rows(run_daily_etl(spark, sf, w_pq, None))
    assert a == b
    for name in ("card_type", "route", "fare"):
        assert sorted_rows(w_csv.report(name)) == sorted_rows(w_pq.report(name))


def test_files_of_one_name_and_names_with_spaces(spark, scratch):
    for folder in ("north", "south"):
        os.makedirs(os.path.join(scratch, "two", folder))
        with open(os.path.join(scratch, "two", folder, "tap 1+1.csv"), "w") as fh:
            fh.write(f"{HEADER_A}\n{folder},2026-05-01 08:00:00,A,G,1,TapKa,1,1,1,T,True,1.0,1.0,S,False,\n")
    pattern = os.path.join(scratch, "two", "*", "*.csv")
    rows = read_feed_csv(spark, pattern, "transaksi_halte").collect()
    assert {(r.uuid, r.src_order) for r in rows} == {("north", (1 << 32) + 2), ("south", (2 << 32) + 2)} and len(rows) == 2
    assert {r.file_name for r in numbered_lines(spark, pattern).collect()} == {"tap 1+1.csv"}
