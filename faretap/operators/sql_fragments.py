"""Plain-SQL statements of the cleaning rules, used to cross-check the jobs.

Each job that has an exact answer states it once more here in portable SQL
(the dialect of DuckDB, which reads the same Parquet tables). The tests run
these statements over small tables and compare them with the Spark jobs. The
fragments below are the shared building blocks: cleaned feeds, parsed times,
standard body numbers and parsed assignment days.
"""

from __future__ import annotations

_TIME_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"


def parse_time_sql(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, '{_TIME_RE}') THEN TRY_CAST({col} AS TIMESTAMP) END"


def customer_sql(col: str = "status_var") -> str:
    return f"coalesce(upper({col}) = 'S', false)"


_WS = r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\pZ]"


def body_number_sql(col: str) -> str:
    """Standard body number of a text column."""
    s = f"regexp_replace(upper({col}), '^{_WS}+|{_WS}+$', '', 'g')"
    cleaned = f"regexp_replace({s}, '[^A-Z0-9\\s\\x{{0B}}\\x{{1C}}-\\x{{1F}}\\x{{85}}\\pZ]', '', 'g')"
    pat = f"([A-Z]+){_WS}*([0-9]+)"
    letters = f"regexp_extract({cleaned}, '{pat}', 1)"
    digits = f"regexp_extract({cleaned}, '{pat}', 2)"
    padded = f"CASE WHEN length({digits}) >= 3 THEN {digits} ELSE lpad({digits}, 3, '0') END"
    return (
        f"CASE WHEN {col} IS NULL THEN NULL "
        f"WHEN regexp_matches({cleaned}, '{pat}') THEN {letters} || '-' || {padded} "
        f"ELSE {s} END"
    )


def service_day_sql(col: str) -> str:
    return f"CAST(strptime({col}, '%m/%d/%Y') AS DATE)"


KEPT_FEEDS_SQL = f"""
halte_kept AS (
  SELECT *, {customer_sql()} AS is_pelanggan,
         {parse_time_sql('waktu_transaksi')} AS waktu_ts,
         {parse_time_sql('insert_on_dtm')} AS insert_ts,
         CAST({parse_time_sql('waktu_transaksi')} AS DATE) AS tanggal
  FROM transaksi_halte
  QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY src_order) = 1
),
bus_kept AS (
  SELECT *, {customer_sql()} AS is_pelanggan,
         {parse_time_sql('waktu_transaksi')} AS waktu_ts,
         {parse_time_sql('insert_on_dtm')} AS insert_ts,
         CAST({parse_time_sql('waktu_transaksi')} AS DATE) AS tanggal,
         {body_number_sql('no_body_var')} AS no_body_var_std
  FROM transaksi_bus
  QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY src_order) = 1
),
taps AS (
  SELECT 'halte' AS feed, src_order, uuid, tanggal, card_type_var, fare_int, gate_in_boo
  FROM halte_kept WHERE is_pelanggan
  UNION ALL
  SELECT 'bus', src_order, uuid, tanggal, card_type_var, fare_int, gate_in_boo
  FROM bus_kept WHERE is_pelanggan
)"""


def routed_sql(standardize: bool = False) -> str:
    """CTE ``routed``: route-attributed customer taps of both feeds."""
    bus_key = body_number_sql("bus_body_no") if standardize else "bus_body_no"
    return f"""
assign AS (
  SELECT {service_day_sql('tanggal_realisasi')} AS day, {bus_key} AS bus, rute_realisasi
  FROM realisasi_bus
),
routed AS (
  SELECT b.tanggal, coalesce(r.route_code, 'UNKNOWN') AS route_code,
         coalesce(r.route_name, 'UNKNOWN') AS route_name, b.gate_in_boo, b.fare_int, b.uuid,
         b.card_number_var
  FROM (SELECT * FROM bus_kept WHERE is_pelanggan) b
  LEFT JOIN assign a ON a.day IS NOT DISTINCT FROM b.tanggal
                    AND a.bus IS NOT DISTINCT FROM b.no_body_var_std
  LEFT JOIN routes r ON r.route_code IS NOT DISTINCT FROM a.rute_realisasi
  UNION ALL
  SELECT h.tanggal, coalesce(r.route_code, 'UNKNOWN'), coalesce(r.route_name, 'UNKNOWN'),
         h.gate_in_boo, h.fare_int, h.uuid, h.card_number_var
  FROM (SELECT * FROM halte_kept WHERE is_pelanggan) h
  LEFT JOIN shelter_corridor s ON s.shelter_name_var IS NOT DISTINCT FROM h.shelter_name_var
  LEFT JOIN routes r ON r.route_code IS NOT DISTINCT FROM CAST(s.corridor_code AS VARCHAR)
)"""


def measure_sql(source: str, keys: list[str], key_exprs: dict[str, str] | None = None) -> str:
    exprs = key_exprs or {}
    sel = ", ".join(f"{exprs.get(k, k)} AS {k}" for k in keys)
    nn = " AND ".join(f"{exprs.get(k, k)} IS NOT NULL" for k in keys)
    grp = ", ".join(str(i + 1) for i in range(len(keys)))
    return (
        f"SELECT {sel}, CAST(count(uuid) AS BIGINT) AS jumlah_pelanggan, "
        f"CAST(coalesce(sum(fare_int), 0) AS BIGINT) AS total_amount "
        f"FROM {source} WHERE {nn} GROUP BY {grp} ORDER BY {grp}"
    )
