"""Column lists, table shapes and limits of the fare-card tap warehouse.

Column names are Indonesian because they are the names the warehouse and its
reports publish (tanggal = date, pelanggan = customer, tarif = fare,
halte = station/shelter, realisasi = actual bus-to-route assignment).
"""

from __future__ import annotations

# Feed position column: the order in which the feed delivered its records.
ORDER_COLUMN = "src_order"

# Columns shared by both tap feeds, before and after the feed-specific pair.
_LEADING = ["uuid", "waktu_transaksi"]
_TRAILING = [
    "card_number_var",
    "card_type_var",
    "balance_before_int",
    "fare_int",
    "balance_after_int",
    "transcode_txt",
    "gate_in_boo",
    "p_latitude_flo",
    "p_longitude_flo",
    "status_var",
    "free_service_boo",
    "insert_on_dtm",
]

# Raw column order of each feed as delivered (without the feed position).
HALTE_COLUMNS = _LEADING + ["shelter_name_var", "terminal_name_var"] + _TRAILING
BUS_COLUMNS = _LEADING + ["armada_id_var", "no_body_var"] + _TRAILING
FEED_COLUMNS = {"halte": HALTE_COLUMNS, "bus": BUS_COLUMNS}

# Types of the raw feed columns; anything not listed is text.
RAW_TYPES = {
    "src_order": "bigint",
    "line_no": "bigint",
    "visit_id": "bigint",
    "balance_before_int": "int",
    "fare_int": "int",
    "balance_after_int": "int",
    "gate_in_boo": "boolean",
    "p_latitude_flo": "double",
    "p_longitude_flo": "double",
    "free_service_boo": "boolean",
}

INTEGER_COLUMNS = ["balance_before_int", "fare_int", "balance_after_int"]
DECIMAL_COLUMNS = ["p_latitude_flo", "p_longitude_flo"]
BOOLEAN_COLUMNS = ["gate_in_boo", "free_service_boo"]
TIME_COLUMNS = ["waktu_transaksi", "insert_on_dtm"]

# Stored fact tables: the raw columns in feed order plus derived flags.
HALTE_FACT_COLUMNS = HALTE_COLUMNS + ["is_pelanggan"]
BUS_FACT_COLUMNS = BUS_COLUMNS + ["is_pelanggan", "no_body_var_std"]

# Declared text lengths of the warehouse columns, in characters.
HALTE_LENGTHS = {
    "uuid": 100,
    "shelter_name_var": 100,
    "terminal_name_var": 100,
    "card_number_var": 50,
    "card_type_var": 50,
    "transcode_txt": 50,
    "status_var": 10,
}
BUS_LENGTHS = {
    "uuid": 100,
    "armada_id_var": 50,
    "no_body_var": 50,
    "card_number_var": 50,
    "card_type_var": 50,
    "transcode_txt": 50,
    "status_var": 10,
    "no_body_var_std": 10,
}
FACT_LENGTHS = {"halte": HALTE_LENGTHS, "bus": BUS_LENGTHS}

HALTE_FACT_TABLE = "dummy_transaksi_halte"
BUS_FACT_TABLE = "dummy_transaksi_bus"
FACT_TABLES = {"halte": HALTE_FACT_TABLE, "bus": BUS_FACT_TABLE}


def _fact_type(name: str, lengths: dict[str, int]) -> str:
    if name in lengths:
        return f"VARCHAR({lengths[name]})"
    if name in TIME_COLUMNS:
        return "TIMESTAMP_NTZ"
    if name == "is_pelanggan":
        return "BOOLEAN"
    return RAW_TYPES.get(name, "string").upper()


def fact_ddl(feed: str) -> str:
    """Column list of a fact table, with the declared text lengths."""
    columns = HALTE_FACT_COLUMNS if feed == "halte" else BUS_FACT_COLUMNS
    lengths = FACT_LENGTHS[feed]
    return ", ".join(f"{c} {_fact_type(c, lengths)}" for c in columns)


def raw_feed_schema(feed: str) -> str:
    """DDL of a raw tap feed as delivered, feed position first."""
    cols = [ORDER_COLUMN] + FEED_COLUMNS[feed]
    return ", ".join(f"{c} {RAW_TYPES.get(c, 'string')}" for c in cols)


# Lookups and their columns, in the order inputs are resolved.
LOOKUP_COLUMNS = {
    "routes": ["route_code", "route_name"],
    "shelter_corridor": ["shelter_name_var", "corridor_code", "corridor_name"],
    "realisasi_bus": ["tanggal_realisasi", "bus_body_no", "rute_realisasi"],
}
INPUT_COLUMNS = {
    **LOOKUP_COLUMNS,
    "transaksi_halte": [ORDER_COLUMN] + HALTE_COLUMNS,
    "transaksi_bus": [ORDER_COLUMN] + BUS_COLUMNS,
    "feed_lines": ["file_name", "line_no", "line"],
    "bus_stop_visits": ["visit_id", "arrived_at", "bus_body_no", "stop_name"],
}
INPUT_NAMES = ["routes", "shelter_corridor", "realisasi_bus", "transaksi_halte", "transaksi_bus"]
FEED_INPUTS = {"halte": "transaksi_halte", "bus": "transaksi_bus"}

# Reports: grouping keys, in sort order, and the two measures.
MEASURES = ["jumlah_pelanggan", "total_amount"]
REPORT_KEYS = {
    "card_type": ["tanggal", "card_type_var", "gate_in_boo"],
    "route": ["tanggal", "route_code", "route_name", "gate_in_boo"],
    "fare": ["tanggal", "tarif", "gate_in_boo"],
}
REPORT_TABLES = {name: f"report_{name}" for name in REPORT_KEYS}
REPORT_TYPES = {
    "tanggal": "date",
    "card_type_var": "string",
    "route_code": "string",
    "route_name": "string",
    "tarif": "int",
    "gate_in_boo": "boolean",
    "jumlah_pelanggan": "bigint",
    "total_amount": "bigint",
}


def report_columns(name: str) -> list[str]:
    return REPORT_KEYS[name] + MEASURES


def report_ddl(name: str) -> str:
    return ", ".join(f"{c} {REPORT_TYPES[c]}" for c in report_columns(name))


UNKNOWN_ROUTE = "UNKNOWN"

# Text that the delivered CSV extracts use for a missing value (the pandas
# default NA spellings), besides the empty field.
NULL_TOKENS = [
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]
