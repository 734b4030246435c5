"""Route attribution of customer taps.

On-board taps take the route their bus ran that day, from the daily
assignments and the route master. Station taps take the route of their
shelter's corridor, from the shelter lookup and the route master. A tap that
finds no route, or whose route is missing from the master, reports as
UNKNOWN; route code and name are filled each on its own.

The lookups are joined to each other first (they are small), so each feed is
joined once. Repeated assignments for one bus and day are kept on purpose:
each assignment row yields its own tap row, exactly as a plain left join does.

Broadcasts: the route master and the shelter lookup are fixed-size tables;
each is counted once (bounded) and broadcast only under the limit. The
assignments grow with the fleet, so their join carries no hint: Spark
broadcasts it when its statistics, or at run time its measured shuffle size,
fall under the broadcast threshold, and otherwise runs a sort-merge join whose
skewed keys (a very busy bus, or null body numbers) adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faretap.functions import standardize_body_number
from faretap.operators.lookups import checked_broadcast, has_null_key, is_bounded, left_join_null_safe, null_safe_equal
from faretap.operators.sql_fragments import KEPT_FEEDS_SQL, routed_sql, service_day_sql
from faretap.schemas import MEASURES, UNKNOWN_ROUTE


def _fill_unknown(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "route_code": F.coalesce("route_code", F.lit(UNKNOWN_ROUTE)),
            "route_name": F.coalesce("route_name", F.lit(UNKNOWN_ROUTE)),
        }
    )


def assignment_routes(
    assignments: DataFrame, routes: DataFrame, standardize_assignments: bool = False
) -> DataFrame:
    """(service day, bus key, route code, route name) per assignment row.

    ``assignments`` has parsed service days. By default the raw body number is
    the bus key; with ``standardize_assignments`` it is standardised too, so
    raw spellings on the assignment side can match the taps. ``routes`` should
    already carry its broadcast decision (see :func:`checked_broadcast`).
    """
    body = F.col("bus_body_no")
    key = standardize_body_number(body) if standardize_assignments else body
    a = assignments.select(
        F.col("tanggal_realisasi").alias("_day"),
        key.alias("_bus"),
        F.col("rute_realisasi").alias("_route"),
    )
    r = routes.select("route_code", "route_name")
    return a.join(r, null_safe_equal(a["_route"], r["route_code"]), "left").select(
        "_day", "_bus", "route_code", "route_name"
    )


def attribute_bus(
    bus_customers: DataFrame,
    assignments: DataFrame,
    routes: DataFrame,
    standardize_assignments: bool = False,
) -> DataFrame:
    """Customer bus taps (with ``tanggal`` and ``no_body_var_std``) joined to
    the route their bus ran that day; unmatched taps get UNKNOWN.

    A null key matches only a null key.
    """
    lookup = assignment_routes(assignments, routes, standardize_assignments)
    # A standardised body number is null exactly when the raw one is, so the
    # raw assignment columns tell whether the lookup has a null key.
    null_keys = has_null_key(assignments, ["tanggal_realisasi", "bus_body_no"])
    joined = left_join_null_safe(bus_customers, lookup, [("tanggal", "_day"), ("no_body_var_std", "_bus")], null_keys)
    return _fill_unknown(joined.drop("_day", "_bus"))


def shelter_routes(shelter_corridor: DataFrame, routes: DataFrame) -> DataFrame:
    """(shelter name, route code, route name) per shelter, corridor codes
    compared with route codes as text."""
    s = shelter_corridor.select(
        F.col("shelter_name_var").alias("_shelter"),
        F.col("corridor_code").cast("string").alias("_corridor"),
    )
    r = routes.select(F.col("route_code").cast("string"), "route_name")
    return s.join(r, null_safe_equal(s["_corridor"], r["route_code"]), "left").select(
        "_shelter", "route_code", "route_name"
    )


def attribute_halte(
    halte_customers: DataFrame, shelter_corridor: DataFrame, routes: DataFrame
) -> DataFrame:
    """Customer station taps joined to their shelter's corridor route by exact
    shelter name; unmatched taps get UNKNOWN. The shelter lookup is checked
    and broadcast here; pass ``routes`` already checked."""
    lookup = shelter_routes(shelter_corridor, routes)
    if is_bounded(shelter_corridor):
        lookup = F.broadcast(lookup)
    joined = halte_customers.join(
        lookup,
        null_safe_equal(halte_customers["shelter_name_var"], lookup["_shelter"]),
        "left",
    ).drop("_shelter")
    return _fill_unknown(joined)


ROUTED_SHAPE = ["tanggal", "route_code", "route_name", "gate_in_boo", "fare_int", "uuid"]
# The same for taps counted by :func:`faretap.operators.reports.count_taps`.
ROUTED_COUNTS_SHAPE = ["tanggal", "route_code", "route_name", "gate_in_boo", *MEASURES]


def routed_taps(
    halte_customers: DataFrame,
    bus_customers: DataFrame,
    assignments: DataFrame,
    routes: DataFrame,
    shelter_corridor: DataFrame,
    standardize_assignments: bool = False,
    extra: list[str] | None = None,
    shape: list[str] = ROUTED_SHAPE,
) -> DataFrame:
    """Union of route-attributed bus and station customer taps, or of their counts,
    with the columns ``shape`` and ``extra``."""
    cols = shape + (extra or [])
    routes = checked_broadcast(routes)
    bus = attribute_bus(bus_customers, assignments, routes, standardize_assignments)
    halte = attribute_halte(halte_customers, shelter_corridor, routes)
    return bus.select(*cols).unionByName(halte.select(*cols))


# ---------------------------------------------------------------- SQL statements of the attribution

ATTRIBUTE_BUS_ROUTES_SQL = f"""WITH {KEPT_FEEDS_SQL},
assign AS (
  SELECT {service_day_sql('tanggal_realisasi')} AS day, bus_body_no AS bus, rute_realisasi
  FROM realisasi_bus
)
SELECT b.src_order, b.tanggal, b.no_body_var_std,
       coalesce(r.route_code, 'UNKNOWN') AS route_code, coalesce(r.route_name, 'UNKNOWN') AS route_name
FROM (SELECT * FROM bus_kept WHERE is_pelanggan) b
LEFT JOIN assign a ON a.day IS NOT DISTINCT FROM b.tanggal AND a.bus IS NOT DISTINCT FROM b.no_body_var_std
LEFT JOIN routes r ON r.route_code IS NOT DISTINCT FROM a.rute_realisasi"""

ATTRIBUTE_HALTE_ROUTES_SQL = f"""WITH {KEPT_FEEDS_SQL}
SELECT h.src_order, h.shelter_name_var,
       coalesce(r.route_code, 'UNKNOWN') AS route_code, coalesce(r.route_name, 'UNKNOWN') AS route_name
FROM (SELECT * FROM halte_kept WHERE is_pelanggan) h
LEFT JOIN shelter_corridor s ON s.shelter_name_var IS NOT DISTINCT FROM h.shelter_name_var
LEFT JOIN routes r ON r.route_code IS NOT DISTINCT FROM CAST(s.corridor_code AS VARCHAR)"""

JOIN_BUS_ASSIGNMENT_SQL = f"""WITH {KEPT_FEEDS_SQL},
assign AS (
  SELECT {service_day_sql('tanggal_realisasi')} AS day, bus_body_no AS bus, rute_realisasi
  FROM realisasi_bus
)
SELECT b.src_order, b.tanggal, b.no_body_var_std, a.rute_realisasi
FROM (SELECT * FROM bus_kept WHERE is_pelanggan) b
LEFT JOIN assign a ON a.day IS NOT DISTINCT FROM b.tanggal AND a.bus IS NOT DISTINCT FROM b.no_body_var_std"""

JOIN_HALTE_CORRIDOR_SQL = f"""WITH {KEPT_FEEDS_SQL}
SELECT h.src_order, h.shelter_name_var, CAST(s.corridor_code AS VARCHAR) AS route_code_shelter
FROM (SELECT * FROM halte_kept WHERE is_pelanggan) h
LEFT JOIN shelter_corridor s ON s.shelter_name_var IS NOT DISTINCT FROM h.shelter_name_var"""

RENAME_COLUMNS_SQL = f"""WITH {KEPT_FEEDS_SQL}
SELECT h.src_order, CAST(s.corridor_code AS VARCHAR) AS route_code_shelter, h.fare_int AS tarif
FROM (SELECT * FROM halte_kept WHERE is_pelanggan) h
LEFT JOIN shelter_corridor s ON s.shelter_name_var IS NOT DISTINCT FROM h.shelter_name_var"""

FILL_UNKNOWN_ROUTE_SQL = f"""WITH {KEPT_FEEDS_SQL}, {routed_sql()}
SELECT tanggal, route_code, route_name, gate_in_boo, fare_int, uuid FROM routed"""

ALIGN_ROUTE_KEYS_SQL = f"""WITH {KEPT_FEEDS_SQL}
SELECT h.src_order, CAST(s.corridor_code AS VARCHAR) AS route_code_shelter, r.route_code
FROM (SELECT * FROM halte_kept WHERE is_pelanggan) h
LEFT JOIN shelter_corridor s ON s.shelter_name_var IS NOT DISTINCT FROM h.shelter_name_var
LEFT JOIN routes r ON r.route_code IS NOT DISTINCT FROM CAST(s.corridor_code AS VARCHAR)"""
