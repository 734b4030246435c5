"""Small builders of raw tap rows for tests; every value is made up."""

from faretap.schemas import raw_feed_schema

HALTE_DEFAULTS = dict(
    uuid=None, waktu_transaksi="2026-05-01 08:00:00", shelter_name_var="Halte A", terminal_name_var="GT-1",
    card_number_var="0012000000000001", card_type_var="CityCard", balance_before_int=10000, fare_int=3500,
    balance_after_int=6500, transcode_txt="TX01", gate_in_boo=True, p_latitude_flo=-6.7, p_longitude_flo=107.6,
    status_var="S", free_service_boo=False, insert_on_dtm="2026-05-01 08:01:00.000001",
)
BUS_DEFAULTS = {
    **{k: v for k, v in HALTE_DEFAULTS.items() if k not in ("shelter_name_var", "terminal_name_var")},
    "armada_id_var": "OP01",
    "no_body_var": "KLG4590",
}
HALTE_ORDER = [f.split(" ")[0] for f in raw_feed_schema("halte").split(", ")]
BUS_ORDER = [f.split(" ")[0] for f in raw_feed_schema("bus").split(", ")]


def feed_df(spark, feed, rows):
    """Raw feed rows; each row is a dict of overrides, with src_order given."""
    base = HALTE_DEFAULTS if feed == "halte" else BUS_DEFAULTS
    order = HALTE_ORDER if feed == "halte" else BUS_ORDER
    data = [tuple({**base, **r}.get(c) for c in order) for r in rows]
    return spark.createDataFrame(data, raw_feed_schema(feed))


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)
