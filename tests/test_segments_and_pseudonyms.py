"""Rider segments and released taps; all rows are made up."""

import datetime as dt
import hashlib
import hmac
import random

import numpy as np

from faretap import jobs
from faretap.functions.pseudonyms import token
from faretap.operators.segments import rider_segments
from faretap.sinks.warehouse import Warehouse


def _assert_settled(rows, hours):
    profiles = {c: np.bincount(hours[c], minlength=24) / len(hours[c]) for c in rows}
    centres = [np.mean([profiles[c] for c in rows if rows[c][0] == s], axis=0) for s in range(5)]
    nearest = {c: min(np.linalg.norm(p - m) for m in centres) for c, p in profiles.items()}
    settled = sum(np.linalg.norm(profiles[c] - centres[rows[c][0]]) <= nearest[c] + 1e-6 for c in rows)
    assert settled >= 0.99 * len(rows)
    by_profile = {}
    for c in rows:
        assert by_profile.setdefault(tuple(profiles[c]), rows[c][0]) == rows[c][0]


def test_cards_are_nearest_to_their_own_segment(spark):
    rng = random.Random(5)
    hours = {f"c{i}": [rng.choice([(7, 8), (17, 18), (12, 13), (22,), (7, 17)][i % 5] + (rng.randrange(24),)) for _ in range(i % 9 + 1)]
             for i in range(600)}
    taps = [(c, dt.datetime(2026, 5, 1, h)) for c, hs in hours.items() for h in hs] + [(None, dt.datetime(2026, 5, 1)), ("x", None)]
    got = rider_segments(spark.createDataFrame(taps, "card_number_var string, waktu_transaksi timestamp_ntz")).collect()
    rows = {r.card_number_var: (r.segment, r.taps) for r in got}
    assert len(got) == len(rows) == 600 and {s for s, _ in rows.values()} == set(range(5))
    assert all(rows[c][1] == len(hours[c]) for c in rows)
    _assert_settled(rows, hours)


def test_few_profiles_and_no_taps(spark):
    schema = "card_number_var string, waktu_transaksi timestamp_ntz"
    taps = spark.createDataFrame([(f"c{i}", dt.datetime(2026, 5, 1, i % 3)) for i in range(9)], schema)
    got = {r.card_number_var: r.segment for r in rider_segments(taps).collect()}
    assert all((got[a] == got[b]) == (int(a[1]) % 3 == int(b[1]) % 3) for a in got for b in got)
    assert rider_segments(taps.limit(0)).count() == 0


def test_tokens_are_keyed_hashes(spark):
    values = ["0012", "12", " 12", "", None, "é"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    for secret in ("key", "k" * 100):
        got = [r[0] for r in df.select(token("v", secret, "card")).collect()]
        assert got == [v if v is None else hmac.new(secret.encode(), f"card:{v}".encode(), hashlib.sha256).hexdigest() for v in values]


def test_released_table_holds_no_card_number_or_id(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    warehouse = Warehouse.fresh(spark)
    first = jobs.pseudonymize_taps(spark, folder, "a made-up secret", warehouse)
    assert first.count() == jobs.dedup_keep_first(spark, folder).count()
    taps = jobs.cleaned_feed(spark, folder, "halte").select("src_order", "uuid", "card_number_var")
    raw = {v for r in taps.collect() for v in (r.uuid, r.card_number_var) if v}
    stored = spark.table(warehouse.table("released_taps")).where("feed = 'halte'").collect()
    assert not raw & {str(v) for r in stored for v in r}
    again = jobs.pseudonymize_taps(spark, folder, "a made-up secret").where("feed = 'halte'")
    assert {(r.src_order, r.card_token) for r in again.collect()} == {(r.src_order, r.card_token) for r in stored}
    cards = {r.src_order: r.card_number_var for r in taps.collect()}
    pairs = {(cards[r.src_order], r.card_token) for r in stored}
    assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})
