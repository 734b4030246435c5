"""Hard negatives against a brute-force search; all vectors are made up."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from faretap.llm import negatives
from faretap.llm.negatives import Vectors, mine_negatives, with_angles

SCHEMA = "vec_id long, label int, embedding array<float>"


def brute_force(rows, every, n_positives=5, n_negatives=10):
    kept = {}
    for vec_id, label, vector in rows:
        if None not in (vec_id, label, vector) and all(x is not None and math.isfinite(x) for x in vector):
            kept[vec_id] = (label, [math.floor(256 * float(np.float32(x))) for x in vector])
    out = []
    for anchor, (label, vector) in kept.items():
        if anchor % every:
            continue
        ranked = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, (other, v) in kept.items() if i != anchor)
        for minus, positive, _ in [r for r in ranked if r[2] == label][:n_positives]:
            fits = [(-s, i) for s, i, other in ranked if other != label and 30 * -minus <= 100 * -s <= 90 * -minus]
            out += [(anchor, positive, k, i, -minus, s) for k, (s, i) in enumerate(fits[:n_negatives], start=1)]
    return sorted(out)


def made_up_rows(seed, n=400, dims=6):
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(dims)] for _ in range(5)]
    rows = []
    for i in range(n):
        centre = rng.choice(centres)
        rows.append((i, rng.randrange(3), [c + rng.gauss(0, 0.3) for c in centre]))
    same = [0.5] * dims
    rows += [(n + i, i % 3, same) for i in range(60)]
    rows += [(n + 60, None, same), (n + 61, 1, None), (n + 62, 1, [None, 1.0]), (n + 63, 1, [math.nan] * dims),
             (n + 64, 1, [math.inf] * dims), (None, 1, same), (n + 65, 1, [0.0] * dims), (n + 66, 2, []), (n + 70, 2, [1.0, 2.0])]
    return rows


def test_negatives_equal_brute_force(spark):
    for seed, block in ((1, 10_000), (2, 7)):
        rows = made_up_rows(seed)
        table = spark.createDataFrame([*rows, rows[3], rows[10]], SCHEMA)
        got = mine_negatives(table, F.col("vec_id") % 10 == 0, block_anchors=block)
        assert sorted(tuple(r) for r in got.collect()) == brute_force(rows, 10)


def test_score_ranges_hold_and_rule_out_far_chunks(spark):
    rows, width = with_angles(spark.createDataFrame(made_up_rows(3, 2000), SCHEMA))
    every = Vectors(rows.toArrow(), width)
    ruled_out = 0
    for start in range(0, len(every.id), 32):
        chunk = every.part(slice(start, start + 32))
        low, high = every.score_range(chunk)
        scores = every.scores(chunk)
        assert (low <= scores.min(axis=1)).all() and (high >= scores.max(axis=1)).all()
        ruled_out += np.count_nonzero(high < 0)
    assert ruled_out > len(every.id)


def test_large_components_are_exact_and_empty_tables_work(spark):
    rows = [(0, 1, [1e5, 3.0]), (1, 1, [1e5, 5.0]), (2, 2, [5e4, 7.0]), (3, 2, [4e4, -9.0])]
    table = spark.createDataFrame(rows, SCHEMA)
    got = mine_negatives(table, F.col("vec_id") % 2 == 0)
    assert sorted(tuple(r) for r in got.collect()) == brute_force(rows, 2)
    assert mine_negatives(table.limit(0), F.col("vec_id") == 0).count() == 0
    assert mine_negatives(table, F.col("vec_id") < 0).count() == 0
    assert negatives.EXACT == 2**53
