"""The cell-bucketed proximity join against a brute-force pair loop."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

from skysieve.operators.proximity import close_pairs, closest_per_pair
from skysieve.operators.screening import candidates_from_states

T0 = dt.datetime(2026, 3, 1)
SCHEMA = ("norad_id bigint, epoch_ts timestamp, x_km double, y_km double, z_km double, "
          "vx_km_s double, vy_km_s double, vz_km_s double")


def _states(seed=11, n_objects=40, n_times=4, box=120.0):
    """Made-up states packed in a small box, so many pairs fall near the radius and cell edges."""
    rng = random.Random(seed)
    rows = []
    for t in range(n_times):
        ts = T0 + dt.timedelta(minutes=t)
        for i in range(n_objects):
            x, y, z = (rng.uniform(-box, box) for _ in range(3))
            if i % 3 == 0:
                # Put some objects exactly on cell boundaries (multiples of 2r).
                x = 50.0 * rng.randint(-2, 2)
            rows.append((1000 + i, ts, 7000.0 + x, y, z, 0.0, 7.5, 0.0))
    # Odd rows: a NaN position and a null position never pair.
    rows.append((2000, T0, math.nan, 0.0, 0.0, None, None, None))
    rows.append((2001, T0, None, 0.0, 0.0, None, None, None))
    return rows


def _brute(rows, radius):
    by_time = {}
    for r in rows:
        by_time.setdefault(r[1], []).append(r)
    out = {}
    for ts, group in by_time.items():
        for a, b in itertools.combinations(group, 2):
            if None in (a[2], a[3], a[4], b[2], b[3], b[4]):
                continue
            d = math.dist(a[2:5], b[2:5])
            if d < radius:
                lo, hi = sorted((a[0], b[0]))
                out[(lo, hi, ts)] = d
    return out


def test_close_pairs_equal_brute_force(spark):
    rows = _states()
    got = {(r["id_A"], r["id_B"], r["epoch_ts"]): r["distance_km"]
           for r in close_pairs(spark.createDataFrame(rows, SCHEMA), 25.0).collect()}
    want = _brute(rows, 25.0)
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)
    assert len(want) > 10


def test_closest_per_pair_takes_earliest_time_on_ties(spark):
    pairs = spark.createDataFrame(
        [(1, 2, T0 + dt.timedelta(minutes=2), 3.0), (1, 2, T0 + dt.timedelta(minutes=1), 3.0),
         (1, 2, T0, 4.0)], "id_A bigint, id_B bigint, epoch_ts timestamp, distance_km double")
    row = closest_per_pair(pairs).first()
    assert row["epoch_ts"] == T0 + dt.timedelta(minutes=1) and row["distance_km"] == 3.0


def test_failed_objects_leave_every_pair(spark):
    rows = [(1, T0, 7000.0, 0.0, 0.0, 0.0, 7.5, 0.0), (2, T0, 7001.0, 0.0, 0.0, 0.0, 7.5, 0.0),
            (3, T0, 7002.0, 0.0, 0.0, 0.0, 7.5, 0.0),
            (3, T0 + dt.timedelta(minutes=1), math.nan, math.nan, math.nan, None, None, None)]
    got = {(r["id_A"], r["id_B"]) for r in candidates_from_states(
        spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {(1, 2)}


def _crowded_origin(seed=5, n_objects=60):
    """Made-up states: a dense cluster in the cell at the origin, where null and NaN rows land."""
    rng = random.Random(seed)
    rows = [(3000 + i, T0, rng.uniform(0, 3.0), rng.uniform(0, 3.0), rng.uniform(0, 3.0),
             0.0, 7.5, 0.0) for i in range(n_objects)]
    rows += [(3900, T0, math.nan, 1.0, 1.0, None, None, None),
             (3901, T0, None, None, None, None, None, None),
             (3902, T0, 1.0, math.nan, math.nan, None, None, None)]
    return rows


def test_crowded_cell_and_missing_positions_equal_brute_force(spark):
    rows = _crowded_origin()
    got = {(r["id_A"], r["id_B"], r["epoch_ts"]): r["distance_km"]
           for r in close_pairs(spark.createDataFrame(rows, SCHEMA), 25.0).collect()}
    want = {k: v for k, v in _brute(rows, 25.0).items() if not math.isnan(v)}
    assert got.keys() == want.keys()
    assert len(want) == 60 * 59 // 2
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_watched_object_pairs_equal_brute_force(spark):
    from skysieve.operators.proximity import pairs_with

    rows = _crowded_origin() + _states()
    watched = 3007
    got = {(r["other_id"], r["epoch_ts"]): r["distance_km"]
           for r in pairs_with(spark.createDataFrame(rows, SCHEMA), watched, 25.0).collect()}
    want = {(b if a == watched else a, ts): d for (a, b, ts), d in _brute(rows, 25.0).items()
            if watched in (a, b) and not math.isnan(d)}
    assert got.keys() == want.keys() and len(want) == 59
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)
