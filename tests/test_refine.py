"""One-second refinement from interpolated states against the exact closest approach."""

from __future__ import annotations

import datetime as dt
import math

from skysieve.functions.time import UNIX_EPOCH_JD
from skysieve.operators.refine import refine_from_states

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
SCHEMA = ("norad_id bigint, epoch_ts timestamp, x_km double, y_km double, z_km double, "
          "vx_km_s double, vy_km_s double, vz_km_s double")


def _linear(norad, p0, v, minutes):
    """Made-up straight-line motion sampled every minute (Hermite interpolation is exact on it)."""
    rows = []
    for m in minutes:
        t = 60.0 * m
        rows.append((norad, (T0 + dt.timedelta(minutes=m)).replace(tzinfo=None),
                     p0[0] + v[0] * t, p0[1] + v[1] * t, p0[2] + v[2] * t, *v))
    return rows


def test_refinement_finds_exact_closest_second(spark):
    minutes = range(0, 10)
    # A crosses B's path; closest approach at t = 250 s with a 0.6 km miss.
    a = _linear(1, (7000.0 - 7.5 * 250, 0.0, 0.0), (7.5, 0.0, 0.0), minutes)
    b = _linear(2, (7000.0, 0.6 - 0.0 * 250, -7.5 * 250), (0.0, 0.0, 7.5), minutes)
    states = spark.createDataFrame(a + b, SCHEMA)
    approx = (T0 + dt.timedelta(minutes=4)).replace(tzinfo=None)
    candidates = spark.createDataFrame([(1, 2, approx)], "id_A bigint, id_B bigint, approx_tca_ts timestamp")
    row = refine_from_states(candidates, states).first()
    tca_s = (row["tca_jd"] - UNIX_EPOCH_JD) * 86400 - T0.timestamp()
    assert abs(tca_s - 250.0) < 1e-3
    assert abs(row["miss_distance_km"] - 0.6) < 1e-6
    assert abs(row["relative_velocity_km_s"] - math.hypot(7.5, 7.5)) < 1e-9


def test_missing_states_skip_fine_times_and_gate_drops_far_pairs(spark):
    a = _linear(1, (7000.0, 0.0, 0.0), (0.0, 7.5, 0.0), range(0, 10))
    b = _linear(2, (7000.0, 20.0, 0.0), (0.0, 7.5, 0.0), range(0, 10))
    states = spark.createDataFrame(a + b, SCHEMA)
    approx = (T0 + dt.timedelta(minutes=4)).replace(tzinfo=None)
    candidates = spark.createDataFrame([(1, 2, approx)], "id_A bigint, id_B bigint, approx_tca_ts timestamp")
    assert refine_from_states(candidates, states).count() == 0
    lone = spark.createDataFrame([(1, 3, approx)], "id_A bigint, id_B bigint, approx_tca_ts timestamp")
    assert refine_from_states(lone, states).count() == 0


def test_needed_states_are_enough(spark):
    from skysieve.operators.refine import needed_states

    a = _linear(1, (7000.0 - 7.5 * 250, 0.0, 0.0), (7.5, 0.0, 0.0), range(0, 20))
    b = _linear(2, (7000.0, 0.6, -7.5 * 250), (0.0, 0.0, 7.5), range(0, 20))
    states = spark.createDataFrame(a + b, SCHEMA)
    approx = (T0 + dt.timedelta(minutes=4)).replace(tzinfo=None)
    candidates = spark.createDataFrame([(1, 2, approx)], "id_A bigint, id_B bigint, approx_tca_ts timestamp")
    few = states.join(needed_states(candidates), ["norad_id", "epoch_ts"], "left_semi")
    assert few.count() == 10  # five per object
    assert refine_from_states(candidates, few).collect() == refine_from_states(candidates, states).collect()
