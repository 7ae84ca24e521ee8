"""Closest approaches between samples against tracks evaluated every tenth of a second."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from skysieve.operators import continuous, states as st
from skysieve.operators.screening import candidates_from_states

START = pd.Timestamp("2026-03-01T05:55:00Z")  # crosses the border of a block


def orbit(radius: float, tilt: float, turn: float, phase: float, t: np.ndarray) -> np.ndarray:
    """Position and velocity on a circle at ``t`` seconds: (times, 6)."""
    w = np.sqrt(398600.8 / radius**3)
    u = phase + w * t
    x, y = np.cos(u), np.sin(u)
    vx, vy = -np.sin(u) * w, np.cos(u) * w
    rows = [(np.cos(turn) * a - np.sin(turn) * np.cos(tilt) * b, np.sin(turn) * a + np.cos(turn) * np.cos(tilt) * b,
             np.sin(tilt) * b) for a, b in ((x, y), (vx, vy))]
    return radius * np.stack([c for row in rows for c in row], axis=1)


def hermite(t: np.ndarray, at: np.ndarray, rows: np.ndarray, max_gap: float) -> np.ndarray:
    """Interpolated positions, NaN where the track has a gap."""
    k = np.clip(np.searchsorted(at, t, "right") - 1, 0, len(at) - 2)
    h = at[k + 1] - at[k]
    s = ((t - at[k]) / h)[:, None]
    p0, v0, p1, v1 = rows[k, :3], rows[k, 3:], rows[k + 1, :3], rows[k + 1, 3:]
    out = ((2 * s**3 - 3 * s**2 + 1) * p0 + (s**3 - 2 * s**2 + s) * h[:, None] * v0
           + (3 * s**2 - 2 * s**3) * p1 + (s**3 - s**2) * h[:, None] * v1)
    return np.where(((h <= max_gap) & (s[:, 0] >= 0) & (s[:, 0] <= 1))[:, None], out, np.nan)


@pytest.fixture(scope="module")
def made_up_tracks():
    """Objects that cross at up to 15 km/s, sampled at their own times, some with gaps."""
    rng = np.random.default_rng(5)
    tracks = {}
    for i in range(60):
        meet = rng.uniform(30, 870)  # all pass near one point, at different times for most
        radius, tilt = 7000 + rng.uniform(-6, 6), rng.uniform(0.3, 2.8)
        phase = -np.sqrt(398600.8 / radius**3) * (meet if i % 4 else 400.0)
        at = np.unique(np.r_[0, np.sort(rng.uniform(0, 900, 14)), 900] if i % 3 else np.arange(0, 901, 60))
        tracks[i + 1] = (np.round(at, 3), orbit(radius, tilt, 0.0, phase, np.round(at, 3)))
    return tracks


def frame(spark, tracks):
    rows = pd.concat([pd.DataFrame(rows, columns=st.POSITION + st.VELOCITY).assign(
        norad_id=i, epoch_ts=START.tz_localize(None) + pd.to_timedelta(np.rint(at * 1e6), "us")) for i, (at, rows) in tracks.items()])
    return spark.createDataFrame(rows)


def test_finds_what_sampling_each_tenth_of_a_second_finds(spark, made_up_tracks):
    found = {(r["id_A"], r["id_B"]): r for r in continuous.closest_approaches(frame(spark, made_up_tracks)).collect()}
    t = np.arange(0, 900.05, 0.1)
    places = {i: hermite(t, *track, 120) for i, track in made_up_tracks.items()}
    fast = 0
    for a in places:
        for b in (b for b in places if b > a):
            d = np.linalg.norm(places[a] - places[b], axis=1)
            least = np.nanmin(d) if np.isfinite(d).any() else np.inf
            if least < 9.2:  # a sample lies within 0.75 km of the true minimum
                r = found[a, b]
                assert least - 0.76 < r["miss_distance_km"] <= least + 1e-6
                at = (pd.Timestamp(r["tca_ts"], tz="UTC") - START).total_seconds()
                own = [hermite(np.array([at]), *made_up_tracks[i], 120)[0] for i in (a, b)]
                assert abs(np.linalg.norm(own[0] - own[1]) - r["miss_distance_km"]) < 1e-3
                fast += r["relative_velocity_km_s"] > 5 and np.nanmin(d[::600]) > 25
            elif least >= 10:
                assert (a, b) not in found or found[a, b]["miss_distance_km"] > least - 0.76
    assert fast > 5  # passes that samples of whole minutes don't show


def test_off_grid_objects_are_screened_and_gaps_stay(spark):
    at = np.r_[np.arange(10, 400, 40.0), np.arange(610, 900, 40.0)]
    tracks = {1: (np.arange(0, 901, 60.0), orbit(7000, 1, 0, 0, np.arange(0, 901, 60.0))),
              2: (at, orbit(7002, 1, 0, 0, at))}
    states = frame(spark, tracks)
    grid = continuous.resampled(states)
    minutes = [int((pd.Timestamp(r[0], tz="UTC") - START).total_seconds()) for r in
               grid.where("norad_id = 2").orderBy("epoch_ts").select("epoch_ts").collect()]
    assert minutes == [60, 120, 180, 240, 300, 360, 660, 720, 780, 840]
    exact = orbit(7002, 1, 0, 0, np.array(minutes, float))
    rows = np.array(grid.where("norad_id = 2").orderBy("epoch_ts").select(*st.POSITION, *st.VELOCITY).collect())
    assert np.abs(rows - exact)[:, :3].max() < 0.01 and np.abs(rows - exact)[:, 3:].max() < 0.001
    assert grid.where("norad_id = 1").exceptAll(states.where("norad_id = 1").select(*grid.columns)).count() == 0
    on_grid_only = states.where(st.on_coarse_grid(F.col("epoch_ts"), 60))
    assert candidates_from_states(on_grid_only).count() == 0 and candidates_from_states(grid).count() == 1


def test_single_instants_missing_values_and_no_rows(spark):
    at = np.array([0.0, 60.0])
    later = np.array([60.0, 120.0])
    tracks = {1: (at, orbit(7000, 1, 0, 0, at)), 2: (later, orbit(7001, 1, 0, 0, later)),
              3: (np.array([30.0]), orbit(7000, 1, 0, 0, np.array([30.0])))}
    states = frame(spark, tracks)
    found = continuous.closest_approaches(states).collect()
    apart = np.linalg.norm(tracks[1][1][1, :3] - tracks[2][1][0, :3])
    assert [(r["id_A"], r["id_B"]) for r in found] == [(1, 2)] and found[0]["miss_distance_km"] == pytest.approx(apart)
    broken = states.withColumn("vx_km_s", F.when(F.col("norad_id") == 1, F.lit(float("nan"))).otherwise(F.col("vx_km_s")))
    assert continuous.closest_approaches(broken).count() == 0
    assert continuous.closest_approaches(states.limit(0)).count() == 0


def test_segments_move_once_and_not_once_per_cell(spark, made_up_tracks, capsys):
    found = continuous.closest_approaches(frame(spark, made_up_tracks))
    capsys.readouterr()
    found.explain()
    plan = capsys.readouterr().out
    assert "Join" not in plan and plan.count("hashpartitioning(part") == 1
