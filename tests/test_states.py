"""State merging: latest correction wins, copies collapse, and the merge is order-free."""

from __future__ import annotations

import datetime as dt

from skysieve.operators import states as st
from skysieve.schemas import EPHEMERIS

T0 = dt.datetime(2026, 3, 1)


def _row(state_id, norad, minute, x, provider, received_h):
    return (state_id, norad, T0 + dt.timedelta(minutes=minute), x, 0.0, 0.0, 0.0, 7.5, 0.0,
            provider, T0 + dt.timedelta(hours=received_h))


ROWS = [
    _row(1, 10, 0, 7000.0, "p1", 1),
    _row(1, 10, 0, 7000.0, "p1", 1),          # loaded twice
    _row(2, 10, 0, 7000.5, "p1", 30),         # a late correction
    _row(3, 10, 0, 6999.0, "p2", 2),          # another provider, same object and time
    _row(4, 11, 1, 7100.0, "p1", 1),
    _row(5, 11, 1, 7100.0, "p1", 1),          # same received time: smaller id wins
]


def _key(df):
    return sorted(tuple(r) for r in df.collect())


def test_merge_keeps_latest_and_collapses_copies(spark):
    merged = {(r["norad_id"], r["provider"]): r["state_id"]
              for r in st.merge_states(spark.createDataFrame(ROWS, EPHEMERIS)).collect()}
    assert merged == {(10, "p1"): 2, (10, "p2"): 3, (11, "p1"): 4}


def test_merge_is_order_free_and_idempotent(spark):
    df = spark.createDataFrame(ROWS, EPHEMERIS)
    once = st.merge_states(df)
    halves = st.merge_states(st.merge_states(spark.createDataFrame(ROWS[3:], EPHEMERIS))
                             .unionByName(spark.createDataFrame(ROWS[:3], EPHEMERIS)))
    again = st.merge_states(once.unionByName(df))
    assert _key(once) == _key(halves) == _key(again)


def test_screening_state_prefers_latest_then_provider(spark):
    screen = {r["norad_id"]: r["x_km"] for r in
              st.screening_states(spark.createDataFrame(ROWS, EPHEMERIS)).collect()}
    assert screen == {10: 7000.5, 11: 7100.0}


def test_off_grid_rows_are_not_screened(spark):
    off = [(9, 12, T0 + dt.timedelta(seconds=30), 1.0, 0.0, 0.0, 0.0, 0.0, 0.0, "p1", T0)]
    assert st.screening_states(spark.createDataFrame(off, EPHEMERIS)).count() == 0
