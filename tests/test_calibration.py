"""Splits by pair and calibrated scores against plain calculations on made-up rows."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction

import pytest

from skysieve.operators.calibration import calibrated, fit_calibration, reliability
from skysieve.operators.model import split_by_pair, test_groups as groups_to_test

HISTORY = ("event_id bigint, id_A bigint, id_B bigint, relative_velocity_km_s double, inclination_diff double, "
           "eccentricity_diff double, raan_diff double, is_high_risk int")


def test_class_shares_stay_within_one_group():
    rng = random.Random(2)
    for _ in range(300):
        kinds = {(rng.randrange(6), rng.randrange(4)): rng.randrange(1, 30) for _ in range(rng.randrange(1, 12))}
        kinds.pop((0, 0), None)
        chosen = groups_to_test(kinds)
        assert all(0 <= chosen[k] <= n for k, n in kinds.items())
        largest = max(map(sum, kinds), default=0)
        for c in (0, 1):
            assert abs(sum(k[c] * (chosen[k] - Fraction(n, 5)) for k, n in kinds.items())) <= largest


def test_no_pair_is_on_both_sides(spark):
    rng = random.Random(3)
    rows = []
    for i in range(600):
        a, b = rng.sample(range(25), 2)
        rows.append((i, a, b, 1.0, None if i % 50 == 0 else 1.0, 1.0, 1.0, int(rng.random() < 0.2)))
    history = spark.createDataFrame(rows, HISTORY)
    found = split_by_pair(history).collect()
    assert sorted(r["event_id"] for r in found) == [r[0] for r in rows if r[4] is not None]
    sides = {}
    for r in found:
        assert r["id_low"] < r["id_high"]
        assert sides.setdefault((r["id_low"], r["id_high"]), r["is_test"]) == r["is_test"]
    largest = max(Counter((r["id_low"], r["id_high"]) for r in found).values())
    for c in (0, 1):
        own = [r["is_test"] for r in found if r["is_high_risk"] == c]
        assert abs(sum(own) - len(own) / 5) <= largest
    again = split_by_pair(history.orderBy("is_high_risk").repartition(7)).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, found))
    assert split_by_pair(history.limit(0)).count() == 0


def pooled(rows: list[tuple[float, int]]) -> dict[float, float]:
    """Isotonic regression by pooling neighbours that are out of order."""
    blocks = []
    for score in sorted({s for s, _ in rows}):
        own = [y for s, y in rows if s == score]
        blocks.append([[score], sum(own), len(own)])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            scores, total, n = blocks.pop()
            blocks[-1] = [blocks[-1][0] + scores, blocks[-1][1] + total, blocks[-1][2] + n]
    return {s: total / n for scores, total, n in blocks for s in scores}


def test_calibration_equals_pooling(spark):
    rng = random.Random(4)
    rows = [(s, int(rng.random() < s**2)) for s in (rng.randrange(100) / 100 for _ in range(400))]
    table = spark.createDataFrame(rows, "raw_probability double, is_high_risk int")
    model = fit_calibration(table)
    known = pooled(rows)
    found = calibrated(table, model)
    assert all(r["calibrated_probability"] == pytest.approx(known[r["raw_probability"]]) for r in found.collect())
    scores = sorted(known)
    between = spark.createDataFrame([(-1.0,), ((scores[40] + scores[41]) / 2,), (2.0,)], "raw_probability double")
    values = [r["calibrated_probability"] for r in calibrated(between, model).orderBy("raw_probability").collect()]
    assert values == pytest.approx([known[scores[0]], (known[scores[40]] + known[scores[41]]) / 2, known[scores[-1]]])
    bins = reliability(found, ["raw_probability", "calibrated_probability"]).collect()
    error = {c: sum(r["n_events"] * abs(r["stated"] - r["observed"]) for r in bins if r["probability"] == c)
             for c in ("raw_probability", "calibrated_probability")}
    assert error["calibrated_probability"] < error["raw_probability"] / 3
    with pytest.raises(ValueError, match="no scored events"):
        fit_calibration(table.limit(0))
