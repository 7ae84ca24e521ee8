"""Rolling PR areas from daily summaries, coverage of training data, and what features are worth."""

from __future__ import annotations

import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from skysieve.operators import evaluation as ev
from skysieve.operators.summaries import coverage, daily_summaries, rolling_pr_areas


def area(rows):
    """Trapezoid area of (value, label) rows, low values first."""
    positives = sum(label for _, label in rows)
    tp = fp = 0
    points = [(0.0, 1.0)]
    for value in sorted({v for v, _ in rows}):
        tp += sum(label for v, label in rows if v == value)
        fp += sum(1 - label for v, label in rows if v == value)
        points.append((tp / max(positives, 1), tp / (tp + fp)))
    return sum((r - q) * (p + o) / 2 for (q, o), (r, p) in zip(points, points[1:])) if positives else None


def test_rolling_areas(spark):
    draw = random.Random(3)  # made-up speeds, with ties, zeros and a gap of 40 days
    rows = [(date(2026, 1, 1) + timedelta(d), abs(round(draw.gauss(8 - 5 * label, 3), draw.choice((0, 6)))), label)
            for d in (0, 1, 5, 27, 28, 68) for label in [int(draw.random() < 0.3) for _ in range(60)]]
    rows.append((date(2026, 6, 1), 1.0, 0))
    events = spark.createDataFrame(rows, "day date, speed double, label int")
    parts = [daily_summaries(events.where(F.crc32(F.col("speed").cast("string")) % 2 == i), F.col("day"), F.col("label"), F.col("speed")) for i in (0, 1)]
    merged = parts[1].unionByName(parts[0])
    got = {r.day: r for r in rolling_pr_areas(merged).collect()}
    assert set(got) == {d for d, _, _ in rows}
    for day, r in got.items():
        window = [(v, label) for d, v, label in rows if timedelta(0) <= day - d < timedelta(28)]
        assert (r.n_events, r.n_high_risk) == (len(window), sum(label for _, label in window))
        assert r.pr_auc == (None if area(window) is None else pytest.approx(area(window), rel=0.03))


def test_area_per_group_equals_area_of_one(spark):
    rows = [(i % 7 / 7, int(i % 3 == 0)) for i in range(50)]
    scored = spark.createDataFrame(rows, "probability double, is_high_risk int")
    per_score = scored.groupBy(F.lit("g").alias("g"), F.col("probability").alias("threshold")).agg(
        F.sum("is_high_risk").alias("pos"), F.sum(1 - F.col("is_high_risk")).alias("neg"))
    got = ev.pr_areas(per_score, ["g"], F.floor(-F.col("threshold") * 4)).first()["pr_auc"]
    assert got == pytest.approx(ev.pr_auc(ev.pr_curve(scored)).first()["pr_auc"])


def test_coverage(spark):
    seen = spark.createDataFrame([(1.0, 0.0), (2.0, 0.0), (2.0, 5.0), (9.0, 5.0)], "a double, b double")
    new = spark.createDataFrame([(0.0, 6.0), (2.0, float("inf")), (9.5, 7.0)], "a double, b double")
    got = {r.feature: tuple(r)[1:] for r in coverage(seen, new, ["a", "b"]).collect()}
    assert got["a"] == (4, 3, pytest.approx(1 / 3), 2) and got["b"] == (4, 3, 1.0, 3)
    assert [tuple(r)[1:] for r in coverage(seen.limit(0), new, ["a"]).collect()] == [(0, 3, None, 3)]
    assert [tuple(r)[1:] for r in coverage(seen, new.limit(0), ["a"]).collect()] == [(4, 0, None, 0)]
    assert [tuple(r)[1:] for r in coverage(seen.limit(0), new.limit(0), ["a"]).collect()] == [(0, 0, None, 0)]
