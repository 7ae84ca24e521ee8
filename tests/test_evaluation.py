"""Evaluation tables on small made-up scored rows with known answers."""

from __future__ import annotations

import pytest

from skysieve.operators import evaluation as ev

SCHEMA = "is_high_risk int, probability double, prediction int"


def _scored(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_pr_auc_worked_example(spark):
    rows = [(1, 0.9, 1), (0, 0.9, 1), (1, 0.6, 1), (0, 0.2, 0)]
    area = ev.pr_auc(ev.pr_curve(_scored(spark, rows))).first()["pr_auc"]
    assert area == pytest.approx(2 / 3)


def test_pr_curve_shares_equal_scores_and_starts_at_precision_one(spark):
    rows = [(1, 0.9, 1), (0, 0.9, 1), (1, 0.6, 1), (0, 0.2, 0)]
    curve = {r["threshold"]: r for r in ev.pr_curve(_scored(spark, rows)).collect()}
    assert set(curve) == {None, 0.9, 0.6, 0.2}
    assert (curve[None]["precision"], curve[None]["recall"]) == (1.0, 0.0)
    assert (curve[0.9]["tp"], curve[0.9]["fp"]) == (1, 1)
    assert (curve[0.2]["tp"], curve[0.2]["fp"], curve[0.2]["recall"]) == (2, 2, 1.0)


def test_confusion_matrix_keeps_empty_cells(spark):
    rows = [(0, 0.1, 0), (0, 0.2, 0)]
    cells = {(r["actual"], r["predicted"]): r["n"] for r in ev.confusion_matrix(_scored(spark, rows)).collect()}
    assert cells == {(0, 0): 2, (0, 1): 0, (1, 0): 0, (1, 1): 0}


def test_classification_report_zero_over_zero_is_zero(spark):
    rows = [(0, 0.1, 0), (0, 0.2, 0), (0, 0.7, 1)]
    report = {r["row"]: r for r in ev.classification_report(_scored(spark, rows)).collect()}
    assert report["1"]["precision"] == 0.0 and report["1"]["recall"] == 0.0
    assert report["1"]["f1"] == 0.0 and report["1"]["support"] == 0
    assert report["0"]["precision"] == 1.0 and report["0"]["recall"] == pytest.approx(2 / 3)
    assert report["accuracy"]["precision"] is None
    assert report["accuracy"]["f1"] == pytest.approx(2 / 3) and report["accuracy"]["support"] == 3
    assert report["weighted avg"]["recall"] == pytest.approx(2 / 3)
    assert report["macro avg"]["support"] == 3


def test_formula_score_matches_definition(spark):
    df = spark.createDataFrame([(11001, 11002, 1), (7, 3, 0)], "id_A bigint, id_B bigint, y int")
    from pyspark.sql import functions as F
    got = [r[0] for r in df.select(ev.formula_score(F.col("id_A"), F.col("id_B"), F.col("y"))).collect()]
    assert got == [((11001 * 31 + 11002 * 17) % 600 + 400) / 1000, ((7 * 31 + 3 * 17) % 600) / 1000]
