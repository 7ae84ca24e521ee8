"""The classifier: tree walking, odd rows, and accuracy on labels it never saw."""

from __future__ import annotations

import numpy as np
import pytest

from skysieve.llm.quality import (STATISTICS, drop_low_quality, fit, quality_scores, read_labels,
                                  statistics)


def test_vectorised_walk_equals_row_by_row():
    rng = np.random.default_rng(2)
    rows = rng.normal(size=(600, 4)).astype(np.float32)
    labels = ((rows[:, 0] > 0) ^ (rows[:, 2] > 0.5)).astype(float)
    model = fit(rows, labels, n_trees=40)
    for row, score in zip(rows[:50], model.predict(rows[:50]), strict=True):
        odds = model.base
        for feature, threshold, leaf in zip(model.features, model.thresholds, model.leaves, strict=True):
            node = 0
            while node < len(feature):
                node = 2 * node + (2 if row[feature[node]] > threshold[node] else 1)
            odds += leaf[node - len(feature)]
        assert score == pytest.approx(1 / (1 + np.exp(-odds)))
    assert ((model.predict(rows) > 0.5) == labels).mean() > 0.97


def test_one_label_or_no_rows():
    assert fit(np.zeros((0, 3)), np.zeros(0)).predict(np.zeros((2, 3))).tolist() == [0.5, 0.5]
    assert (fit(np.zeros((20, 3)), np.ones(20)).predict(np.zeros((2, 3))) > 0.9).all()
    assert len(statistics(None)) == len(STATISTICS) and np.isfinite(statistics("\n")).all()


def test_held_out_accuracy(spark, data_root):
    tables = str(data_root / "sf0.1")
    scores = quality_scores(spark, tables)
    rows = scores.filter("held_out").join(read_labels(spark, tables), "doc_id").toPandas()
    good, bad = rows[rows.quality == 1].score.to_numpy(), rows[rows.quality == 0].score.to_numpy()
    assert (good[:, None] > bad[None]).mean() > 0.97
    assert (rows.predicted == rows.quality).mean() > 0.97


def test_odd_rows(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").withColumnRenamed("lang", "score")
    kept = drop_low_quality(docs, read_labels(spark, odd))
    assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
    assert drop_low_quality(docs.limit(0), read_labels(spark, odd).limit(0)).count() == 0
    assert quality_scores(spark, odd).filter("score is null or score < 0 or score > 1").count() == 0
