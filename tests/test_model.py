"""Class guard, split quotas, reproducible split, weights and scoring by feature name."""

from __future__ import annotations

import random

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier

from skysieve.operators import model as mdl
from skysieve.schemas import FEATURE_COLUMNS


def test_test_quota_largest_remainder():
    assert mdl.test_quota({0: 182, 1: 17}) == {0: 37, 1: 3}
    assert mdl.test_quota({0: 5, 1: 5}) == {0: 1, 1: 1}
    assert sum(mdl.test_quota({0: 1001, 1: 77}).values()) == 216


def test_class_guard():
    with pytest.raises(mdl.ClassGuardError):
        mdl.check_class_guard({0: 100, 1: 4})
    with pytest.raises(mdl.ClassGuardError):
        mdl.check_class_guard({0: 0, 1: 50})
    mdl.check_class_guard({0: 1, 1: 5})


def _events(spark, n=300, seed=3):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        y = 1 if rng.random() < 0.1 else 0
        rows.append((i * 7 + 1, rng.random() + 2 * y, rng.random() * 90, rng.random() * 0.01,
                     rng.random() * 180, y))
    return spark.createDataFrame(rows, "event_id bigint, relative_velocity_km_s double, "
                                 "inclination_diff double, eccentricity_diff double, "
                                 "raan_diff double, is_high_risk int")


def test_split_is_stratified_and_independent_of_partitioning(spark):
    events = _events(spark)
    counts = mdl.collect_class_counts(events)
    quota = mdl.test_quota(counts)
    a = mdl.stratified_split(events, quota, 42)
    b = mdl.stratified_split(events.repartition(7).orderBy("raan_diff"), quota, 42)
    def pick(df):
        return {r["event_id"]: r["is_test"] for r in df.collect()}

    pa, pb = pick(a), pick(b)
    assert pa == pb and len(pa) == events.count()
    tested = {c: sum(1 for r in a.collect() if r["is_test"] and r["is_high_risk"] == c) for c in (0, 1)}
    assert tested == quota
    other_seed = pick(mdl.stratified_split(events, quota, 7))
    assert other_seed != pa


def test_weights(spark):
    train = spark.createDataFrame([(0,)] * 9 + [(1,)] * 3, "is_high_risk int")
    w = mdl.positive_weight(train).first()
    assert (w["n_negative"], w["n_positive"], w["weight"]) == (9, 3, 3.0)
    bal = {r["is_high_risk"]: r for r in mdl.balanced_weights(train).collect()}
    assert bal[0]["weight"] * bal[0]["n"] == pytest.approx(bal[1]["weight"] * bal[1]["n"])
    assert bal[1]["weight"] == pytest.approx(12 / 6)


def test_score_reads_features_by_name(spark):
    events = _events(spark, 120)
    gbt = GBTClassifier(labelCol="is_high_risk", featuresCol="features", maxIter=3, maxDepth=2, seed=1)
    model = Pipeline(stages=[mdl.boosted_trees().getStages()[0], gbt]).fit(events)
    straight = {r["event_id"]: r["probability"] for r in mdl.score(model, events).collect()}
    shuffled = events.select("is_high_risk", *reversed(FEATURE_COLUMNS), "event_id")
    again = {r["event_id"]: r["probability"] for r in mdl.score(model, shuffled).collect()}
    assert straight == again
    assert all(0.0 <= p <= 1.0 for p in straight.values())
    with pytest.raises(ValueError):
        mdl.score(model, events.drop("raan_diff"))
