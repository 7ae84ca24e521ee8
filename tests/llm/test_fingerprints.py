"""Fingerprint likeness against exact similarity of made-up texts."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from skysieve.llm.fingerprints import BINS, fingerprint, likeness


def shingles(text: str, k: int = 5) -> set:
    words = text.split()
    return {tuple(words[i:i + k]) for i in range(max(1, len(words) - k + 1))}


def test_likeness_is_close_to_similarity(spark):
    rng, rows = random.Random(6), []
    for length in (8, 30, 100, 400, 3000):
        for share in (0.1, 0.3, 0.6, 0.9, 1.0):
            for _ in range(8):
                a = [str(rng.random()) for _ in range(length)]
                b = a[:int(length * share)] + [str(rng.random()) for _ in range(length - int(length * share))]
                a, b = " ".join(a), " ".join(b)
                rows.append((a, b, len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))))
    found = spark.createDataFrame(rows, "a string, b string, exact double").select(
        "exact", likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))).alias("likeness")).collect()
    errors = [r.likeness - r.exact for r in found]
    assert abs(sum(errors) / len(errors)) < 0.02 and max(map(abs, errors)) < 0.25
    assert sum(map(abs, errors)) / len(errors) < 0.04


def test_odd_texts(spark):
    texts = [None, "", " \n", "a", "a", "a b c d e", "a  b\tc d\ne", "é" * 100_000]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(
        fingerprint(F.col("text")).alias("f")).collect()
    found = [r.f for r in rows]
    assert found[:3] == [""] * 3 and found[3] == found[4] != found[5] == found[6]
    assert {len(f) for f in found[3:]} == {2 * BINS}
    one = spark.range(1).select(likeness(F.lit(""), F.lit("")).alias("a"), likeness(F.lit(""), F.lit(found[3])).alias("b")).first()
    assert (one.a, one.b) == pytest.approx((1, 0))
