"""Julian-date text."""

from __future__ import annotations

from pyspark.sql import functions as F

from skysieve.functions.time import jd_to_timestamp_millis, jd_to_utc_text


def test_jd_text_example(spark):
    df = spark.createDataFrame([(2460937.09878625,), (None,)], "jd double")
    rows = df.select(jd_to_utc_text(F.col("jd")).alias("t"),
                     jd_to_timestamp_millis(F.col("jd")).alias("ts")).collect()
    assert rows[0]["t"] == "2025-09-18 14:22:15.132"
    assert rows[0]["ts"].microsecond == 132000
    assert rows[1]["t"] is None and rows[1]["ts"] is None
