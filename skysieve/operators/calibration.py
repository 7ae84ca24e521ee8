"""Turn scores into observed frequencies, and show how far stated probabilities can be trusted."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skysieve.schemas import LABEL_COLUMN


def fit_calibration(scored: DataFrame, score_col: str = "raw_probability") -> IsotonicRegressionModel:
    """The non-decreasing function of the score that is closest to the labels; equal scores share a value.

    Without any row it raises a ValueError.
    """
    if scored.isEmpty():
        raise ValueError("no scored events to calibrate on")
    rows = scored.select(F.col(score_col).alias("score"), F.col(LABEL_COLUMN).cast("double").alias("label"))
    return IsotonicRegression(featuresCol="score", labelCol="label").fit(rows)


def calibrated(scored: DataFrame, model: IsotonicRegressionModel, score_col: str = "raw_probability",
               output_col: str = "calibrated_probability") -> DataFrame:
    """Add the calibrated probability: linear between known scores and constant beyond them."""
    return (model.transform(scored.withColumn("score", F.col(score_col))).drop("score")
            .withColumnRenamed("prediction", output_col))


def reliability(scored: DataFrame, probability_cols: list[str], bins: int = 10) -> DataFrame:
    """Per probability column and bin of equal width: rows, mean stated probability and share of real risks."""
    stated = F.explode(F.array(*[F.struct(F.lit(c).alias("probability"), F.col(c).alias("p")) for c in probability_cols]))
    rows = scored.select(F.col(LABEL_COLUMN).alias("label"), stated.alias("s")).select("label", "s.*")
    return (rows.groupBy("probability", F.least(F.floor(F.col("p") * bins), F.lit(bins - 1)).alias("bin"))
            .agg(F.count(F.lit(1)).alias("n_events"), F.avg("p").alias("stated"), F.avg("label").alias("observed")))
