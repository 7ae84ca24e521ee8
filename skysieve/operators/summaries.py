"""Summaries of a value's distribution that stay small and merge by addition.

Values are rounded to steps of 0.05 % (of a millionth, near 0) and counted. A table of
counts has at most some 40,000 rows between 0 and 500, however many values it stands for, and
the sum of any tables is the table of all their values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skysieve.operators.evaluation import pr_areas
from skysieve.operators.ranking import running_totals

_STEPS, _SMALLEST = 2000.0, 1e-6


def value_step(value: Column) -> Column:
    """The number of the step that holds ``value``: greater values never have a smaller one."""
    return F.round(F.asinh(value / F.lit(_SMALLEST)) * F.lit(_STEPS))


def daily_summaries(events: DataFrame, day: Column, label: Column, value: Column) -> DataFrame:
    """How many events of each day and class (0 or 1) lie in each step of ``value``: day, label, step, n."""
    return (events.groupBy(day.alias("day"), label.alias("label"), value_step(value).alias("step"))
            .agg(F.count(F.lit(1)).alias("n")))


def rolling_pr_areas(summaries: DataFrame, days: int = 28) -> DataFrame:
    """For each day with events, how well low values point to class 1 in the ``days`` days up to it.

    Only the summaries are read. The area is that of :func:`skysieve.operators.evaluation.pr_auc`, with
    values in one step as one threshold. Output: day, n_events, n_high_risk, pr_auc.
    """
    n = F.col("n")
    spread = summaries.select(F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("day"), "label", "step", "n")
    per_step = (spread.join(summaries.select("day").distinct(), "day", "left_semi")
                .groupBy("day", (-F.col("step")).alias("threshold"))
                .agg(F.sum(F.when(F.col("label") == 1, n).otherwise(0)).alias("pos"),
                     F.sum(F.when(F.col("label") == 0, n).otherwise(0)).alias("neg")))
    counts = per_step.groupBy("day").agg(F.sum(F.col("pos") + F.col("neg")).alias("n_events"), F.sum("pos").alias("n_high_risk"))
    # A day's steps are few, so they need no ranges.
    return counts.join(pr_areas(per_step, ["day"], F.lit(0)), "day")


def coverage(seen: DataFrame, new: DataFrame, features: list[str]) -> DataFrame:
    """How far the new rows' features lie from those seen before, one row per feature.

    ``distance`` is the greatest difference between the shares of either side's rows that have at most
    some value: 0 for like distributions, 1 for separate ones, null when a side is empty.
    ``n_outside`` counts new rows beyond the least and greatest value seen. Features are neither null nor NaN.
    """
    def values(rows: DataFrame, side: str) -> DataFrame:
        named = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])
        return rows.select(F.inline(named), F.lit(int(side == "seen")).alias("seen"), F.lit(int(side == "new")).alias("new"))

    per_value = (values(seen, "seen").unionByName(values(new, "new")).groupBy("feature", "value")
                 .agg(F.sum("seen").alias("seen"), F.sum("new").alias("new")))
    known = F.when(F.col("seen") > 0, F.col("value"))
    sides = per_value.groupBy("feature").agg(F.sum("seen").alias("n_training"), F.sum("new").alias("n_new"),
                                             F.min(known).alias("least"), F.max(known).alias("greatest"))
    up_to = running_totals(per_value, value_step(F.col("value")), ["value"],
                           {"seen_up_to": F.col("seen"), "new_up_to": F.col("new")}, ["feature"])
    gap = F.abs(F.try_divide("seen_up_to", "n_training") - F.try_divide("new_up_to", "n_new"))
    inside = F.coalesce(F.col("value").between(F.col("least"), F.col("greatest")), F.lit(False))
    found = up_to.join(sides, "feature").groupBy("feature").agg(
        F.max(gap).alias("distance"), F.sum(F.when(inside, 0).otherwise(F.col("new"))).alias("n_outside"))
    every = seen.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    return (every.join(sides, "feature", "left").join(found, "feature", "left")
            .select("feature", *[F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in ("n_training", "n_new")],
                    "distance", F.coalesce("n_outside", F.lit(0)).cast("bigint").alias("n_outside")))
