"""Delivered state vectors: merging, quarantine, screening states and failed tracks.

All reductions are ``min`` over a struct whose leading fields encode the
preference (latest received first, then provider, then row id). Spark
combines them map-side before the shuffle, so an object that holds a large
share of the rows, such as a station reported by every provider, does not
end up on one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skysieve.functions.geometry import is_finite, norm3

POSITION = ["x_km", "y_km", "z_km"]
VELOCITY = ["vx_km_s", "vy_km_s", "vz_km_s"]
STATE_COLUMNS = ["state_id", "norad_id", "epoch_ts", *POSITION, *VELOCITY, "provider",
                 "received_ts"]


def merge_states(deliveries: DataFrame) -> DataFrame:
    """One current row per (norad_id, epoch_ts, provider).

    The latest ``received_ts`` wins and ties go to the smallest ``state_id``,
    so rows loaded twice collapse and later corrections replace earlier rows.
    The rule is a commutative, idempotent merge: merging a current table with
    new deliveries is this call on their union, in any order, any number of
    times. Keys hardly repeat, so rows are dealt out by key first: combining them
    before the shuffle would only sort them once more.
    """
    pick = F.min(F.struct(
        (-F.unix_micros("received_ts")).alias("k_received"),
        F.col("state_id").alias("k_state"),
        F.struct(*STATE_COLUMNS).alias("row"))).alias("best")
    key = ["norad_id", "epoch_ts", "provider"]
    return (deliveries.repartition(*key).groupBy(*key).agg(pick)
            .select("best.row.*"))


def quarantine_states(deliveries: DataFrame) -> DataFrame:
    """Rows that screening or refinement cannot use, with the first failing check."""
    bad_position = ~(is_finite(F.col("x_km")) & is_finite(F.col("y_km")) & is_finite(F.col("z_km")))
    no_velocity = ~(is_finite(F.col("vx_km_s")) & is_finite(F.col("vy_km_s"))
                    & is_finite(F.col("vz_km_s")))
    reason = (F.when(bad_position, F.lit("bad_position"))
              .when(no_velocity, F.lit("no_velocity"))
              .when(F.col("received_ts") < F.col("epoch_ts"), F.lit("received_before_epoch")))
    return (deliveries.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("state_id", "norad_id", "epoch_ts", "provider", "reason"))


def on_coarse_grid(ts: Column, step_s: int) -> Column:
    """True when a timestamp is a whole multiple of ``step_s`` seconds after 1970-01-01 UTC."""
    return F.unix_micros(ts) % F.lit(int(step_s) * 1_000_000) == 0


def current_states(deliveries: DataFrame, columns: Sequence[str] = (*POSITION, *VELOCITY)) -> DataFrame:
    """One state per object and time, whatever the time, with its ``columns``.

    Equal to merging deliveries per provider and then keeping, per object and
    time, the latest received row, then the smallest provider, then the
    smallest ``state_id``; both steps collapse into one struct minimum.
    """
    pick = F.min(F.struct(
        (-F.unix_micros("received_ts")).alias("k_received"),
        F.col("provider").alias("k_provider"), F.col("state_id").alias("k_state"),
        F.struct(*columns).alias("row"))).alias("best")
    return deliveries.groupBy("norad_id", "epoch_ts").agg(pick).select("norad_id", "epoch_ts", "best.row.*")


def screening_states(deliveries: DataFrame, step_s: int = 60) -> DataFrame:
    """:func:`current_states` at coarse times, used for screening and refinement.

    Off-grid rows are dropped before the shuffle; :func:`~skysieve.operators.continuous.resampled`
    makes use of them.
    """
    return current_states(deliveries.where(on_coarse_grid(F.col("epoch_ts"), step_s)))


def position_failed(prefix: str = "") -> Column:
    return ~(is_finite(F.col(f"{prefix}x_km")) & is_finite(F.col(f"{prefix}y_km"))
             & is_finite(F.col(f"{prefix}z_km")))


def failed_tracks(states: DataFrame) -> DataFrame:
    """Objects with at least one screening state whose position is null or NaN."""
    failed = position_failed()
    return (states.groupBy("norad_id")
            .agg(F.min(F.when(failed, F.col("epoch_ts"))).alias("first_failed_ts"),
                 F.sum(F.when(failed, 1).otherwise(0)).cast("bigint").alias("n_failed"),
                 F.count(F.lit(1)).alias("n_samples"))
            .where(F.col("n_failed") > 0))


def failed_objects(deliveries: DataFrame, step_s: int = 60) -> DataFrame:
    """The ids of :func:`failed_tracks` among the screening states of ``deliveries``.

    A failed sample can have been corrected, so the current one decides. But only objects with some
    failed row need theirs looked up, and the other objects' rows stay where they are.
    """
    rows = deliveries.where(on_coarse_grid(F.col("epoch_ts"), step_s))
    suspects = rows.where(position_failed()).select("norad_id").distinct()
    of_suspects = rows.join(F.broadcast(suspects), "norad_id", "left_semi")
    return failed_tracks(current_states(of_suspects, POSITION)).select("norad_id")


def complete_states(states: DataFrame) -> DataFrame:
    """States whose position and velocity are all neither null nor NaN."""
    whole = F.lit(True)
    for name in POSITION + VELOCITY:
        whole = whole & is_finite(F.col(name))
    return states.where(whole)


def usable_states(states: DataFrame, failed: DataFrame | None = None) -> DataFrame:
    """Screening states of objects whose tracks never fail."""
    failed = failed_tracks(states) if failed is None else failed
    return states.join(failed.select("norad_id"), "norad_id", "left_anti")


def pair_separation(states: DataFrame, a: int, b: int) -> DataFrame:
    """Distance and relative speed of two objects at every time both have a state."""
    one = states.where(F.col("norad_id") == F.lit(int(a))).select(
        "epoch_ts", *[F.col(c).alias(f"a_{c}") for c in POSITION + VELOCITY])
    two = states.where(F.col("norad_id") == F.lit(int(b))).select(
        "epoch_ts", *[F.col(c).alias(f"b_{c}") for c in POSITION + VELOCITY])
    joined = one.join(two, "epoch_ts")

    def diff(c: str) -> Column:
        return F.col(f"a_{c}") - F.col(f"b_{c}")

    return joined.select(
        "epoch_ts",
        norm3(*[diff(c) for c in POSITION]).alias("distance_km"),
        norm3(*[diff(c) for c in VELOCITY]).alias("relative_speed_km_s"))
