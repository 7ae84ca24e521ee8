"""Coarse screening of delivered states: candidates per pair."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skysieve.functions.time import jd_from_unix_seconds
from skysieve.operators.proximity import (SCREEN_RADIUS_KM, close_pairs, closest_per_pair,
                                          pairs_with)
from skysieve.operators.refine import refine_passes
from skysieve.operators.states import POSITION, current_states, failed_tracks, position_failed, usable_states

CANDIDATE_COLUMNS = ["id_A", "id_B", "approx_tca_ts", "approx_tca_jd", "coarse_distance_km"]


def candidates_from_states(states: DataFrame, radius_km: float = SCREEN_RADIUS_KM) -> DataFrame:
    """Pairs whose least coarse distance is strictly below ``radius_km``.

    ``states`` are screening states (one per object and coarse time). Objects
    with any failed sample are left out of every pair. id_A is the smaller
    id; the closest time is the earliest one at the minimum.
    """
    good = usable_states(states, failed_tracks(states))
    best = closest_per_pair(close_pairs(good, radius_km, "norad_id", "epoch_ts"), "epoch_ts")
    return best.select(
        "id_A", "id_B", F.col("epoch_ts").alias("approx_tca_ts"),
        jd_from_unix_seconds(F.unix_seconds("epoch_ts")).alias("approx_tca_jd"),
        F.col("distance_km").alias("coarse_distance_km"))


def close_pairs_at(deliveries: DataFrame, times: DataFrame, radius_km: float = SCREEN_RADIUS_KM) -> DataFrame:
    """Every close pair of current states at the coarse ``times`` (``epoch_ts``), whether or not a track fails elsewhere.

    Positions are dealt out once, by time. Each object's current one is chosen where its neighbours are searched.
    """
    rows = deliveries.select("norad_id", "epoch_ts", "received_ts", "provider", "state_id", *POSITION)
    dealt = rows.join(times, "epoch_ts", "left_semi").repartition("epoch_ts")
    states = current_states(dealt, POSITION).where(~position_failed()).sortWithinPartitions("epoch_ts")
    return close_pairs(states, radius_km, "norad_id", "epoch_ts", slice_col="epoch_ts")


def close_passes(states: DataFrame, step_s: int = 60, radius_km: float = SCREEN_RADIUS_KM) -> DataFrame:
    """Every separate pass of each close pair, refined to one second.

    A pass is a run of coarse times, each ``step_s`` after the one before, at which
    both objects have a sample and are closer than ``radius_km``. Objects with any
    failed sample are left out. Refined values are null where no fine time has
    the states it needs.
    """
    good = usable_states(states, failed_tracks(states))
    pair = ["id_A", "id_B"]
    in_pair = Window.partitionBy(*pair).orderBy("epoch_ts")
    run = F.unix_seconds("epoch_ts") - F.row_number().over(in_pair) * F.lit(int(step_s))  # equal within a pass
    passes = (close_pairs(good, radius_km, "norad_id", "epoch_ts").withColumn("run", run)
              .groupBy(*pair, "run").agg(
                  F.min("epoch_ts").alias("start_ts"), F.max("epoch_ts").alias("end_ts"),
                  F.min(F.struct("distance_km", "epoch_ts")).alias("closest"))
              .select(*pair, "start_ts", "end_ts", F.col("closest.epoch_ts").alias("closest_ts"),
                      F.col("closest.distance_km").alias("coarse_distance_km")))
    refined = refine_passes(passes.withColumnRenamed("closest_ts", "approx_tca_ts"), states, step_s)
    return passes.join(refined.withColumnRenamed("approx_tca_ts", "closest_ts"), [*pair, "closest_ts"], "left").select(
        *pair, "start_ts", "end_ts", "closest_ts", "coarse_distance_km", "tca_jd", "miss_distance_km",
        "relative_velocity_km_s")


def watched_object_passes(states: DataFrame, watched_id: int,
                          radius_km: float = SCREEN_RADIUS_KM) -> DataFrame:
    """Candidates that involve one watched object, as (other_id, time, distance).

    Equal to filtering :func:`candidates_from_states` on the watched id, but
    only the watched object's states are bucketed against the others.
    """
    good = usable_states(states, failed_tracks(states))
    passes = pairs_with(good, watched_id, radius_km, "norad_id", "epoch_ts")
    best = F.min(F.struct(F.col("distance_km").alias("d"), F.col("epoch_ts").alias("t")))
    return (passes.groupBy("other_id").agg(best.alias("m"))
            .select("other_id", F.col("m.t").alias("approx_tca_ts"),
                    F.col("m.d").alias("coarse_distance_km")))


def involved_objects(candidates: DataFrame, catalog: DataFrame) -> DataFrame:
    """Ids that take part in any candidate, with their pair count and current elements."""
    ids = (candidates.select(F.col("id_A").alias("norad_id"))
           .unionAll(candidates.select(F.col("id_B").alias("norad_id")))
           .groupBy("norad_id").agg(F.count(F.lit(1)).alias("n_pairs")))
    els = catalog.select("norad_id", "name", "epoch_ts", "mean_motion", "inclination_deg",
                         "raan_deg", "eccentricity")
    return ids.join(els, "norad_id", "left")
