"""Screening jobs over delivered state vectors, and the labelled dataset built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skysieve import fs, stages
from skysieve.operators import states as st
from skysieve.operators.continuous import MAX_GAP_S, resampled
from skysieve.operators.features import add_features
from skysieve.operators.proximity import SCREEN_RADIUS_KM
from skysieve.operators.refine import EVENT_GATE_KM, FINE_FIRST_S, FINE_LAST_S, refine_from_states
from skysieve.operators.screening import (candidates_from_states, close_passes, involved_objects as _involved,
                                          watched_object_passes)
from skysieve.plans.catalog import LATEST_ELEMENTS_SQL, current_catalog
from skysieve.schemas import EVENT_COLUMNS, EVENTS
from skysieve.session import new_run_dir
from skysieve.sources import tables
from skysieve.sources.csv import read_csv_table, write_csv_table

#: The crewed station, reported by every provider.
STATION_ID = 10001


def ephemeris_upsert(spark: SparkSession, tables_dir: str, state_table: str | None = None,
                     output_dir: str | None = None) -> DataFrame:
    """Merge deliveries into the state table (one row per object, time and provider).

    With ``state_table``, the existing table is merged with the deliveries;
    later corrections replace earlier rows and re-merging changes nothing.
    Writes the new version and returns it.
    """
    out = output_dir or new_run_dir(spark, "state_table")
    deliveries = tables.read_ephemeris(spark, tables_dir)
    if state_table:
        deliveries = deliveries.unionByName(spark.read.parquet(state_table))
    return stages.written(st.merge_states(deliveries), f"{out}/states")


def ephemeris_quarantine(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the delivered rows that screening or refinement cannot use, with a reason."""
    out = output_dir or new_run_dir(spark, "state_quarantine")
    return stages.written(st.quarantine_states(tables.read_ephemeris(spark, tables_dir)), f"{out}/quarantine")


def screening_states(spark: SparkSession, tables_dir: str, step_s: int = 60) -> DataFrame:
    return st.screening_states(tables.read_ephemeris(spark, tables_dir), step_s)


def failed_tracks(spark: SparkSession, tables_dir: str, step_s: int = 60) -> DataFrame:
    """Objects whose coarse screening states include a null or NaN position."""
    return st.failed_tracks(screening_states(spark, tables_dir, step_s))


def pair_separation_series(spark: SparkSession, tables_dir: str, a: int | None = None,
                           b: int | None = None, step_s: int = 60) -> DataFrame:
    """Distance and relative speed of two objects at every shared coarse time.

    Without ``a`` and ``b`` the pair reviewed is the watched station and
    the object that passes closest to it.
    """
    states = screening_states(spark, tables_dir, step_s)
    if a is None or b is None:
        a = STATION_ID
        closest = (watched_object_passes(states, a)
                   .orderBy("coarse_distance_km", "other_id").select("other_id").first())
        b = closest["other_id"] if closest else a
    return st.pair_separation(states, a, b)


def proximity_candidates(spark: SparkSession, tables_dir: str, step_s: int = 60,
                         radius_km: float = SCREEN_RADIUS_KM,
                         output_dir: str | None = None) -> DataFrame:
    """Screen all usable objects; save and return the candidate table.

    A rerun on ``output_dir`` reuses candidates of the same deliveries, step and radius.
    """
    out = output_dir or new_run_dir(spark, "proximity_candidates")
    made_from = [_deliveries_mark(spark, tables_dir), step_s, float(radius_km)]
    return stages.saved(spark, f"{out}/candidates", made_from, lambda: candidates_from_states(
        screening_states(spark, tables_dir, step_s), radius_km))


def _deliveries_mark(spark: SparkSession, tables_dir: str) -> list[str]:
    return fs.content_mark(spark, f"{tables_dir.rstrip('/')}/ephemeris.parquet")


def station_proximity(spark: SparkSession, tables_dir: str, watched_id: int = STATION_ID,
                      step_s: int = 60, radius_km: float = SCREEN_RADIUS_KM) -> DataFrame:
    """Objects passing within the screening radius of one watched object."""
    return watched_object_passes(screening_states(spark, tables_dir, step_s), watched_id, radius_km)


def involved_objects(spark: SparkSession, tables_dir: str, step_s: int = 60,
                     radius_km: float = SCREEN_RADIUS_KM) -> DataFrame:
    """Catalog entries of the objects in any candidate, used to prune refinement."""
    candidates = candidates_from_states(screening_states(spark, tables_dir, step_s), radius_km)
    return _involved(candidates, current_catalog(spark, tables_dir))


def refine_encounters(spark: SparkSession, tables_dir: str, step_s: int = 60,
                      radius_km: float = SCREEN_RADIUS_KM, gate_km: float = EVENT_GATE_KM,
                      first_s: int = FINE_FIRST_S, last_s: int = FINE_LAST_S) -> DataFrame:
    """Candidates refined to a one-second closest approach from interpolated states.

    The screening states are written once and read by the pair search and the
    refinement.
    """
    run = new_run_dir(spark, "refine_encounters")
    states = stages.saved(spark, f"{run}/screen", [], lambda: screening_states(spark, tables_dir, step_s))
    candidates = candidates_from_states(states, radius_km)
    return refine_from_states(candidates, states, step_s, first_s, last_s, gate_km)


def resampled_candidates(spark: SparkSession, tables_dir: str, step_s: int = 60,
                         radius_km: float = SCREEN_RADIUS_KM, max_gap_s: float = MAX_GAP_S) -> DataFrame:
    """Close pairs when states delivered between coarse times count too, by interpolation.

    The resampled states are written once. ``max_gap_s`` is the longest time between two
    states of an object that interpolation bridges.
    """
    run = new_run_dir(spark, "resampled_candidates")
    states = stages.saved(spark, f"{run}/screen", [], lambda: resampled(
        st.current_states(tables.read_ephemeris(spark, tables_dir)), step_s, max_gap_s))
    return candidates_from_states(states, radius_km)


def close_passes_from_ephemeris(spark: SparkSession, tables_dir: str, step_s: int = 60,
                                radius_km: float = SCREEN_RADIUS_KM) -> DataFrame:
    """Every separate pass of each close pair, where the dataset job keeps one per pair."""
    run = new_run_dir(spark, "close_passes")
    states = stages.saved(spark, f"{run}/screen", [], lambda: screening_states(spark, tables_dir, step_s))
    return close_passes(states, step_s, radius_km)


def ephemeris_dataset(spark: SparkSession, tables_dir: str, run_dir: str | None = None,
                      step_s: int = 60, radius_km: float = SCREEN_RADIUS_KM,
                      gate_km: float = EVENT_GATE_KM) -> dict[str, DataFrame]:
    """Delivered states and element text to labelled encounter events, stage by stage.

    ``states``: deliveries merged into the state table. ``screen``: one screening
    state per object and coarse time, shuffled once for the pair search and the
    refinement. ``candidates``: close pairs. ``events``: refined from the saved
    candidates, with features of each object's latest element set. A rerun on
    ``run_dir`` reuses every finished stage that has the same input and parameters.
    """
    run = run_dir or new_run_dir(spark, "events_from_ephemeris")
    made_from: list = [_deliveries_mark(spark, tables_dir)]
    states = stages.saved(spark, f"{run}/states", made_from,
                          lambda: st.merge_states(tables.read_ephemeris(spark, tables_dir)))
    made_from = [*made_from, step_s]
    screen = stages.saved(spark, f"{run}/screen", made_from, lambda: st.screening_states(states, step_s))
    made_from = [*made_from, float(radius_km)]
    candidates = stages.saved(spark, f"{run}/candidates", made_from,
                              lambda: candidates_from_states(screen, radius_km))
    made_from = [*made_from, float(gate_km),
                 fs.content_mark(spark, f"{tables_dir.rstrip('/')}/tle_lines.parquet")]
    events = stages.saved(spark, f"{run}/events", made_from, lambda: add_features(
        refine_from_states(candidates, screen, step_s, gate_km=gate_km),
        current_catalog(spark, tables_dir), with_label=True).select(*EVENT_COLUMNS))
    return {"states": states, "screen": screen, "candidates": candidates, "events": events}


def build_events_from_ephemeris(spark: SparkSession, tables_dir: str, run_dir: str | None = None,
                                step_s: int = 60, radius_km: float = SCREEN_RADIUS_KM,
                                gate_km: float = EVENT_GATE_KM, with_label: bool = True) -> DataFrame:
    """The events of :func:`ephemeris_dataset`, ready for training or, without label, for scoring."""
    events = ephemeris_dataset(spark, tables_dir, run_dir, step_s, radius_km, gate_km)["events"]
    return events if with_label else events.drop("is_high_risk")


def events_csv_export(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the ephemeris dataset as a headed CSV in training column order and read it back.

    Every export is a new version in ``events_csv``; the newest one replaces those
    before it, also when it is empty.
    """
    out = output_dir or new_run_dir(spark, "events_csv")
    events = build_events_from_ephemeris(spark, tables_dir, run_dir=f"{out}/run")
    write_csv_table(events.select(*EVENT_COLUMNS), stages.new_version(f"{out}/events_csv", []))
    return read_csv_table(spark, stages.newest(spark, f"{out}/events_csv"), EVENTS)


def stage_counts(spark: SparkSession, tables_dir: str, step_s: int = 60,
                 radius_km: float = SCREEN_RADIUS_KM) -> DataFrame:
    """Rows surviving each stage of the ephemeris dataset job.

    Runs the dataset job once and counts its saved tables, so each stage is
    counted from what the job really produced.
    """
    made = ephemeris_dataset(spark, tables_dir, None, step_s, radius_km)
    parts = [
        ("states", tables.read_ephemeris(spark, tables_dir)),
        ("merged_states", made["states"]),
        # One screening state per object and time, on the coarse grid or not.
        ("screen_states", made["states"].select("norad_id", "epoch_ts").distinct()),
        ("failed_objects", st.failed_tracks(made["screen"])),
        ("candidates", made["candidates"]),
        ("events", made["events"]),
        ("high_risk", made["events"].where(F.col("is_high_risk") == 1)),
    ]
    counted = None
    for order, (name, df) in enumerate(parts):
        one = df.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(order).alias("order"), F.lit(name).alias("stage"), "n")
        counted = one if counted is None else counted.unionAll(one)
    return counted.orderBy("order").select("stage", "n")


# Check SQL (DuckDB dialect): the same results stated declaratively over a view named ephemeris.

EPHEMERIS_UPSERT_SQL = """
SELECT state_id, norad_id, epoch_ts, x_km, y_km, z_km, vx_km_s, vy_km_s, vz_km_s, provider, received_ts
FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY norad_id, epoch_ts, provider
                                 ORDER BY received_ts DESC, state_id) AS pick
    FROM ephemeris)
WHERE pick = 1
"""

FAILED_TRACKS_SQL = f"""
WITH merged AS ({EPHEMERIS_UPSERT_SQL}),
screen AS (
    SELECT * FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY norad_id, epoch_ts
                                     ORDER BY received_ts DESC, provider, state_id) AS pick
        FROM merged)
    WHERE pick = 1 AND epoch_us(epoch_ts) % 60000000 = 0),
flagged AS (
    SELECT norad_id, epoch_ts,
           x_km IS NULL OR (NOT isfinite(x_km) AND NOT isinf(x_km)) OR y_km IS NULL OR (NOT isfinite(y_km) AND NOT isinf(y_km))
           OR z_km IS NULL OR (NOT isfinite(z_km) AND NOT isinf(z_km)) AS failed
    FROM screen)
SELECT norad_id, MIN(epoch_ts) FILTER (WHERE failed) AS first_failed_ts,
       COUNT(*) FILTER (WHERE failed) AS n_failed, COUNT(*) AS n_samples
FROM flagged GROUP BY norad_id HAVING COUNT(*) FILTER (WHERE failed) > 0
"""

#: A value that is null or NaN (DuckDB's isnan misses some stored NaN bit patterns; isfinite does not).
_MISSING = "({c} IS NULL OR (NOT isfinite({c}) AND NOT isinf({c})))"

EPHEMERIS_QUARANTINE_SQL = f"""
SELECT state_id, norad_id, epoch_ts, provider, reason FROM (
    SELECT *, CASE
        WHEN {" OR ".join(_MISSING.format(c=c) for c in ("x_km", "y_km", "z_km"))}
            THEN 'bad_position'
        WHEN {" OR ".join(_MISSING.format(c=c) for c in ("vx_km_s", "vy_km_s", "vz_km_s"))}
            THEN 'no_velocity'
        WHEN received_ts < epoch_ts THEN 'received_before_epoch' END AS reason
    FROM ephemeris)
WHERE reason IS NOT NULL
"""

#: Coarse screening samples: one state per object and whole minute.
_SCREEN_SAMPLES_SQL = f"""
SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY norad_id, epoch_ts
                                 ORDER BY received_ts DESC, provider, state_id) AS pick
    FROM ({EPHEMERIS_UPSERT_SQL}))
WHERE pick = 1 AND epoch_us(epoch_ts) % 60000000 = 0
"""

PROXIMITY_CANDIDATES_SQL = f"""
WITH usable AS (
    SELECT * FROM ({_SCREEN_SAMPLES_SQL})
    WHERE norad_id NOT IN (SELECT norad_id FROM ({FAILED_TRACKS_SQL}))),
separations AS (
    SELECT a.norad_id AS id_A, b.norad_id AS id_B, a.epoch_ts,
           sqrt((a.x_km - b.x_km) * (a.x_km - b.x_km) + (a.y_km - b.y_km) * (a.y_km - b.y_km)
                + (a.z_km - b.z_km) * (a.z_km - b.z_km)) AS distance_km
    FROM usable a JOIN usable b ON a.epoch_ts = b.epoch_ts AND a.norad_id < b.norad_id),
ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY id_A, id_B ORDER BY distance_km, epoch_ts) AS pick
    FROM separations)
SELECT id_A, id_B, epoch_ts AS approx_tca_ts,
       2440587.5 + CAST(epoch(epoch_ts) AS BIGINT) / 86400.0 AS approx_tca_jd,
       distance_km AS coarse_distance_km
FROM ranked WHERE pick = 1 AND distance_km < 25.0
"""

STATION_PROXIMITY_SQL = f"""
SELECT CASE WHEN id_A = {STATION_ID} THEN id_B ELSE id_A END AS other_id, approx_tca_ts,
       coarse_distance_km
FROM ({PROXIMITY_CANDIDATES_SQL}) WHERE {STATION_ID} IN (id_A, id_B)
"""

INVOLVED_OBJECTS_SQL = f"""
WITH ids AS (
    SELECT norad_id, COUNT(*) AS n_pairs FROM (
        SELECT id_A AS norad_id FROM ({PROXIMITY_CANDIDATES_SQL})
        UNION ALL
        SELECT id_B FROM ({PROXIMITY_CANDIDATES_SQL}))
    GROUP BY norad_id)
SELECT i.norad_id, i.n_pairs, c.name, c.epoch_ts, c.mean_motion, c.inclination_deg, c.raan_deg,
       c.eccentricity
FROM ids i LEFT JOIN ({LATEST_ELEMENTS_SQL}) c USING (norad_id)
"""

#: Separation series of the station and the object that passes closest to it.
PAIR_SEPARATION_SQL = f"""
WITH s AS ({_SCREEN_SAMPLES_SQL}),
other AS (
    SELECT COALESCE((SELECT other_id FROM ({STATION_PROXIMITY_SQL})
                     ORDER BY coarse_distance_km, other_id LIMIT 1), {STATION_ID}) AS id)
SELECT a.epoch_ts,
       sqrt((a.x_km - b.x_km) * (a.x_km - b.x_km) + (a.y_km - b.y_km) * (a.y_km - b.y_km)
            + (a.z_km - b.z_km) * (a.z_km - b.z_km)) AS distance_km,
       sqrt((a.vx_km_s - b.vx_km_s) * (a.vx_km_s - b.vx_km_s)
            + (a.vy_km_s - b.vy_km_s) * (a.vy_km_s - b.vy_km_s)
            + (a.vz_km_s - b.vz_km_s) * (a.vz_km_s - b.vz_km_s)) AS relative_speed_km_s
FROM s a JOIN s b ON a.epoch_ts = b.epoch_ts
WHERE a.norad_id = {STATION_ID} AND b.norad_id = (SELECT id FROM other)
"""


def _hermite_sql(side: str, pos: str, vel: str) -> tuple[str, str]:
    """Interpolated position and velocity component of one side (check SQL text)."""
    p0, v0, p1, v1 = f"{side}0.{pos}", f"{side}0.{vel}", f"{side}1.{pos}", f"{side}1.{vel}"
    position = (f"CASE WHEN on_grid THEN {p0} ELSE ((((h00 * {p0}) + ((h10 * 60.0) * {v0}))"
                f" + (h01 * {p1})) + ((h11 * 60.0) * {v1})) END")
    velocity = (f"CASE WHEN on_grid THEN {v0} ELSE (((((d00 * {p0}) + ((d10 * 60.0) * {v0}))"
                f" + (d01 * {p1})) + ((d11 * 60.0) * {v1})) * (CAST(1 AS DOUBLE) / 60)) END")
    return position, velocity


_KINEMATICS_SQL = ",\n           ".join(
    f"{expr} AS {side}_{name}"
    for side in ("a", "b")
    for pos, vel in (("x_km", "vx_km_s"), ("y_km", "vy_km_s"), ("z_km", "vz_km_s"))
    for expr, name in zip(_hermite_sql(side, pos, vel), (pos, vel)))

_KINEMATIC_NAMES = [f"{side}_{c}" for side in ("a", "b")
                    for c in ("x_km", "vx_km_s", "y_km", "vy_km_s", "z_km", "vz_km_s")]

#: One-second refinement of every candidate: cubic Hermite states between the bracketing minutes.
REFINE_ENCOUNTERS_SQL = f"""
WITH s AS (
    SELECT norad_id, epoch_us(epoch_ts) AS tu, x_km, y_km, z_km, vx_km_s, vy_km_s, vz_km_s
    FROM ({_SCREEN_SAMPLES_SQL})),
fine AS (
    SELECT id_A, id_B, approx_tca_ts, k, tu, tu - tu % 60000000 AS t0u, tu % 60000000 = 0 AS on_grid,
           CAST((tu % 60000000) // 1000000 AS DOUBLE) * (CAST(1 AS DOUBLE) / 60) AS f
    FROM (SELECT id_A, id_B, approx_tca_ts, k, epoch_us(approx_tca_ts) + k * 1000000 AS tu
          FROM (SELECT *, unnest(range(-90, 90)) AS k FROM ({PROXIMITY_CANDIDATES_SQL})))),
powers AS (SELECT *, f * f AS f2, (f * f) * f AS f3 FROM fine),
basis AS (
    SELECT *, ((2.0 * f3) - (3.0 * f2)) + 1.0 AS h00, (f3 - (2.0 * f2)) + f AS h10,
           (-2.0 * f3) + (3.0 * f2) AS h01, f3 - f2 AS h11,
           (6.0 * f2) - (6.0 * f) AS d00, ((3.0 * f2) - (4.0 * f)) + 1.0 AS d10,
           (-6.0 * f2) + (6.0 * f) AS d01, (3.0 * f2) - (2.0 * f) AS d11
    FROM powers),
states AS (
    SELECT id_A, id_B, approx_tca_ts, k,
           {_KINEMATICS_SQL}
    FROM basis
    LEFT JOIN s a0 ON a0.norad_id = id_A AND a0.tu = t0u
    LEFT JOIN s a1 ON a1.norad_id = id_A AND a1.tu = t0u + 60000000
    LEFT JOIN s b0 ON b0.norad_id = id_B AND b0.tu = t0u
    LEFT JOIN s b1 ON b1.norad_id = id_B AND b1.tu = t0u + 60000000),
samples AS (
    SELECT id_A, id_B, approx_tca_ts, k,
           sqrt((a_x_km - b_x_km) * (a_x_km - b_x_km) + (a_y_km - b_y_km) * (a_y_km - b_y_km)
                + (a_z_km - b_z_km) * (a_z_km - b_z_km)) AS d,
           sqrt((a_vx_km_s - b_vx_km_s) * (a_vx_km_s - b_vx_km_s)
                + (a_vy_km_s - b_vy_km_s) * (a_vy_km_s - b_vy_km_s)
                + (a_vz_km_s - b_vz_km_s) * (a_vz_km_s - b_vz_km_s)) AS rv
    FROM states
    WHERE {" AND ".join(f"NOT {_MISSING.format(c=c)}" for c in _KINEMATIC_NAMES)}),
best AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY id_A, id_B ORDER BY d, k) AS pick FROM samples)
SELECT id_A, id_B, 2440587.5 + CAST(CAST(epoch(approx_tca_ts) AS BIGINT) + k AS DOUBLE) / 86400.0 AS tca_jd,
       d AS miss_distance_km, rv AS relative_velocity_km_s
FROM best WHERE pick = 1 AND d < 10.0
"""

#: Refined encounters of objects with a current element set, with element differences and label.
EVENTS_FROM_EPHEMERIS_SQL = f"""
SELECT r.tca_jd, r.miss_distance_km, r.id_A, r.id_B, r.relative_velocity_km_s,
       abs(a.inclination_deg - b.inclination_deg) AS inclination_diff,
       abs(a.eccentricity - b.eccentricity) AS eccentricity_diff,
       abs(a.raan_deg - b.raan_deg) % 180.0 AS raan_diff,
       CASE WHEN r.miss_distance_km < 1.0 THEN 1 ELSE 0 END AS is_high_risk
FROM ({REFINE_ENCOUNTERS_SQL}) r
JOIN ({LATEST_ELEMENTS_SQL}) a ON a.norad_id = r.id_A
JOIN ({LATEST_ELEMENTS_SQL}) b ON b.norad_id = r.id_B
"""

#: Rows surviving each stage of the ephemeris dataset job.
STAGE_COUNTS_SQL = f"""
WITH events AS ({EVENTS_FROM_EPHEMERIS_SQL})
SELECT 'states' AS stage, COUNT(*) AS n FROM ephemeris
UNION ALL SELECT 'merged_states', COUNT(*) FROM ({EPHEMERIS_UPSERT_SQL})
UNION ALL SELECT 'screen_states', COUNT(*) FROM (
    SELECT DISTINCT norad_id, epoch_ts FROM ({EPHEMERIS_UPSERT_SQL}))
UNION ALL SELECT 'failed_objects', COUNT(*) FROM ({FAILED_TRACKS_SQL})
UNION ALL SELECT 'candidates', COUNT(*) FROM ({PROXIMITY_CANDIDATES_SQL})
UNION ALL SELECT 'events', COUNT(*) FROM events
UNION ALL SELECT 'high_risk', COUNT(*) FROM events WHERE is_high_risk = 1
"""

#: The headed CSV read back gives exactly the dataset job's events.
EVENTS_CSV_EXPORT_SQL = EVENTS_FROM_EPHEMERIS_SQL
