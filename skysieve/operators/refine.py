"""One-second refinement of coarse candidates.

Each candidate expands to its fine offsets (``-90 .. 89`` s by default) with
``explode(sequence(..))``; the closest sample per pair is a struct minimum.
From delivered states, each object's state at a fine time is the cubic
Hermite interpolant between its screening states at the enclosing coarse
times. Those few states (five per object for the default window) are fetched
with one equi-join and packed into a small map per candidate, so the fine
samples never join the state table again.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skysieve.functions.geometry import circular_track, hermite_basis, is_finite, norm3
from skysieve.functions.time import jd_from_unix_seconds
from skysieve.operators.states import POSITION, VELOCITY

#: Fine window: offsets in seconds around the coarse time, both ends included.
FINE_FIRST_S = -90
FINE_LAST_S = 89
#: Refined encounters at or beyond this miss distance are dropped, km.
EVENT_GATE_KM = 10.0

_KINEMATICS = POSITION + VELOCITY


def _coarse_slots(step_s: int, first_s: int, last_s: int) -> list[int]:
    """Coarse offsets (in steps) that bracket any fine offset of the window."""
    lo = math.floor(first_s / step_s)
    hi = math.floor(last_s / step_s) + 1
    return list(range(lo, hi + 1))


def needed_states(candidates: DataFrame, step_s: int = 60, first_s: int = FINE_FIRST_S,
                  last_s: int = FINE_LAST_S) -> DataFrame:
    """Objects and coarse times whose states :func:`refine_passes` interpolates between.

    One row per candidate and needed state: id_A, id_B, approx_tca_ts, slot, norad_id, epoch_ts.
    """
    slots = _coarse_slots(step_s, first_s, last_s)
    wanted = F.explode(F.array(*[
        F.struct(F.lit(side_no * len(slots) + k).alias("slot"), F.col(id_col).alias("norad_id"),
                 F.timestamp_micros(F.unix_micros("approx_tca_ts")
                                    + F.lit(slot * step_s * 1_000_000)).alias("epoch_ts"))
        for side_no, id_col in enumerate(("id_A", "id_B"))
        for k, slot in enumerate(slots)]))
    pair = ["id_A", "id_B", "approx_tca_ts"]
    return candidates.select(*pair, wanted.alias("w")).select(*pair, "w.*")


def refine_from_states(candidates: DataFrame, states: DataFrame, step_s: int = 60,
                       first_s: int = FINE_FIRST_S, last_s: int = FINE_LAST_S,
                       gate_km: float = EVENT_GATE_KM) -> DataFrame:
    """:func:`refine_passes` below ``gate_km``, for candidates with one coarse time per pair.

    Output: id_A, id_B, tca_jd, miss_distance_km, relative_velocity_km_s.
    """
    return (refine_passes(candidates, states, step_s, first_s, last_s)
            .where(F.col("miss_distance_km") < F.lit(float(gate_km))).drop("approx_tca_ts"))


def refine_passes(candidates: DataFrame, states: DataFrame, step_s: int = 60,
                  first_s: int = FINE_FIRST_S, last_s: int = FINE_LAST_S) -> DataFrame:
    """Closest one-second approach per candidate, interpolated from screening states.

    ``candidates``: id_A, id_B, approx_tca_ts. ``states``: norad_id, epoch_ts and
    the six kinematic columns. A fine time is skipped when either object lacks
    a needed state or a needed value is null or NaN; a candidate with no fine
    time left has null results or no row.
    Output: the candidate, tca_jd, miss_distance_km, relative_velocity_km_s.
    """
    slots = _coarse_slots(step_s, first_s, last_s)
    n_slots = len(slots)
    pair = ["id_A", "id_B", "approx_tca_ts"]
    needs = needed_states(candidates, step_s, first_s, last_s)
    fetched = needs.join(states.select("norad_id", "epoch_ts", *_KINEMATICS),
                         ["norad_id", "epoch_ts"])
    packed = fetched.groupBy(*pair).agg(F.map_from_entries(F.collect_list(F.struct(
        "slot", F.struct(*_KINEMATICS)))).alias("st"))

    # One row per pair and coarse interval j (covering offsets j*step .. (j+1)*step - 1),
    # carrying the interval's end states; then one row per fine second inside it.
    segments = packed.select(*pair, "st", F.explode(F.sequence(
        F.lit(math.floor(first_s / step_s)), F.lit(math.floor(last_s / step_s)))).alias("j"))
    lookups = {}
    for side_no, side in enumerate(("a", "b")):
        key0 = F.lit(side_no * n_slots - slots[0]) + F.col("j")
        lookups[f"{side}0"] = F.element_at(F.col("st"), key0)
        lookups[f"{side}1"] = F.element_at(F.col("st"), key0 + F.lit(1))
    segments = segments.select(*pair, "j", *[c.alias(n) for n, c in lookups.items()])
    seg_first = F.greatest(F.lit(first_s), F.col("j") * F.lit(step_s))
    seg_last = F.least(F.lit(last_s), (F.col("j") + F.lit(1)) * F.lit(step_s) - F.lit(1))
    fine = segments.select(*pair, "j", "a0", "a1", "b0", "b1",
                           F.explode(F.sequence(seg_first, seg_last)).alias("k"))
    s_frac = (F.col("k") - F.col("j") * F.lit(step_s)).cast("double") * F.lit(1.0 / step_s)
    fine = fine.select(*pair, "k", "a0", "a1", "b0", "b1",
                       (F.col("k") == F.col("j") * F.lit(step_s)).alias("on_grid"),
                       *[c.alias(n) for n, c in hermite_basis(s_frac).items()])
    at_grid = F.col("on_grid")

    h = F.lit(float(step_s))
    kin = {}
    for side in ("a", "b"):
        s0, s1 = F.col(f"{side}0"), F.col(f"{side}1")
        for p, v in zip(POSITION, VELOCITY):
            pos = (F.col("h00") * s0[p] + F.col("h10") * h * s0[v]
                   + F.col("h01") * s1[p] + F.col("h11") * h * s1[v])
            vel = (F.col("d00") * s0[p] + F.col("d10") * h * s0[v]
                   + F.col("d01") * s1[p] + F.col("d11") * h * s1[v]) * F.lit(1.0 / step_s)
            kin[f"{side}_{p}"] = F.when(at_grid, s0[p]).otherwise(pos)
            kin[f"{side}_{v}"] = F.when(at_grid, s0[v]).otherwise(vel)
    fine = fine.select(*pair, "k", *[c.alias(n) for n, c in kin.items()])

    valid = F.lit(True)
    for name in kin:
        valid = valid & is_finite(F.col(name))
    miss = norm3(*[F.col(f"a_{p}") - F.col(f"b_{p}") for p in POSITION])
    rel_v = norm3(*[F.col(f"a_{v}") - F.col(f"b_{v}") for v in VELOCITY])
    samples = fine.select(*pair, "k", miss.alias("d"), rel_v.alias("rv"), valid.alias("ok"))
    # Invalid samples become null structs, which min skips. A filter here would be pushed
    # below the projections with every interpolant inlined into it, multiplying the code.
    best = samples.groupBy(*pair).agg(
        F.min(F.when(F.col("ok"), F.struct("d", "k", "rv"))).alias("m"))
    tca_s = F.unix_seconds("approx_tca_ts") + F.col("m.k")
    return best.select(*pair, jd_from_unix_seconds(tca_s).alias("tca_jd"),
                       F.col("m.d").alias("miss_distance_km"),
                       F.col("m.rv").alias("relative_velocity_km_s"))


TRACK_ELEMENTS = ["epoch_offset_s", "mean_motion", "inclination_deg", "raan_deg",
                  "arg_perigee_deg", "mean_anomaly_deg"]


def track_at(t_seconds: Column, prefix: str = "") -> dict[str, Column]:
    """Stand-in track of the object whose elements sit in ``<prefix><element>`` columns."""
    return circular_track(t_seconds, *[F.col(f"{prefix}{c}") for c in TRACK_ELEMENTS])


def refine_on_tracks(candidates: DataFrame, objects: DataFrame, anchor_jd: float,
                     step_s: int = 60, first_s: int = FINE_FIRST_S,
                     last_s: int = FINE_LAST_S, gate_km: float = EVENT_GATE_KM,
                     key_col: str = "norad_id", not_before_s: int | None = None) -> DataFrame:
    """Closest one-second approach per candidate, evaluating both stand-in tracks exactly.

    ``candidates``: id_A, id_B and the coarse ``step`` of their closest sample
    (ids are ``key_col`` values). ``objects``: ``key_col`` plus the track element
    columns (``epoch_offset_s`` counts seconds from the anchor). Output: id_A,
    id_B, tca_jd, miss_distance_km, relative_velocity_km_s; tca_jd is
    ``anchor_jd + seconds / 86400``. Seconds below ``not_before_s`` don't count, if it is given.
    """
    els = objects.select(key_col, *TRACK_ELEMENTS)
    side_a = els.select(F.col(key_col).alias("id_A"), *[F.col(c).alias(f"a_{c}") for c in TRACK_ELEMENTS])
    side_b = els.select(F.col(key_col).alias("id_B"), *[F.col(c).alias(f"b_{c}") for c in TRACK_ELEMENTS])
    # Dealt out by pair, so that an object with many partners doesn't keep them on one task.
    with_els = (candidates.select("id_A", "id_B", "step").join(side_a, "id_A").join(side_b, "id_B")
                .repartition("id_A", "id_B", "step"))
    t = (F.col("step") * F.lit(int(step_s)) + F.col("k")).cast("double")
    fine = with_els.select("*", F.explode(F.sequence(F.lit(first_s), F.lit(last_s))).alias("k"))
    a, b = track_at(t, "a_"), track_at(t, "b_")
    miss = norm3(*[a[p] - b[p] for p in POSITION])
    rel_v = norm3(*[a[v] - b[v] for v in VELOCITY])
    samples = fine.select("id_A", "id_B", "step", "k", miss.alias("d"), rel_v.alias("rv"))
    # Samples with a NaN distance become null structs, which min skips (no filter to inline).
    counts = is_finite(F.col("d"))
    if not_before_s is not None:
        counts &= F.col("step") * F.lit(int(step_s)) + F.col("k") >= F.lit(not_before_s)
    best = samples.groupBy("id_A", "id_B", "step").agg(
        F.min(F.when(counts, F.struct("d", "k", "rv"))).alias("m"))
    seconds = (F.col("step") * F.lit(int(step_s)) + F.col("m.k")).cast("double")
    return (best.where(F.col("m.d") < F.lit(float(gate_km)))
            .select("id_A", "id_B",
                    (F.lit(float(anchor_jd)) + seconds / F.lit(86400.0)).alias("tca_jd"),
                    F.col("m.d").alias("miss_distance_km"),
                    F.col("m.rv").alias("relative_velocity_km_s")))
