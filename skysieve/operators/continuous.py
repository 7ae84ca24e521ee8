"""Tracks between samples: segments, resampling, and closest approaches at any instant.

Two consecutive states of an object, if they are close enough in time, span a
segment on which its position is the cubic Hermite interpolant. The search for
close approaches compares segments and not samples, so a fast pass between two
samples is found like any other. Segments are dealt out by time and cut into short
slices. In each, an object stays within a ball that its greatest possible speed
bounds, and only objects whose balls come near each other are compared. There
the least distance of two cubics is found exactly, not by sampling.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skysieve.functions.geometry import hermite_basis, norm3
from skysieve.operators.proximity import cell_keys, matches, whole_groups
from skysieve.operators.refine import EVENT_GATE_KM
from skysieve.operators.states import POSITION, VELOCITY, complete_states, on_coarse_grid

#: States further apart than this leave a gap in the track, seconds.
MAX_GAP_S = 120
#: Segments are formed within blocks of this length, so that one object's track is not one task.
BLOCK_US = 6 * 3600 * 1_000_000
#: Time slices of the search, and the side of its cells.
SLICE_US, CELL_KM = 30 * 1_000_000, 800.0
#: Slices that are dealt out together.
SLICES_TOGETHER = 4


def track_segments(states: DataFrame, max_gap_s: float = MAX_GAP_S) -> DataFrame:
    """Each state with the next one of its object, if that is at most ``max_gap_s`` later.

    ``states`` holds one row per norad_id and epoch_ts. Output: norad_id, t0 and t1
    (microseconds), the states there as structs p0 and p1, and ``ends``: no segment follows.
    """
    t, gap = F.unix_micros("epoch_ts"), int(max_gap_s * 1_000_000)
    # A block also gets the states shortly after it, so tracks run on across its end.
    blocks = F.sequence(F.floor((t - 2 * gap) / BLOCK_US), F.floor(t / BLOCK_US))
    rows = states.select("norad_id", t.alias("t0"), F.struct(*POSITION, *VELOCITY).alias("p0"),
                         F.explode(blocks).alias("block"))
    in_order = Window.partitionBy("norad_id", "block").orderBy("t0")
    rows = rows.select("*", F.lead("t0").over(in_order).alias("t1"), F.lead("p0").over(in_order).alias("p1"),
                       F.lead("t0", 2).over(in_order).alias("t2"))
    own = F.floor(F.col("t0") / BLOCK_US) == F.col("block")
    return (rows.where(own & (F.col("t1") - F.col("t0") <= gap))
            .select("norad_id", "t0", "t1", "p0", "p1", F.coalesce(F.col("t2") - F.col("t1") > gap, F.lit(True)).alias("ends")))


def _interpolated(t: Column) -> dict[str, Column]:
    """Position and velocity on a segment at time ``t`` in microseconds."""
    h = (F.col("t1") - F.col("t0")) / F.lit(1e6)
    basis = hermite_basis((t - F.col("t0")) / (F.col("t1") - F.col("t0")))
    out = {}
    for p, v in zip(POSITION, VELOCITY, strict=True):
        ends = (F.col(f"p0.{p}"), F.col(f"p0.{v}") * h, F.col(f"p1.{p}"), F.col(f"p1.{v}") * h)
        for name, kind, scale in ((p, "h", F.lit(1.0)), (v, "d", h)):
            terms = [basis[f"{kind}{k}"] * end for k, end in zip(("00", "10", "01", "11"), ends, strict=True)]
            out[name] = (terms[0] + terms[1] + terms[2] + terms[3]) / scale
    return out


def resampled(states: DataFrame, step_s: int = 60, max_gap_s: float = MAX_GAP_S) -> DataFrame:
    """One state per object and coarse time, interpolated where none was delivered at that very time.

    ``states`` may lie at any time (see :func:`~skysieve.operators.states.current_states`). A
    delivered coarse state stays as it is, failed ones too. Nothing is made up across gaps
    above ``max_gap_s`` or next to a state that lacks a value.
    """
    step = int(step_s) * 1_000_000
    delivered = states.where(on_coarse_grid(F.col("epoch_ts"), step_s))
    first, last = F.floor(F.col("t0") / step) + 1, F.ceil(F.col("t1") / step) - 1
    between = (track_segments(states, max_gap_s).where(first <= last)
               .select("*", F.explode(F.sequence(first * step, last * step, F.lit(step))).alias("t")))
    made = between.select("norad_id", F.timestamp_micros("t").alias("epoch_ts"),
                          *[c.alias(name) for name, c in _interpolated(F.col("t")).items()])
    return delivered.select(*made.columns).unionAll(complete_states(made))


def _slices(segments: DataFrame) -> DataFrame:
    """Segments cut at slice borders, with the ball that holds the object from ``lo`` to ``hi``.

    All slices of one ``part`` of the time follow each other in one partition.
    """
    # A track's last instant can begin a slice of its own.
    first = F.floor(F.col("t0") / SLICE_US)
    last = F.floor((F.col("t1") - F.when(F.col("ends"), 0).otherwise(1)) / SLICE_US)
    parts = F.sequence(F.floor(first / SLICES_TOGETHER), F.floor(last / SLICES_TOGETHER))
    dealt = segments.select("*", F.explode(parts).alias("part")).repartition("part").sortWithinPartitions("part")
    start = F.col("part") * SLICES_TOGETHER
    own = F.sequence(F.greatest(first, start), F.least(last, start + (SLICES_TOGETHER - 1)))
    cut = dealt.select("*", F.explode(own).alias("slice"))
    cut = cut.select("*", F.greatest("t0", F.col("slice") * SLICE_US).alias("lo"),
                     F.least("t1", (F.col("slice") + 1) * SLICE_US).alias("hi"))
    h = (F.col("t1") - F.col("t0")) / F.lit(1e6)
    middle = _interpolated((F.col("lo") + F.col("hi")) / 2)
    # The speed of a cubic stays below the largest of its derivative's three control points.
    inner = [3 * (F.col(f"p1.{p}") - F.col(f"p0.{p}")) / h - F.col(f"p0.{v}") - F.col(f"p1.{v}")
             for p, v in zip(POSITION, VELOCITY, strict=True)]
    speed = F.greatest(norm3(*inner), *[norm3(*[F.col(f"{end}.{v}") for v in VELOCITY]) for end in ("p0", "p1")])
    reach = speed * (F.col("hi") - F.col("lo")) / F.lit(2e6)
    return cut.select("norad_id", "part", "slice", "lo", "hi", "t0", "t1", reach.alias("reach"),
                      *[middle[p].alias(f"m_{p}") for p in POSITION],
                      *[F.col(f"{end}.{c}").alias(f"{end}_{c}") for end in ("p0", "p1") for c in (*POSITION, *VELOCITY)])


def _in_cells(middle: np.ndarray, radius: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A row per ball and cell that it may touch: the ball's number, the cell and the ball's lowest cell."""
    low, high = (np.floor((middle + sign * radius[:, None]) / CELL_KM) for sign in (-1, 1))
    wide = (high - low).astype(np.int64) + 1
    n = wide.prod(axis=1)
    row = np.repeat(np.arange(len(n)), n)
    nth, (x, y, _) = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n), wide[row].T
    return row, low[row] + np.stack([nth % x, nth // x % y, nth // (x * y)], axis=1), low[row]


def _near_slices(s: dict[str, np.ndarray], gate_km: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of the slices whose balls come within ``gate_km`` while both last, smaller id first."""
    middle = np.stack([s[f"m_{p}"] for p in POSITION], axis=1)
    row_a, cell_a, low_a = _in_cells(middle, s["reach"])
    row_b, cell_b, low_b = _in_cells(middle, s["reach"] + gate_km)
    for i, j in matches(cell_keys(s["slice"][row_a], cell_a), cell_keys(s["slice"][row_b], cell_b)):
        ordered = np.flatnonzero(s["norad_id"][row_a[i]] < s["norad_id"][row_b[j]])
        i, j = i[ordered], j[ordered]
        a, b = row_a[i], row_b[j]
        near = np.linalg.norm(middle[a] - middle[b], axis=1) < s["reach"][a] + s["reach"][b] + gate_km
        # Two balls can share several cells; the lowest common one counts.
        once = (cell_a[i] == cell_b[j]).all(axis=1) & (cell_a[i] == np.maximum(low_a[i], low_b[j])).all(axis=1)
        together = (s["slice"][a] == s["slice"][b]) & (np.maximum(s["lo"][a], s["lo"][b]) <= np.minimum(s["hi"][a], s["hi"][b]))
        hit = near & once & together
        yield a[hit], b[hit]


def closest_approaches(states: DataFrame, gate_km: float = EVENT_GATE_KM,
                       max_gap_s: float = MAX_GAP_S) -> DataFrame:
    """The closest approach of every pair that comes within ``gate_km`` at any instant.

    ``states`` holds one row per norad_id and epoch_ts with position and velocity, at any
    times; rows that lack a value are left out. Output, one row per pair: id_A (the
    smaller id), id_B, tca_ts, miss_distance_km, relative_velocity_km_s. The earliest
    instant counts if several are equally close.
    """
    gate_km = float(gate_km)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "part"):
            s = {name: table[name].to_numpy() for name in table.column_names}
            finite = np.isfinite(sum(s[c] for c in ("reach", *[f"m_{p}" for p in POSITION])))
            s = {name: values[finite] for name, values in s.items()}
            for a, b in _near_slices(s, gate_km):
                lo, hi = np.maximum(s["lo"][a], s["lo"][b]), np.minimum(s["hi"][a], s["hi"][b])
                motion = (*_relative(s, a, b, lo), *_relative(s, a, b, hi), (hi - lo) / 1e6)
                near = np.flatnonzero(_may_reach(*motion, gate_km))
                a, b, lo, hi = a[near], b[near], lo[near], hi[near]
                u, miss, speed = least_distance(*[x[near] for x in motion])
                hit = np.flatnonzero(miss < gate_km)
                yield pa.RecordBatch.from_pydict({
                    "id_A": s["norad_id"][a[hit]], "id_B": s["norad_id"][b[hit]],
                    "d": miss[hit], "t": (lo + np.rint(u * (hi - lo)).astype(np.int64))[hit], "v": speed[hit]})

    slices = _slices(track_segments(complete_states(states).where("norad_id IS NOT NULL"), max_gap_s))
    found = slices.mapInArrow(run, "id_A bigint, id_B bigint, d double, t bigint, v double")
    return found.groupBy("id_A", "id_B").agg(F.min(F.struct("d", "t", "v")).alias("m")).select(
        "id_A", "id_B", F.timestamp_micros("m.t").alias("tca_ts"), F.col("m.d").alias("miss_distance_km"),
        F.col("m.v").alias("relative_velocity_km_s"))


def _relative(s: dict[str, np.ndarray], a: np.ndarray, b: np.ndarray, t: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Position and velocity of the objects in rows ``b`` seen from those in rows ``a`` at time ``t``."""
    found = []
    for row in (a, b):
        t0, t1 = s["t0"][row], s["t1"][row]
        p0, v0, p1, v1 = (np.stack([s[f"{end}_{c}"][row] for c in names], axis=1)
                          for end in ("p0", "p1") for names in (POSITION, VELOCITY))
        h = ((t1 - t0) / 1e6)[:, None]
        c = _cubic(p0, v0, p1, v1, h)
        u = ((t - t0) / (t1 - t0))[:, None]
        found.append((_value(c, u), _slope(c, u) / h))
    (pa_, va), (pb, vb) = found
    return pb - pa_, vb - va


def _may_reach(d0: np.ndarray, w0: np.ndarray, d1: np.ndarray, w1: np.ndarray, seconds: np.ndarray,
               gate_km: float) -> np.ndarray:
    """Which relative motions can come within ``gate_km``, by their greatest possible speed."""
    inner = 3 * (d1 - d0) / np.where(seconds > 0, seconds, 1)[:, None] - w0 - w1
    speed = np.max([np.linalg.norm(v, axis=1) for v in (w0, inner, w1)], axis=0)
    return (np.linalg.norm(d0, axis=1) + np.linalg.norm(d1, axis=1) - speed * seconds) / 2 < gate_km


def _cubic(p0: np.ndarray, v0: np.ndarray, p1: np.ndarray, v1: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, ...]:
    """Coefficients, lowest first, of the Hermite cubic over a fraction from 0 to 1."""
    return p0, h * v0, 3 * (p1 - p0) - h * (2 * v0 + v1), 2 * (p0 - p1) + h * (v0 + v1)


def _value(c: tuple[np.ndarray, ...], s: np.ndarray) -> np.ndarray:
    return c[0] + s * (c[1] + s * (c[2] + s * c[3]))


def _slope(c: tuple[np.ndarray, ...], s: np.ndarray) -> np.ndarray:
    return c[1] + s * (2 * c[2] + 3 * s * c[3])


def least_distance(d0: np.ndarray, w0: np.ndarray, d1: np.ndarray, w1: np.ndarray, seconds: np.ndarray,
                   pieces: int = 16) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where a cubic relative motion comes closest to zero: fraction of the time, distance and speed.

    ``d`` and ``w`` are relative positions and velocities at both ends, one row per motion. The
    distance falls before a minimum and rises after it; each piece in which that changes is halved
    until the minimum is found. Both ends count too.
    """
    h = seconds[:, None]
    c = _cubic(d0, w0, d1, w1, h)

    def rising(rows: np.ndarray | slice, s: np.ndarray) -> np.ndarray:
        own = tuple(x[rows] for x in c)
        return (_value(own, s) * _slope(own, s)).sum(axis=1) > 0

    nodes = np.arange(pieces + 1) / pieces
    up = np.stack([rising(slice(None), np.full((len(h), 1), s)) for s in nodes], axis=1)
    row, piece = np.nonzero(~up[:, :-1] & up[:, 1:])
    low, high = nodes[piece][:, None], nodes[piece + 1][:, None]
    for _ in range(32):
        middle = (low + high) / 2
        after = rising(row, middle)[:, None]
        low, high = np.where(after, low, middle), np.where(after, middle, high)
    row = np.r_[np.arange(len(h)), np.arange(len(h)), row]
    s = np.r_[np.zeros(len(h)), np.ones(len(h)), high[:, 0]]
    own = tuple(x[row] for x in c)
    distance = np.sqrt((_value(own, s[:, None])**2).sum(axis=1))
    order = np.lexsort((s, distance, row))
    best = order[np.searchsorted(row[order], np.arange(len(h)))]
    velocity = _slope(tuple(x[best] for x in own), s[best][:, None]) / np.where(h > 0, h, 1)
    speed = np.sqrt((np.where(h > 0, velocity, w0)**2).sum(axis=1))
    return s[best], distance[best], speed
