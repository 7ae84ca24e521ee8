"""Time-aligned 3-D proximity self-join.

Only objects at the same time can be close, so states are dealt out by time, each
of them once, and compared where they lie. A task takes some whole times together
and cuts space into cubic cells. Side A keeps its own cell. Side B is copied
into the cells that its ball of radius ``r`` touches. Any two objects closer than
``r`` at the same time therefore meet in exactly one cell: A's own. The exact
distance filter then runs only on neighbours, and no pair is found twice, so no
``distinct`` is needed.

Copies exist only inside a task. Only narrow rows (id, time, position) pass
through the shuffle, and none where the states already lie time by time.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skysieve.functions.geometry import norm3

#: Default screening radius, km.
SCREEN_RADIUS_KM = 25.0
#: Side of a task's cells, in radii. Larger cells need fewer copies and more distances.
CELL_RADII = 16
#: Rows that a task compares together, at least, and distances that it computes at once.
ROWS_TOGETHER, PAIRS_TOGETHER = 100_000, 1 << 20


def _cell(coord: Column, side: float) -> Column:
    # Non-nullable like the coordinates (floor is marked nullable); a NaN coordinate lands in
    # cell 0 and still fails the distance test.
    return F.coalesce(F.floor(coord * F.lit(1.0 / side)), F.lit(0)).cast("bigint")


def _coordinate(name: str) -> Column:
    """A position column made non-nullable (null becomes NaN, which never passes the distance test).

    With nullable join inputs Catalyst infers not-null filters and pushes them
    below the projection that computes the positions, inlining (and so
    evaluating twice) whatever expression produced them.
    """
    return F.coalesce(F.col(name), F.lit(float("nan")))


def _own_cell(states: DataFrame, side: float) -> DataFrame:
    """Add the cell (cx, cy, cz) that holds each position."""
    return states.withColumns({f"c{c}": _cell(F.col(f"{c}_km"), side) for c in "xyz"})


def _touched_cells(states: DataFrame, side: float, radius_km: float) -> DataFrame:
    """Copy each position into every cell that lies within ``radius_km`` of it along the axes."""
    for c in "xyz":
        cells = F.sequence(*[_cell(F.col(f"{c}_km") + F.lit(r), side) for r in (-radius_km, radius_km)])
        states = states.select("*", F.explode(cells).alias(f"c{c}"))
    return states


def _distance(a: str, b: str) -> Column:
    return norm3(*[F.col(f"{a}.{c}_km") - F.col(f"{b}.{c}_km") for c in "xyz"])


def _positions(states: DataFrame, id_col: str, order_col: str, time_col: str) -> DataFrame:
    return states.select(F.col(id_col).alias("id"), F.col(order_col).alias("place"), F.col(time_col).alias("t"),
                         *[_coordinate(c).alias(c) for c in ("x_km", "y_km", "z_km")])


def whole_groups(batches: Iterator[pa.RecordBatch], column: str, least: int = ROWS_TOGETHER) -> Iterator[pa.Table]:
    """The rows in order, cut only where ``column`` changes, at least ``least`` at a time but for the last."""
    held, rows, last = [], 0, None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(column).to_numpy()
        starts = np.flatnonzero(np.diff(keys, prepend=keys[0] if last is None else last))
        if len(starts) and rows >= least:
            yield pa.Table.from_batches([*held, batch.slice(0, starts[-1])])
            held, rows, batch = [], 0, batch.slice(starts[-1])
        held.append(batch)
        rows, last = rows + batch.num_rows, keys[-1]
    if held:
        yield pa.Table.from_batches(held)


def cell_keys(t: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """A number per time and cell. Different cells can share it, so matches are compared in full."""
    key = t.astype(np.int64)
    for c in np.clip(cells, -1e18, 1e18).astype(np.int64).T:
        key = key * 1_000_003 + c
    return key


def matches(keys: np.ndarray, wanted: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of equal values in ``keys`` and ``wanted``, some :data:`PAIRS_TOGETHER` at a time."""
    order = np.argsort(keys, kind="stable")
    first, end = (np.searchsorted(keys[order], wanted, side) for side in ("left", "right"))
    found = np.flatnonzero(end > first)
    first, n = first[found], (end - first)[found]
    before = np.cumsum(n) - n
    cuts = np.flatnonzero(np.diff(before // PAIRS_TOGETHER, prepend=-1))
    for lo, hi in itertools.pairwise([*cuts, len(n)]):
        place = np.arange(n[lo:hi].sum()) + np.repeat(first[lo:hi] - before[lo:hi] + before[lo], n[lo:hi])
        yield order[place], np.repeat(found[lo:hi], n[lo:hi])


def _near_rows(t: np.ndarray, p: np.ndarray, place: np.ndarray, radius: float) -> Iterator[tuple[np.ndarray, ...]]:
    """Row numbers of both sides of each close pair, and their distance."""
    side = CELL_RADII * radius
    own, low, high = (np.floor((p + r) / side) for r in (0.0, -radius, radius))
    keys = cell_keys(t, own)
    rows, cells = [], []
    for upper in itertools.product((False, True), repeat=3):
        rows.append(np.flatnonzero((~np.array(upper) | (high > low)).all(axis=1)))
        cells.append(np.where(upper, high[rows[-1]], low[rows[-1]]))
    rows, cells = np.concatenate(rows), np.concatenate(cells)
    for a, copy in matches(keys, cell_keys(t[rows], cells)):
        b = rows[copy]
        ordered = np.flatnonzero(place[a] < place[b])
        a, b, copy = a[ordered], b[ordered], copy[ordered]
        x, y, z = (p[a] - p[b]).T
        distance = np.sqrt(x * x + y * y + z * z)
        hit = (distance < radius) & (t[a] == t[b]) & (own[a] == cells[copy]).all(axis=1)
        yield a[hit], b[hit], distance[hit]


def close_pairs(states: DataFrame, radius_km: float = SCREEN_RADIUS_KM,
                id_col: str = "norad_id", time_col: str = "epoch_ts",
                order_col: str | None = None, slice_col: str | None = None) -> DataFrame:
    """Every (pair, time) at which two objects are strictly closer than ``radius_km``.

    ``states`` holds one position per object and time (``x_km, y_km, z_km``).
    Side A of a pair is the object with the smaller ``order_col`` (default:
    the id). Output: id_A, id_B, time column, distance_km. Rows with a null
    or NaN coordinate never match. States are dealt out by time, unless ``slice_col``
    names a column by which they lie together already: all rows of a time have the same value,
    and all rows of a value follow each other in one partition (as from
    :func:`~skysieve.operators.tracks.track_states`).
    """
    radius = float(radius_km)
    stamped = dict(states.dtypes)[time_col] == "timestamp"
    t = F.unix_micros(time_col) if stamped else F.col(time_col).cast("bigint")
    rows = states.select(F.col(id_col).cast("bigint").alias("id"), F.col(order_col or id_col).cast("bigint").alias("place"),
                         t.alias("t"), F.col(slice_col or time_col).alias("slice"), "x_km", "y_km", "z_km")
    if slice_col is None:
        rows = rows.drop("slice").dropna().repartition("t").sortWithinPartitions("t").withColumn("slice", F.col("t"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "slice"):
            table = table.drop_null()
            p = np.stack([table[c].to_numpy() for c in ("x_km", "y_km", "z_km")], axis=1)
            finite = np.flatnonzero(np.isfinite(p).all(axis=1))
            ids, place, t = (table[c].to_numpy()[finite] for c in ("id", "place", "t"))
            for a, b, distance in _near_rows(t, p[finite], place, radius):
                yield pa.RecordBatch.from_pydict({"id_A": ids[a], "id_B": ids[b], "t": t[a], "distance_km": distance})

    found = rows.mapInArrow(run, "id_A bigint, id_B bigint, t bigint, distance_km double")
    return found.select("id_A", "id_B", (F.timestamp_micros("t") if stamped else F.col("t")).alias(time_col), "distance_km")


def closest_per_pair(pairs: DataFrame, time_col: str = "epoch_ts") -> DataFrame:
    """The least distance per pair and the earliest time that reaches it.

    A ``min`` over ``(distance, time)`` structs: exact ties go to the earlier
    time, and partial aggregation merges each task's minima before the
    shuffle.
    """
    best = F.min(F.struct(F.col("distance_km").alias("d"), F.col(time_col).alias("t")))
    return (pairs.groupBy("id_A", "id_B").agg(best.alias("m"))
            .select("id_A", "id_B", F.col("m.t").alias(time_col),
                    F.col("m.d").alias("distance_km")))


def pairs_with(states: DataFrame, watched_id: int, radius_km: float = SCREEN_RADIUS_KM,
               id_col: str = "norad_id", time_col: str = "epoch_ts") -> DataFrame:
    """Like :func:`close_pairs` restricted to pairs that include one watched object.

    Only the watched object's few states are copied into neighbouring cells.
    The join's kind is left to the measured sizes, so they are usually
    broadcast and the other objects' states are not shuffled.
    """
    radius = float(radius_km)
    base = _positions(states, id_col, id_col, time_col)
    watched = _touched_cells(base.where(F.col("id") == F.lit(int(watched_id))), 4 * radius, radius).alias("a")
    others = _own_cell(base.where(F.col("id") != F.lit(int(watched_id))), 4 * radius).alias("b")
    same = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("t", "cx", "cy", "cz")]
    return (others.join(watched, same)
            .select(F.col("b.id").alias("other_id"), F.col("b.t").alias(time_col),
                    _distance("a", "b").alias("distance_km"))
            .where(F.col("distance_km") < F.lit(radius)))
