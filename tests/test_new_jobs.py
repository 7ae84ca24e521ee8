"""Passes, backtest, text files and the run from scratch, against direct calculations."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from skysieve import stages
from skysieve.operators import model as mdl
from skysieve.plans import catalog, screening
from skysieve.sources import tables


@pytest.fixture
def few_rounds(monkeypatch):
    """The jobs' logic is the same with fewer boosting rounds."""
    whole = mdl.boosted_trees

    def short(*args):
        pipeline = whole(*args)
        pipeline.getStages()[-1].setMaxIter(3)
        return pipeline

    monkeypatch.setattr(mdl, "boosted_trees", short)


def test_passes(spark, sf001):
    found = screening.close_passes_from_ephemeris(spark, sf001).collect()
    positions = defaultdict(dict)
    states = screening.screening_states(spark, sf001)
    failed = {r.norad_id for r in screening.failed_tracks(spark, sf001).collect()}
    for r in states.collect():
        if r.norad_id not in failed:
            positions[r.epoch_ts][r.norad_id] = (r.x_km, r.y_km, r.z_km)
    near = defaultdict(dict)
    for time, at in positions.items():
        for a in at:
            for b in at:
                if a < b:
                    d = sum((x - y) ** 2 for x, y in zip(at[a], at[b], strict=True)) ** 0.5
                    if d < 25:
                        near[a, b][time] = d
    expected, minute = set(), dt.timedelta(minutes=1)
    for pair, times in near.items():
        for start in (t for t in times if t - minute not in times):
            run = [start]
            while run[-1] + minute in times:
                run.append(run[-1] + minute)
            best = min(run, key=lambda t: (times[t], t))
            expected.add((*pair, start, run[-1], best))
    assert {(r.id_A, r.id_B, r.start_ts, r.end_ts, r.closest_ts) for r in found} == expected and expected
    events = {(r.id_A, r.id_B): r.miss_distance_km for r in screening.refine_encounters(spark, sf001).collect()}
    best = defaultdict(list)
    for r in found:
        best[r.id_A, r.id_B].append((r.coarse_distance_km, r.closest_ts, r.miss_distance_km))
    assert all(min(best[pair])[2] == miss for pair, miss in events.items())


def test_text_files(spark, sf001, tmp_path):
    lines = tables.read_tle_lines(spark, sf001)
    names = [r[0] for r in lines.select("source_file").distinct().collect()]
    for i, name in enumerate(names):
        rows = lines.where(lines.source_file == name).orderBy("line_no").collect()
        (tmp_path / f"name=f{i}").mkdir()
        (tmp_path / f"name=f{i}" / "catalog.txt").write_bytes("".join(r.value + "\n" for r in rows).encode())
    found = catalog.ingest_text_files(spark, str(tmp_path), folder_column="name").collect()
    want = catalog.ingest_catalog(spark, sf001).collect()
    assert {(names[int(r.source_file[1:])], *r[1:]) for r in found} == {tuple(r) for r in want} and len(found) == len(want)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        catalog.ingest_text_files(spark, str(tmp_path / "none"))
