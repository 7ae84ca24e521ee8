"""Streaming state ingest over a made-up landing folder, stopped and resumed."""

from __future__ import annotations

import datetime as dt

import pytest

from skysieve.operators import states as st
from skysieve.schemas import EPHEMERIS
from skysieve.streaming.batch_log import BatchLog
from skysieve.streaming.jobs import StateStream, StreamFolders, await_all

T0 = dt.datetime(2026, 3, 1)


def _row(state_id, norad, minute, x, received_h, provider="p1"):
    return (state_id, norad, T0 + dt.timedelta(minutes=minute), x, 0.0, 0.0, 0.0, 7.5, 0.0,
            provider, T0 + dt.timedelta(hours=received_h))


FIRST = [_row(1, 10, 0, 7000.0, 1), _row(2, 11, 0, 7003.0, 1), _row(3, 10, 1, 7000.1, 1),
         _row(4, 11, 1, 7003.1, 1)]
# Second wave: a copy, a correction that brings the pair closer, and a row three days late.
SECOND = [_row(1, 10, 0, 7000.0, 1), _row(5, 11, 1, 7000.2, 5), _row(6, 12, 0, 7001.0, 72)]


def test_batch_log_skips_replayed_batches(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path / "log"), EPHEMERIS)
    df = spark.createDataFrame(FIRST, EPHEMERIS)
    assert log.append(df, 0) is True
    assert log.append(df, 0) is False
    assert log.read().count() == len(FIRST)


@pytest.mark.parametrize("max_live", [16, 1], ids=["no_compaction", "compact_every_batch"])
def test_stream_resumes_and_equals_batch_merge(spark, tmp_path, max_live):
    landing = tmp_path / "landing"
    job = StateStream(spark, StreamFolders(str(tmp_path / "job")), screen=True, max_live=max_live)

    def run():
        stream = spark.readStream.schema(EPHEMERIS).option("maxFilesPerTrigger", 1).parquet(str(landing))
        await_all([job.start(stream, once=True)])

    spark.createDataFrame(FIRST, EPHEMERIS).write.parquet(str(landing / "wave=0"))
    run()
    first = {(r["id_A"], r["id_B"]): r["coarse_distance_km"] for r in job.current_candidates().collect()}
    assert first == {(10, 11): 3.0}
    spark.createDataFrame(SECOND, EPHEMERIS).write.parquet(str(landing / "wave=1"))
    run()
    everything = spark.createDataFrame(FIRST + SECOND, EPHEMERIS)
    want = sorted(tuple(r) for r in st.merge_states(everything).select(*st.STATE_COLUMNS).collect())
    assert sorted(tuple(r) for r in job.current_states().collect()) == want
    final = {(r["id_A"], r["id_B"]): round(r["coarse_distance_km"], 6)
             for r in job.current_candidates().collect()}
    assert final == {(10, 11): 0.1, (10, 12): 1.0, (11, 12): 2.0}
    if max_live == 1:
        for log in (job.states, job.pairs, job.screened):
            assert log.live_folder_count() <= 2


def test_touched_times_are_screened_with_one_shuffle(spark, capsys):
    from skysieve.operators.screening import close_pairs_at

    nan = float("nan")
    rows = [*FIRST, *SECOND, _row(7, 13, 0, nan, 1), _row(8, 14, 0, 7000.5, 1), _row(9, 14, 0, 9000.0, 2, "p2")]
    deliveries = spark.createDataFrame(rows, EPHEMERIS)
    pairs = close_pairs_at(deliveries, spark.createDataFrame([(T0,)], "epoch_ts timestamp").hint("broadcast"))
    capsys.readouterr()
    pairs.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
    found = {(r["id_A"], r["id_B"], r["epoch_ts"]): r["distance_km"] for r in pairs.collect()}
    assert found == {(10, 11, T0): 3.0, (10, 12, T0): 1.0, (11, 12, T0): 2.0}


def test_only_current_samples_fail_an_object(spark):
    nan = float("nan")
    rows = [*FIRST, _row(5, 10, 0, nan, 0), _row(6, 11, 1, nan, 2), _row(7, 12, 0.5, nan, 1)]
    deliveries = spark.createDataFrame(rows, EPHEMERIS)
    assert [r["norad_id"] for r in st.failed_objects(deliveries).collect()] == [11]  # 10 was corrected, 12 is off the grid


def test_catalog_stream_compaction_keeps_the_current_catalog(spark, tmp_path, sf001):
    from skysieve.operators import elements as el
    from skysieve.plans.catalog import current_catalog
    from skysieve.schemas import TLE_LINES
    from skysieve.sources import tables
    from skysieve.streaming.jobs import CatalogStream

    landing = tmp_path / "landing"
    # Whole element files per landed Parquet file, as a landing system delivers them.
    tables.read_tle_lines(spark, sf001).repartition("source_file").write.parquet(str(landing))
    job = CatalogStream(spark, StreamFolders(str(tmp_path / "job")), max_live=1)
    stream = spark.readStream.schema(TLE_LINES).option("maxFilesPerTrigger", 2).parquet(str(landing))
    await_all([job.start(stream, once=True)])
    want = current_catalog(spark, sf001).select(*el.LATEST_COLUMNS)
    assert sorted(tuple(r) for r in job.current().collect()) == sorted(tuple(r) for r in want.collect())
    assert job.elements.live_folder_count() <= 2


def test_files_split_over_batches_lose_no_record(spark, tmp_path, sf001):
    from skysieve.operators import catalog as cat
    from skysieve.operators import elements as el
    from skysieve.plans.catalog import current_catalog
    from skysieve.schemas import TLE_LINES
    from skysieve.sources import tables
    from skysieve.streaming.jobs import CatalogStream

    lines = tables.read_tle_lines(spark, sf001)
    job = CatalogStream(spark, StreamFolders(str(tmp_path / "job")))
    for part, rows in enumerate((lines.where("line_no < 10"), lines.where("line_no >= 10"))):
        rows.coalesce(1).write.parquet(str(tmp_path / "landing" / f"part={part}"))
        stream = spark.readStream.schema(TLE_LINES).parquet(str(tmp_path / "landing"))
        await_all([job.start(stream, once=True)])
    want = current_catalog(spark, sf001).select(*el.LATEST_COLUMNS)
    assert sorted(map(tuple, job.current().collect())) == sorted(map(tuple, want.collect()))
    rejects = cat.rejected_groups(cat.classify_groups(lines))
    assert sorted(map(repr, job.current_rejects().collect())) == sorted(map(repr, rejects.collect()))
