"""Jobs that are run again on the folder of an earlier or stopped run."""

from __future__ import annotations

import pytest

from skysieve import stages
from skysieve.operators.elements import DuplicateObjectError, require_unique_ids, select_leo_from_file
from skysieve.plans import catalog, screening


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_stage_is_reused_only_if_it_fits(spark, tmp_path):
    folder, made = str(tmp_path / "stage"), []

    def make(n):
        made.append(n)
        return spark.range(n)

    (tmp_path / "stage" / ("0-" + stages.key_of([1])) / "_temporary").mkdir(parents=True)  # a stopped write
    for key, n, want in (([1], 3, 3), ([1], 4, 3), ([2], 5, 5), ([1], 6, 3)):
        assert stages.saved(spark, folder, key, lambda n=n: make(n)).count() == want
    assert made == [3, 5]


def test_changed_radius_is_screened_again(spark, sf001, tmp_path):
    out = str(tmp_path / "run")
    wide = screening.proximity_candidates(spark, sf001, output_dir=out).count()
    narrow = screening.proximity_candidates(spark, sf001, radius_km=2.0, output_dir=out)
    assert 0 <= narrow.count() < wide
    assert _rows(narrow) == _rows(screening.proximity_candidates(spark, sf001, radius_km=2.0))


def test_empty_export_replaces_an_older_one(spark, sf001, tmp_path):
    from skysieve.sources import tables
    source = tmp_path / "tables"
    tables.read_tle_lines(spark, sf001).write.parquet(str(source / "tle_lines.parquet"))
    tables.read_ephemeris(spark, sf001).write.parquet(str(source / "ephemeris.parquet"))
    out = str(tmp_path / "export")
    full = screening.events_csv_export(spark, str(source), out).collect()
    assert full and _rows(screening.events_csv_export(spark, str(source), out)) == sorted(map(tuple, full))
    tables.read_ephemeris(spark, sf001).limit(0).write.mode("overwrite").parquet(str(source / "ephemeris.parquet"))
    assert screening.events_csv_export(spark, str(source), out).collect() == []


def test_large_file_is_selected_whole_and_all_repeats_are_reported(spark, tmp_path):
    # Made-up records of one large file, with a few repeated ids.
    records = spark.range(7000).selectExpr("'f' AS source_file", "id AS record_no", "id % 6980 AS norad_id", "'x' AS name",
                                           "15.0D AS mean_motion", "'' AS line1", "'' AS line2")
    selected = select_leo_from_file(records, "f")
    assert selected.count() == 7000
    with pytest.raises(DuplicateObjectError, match="^20 object ids"):
        require_unique_ids(selected, str(tmp_path / "repeated"))
    assert spark.read.parquet(str(tmp_path / "repeated")).count() == 20
