"""Element-set ingest jobs: validated catalog, rejects, monitoring and the current catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skysieve import stages
from skysieve.operators import catalog as cat
from skysieve.operators import elements as el
from skysieve.session import new_run_dir
from skysieve.sources import tables
from skysieve.sources.text_files import scan_lines
from skysieve.sources.csv import read_csv_table, write_csv_table
from skysieve.schemas import CATALOG


def ingest_catalog(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Checksum-mode ingest: write the accepted catalog and the rejected groups.

    Returns the catalog records (source_file, record_no, name, norad_id,
    mean_motion, line1, line2) as written.
    """
    out = output_dir or new_run_dir(spark, "ingest_catalog")
    return write_catalog(tables.read_tle_lines(spark, tables_dir), out)


def write_catalog(lines: DataFrame, out: str) -> DataFrame:
    """Frame and check element lines, write every group to ``out``/groups, return the accepted ones.

    One write, partitioned by ``accepted``, holds the catalog and the rejects with
    their reason.
    """
    groups = cat.classify_groups(lines).withColumn("accepted", F.col("reason").isNull())
    path = stages.new_version(f"{out}/groups", [])
    groups.write.partitionBy("accepted").parquet(path)
    written = lines.sparkSession.read.schema(groups.schema).parquet(path)
    return cat.accepted_records(written.where("accepted"))


def ingest_text_files(spark: SparkSession, paths: str | list[str], output_dir: str | None = None,
                      folder_column: str | None = None) -> DataFrame:
    """Checksum-mode ingest of element catalogs from plain text files.

    :func:`skysieve.sources.text_files.scan_lines` explains ``folder_column``.
    """
    out = output_dir or new_run_dir(spark, "ingest_text_files")
    return write_catalog(scan_lines(spark, paths, folder_column), out)


def ingest_catalog_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prefix-mode ingest, validating records by line tags only."""
    return cat.prefix_records(tables.read_tle_lines(spark, tables_dir))


def catalog_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every framed group that checksum-mode ingest does not accept, with its first reason."""
    return cat.rejected_groups(cat.classify_groups(tables.read_tle_lines(spark, tables_dir)))


def ingest_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: lines, framed groups, accepted records and rejects by reason."""
    lines = tables.read_tle_lines(spark, tables_dir)
    return cat.file_summary(lines, cat.classify_groups(lines))


def line_checksums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Computed and stated check digit of every data-looking line."""
    return cat.line_checksums(tables.read_tle_lines(spark, tables_dir))


def project_elements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded epoch and elements of every accepted record."""
    records = cat.catalog_records(tables.read_tle_lines(spark, tables_dir), "checksum")
    return el.project_elements(records)


def latest_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted records of every landed file with their elements and landing time."""
    records = cat.catalog_records(tables.read_tle_lines(spark, tables_dir), "checksum",
                                  keep_landed=True)
    return el.element_candidates(records)


def current_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest element set per object over all landed files (lazy, not written)."""
    return el.latest_elements(latest_candidates(spark, tables_dir))


def latest_elements_upsert(spark: SparkSession, tables_dir: str, catalog_path: str | None = None,
                           output_dir: str | None = None) -> DataFrame:
    """Merge landed element sets into the current catalog and write the new version.

    With ``catalog_path``, the catalog found there is merged with the landed
    records; the merge keeps the greater epoch per object, so an older element
    set never replaces a newer one and re-merging changes nothing.
    """
    out = output_dir or new_run_dir(spark, "latest_elements")
    candidates = latest_candidates(spark, tables_dir)
    if catalog_path:
        candidates = candidates.unionByName(
            spark.read.parquet(catalog_path).drop("epoch_ts"))
    return stages.written(el.latest_elements(candidates), f"{out}/catalog").select(*el.LATEST_COLUMNS)


def leo_selection(spark: SparkSession, tables_dir: str, source_file: str | None = None,
                  mode: str = "checksum", cap: int | None = None) -> DataFrame:
    """Low-orbit records of one file in file order, numbered from 0.

    Without ``source_file`` the most recently landed file is used.
    """
    source_file = source_file or latest_landed_file(spark, tables_dir)
    records = cat.catalog_records(tables.read_tle_lines(spark, tables_dir), mode)
    return el.select_leo_from_file(records, source_file, cap)


def duplicate_id_guard(spark: SparkSession, tables_dir: str, source_file: str | None = None,
                       mode: str = "checksum", cap: int | None = None) -> DataFrame:
    """Ids selected more than once; any row must stop screening."""
    return el.duplicate_ids(leo_selection(spark, tables_dir, source_file, mode, cap))


def latest_landed_file(spark: SparkSession, tables_dir: str) -> str | None:
    """The most recently landed element file (smallest name on a tie)."""
    row = (tables.read_tle_lines(spark, tables_dir)
           .groupBy("source_file").agg(F.max("landed_ts").alias("landed_ts"))
           .orderBy(F.col("landed_ts").desc(), F.col("source_file")).first())
    return None if row is None else row["source_file"]


def catalog_csv_export(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the checksum-mode catalog as a headed CSV folder and read it back."""
    out = output_dir or new_run_dir(spark, "catalog_csv")
    records = cat.catalog_records(tables.read_tle_lines(spark, tables_dir), "checksum")
    path = stages.new_version(f"{out}/catalog_csv", [])
    write_csv_table(records.select(*CATALOG.fieldNames()), path)
    return read_csv_table(spark, path, CATALOG)


# Check SQL (DuckDB dialect): the same results stated declaratively over a view named tle_lines.

#: Stripped lines framed into groups of three per file, with parsed numbers and check-digit tests.
FRAMED_GROUPS_SQL = r"""
WITH stripped AS (
    SELECT source_file, line_no, landed_ts, regexp_replace(value, '^\s+|\s+$', '', 'g') AS text
    FROM tle_lines),
grouped AS (
    SELECT source_file, line_no // 3 AS record_no, CAST(COUNT(*) AS INTEGER) AS n_lines,
           MAX(text) FILTER (WHERE line_no % 3 = 0) AS name,
           MAX(text) FILTER (WHERE line_no % 3 = 1) AS line1,
           MAX(text) FILTER (WHERE line_no % 3 = 2) AS line2,
           arg_min(text, line_no) AS first_line
    FROM stripped GROUP BY source_file, line_no // 3),
fields AS (
    SELECT *, substring(line1, 3, 5) AS id_text, substring(line2, 53, 11) AS mm_text FROM grouped)
SELECT source_file, record_no, n_lines, name, line1, line2, first_line,
       CASE WHEN regexp_full_match(id_text, '\s*[+-]?[0-9]+\s*')
            THEN TRY_CAST(regexp_replace(id_text, '^\s+|\s+$', '', 'g') AS BIGINT) END AS norad_id,
       CASE WHEN regexp_full_match(mm_text, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
            THEN TRY_CAST(regexp_replace(mm_text, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS mean_motion,
       COALESCE(length(line1) >= 69 AND regexp_full_match(substring(line1, 69, 1), '[0-9]')
                AND TRY_CAST(substring(line1, 69, 1) AS INTEGER) = list_sum(list_transform(
                    string_split(substring(line1, 1, 68), ''),
                    lambda c: CASE WHEN c = '-' THEN 1 WHEN regexp_full_match(c, '[0-9]')
                                   THEN TRY_CAST(c AS INTEGER) ELSE 0 END)) % 10, FALSE) AS ok1,
       COALESCE(length(line2) >= 69 AND regexp_full_match(substring(line2, 69, 1), '[0-9]')
                AND TRY_CAST(substring(line2, 69, 1) AS INTEGER) = list_sum(list_transform(
                    string_split(substring(line2, 1, 68), ''),
                    lambda c: CASE WHEN c = '-' THEN 1 WHEN regexp_full_match(c, '[0-9]')
                                   THEN TRY_CAST(c AS INTEGER) ELSE 0 END)) % 10, FALSE) AS ok2
FROM fields
"""

#: Every framed group with its first checksum-mode reject reason (null when accepted).
CLASSIFIED_GROUPS_SQL = f"""
SELECT *, CASE WHEN n_lines < 3 THEN 'partial_record'
               WHEN NOT ok1 THEN 'line1_checksum'
               WHEN NOT ok2 THEN 'line2_checksum'
               WHEN norad_id IS NULL OR mean_motion IS NULL OR isnan(mean_motion) THEN 'bad_number'
          END AS reason
FROM ({FRAMED_GROUPS_SQL})
"""

INGEST_CATALOG_SQL = f"""
SELECT source_file, record_no, name, norad_id, mean_motion, line1, line2
FROM ({CLASSIFIED_GROUPS_SQL}) WHERE reason IS NULL
"""

INGEST_CATALOG_PREFIX_SQL = f"""
SELECT source_file, record_no, name, norad_id, mean_motion, line1, line2
FROM ({FRAMED_GROUPS_SQL})
WHERE n_lines = 3 AND starts_with(line1, '1') AND starts_with(line2, '2')
  AND norad_id IS NOT NULL AND mean_motion IS NOT NULL AND NOT isnan(mean_motion)
"""

CATALOG_REJECTS_SQL = f"""
SELECT source_file, record_no, reason, n_lines, first_line AS raw_first_line
FROM ({CLASSIFIED_GROUPS_SQL}) WHERE reason IS NOT NULL
"""

INGEST_FILE_SUMMARY_SQL = f"""
WITH files AS (
    SELECT source_file, MAX(landed_ts) AS landed_ts, COUNT(*) AS n_lines
    FROM tle_lines GROUP BY source_file),
groups AS (
    SELECT source_file, COUNT(*) AS n_groups,
           COUNT(*) FILTER (WHERE reason IS NULL) AS n_accepted,
           COUNT(*) FILTER (WHERE reason = 'partial_record') AS n_partial,
           COUNT(*) FILTER (WHERE reason IN ('line1_checksum', 'line2_checksum')) AS n_checksum,
           COUNT(*) FILTER (WHERE reason = 'bad_number') AS n_bad_number
    FROM ({CLASSIFIED_GROUPS_SQL}) GROUP BY source_file)
SELECT f.source_file, f.landed_ts, f.n_lines, COALESCE(g.n_groups, 0) AS n_groups,
       COALESCE(g.n_accepted, 0) AS n_accepted, COALESCE(g.n_partial, 0) AS n_partial,
       COALESCE(g.n_checksum, 0) AS n_checksum, COALESCE(g.n_bad_number, 0) AS n_bad_number
FROM files f LEFT JOIN groups g USING (source_file)
"""

LINE_CHECKSUMS_SQL = r"""
WITH data AS (
    SELECT line_id, regexp_replace(value, '^\s+|\s+$', '', 'g') AS text FROM tle_lines),
checked AS (
    SELECT line_id,
           CAST(list_sum(list_transform(string_split(substring(text, 1, 68), ''),
                lambda c: CASE WHEN c = '-' THEN 1 WHEN regexp_full_match(c, '[0-9]')
                               THEN TRY_CAST(c AS INTEGER) ELSE 0 END)) % 10 AS INTEGER) AS computed,
           CASE WHEN regexp_full_match(substring(text, 69, 1), '[0-9]')
                THEN TRY_CAST(substring(text, 69, 1) AS INTEGER) END AS stated
    FROM data
    WHERE substring(text, 1, 1) IN ('1', '2') AND length(text) >= 68)
SELECT line_id, computed, stated, COALESCE(stated = computed, FALSE) AS valid FROM checked
"""

#: Decoded elements of every accepted record, with its file's landing time.
_ELEMENTS_SQL = rf"""
WITH catalog AS ({INGEST_CATALOG_SQL}),
slices AS (
    SELECT *, substring(line1, 19, 2) AS yy_text, substring(line1, 21, 12) AS day_text,
           substring(line2, 9, 8) AS inc_text, substring(line2, 18, 8) AS raan_text,
           substring(line2, 27, 7) AS ecc_text, substring(line2, 35, 8) AS argp_text,
           substring(line2, 44, 8) AS ma_text
    FROM catalog),
parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(yy_text, '\s*[+-]?[0-9]+\s*')
             THEN TRY_CAST(trim(yy_text) AS INTEGER) END AS yy,
        CASE WHEN regexp_full_match(ecc_text, '\s*[+-]?[0-9]+\s*')
             THEN TRY_CAST(trim(ecc_text) AS BIGINT) END AS ecc_digits,
        list_transform([day_text, inc_text, raan_text, argp_text, ma_text],
            lambda t: CASE WHEN regexp_full_match(t, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                           THEN TRY_CAST(trim(t) AS DOUBLE) END) AS nums
    FROM slices)
SELECT p.source_file, p.record_no, p.norad_id, p.name, p.line1, p.line2, f.landed_ts,
       2440587.5 + CAST(make_date(CASE WHEN yy < 57 THEN yy + 2000 ELSE yy + 1900 END, 1, 1)
                        - DATE '1970-01-01' AS DOUBLE) + nums[1] - 1.0 AS epoch_jd,
       nums[2] AS inclination_deg, nums[3] AS raan_deg, ecc_digits / 1e7 AS eccentricity,
       nums[4] AS arg_perigee_deg, nums[5] AS mean_anomaly_deg, p.mean_motion
FROM parsed p
JOIN (SELECT source_file, MAX(landed_ts) AS landed_ts FROM tle_lines GROUP BY source_file) f
  USING (source_file)
"""

PROJECT_ELEMENTS_SQL = f"""
SELECT source_file, record_no, norad_id, epoch_jd, inclination_deg, raan_deg, eccentricity,
       arg_perigee_deg, mean_anomaly_deg, mean_motion
FROM ({_ELEMENTS_SQL})
"""

LATEST_ELEMENTS_SQL = f"""
SELECT norad_id, name, make_timestamp(CAST(round((epoch_jd - 2440587.5) * 86400000000.0) AS BIGINT))
           AS epoch_ts,
       epoch_jd, mean_motion, inclination_deg, raan_deg, eccentricity, arg_perigee_deg,
       mean_anomaly_deg, line1, line2
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY norad_id
                                   ORDER BY epoch_jd DESC, landed_ts DESC, source_file, record_no) AS pick
      FROM ({_ELEMENTS_SQL}) WHERE epoch_jd IS NOT NULL)
WHERE pick = 1
"""

#: Low-orbit records of the most recently landed file (smallest name on a tie), numbered in file order.
LEO_SELECTION_SQL = f"""
WITH newest AS (
    SELECT source_file FROM tle_lines GROUP BY source_file
    ORDER BY MAX(landed_ts) DESC, source_file LIMIT 1)
SELECT ROW_NUMBER() OVER (ORDER BY record_no) - 1 AS idx, record_no, norad_id, name, mean_motion,
       line1, line2
FROM ({INGEST_CATALOG_SQL})
WHERE source_file = (SELECT source_file FROM newest) AND mean_motion > 11.25
"""

DUPLICATE_ID_GUARD_SQL = f"""
SELECT norad_id, COUNT(*) AS n, MIN(idx) AS first_idx
FROM ({LEO_SELECTION_SQL}) GROUP BY norad_id HAVING COUNT(*) > 1
"""

#: The headed CSV read back gives exactly the catalog's five columns.
CATALOG_CSV_EXPORT_SQL = f"""
SELECT name, norad_id, mean_motion, line1, line2 FROM ({INGEST_CATALOG_SQL})
"""
