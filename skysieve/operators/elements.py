"""Orbital elements decoded from accepted records, the current catalog and object selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skysieve.functions.geometry import is_finite
from skysieve.functions.text import field, read_decimal, read_integer
from skysieve.functions.time import epoch_jd, jd_to_timestamp_micros
from skysieve.operators.ranking import ordered_index

#: Objects above this many revolutions per day are in low orbit and get screened.
LEO_MIN_MEAN_MOTION = 11.25

ELEMENT_COLUMNS = ["epoch_jd", "inclination_deg", "raan_deg", "eccentricity",
                   "arg_perigee_deg", "mean_anomaly_deg", "mean_motion"]


def element_columns(line1: Column, line2: Column) -> dict[str, Column]:
    """Epoch and elements from the two data lines; an unreadable field is null on its own."""
    return {
        "epoch_jd": epoch_jd(line1),
        "inclination_deg": read_decimal(field(line2, 9, 16)),
        "raan_deg": read_decimal(field(line2, 18, 25)),
        "eccentricity": read_integer(field(line2, 27, 33)).cast("double") / F.lit(1e7),
        "arg_perigee_deg": read_decimal(field(line2, 35, 42)),
        "mean_anomaly_deg": read_decimal(field(line2, 44, 51)),
        "mean_motion": read_decimal(field(line2, 53, 63)),
    }


def project_elements(records: DataFrame) -> DataFrame:
    """One row of decoded elements per accepted record."""
    return records.select(
        "source_file", "record_no", "norad_id",
        *[c.alias(n) for n, c in element_columns(F.col("line1"), F.col("line2")).items()])


LATEST_COLUMNS = ["norad_id", "name", "epoch_ts", "epoch_jd", "mean_motion", "inclination_deg",
                  "raan_deg", "eccentricity", "arg_perigee_deg", "mean_anomaly_deg",
                  "line1", "line2"]


def element_candidates(records_with_landing: DataFrame) -> DataFrame:
    """Accepted records (with ``landed_ts``) plus their elements, ready to merge by epoch."""
    return records_with_landing.select(
        "source_file", "record_no", "landed_ts", "norad_id", "name", "line1", "line2",
        *[c.alias(n) for n, c in element_columns(F.col("line1"), F.col("line2")).items()]
    ).where(F.col("epoch_jd").isNotNull())


def latest_elements(candidates: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One element set per object, or per object and ``by`` columns: the greatest epoch wins.

    Ties go to the latest landing, then the smallest file name, then the
    smallest record number. The winner is a ``min`` over a struct whose first
    fields encode that order, so partial aggregation keeps a hot object from
    landing on one task, and the result does not depend on arrival order.
    Merging an older catalog with new records is the same call on their union.
    """
    payload = F.struct(*[F.col(c) for c in LATEST_COLUMNS if c != "epoch_ts"],
                       "landed_ts", "source_file", "record_no")
    order = F.struct(
        (-F.col("epoch_jd")).alias("k_epoch"),
        (-F.unix_micros("landed_ts")).alias("k_landed"),
        F.col("source_file").alias("k_file"), F.col("record_no").alias("k_record"),
        payload.alias("row"))
    best = candidates.groupBy(*by, "norad_id").agg(F.min(order).alias("best"))
    row = best.select(*by, "best.row.*")
    return row.select(
        *by, *[jd_to_timestamp_micros(F.col("epoch_jd")).alias("epoch_ts") if c == "epoch_ts"
          else F.col(c) for c in LATEST_COLUMNS],
        "landed_ts", "source_file", "record_no")


def is_leo(mean_motion: Column) -> Column:
    """Strictly above 11.25 revolutions per day; NaN and null never qualify."""
    return is_finite(mean_motion) & (mean_motion > F.lit(LEO_MIN_MEAN_MOTION))


def select_leo_from_file(records: DataFrame, source_file: str, cap: int | None = None,
                         block_records: int = 4096) -> DataFrame:
    """Low-orbit records of one file in file order, numbered ``idx`` = 0, 1, ...

    With a cap, only the first ``cap`` records are kept (a distributed top-k).
    Without one, numbering runs over record-number blocks, so no task has to
    hold the whole file.
    """
    leo = records.where((F.col("source_file") == F.lit(source_file)) & is_leo(F.col("mean_motion")))
    if cap is not None:
        leo = leo.orderBy("record_no").limit(int(cap))
    numbered = ordered_index(leo, "idx", F.floor(F.col("record_no") / block_records),
                             [F.col("record_no")])
    return numbered.select("idx", "record_no", "norad_id", "name", "mean_motion", "line1", "line2")


def duplicate_ids(selected: DataFrame) -> DataFrame:
    """Object ids that occur more than once among selected objects."""
    return (selected.groupBy("norad_id")
            .agg(F.count(F.lit(1)).alias("n"), F.min("idx").alias("first_idx"))
            .where(F.col("n") > 1))


class DuplicateObjectError(ValueError):
    """Raised when screening would pair an object id that appears twice."""


def require_unique_ids(selected: DataFrame, report_path: str) -> None:
    """Fail before the pair search when any id repeats.

    All repeated ids are written to ``report_path``; the error gives their number,
    that path and the first of them.
    """
    duplicate_ids(selected).write.parquet(report_path)
    repeated = selected.sparkSession.read.parquet(report_path)
    n = repeated.count()
    if n:
        first = repeated.orderBy("first_idx").limit(10).collect()
        raise DuplicateObjectError(f"{n} object ids were selected more than once, listed in {report_path}: "
                                   + ", ".join(str(r["norad_id"]) for r in first) + (", ..." if n > 10 else ""))
