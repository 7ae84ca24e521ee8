"""Landed element text to a validated catalog, with rejects and file summaries.

Framing is positional: per file, lines ``3k``, ``3k+1`` and ``3k+2`` form record
``k``. That is one ``groupBy(source_file, line_no div 3)``, so records are
framed in parallel however big a file is, with no ordered pass over the file.
A stray blank line shifts every later record of its file; those records then
fail validation, which is the intended behaviour of positional framing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skysieve.functions.text import (check_digit_ok, field, line_checksum, read_decimal,
                                     read_integer, stated_check_digit, strip)
from skysieve.functions.geometry import is_finite

#: Reasons a framed group is rejected, in the order they are tested.
REJECT_REASONS = ("partial_record", "line1_checksum", "line2_checksum", "bad_number")
#: Validation modes: check digits (ingest, alerting) or line tags (dataset builder).
MODES = ("checksum", "prefix")


def framed_groups(lines: DataFrame) -> DataFrame:
    """Every framed group of a file, including a trailing one of one or two lines.

    Columns: source_file, record_no, n_lines, name, line1, line2, first_line,
    landed_ts. Texts are stripped of white space at both ends.
    """
    text = strip(F.col("value"))
    pos = F.col("line_no") % 3
    return (lines
            .groupBy("source_file", F.floor(F.col("line_no") / 3).cast("bigint").alias("record_no"))
            .agg(F.count(F.lit(1)).cast("int").alias("n_lines"),
                 F.max(F.when(pos == 0, text)).alias("name"),
                 F.max(F.when(pos == 1, text)).alias("line1"),
                 F.max(F.when(pos == 2, text)).alias("line2"),
                 F.min_by(text, F.col("line_no")).alias("first_line"),
                 F.max("landed_ts").alias("landed_ts")))


def _numbers(groups: DataFrame) -> DataFrame:
    return groups.withColumns({
        "norad_id": read_integer(field(F.col("line1"), 3, 7)),
        "mean_motion": read_decimal(field(F.col("line2"), 53, 63)),
    })


def _numbers_ok() -> Column:
    return F.col("norad_id").isNotNull() & is_finite(F.col("mean_motion"))


def classify_groups(lines: DataFrame) -> DataFrame:
    """Framed groups with parsed numbers and the first checksum-mode reject reason.

    ``reason`` is null for accepted records.
    """
    groups = _numbers(framed_groups(lines))
    reason = (F.when(F.col("n_lines") < 3, F.lit("partial_record"))
              .when(~check_digit_ok(F.col("line1")), F.lit("line1_checksum"))
              .when(~check_digit_ok(F.col("line2")), F.lit("line2_checksum"))
              .when(~_numbers_ok(), F.lit("bad_number")))
    return groups.withColumn("reason", reason)


_RECORD_COLUMNS = ["source_file", "record_no", "name", "norad_id", "mean_motion", "line1", "line2"]


def accepted_records(classified: DataFrame, keep_landed: bool = False) -> DataFrame:
    """Accepted rows of :func:`classify_groups` in catalog-record form."""
    cols = _RECORD_COLUMNS + (["landed_ts"] if keep_landed else [])
    return classified.where(F.col("reason").isNull()).select(*cols)


def rejected_groups(classified: DataFrame) -> DataFrame:
    """Rejected rows of :func:`classify_groups`, one per group, with the reason."""
    return classified.where(F.col("reason").isNotNull()).select(
        "source_file", "record_no", "reason", "n_lines",
        F.col("first_line").alias("raw_first_line"))


def prefix_records(lines: DataFrame, keep_landed: bool = False) -> DataFrame:
    """Complete records whose lines start with ``1`` and ``2`` and whose numbers read.

    Check digits and line lengths are not tested in this mode.
    """
    groups = _numbers(framed_groups(lines))
    keep = ((F.col("n_lines") == 3) & F.col("line1").startswith("1")
            & F.col("line2").startswith("2") & _numbers_ok())
    cols = _RECORD_COLUMNS + (["landed_ts"] if keep_landed else [])
    return groups.where(keep).select(*cols)


def catalog_records(lines: DataFrame, mode: str = "checksum",
                    keep_landed: bool = False) -> DataFrame:
    """Accepted records in the chosen validation mode."""
    if mode == "checksum":
        return accepted_records(classify_groups(lines), keep_landed)
    if mode == "prefix":
        return prefix_records(lines, keep_landed)
    raise ValueError(f"unknown validation mode {mode!r}; use one of {MODES}")


def file_summary(lines: DataFrame, classified: DataFrame) -> DataFrame:
    """Per landed file: line and group counts, accepted records and rejects by reason."""
    per_file_lines = lines.groupBy("source_file").agg(
        F.max("landed_ts").alias("landed_ts"), F.count(F.lit(1)).alias("n_lines"))

    def count_if(cond: Column) -> Column:
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    reason = F.col("reason")
    per_file_groups = classified.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_groups"),
        count_if(reason.isNull()).alias("n_accepted"),
        count_if(reason == "partial_record").alias("n_partial"),
        count_if(reason.isin("line1_checksum", "line2_checksum")).alias("n_checksum"),
        count_if(reason == "bad_number").alias("n_bad_number"))
    return per_file_lines.join(per_file_groups, "source_file", "left").select(
        "source_file", "landed_ts", "n_lines",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("n_groups", "n_accepted", "n_partial", "n_checksum", "n_bad_number")])


def line_checksums(lines: DataFrame) -> DataFrame:
    """Computed and stated check digit of every line that looks like a data line.

    A line qualifies when, stripped, it starts with ``1`` or ``2`` and has at
    least 68 characters. Framing is not applied.
    """
    text = strip(F.col("value"))
    data = lines.select("line_id", text.alias("text")).where(
        (F.substring("text", 1, 1).isin("1", "2")) & (F.length("text") >= 68))
    computed = line_checksum(F.col("text"))
    stated = stated_check_digit(F.col("text"))
    return data.select("line_id", computed.alias("computed"), stated.alias("stated"),
                       F.coalesce(stated == computed, F.lit(False)).alias("valid"))
