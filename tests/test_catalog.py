"""Element-line check digits, framing and validation on made-up element text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from skysieve.functions.text import line_checksum
from skysieve.operators import catalog as cat
from skysieve.schemas import TLE_LINES


def _check_digit(body: str) -> int:
    return (sum(int(c) for c in body[:68] if c.isdigit()) + body[:68].count("-")) % 10


def _with_digit(body: str) -> str:
    body = body.ljust(68)[:68]
    return body + str(_check_digit(body))


# Made-up element lines in the fixed-width layout (not real objects).
L1 = _with_digit("1 90001U 26001A   26060.50000000  .00001000  00000-0  10000-3 0  999")
L2 = _with_digit("2 90001  51.6000 100.0000 0005000  90.0000 270.0000 15.50000000 1000")
L1B = _with_digit("1 90002U 26001B   26060.50000000 -.00001000  00000-0 -10000-3 0  999")
L2B = _with_digit("2 90002  97.5000  10.0000 0010000  45.0000 315.0000 15.10000000 2000")


def test_line_checksum_matches_rule(spark):
    lines = [L1, L2, L1B, L2B, "1 -----", ""]
    df = spark.createDataFrame([(v,) for v in lines], "v string")
    got = [r[0] for r in df.select(line_checksum(F.col("v"))).collect()]
    assert got == [_check_digit(v) for v in lines]


def _file(spark, name, values):
    landed = dt.datetime(2026, 3, 1, 6)
    rows = [(i + 1, name, i, v, landed) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TLE_LINES)


def test_checksum_mode_accepts_good_records_and_names_reasons(spark):
    bad_digit = L2B[:-1] + str((int(L2B[-1]) + 1) % 10)
    lines = _file(spark, "f.txt", ["OBJ A\r", L1 + "\t", L2, "0 OBJ B", L1B, bad_digit, "TAIL", L1])
    classified = {r["record_no"]: r["reason"] for r in cat.classify_groups(lines).collect()}
    assert classified == {0: None, 1: "line2_checksum", 2: "partial_record"}
    accepted = cat.catalog_records(lines, "checksum").collect()
    assert [(r["norad_id"], r["mean_motion"]) for r in accepted] == [(90001, 15.5)]


def test_prefix_mode_ignores_check_digits(spark):
    bad_digit = L2B[:-1] + str((int(L2B[-1]) + 1) % 10)
    lines = _file(spark, "g.txt", ["OBJ A", L1, L2, "OBJ B", L1B, bad_digit])
    got = sorted(r["norad_id"] for r in cat.catalog_records(lines, "prefix").collect())
    assert got == [90001, 90002]


def test_stray_blank_line_shifts_later_framing(spark):
    lines = _file(spark, "h.txt", ["OBJ A", L1, L2, "", "OBJ B", L1B, L2B])
    accepted = cat.catalog_records(lines, "checksum").collect()
    assert [r["norad_id"] for r in accepted] == [90001]
