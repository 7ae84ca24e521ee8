"""Fixed-width element-line text: stripping, check digits and field slices."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Leading or trailing white space (spaces, tabs, carriage returns, ...).
_EDGE_SPACE = r"^\s+|\s+$"
#: An optionally signed whole number with optional surrounding spaces.
_INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"
#: An optionally signed decimal number, with optional exponent.
_DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

#: Characters of a data line covered by its check digit.
CHECKSUM_SPAN = 68


def strip(col: Column) -> Column:
    """Remove white space from both ends (``trim`` only removes spaces)."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def line_checksum(col: Column) -> Column:
    """Element-line check digit: digit sum plus one per ``-`` over the first 68 characters, mod 10."""
    body = F.substring(col, 1, CHECKSUM_SPAN)
    size = F.length(body)

    def occurrences(ch: str) -> Column:
        return size - F.length(F.replace(body, F.lit(ch), F.lit("")))

    total = occurrences("-")
    for digit in range(1, 10):
        total = total + occurrences(str(digit)) * digit
    return (total % 10).cast("int")


def stated_check_digit(col: Column) -> Column:
    """Character 69 as a number; null when the line is shorter or it is not a digit."""
    ch = F.substring(col, CHECKSUM_SPAN + 1, 1)
    return F.when(ch.rlike("^[0-9]$"), ch.cast("int"))


def check_digit_ok(col: Column) -> Column:
    """True when the line is at least 69 characters long and its check digit matches."""
    return F.coalesce(
        (F.length(col) >= CHECKSUM_SPAN + 1) & (stated_check_digit(col) == line_checksum(col)),
        F.lit(False))


def read_integer(col: Column) -> Column:
    """Parse a whole number, or null when the text is not one (``A0001`` gives null)."""
    return F.when(col.rlike(_INTEGER_TEXT), strip(col).try_cast("bigint"))


def read_decimal(col: Column) -> Column:
    """Parse a plain decimal number, or null (``nan``, ``15.5d`` and blanks give null)."""
    return F.when(col.rlike(_DECIMAL_TEXT), strip(col).try_cast("double"))


def field(col: Column, first: int, last: int) -> Column:
    """Characters ``first`` to ``last`` (1-based, inclusive) of a fixed-width line."""
    return F.substring(col, first, last - first + 1)
