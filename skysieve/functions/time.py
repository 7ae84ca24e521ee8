"""Julian dates, Unix time and UTC display text.

Conversions work on whole microseconds or milliseconds, so they do not
depend on the session time zone. Leap seconds are ignored throughout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Julian date of 1970-01-01 00:00 UTC.
UNIX_EPOCH_JD = 2440587.5
SECONDS_PER_DAY = 86400.0
MS_PER_DAY = 86_400_000


def jd_from_unix_seconds(seconds: Column) -> Column:
    """Julian date of a whole-second Unix time."""
    return F.lit(UNIX_EPOCH_JD) + seconds.cast("double") / F.lit(SECONDS_PER_DAY)


def jd_to_unix_millis(jd: Column) -> Column:
    """Milliseconds since 1970-01-01 UTC, rounded half up."""
    return F.round((jd - F.lit(UNIX_EPOCH_JD)) * F.lit(float(MS_PER_DAY))).cast("bigint")


def jd_to_timestamp_millis(jd: Column) -> Column:
    """Timestamp of a Julian date at millisecond resolution."""
    return F.timestamp_millis(jd_to_unix_millis(jd))


def jd_to_timestamp_micros(jd: Column) -> Column:
    """Timestamp of a Julian date rounded to the microsecond."""
    return F.timestamp_micros(
        F.round((jd - F.lit(UNIX_EPOCH_JD)) * F.lit(SECONDS_PER_DAY * 1e6)).cast("bigint"))


def utc_text_from_millis(ms: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.SSS`` in UTC, from exact integer arithmetic."""
    of_day = F.pmod(ms, F.lit(MS_PER_DAY))
    days = ((ms - of_day) / F.lit(MS_PER_DAY)).cast("int")
    date = F.date_add(F.lit("1970-01-01").cast("date"), days)
    clock = F.format_string(
        "%02d:%02d:%02d.%03d",
        (of_day / 3_600_000).cast("int"), ((of_day % 3_600_000) / 60_000).cast("int"),
        ((of_day % 60_000) / 1000).cast("int"), (of_day % 1000).cast("int"))
    return F.when(ms.isNotNull(), F.concat_ws(" ", date.cast("string"), clock))


def jd_to_utc_text(jd: Column) -> Column:
    """Display text of a Julian date, e.g. JD 2460937.09878625 gives 2025-09-18 14:22:15.132."""
    return utc_text_from_millis(jd_to_unix_millis(jd))


def epoch_jd(line1: Column) -> Column:
    """Element-set epoch as a Julian date, from line 1 characters 19-32.

    Two-digit years below 57 are 20yy, others 19yy; the day of year counts
    from 1.0 at 00:00 UTC on 1 January.
    """
    from skysieve.functions.text import field, read_decimal, read_integer

    yy = read_integer(field(line1, 19, 20))
    year = F.when(yy < 57, yy + 2000).otherwise(yy + 1900).cast("int")
    day = read_decimal(field(line1, 21, 32))
    jan1 = F.lit(UNIX_EPOCH_JD) + F.unix_date(F.make_date(year, F.lit(1), F.lit(1))).cast("double")
    return jan1 + day - F.lit(1.0)
