"""Headed CSV folders for tools outside Spark.

Fields are quoted when they hold the separator or a quote, and quotes are
doubled as in RFC 4180. Doubles are written in their shortest round-trip
form, so reading back gives the same values. Each part file carries the
header, and an empty table still writes a headed file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8"}


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as a headed CSV folder at a new ``path``."""
    df.write.options(**_OPTIONS).csv(path)


def read_csv_columns(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed CSV folder with whatever columns its header names, all as text."""
    return spark.read.options(**_OPTIONS).csv(path)


def read_csv_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a headed CSV folder with a declared schema (no inference)."""
    return spark.read.options(**_OPTIONS, enforceSchema="false").schema(schema).csv(path)
