"""Readers for the landed Parquet tables.

Each reader selects the declared columns in the declared order, so a table
that gains columns upstream does not change what the jobs see, and Parquet
column pruning still applies to whatever a job selects afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skysieve import schemas


def read_table(spark: SparkSession, tables_dir: str, name: str,
               schema=None) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``, cast to ``schema`` when given."""
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    if schema is None:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_tle_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tle_lines", schemas.TLE_LINES)


def read_ephemeris(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ephemeris", schemas.EPHEMERIS)


def read_encounter_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "encounter_history", schemas.ENCOUNTER_HISTORY)


def read_screening_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "screening_history", schemas.ENCOUNTER_HISTORY)
