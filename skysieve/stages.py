"""Saved stages of a job that a rerun may use again.

A stage is reused only if its write finished and it was made from the same
parameters and the same input files. Otherwise it is made anew in a version
folder of its own, so nothing is ever deleted or half overwritten, and readers
take the newest finished version.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skysieve import fs
from skysieve.session import run_stamp


def key_of(made_from: object) -> str:
    """A short name for what a stage was made from (anything JSON can state)."""
    return hashlib.sha256(json.dumps(made_from, sort_keys=True).encode()).hexdigest()[:16]


def newest(spark: SparkSession, folder: str, made_from: object = None, marker: str = "_SUCCESS") -> str | None:
    """The newest finished version in ``folder``, of those made from ``made_from`` if it is given."""
    end = "" if made_from is None else f"-{key_of(made_from)}"
    versions = (f"{folder}/{name}" for name in reversed(fs.list_subdirs(spark, folder)) if name.endswith(end))
    return next((v for v in versions if fs.exists(spark, f"{v}/{marker}")), None)


def new_version(folder: str, made_from: object) -> str:
    """The path of a new version, which sorts after all earlier ones."""
    return f"{folder}/{run_stamp()}-{key_of(made_from)}"


def written(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as the newest version in ``folder`` and return it as written."""
    path = new_version(folder, [])
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def latest(spark: SparkSession, folder: str) -> DataFrame:
    """The newest version that :func:`written` or :func:`saved` finished in ``folder``."""
    path = newest(spark, folder)
    if path is None:
        raise FileNotFoundError(f"no finished table in {folder}")
    return spark.read.parquet(path)


def saved(spark: SparkSession, folder: str, made_from: object, make: Callable[[], DataFrame]) -> DataFrame:
    """The stage in ``folder``, made and written first unless a finished one fits ``made_from``."""
    path = newest(spark, folder, made_from)
    if path is None:
        path = new_version(folder, made_from)
        make().write.parquet(path)
    return spark.read.parquet(path)
