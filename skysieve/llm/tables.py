"""Stage tables in the shared work folder, and small column helpers.

Writing a stage and reading it back cuts its lineage, so a lost executor
costs one task and never a recomputation of everything before it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skysieve.session import new_run_dir

#: A word: a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def kept(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to a new folder under the work folder and read it back."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def expect_long_texts(spark: SparkSession) -> None:
    """Pass rows to Python in batches of 1,000 from now on, since ten times as many whole texts take much memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def probably_in(keys: DataFrame, *columns: str, bits: int = 1 << 25) -> Column:
    """A filter on ``columns`` that passes all rows of ``keys`` and few others.

    It is a bitmap of fixed size, so many keys make it pass more rows, never fewer.
    """
    bit = F.pmod(F.xxhash64(*keys.columns), F.lit(bits))
    words = (keys.select(bit.alias("bit")).groupBy(F.floor(F.col("bit") / 64).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("bits")).toPandas())
    bitmap = np.zeros(bits // 64, np.int64)
    bitmap[words["word"]] = words["bits"]
    shared = keys.sparkSession.sparkContext.broadcast(bitmap)

    @F.pandas_udf("boolean")
    def run(found: pd.Series) -> pd.Series:
        at = found.to_numpy()
        return pd.Series((shared.value[at // 64] >> (at % 64)) & 1 == 1)

    return run(F.pmod(F.xxhash64(*columns), F.lit(bits)))


def word_count(text: Column) -> Column:
    """Words in ``text``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def uniform(seed: int, *cols: Column) -> Column:
    """A number in [0, 1) that depends only on ``seed`` and the columns' values."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 11) / F.lit(float(1 << 53))
