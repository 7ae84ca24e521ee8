"""Token totals by source, language and tokenizer version, kept up to date by deltas.

A batch of changes says what each document counted for before and after. It
adds signed sums, so totals never need the documents again. Batches are
committed once: each attempt writes its own folder, and the first complete
one counts, so that a batch sent again or written by two jobs adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skysieve import fs
from skysieve.session import run_stamp

GROUP = ["source", "lang", "tokenizer"]
_SUMS = "source string, lang string, tokenizer string, documents bigint, tokens bigint"


def signed(changes: DataFrame) -> DataFrame:
    """What a batch adds to each group's documents and tokens.

    ``changes`` has structs ``before`` and ``after`` with source, lang, tokenizer and
    tokens. An insert has no ``before``, a delete no ``after``; a revision has both, and
    may move a document to another group. Null tokens count as 0, and null
    sources, languages and tokenizers are groups of their own. Each row counts,
    also a repeated one. Groups that a batch leaves as they were have no row.
    """
    sides = F.explode(F.array(F.struct(F.lit(-1).alias("sign"), F.col("before").alias("row")),
                              F.struct(F.lit(1).alias("sign"), F.col("after").alias("row"))))
    return (changes.select(sides.alias("side")).filter("side.row is not null")
            .select("side.sign", "side.row.*").groupBy(*GROUP)
            .agg(F.sum("sign").cast("bigint").alias("documents"),
                 F.sum(F.col("sign") * F.coalesce("tokens", F.lit(0))).cast("bigint").alias("tokens"))
            .filter("documents != 0 or tokens != 0"))


class TokenTotals:
    """The committed batches in ``path``, a folder that all executors share."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _committed(self, batch: str) -> str | None:
        """The folder of the first complete attempt at a batch."""
        folder = f"{self.path}/{batch}"
        attempts = (f"{folder}/{name}" for name in fs.list_subdirs(self.spark, folder))
        return next((a for a in attempts if fs.is_complete(self.spark, a)), None)

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Add a batch; False, and nothing done, if it was committed before."""
        if self._committed(batch):
            return False
        signed(changes).write.parquet(f"{self.path}/{batch}/{run_stamp()}")
        return True

    def totals(self) -> DataFrame:
        """Documents and tokens of every group that has any."""
        folders = [self._committed(b) for b in fs.list_subdirs(self.spark, self.path)]
        found = [f for f in folders if f]
        rows = (self.spark.read.schema(_SUMS).parquet(*found) if found
                else self.spark.createDataFrame([], _SUMS))
        return (rows.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
                .filter("documents != 0 or tokens != 0"))
