"""Mix sources to target weights by repeating or thinning their documents.

Tokens are summed per source, a target per source follows from its weight,
and target over size is the source's repetition rate. A document is taken
``floor(rate)`` times, and once more when its own hash-seeded draw falls below
the remaining fraction. Only one small row per source is shuffled or joined,
so a source with a third of all rows costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skysieve.llm.tables import documents, kept, uniform, word_count
from skysieve.operators.ranking import ordered_index


def source_rates(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1),
                 share: float = 1.5, max_rate: float = 2.0) -> DataFrame:
    """Repetition rate per source from rows of (source, size).

    Sources in code-point order, null last, take ``weights`` in turn and share
    ``share`` times the summed size. No target exceeds ``max_rate`` times its
    source's size; what a full source can't take is shared again by weight.
    Returns source, source_size, target, rate. Sources without words get rate 0
    and an empty input gives no rows.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    block = F.when(F.col("source").isNull(), "1").otherwise(
        F.concat(F.lit("0"), F.substring("source", 1, 2)))
    ranked = ordered_index(totals, "place", block, [F.col("source").asc_nulls_last()])
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    sources = kept(ranked.select(
        "source", "source_size",
        F.get(cycle, (F.col("place") % len(weights)).cast("int")).alias("weight"),
        (F.col("source_size") * F.lit(float(max_rate))).alias("most")), "mix-sources")

    level, full = 0.0, -1
    while True:  # each pass fills at least one more source, or ends
        is_full = F.col("most") <= F.col("weight") * F.lit(level)
        row = sources.agg(
            F.sum("source_size").alias("size"),
            F.count(F.when(is_full, 1)).alias("full"),
            F.coalesce(F.sum(F.when(is_full, F.col("most"))), F.lit(0.0)).alias("taken"),
            F.coalesce(F.sum(F.when(~is_full, F.col("weight"))), F.lit(0.0)).alias("open")).first()
        if row["full"] == full or not row["open"]:
            break
        full = row["full"]
        level = (share * row["size"] - row["taken"]) / row["open"]
    target = F.least("most", F.col("weight") * F.lit(level))
    return sources.select(
        "source", "source_size", target.alias("target"),
        F.when(F.col("source_size") > 0, target / F.col("source_size"))
        .otherwise(0.0).alias("rate"))


def with_copies(docs: DataFrame, rates: DataFrame, seed: int = 17) -> DataFrame:
    """Add source_size, target and copies: how often the mix takes each document.

    The draw depends only on ``seed`` and doc_id, so reruns agree; rows that
    repeat a doc_id share its draw. Columns of ``docs`` with these names are
    replaced.
    """
    docs = docs.drop("source_size", "target", "copies")
    per_source = rates.select(F.col("source").alias("_source"), "source_size", "target",
                              F.col("rate").alias("_rate"))
    whole = F.floor("_rate")
    extra = uniform(seed, F.col("doc_id")) < F.col("_rate") - whole
    return (docs.join(per_source, docs["source"].eqNullSafe(per_source["_source"]))
            .withColumn("copies", whole + extra.cast("bigint"))
            .drop("_source", "_rate"))


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
        max_rate: float = 2.0, seed: int = 17) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as the mix takes it."""
    rates = source_rates(docs.select("source", word_count(F.col("text")).alias("size")),
                         weights, share, max_rate)
    rows = docs.select("doc_id", "source", F.struct(*docs.columns).alias("row"))
    taken = with_copies(rows, rates, seed).filter("copies > 0")
    return (taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select("row.*"))


def mixing_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix takes, with its source's size and target."""
    sizes = kept(documents(spark, tables_dir).select(
        "doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    return with_copies(sizes, source_rates(sizes)).select(
        "doc_id", "source", "size", "source_size", "target",
        (F.col("size") * F.col("copies")).alias("taken"))
