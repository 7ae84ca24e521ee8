"""Quality classifier: histogram gradient-boosted trees over document statistics.

Statistics are counted from each whole text inside the tasks. The trees are
fitted on a bounded sample of labelled rows, then flattened into arrays that
every task walks for all its rows at once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from skysieve.llm.tables import documents, uniform

#: The statistics a score is made from, in the order of the model's features.
STATISTICS = ("log_chars", "log_words", "word_length", "upper", "digits", "symbols", "pipes",
              "sentence_ends", "exclamations", "other_punctuation", "non_ascii", "log_lines",
              "line_words", "distinct_words", "distinct_lines", "top_word")

_CLASSES = {"upper": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": "0123456789", "symbols": "#*$%&<>@^~=+\\{}[]_",
            "pipes": "|", "sentence_ends": ".?", "exclamations": "!", "other_punctuation": ",;:'\"()-/"}
_MEMBERS = np.array([[chr(b) in chars for b in range(256)] for chars in _CLASSES.values()], float)


def statistics(text: str | None) -> list[float]:
    """The :data:`STATISTICS` of one text; null counts as empty."""
    data = (text or "").encode("utf-8", "replace")
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    words, lines = data.split(), [x for x in data.split(b"\n") if x.strip()]
    n_words, n_lines = max(len(words), 1), max(len(lines), 1)
    letters = max(len(data) - counts[9:14].sum() - counts[32], 1)
    tally = Counter(words)
    return [np.log1p(len(data)), np.log1p(len(words)), letters / n_words,
            *(_MEMBERS @ counts / letters), counts[128:].sum() / letters, np.log1p(len(lines)),
            n_words / n_lines, len(tally) / n_words, len(set(lines)) / n_lines,
            max(tally.values(), default=0) / n_words]


@F.pandas_udf(ArrayType(FloatType()))
def document_statistics(texts: pd.Series) -> pd.Series:
    return pd.Series([np.array(statistics(t), np.float32) for t in texts], dtype=object)


@dataclass(frozen=True)
class Trees:
    """Complete binary trees of one depth, flattened.

    Node ``i`` of a tree has its children at ``2 * i + 1`` and ``2 * i + 2``; a row goes
    to the second when its feature exceeds the threshold. ``leaves`` holds log odds.
    """

    features: np.ndarray    # trees x inner nodes
    thresholds: np.ndarray  # trees x inner nodes
    leaves: np.ndarray      # trees x leaves
    base: float

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of statistics."""
        odds, every = np.full(len(rows), self.base), np.arange(len(rows))
        inner = self.features.shape[1]
        for feature, threshold, leaf in zip(self.features, self.thresholds, self.leaves, strict=True):
            node = np.zeros(len(rows), np.int64)
            for _ in range(inner.bit_length()):
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            odds += leaf[node - inner]
        return 1 / (1 + np.exp(-odds))


def fit(rows: np.ndarray, labels: np.ndarray, n_trees: int = 120, depth: int = 4, bins: int = 64,
        rate: float = 0.1, l2: float = 5.0, least_rows: int = 10) -> Trees:
    """Boost trees on binned statistics with the logistic loss.

    A node splits where the gain over all features' histograms is largest; a node
    that gains nothing sends all rows one way. Without rows of both labels,
    every score is the share of label 1 (0.5 without rows).
    """
    n, n_features = rows.shape
    inner = (1 << depth) - 1
    share = (labels.sum() + 0.5) / (n + 1)
    base = float(np.log(share / (1 - share)))
    if not 0 < labels.sum() < n:
        return Trees(np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)), base)
    cuts = np.quantile(rows, np.linspace(0, 1, bins + 1)[1:-1], axis=0, method="lower")
    binned = np.stack([np.searchsorted(cuts[:, f], rows[:, f]) for f in range(n_features)], axis=1)
    cell = binned + np.arange(n_features) * bins
    every, odds = np.arange(n), np.full(n, base)
    features = np.zeros((n_trees, inner), np.int64)
    thresholds = np.full((n_trees, inner), np.inf)
    leaves = np.zeros((n_trees, inner + 1))
    for tree in range(n_trees):
        chance = 1 / (1 + np.exp(-odds))
        slope, bend = labels - chance, chance * (1 - chance)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, width = (1 << level) - 1, 1 << level
            at = ((node - first)[:, None] * (n_features * bins) + cell).ravel()

            def histogram(weight: np.ndarray | None, at=at, width=width) -> np.ndarray:
                values = None if weight is None else np.repeat(weight, n_features)
                return np.bincount(at, values, width * n_features * bins).reshape(width, n_features, bins)

            g, h, c = (np.cumsum(histogram(w), axis=2) for w in (slope, bend, None))
            g_all, h_all, c_all = g[:, :, -1:], h[:, :, -1:], c[:, :, -1:]
            gain = g**2 / (h + l2) + (g_all - g)**2 / (h_all - h + l2) - g_all**2 / (h_all + l2)
            gain[(c < least_rows) | (c_all - c < least_rows)] = 0
            best = gain.reshape(width, -1).argmax(axis=1)
            useful = gain.reshape(width, -1)[np.arange(width), best] > 1e-9
            feature, cut = np.divmod(best, bins)
            here = slice(first, first + width)
            features[tree, here] = feature
            thresholds[tree, here] = np.where(useful, cuts[np.minimum(cut, bins - 2), feature], np.inf)
            node = 2 * node + 1 + (rows[every, features[tree, node]] > thresholds[tree, node])
        leaf = node - inner
        leaves[tree] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + l2)
        odds += leaves[tree, leaf]
    return Trees(features, thresholds, leaves, base)


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by their id; their labels are never learned."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 5 == 0


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 30_000, seed: int = 5) -> Trees:
    """Fit the classifier on at most ``max_rows`` labelled documents that aren't held out.

    The rows are those with the smallest seeded hashes, so reruns agree. Ids
    with a null label or none are left out; an id that repeats counts once.
    """
    usable = (labels.filter(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(uniform(seed, F.col("doc_id")), "doc_id").limit(max_rows))
    sample = (docs.select("doc_id", "text").join(F.broadcast(usable), "doc_id")
              .select("doc_id", "quality", document_statistics("text").alias("statistics"))
              .groupBy("doc_id").agg(F.min(F.struct("statistics", "quality")).alias("row"))
              .orderBy("doc_id").select("row.*").toPandas())
    rows = np.array(sample["statistics"].tolist(), np.float32).reshape(len(sample), len(STATISTICS))
    return fit(rows, sample["quality"].to_numpy(float))


def quality_score(text: Column, model: Trees) -> Column:
    """The probability that a text is good, from its statistics alone."""
    @F.pandas_udf("double")
    def run(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in columns:
            rows = np.array([statistics(t) for t in texts], np.float32)
            yield pd.Series(model.predict(rows.reshape(len(texts), len(STATISTICS))))
    return run(text)


def drop_low_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``threshold``."""
    score = quality_score(F.col("text"), train(docs, labels))
    return (docs.select(F.struct(*docs.columns).alias("row"), score.alias("score"))
            .filter(F.col("score") >= threshold).select("row.*"))


def read_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet").select("doc_id", "quality")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; ``predicted`` is 1 from a score of 0.3."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    model = train(docs, read_labels(spark, tables_dir))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
