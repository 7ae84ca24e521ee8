"""Risk-model training data, class guard, stratified split, class weights and MLlib models.

Models are MLlib pipelines: a ``VectorAssembler`` over the named feature
columns followed by a tree ensemble. Saving the pipeline saves the feature
names and their order with the model, so scoring picks input columns by
name whatever order a table has them in.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skysieve.functions.geometry import is_finite
from skysieve.operators.evaluation import predicted_class
from skysieve.operators.ranking import hash_block, ordered_index
from skysieve.schemas import FEATURE_COLUMNS, LABEL_COLUMN

#: Training stops when the positive class has fewer rows than this.
MIN_POSITIVES = 5
#: Share of rows held out for testing.
TEST_FRACTION = 0.2
DEFAULT_SEED = 42


class ClassGuardError(ValueError):
    """Raised when the classes are too unbalanced to train on."""


def _fit_reason(features: Sequence[str] = FEATURE_COLUMNS) -> Column:
    label = F.col(LABEL_COLUMN)
    reason = F.when(label.isNull() | ~label.isin(0, 1), F.lit("bad_label"))
    for name in features:
        reason = reason.when(~is_finite(F.col(name)), F.lit(f"missing_{name}"))
    return reason


def training_events(history: DataFrame, features: Sequence[str] = FEATURE_COLUMNS, id_col: str = "event_id") -> DataFrame:
    """Rows with a 0/1 label and present, non-NaN features; columns copied unchanged.

    Repeated reports stay separate rows. Miss distance, time and ids are
    never features: the label is defined by the miss distance.
    """
    return history.where(_fit_reason(features).isNull()).select(id_col, *features, LABEL_COLUMN)


def training_quarantine(history: DataFrame) -> DataFrame:
    """Rows unfit for training, with the first reason (bad label, then the first missing feature)."""
    return history.withColumn("reason", _fit_reason()).where(F.col("reason").isNotNull())


def class_counts(events: DataFrame) -> DataFrame:
    """Two rows, is_high_risk 0 and 1, with their row counts (0 when absent)."""
    label = F.col(LABEL_COLUMN)
    return events.agg(F.count_if(label == 0).cast("bigint").alias("n0"),
                      F.count_if(label == 1).cast("bigint").alias("n1")).select(
        F.inline(F.array(
            F.struct(F.lit(0).alias(LABEL_COLUMN), F.col("n0").alias("n")),
            F.struct(F.lit(1).alias(LABEL_COLUMN), F.col("n1").alias("n")))))


def check_class_guard(counts: dict[int, int], min_positives: int = MIN_POSITIVES) -> None:
    """Raise :class:`ClassGuardError` unless there are enough positives and any negatives."""
    n0, n1 = counts.get(0, 0), counts.get(1, 0)
    if n1 < min_positives:
        raise ClassGuardError(
            f"only {n1} high-risk events; at least {min_positives} are needed to train")
    if n0 == 0:
        raise ClassGuardError("no low-risk events; both classes are needed to train")


def collect_class_counts(events: DataFrame) -> dict[int, int]:
    """The two class counts as a dict (a two-row aggregate)."""
    return {int(r[LABEL_COLUMN]): int(r["n"]) for r in class_counts(events).collect()}


def test_quota(counts: dict[int, int], test_fraction: float = TEST_FRACTION) -> dict[int, int]:
    """Test rows per class: ceil(fraction * n) in total, split by largest remainder.

    Each class c gets floor(test * n_c / n); the rows still missing go one
    each to the classes with the largest remainders (ties to the smaller
    class label). Exact integer arithmetic, so no rounding drift.
    """
    n = sum(counts.values())
    if n == 0:
        return {c: 0 for c in counts}
    test = math.ceil(Fraction(str(test_fraction)) * n)
    base = {c: (test * k) // n for c, k in counts.items()}
    remainder = {c: (test * k) % n for c, k in counts.items()}
    missing = test - sum(base.values())
    for c in sorted(counts, key=lambda c: (-remainder[c], c))[:missing]:
        base[c] += 1
    return base


#: Target rows per ranking block of the split.
_ROWS_PER_BLOCK = 1 << 20


def split_block_bits(largest_class: int) -> int:
    """Hash bits giving about ``_ROWS_PER_BLOCK`` rows per block (between 10 and 30)."""
    needed = math.ceil(math.log2(max(largest_class, 1) / _ROWS_PER_BLOCK)) if largest_class else 0
    return min(30, max(10, needed))


def stratified_split(events: DataFrame, quota: dict[int, int], seed: int = DEFAULT_SEED,
                     largest_class: int = 0, id_col: str = "event_id") -> DataFrame:
    """Mark each class's ``quota`` rows with the smallest seeded hash as the test set.

    The hash of the seed and ``id_col`` decides the order, so the choice depends
    only on the seed and the ids, never on row order or partitioning. The
    numbering runs in hash blocks sized from ``largest_class`` (no
    single-task window), so a class of any size is ranked across the cluster.
    """
    h = F.xxhash64(F.lit(int(seed)), F.col(id_col))
    block = hash_block(F.col("_h"), split_block_bits(largest_class))
    ranked = ordered_index(events.withColumn("_h", h), "_rank_in_class", block,
                           [F.col("_h"), F.col(id_col)], partition_cols=[LABEL_COLUMN])
    limit = F.lit(0)
    for c, k in quota.items():
        limit = F.when(F.col(LABEL_COLUMN) == c, F.lit(int(k))).otherwise(limit)
    return ranked.withColumn("is_test", F.col("_rank_in_class") < limit).drop("_h", "_rank_in_class")


def test_groups(groups: dict[tuple[int, int], int], test_fraction: float = TEST_FRACTION) -> dict[tuple[int, int], int]:
    """How many groups of each kind to test, so that both classes get their share of test rows.

    ``groups`` counts groups by their rows of either class. Each class's test rows differ from
    ``test_fraction`` of its rows by at most the size of the largest group: while three
    kinds have a fraction of a group to test, groups are traded between them, at no change to
    either class, until one kind comes out whole. The last two are rounded in opposite directions.
    """
    share = Fraction(str(test_fraction))
    chosen = {kind: n * share for kind, n in sorted(groups.items())}
    while len(parted := [k for k, n in chosen.items() if n.denominator > 1]) > 2:
        a, b, c = parted[:3]
        trade = {a: b[0] * c[1] - b[1] * c[0], b: c[0] * a[1] - c[1] * a[0], c: a[0] * b[1] - a[1] * b[0]}
        if not any(trade.values()):  # all three have the same mix, so two of them suffice
            trade = {a: sum(b), b: -sum(a)}
        step = min(((math.ceil(chosen[k]) if t > 0 else math.floor(chosen[k])) - chosen[k]) / t
                   for k, t in trade.items() if t)
        for kind, t in trade.items():
            chosen[kind] += step * t
    for kind, rounded in zip(parted, (math.floor, math.ceil)):
        chosen[kind] = rounded(chosen[kind])
    return {kind: int(n) for kind, n in chosen.items()}


def split_by_pair(history: DataFrame, seed: int = DEFAULT_SEED, test_fraction: float = TEST_FRACTION) -> DataFrame:
    """Fit events marked as training or test rows, all reports of one pair of objects alike.

    The order of the ids within a pair doesn't matter. Only the seed and the ids decide which pairs
    are tested. Output: event_id, id_low, id_high, is_high_risk, is_test.
    """
    events = history.where(_fit_reason().isNull()).select(
        "event_id", F.least("id_A", "id_B").alias("id_low"), F.greatest("id_A", "id_B").alias("id_high"), LABEL_COLUMN)
    pair, kind = ["id_low", "id_high"], ["n0", "n1"]
    pairs = events.groupBy(*pair).agg(*[F.count_if(F.col(LABEL_COLUMN) == c).alias(f"n{c}") for c in (0, 1)])
    kinds = {(r["n0"], r["n1"]): r["count"] for r in pairs.groupBy(*kind).count().collect()}  # few: pairs recur rarely
    ranked = ordered_index(pairs.withColumn("_h", F.xxhash64(F.lit(int(seed)), *pair)), "_rank",
                           hash_block(F.col("_h"), split_block_bits(max(kinds.values(), default=0))),
                           [F.col("_h"), *map(F.col, pair)], partition_cols=kind)
    quota = [(*k, n) for k, n in test_groups(kinds, test_fraction).items()]
    quota = history.sparkSession.createDataFrame(quota, "n0 bigint, n1 bigint, quota bigint")
    sides = ranked.join(quota, kind).select(*pair, (F.col("_rank") < F.col("quota")).alias("is_test"))
    return events.join(sides, pair).select("event_id", *pair, LABEL_COLUMN, "is_test")


def positive_weight(train: DataFrame) -> DataFrame:
    """One row: n_negative, n_positive and weight = n_negative / n_positive."""
    label = F.col(LABEL_COLUMN)
    return train.agg(F.count_if(label == 0).cast("bigint").alias("n_negative"),
                     F.count_if(label == 1).cast("bigint").alias("n_positive")).select(
        "n_negative", "n_positive",
        F.try_divide(F.col("n_negative").cast("double"), F.col("n_positive")).alias("weight"))


def balanced_weights(train: DataFrame) -> DataFrame:
    """Two rows: class, its training count n and weight = n_train / (2 * n)."""
    label = F.col(LABEL_COLUMN)
    counts = train.agg(F.count_if(label == 0).cast("bigint").alias("n0"),
                       F.count_if(label == 1).cast("bigint").alias("n1"))
    n_train = (F.col("n0") + F.col("n1")).cast("double")
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias(LABEL_COLUMN), F.col(n).alias("n"),
                 F.try_divide(n_train, F.col(n) * F.lit(2.0)).alias("weight"))
        for c, n in ((0, "n0"), (1, "n1"))])))


def with_weight(train: DataFrame, weight_by_class: dict[int, float]) -> DataFrame:
    """Add the row weight of each row's class as ``weight``."""
    w = F.lit(1.0)
    for c, v in weight_by_class.items():
        w = F.when(F.col(LABEL_COLUMN) == c, F.lit(float(v))).otherwise(w)
    return train.withColumn("weight", w)


def _assembler(features: Sequence[str] = FEATURE_COLUMNS) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol="features",
                           handleInvalid="error")


#: Trees of the baseline forest, and how many of them are grown at once.
FOREST_TREES, TREES_TOGETHER = 100, 20


def random_forest(seed: int = DEFAULT_SEED, trees: int = FOREST_TREES) -> Pipeline:
    """The class-weighted baseline forest or ``trees`` of its trees: sqrt feature subsets, depth up to 30."""
    forest = RandomForestClassifier(labelCol=LABEL_COLUMN, featuresCol="features",
                                    weightCol="weight", numTrees=trees,
                                    featureSubsetStrategy="sqrt", maxDepth=30, cacheNodeIds=True, seed=seed)
    return Pipeline(stages=[_assembler(), forest])


def boosted_trees(seed: int = DEFAULT_SEED, features: Sequence[str] = FEATURE_COLUMNS) -> Pipeline:
    """The production model: logistic gradient boosting, 200 rounds of depth-5 trees at rate 0.1.

    Split candidates come from 256 quantile bins per feature, the usual
    histogram resolution of boosted-tree libraries.
    """
    gbt = GBTClassifier(labelCol=LABEL_COLUMN, featuresCol="features", weightCol="weight",
                        lossType="logistic", maxIter=200, maxDepth=5, stepSize=0.1, maxBins=256,
                        seed=seed)
    return Pipeline(stages=[_assembler(features), gbt])


def model_features(model: PipelineModel) -> list[str]:
    """The feature columns a fitted pipeline reads, in its recorded order."""
    for stage in model.stages:
        if isinstance(stage, VectorAssembler):
            return list(stage.getInputCols())
    raise ValueError("the model has no feature assembler stage")


def score(model: PipelineModel, events: DataFrame, probability_col: str = "probability",
          prediction_col: str = "prediction") -> DataFrame:
    """Add the model's class-1 probability and the 0/1 prediction (probability > 0.5).

    Only the model's own feature columns are read, by name. Every input
    column is kept; the model's working columns are dropped.
    """
    features = model_features(model)
    missing = [c for c in features if c not in events.columns]
    if missing:
        raise ValueError(f"events lack the model's feature columns: {missing}")
    working = {probability_col, prediction_col, "features", "rawPrediction", "probability",
               "prediction"}
    keep = [c for c in events.columns if c not in working]
    scored = model.transform(events.select(*keep))
    probability = vector_to_array(F.col("probability")).getItem(1)
    return scored.select(*keep, probability.alias(probability_col)).withColumn(
        prediction_col, predicted_class(F.col(probability_col)))


def importances(model: PipelineModel) -> list[tuple[str, float]]:
    """Feature names with the ensemble's importances, in the model's feature order."""
    values = model.stages[-1].featureImportances.toArray().tolist()
    return list(zip(model_features(model), [float(v) for v in values]))
