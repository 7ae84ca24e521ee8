"""Classifier evaluation: confusion matrix, per-class report and precision-recall curve.

Every table here comes from one aggregate pass over the scored rows. The
counts are combined map-side, so only a handful of partial rows cross the
shuffle however many events are scored. The precision-recall curve groups by
distinct score and takes running totals in blocks of score (see
:mod:`skysieve.operators.ranking`), so even continuous scores never meet in
one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skysieve.operators.ranking import running_totals

#: Scores above this are predicted high risk.
DECISION_THRESHOLD = 0.5
#: Score blocks per unit of score for the running totals of the PR curve. Only
#: occupied blocks exist, so fine blocks cost nothing when scores are few.
_SCORE_BLOCKS = 1 << 20


def formula_score(id_a: Column, id_b: Column, label: Column) -> Column:
    """A label-aware stand-in score for exercising the evaluation tables.

    ``((id_A * 31 + id_B * 17) mod 600 + 400 * label) / 1000``: positives
    score 0.4 higher than negatives with the same ids, so the tables are
    neither perfect nor empty. It is not a model.
    """
    spread = F.pmod(id_a * F.lit(31) + id_b * F.lit(17), F.lit(600))
    return (spread + F.lit(400) * label).cast("double") / F.lit(1000.0)


def predicted_class(probability: Column, threshold: float = DECISION_THRESHOLD) -> Column:
    """1 exactly when the probability exceeds the threshold, else 0 (null stays null)."""
    return F.when(probability > F.lit(float(threshold)), 1).when(
        probability.isNotNull(), 0).cast("int")


def _ratio(num: Column, den: Column) -> Column:
    """``num / den`` with 0 for 0/0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def _cell_counts(scored: DataFrame, label_col: str, pred_col: str) -> DataFrame:
    """One row with tn, fp, fn, tp."""
    label, pred = F.col(label_col), F.col(pred_col)

    def cell(a: int, p: int) -> Column:
        return F.count_if((label == a) & (pred == p)).cast("bigint")

    return scored.agg(cell(0, 0).alias("tn"), cell(0, 1).alias("fp"),
                      cell(1, 0).alias("fn"), cell(1, 1).alias("tp"))


def confusion_matrix(scored: DataFrame, label_col: str = "is_high_risk",
                     pred_col: str = "prediction") -> DataFrame:
    """Four rows (actual, predicted, n), every cell present even when empty."""
    cells = _cell_counts(scored, label_col, pred_col)
    return cells.select(F.inline(F.array(
        *[F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(c).alias("n"))
          for a, p, c in ((0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp"))])))


def classification_report(scored: DataFrame, label_col: str = "is_high_risk",
                          pred_col: str = "prediction") -> DataFrame:
    """Rows '0', '1', 'accuracy', 'macro avg', 'weighted avg' with precision, recall, f1, support.

    Class rows: precision = correct / predicted, recall = correct / actual,
    f1 = 2PR / (P + R), any 0/0 is 0, support = actual members. Accuracy
    has only f1 (correct / all) and support (all rows). Averages are plain
    and support-weighted means of the class rows; their support is all rows.
    """
    c = _cell_counts(scored, label_col, pred_col)
    tn, fp, fn, tp = (F.col(n) for n in ("tn", "fp", "fn", "tp"))
    total = tn + fp + fn + tp
    per_class = {}
    for name, hit, predicted, actual in (("0", tn, tn + fn, tn + fp), ("1", tp, tp + fp, tp + fn)):
        p, r = _ratio(hit, predicted), _ratio(hit, actual)
        per_class[name] = {"precision": p, "recall": r, "f1": _ratio(F.lit(2.0) * p * r, p + r),
                           "support": actual.cast("bigint")}
    c = c.select(total.alias("total"), (tn + tp).alias("correct"), *[
        v.alias(f"{k}_{m}") for k, ms in per_class.items() for m, v in ms.items()])

    def class_metric(k: str, m: str) -> Column:
        return F.col(f"{k}_{m}")

    def mean(m: str) -> Column:
        return (class_metric("0", m) + class_metric("1", m)) / F.lit(2.0)

    def weighted(m: str) -> Column:
        return _ratio(class_metric("0", m) * class_metric("0", "support")
                      + class_metric("1", m) * class_metric("1", "support"), F.col("total"))

    def row(name: str, p: Column, r: Column, f: Column, s: Column) -> Column:
        return F.struct(F.lit(name).alias("row"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        s.cast("bigint").alias("support"))

    rows = [row(k, class_metric(k, "precision"), class_metric(k, "recall"),
                class_metric(k, "f1"), class_metric(k, "support")) for k in ("0", "1")]
    rows.append(row("accuracy", F.lit(None), F.lit(None),
                    _ratio(F.col("correct"), F.col("total")), F.col("total")))
    rows.append(row("macro avg", mean("precision"), mean("recall"), mean("f1"), F.col("total")))
    rows.append(row("weighted avg", weighted("precision"), weighted("recall"), weighted("f1"),
                    F.col("total")))
    return c.select(F.inline(F.array(*rows)))


def pr_curve(scored: DataFrame, label_col: str = "is_high_risk",
             score_col: str = "probability") -> DataFrame:
    """Precision and recall of class 1 at every distinct score threshold.

    For threshold p, tp and fp count rows scoring at least p with label 1
    and 0. Equal scores share one row. One extra row with a null threshold,
    tp = fp = 0, precision 1 and recall 0 starts the curve. Each row also
    carries the previous point (the next higher threshold) in ``prev_tp`` and
    ``prev_fp``, which makes the area a single aggregate.
    """
    label, score = F.col(label_col), F.col(score_col)
    per_score = (scored.where(score.isNotNull())
                 .groupBy(score.alias("threshold"))
                 .agg(F.count_if(label == 1).cast("bigint").alias("pos"),
                      F.count_if(label == 0).cast("bigint").alias("neg")))
    positives = scored.agg(F.count_if(label == 1).cast("bigint").alias("n_pos"))
    block = F.floor(-F.col("threshold") * F.lit(_SCORE_BLOCKS))
    cum = running_totals(per_score, block, [F.col("threshold").desc()],
                         {"tp": F.col("pos"), "fp": F.col("neg")})
    points = cum.select("threshold", "tp", "fp",
                        (F.col("tp") - F.col("pos")).alias("prev_tp"),
                        (F.col("fp") - F.col("neg")).alias("prev_fp"))
    start = positives.select(F.lit(None).cast("double").alias("threshold"),
                             F.lit(0).cast("bigint").alias("tp"), F.lit(0).cast("bigint").alias("fp"),
                             F.lit(None).cast("bigint").alias("prev_tp"),
                             F.lit(None).cast("bigint").alias("prev_fp"))
    # ``positives`` is a global aggregate, exactly one row, so broadcasting it is bounded.
    curve = (points.unionByName(start).withColumn("_one", F.lit(1))
             .join(F.broadcast(positives.withColumn("_one", F.lit(1))), "_one"))
    return curve.select(
        "threshold", "tp", "fp",
        F.when(F.col("threshold").isNull(), F.lit(1.0))
         .otherwise(_ratio(F.col("tp"), F.col("tp") + F.col("fp"))).alias("precision"),
        F.when(F.col("threshold").isNull(), F.lit(0.0))
         .otherwise(F.try_divide(F.col("tp").cast("double"), F.col("n_pos"))).alias("recall"),
        F.when(F.col("prev_tp") + F.col("prev_fp") == 0, F.lit(1.0))
         .otherwise(_ratio(F.col("prev_tp"), F.col("prev_tp") + F.col("prev_fp")))
         .alias("prev_precision"),
        F.try_divide(F.col("prev_tp").cast("double"), F.col("n_pos")).alias("prev_recall"))


def pr_areas(per_score: DataFrame, by: Sequence[str], block: Column) -> DataFrame:
    """The area of :func:`pr_auc` for each group of ``by`` columns, which are never null.

    ``per_score`` holds one row per group and score: ``threshold`` and its rows of either class,
    ``pos`` and ``neg``. ``block`` cuts scores into ranges and doesn't decrease as they fall.
    A group without positives gets null.
    """
    tp, fp = F.col("tp"), F.col("fp")
    before = tp + fp - F.col("pos") - F.col("neg")
    precision = _ratio(tp, tp + fp) + F.when(before == 0, F.lit(1.0)).otherwise(_ratio(tp - F.col("pos"), before))
    points = running_totals(per_score, block, [F.col("threshold").desc()], {"tp": F.col("pos"), "fp": F.col("neg")}, by)
    return points.groupBy(*by).agg(F.try_divide(F.sum(F.col("pos") * precision / F.lit(2.0)), F.max("tp")).alias("pr_auc"))


PR_CURVE_COLUMNS = ["threshold", "tp", "fp", "precision", "recall"]


def pr_auc(curve: DataFrame) -> DataFrame:
    """Trapezoid area under a :func:`pr_curve`, starting from (recall 0, precision 1).

    Sum over consecutive points of (r_k - r_k-1) * (p_k + p_k-1) / 2. This is
    not average precision. With no positives the recalls are undefined and
    the area is null.
    """
    step = ((F.col("recall") - F.col("prev_recall"))
            * (F.col("precision") + F.col("prev_precision")) / F.lit(2.0))
    return curve.where(F.col("threshold").isNotNull()).agg(
        F.when(F.count_if(F.col("recall").isNull()) > 0, F.lit(None).cast("double"))
         .otherwise(F.coalesce(F.sum(step), F.lit(0.0))).alias("pr_auc"))
