"""Evaluation tables, alert tables and label checks over the encounter history.

The evaluation tables here run on a label-aware stand-in score
(:func:`skysieve.operators.evaluation.formula_score`). That lets the metric
code be checked exactly against known counts, independently of any model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skysieve import stages
from skysieve.functions.formatting import fixed_decimals, percent_text
from skysieve.functions.geometry import is_finite
from skysieve.functions.time import jd_to_timestamp_millis, jd_to_utc_text
from skysieve.operators import evaluation as ev
from skysieve.operators.features import risk_label
from skysieve.operators.ranking import ordered_index
from skysieve.schemas import ENCOUNTER_HISTORY
from skysieve.session import new_run_dir
from skysieve.sources import tables

#: Ranking blocks per day of closest-approach time (one block per minute).
_BLOCKS_PER_DAY = 1440


def scored_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every encounter with the stand-in probability and its 0/1 prediction."""
    history = tables.read_encounter_history(spark, tables_dir)
    probability = ev.formula_score(F.col("id_A"), F.col("id_B"), F.col("is_high_risk"))
    return history.withColumn("probability", probability).withColumn(
        "prediction", ev.predicted_class(F.col("probability")))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual against predicted class counts, all four cells present."""
    return ev.confusion_matrix(scored_history(spark, tables_dir))


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support with accuracy and the two averages."""
    return ev.classification_report(scored_history(spark, tables_dir))


def pr_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision and recall of the high-risk class at every distinct score."""
    return ev.pr_curve(scored_history(spark, tables_dir)).select(*ev.PR_CURVE_COLUMNS)


def pr_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trapezoid area under the precision-recall curve from (recall 0, precision 1)."""
    return ev.pr_auc(ev.pr_curve(scored_history(spark, tables_dir)))


ALERT_COLUMNS = [c for c in ENCOUNTER_HISTORY.fieldNames() if c != "is_high_risk"] + ["probability"]


def alert_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted high-risk events with their probability and without the label."""
    scored = scored_history(spark, tables_dir)
    return scored.where(F.col("prediction") == 1).select(*ALERT_COLUMNS)


def rank_by_time(alerts: DataFrame, tie_cols: list[str]) -> DataFrame:
    """Number alerts 1, 2, ... by tca_jd and then ``tie_cols``, earliest first.

    Numbering runs in one-minute blocks of tca_jd, so no task sees more
    than one minute of alerts.
    """
    block = F.floor(F.col("tca_jd") * F.lit(_BLOCKS_PER_DAY)).cast("bigint")
    return ordered_index(alerts, "rank", block, ["tca_jd", *tie_cols], start=1)


def alerts_by_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts in time order of closest approach, not risk order."""
    ranked = rank_by_time(alert_filter(spark, tables_dir), ["id_A", "id_B", "event_id"])
    return ranked.select("rank", "event_id", "tca_jd", "id_A", "id_B", "miss_distance_km",
                         "probability")


def render_alerts(ranked: DataFrame) -> DataFrame:
    """Operator text of ranked alerts: UTC time, miss distance and risk percent."""
    return ranked.select(
        "rank", "id_A", "id_B", jd_to_utc_text(F.col("tca_jd")).alias("tca_utc"),
        fixed_decimals(F.col("miss_distance_km"), 2).alias("miss_text"),
        percent_text(F.col("probability")).alias("risk_text"))


def alert_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Render alerts for operators and write the report as a headed CSV in rank order."""
    out = output_dir or new_run_dir(spark, "alert_report")
    report = render_alerts(alerts_by_time(spark, tables_dir))
    report.orderBy("rank").write.option("header", "true").csv(stages.new_version(f"{out}/report", []))
    return report


def jd_to_utc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event's closest-approach time as a UTC timestamp and display text (milliseconds)."""
    history = tables.read_encounter_history(spark, tables_dir)
    return history.select("event_id", jd_to_timestamp_millis(F.col("tca_jd")).alias("tca_ts"),
                          jd_to_utc_text(F.col("tca_jd")).alias("tca_utc"))


def label_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events whose stored label disagrees with the miss-distance rule (empty when all agree)."""
    history = tables.read_encounter_history(spark, tables_dir)
    miss = F.col("miss_distance_km")
    expected = F.when(is_finite(miss), risk_label(miss))
    return (history.select("event_id", "miss_distance_km", "is_high_risk", expected.alias("expected"))
            .where(~F.col("is_high_risk").eqNullSafe(F.col("expected"))
                   | F.col("expected").isNull()))


def dedup_encounter_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct report (all columns but event_id equal), with the smallest event_id.

    Grouping combines map-side, so a report repeated many times costs one
    partial row per partition.
    """
    return single_reports(tables.read_encounter_history(spark, tables_dir))


def single_reports(history: DataFrame) -> DataFrame:
    """Collapse reports that are equal but for their event_id, and count them."""
    same = [c for c in history.columns if c != "event_id"]
    return (history.groupBy(*same)
            .agg(F.min("event_id").alias("event_id"), F.count(F.lit(1)).alias("n_reports"))
            .select("event_id", *same, "n_reports"))


# Check SQL (DuckDB dialect): the same results stated declaratively of the tables above, over a view named
# encounter_history. Tests compare the Spark results with them.

_SCORED_HISTORY_SQL = """
scored AS (
    SELECT *,
           CAST((id_A * 31 + id_B * 17) % 600 + 400 * is_high_risk AS DOUBLE) / 1000.0 AS probability,
           CASE WHEN CAST((id_A * 31 + id_B * 17) % 600 + 400 * is_high_risk AS DOUBLE) / 1000.0 > 0.5
                THEN 1 ELSE 0 END AS prediction
    FROM encounter_history)"""

CONFUSION_MATRIX_SQL = f"""
WITH {_SCORED_HISTORY_SQL},
cells AS (SELECT a.actual, p.predicted FROM (VALUES (0), (1)) a(actual), (VALUES (0), (1)) p(predicted))
SELECT c.actual, c.predicted, COUNT(s.event_id) AS n
FROM cells c LEFT JOIN scored s ON s.is_high_risk = c.actual AND s.prediction = c.predicted
GROUP BY c.actual, c.predicted
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH {_SCORED_HISTORY_SQL},
c AS (
    SELECT COUNT(*) FILTER (WHERE is_high_risk = 0 AND prediction = 0) AS tn,
           COUNT(*) FILTER (WHERE is_high_risk = 0 AND prediction = 1) AS fp,
           COUNT(*) FILTER (WHERE is_high_risk = 1 AND prediction = 0) AS fn,
           COUNT(*) FILTER (WHERE is_high_risk = 1 AND prediction = 1) AS tp
    FROM scored),
k AS (
    SELECT '0' AS row, tn AS hit, tn + fn AS predicted, tn + fp AS support, tn + fp + fn + tp AS total FROM c
    UNION ALL
    SELECT '1', tp, tp + fp, tp + fn, tn + fp + fn + tp FROM c),
m AS (
    SELECT row, support, total,
           CASE WHEN predicted = 0 THEN 0.0 ELSE hit / predicted END AS precision,
           CASE WHEN support = 0 THEN 0.0 ELSE hit / support END AS recall
    FROM k),
f AS (
    SELECT *, CASE WHEN precision + recall = 0 THEN 0.0
                   ELSE 2 * precision * recall / (precision + recall) END AS f1
    FROM m)
SELECT row, precision, recall, f1, support FROM f
UNION ALL
SELECT 'accuracy', NULL, NULL,
       CASE WHEN total = 0 THEN 0.0 ELSE (tn + tp) / total END, total
FROM (SELECT tn, tp, tn + fp + fn + tp AS total FROM c)
UNION ALL
SELECT 'macro avg', AVG(precision), AVG(recall), AVG(f1), MAX(total) FROM f
UNION ALL
SELECT 'weighted avg',
       CASE WHEN MAX(total) = 0 THEN 0.0 ELSE SUM(precision * support) / MAX(total) END,
       CASE WHEN MAX(total) = 0 THEN 0.0 ELSE SUM(recall * support) / MAX(total) END,
       CASE WHEN MAX(total) = 0 THEN 0.0 ELSE SUM(f1 * support) / MAX(total) END,
       MAX(total)
FROM f
"""

_PR_CURVE_BODY_SQL = f"""
WITH {_SCORED_HISTORY_SQL},
thresholds AS (SELECT DISTINCT probability AS threshold FROM scored),
positives AS (SELECT COUNT(*) FILTER (WHERE is_high_risk = 1) AS n_pos FROM scored),
points AS (
    SELECT t.threshold,
           COUNT(*) FILTER (WHERE s.is_high_risk = 1) AS tp,
           COUNT(*) FILTER (WHERE s.is_high_risk = 0) AS fp
    FROM thresholds t JOIN scored s ON s.probability >= t.threshold
    GROUP BY t.threshold),
curve AS (
    SELECT threshold, tp, fp, tp / (tp + fp) AS precision,
           CASE WHEN n_pos = 0 THEN NULL ELSE tp / n_pos END AS recall
    FROM points, positives
    UNION ALL
    SELECT NULL, 0, 0, 1.0, 0.0)"""

PR_CURVE_SQL = _PR_CURVE_BODY_SQL + """
SELECT threshold, tp, fp, precision, recall FROM curve
"""

PR_AUC_SQL = _PR_CURVE_BODY_SQL + """,
ordered AS (
    SELECT precision, recall,
           LAG(precision, 1, 1.0) OVER (ORDER BY threshold DESC) AS prev_precision,
           LAG(recall, 1, 0.0) OVER (ORDER BY threshold DESC) AS prev_recall
    FROM curve WHERE threshold IS NOT NULL)
SELECT COALESCE(SUM((recall - prev_recall) * (precision + prev_precision) / 2), 0.0) AS pr_auc
FROM ordered
"""

ALERT_FILTER_SQL = f"""
WITH {_SCORED_HISTORY_SQL}
SELECT event_id, tca_jd, miss_distance_km, id_A, id_B, relative_velocity_km_s, inclination_diff,
       eccentricity_diff, raan_diff, probability
FROM scored WHERE prediction = 1
"""

ALERTS_BY_TIME_SQL = f"""
WITH {_SCORED_HISTORY_SQL}
SELECT ROW_NUMBER() OVER (ORDER BY tca_jd, id_A, id_B, event_id) AS rank,
       event_id, tca_jd, id_A, id_B, miss_distance_km, probability
FROM scored WHERE prediction = 1
"""

JD_TO_UTC_SQL = """
SELECT event_id,
       epoch_ms(CAST(round((tca_jd - 2440587.5) * 86400000) AS BIGINT)) AS tca_ts,
       strftime(epoch_ms(CAST(round((tca_jd - 2440587.5) * 86400000) AS BIGINT)),
                '%Y-%m-%d %H:%M:%S.%g') AS tca_utc
FROM encounter_history
"""

LABEL_CONSISTENCY_SQL = """
SELECT event_id, miss_distance_km, is_high_risk, expected
FROM (
    SELECT *, CASE WHEN miss_distance_km IS NULL OR (NOT isfinite(miss_distance_km) AND NOT isinf(miss_distance_km)) THEN NULL
                   WHEN miss_distance_km < 1 THEN 1 ELSE 0 END AS expected
    FROM encounter_history)
WHERE expected IS NULL OR is_high_risk <> expected
"""

DEDUP_REPORTS_SQL = """
SELECT MIN(event_id) AS event_id, tca_jd, miss_distance_km, id_A, id_B, relative_velocity_km_s,
       inclination_diff, eccentricity_diff, raan_diff, is_high_risk, COUNT(*) AS n_reports
FROM encounter_history
GROUP BY tca_jd, miss_distance_km, id_A, id_B, relative_velocity_km_s, inclination_diff,
         eccentricity_diff, raan_diff, is_high_risk
"""

#: Operator text of the time-ordered alerts (two-decimal miss distance, one-decimal percent).
ALERT_REPORT_SQL = f"""
SELECT rank, id_A, id_B,
       strftime(epoch_ms(CAST(round((tca_jd - 2440587.5) * 86400000) AS BIGINT)),
                '%Y-%m-%d %H:%M:%S.%g') AS tca_utc,
       printf('%.2f', round(miss_distance_km, 2)) AS miss_text,
       printf('%.1f', round(probability * 100.0, 1)) || '%' AS risk_text
FROM ({ALERTS_BY_TIME_SQL})
"""
