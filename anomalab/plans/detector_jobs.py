"""Evaluation of deployed detectors' anomaly scores against connection labels.

Scored rows are detector scores (repeats of a score_id once, null scores dropped) joined
on conn_id to deduplicated records whose cleaned class is ``anomaly`` (y = 1) or
``normal`` (y = 0); orphan scores and unlabeled records drop out.  Both sides are large,
so the join is a shuffle join on conn_id with only the needed columns read.  Every curve
is exact over all distinct scores (see :mod:`anomalab.operators.curves`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anomalab.functions.columns import ANOMALY, NORMAL, clean_class
from anomalab.operators import auc_intervals, curves
from anomalab.operators.connection_reports import apply_label_corrections
from anomalab.plans.connection_jobs import APPLY_LABEL_CORRECTIONS_SQL
from anomalab.sources.connections import dedupe_records
from anomalab.sources.tables import read_keyed_table, read_table

DETECTOR = ["detector"]
ACCURACY_THRESHOLD = 0.5


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "detector_scores")
        .select("score_id", "conn_id", "detector", "score")
        .dropDuplicates(["score_id"])
        .where(F.col("score").isNotNull())
    )


def _truth(cls) -> F.Column:
    return F.when(cls == ANOMALY, F.lit(1)).when(cls == NORMAL, F.lit(0))


def scored_rows(spark: SparkSession, data_dir: str, extra_cols: tuple[str, ...] = ()) -> DataFrame:
    """(detector, score, y, extra record columns...) for labeled, scored records."""
    records = dedupe_records(read_keyed_table(spark, data_dir, "conn_records", "conn_id").select("conn_id", "class", *extra_cols))
    labeled = records.select("conn_id", _truth(clean_class(F.col("class"))).alias("y"), *extra_cols).where(
        F.col("y").isNotNull()
    )
    return _scores(spark, data_dir).join(labeled, "conn_id", "inner").select("detector", "score", "y", *extra_cols)


def corrected_scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored rows whose truth comes from the analyst-corrected class, with a flag telling
    whether the record was corrected."""
    corrected = apply_label_corrections(
        read_keyed_table(spark, data_dir, "conn_records", "conn_id").select("conn_id", "class", "attack_type"),
        read_table(spark, data_dir, "label_corrections"),
    )
    labeled = corrected.select("conn_id", _truth(F.col("class")).alias("y"), "corrected").where(F.col("y").isNotNull())
    return _scores(spark, data_dir).join(labeled, "conn_id", "inner").select("detector", "score", "y", "corrected")


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.threshold_counts(scored_rows(spark, data_dir), DETECTOR)


def detector_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.roc_curve(_counts(spark, data_dir), DETECTOR)


def detector_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.roc_auc(_counts(spark, data_dir), DETECTOR)


def detector_auc_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each detector's exact ROC area with its 95% interval."""
    return auc_intervals.auc_intervals(_counts(spark, data_dir), DETECTOR)


def detector_f1_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.f1_by_threshold(_counts(spark, data_dir), DETECTOR).select("detector", "threshold", "tp", "fp", "f1")


def detector_max_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    f1 = curves.f1_by_threshold(_counts(spark, data_dir), DETECTOR)
    return f1.groupBy("detector").agg(F.max("f1").alias("max_f1"))


def detector_best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.best_threshold(curves.f1_by_threshold(_counts(spark, data_dir), DETECTOR), DETECTOR)


def detector_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    conf = curves.confusion(scored_rows(spark, data_dir), DETECTOR, F.col("score") > F.lit(ACCURACY_THRESHOLD))
    return curves.accuracy_from_confusion(conf).select("detector", "rows", "accuracy")


def detector_weighted_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    conf = curves.confusion(scored_rows(spark, data_dir), DETECTOR, F.col("score") > F.lit(ACCURACY_THRESHOLD))
    return curves.weighted_precision_from_confusion(conf).select("detector", "weighted_precision")


def detector_confusion_at_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts when flagging scores strictly above each detector's F1-best
    threshold, as a tuned model would; rows on the threshold count as normal."""
    rows = scored_rows(spark, data_dir)
    best = curves.best_threshold(
        curves.f1_by_threshold(curves.threshold_counts(rows, DETECTOR), DETECTOR), DETECTOR
    ).select("detector", "best_threshold")
    # One row per detector: a small side, broadcast by adaptive execution once measured.
    joined = rows.join(best, "detector", "inner")
    conf = curves.confusion(joined, ["detector", "best_threshold"], F.col("score") > F.col("best_threshold"))
    return curves.accuracy_from_confusion(conf).select(
        "detector", "best_threshold", "tp", "fp", "tn", "fn", "accuracy"
    )


def detector_auc_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    groups = ["detector", "service"]
    counts = curves.threshold_counts(scored_rows(spark, data_dir, ("service",)), groups)
    return curves.roc_auc(counts, groups)


def detector_auc_binned(spark: SparkSession, data_dir: str, max_points: int = 1000) -> DataFrame:
    return curves.binned_auc(_counts(spark, data_dir), DETECTOR, max_points)


def detector_auc_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = corrected_scored_rows(spark, data_dir)
    auc = curves.roc_auc(curves.threshold_counts(rows, DETECTOR), DETECTOR)
    relabeled = rows.groupBy("detector").agg(F.count_if(F.col("corrected")).alias("relabeled"))
    return auc.join(relabeled, "detector", "inner").select("detector", "positives", "negatives", "auc", "relabeled")


# Reference SQL (DuckDB, tables registered as views under their names) used by the tests
# to check the jobs above on small data.  Each computes the same result by a direct,
# unscaled formulation: plain windows over whole groups.
SCORED_ROWS_SQL = """
WITH rec AS (
  SELECT conn_id, any_value(class) AS class, any_value(service) AS service
  FROM conn_records GROUP BY conn_id
), cleaned AS (
  SELECT conn_id, service,
         CASE WHEN lower(trim(class)) LIKE '%.' THEN left(lower(trim(class)), length(lower(trim(class))) - 1)
              ELSE lower(trim(class)) END AS c
  FROM rec
), lab AS (
  SELECT conn_id, service, CASE WHEN c = 'anomaly' THEN 1 WHEN c = 'normal' THEN 0 END AS y FROM cleaned
), sc AS (
  SELECT DISTINCT score_id, conn_id, detector, score FROM detector_scores WHERE score IS NOT NULL
), scored AS (
  SELECT detector, score, y, service FROM sc JOIN lab USING (conn_id) WHERE y IS NOT NULL
), per AS (
  SELECT detector, score, sum(y) AS pos, count(*) - sum(y) AS neg FROM scored GROUP BY detector, score
), cum AS (
  SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
         sum(pos) OVER (PARTITION BY detector) AS p, sum(neg) OVER (PARTITION BY detector) AS n,
         row_number() OVER w AS rk
  FROM per WINDOW w AS (PARTITION BY detector ORDER BY score DESC)
), f1c AS (
  SELECT detector, score AS threshold, tp::BIGINT AS tp, fp::BIGINT AS fp, p,
         CASE WHEN tp = 0 THEN 0.0 ELSE 2.0 * tp / (tp + fp + p) END AS f1
  FROM cum
), best AS (
  SELECT detector, arg_max(threshold, (f1, threshold)) AS best_threshold, max(f1) AS f1,
         arg_max(tp, (f1, threshold)) AS tp, arg_max(fp, (f1, threshold)) AS fp, any_value(p) AS p
  FROM f1c GROUP BY detector
)
"""

DETECTOR_ROC_CURVE_SQL = SCORED_ROWS_SQL + """
SELECT detector, 0 AS point, NULL::DOUBLE AS threshold, 0.0 AS fpr, 0.0 AS tpr FROM cum GROUP BY detector
UNION ALL
SELECT detector, rk::INT, score, fp / n, tp / p FROM cum
UNION ALL
SELECT detector, (max(rk) + 1)::INT, NULL::DOUBLE, 1.0, 1.0 FROM cum GROUP BY detector
"""

DETECTOR_ROC_AUC_SQL = SCORED_ROWS_SQL + """
SELECT detector, any_value(p)::BIGINT AS positives, any_value(n)::BIGINT AS negatives,
       CASE WHEN any_value(p) > 0 AND any_value(n) > 0
            THEN sum(neg * (tp - pos / 2.0)) / (any_value(p) * any_value(n)) END AS auc
FROM cum GROUP BY detector
"""

DETECTOR_F1_BY_THRESHOLD_SQL = SCORED_ROWS_SQL + """
SELECT detector, threshold, tp, fp, f1 FROM f1c
"""

DETECTOR_MAX_F1_SQL = SCORED_ROWS_SQL + """
SELECT detector, max(f1) AS max_f1 FROM f1c GROUP BY detector
"""

DETECTOR_BEST_THRESHOLD_SQL = SCORED_ROWS_SQL + """
SELECT detector, best_threshold, f1, tp / (tp + fp) AS precision, tp / p AS recall FROM best
"""

DETECTOR_ACCURACY_SQL = SCORED_ROWS_SQL + """
SELECT detector, count(*) AS rows,
       avg(CASE WHEN (score > 0.5) = (y = 1) THEN 1.0 ELSE 0.0 END) AS accuracy
FROM scored GROUP BY detector
"""

DETECTOR_WEIGHTED_PRECISION_SQL = SCORED_ROWS_SQL + """
, conf AS (
  SELECT detector,
         count(*) FILTER (WHERE y = 1 AND score > 0.5) AS tp,
         count(*) FILTER (WHERE y = 0 AND score > 0.5) AS fp,
         count(*) FILTER (WHERE y = 0 AND NOT score > 0.5) AS tn,
         count(*) FILTER (WHERE y = 1 AND NOT score > 0.5) AS fn,
         count(*) AS n
  FROM scored GROUP BY detector
)
SELECT detector,
       coalesce(tp / nullif(tp + fp, 0), 0) * (tp + fn) / n
     + coalesce(tn / nullif(tn + fn, 0), 0) * (tn + fp) / n AS weighted_precision
FROM conf
"""

DETECTOR_CONFUSION_AT_BEST_SQL = SCORED_ROWS_SQL + """
SELECT s.detector, b.best_threshold,
       count(*) FILTER (WHERE y = 1 AND score > b.best_threshold) AS tp,
       count(*) FILTER (WHERE y = 0 AND score > b.best_threshold) AS fp,
       count(*) FILTER (WHERE y = 0 AND NOT score > b.best_threshold) AS tn,
       count(*) FILTER (WHERE y = 1 AND NOT score > b.best_threshold) AS fn,
       avg(CASE WHEN (score > b.best_threshold) = (y = 1) THEN 1.0 ELSE 0.0 END) AS accuracy
FROM scored s JOIN best b USING (detector) GROUP BY s.detector, b.best_threshold
"""

DETECTOR_AUC_BY_SERVICE_SQL = SCORED_ROWS_SQL + """
, per_s AS (
  SELECT detector, service, score, sum(y) AS pos, count(*) - sum(y) AS neg FROM scored GROUP BY ALL
), cum_s AS (
  SELECT *, sum(pos) OVER (PARTITION BY detector, service ORDER BY score DESC) AS tp,
         sum(pos) OVER (PARTITION BY detector, service) AS p, sum(neg) OVER (PARTITION BY detector, service) AS n
  FROM per_s
)
SELECT detector, service, any_value(p)::BIGINT AS positives, any_value(n)::BIGINT AS negatives,
       CASE WHEN any_value(p) > 0 AND any_value(n) > 0
            THEN sum(neg * (tp - pos / 2.0)) / (any_value(p) * any_value(n)) END AS auc
FROM cum_s GROUP BY detector, service
"""

DETECTOR_AUC_CORRECTED_SQL = """
WITH corr AS (
""" + APPLY_LABEL_CORRECTIONS_SQL + """
), sc AS (
  SELECT DISTINCT score_id, conn_id, detector, score FROM detector_scores WHERE score IS NOT NULL
), scored AS (
  SELECT detector, score, CASE class WHEN 'anomaly' THEN 1 WHEN 'normal' THEN 0 END AS y, corrected
  FROM sc JOIN corr USING (conn_id) WHERE class IS NOT NULL
), per AS (
  SELECT detector, score, sum(y) AS pos, count(*) - sum(y) AS neg FROM scored GROUP BY detector, score
), cum AS (
  SELECT *, sum(pos) OVER (PARTITION BY detector ORDER BY score DESC) AS tp,
         sum(pos) OVER (PARTITION BY detector) AS p, sum(neg) OVER (PARTITION BY detector) AS n
  FROM per
), auc AS (
  SELECT detector, any_value(p)::BIGINT AS positives, any_value(n)::BIGINT AS negatives,
         CASE WHEN any_value(p) > 0 AND any_value(n) > 0
              THEN sum(neg * (tp - pos / 2.0)) / (any_value(p) * any_value(n)) END AS auc
  FROM cum GROUP BY detector
)
SELECT detector, positives, negatives, auc, relabeled
FROM auc JOIN (SELECT detector, count(*) FILTER (WHERE corrected) AS relabeled FROM scored GROUP BY detector) USING (detector)
"""
