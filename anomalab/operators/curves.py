"""Exact binary-classification curves and metrics over scored rows.

Input rows carry grouping columns (detector, seed, service, ...), a numeric ``score`` and a
0/1 truth ``y`` (1 = the positive class).  A threshold ``t`` flags rows with
``score >= t``.  Every distinct score is a threshold; nothing is down-sampled unless the
caller asks for a binned curve.

All work is group-by aggregation plus the bucketed running totals of
:mod:`anomalab.operators.ordered`, so a group with a third of all rows is still spread
over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from anomalab.operators.ordered import join_on_keys, running_totals


def _div(num, den):
    return F.try_divide(num.cast("double"), den.cast("double"))


def class_totals(scored: DataFrame, group_cols: Sequence[str], y: str = "y") -> DataFrame:
    """Per group: positives P, negatives N and rows."""
    return scored.groupBy(*group_cols).agg(
        F.sum(F.when(F.col(y) == 1, 1).otherwise(0)).cast("long").alias("positives"),
        F.sum(F.when(F.col(y) == 0, 1).otherwise(0)).cast("long").alias("negatives"),
    )


def threshold_counts(
    scored: DataFrame, group_cols: Sequence[str], score: str = "score", y: str = "y"
) -> DataFrame:
    """One row per group and distinct score: counts at that score and cumulative counts of
    rows scoring at or above it.

    Columns: group cols, threshold, pos, neg, tp, fp, rank (1 for the highest score),
    positives, negatives.
    """
    group_cols = list(group_cols)
    per_score = scored.groupBy(*group_cols, F.col(score).alias("threshold")).agg(
        F.sum(F.when(F.col(y) == 1, 1).otherwise(0)).cast("long").alias("pos"),
        F.sum(F.when(F.col(y) == 0, 1).otherwise(0)).cast("long").alias("neg"),
    )
    per_score = per_score.withColumn("_desc", -F.col("threshold")).withColumn("_one", F.lit(1).cast("long"))
    cum = running_totals(per_score, group_cols, "_desc", ["pos", "neg", "_one"])
    return cum.select(
        *group_cols,
        "threshold",
        "pos",
        "neg",
        F.col("cum_pos").alias("tp"),
        F.col("cum_neg").alias("fp"),
        F.col("cum__one").cast("int").alias("rank"),
        F.col("tot_pos").alias("positives"),
        F.col("tot_neg").alias("negatives"),
    )


def roc_curve(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """ROC points per group: (0, 0), one point per threshold in descending order, then a
    final (1, 1) even when the previous point is already (1, 1)."""
    group_cols = list(group_cols)
    inner = counts.select(
        *group_cols,
        F.col("rank").alias("point"),
        F.col("threshold").cast("double").alias("threshold"),
        _div(F.col("fp"), F.col("negatives")).alias("fpr"),
        _div(F.col("tp"), F.col("positives")).alias("tpr"),
    )
    groups = counts.groupBy(*group_cols).agg(F.max("rank").alias("_n"))
    start = groups.select(
        *group_cols, F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"),
    )
    end = groups.select(
        *group_cols, (F.col("_n") + 1).cast("int").alias("point"),
        F.lit(None).cast("double").alias("threshold"), F.lit(1.0).alias("fpr"), F.lit(1.0).alias("tpr"),
    )
    return start.unionByName(inner).unionByName(end)


def roc_auc(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Trapezoid area under the exact ROC curve per group; tied scores form one point, so
    ties count half.  Null when a group lacks positives or negatives."""
    term = F.col("neg").cast("double") * (F.col("tp").cast("double") - F.col("pos") / F.lit(2.0))
    return counts.groupBy(*group_cols).agg(
        F.first("positives").alias("positives"),
        F.first("negatives").alias("negatives"),
        F.sum(term).alias("_area"),
    ).select(
        *group_cols,
        "positives",
        "negatives",
        F.when(
            (F.col("positives") > 0) & (F.col("negatives") > 0),
            F.col("_area") / (F.col("positives").cast("double") * F.col("negatives").cast("double")),
        ).alias("auc"),
    )


def f1_by_threshold(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """F1 of the positive class at every threshold: 2 tp / (tp + fp + P), 0 when tp is 0."""
    f1 = F.when(F.col("tp") == 0, F.lit(0.0)).otherwise(
        (F.lit(2.0) * F.col("tp")) / (F.col("tp") + F.col("fp") + F.col("positives")).cast("double")
    )
    return counts.select(*group_cols, "threshold", "tp", "fp", "positives", f1.alias("f1"))


def best_threshold(f1_curve: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Threshold with the largest F1 per group, ties towards the highest threshold, with the
    precision and recall of flagging rows at or above it."""
    best = f1_curve.groupBy(*group_cols).agg(
        F.max_by(
            F.struct("threshold", "f1", "tp", "fp", "positives"), F.struct("f1", "threshold")
        ).alias("_b")
    )
    return best.select(
        *group_cols,
        F.col("_b.threshold").alias("best_threshold"),
        F.col("_b.f1").alias("f1"),
        _div(F.col("_b.tp"), F.col("_b.tp") + F.col("_b.fp")).alias("precision"),
        _div(F.col("_b.tp"), F.col("_b.positives")).alias("recall"),
    )


def confusion(
    scored: DataFrame,
    group_cols: Sequence[str],
    predicted,
    y: str = "y",
) -> DataFrame:
    """tp, fp, tn, fn and rows per group for a boolean prediction column expression."""
    yy = F.col(y) == 1
    return scored.groupBy(*group_cols).agg(
        F.count_if(yy & predicted).alias("tp"),
        F.count_if(~yy & predicted).alias("fp"),
        F.count_if(~yy & ~predicted).alias("tn"),
        F.count_if(yy & ~predicted).alias("fn"),
        F.count(F.lit(1)).alias("rows"),
    )


def accuracy_from_confusion(conf: DataFrame) -> DataFrame:
    return conf.withColumn("accuracy", _div(F.col("tp") + F.col("tn"), F.col("rows")))


def weighted_precision_from_confusion(conf: DataFrame) -> DataFrame:
    """Per-class precision weighted by each class's share of the true labels; a class that is
    never predicted has precision 0."""
    p1 = F.coalesce(_div(F.col("tp"), F.col("tp") + F.col("fp")), F.lit(0.0))
    p0 = F.coalesce(_div(F.col("tn"), F.col("tn") + F.col("fn")), F.lit(0.0))
    share1 = _div(F.col("tp") + F.col("fn"), F.col("rows"))
    share0 = _div(F.col("tn") + F.col("fp"), F.col("rows"))
    return conf.withColumn("weighted_precision", p1 * share1 + p0 * share0)


def binned_auc(counts: DataFrame, group_cols: Sequence[str], max_points: int = 1000) -> DataFrame:
    """ROC area from a curve with at most ``max_points`` threshold points per group.

    The curve is cut into equal steps of its way along both axes, and the first and last
    threshold of each step are kept.  A score that many rows share makes a step of its own,
    so what is lost between kept points stays small however the scores are spread.  Groups
    with at most ``max_points`` distinct scores keep every point and get the exact area.
    """
    group_cols = list(group_cols)
    sizes = counts.groupBy(*group_cols).agg(F.max("rank").alias("_n"))
    way = F.coalesce(_div(F.col("fp"), F.col("negatives")), F.lit(0.0)) + F.coalesce(
        _div(F.col("tp"), F.col("positives")), F.lit(0.0)
    )
    step = F.when(F.col("_n") <= max_points, F.col("rank")).otherwise(F.floor(way * F.lit((max_points / 2 - 1) / 2)))
    point = F.struct("rank", "tp", "fp", "positives", "negatives")
    ends = (
        join_on_keys(counts, sizes, group_cols)
        .groupBy(*group_cols, step.alias("_step"))
        .agg(F.array_distinct(F.array(F.min(point), F.max(point))).alias("_ends"))
    )
    kept = ends.select(*group_cols, F.inline("_ends"))
    # At most max_points rows per group remain, so an ordinary window is bounded.
    w = Window.partitionBy(*group_cols).orderBy("rank")
    fpr = _div(F.col("fp"), F.col("negatives"))
    tpr = _div(F.col("tp"), F.col("positives"))
    pts = kept.select(*group_cols, "positives", "negatives", "rank", fpr.alias("fpr"), tpr.alias("tpr"))
    pts = pts.withColumn("_pf", F.coalesce(F.lag("fpr").over(w), F.lit(0.0))).withColumn(
        "_pt", F.coalesce(F.lag("tpr").over(w), F.lit(0.0))
    )
    area = (F.col("fpr") - F.col("_pf")) * (F.col("tpr") + F.col("_pt")) / F.lit(2.0)
    agg = pts.groupBy(*group_cols).agg(
        (F.count(F.lit(1)) + 2).cast("int").alias("points"),
        F.sum(area).alias("_area"),
        F.first("positives").alias("_p"),
        F.first("negatives").alias("_n"),
    )
    return agg.select(
        *group_cols,
        "points",
        F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_area")).alias("auc"),
    )
