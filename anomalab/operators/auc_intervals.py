"""Confidence intervals of ROC areas by resampling counts per score, never rows."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from anomalab.operators import curves
from anomalab.operators.ordered import join_on_keys

RESAMPLES = 4000
AT_ONCE = 200
MAX_SCORES = 1000
SEED = 100


def area(pos: np.ndarray, neg: np.ndarray) -> np.ndarray:
    """ROC areas from positives and negatives per score, highest score first; ties count half.
    NaN without both classes."""
    above = np.cumsum(pos, axis=-1) - pos / 2
    with np.errstate(invalid="ignore"):
        return (neg * above).sum(axis=-1) / (pos.sum(axis=-1) * neg.sum(axis=-1).astype(float))


def resampled_gaps(pos: np.ndarray, neg: np.ndarray, resamples: int = RESAMPLES) -> tuple[float, float]:
    """How far the 2.5% and 97.5% quantiles of the area lie from the area itself, over samples
    drawn with replacement and as large as the rows counted."""
    rng = np.random.default_rng(SEED)
    rows = np.concatenate([pos, neg])
    drawn = []
    for _ in range(0, resamples, AT_ONCE):
        sample = rng.multinomial(rows.sum(), rows / rows.sum(), size=AT_ONCE)
        drawn.append(area(sample[:, : len(pos)], sample[:, len(pos) :]))
    low, high = np.nanquantile(np.concatenate(drawn), [0.025, 0.975]) - area(pos, neg)
    return float(low), float(high)


def auc_intervals(counts: DataFrame, group_cols: Sequence[str], max_scores: int = MAX_SCORES) -> DataFrame:
    """Per group: positives, negatives, the exact ``auc`` and its 95% interval ``low``, ``high``.

    ``counts`` comes from :func:`anomalab.operators.curves.threshold_counts`.  A sample of rows is
    a multinomial draw of the counts per score, so its cost does not grow with the rows.  Where a
    group has over ``max_scores`` scores, neighbours on the curve are drawn together; that hardly
    changes the spread of the area, and the interval is laid around the exact area.
    """
    group_cols = list(group_cols)
    both = counts.where("positives > 0 AND negatives > 0")
    scores = both.groupBy(*group_cols).agg(F.max("rank").alias("_scores"))
    way = F.col("tp") / F.col("positives") + F.col("fp") / F.col("negatives")
    step = F.when(F.col("_scores") <= max_scores, F.col("rank")).otherwise(F.floor(way * F.lit(max_scores / 2)))
    condensed = (
        join_on_keys(both, scores, group_cols)
        .groupBy(*group_cols, step.alias("_step"))
        .agg(F.sum("pos").alias("_pos"), F.sum("neg").alias("_neg"))
    )
    schema = T.StructType([
        *[counts.schema[c] for c in group_cols], T.StructField("_low", T.DoubleType()), T.StructField("_high", T.DoubleType())
    ])

    def gaps(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("_step")
        low, high = resampled_gaps(group["_pos"].to_numpy(), group["_neg"].to_numpy())
        return group[group_cols].head(1).assign(_low=low, _high=high)

    # A group has at most max_scores + 1 rows here.
    spread = condensed.groupBy(*group_cols).applyInPandas(gaps, schema)
    return join_on_keys(curves.roc_auc(counts, group_cols), spread, group_cols, "left").select(
        *group_cols, "positives", "negatives", "auc",
        F.when(F.col("_low").isNotNull(), F.greatest(F.col("auc") + F.col("_low"), F.lit(0.0))).alias("low"),
        F.when(F.col("_high").isNotNull(), F.least(F.col("auc") + F.col("_high"), F.lit(1.0))).alias("high"),
    )
