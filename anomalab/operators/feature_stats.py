"""Per-slot statistics of the feature arrays.

Rows are exploded into (slot, value) pairs -- a narrow step that multiplies rows by the
width -- and summarised with one grouped aggregation.  Exact distinct counts use Spark's
two-level distinct aggregation (partial de-duplication per task, then a shuffle on
(slot, value)), so a slot with few values is collapsed before it moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.99)


def slot_values(labeled: DataFrame, features: str = "features") -> DataFrame:
    """(slot, value) per feature value; -0.0 is folded into 0.0."""
    return labeled.select(F.posexplode(features).alias("slot", "value")).select(
        F.col("slot").cast("int").alias("slot"), (F.col("value") + F.lit(0.0)).alias("value")
    )


def feature_summary(labeled: DataFrame) -> DataFrame:
    return slot_values(labeled).groupBy("slot").agg(
        F.count("value").alias("rows"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.count_distinct("value").alias("distinct"),
    )


# Slots whose sketch estimate is at most this many values are counted exactly.  With a 1%
# relative error the estimate of a slot with 100 values is far below it.
EXACT_BELOW = 200


def feature_distinct_approx(labeled: DataFrame, rsd: float = 0.01, exact_below: int = EXACT_BELOW) -> DataFrame:
    """Distinct values per slot: HyperLogLog++ estimates, made exact for small slots.

    A sketch can merge two values that hash alike, so it may miss by one even on a handful
    of values.  The first pass sketches every slot (no shuffle of values); slots whose
    estimate is small are then counted exactly with a two-level distinct aggregation that
    reads only those slots, so a slot with billions of values never has its values
    shuffled.  The list of small slots has at most one row per slot, so broadcasting it
    is bounded by the feature width.
    """
    values = slot_values(labeled)
    estimates = values.groupBy("slot").agg(F.approx_count_distinct("value", rsd).cast("long").alias("approx_distinct"))
    small = estimates.where(F.col("approx_distinct") <= exact_below).select("slot")
    exact = values.join(F.broadcast(small), "slot").groupBy("slot").agg(
        F.count_distinct("value").cast("long").alias("_exact")
    )
    return estimates.join(exact, "slot", "left").select(
        "slot", F.coalesce("_exact", "approx_distinct").alias("approx_distinct")
    )


def feature_quantiles_approx(
    labeled: DataFrame, probabilities: Sequence[float] = QUANTILES, accuracy: int = 10_000
) -> DataFrame:
    """Greenwald-Khanna quantile sketches per slot; rank error at most n / accuracy."""
    probs = list(probabilities)
    sketched = slot_values(labeled).groupBy("slot").agg(
        F.percentile_approx("value", probs, accuracy).alias("_values")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("quantile"), F.col("_values").alias("value"))
    return sketched.select("slot", F.explode(pairs).alias("_q")).select(
        "slot", F.col("_q.quantile").alias("quantile"), F.col("_q.value").alias("value")
    )
