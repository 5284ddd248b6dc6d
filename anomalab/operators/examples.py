"""Distinct training examples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anomalab.operators.split import keyed_split


def distinct_examples(labeled: DataFrame, seed: int) -> DataFrame:
    """One row per distinct features and label: the smallest ``line_id``, the number of
    ``copies``, whether the other label occurs with the same features, and the side of the split.

    The side follows from the smallest ``line_id`` with these features under any label, so equal
    features never lie on both sides.  Grouping takes -0.0 and 0.0 for equal.
    """
    of_label = {value: F.col("label") == value for value in (0.0, 1.0)}
    alike = labeled.groupBy("features").agg(
        F.min("line_id").alias("first_line"),
        (F.min("label") < F.max("label")).alias("contradicted"),
        F.array(*[
            F.struct(F.min(F.when(own, F.col("line_id"))).alias("line_id"), F.lit(value).alias("label"), F.count_if(own).alias("copies"))
            for value, own in of_label.items()
        ]).alias("by_label"),
    )
    examples = alike.select("features", "first_line", "contradicted", F.inline("by_label")).where("copies > 0")
    return keyed_split(examples, seed, key="first_line").select(
        "line_id", "features", "label", "copies", "contradicted", "is_train"
    )
