"""Distances between feature distributions: by hand, and laws they keep."""

import pytest
from pyspark.sql import functions as F

from anomalab.operators.drift import feature_drift

REFERENCE = "features array<double>"
CURRENT = "day string, features array<double>"


def distances(spark, reference, current, **kwargs):
    found = feature_drift(spark.createDataFrame(reference, REFERENCE), spark.createDataFrame(current, CURRENT), "day", [1], **kwargs)
    return {(r["day"], r["slot"]): (r["records"], r["distance"]) for r in found.collect()}


def test_by_hand(spark):
    reference = [([x, c],) for x, c in [(0.0, 5.0), (1.0, 5.0), (1.0, 6.0), (4.0, 7.0)]]
    current = [("a", [-0.0, 6.0]), ("a", [2.0, 6.0]), ("b", [9.0, 8.0])]
    got = distances(spark, reference, current)
    # Day a: shares up to 1 are 1/2 and 3/4; codes differ by 1/2, 3/4 and 1/4.
    assert got == {("a", 0): (2, 0.25), ("a", 1): (2, 0.75), ("b", 0): (1, 1.0), ("b", 1): (1, 1.0)}


def test_equal_shares_are_at_distance_zero_and_codes_can_be_renumbered(spark):
    values = [(k * 0.1, float(k % 3)) for k in range(7)]
    reference = [([x, c],) for x, c in values * 3]
    same = [("d", [x, c]) for x, c in values]
    for parts in (2, 1_000_000):
        assert distances(spark, reference, same, rows_per_part=parts) == {("d", 0): (7, 0.0), ("d", 1): (7, 0.0)}
    moved = [("d", [x, float(c > 0)]) for x, c in values]
    renumbered = lambda c: {0.0: 9.0, 1.0: -2.0, 2.0: 4.0}[c]
    before = distances(spark, reference, moved)["d", 1]
    after = distances(
        spark, [([x, renumbered(c)],) for (x, c), in reference], [("d", [x, renumbered(c)]) for _, (x, c) in moved]
    )["d", 1]
    assert before == after and before[1] == pytest.approx(2 / 7)


def test_without_reference_rows_or_current_ones(spark):
    assert distances(spark, [], [("a", [1.0, 2.0])]) == {("a", 0): (1, None), ("a", 1): (1, None)}
    assert distances(spark, [([1.0, 2.0],)], []) == {}


def test_current_rows_are_worked_out_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def features(value):
        seen.add(1)
        return [value, 1.0]

    # Spark may call a deterministic function more than once for a row.
    counted = F.udf(features, "array<double>").asNondeterministic()
    current = spark.range(6).select(F.lit("a").alias("day"), counted(F.col("id").cast("double")).alias("features"))
    found = feature_drift(spark.createDataFrame([([9.0, 1.0],)], REFERENCE), current, "day", [1]).collect()
    assert sorted((r["slot"], r["records"], r["distance"]) for r in found) == [(0, 6, 1.0), (1, 6, 0.0)]
    assert seen.value == 6


def test_null_groups_and_values_and_rows_without_features(spark):
    current = [(None, [None, 1.0]), (None, [2.0, 1.0]), ("a", None), ("b", [])]
    assert distances(spark, [([2.0, 1.0],)], current)[None, 1] == (2, 0.0)
    assert distances(spark, [([2.0, 1.0],)], current).keys() == {(None, 0), (None, 1)}
