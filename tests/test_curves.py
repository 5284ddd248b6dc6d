"""Exact curves on a hand-sized score table, with few and with many parts."""

import pytest
from pyspark.sql import functions as F

from anomalab.operators import curves, ordered

SCORES = [(0.9, 1), (0.8, 1), (0.8, 0), (0.6, 1), (0.4, 0), (0.2, 0)]


@pytest.fixture(params=[1_000_000, 2])
def plan(request, monkeypatch):
    """Run with one part for all rows, and with a part for every two rows."""
    original = ordered.running_totals
    monkeypatch.setattr(
        curves, "running_totals", lambda *a, **k: original(*a, **k, rows_per_part=request.param)
    )
    return request.param


def _scored(spark, rows=SCORES):
    return spark.createDataFrame([("d", s, y) for s, y in rows], "g string, score double, y int")


def test_roc_and_auc(spark, plan):
    counts = curves.threshold_counts(_scored(spark), ["g"])
    roc = sorted(curves.roc_curve(counts, ["g"]).collect(), key=lambda r: r["point"])
    assert len(roc) == 7
    assert (roc[0]["fpr"], roc[0]["tpr"]) == (0.0, 0.0) and roc[0]["threshold"] is None
    assert (roc[-1]["fpr"], roc[-1]["tpr"]) == (1.0, 1.0) and roc[-1]["threshold"] is None
    assert [r["threshold"] for r in roc[1:-1]] == [0.9, 0.8, 0.6, 0.4, 0.2]
    auc = curves.roc_auc(counts, ["g"]).first()["auc"]
    assert auc == pytest.approx(5 / 6)


def test_f1_and_best_threshold(spark, plan):
    counts = curves.threshold_counts(_scored(spark), ["g"])
    f1 = {r["threshold"]: r["f1"] for r in curves.f1_by_threshold(counts, ["g"]).collect()}
    assert f1[0.9] == pytest.approx(1 / 2) and f1[0.6] == pytest.approx(6 / 7) and f1[0.2] == pytest.approx(2 / 3)
    best = curves.best_threshold(curves.f1_by_threshold(counts, ["g"]), ["g"]).first()
    assert best["best_threshold"] == 0.6
    assert best["precision"] == pytest.approx(3 / 4) and best["recall"] == pytest.approx(1.0)


def test_ties_go_to_highest_threshold(spark, plan):
    rows = [(0.9, 1), (0.7, 0), (0.5, 0), (0.3, 1)]
    counts = curves.threshold_counts(_scored(spark, rows), ["g"])
    best = curves.best_threshold(curves.f1_by_threshold(counts, ["g"]), ["g"]).first()
    assert best["best_threshold"] == 0.9 and best["f1"] == pytest.approx(2 / 3)


def test_accuracy_and_weighted_precision(spark):
    conf = curves.confusion(_scored(spark), ["g"], F.col("score") > 0.5)
    row = curves.weighted_precision_from_confusion(curves.accuracy_from_confusion(conf)).first()
    assert row["accuracy"] == pytest.approx(5 / 6)
    assert row["weighted_precision"] == pytest.approx(0.875)


def test_single_class_group_has_null_auc(spark):
    counts = curves.threshold_counts(_scored(spark, [(0.3, 1), (0.4, 1)]), ["g"])
    assert curves.roc_auc(counts, ["g"]).first()["auc"] is None


def test_binned_auc_is_close_and_bounded(spark):
    import random

    rng = random.Random(7)
    rows = [(round(rng.random(), 4), int(rng.random() < 0.4)) for _ in range(4000)]
    counts = curves.threshold_counts(_scored(spark, rows), ["g"])
    exact = curves.roc_auc(counts, ["g"]).first()["auc"]
    binned = curves.binned_auc(counts, ["g"], max_points=100).first()
    assert binned["points"] <= 102
    assert binned["auc"] == pytest.approx(exact, rel=0.01)


def test_one_large_group_is_spread_over_parts(spark):
    rows = spark.range(20_000).select(F.lit("hot").alias("g"), F.col("id").alias("k"), F.lit(1).alias("n"))
    placed = ordered.range_parts(rows, ["g", "k"], rows_per_part=1_000)
    sizes = [r["count"] for r in placed.groupBy("_part").count().collect()]
    assert len(sizes) >= 15 and max(sizes) < 3_000
    totals = ordered.running_totals(rows, ["g"], "k", ["n"], with_next_key=True, rows_per_part=1_000)
    wrong = totals.where("cum_n != k + 1 or tot_n != 20000 or not next_key <=> if(k = 19999, null, k + 1)")
    assert totals.count() == 20_000 and wrong.count() == 0


def test_binned_auc_with_a_few_very_common_scores(spark):
    """Two scores that hold most rows, among 10,000 others."""
    others = spark.range(10_000).select((F.col("id") / 10_000).alias("score"), (F.col("id") % 2).cast("int").alias("y"))
    common = spark.range(200_000).select(
        F.when(F.col("id") % 2 == 0, 0.90005).otherwise(0.10005).alias("score"), (F.col("id") % 2 == 0).cast("int").alias("y")
    )
    counts = curves.threshold_counts(others.union(common).withColumn("g", F.lit("d")), ["g"])
    exact = curves.roc_auc(counts, ["g"]).first()["auc"]
    binned = curves.binned_auc(counts, ["g"]).first()
    assert binned["points"] <= 1002 and binned["auc"] == pytest.approx(exact, rel=0.01)
