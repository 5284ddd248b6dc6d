"""Intervals of ROC areas against resampled rows."""

import numpy as np
import pytest

from anomalab.operators import curves
from anomalab.operators.auc_intervals import auc_intervals


def intervals(spark, rows, **options):
    scored = spark.createDataFrame(rows, "detector string, score double, y int")
    return {r["detector"]: r for r in auc_intervals(curves.threshold_counts(scored, ["detector"]), ["detector"], **options).collect()}


def rank_area(score, y):
    order = np.argsort(score, kind="stable")
    ranks = np.empty(len(score))
    values, inverse, counts = np.unique(score[order], return_inverse=True, return_counts=True)
    ranks[order] = (np.cumsum(counts) - (counts - 1) / 2)[inverse]
    p = y.sum()
    return (ranks[y == 1].sum() - p * (p + 1) / 2) / (p * (len(y) - p))


def test_intervals_match_resampled_rows(spark):
    rng = np.random.default_rng(1)
    y = (rng.random(600) < 0.3).astype(int)
    score = {"fine": y + rng.normal(0, 1, 600), "ties": np.round(y + rng.normal(0, 1, 600)), "sharp": y + rng.normal(0, 0.25, 600)}
    rows = [(name, float(s), int(c)) for name, values in score.items() for s, c in zip(values, y)]
    exact, condensed = intervals(spark, rows), intervals(spark, rows, max_scores=200)
    for name, values in score.items():
        picks = rng.integers(0, 600, (3000, 600))
        areas = np.array([rank_area(values[p], y[p]) for p in picks])
        for found in (exact[name], condensed[name]):
            assert found["auc"] == pytest.approx(rank_area(values, y))
            assert [found["low"], found["high"]] == pytest.approx(list(np.quantile(areas, [0.025, 0.975])), abs=0.25 * areas.std())


def test_more_rows_narrow_the_interval_and_one_class_has_none(spark):
    rows = [("d", s / 10, int(s % 3 > 0 or s > 70)) for s in range(100)]
    few, many = intervals(spark, rows)["d"], intervals(spark, rows * 100)["d"]
    assert many["auc"] == pytest.approx(few["auc"])
    assert (few["high"] - few["low"]) / (many["high"] - many["low"]) == pytest.approx(10, rel=0.1)
    alone = intervals(spark, [("one", 0.5, 1), ("one", 0.7, 1), *rows])["one"]
    assert tuple(alone) == ("one", 2, 0, None, None, None)
