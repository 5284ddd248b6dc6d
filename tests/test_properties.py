"""Properties of fitted models and curves on the small tables, and a plan check that no
window over data-sized input runs in a single partition."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from anomalab.operators import curves
from anomalab.plans import detector_jobs, fit_metrics, model_jobs


def test_loss_never_rises(spark, small_dir):
    losses = [r["objective"] for r in model_jobs.logreg_loss_history(spark, small_dir).orderBy("iteration").collect()]
    assert len(losses) > 1
    assert all(b <= a + 1e-12 for a, b in zip(losses, losses[1:]))


def test_importances_sum_to_one(spark, small_dir):
    imp = model_jobs.tree_importances(spark, small_dir).agg(F.sum("importance"), F.min("importance")).first()
    assert imp[0] == pytest.approx(1.0, abs=1e-9)
    assert imp[1] >= 0.0


def test_both_models_beat_the_majority_class(spark, small_dir):
    rows = fit_metrics.accuracy(spark, small_dir).where("rows = 'test'").collect()
    test_rows = model_jobs.logreg_score(spark, small_dir)
    share = test_rows.agg(F.avg("label")).first()[0]
    majority = max(share, 1.0 - share)
    assert {r["model"] for r in rows} == {"logreg", "tree"}
    for r in rows:
        assert r["accuracy"] > majority, r


@pytest.mark.parametrize("job", [detector_jobs.detector_roc_curve, fit_metrics.roc_curve], ids=lambda j: j.__module__)
def test_roc_is_monotone(spark, small_dir, job):
    roc = job(spark, small_dir)
    group = [c for c in roc.columns if c not in ("point", "threshold", "fpr", "tpr")]
    by_group = {}
    for r in roc.orderBy(*group, "point").collect():
        by_group.setdefault(tuple(r[c] for c in group), []).append((r["fpr"], r["tpr"]))
    assert by_group
    for points in by_group.values():
        assert points[0] == (0.0, 0.0) and points[-1] == (1.0, 1.0)
        for (f0, t0), (f1, t1) in zip(points, points[1:]):
            assert f1 >= f0 and t1 >= t0


def _single_partition_windows(plan: str) -> list[str]:
    """Window operators whose nearest exchange below gathers everything into one partition."""
    lines = plan.splitlines()
    found = []
    for i, line in enumerate(lines):
        if "Window [" not in line:
            continue
        below = next((x for x in lines[i + 1:] if "Exchange" in x), "")
        if "SinglePartition" in below:
            found.append(line.strip())
    return found


def test_plan_check_catches_a_global_window(spark):
    df = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    assert _single_partition_windows(df._jdf.queryExecution().executedPlan().toString())


def test_curve_windows_are_partitioned(spark, small_dir):
    rows = detector_jobs.scored_rows(spark, small_dir)
    counts = curves.threshold_counts(rows, ["detector"])
    for df in (curves.roc_auc(counts, ["detector"]), curves.binned_auc(counts, ["detector"])):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert _single_partition_windows(plan) == []
