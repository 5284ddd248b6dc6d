"""Plan checks: no Python evaluation in hot paths, and column pruning at the scan."""

import pytest

from anomalab.plans import connection_jobs, detector_jobs, line_jobs, text_jobs
from anomalab.sources.connections import dedupe_records


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        line_jobs.labeled_rows, line_jobs.feature_summary, detector_jobs.detector_roc_auc,
        connection_jobs.dst_host_load, text_jobs.word_count,
    ],
    ids=lambda j: j.__name__,
)
def test_no_python_evaluation(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_detector_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(detector_jobs.detector_roc_auc(spark, small_dir))
    assert "scored_at" not in plan
    assert "src_bytes" not in plan


def test_records_are_dealt_out_before_copies_are_looked_for(spark):
    records = spark.range(0, 100, 1, 4).selectExpr("id % 60 AS conn_id", "CAST(id % 60 AS string) AS class")
    unique = dedupe_records(records)
    assert sorted(r["conn_id"] for r in unique.collect()) == list(range(60))
    plan = unique._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    before = plan[plan.index("Exchange") :]
    assert before.count("Exchange") == 1 and "Sort" not in before and "Aggregate" not in before
