"""Runs tables: merging logged runs and summarising metrics."""

import pytest

from anomalab.operators import runs


def _log(spark, rows):
    return spark.createDataFrame(
        rows,
        "run_key long, experiment string, model string, run int, seed int, train_accuracy double, "
        "test_accuracy double, elapsed_ms long, started_at timestamp, dataset string",
    )


def _ts(i):
    import datetime

    return datetime.datetime(2026, 3, 1, 0, 0, i)


def test_summary_of_three_runs(spark):
    log = _log(spark, [
        (1, "e", "tree", 1, 100, 0.90, 0.80, 1000, _ts(1), "d"),
        (2, "e", "tree", 2, 200, 0.92, 0.85, 2000, _ts(2), "d"),
        (3, "e", "tree", 3, 300, 0.94, 0.90, 6000, _ts(3), "d"),
    ])
    got = {r["metric"]: r for r in runs.run_summary(runs.merge_run_log(log)).collect()}
    assert got["training"]["mean"] == pytest.approx(0.92) and got["training"]["stddev"] == pytest.approx(0.02)
    assert got["testing"]["min"] == pytest.approx(0.80) and got["testing"]["stddev"] == pytest.approx(0.05)
    assert got["timing"]["mean"] == pytest.approx(3000) and got["timing"]["stddev"] is None


def test_single_and_empty_runs(spark):
    log = _log(spark, [(1, "e", "logreg", 1, 100, 0.5, None, None, _ts(1), "d")])
    got = {r["metric"]: r for r in runs.run_summary(runs.merge_run_log(log)).collect()}
    assert got["training"]["runs"] == 1 and got["training"]["stddev"] is None
    assert got["testing"]["runs"] == 0 and got["testing"]["mean"] is None and got["testing"]["min"] is None


def test_merge_keeps_latest_and_is_idempotent(spark, tmp_path):
    log = _log(spark, [
        (1, "e", "tree", 1, 100, 0.1, 0.1, 10, _ts(1), "d"),
        (1, "e", "tree", 1, 100, 0.1, 0.1, 10, _ts(1), "d"),
        (2, "e", "tree", 1, 100, 0.2, 0.2, 20, _ts(5), "d"),
        (4, "e", "tree", 2, 200, 0.4, 0.4, 40, _ts(3), "d"),
        (3, "e", "tree", 2, 200, 0.3, 0.3, 30, _ts(3), "d"),
    ])
    merged = runs.merge_run_log(log)
    got = {r["run"]: r["train_accuracy"] for r in merged.collect()}
    assert got == {1: 0.2, 2: 0.4}
    path = str(tmp_path / "runs")
    first = sorted(map(tuple, runs.upsert_runs(spark, log, path).select("run", "train_accuracy").collect()))
    again = sorted(map(tuple, runs.upsert_runs(spark, log, path).select("run", "train_accuracy").collect()))
    assert first == again == [(1, 0.2), (2, 0.4)]


def test_a_log_merged_late_keeps_the_later_run(spark, tmp_path):
    path = str(tmp_path / "runs")
    runs.upsert_runs(spark, _log(spark, [
        (2, "7", "tree", 1, 100, 0.9, 0.9, 20, _ts(5), "d"), (3, None, "tree", 1, 100, 0.5, 0.5, 20, _ts(5), "d"),
    ]), path)
    older = _log(spark, [
        (1, "7", "tree", 1, 100, 0.1, 0.1, 10, _ts(1), "d"), (4, None, "tree", 2, 200, 0.6, 0.6, 20, _ts(1), "d"),
    ])
    got = {(r["experiment"], r["run"]): r["train_accuracy"] for r in runs.upsert_runs(spark, older, path).collect()}
    assert got == {("7", 1): 0.9, (None, 1): 0.5, (None, 2): 0.6}


def test_an_unreadable_table_is_not_taken_for_an_empty_one(spark, tmp_path):
    (tmp_path / "part-0.parquet").write_text("not a table")
    with pytest.raises(Exception):
        runs.upsert_runs(spark, _log(spark, [(1, "e", "tree", 1, 100, 0.1, 0.1, 10, _ts(1), "d")]), str(tmp_path))
    assert (tmp_path / "part-0.parquet").read_text() == "not a table"


def test_failed_runs_report(spark):
    log = _log(spark, [
        (1, "e", "tree", 1, 100, 0.9, 0.9, 10, _ts(1), "d"),
        (2, "e", "tree", 2, 200, None, 0.9, 10, _ts(1), "d"),
    ])
    row = runs.failed_runs_report(runs.merge_run_log(log)).first()
    assert row["logged"] == 2 and row["failed"] == 1
    assert row["missing_seeds"] == [200, 300, 400, 500, 600, 700, 800, 900, 1000]
    assert row["complete"] is False
