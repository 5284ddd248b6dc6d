"""Seeded holdout experiments: ten recorded runs, resumption after a stop, and a summary
that agrees with the runs table."""

import os
from functools import partial

import duckdb
import pytest

from anomalab.operators import indexing, split
from anomalab.plans import holdout
from anomalab.session import spread_rows
from anomalab.sources.tables import table_path

SUMMARY_SQL = """
SELECT model, metric, count(v) AS runs, avg(v) AS mean, min(v) AS min, max(v) AS max,
       CASE WHEN metric <> 'timing' AND count(v) >= 2 THEN stddev_samp(v) END AS stddev
FROM (
  SELECT model, 'training' AS metric, train_accuracy AS v FROM runs
  UNION ALL SELECT model, 'testing', test_accuracy FROM runs
  UNION ALL SELECT model, 'timing', CAST(elapsed_ms AS DOUBLE) FROM runs
) GROUP BY model, metric
"""


def _summary_matches(runs, summary):
    con = duckdb.connect()
    con.register("runs", runs.toPandas())
    want = {(r[0], r[1]): r[2:] for r in con.execute(SUMMARY_SQL).fetchall()}
    got = {(r["model"], r["metric"]): (r["runs"], r["mean"], r["min"], r["max"], r["stddev"]) for r in summary.collect()}
    assert set(got) == set(want)
    for key, values in want.items():
        for g, w in zip(got[key], values):
            if w is None:
                assert g is None, key
            else:
                assert g == pytest.approx(w, rel=1e-9, abs=1e-12), key


def _check_runs(rows, model):
    assert [r["run"] for r in rows] == list(range(1, 11))
    assert [r["seed"] for r in rows] == list(split.EXPERIMENT_SEEDS)
    for r in rows:
        assert r["model"] == model
        assert 0.0 <= r["train_accuracy"] <= 1.0
        assert 0.0 <= r["test_accuracy"] <= 1.0
        assert r["elapsed_ms"] >= 1


def test_logreg_experiment_resumes_and_summarises(spark, small_dir, tmp_path):
    lines_df = spark.read.parquet(table_path(small_dir, "kdd_lines"))
    out_dir = os.path.join(str(tmp_path), "logreg")
    first = holdout.run_experiment(spark, lines_df, "logreg", out_dir, seeds=split.EXPERIMENT_SEEDS[:3])
    kept = {r["run"]: r.asDict() for r in first.collect()}
    assert sorted(kept) == [1, 2, 3]

    # A second start with all seeds keeps the recorded runs and adds only the rest.
    runs = holdout.run_experiment(spark, lines_df, "logreg", out_dir)
    rows = sorted(runs.collect(), key=lambda r: r["run"])
    _check_runs(rows, "logreg")
    for r in rows[:3]:
        assert r.asDict() == kept[r["run"]]
    # The split is keyed, so a run is reproducible: the same seed gives the same accuracies.
    again = holdout.run_experiment(spark, lines_df, "logreg", os.path.join(str(tmp_path), "again"), seeds=split.EXPERIMENT_SEEDS[:1])
    row = again.collect()[0]
    assert (row["train_accuracy"], row["test_accuracy"]) == (rows[0]["train_accuracy"], rows[0]["test_accuracy"])

    _summary_matches(runs, holdout.read_summary(spark, out_dir))


def test_tree_experiment_summary(spark, small_dir, tmp_path):
    lines_df = spark.read.parquet(table_path(small_dir, "kdd_lines"))
    out_dir = os.path.join(str(tmp_path), "tree")
    runs = holdout.run_experiment(spark, lines_df, "tree", out_dir)
    _check_runs(sorted(runs.collect(), key=lambda r: r["run"]), "tree")
    summary = holdout.read_summary(spark, out_dir)
    _summary_matches(runs, summary)
    assert {r["metric"] for r in summary.collect()} == {"training", "testing", "timing"}


@pytest.mark.parametrize("model", ["logreg", "tree"])
def test_random_split_experiment(spark, small_dir, tmp_path, model):
    lines_df = spark.read.parquet(table_path(small_dir, "kdd_lines"))
    out_dir = os.path.join(str(tmp_path), model)
    runs = holdout.run_experiment(spark, lines_df, model, out_dir, seeds=(100, 200), split_method="random")
    rows = runs.orderBy("run").collect()
    assert [(r["run"], r["seed"]) for r in rows] == [(1, 100), (2, 200)]
    assert all(0.5 < r["test_accuracy"] <= 1.0 and 0.5 < r["train_accuracy"] <= 1.0 for r in rows)


def test_a_repeated_job_adds_only_missing_runs(spark, small_dir, monkeypatch):
    fitted, fit = [], holdout._tree_run

    def counted(labeled, seed, **options):
        if len(fitted) == 2:
            fitted.append(None)
            raise RuntimeError("stopped")
        fitted.append(seed)
        return fit(labeled, seed, **options)

    monkeypatch.setattr(holdout, "_tree_run", counted)
    with pytest.raises(RuntimeError, match="stopped"):
        holdout.tree_holdout(spark, small_dir)
    monkeypatch.setattr(holdout.lines, "load_and_quarantine", None)
    table = holdout.tree_holdout(spark, small_dir)
    _check_runs(sorted(table.collect(), key=lambda r: r["run"]), "tree")
    assert [seed for seed in fitted if seed] == list(split.EXPERIMENT_SEEDS)


@pytest.mark.parametrize("model", ["logreg", "tree"])
def test_runs_read_prepared_rows(spark, small_dir, tmp_path, monkeypatch, model):
    """Vectors, indices and sides are made once for all runs, and change no accuracy."""
    seen, fit = [], getattr(holdout, f"_{model}_run")

    def kept(rows, seed, **options):
        seen.append((rows.columns, fit(rows, seed, **options)))
        return seen[-1][1]

    monkeypatch.setattr(holdout, f"_{model}_run", kept)
    lines_df = spark.read.parquet(table_path(small_dir, "kdd_lines"))
    holdout.run_experiment(spark, lines_df, model, str(tmp_path / model), seeds=(100, 200))
    assert all({"is_train_100", "is_train_200", "vec" if model == "logreg" else "indexed_vec"} <= set(c) and "features" not in c for c, _ in seen)
    labeled = holdout.lines.load_labeled_lines(lines_df)
    options = {}
    if model == "tree":
        options = {"label_model": indexing.fit_label_indexer(labeled), "feature_model": indexing.fit_feature_indexer(labeled)}
    assert [found for _, found in seen] == [pytest.approx(fit(labeled, seed, **options), abs=0.01) for seed in (100, 200)]


def test_lines_of_one_file_are_loaded_in_many_tasks(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(holdout, "spread_rows", partial(spread_rows, rows_per_task=100))
    stored = spark.read.parquet(table_path(small_dir, "kdd_lines")).coalesce(1)
    labeled, _ = holdout._loaded_once(spark, stored, str(tmp_path))
    sizes = [r["count"] for r in labeled.groupBy("_metadata.file_path").count().collect()]
    assert len(sizes) == -(-stored.count() // 100) and max(sizes) <= 110
    assert labeled.count() == holdout.lines.load_labeled_lines(stored).count()
