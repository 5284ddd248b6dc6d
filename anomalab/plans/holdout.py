"""Repeated seeded 70/30 holdout experiments for logistic regression and the tree.

Each experiment

1. validates the lines once, writing the labeled table and the quarantine, and caches the
   labeled table for all runs as the vectors, or indexed vectors, that the fits read;
2. for run r = 1..10 with seed 100 r, splits by keyed hash, fits, evaluates and writes one
   row into the runs table folder ``run=<r>``;
3. writes the run summary (mean, min, max, deviation per metric).

Runs follow one another: each fit has the whole cluster, and its time is not stretched by
the others.  A run's time includes reading the input, which all runs share.  An experiment
started again in the same folder uses the tables already written and adds only the missing
runs.  Per run only the model and a few numbers reach the driver.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from anomalab.operators import indexing, logreg, runs, split, tree
from anomalab.session import persist_for_fits, resumable_path, spread_rows
from anomalab.sources import lines
from anomalab.sources.tables import read_or_empty, table_path

RUNS_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("run", T.IntegerType()),
    T.StructField("seed", T.IntegerType()),
    T.StructField("train_accuracy", T.DoubleType()),
    T.StructField("test_accuracy", T.DoubleType()),
    T.StructField("elapsed_ms", T.LongType()),
])
SUMMARY_SCHEMA = "model string, metric string, runs long, mean double, min double, max double, stddev double"


def recorded_runs(spark: SparkSession, runs_path: str, model: str) -> set[int]:
    """Run numbers already in the runs table (at most one per planned run)."""
    table = read_or_empty(spark, runs_path, RUNS_SCHEMA)
    return {r["run"] for r in table.where(F.col("model") == model).select("run").distinct().collect()}


def record_run(spark: SparkSession, runs_path: str, row: tuple) -> None:
    """Write one run as the table folder ``run=<r>`` (the run number is the partition)."""
    run = row[1]
    spark.createDataFrame([row], RUNS_SCHEMA).drop("run").coalesce(1).write.mode("overwrite").parquet(
        f"{runs_path}/run={run}"
    )


def read_runs(spark: SparkSession, runs_path: str) -> DataFrame:
    return spark.read.schema(RUNS_SCHEMA).parquet(runs_path).select(*RUNS_SCHEMA.fieldNames())


def _logreg_run(labeled: DataFrame, seed: int, split_method: str = "keyed") -> tuple[float, float]:
    marked = split.marked_split(labeled, seed, method=split_method)
    model = logreg.fit_logreg(marked.where("is_train"), check_labels=False)
    scored = logreg.probability(model, marked).select("is_train", "probability", "label").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        scored_train = scored.where("is_train")
        train_acc = logreg.accuracy(logreg.classify(scored_train, 0.5))
        threshold = logreg.tuned_threshold_value(scored_train)
        return train_acc, logreg.accuracy(logreg.classify(scored.where("NOT is_train"), threshold))
    finally:
        scored.unpersist()


def _tree_run(
    labeled: DataFrame, seed: int, label_model, feature_model, split_method: str = "keyed"
) -> tuple[float, float]:
    marked = split.marked_split(labeled, seed, method=split_method)
    model = tree.fit_tree_model(marked.where("is_train"), label_model, feature_model)
    scored = tree.score_tree_model(model, marked)
    acc = {
        r["is_train"]: float(r["acc"])
        for r in scored.groupBy("is_train")
        .agg(F.avg((F.col("prediction") == F.col("indexed_label")).cast("double")).alias("acc"))
        .collect()
    }
    return acc.get(True, float("nan")), acc.get(False, float("nan"))


def _milliseconds_since(start: float) -> int:
    return max(1, round((time.perf_counter() - start) * 1000))


def _loaded_once(spark: SparkSession, lines_df: DataFrame, out_dir: str) -> tuple[DataFrame, int]:
    """The labeled table under ``out_dir`` and the milliseconds that loading it took.

    The time is written after the table, so finding it means that the table is complete.
    """
    lines_path, time_path, time_schema = f"{out_dir}/lines", f"{out_dir}/loading", "elapsed_ms long"
    loading = read_or_empty(spark, time_path, time_schema).first()
    if loading is not None:
        return lines.read_loaded(spark, lines_path)[0], loading["elapsed_ms"]
    start = time.perf_counter()
    labeled, _ = lines.load_and_quarantine(spread_rows(lines_df), lines_path)
    elapsed = _milliseconds_since(start)
    spark.createDataFrame([(elapsed,)], time_schema).coalesce(1).write.mode("overwrite").parquet(time_path)
    return labeled, elapsed


def run_experiment(
    spark: SparkSession,
    lines_df: DataFrame,
    model: str,
    out_dir: str,
    seeds: Sequence[int] = tuple(split.EXPERIMENT_SEEDS),
    split_method: str = "keyed",
) -> DataFrame:
    """Run (or resume) one experiment writing under ``out_dir``; return its runs table.

    ``model`` is ``logreg`` or ``tree``.  ``split_method`` is ``keyed`` (reproducible however
    the input is partitioned) or ``random`` (Spark's ``randomSplit`` over the persisted
    labeled table).  Output folders: ``lines`` (labeled table and quarantine), ``loading``
    (its time), ``runs`` and ``summary``.
    """
    if model not in ("logreg", "tree"):
        raise ValueError(f"unknown model {model!r}")
    runs_path = f"{out_dir}/runs"
    done = recorded_runs(spark, runs_path, model)
    pending = [(run, seed) for run, seed in enumerate(seeds, start=1) if run not in done]
    if pending:
        labeled, loading_ms = _loaded_once(spark, lines_df, out_dir)
        start = time.perf_counter()
        placed = split.with_sides(labeled, [seed for _, seed in pending]) if split_method == "keyed" else labeled
        if model == "logreg":
            logreg.require_both_labels(labeled)
            rows = persist_for_fits(logreg.vector_rows(placed))
            fit_and_score = partial(_logreg_run, rows, split_method=split_method)
        else:
            indexers = {"label_model": indexing.fit_label_indexer(labeled), "feature_model": indexing.fit_feature_indexer(labeled)}
            rows = persist_for_fits(tree.indexed_rows(placed, **indexers))
            fit_and_score = partial(_tree_run, rows, **indexers, split_method=split_method)
        try:
            rows.count()  # fills the cache, so that no run's own time has it
            shared_ms = loading_ms + _milliseconds_since(start)
            for run, seed in pending:
                start = time.perf_counter()
                train_acc, test_acc = fit_and_score(seed)
                elapsed = shared_ms + _milliseconds_since(start)
                record_run(spark, runs_path, (model, run, seed, train_acc, test_acc, elapsed))
        finally:
            rows.unpersist()
    if pending or read_summary(spark, out_dir).isEmpty():
        runs.run_summary(read_runs(spark, runs_path), ("model",)).write.mode("overwrite").parquet(f"{out_dir}/summary")
    return read_runs(spark, runs_path)


def read_summary(spark: SparkSession, out_dir: str) -> DataFrame:
    """The summary an experiment wrote under ``out_dir``: one row per model and metric."""
    return read_or_empty(spark, f"{out_dir}/summary", SUMMARY_SCHEMA)


def _holdout(spark: SparkSession, data_dir: str, model: str) -> tuple[DataFrame, str]:
    """The runs table of a data folder's experiment and the folder it is kept in."""
    path = table_path(data_dir, "kdd_lines")
    out_dir = resumable_path(spark, f"{model}-holdout", path)
    return run_experiment(spark, spark.read.parquet(path), model, out_dir), out_dir


def logreg_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten seeded runs of the logistic model; called again after a stop, adds the missing ones."""
    return _holdout(spark, data_dir, "logreg")[0]


def tree_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten seeded runs of the tree, resumed in the same way."""
    return _holdout(spark, data_dir, "tree")[0]


def logreg_holdout_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The logistic experiment's report: training accuracy, test accuracy and run time
    (mean, min, max, deviation) over the ten seeded runs."""
    return read_summary(spark, _holdout(spark, data_dir, "logreg")[1])


def tree_holdout_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tree experiment's report, as for the logistic one."""
    return read_summary(spark, _holdout(spark, data_dir, "tree")[1])
