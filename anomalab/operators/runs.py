"""Runs tables of repeated train/test experiments and their summaries.

A runs table has one row per (experiment, model, run).  Logged runs may be repeated
(exact copies of a ``run_key``) or replayed (a later row for the same triple); merging
keeps the latest.  Summaries are plain grouped aggregates over the unpivoted metrics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from anomalab.session import materialize
from anomalab.sources.tables import read_or_empty

RUN_KEY = ["experiment", "model", "run"]
RUN_COLUMNS = ["seed", "train_accuracy", "test_accuracy", "elapsed_ms"]
# Which of two rows of the same run is the later one.
RECENCY = ["started_at", "run_key"]
# Metric names and the run column each summarises.
METRICS = [("training", "train_accuracy"), ("testing", "test_accuracy"), ("timing", "elapsed_ms")]
# Metrics with no meaningful spread; their deviation is always null.
NO_DEVIATION = ["timing"]


def merge_run_log(log: DataFrame, extra_cols: tuple[str, ...] = ()) -> DataFrame:
    """One row per experiment, model and run: the latest logged row (greatest started_at,
    then greatest run_key).  Merging the same log again changes nothing."""
    latest = (
        log.dropDuplicates(["run_key"])
        .groupBy(*RUN_KEY)
        .agg(
            F.max_by(
                F.struct(*RUN_COLUMNS, *extra_cols), F.struct(*RECENCY)
            ).alias("_r")
        )
    )
    return latest.select(*RUN_KEY, *[F.col(f"_r.{c}").alias(c) for c in (*RUN_COLUMNS, *extra_cols)])


def upsert_runs(spark: SparkSession, log: DataFrame, table_path: str) -> DataFrame:
    """Merge logged runs into a Parquet runs table partitioned by experiment and model.

    The table keeps when each run started, so a log merged late never replaces a later run.
    Only the (experiment, model) partitions present in ``log`` are rewritten (dynamic
    partition overwrite); the merged rows are checkpointed first, so the table is never
    read and overwritten by the same job.
    """
    cols = [*RUN_KEY, *RUN_COLUMNS]
    incoming = log.select(*cols, *RECENCY)
    touched = log.select("experiment", "model").distinct().alias("t")
    stored = read_or_empty(spark, table_path, incoming.schema).alias("s")
    same_part = F.expr("s.experiment <=> t.experiment AND s.model <=> t.model")
    prior = stored.join(touched, same_part, "left_semi")
    merged = materialize(merge_run_log(prior.unionByName(incoming), tuple(RECENCY)))
    (
        merged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("experiment", "model")
        .parquet(table_path)
    )
    return read_or_empty(spark, table_path, incoming.schema).select(*cols)


def metric_values(runs: DataFrame, group_cols=("experiment", "model")) -> DataFrame:
    """Unpivot runs into (group..., metric, value) rows."""
    stack = F.explode(
        F.array(*[F.struct(F.lit(name).alias("metric"), F.col(col).cast("double").alias("value"))
                  for name, col in METRICS])
    ).alias("_m")
    return runs.select(*group_cols, stack).select(*group_cols, "_m.metric", "_m.value")


def run_summary(runs: DataFrame, group_cols=("experiment", "model")) -> DataFrame:
    """Per group and metric: runs (non-null values), mean, min, max and sample deviation.

    Undefined statistics are null: all four with no values, the deviation with one value,
    and the deviation of timing always.
    """
    stats = metric_values(runs, group_cols).groupBy(*group_cols, "metric").agg(
        F.count("value").alias("runs"),
        F.avg("value").alias("mean"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.stddev_samp("value").alias("_sd"),
    )
    sd = F.when(
        (F.col("runs") >= 2) & ~F.col("metric").isin(*NO_DEVIATION), F.col("_sd")
    )
    return stats.withColumn("stddev", sd.cast("double")).drop("_sd")


def metric_min(runs: DataFrame) -> DataFrame:
    return run_summary(runs).select("experiment", "model", "metric", F.col("min").alias("min_value"))


def metric_max(runs: DataFrame) -> DataFrame:
    return run_summary(runs).select("experiment", "model", "metric", F.col("max").alias("max_value"))


def metric_mean(runs: DataFrame) -> DataFrame:
    return run_summary(runs).select("experiment", "model", "metric", F.col("mean").alias("mean_value"))


def metric_stddev(runs: DataFrame) -> DataFrame:
    return run_summary(runs).select("experiment", "model", "metric", F.col("stddev").alias("stddev_value"))


def model_comparison(runs_with_dataset: DataFrame) -> DataFrame:
    """Per dataset and model: experiments, runs with a test accuracy, mean test and train
    accuracy, and whether the model has the best mean test accuracy of its dataset (ties
    all win; a null mean never does).  The window runs over the aggregated rows."""
    agg = runs_with_dataset.groupBy("dataset", "model").agg(
        F.count_distinct("experiment").alias("experiments"),
        F.count("test_accuracy").alias("runs"),
        F.avg("test_accuracy").alias("mean_test"),
        F.avg("train_accuracy").alias("mean_train"),
    )
    top = F.max("mean_test").over(Window.partitionBy("dataset"))
    return agg.withColumn("best", F.coalesce(F.col("mean_test") == top, F.lit(False)))


def failed_runs_report(runs: DataFrame, planned_runs: int = 10, seed_step: int = 100) -> DataFrame:
    """Per experiment and model: distinct runs logged, failed runs (a null accuracy), the
    planned seeds with no clean run, and whether the experiment is complete."""
    clean = F.col("train_accuracy").isNotNull() & F.col("test_accuracy").isNotNull()
    agg = runs.groupBy("experiment", "model").agg(
        F.count_distinct("run").alias("logged"),
        F.count_if(~clean).alias("failed"),
        F.collect_set(F.when(clean & F.col("run").between(1, planned_runs), F.col("run"))).alias("_clean"),
    )
    missing = F.transform(
        F.filter(F.sequence(F.lit(1), F.lit(planned_runs)), lambda r: ~F.array_contains(F.col("_clean"), r)),
        lambda r: (r * F.lit(seed_step)).cast("int"),
    )
    return agg.select(
        "experiment", "model", "logged", "failed",
        missing.alias("missing_seeds"),
        (F.size(missing) == 0).alias("complete"),
    )
