"""Jobs over logged experiment runs (``trial_runs``): merging, statistics, comparison and
restart reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from anomalab.operators import runs
from anomalab.session import fresh_path
from anomalab.sources.tables import read_table


def merged_runs(spark: SparkSession, data_dir: str, extra_cols: tuple[str, ...] = ()) -> DataFrame:
    return runs.merge_run_log(read_table(spark, data_dir, "trial_runs"), extra_cols)


def merge_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the logged runs into a runs table and return the table."""
    return runs.upsert_runs(spark, read_table(spark, data_dir, "trial_runs"), fresh_path(spark, "runs"))


def metric_min(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.metric_min(merged_runs(spark, data_dir))


def metric_max(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.metric_max(merged_runs(spark, data_dir))


def metric_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.metric_mean(merged_runs(spark, data_dir))


def metric_stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.metric_stddev(merged_runs(spark, data_dir))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the summary table and return it."""
    path = fresh_path(spark, "run-summary")
    runs.run_summary(merged_runs(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.model_comparison(merged_runs(spark, data_dir, ("dataset",)))


def failed_runs_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.failed_runs_report(merged_runs(spark, data_dir))


# Reference SQL (DuckDB) for the tests.
_MERGED = """
WITH m AS (
  SELECT * FROM (SELECT DISTINCT * FROM trial_runs)
  QUALIFY row_number() OVER (PARTITION BY experiment, model, run ORDER BY started_at DESC, run_key DESC) = 1
), v AS (
  SELECT experiment, model, 'training' AS metric, train_accuracy AS value FROM m
  UNION ALL SELECT experiment, model, 'testing', test_accuracy FROM m
  UNION ALL SELECT experiment, model, 'timing', elapsed_ms::DOUBLE FROM m
)
"""

MERGE_RUN_LOG_SQL = _MERGED + """
SELECT experiment, model, run, seed, train_accuracy, test_accuracy, elapsed_ms FROM m
"""

RUN_SUMMARY_SQL = _MERGED + """
SELECT experiment, model, metric, count(value) AS runs, avg(value) AS mean, min(value) AS min, max(value) AS max,
       CASE WHEN metric <> 'timing' AND count(value) >= 2 THEN stddev_samp(value) END AS stddev
FROM v GROUP BY experiment, model, metric
"""

METRIC_MIN_SQL = _MERGED + "SELECT experiment, model, metric, min(value) AS min_value FROM v GROUP BY ALL"
METRIC_MAX_SQL = _MERGED + "SELECT experiment, model, metric, max(value) AS max_value FROM v GROUP BY ALL"
METRIC_MEAN_SQL = _MERGED + "SELECT experiment, model, metric, avg(value) AS mean_value FROM v GROUP BY ALL"
METRIC_STDDEV_SQL = _MERGED + """
SELECT experiment, model, metric,
       CASE WHEN metric <> 'timing' AND count(value) >= 2 THEN stddev_samp(value) END AS stddev_value
FROM v GROUP BY experiment, model, metric
"""

MODEL_COMPARISON_SQL = _MERGED + """
, a AS (
  SELECT dataset, model, count(DISTINCT experiment) AS experiments, count(test_accuracy) AS runs,
         avg(test_accuracy) AS mean_test, avg(train_accuracy) AS mean_train
  FROM m GROUP BY dataset, model
)
SELECT *, coalesce(mean_test = max(mean_test) OVER (PARTITION BY dataset), false) AS best FROM a
"""

FAILED_RUNS_REPORT_SQL = _MERGED + """
, a AS (
  SELECT experiment, model, count(DISTINCT run) AS logged,
         count(*) FILTER (WHERE train_accuracy IS NULL OR test_accuracy IS NULL) AS failed,
         list(run) FILTER (WHERE train_accuracy IS NOT NULL AND test_accuracy IS NOT NULL) AS clean
  FROM m GROUP BY experiment, model
)
SELECT experiment, model, logged, failed,
       [(r * 100)::INT FOR r IN range(1, 11) IF NOT list_contains(coalesce(clean, []), r)] AS missing_seeds,
       len([r FOR r IN range(1, 11) IF NOT list_contains(coalesce(clean, []), r)]) = 0 AS complete
FROM a
"""
