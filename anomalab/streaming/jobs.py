"""Streaming jobs: ingestion with deduplication, windowed class counts, detector alerts
and online scoring.

Each ``*_stream`` function starts (or resumes) one query over a folder of arriving Parquet
files, runs it with an available-now trigger until it has caught up, and returns the
output table.  Called again with the same checkpoint and output folders, it resumes where
it stopped.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anomalab.functions.columns import clean_class
from anomalab.operators import logreg
from anomalab.session import resumable_path
from anomalab.sources import connections
from anomalab.plans.model_jobs import scoring_model
from anomalab.sources.tables import read_or_empty, read_table, table_path
from anomalab.streaming.common import (
    append_new_keys,
    file_stream,
    once_per_key,
    run_until_caught_up,
    table_files,
    write_batch_once,
)

INGEST_COLUMNS = ["conn_id", "ts", "ingest_ts", "dst_host", "class"]
ALERT_COLUMNS = ["conn_id", "score_id", "detector", "score", "scored_at"]
SCORE_COLUMNS = ["conn_id", "probability", "prediction"]
SCORE_SCHEMA = "conn_id long, probability double, prediction double"
COUNT_SCHEMA = "window_start timestamp, window_end timestamp, class string, records long, batch long"


def ingest_connections_stream(
    spark: SparkSession, source_dir: str, file_glob: str, out_path: str, checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append each conn_id once to ``out_path``; late rows are kept.

    Keys already seen are held in the stream's state store (checkpointed, partitioned by
    key), so a micro-batch costs only its own rows however large the table grows, and a
    copy arriving at any later time is dropped.  The state keeps one entry per conn_id; on
    a cluster use the RocksDB state store provider so it can exceed executor memory.  A new
    checkpoint over a table with rows adds only the conn_ids that it lacks.
    """
    stream = file_stream(spark, source_dir, file_glob, max_files_per_trigger).select(*INGEST_COLUMNS)
    query = (
        stream.dropDuplicates(["conn_id"]).writeStream
        .foreachBatch(once_per_key(out_path, "conn_id"))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)
    return read_or_empty(spark, out_path, stream.schema)


def windowed_class_counts_stream(
    spark: SparkSession, source_dir: str, file_glob: str, out_dir: str,
    late_after: str = "2 hours", watermark: str = "3 hours", max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Hourly event-time counts per cleaned class; rows arriving more than ``late_after``
    after their event time go to a side table instead of the counts.

    Counts use a watermark on event time, so window state is dropped once the watermark
    passes; repeated conn_ids are dropped within the watermark.  Each micro-batch writes
    the updated window counts as its own folder (again, whole, if a restart replays it), and
    the result keeps each window's count from the latest batch.
    """
    stream = file_stream(spark, source_dir, file_glob, max_files_per_trigger).select(
        "conn_id", "ts", "ingest_ts", "class"
    )
    is_late = F.col("ingest_ts") > F.col("ts") + F.expr(f"INTERVAL {late_after}")
    late_query = (
        stream.where(is_late).writeStream.format("parquet")
        .option("checkpointLocation", f"{out_dir}/_late_checkpoint")
        .trigger(availableNow=True)
        .start(f"{out_dir}/late")
    )
    counts = (
        stream.where(~is_late)
        .withWatermark("ts", watermark)
        .dropDuplicatesWithinWatermark(["conn_id"])
        .withColumn("class", F.coalesce(clean_class(F.col("class")), F.lit("unlabeled")))
        .groupBy(F.window("ts", "1 hour").alias("w"), "class")
        .agg(F.count(F.lit(1)).alias("records"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "class", "records")
    )
    counts_path = f"{out_dir}/counts"

    count_query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: write_batch_once(batch, counts_path, batch_id))
        .option("checkpointLocation", f"{out_dir}/_counts_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(late_query)
    run_until_caught_up(count_query)
    return latest_window_counts(spark, counts_path)


def latest_window_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """Each window's count from the latest micro-batch that updated it."""
    return read_or_empty(spark, counts_path, COUNT_SCHEMA).groupBy("window_start", "class").agg(
        F.max_by(F.struct("window_end", "records"), F.col("batch")).alias("_r")
    ).select("window_start", "_r.window_end", "class", "_r.records")


def detector_alerts_stream(
    spark: SparkSession, source_dir: str, file_glob: str, out_path: str, checkpoint: str,
    threshold: float = 0.9, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Alert once per conn_id on its first score at or above ``threshold`` (earliest
    scored_at, then smallest score_id); an alerted conn_id is never alerted again."""
    stream = file_stream(spark, source_dir, file_glob, max_files_per_trigger).select(*ALERT_COLUMNS)

    def write_batch(batch: DataFrame, _batch_id: int) -> None:
        qualifying = batch.dropDuplicates(["score_id"]).where(F.col("score") >= F.lit(threshold))
        first = qualifying.groupBy("conn_id").agg(
            F.min_by(F.struct(*ALERT_COLUMNS[1:]), F.struct("scored_at", "score_id")).alias("_a")
        ).select("conn_id", *[F.col(f"_a.{c}").alias(c) for c in ALERT_COLUMNS[1:]])
        append_new_keys(first, out_path, "conn_id")

    query = (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)
    return read_or_empty(spark, out_path, stream.schema)


def save_scoring_model(spark: SparkSession, model: LogisticRegressionModel, threshold: float, path: str) -> None:
    """Save a fitted model with its decision threshold, for a streaming scorer to load."""
    model.write().overwrite().save(f"{path}/model")
    spark.createDataFrame([(float(threshold),)], "threshold double").coalesce(1).write.mode("overwrite").parquet(
        f"{path}/threshold"
    )


def load_scoring_model(spark: SparkSession, path: str) -> tuple[LogisticRegressionModel, float]:
    model = LogisticRegressionModel.load(f"{path}/model")
    threshold = spark.read.parquet(f"{path}/threshold").first()["threshold"]
    return model, float(threshold)


def score_connections_stream(
    spark: SparkSession, source_dir: str, file_glob: str, codebook: DataFrame, model_path: str,
    out_path: str, checkpoint: str, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Score arriving records with a model saved beforehand; each encodable conn_id is
    scored once (the class is ignored).  Repeated conn_ids are dropped by the stream's
    state store before encoding, as in :func:`ingest_connections_stream`."""
    model, threshold = load_scoring_model(spark, model_path)
    write_scores = once_per_key(out_path, "conn_id")
    stream = file_stream(spark, source_dir, file_glob, max_files_per_trigger).dropDuplicates(["conn_id"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        encoded = connections.encode_records(batch, codebook, require_class=False).where(F.col("reason").isNull())
        scored = logreg.classify(logreg.probability(model, encoded), threshold)
        write_scores(scored.select(*SCORE_COLUMNS), batch_id)

    query = (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)
    return read_or_empty(spark, out_path, SCORE_SCHEMA)


# Jobs over a data folder: the folder's table file is the stream source.  Each keeps its output
# and checkpoint in one folder as long as its input files stay the same, so it resumes after a stop.


def stream_ingest_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    base = resumable_path(spark, "stream-ingest", table_path(data_dir, "conn_records"))
    return ingest_connections_stream(
        spark, table_files(data_dir, "conn_records"), "*", f"{base}/table", f"{base}/checkpoint"
    )


def stream_windowed_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    base = resumable_path(spark, "stream-counts", table_path(data_dir, "conn_records"))
    return windowed_class_counts_stream(spark, table_files(data_dir, "conn_records"), "*", base)


def stream_detector_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    base = resumable_path(spark, "stream-alerts", table_path(data_dir, "detector_scores"))
    return detector_alerts_stream(
        spark, table_files(data_dir, "detector_scores"), "*", f"{base}/alerts", f"{base}/checkpoint"
    )


def stream_score_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = [table_path(data_dir, name) for name in ("conn_records", "codebook", "kdd_lines")]
    base = resumable_path(spark, "stream-scores", *inputs)
    if read_or_empty(spark, f"{base}/model/threshold", "threshold double").isEmpty():
        save_scoring_model(spark, *scoring_model(spark, data_dir), f"{base}/model")
    return score_connections_stream(
        spark, table_files(data_dir, "conn_records"), "*", read_table(spark, data_dir, "codebook"),
        f"{base}/model", f"{base}/scores", f"{base}/checkpoint",
    )


# Reference SQL (DuckDB) for the tests: what the streams hold once all input is processed.
STREAM_INGEST_CONNECTIONS_SQL = """
SELECT conn_id, ts, ingest_ts, dst_host, class FROM conn_records
QUALIFY row_number() OVER (PARTITION BY conn_id) = 1
"""

STREAM_WINDOWED_CLASS_COUNTS_SQL = """
WITH rec AS (SELECT * FROM conn_records QUALIFY row_number() OVER (PARTITION BY conn_id) = 1),
c AS (
  SELECT ts, CASE WHEN lower(trim(class)) LIKE '%.' THEN left(lower(trim(class)), length(lower(trim(class))) - 1)
                  ELSE lower(trim(class)) END AS x
  FROM rec WHERE NOT (ingest_ts > ts + INTERVAL 2 HOUR)
)
SELECT time_bucket(INTERVAL 1 HOUR, ts) AS window_start, time_bucket(INTERVAL 1 HOUR, ts) + INTERVAL 1 HOUR AS window_end,
       CASE WHEN x IN ('anomaly', 'normal') THEN x ELSE 'unlabeled' END AS class, count(*) AS records
FROM c GROUP BY ALL
"""

STREAM_DETECTOR_ALERTS_SQL = """
SELECT conn_id, arg_min(score_id, (scored_at, score_id)) AS score_id, arg_min(detector, (scored_at, score_id)) AS detector,
       arg_min(score, (scored_at, score_id)) AS score, min(scored_at) AS scored_at
FROM (SELECT DISTINCT * FROM detector_scores WHERE score >= 0.9) GROUP BY conn_id
"""
