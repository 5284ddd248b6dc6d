"""Attack episodes that are up to date while connections arrive.

Two anomalous connections to a host within one stretch of half an hour always belong to the
same episode.  The stream therefore only keeps counts and ends per host, stretch and source, in
ordinary aggregation state, and writes those that a micro-batch changed.  Episodes are put
together from the stretches when they are read.  A late connection thus starts, lengthens or
joins episodes like any other, and a host under constant attack is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anomalab.functions.columns import ANOMALY, clean_class
from anomalab.operators.traffic import EPISODE_GAP_MICROS, number_episodes
from anomalab.plans.traffic_jobs import ATTACK_EPISODES_SQL
from anomalab.session import materialize, resumable_path
from anomalab.sources.tables import read_or_empty, table_path
from anomalab.streaming.common import file_stream, run_until_caught_up, table_files, write_batch_once

STRETCH = ["dst_host", "stretch", "src_host"]
STRETCH_SCHEMA = """dst_host string, stretch long, src_host string, n long, first_ts timestamp, last_ts timestamp,
    first_seen timestamp, batch long"""


def attack_episodes_stream(
    spark: SparkSession, source_dir: str, file_glob: str, out_path: str, checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Bring the stretches in ``out_path`` up to date with the connections that have arrived, and
    return the episodes.

    Repeats of a conn_id are dropped, however late they come.  State grows with the anomalous
    connections; on a cluster use the RocksDB state store provider.
    """
    anomalies = file_stream(spark, source_dir, file_glob, max_files_per_trigger).where(clean_class(F.col("class")) == ANOMALY)
    stretches = (
        anomalies.select("conn_id", "dst_host", "src_host", "ts", "ingest_ts")
        .dropDuplicates(["conn_id"])
        .groupBy("dst_host", F.floor(F.unix_micros("ts") / F.lit(EPISODE_GAP_MICROS)).alias("stretch"), "src_host")
        .agg(
            F.count("*").alias("n"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
            F.min("ingest_ts").alias("first_seen"),
        )
    )
    query = (
        stretches.writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: write_batch_once(batch, out_path, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)
    return current_episodes(spark, out_path)


def current_episodes(spark: SparkSession, path: str) -> DataFrame:
    """All episodes as of the last micro-batch, those that still run included.  It may be called
    at any time, also while the stream runs."""
    values = ["n", "first_ts", "last_ts", "first_seen"]
    latest = read_or_empty(spark, path, STRETCH_SCHEMA).groupBy(*STRETCH).agg(F.max_by(F.struct(*values), "batch").alias("_v"))
    seen = materialize(latest.select(*STRETCH, "_v.*"))
    return number_episodes(seen, ["stretch"], EPISODE_GAP_MICROS).groupBy("dst_host", "episode").agg(
        F.min("first_ts").alias("start_ts"),
        F.max("last_ts").alias("end_ts"),
        F.sum("n").alias("anomalies"),
        F.count_distinct("src_host").alias("sources"),
        F.min("first_seen").alias("first_seen"),
    ).drop("episode")


def stream_attack_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attack episodes of the connection records, read as a stream."""
    base = resumable_path(spark, "stream-episodes", table_path(data_dir, "conn_records"))
    return attack_episodes_stream(
        spark, table_files(data_dir, "conn_records"), "*", f"{base}/stretches", f"{base}/checkpoint"
    )


# Reference SQL (DuckDB) for the tests: the episodes of the whole table.
STREAM_ATTACK_EPISODES_SQL = rf"""
SELECT e.dst_host, start_ts, end_ts, any_value(anomalies) AS anomalies, any_value(sources) AS sources,
  min(ingest_ts) AS first_seen
FROM ({ATTACK_EPISODES_SQL}) e JOIN conn_records c ON c.dst_host = e.dst_host AND c.ts BETWEEN start_ts AND end_ts
WHERE regexp_replace(lower(trim(class)), '\.$', '') = 'anomaly'
GROUP BY ALL
"""
