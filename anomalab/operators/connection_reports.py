"""Reports over connection records: class rates, host load, daily counts, lateness,
duplicate deliveries, attack-type indexing and analyst relabels.

Each report is one or two group-by aggregations on deduplicated records.  Distinct counts
per destination host are computed by Spark's two-level distinct aggregation, which first
shuffles on (dst_host, src_host) and so spreads a host that carries a tenth of all rows
over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from anomalab.functions.columns import ANOMALY, clean_class, seconds_between, utc_day
from anomalab.sources.connections import dedupe_records


def anomaly_rate_by_service(records: DataFrame) -> DataFrame:
    cls = clean_class(F.col("class"))
    return (
        dedupe_records(records)
        .groupBy("service")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count(cls).alias("labeled"),
            F.count_if(cls == ANOMALY).alias("anomalies"),
        )
        .withColumn("anomaly_rate", F.try_divide(F.col("anomalies").cast("double"), F.col("labeled")))
    )


def dst_host_load(records: DataFrame) -> DataFrame:
    cls = clean_class(F.col("class"))
    return (
        dedupe_records(records)
        .groupBy("dst_host")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(cls == ANOMALY).alias("anomalies"),
            F.count_distinct("src_host").alias("sources"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def dst_host_sources_approx(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct sources per destination; copies add nothing, so
    no deduplication shuffle is needed."""
    return records.groupBy("dst_host").agg(
        F.approx_count_distinct("src_host", rsd).cast("long").alias("approx_sources")
    )


def daily_class_counts(records: DataFrame) -> DataFrame:
    cls = F.coalesce(clean_class(F.col("class")), F.lit("unlabeled"))
    return (
        dedupe_records(records)
        .groupBy(utc_day(F.col("ts")).alias("day"), cls.alias("class"))
        .agg(F.count(F.lit(1)).alias("records"))
    )


def late_arrival_report(records: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    delay = seconds_between(F.col("ingest_ts"), F.col("ts"))
    return (
        dedupe_records(records)
        .groupBy(utc_day(F.col("ts")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(delay > F.lit(float(late_after_seconds))).alias("late"),
            F.max(delay).alias("max_delay_seconds"),
        )
        .select(
            "day", "records", "late",
            (F.col("late") / F.col("records").cast("double")).alias("late_share"),
            "max_delay_seconds",
        )
    )


def duplicate_delivery_report(records: DataFrame) -> DataFrame:
    return (
        records.groupBy("conn_id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def index_attack_types(records: DataFrame) -> DataFrame:
    """Attack types numbered from 0 by record count descending, ties by code point order.

    The window runs over the aggregated vocabulary (one row per attack type), not over
    records.
    """
    counts = (
        dedupe_records(records)
        .where(F.col("attack_type").isNotNull())
        .groupBy("attack_type")
        .agg(F.count(F.lit(1)).alias("records"))
    )
    order = Window.orderBy(F.desc("records"), F.asc("attack_type"))
    return counts.withColumn("type_index", (F.row_number().over(order) - 1).cast("int"))


def latest_corrections(corrections: DataFrame) -> DataFrame:
    """Per conn_id: the latest correction (greatest revised_at, then correction_id) and the
    number of correction rows."""
    return corrections.groupBy("conn_id").agg(
        F.max_by(
            F.struct("new_class", "new_attack_type"), F.struct("revised_at", "correction_id")
        ).alias("_latest"),
        F.count(F.lit(1)).alias("revisions"),
    )


def apply_label_corrections(records: DataFrame, corrections: DataFrame) -> DataFrame:
    """Records with the latest analyst relabel applied; corrections for unknown records are
    ignored.  Applying the same corrections again gives the same table."""
    latest = latest_corrections(corrections)
    base = dedupe_records(records).select("conn_id", "class", "attack_type")
    joined = base.join(latest, "conn_id", "left")
    corrected = F.col("_latest").isNotNull()
    return joined.select(
        "conn_id",
        clean_class(F.when(corrected, F.col("_latest.new_class")).otherwise(F.col("class"))).alias("class"),
        F.when(corrected, F.col("_latest.new_attack_type")).otherwise(F.col("attack_type")).alias("attack_type"),
        F.coalesce(F.col("revisions"), F.lit(0)).cast("long").alias("revisions"),
        corrected.alias("corrected"),
    )


def orphan_corrections(records: DataFrame, corrections: DataFrame) -> DataFrame:
    """Corrections whose conn_id has no record (ignored when relabeling)."""
    ids = records.select("conn_id").distinct()
    return corrections.join(ids, "conn_id", "left_anti")
