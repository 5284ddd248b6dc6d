"""Every label a connection has had, as versions with the time in which each applied."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from anomalab.functions.columns import clean_class
from anomalab.sources.connections import dedupe_records

COLUMNS = ["conn_id", "version", "valid_from", "valid_to", "class", "attack_type", "correction_id"]


def first_versions(records: DataFrame) -> DataFrame:
    """The history before any correction: each record's own label, valid without limit."""
    return dedupe_records(records).select(
        "conn_id",
        F.lit(0).alias("version"),
        F.lit(None).cast("timestamp").alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"),
        clean_class(F.col("class")).alias("class"),
        "attack_type",
        F.lit(None).cast("long").alias("correction_id"),
    )


def merge_corrections(history: DataFrame, corrections: DataFrame) -> DataFrame:
    """The history with more corrections in it.

    Corrections may come again, late or in any order: versions are numbered anew by time, and of
    corrections with one time the greatest ``correction_id`` counts.  Those of records without a
    history are ignored.
    """
    labels = ["conn_id", "valid_from", "class", "attack_type", "correction_id"]
    added = corrections.select(
        "conn_id", F.col("revised_at").alias("valid_from"), clean_class(F.col("new_class")).alias("class"),
        F.col("new_attack_type").alias("attack_type"), "correction_id",
    )
    # A record has few corrections, so its versions fit in one window.
    of_record = Window.partitionBy("conn_id")
    in_order = of_record.orderBy(F.asc_nulls_first("valid_from"), F.asc_nulls_first("correction_id"))
    following = F.lead("valid_from").over(in_order)
    known = F.min(F.col("correction_id").isNotNull()).over(of_record) == F.lit(False)
    kept = (
        history.select(*labels).unionByName(added)
        .select("*", known.alias("_known"), F.col("valid_from").eqNullSafe(following).alias("_same_time"), following.alias("valid_to"))
        # The first version has no time, and neither has the row after the last.
        .where(F.col("_known") & (F.col("valid_from").isNull() | ~F.col("_same_time")))
    )
    return kept.withColumn("version", (F.row_number().over(in_order) - 1).cast("int")).select(*COLUMNS)


def labels_as_of(history: DataFrame, time: datetime) -> DataFrame:
    """The one label of each record that applied at ``time``."""
    at = F.lit(time)
    started = F.col("valid_from").isNull() | (F.col("valid_from") <= at)
    return history.where(started & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select("conn_id", "class", "attack_type")
