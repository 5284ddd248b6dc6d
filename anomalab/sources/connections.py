"""Typed connection records: deduplication, cleaning, validation and encoding to lines.

Repeated deliveries of a record are exact copies sharing a ``conn_id``, so a record is
deduplicated by key alone.  The codebook that codes protocol, service and flag text is a
small dimension table; Spark broadcasts it when its size allows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from anomalab.functions.columns import class_to_label, clean_class

# Columns of a connection record, in table order, from src_bytes to the last rate.  With
# duration and the three coded text attributes in front they make the 41 line features.
TAIL_FEATURES = [
    "src_bytes", "dst_bytes", "land", "wrong_fragment", "urgent", "hot",
    "num_failed_logins", "logged_in", "num_compromised", "root_shell", "su_attempted",
    "num_root", "num_file_creations", "num_shells", "num_access_files",
    "num_outbound_cmds", "is_host_login", "is_guest_login", "count", "srv_count",
    "serror_rate", "srv_serror_rate", "rerror_rate", "srv_rerror_rate", "same_srv_rate",
    "diff_srv_rate", "srv_diff_host_rate", "dst_host_count", "dst_host_srv_count",
    "dst_host_same_srv_rate", "dst_host_diff_srv_rate", "dst_host_same_src_port_rate",
    "dst_host_srv_diff_host_rate", "dst_host_serror_rate", "dst_host_srv_serror_rate",
    "dst_host_rerror_rate", "dst_host_srv_rerror_rate",
]

# Rate columns, which must lie in [0, 1].
RATE_COLUMNS = [c for c in TAIL_FEATURES if c.endswith("_rate")]

# Integer counters, which must not be negative.
COUNTER_COLUMNS = [
    "land", "wrong_fragment", "urgent", "hot", "num_failed_logins", "logged_in",
    "num_compromised", "root_shell", "su_attempted", "num_root", "num_file_creations",
    "num_shells", "num_access_files", "num_outbound_cmds", "is_host_login",
    "is_guest_login", "count", "srv_count", "dst_host_count", "dst_host_srv_count",
]

CODED_FIELDS = ["protocol_type", "service", "flag"]


def dedupe_records(records: DataFrame) -> DataFrame:
    """One row per conn_id (repeats are exact copies, so any copy will do).

    Records are dealt out by key first: few repeat, so looking for repeats in the input splits
    would sort these whole, however large they are.  Numbering the copies passes wide rows on as
    they are, where an aggregation would take them apart.
    """
    copy = F.row_number().over(Window.partitionBy("conn_id").orderBy("conn_id"))
    return records.repartition("conn_id").withColumn("_copy", copy).where("_copy = 1").drop("_copy")


def normalized_protocol(col="protocol_type"):
    return F.lower(F.trim(F.col(col)))


def clean_connections(records: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Deduplicated records with normalised protocol and class, numeric label and late flag.

    Every source column is kept; ``protocol_type`` and ``class`` are replaced by their
    normalised forms and ``label`` and ``late`` are added.
    """
    deduped = dedupe_records(records)
    cls = clean_class(F.col("class"))
    late = F.col("ingest_ts") > F.col("ts") + F.make_dt_interval(secs=F.lit(late_after_seconds))
    return (
        deduped.withColumn("protocol_type", normalized_protocol())
        .withColumn("class", cls)
        .withColumn("label", class_to_label(F.col("class")))
        .withColumn("late", late)
    )


def codebook_side(codebook: DataFrame, field: str, name: str) -> DataFrame:
    """Codes of one field as (token, code) renamed for a join."""
    side = codebook.where(F.col("field") == field).select(
        F.col("token").alias(f"_{name}_token"), F.col("code").alias(f"{name}_code")
    ).dropDuplicates([f"_{name}_token"])
    return side


def with_codes(records: DataFrame, codebook: DataFrame) -> DataFrame:
    """Add protocol_code, service_code and flag_code (null when a value has no code).

    protocol_type is matched trimmed and lower-cased; service and flag as stored.
    """
    out = records
    keys = {
        "protocol_type": normalized_protocol(),
        "service": F.col("service"),
        "flag": F.col("flag"),
    }
    for field in CODED_FIELDS:
        short = field.split("_")[0]
        side = codebook_side(codebook, field, short)
        out = out.join(side, keys[field] == F.col(f"_{short}_token"), "left").drop(f"_{short}_token")
    return out


def feature_array(df: DataFrame):
    """The 41 line features of an encoded record, as array<double>."""
    cols = [F.col("duration"), F.col("protocol_code"), F.col("service_code"), F.col("flag_code")]
    cols += [F.col(c) for c in TAIL_FEATURES]
    return F.array(*[c.cast("double") for c in cols])


def encode_reason(require_class: bool = True):
    """Why a record cannot be encoded, or null when it can."""
    reason = (
        F.when(F.col("protocol_code").isNull(), F.lit("unknown_protocol"))
        .when(F.col("service_code").isNull(), F.lit("unknown_service"))
        .when(F.col("flag_code").isNull(), F.lit("unknown_flag"))
        .when(
            F.col("duration").isNull() | F.col("src_bytes").isNull() | F.col("dst_bytes").isNull(),
            F.lit("null_feature"),
        )
    )
    if require_class:
        reason = reason.when(clean_class(F.col("class")).isNull(), F.lit("no_label"))
    return reason


def encode_records(
    records: DataFrame, codebook: DataFrame, require_class: bool = True, keep: Sequence[str] = ()
) -> DataFrame:
    """Deduplicated records with codes, the feature array, the cleaned class and the reason
    a record cannot be encoded (null when it can).  Columns named in ``keep`` are passed on."""
    coded = with_codes(dedupe_records(records), codebook)
    return coded.select(
        "conn_id",
        feature_array(coded).alias("features"),
        clean_class(F.col("class")).alias("class_token"),
        encode_reason(require_class).alias("reason"),
        *keep,
    )


def encode_connections_to_lines(records: DataFrame, codebook: DataFrame) -> DataFrame:
    """Encodable labeled records as (conn_id, features, class_token)."""
    return encode_records(records, codebook).where(F.col("reason").isNull()).drop("reason")


def write_lines(encoded: DataFrame, path: str) -> None:
    """Write encoded records as headerless comma-separated text, one line per record."""
    line = F.concat_ws(",", F.array_join(F.transform("features", lambda x: x.cast("string")), ","), F.col("class_token"))
    encoded.select(line.alias("value")).write.mode("overwrite").text(path)


def left_out_counts(records: DataFrame, codebook: DataFrame) -> DataFrame:
    """Records left out of the encoding, counted by reason."""
    return (
        encode_records(records, codebook)
        .where(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def validate_connections(records: DataFrame, codebook: DataFrame) -> DataFrame:
    """Records breaking a feature rule, with the first rule broken, in this order:
    null_feature, unknown_protocol, unknown_service, unknown_flag, bad_rate,
    negative_count, no_label."""
    coded = with_codes(dedupe_records(records), codebook)
    bad_rate = F.lit(False)
    for c in RATE_COLUMNS:
        bad_rate = bad_rate | (F.col(c) < 0) | (F.col(c) > 1)
    negative = F.lit(False)
    for c in COUNTER_COLUMNS:
        negative = negative | (F.col(c) < 0)
    reason = (
        F.when(
            F.col("duration").isNull() | F.col("src_bytes").isNull() | F.col("dst_bytes").isNull(),
            F.lit("null_feature"),
        )
        .when(F.col("protocol_code").isNull(), F.lit("unknown_protocol"))
        .when(F.col("service_code").isNull(), F.lit("unknown_service"))
        .when(F.col("flag_code").isNull(), F.lit("unknown_flag"))
        .when(F.coalesce(bad_rate, F.lit(False)), F.lit("bad_rate"))
        .when(F.coalesce(negative, F.lit(False)), F.lit("negative_count"))
        .when(clean_class(F.col("class")).isNull(), F.lit("no_label"))
    )
    return coded.select("conn_id", reason.alias("reason")).where(F.col("reason").isNotNull())
