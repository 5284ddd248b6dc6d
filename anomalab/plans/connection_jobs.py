"""Jobs over typed connection records: cleaning, validation, relabeling, encoding to
lines and operational reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anomalab.operators import connection_reports as reports
from anomalab.session import fresh_path
from anomalab.sources import connections
from anomalab.sources.tables import read_keyed_table, read_table

CLEAN_COLUMNS = ["conn_id", "ts", "ingest_ts", "dst_host", "protocol_type", "service", "class", "label", "late"]


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_keyed_table(spark, data_dir, "conn_records", "conn_id")


def _codebook(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "codebook")


def write_clean_table(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Write the clean connection table (every source column kept) and return it."""
    connections.clean_connections(_records(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def clean_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = write_clean_table(spark, data_dir, fresh_path(spark, "clean-connections"))
    return clean.select(*CLEAN_COLUMNS)


def apply_label_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relabel records with their latest correction and write the corrected clean table.

    The clean table is rewritten as a new snapshot with ``class``, ``label`` and
    ``attack_type`` replaced; corrections for unknown records are counted and written
    beside it.
    """
    records = _records(spark, data_dir)
    corrections = read_table(spark, data_dir, "label_corrections")
    relabeled = reports.apply_label_corrections(records, corrections)
    base = fresh_path(spark, "corrected-connections")
    relabeled.write.mode("overwrite").parquet(f"{base}/labels")
    labels = spark.read.parquet(f"{base}/labels")
    clean = connections.clean_connections(records).drop("class", "label", "attack_type")
    upserted = clean.join(labels, "conn_id", "inner").withColumn(
        "label", F.when(F.col("class") == "anomaly", 0.0).when(F.col("class") == "normal", 1.0)
    )
    upserted.write.mode("overwrite").parquet(f"{base}/clean")
    reports.orphan_corrections(records, corrections).agg(
        F.count(F.lit(1)).alias("ignored_corrections")
    ).write.mode("overwrite").parquet(f"{base}/ignored")
    return labels


def validate_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write failing records with their reason to a quarantine table and return it."""
    path = fresh_path(spark, "connection-quarantine")
    connections.validate_connections(_records(spark, data_dir), _codebook(spark, data_dir)).write.mode(
        "overwrite"
    ).parquet(path)
    return spark.read.parquet(path)


def encode_connections_to_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode labeled records as lines, write them as headerless text and count the
    records left out, by reason."""
    records, codebook = _records(spark, data_dir), _codebook(spark, data_dir)
    base = fresh_path(spark, "encoded-lines")
    encoded = connections.encode_records(records, codebook)
    encoded.write.mode("overwrite").parquet(f"{base}/encoded")
    encoded = spark.read.parquet(f"{base}/encoded")
    good = encoded.where(F.col("reason").isNull()).drop("reason")
    connections.write_lines(good, f"{base}/lines")
    encoded.where(F.col("reason").isNotNull()).groupBy("reason").agg(
        F.count(F.lit(1)).alias("records")
    ).write.mode("overwrite").parquet(f"{base}/left_out")
    return good


def anomaly_rate_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.anomaly_rate_by_service(_records(spark, data_dir))


def dst_host_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.dst_host_load(_records(spark, data_dir))


def dst_host_sources_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.dst_host_sources_approx(_records(spark, data_dir))


def daily_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_class_counts(_records(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.late_arrival_report(_records(spark, data_dir))


def duplicate_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.duplicate_delivery_report(_records(spark, data_dir))


def index_attack_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.index_attack_types(_records(spark, data_dir))


# Reference SQL (DuckDB) for the tests.  ``cc`` is the cleaned class of a record.
_DEDUPED = """
WITH rec AS (SELECT * FROM conn_records QUALIFY row_number() OVER (PARTITION BY conn_id) = 1),
r AS (
  SELECT *, CASE WHEN x IN ('anomaly', 'normal') THEN x END AS cc
  FROM (SELECT *, CASE WHEN lower(trim(class)) LIKE '%.' THEN left(lower(trim(class)), length(lower(trim(class))) - 1)
                       ELSE lower(trim(class)) END AS x FROM rec)
)
"""

CLEAN_CONNECTIONS_SQL = _DEDUPED + """
SELECT conn_id, ts, ingest_ts, dst_host, lower(trim(protocol_type)) AS protocol_type, service, cc AS class,
       CASE cc WHEN 'anomaly' THEN 0.0 WHEN 'normal' THEN 1.0 END AS label,
       ingest_ts > ts + INTERVAL 1 HOUR AS late
FROM r
"""

ANOMALY_RATE_BY_SERVICE_SQL = _DEDUPED + """
SELECT service, count(*) AS records, count(cc) AS labeled, count(*) FILTER (WHERE cc = 'anomaly') AS anomalies,
       (count(*) FILTER (WHERE cc = 'anomaly'))::DOUBLE / nullif(count(cc), 0) AS anomaly_rate
FROM r GROUP BY service
"""

DST_HOST_LOAD_SQL = _DEDUPED + """
SELECT dst_host, count(*) AS records, count(*) FILTER (WHERE cc = 'anomaly') AS anomalies,
       count(DISTINCT src_host) AS sources, min(ts) AS first_ts, max(ts) AS last_ts
FROM r GROUP BY dst_host
"""

DAILY_CLASS_COUNTS_SQL = _DEDUPED + """
SELECT CAST(ts AS DATE) AS day, coalesce(cc, 'unlabeled') AS class, count(*) AS records FROM r GROUP BY ALL
"""

LATE_ARRIVAL_REPORT_SQL = _DEDUPED + """
SELECT CAST(ts AS DATE) AS day, count(*) AS records,
       count(*) FILTER (WHERE epoch_us(ingest_ts) - epoch_us(ts) > 3600000000) AS late,
       (count(*) FILTER (WHERE epoch_us(ingest_ts) - epoch_us(ts) > 3600000000))::DOUBLE / count(*) AS late_share,
       max(epoch_us(ingest_ts) - epoch_us(ts)) / 1e6 AS max_delay_seconds
FROM r GROUP BY 1
"""

DUPLICATE_DELIVERY_REPORT_SQL = """
SELECT conn_id, count(*) AS copies FROM conn_records GROUP BY conn_id HAVING count(*) >= 2
"""

INDEX_ATTACK_TYPES_SQL = _DEDUPED + """
SELECT attack_type, count(*) AS records,
       (row_number() OVER (ORDER BY count(*) DESC, attack_type) - 1)::INT AS type_index
FROM r WHERE attack_type IS NOT NULL GROUP BY attack_type
"""

APPLY_LABEL_CORRECTIONS_SQL = """
WITH rec AS (SELECT * FROM conn_records QUALIFY row_number() OVER (PARTITION BY conn_id) = 1),
lc AS (
  SELECT conn_id, count(*) AS revisions,
         arg_max(correction_id, (revised_at, correction_id)) AS latest_id
  FROM label_corrections GROUP BY conn_id
), lat AS (
  SELECT lc.conn_id, c.new_class, c.new_attack_type, lc.revisions
  FROM lc JOIN label_corrections c ON c.correction_id = lc.latest_id
), j AS (
  SELECT rec.conn_id,
         CASE WHEN lat.conn_id IS NOT NULL THEN lat.new_class ELSE rec.class END AS raw_class,
         CASE WHEN lat.conn_id IS NOT NULL THEN lat.new_attack_type ELSE rec.attack_type END AS attack_type,
         coalesce(lat.revisions, 0) AS revisions, lat.conn_id IS NOT NULL AS corrected
  FROM rec LEFT JOIN lat USING (conn_id)
)
SELECT conn_id,
       CASE WHEN x IN ('anomaly', 'normal') THEN x END AS class, attack_type, revisions::BIGINT AS revisions, corrected
FROM (SELECT *, CASE WHEN lower(trim(raw_class)) LIKE '%.' THEN left(lower(trim(raw_class)), length(lower(trim(raw_class))) - 1)
                     ELSE lower(trim(raw_class)) END AS x FROM j)
"""

_RATE_OUTSIDE = " OR ".join(f"{c} < 0 OR {c} > 1" for c in connections.RATE_COLUMNS)
_NEGATIVE = " OR ".join(f"{c} < 0" for c in connections.COUNTER_COLUMNS)

VALIDATE_CONNECTIONS_SQL = _DEDUPED + f"""
, checked AS (
  SELECT conn_id, CASE
    WHEN duration IS NULL OR src_bytes IS NULL OR dst_bytes IS NULL THEN 'null_feature'
    WHEN protocol_type IS NULL OR lower(trim(protocol_type)) NOT IN (SELECT token FROM codebook WHERE field = 'protocol_type')
      THEN 'unknown_protocol'
    WHEN service IS NULL OR service NOT IN (SELECT token FROM codebook WHERE field = 'service') THEN 'unknown_service'
    WHEN flag IS NULL OR flag NOT IN (SELECT token FROM codebook WHERE field = 'flag') THEN 'unknown_flag'
    WHEN {_RATE_OUTSIDE} THEN 'bad_rate'
    WHEN {_NEGATIVE} THEN 'negative_count'
    WHEN cc IS NULL THEN 'no_label' END AS reason
  FROM r
)
SELECT conn_id, reason FROM checked WHERE reason IS NOT NULL
"""

_TAIL = ", ".join(f"{c}::DOUBLE" for c in connections.TAIL_FEATURES)

ENCODE_CONNECTIONS_TO_LINES_SQL = _DEDUPED + f"""
SELECT conn_id, [duration::DOUBLE, p.code::DOUBLE, s.code::DOUBLE, f.code::DOUBLE, {_TAIL}] AS features,
       cc AS class_token
FROM r
JOIN (SELECT token, code FROM codebook WHERE field = 'protocol_type') p ON p.token = lower(trim(r.protocol_type))
JOIN (SELECT token, code FROM codebook WHERE field = 'service') s ON s.token = r.service
JOIN (SELECT token, code FROM codebook WHERE field = 'flag') f ON f.token = r.flag
WHERE cc IS NOT NULL AND duration IS NOT NULL AND src_bytes IS NOT NULL AND dst_bytes IS NOT NULL
"""
