"""Jobs that watch whether incoming connections still look like the training data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anomalab.functions.columns import utc_day
from anomalab.operators import drift
from anomalab.plans.line_jobs import PARSED_LINES_SQL, labeled_rows
from anomalab.sources import connections
from anomalab.sources.tables import read_keyed_table, read_table

#: Slots with the codes of protocol, service and connection state.
CODED_SLOTS = [1, 2, 3]


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and feature slot, the distance of that day's connections from the labeled lines."""
    records = connections.encode_records(
        read_keyed_table(spark, data_dir, "conn_records", "conn_id"), read_table(spark, data_dir, "codebook"),
        require_class=False, keep=["ts"],
    ).where("reason IS NULL")
    daily = records.select(utc_day(F.col("ts")).alias("day"), "features")
    return drift.feature_drift(labeled_rows(spark, data_dir), daily, "day", CODED_SLOTS)


_TAIL = ", ".join(f"{c}::DOUBLE" for c in connections.TAIL_FEATURES)
# Reference SQL (DuckDB) for the tests: shares of every value of either table, day by day.
FEATURE_DRIFT_SQL = PARSED_LINES_SQL + f"""
, r AS (
  SELECT DISTINCT ON (conn_id) * FROM conn_records
), e AS (
  SELECT r.ts::DATE AS day, [r.duration::DOUBLE, p.code::DOUBLE, s.code::DOUBLE, f.code::DOUBLE, {_TAIL}] AS features
  FROM r
  JOIN codebook p ON p.field = 'protocol_type' AND p.token = lower(trim(r.protocol_type))
  JOIN codebook s ON s.field = 'service' AND s.token = r.service
  JOIN codebook f ON f.field = 'flag' AND f.token = r.flag
  WHERE r.duration IS NOT NULL AND r.src_bytes IS NOT NULL AND r.dst_bytes IS NOT NULL
), now_cells AS (
  SELECT day, unnest(range(41))::INT AS slot, unnest(features) + 0.0 AS value FROM e
), days AS (
  SELECT day, slot, count(*) AS records FROM now_cells GROUP BY day, slot
), n AS (
  SELECT day, slot, value, count(*) AS n FROM now_cells GROUP BY ALL
), t AS (
  SELECT slot, value + 0.0 AS value, count(*) AS r FROM cells GROUP BY ALL
), total AS (
  SELECT slot, sum(r) AS r FROM t GROUP BY slot
), merged AS (
  SELECT day, slot, value, sum(n) AS n, sum(r) AS r FROM (
    SELECT day, slot, value, n, 0 AS r FROM n
    UNION ALL SELECT d.day, t.slot, t.value, 0, t.r FROM t JOIN days d USING (slot)
  ) GROUP BY ALL
), running AS (
  SELECT *, sum(n) OVER w AS cn, sum(r) OVER w AS cr FROM merged WINDOW w AS (PARTITION BY day, slot ORDER BY value)
)
SELECT day, slot, records, CASE WHEN slot IN (1, 2, 3) THEN sum(abs(n / records - running.r / total.r)) / 2
  ELSE max(abs(cn / records - cr / total.r)) END AS distance
FROM running JOIN days USING (day, slot) JOIN total USING (slot) GROUP BY day, slot, records
"""
