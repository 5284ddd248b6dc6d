"""Jobs over the traffic between hosts: derived features and attack episodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from anomalab.operators import traffic
from anomalab.sources.tables import read_keyed_table


def derive_traffic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic features of all connection records, from the records themselves."""
    return traffic.derive_traffic_features(read_keyed_table(spark, data_dir, "conn_records", "conn_id"))


def attack_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attack episodes of every destination host."""
    return traffic.attack_episodes(read_keyed_table(spark, data_dir, "conn_records", "conn_id"))


# Reference SQL (DuckDB) for the tests: plain windows over whole groups.
DERIVE_TRAFFIC_FEATURES_SQL = """
WITH r AS (
  SELECT DISTINCT ON (conn_id) conn_id, dst_host, service, ts, coalesce(flag, '') IN ('S0', 'S1', 'S2', 'S3') AS syn,
         coalesce(flag = 'REJ', false) AS rej
  FROM conn_records
), p AS (
  SELECT *, row_number() OVER (PARTITION BY dst_host ORDER BY ts, conn_id) AS hp,
         row_number() OVER (PARTITION BY service ORDER BY ts, conn_id) AS sp
  FROM r
), w AS (
  SELECT conn_id,
    count(*) OVER h AS h, count(*) OVER s AS s, count(*) OVER hs AS hs,
    count(*) FILTER (syn) OVER h AS h_syn, count(*) FILTER (rej) OVER h AS h_rej,
    count(*) FILTER (syn) OVER s AS s_syn, count(*) FILTER (rej) OVER s AS s_rej,
    count(*) OVER lh AS lh, count(*) OVER ls AS ls,
    count(*) FILTER (syn) OVER lh AS lh_syn, count(*) FILTER (rej) OVER lh AS lh_rej,
    count(*) FILTER (syn) OVER ls AS ls_syn, count(*) FILTER (rej) OVER ls AS ls_rej,
    count(*) OVER lhs AS lh_same, count(*) OVER lsh AS ls_same
  FROM p WINDOW
    h AS (PARTITION BY dst_host ORDER BY ts RANGE BETWEEN INTERVAL 2 SECOND PRECEDING AND CURRENT ROW),
    s AS (PARTITION BY service ORDER BY ts RANGE BETWEEN INTERVAL 2 SECOND PRECEDING AND CURRENT ROW),
    hs AS (PARTITION BY dst_host, service ORDER BY ts RANGE BETWEEN INTERVAL 2 SECOND PRECEDING AND CURRENT ROW),
    lh AS (PARTITION BY dst_host ORDER BY hp ROWS BETWEEN 254 PRECEDING AND CURRENT ROW),
    ls AS (PARTITION BY service ORDER BY sp ROWS BETWEEN 254 PRECEDING AND CURRENT ROW),
    lhs AS (PARTITION BY dst_host, service ORDER BY hp RANGE BETWEEN 254 PRECEDING AND CURRENT ROW),
    lsh AS (PARTITION BY dst_host, service ORDER BY sp RANGE BETWEEN 254 PRECEDING AND CURRENT ROW)
)
SELECT conn_id, h AS count, s AS srv_count, h_syn / h AS serror_rate, s_syn / s AS srv_serror_rate,
  h_rej / h AS rerror_rate, s_rej / s AS srv_rerror_rate, hs / h AS same_srv_rate, (h - hs) / h AS diff_srv_rate,
  (s - hs) / s AS srv_diff_host_rate, lh AS dst_host_count, ls AS dst_host_srv_count, lh_syn / lh AS dst_host_serror_rate,
  ls_syn / ls AS dst_host_srv_serror_rate, lh_rej / lh AS dst_host_rerror_rate, ls_rej / ls AS dst_host_srv_rerror_rate,
  lh_same / lh AS dst_host_same_srv_rate, (lh - lh_same) / lh AS dst_host_diff_srv_rate,
  (ls - ls_same) / ls AS dst_host_srv_diff_host_rate
FROM w
"""

ATTACK_EPISODES_SQL = r"""
WITH r AS (
  SELECT DISTINCT ON (conn_id) * FROM conn_records
), a AS (
  SELECT dst_host, src_host, attack_type, ts FROM r
  WHERE regexp_replace(lower(trim(class)), '\.$', '') = 'anomaly'
), f AS (
  SELECT *, coalesce(ts - lag(ts) OVER w > INTERVAL 30 MINUTE, true)::INT AS starts
  FROM a WINDOW w AS (PARTITION BY dst_host ORDER BY ts)
), n AS (
  SELECT *, sum(starts) OVER (PARTITION BY dst_host ORDER BY ts ROWS UNBOUNDED PRECEDING) AS episode FROM f
)
SELECT dst_host, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS anomalies, count(DISTINCT src_host) AS sources,
  coalesce(list_sort(list(DISTINCT attack_type) FILTER (attack_type IS NOT NULL)), []) AS attack_types
FROM n GROUP BY dst_host, episode
"""
