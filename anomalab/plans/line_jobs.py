"""Jobs over the raw labeled lines (``kdd_lines``): loading, validation, profiling, splits,
feature statistics and indexing."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession

from anomalab.operators import feature_stats, indexing, split
from anomalab.session import fresh_path
from anomalab.sources import lines
from anomalab.sources.tables import read_keyed_table, read_table

LINES_TABLE = "kdd_lines"


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_keyed_table(spark, data_dir, LINES_TABLE, "line_id")


def labeled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid labeled rows (line_id, features, label), computed from the lines."""
    return lines.load_labeled_lines(read_lines(spark, data_dir))


def scan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored line, unchanged."""
    return read_table(spark, data_dir, LINES_TABLE).select("line_id", "value")


def parse_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.parse_features(read_lines(spark, data_dir))


def encode_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.encode_label(read_lines(spark, data_dir))


def assemble_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid labeled rows with the features packed into one dense MLlib vector, in field
    order, as the model fits consume them."""
    return labeled_rows(spark, data_dir).select(
        "line_id", array_to_vector("features").alias("features"), "label"
    )


def load_labeled_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every line, write the labeled table and the quarantine, return the former."""
    labeled, _ = lines.load_and_quarantine(read_lines(spark, data_dir), fresh_path(spark, "loaded-lines"))
    return labeled


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every line, write both tables, return the quarantine."""
    _, quarantine = lines.load_and_quarantine(read_lines(spark, data_dir), fresh_path(spark, "loaded-lines"))
    return quarantine


def label_token_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.label_token_profile(read_lines(spark, data_dir))


def line_width_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.line_width_profile(read_lines(spark, data_dir))


def duplicate_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.duplicate_lines_report(read_table(spark, data_dir, LINES_TABLE))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.preview_rows(labeled_rows(spark, data_dir), 20)


def seeded_split(spark: SparkSession, data_dir: str, seed: int = 100) -> DataFrame:
    return split.keyed_split(labeled_rows(spark, data_dir), seed).select("line_id", "seed", "bucket", "is_train")


def split_sizes_by_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    return split.split_sizes_by_seed(labeled_rows(spark, data_dir))


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_stats.feature_summary(labeled_rows(spark, data_dir))


def feature_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_stats.feature_distinct_approx(labeled_rows(spark, data_dir))


def feature_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_stats.feature_quantiles_approx(labeled_rows(spark, data_dir))


def index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return indexing.index_labels(labeled_rows(spark, data_dir))


def decode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    labeled = labeled_rows(spark, data_dir)
    return indexing.decode_labels(labeled, indexing.fit_label_indexer(labeled))


def detect_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    model = indexing.fit_feature_indexer(labeled_rows(spark, data_dir))
    return indexing.category_maps(spark, model)


def index_features(spark: SparkSession, data_dir: str) -> DataFrame:
    labeled = labeled_rows(spark, data_dir)
    return indexing.index_features(labeled, indexing.fit_feature_indexer(labeled))



# Reference SQL (DuckDB) for the tests.  ``parsed`` strips one carriage return and the
# trailing commas, splits on commas, and reads each feature field as a number.
PARSED_LINES_SQL = r"""
WITH l AS (
  SELECT line_id, file_name, value,
         regexp_replace(CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END,
                        ',+$', '') AS body
  FROM kdd_lines
), p AS (
  SELECT *, string_split(body, ',') AS parts FROM l
), parsed AS (
  SELECT line_id, file_name, value, parts[len(parts)] AS token,
         (len(parts) - 1)::INT AS width,
         [CASE WHEN regexp_full_match(trim(x), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
               THEN TRY_CAST(trim(x) AS DOUBLE)
               WHEN trim(x) = 'NaN' THEN 'NaN'::DOUBLE END
          FOR x IN parts[1:len(parts) - 1]] AS features
  FROM p
), checked AS (
  SELECT *, CASE WHEN token = 'anomaly' THEN 0.0 ELSE 1.0 END AS label,
         CASE WHEN width = 0 THEN 'no_features'
              WHEN width <> 41 THEN 'wrong_width'
              WHEN list_bool_or([x IS NULL FOR x IN features]) THEN 'not_numeric'
              WHEN list_bool_or([NOT isfinite(x) FOR x IN features]) THEN 'not_finite' END AS reason
  FROM parsed
), valid AS (
  SELECT line_id, features, label FROM checked WHERE reason IS NULL
), cells AS (
  SELECT line_id, label, unnest(generate_series(0, 40))::INT AS slot, unnest(features) + 0.0 AS value FROM valid
)
"""

SCAN_LINES_SQL = "SELECT line_id, value FROM kdd_lines"

PARSE_FEATURES_SQL = PARSED_LINES_SQL + "SELECT line_id, width, features FROM parsed"

ENCODE_LABEL_SQL = PARSED_LINES_SQL + "SELECT line_id, token, label FROM checked"

LOAD_LABELED_LINES_SQL = PARSED_LINES_SQL + "SELECT line_id, features, label FROM valid"

QUARANTINE_BAD_LINES_SQL = PARSED_LINES_SQL + """
SELECT line_id, file_name, value, reason FROM checked WHERE reason IS NOT NULL
"""

LABEL_TOKEN_PROFILE_SQL = PARSED_LINES_SQL + """
SELECT token, any_value(label) AS label, count(*) AS lines FROM checked GROUP BY token
"""

LINE_WIDTH_PROFILE_SQL = PARSED_LINES_SQL + """
SELECT file_name, width, count(*) AS lines, width = 41 AS expected FROM parsed GROUP BY file_name, width
"""

DUPLICATE_LINES_REPORT_SQL = """
SELECT value, count(*) AS copies, min(line_id) AS first_line_id FROM kdd_lines GROUP BY value HAVING count(*) >= 2
"""

PREVIEW_ROWS_SQL = PARSED_LINES_SQL + "SELECT line_id, features, label FROM valid ORDER BY line_id LIMIT 20"

SEEDED_SPLIT_SQL = PARSED_LINES_SQL + """
SELECT line_id, 100 AS seed, b::INT AS bucket, b < 7000 AS is_train
FROM (SELECT line_id, ('0x' || substr(md5('100:' || line_id), 1, 8))::BIGINT % 10000 AS b FROM valid)
"""

SPLIT_SIZES_BY_SEED_SQL = PARSED_LINES_SQL + """
, s AS (
  SELECT seed, label, ('0x' || substr(md5(seed || ':' || line_id), 1, 8))::BIGINT % 10000 < 7000 AS tr
  FROM valid, (SELECT unnest(generate_series(100, 1000, 100))::INT AS seed)
)
SELECT seed, count(*) FILTER (WHERE tr) AS train_rows, count(*) FILTER (WHERE NOT tr) AS test_rows,
       count(*) FILTER (WHERE tr AND label = 0) AS train_anomalies,
       count(*) FILTER (WHERE NOT tr AND label = 0) AS test_anomalies
FROM s GROUP BY seed
"""

INDEX_LABELS_SQL = PARSED_LINES_SQL + """
SELECT label, label::VARCHAR AS label_text, count(*) AS rows,
       (row_number() OVER (ORDER BY count(*) DESC, label::VARCHAR) - 1)::DOUBLE AS label_index
FROM valid GROUP BY label
"""

DECODE_LABELS_SQL = PARSED_LINES_SQL + """
, idx AS (
  SELECT label, (row_number() OVER (ORDER BY count(*) DESC, label::VARCHAR) - 1)::DOUBLE AS label_index
  FROM valid GROUP BY label
)
SELECT line_id, label, label_index, label::VARCHAR AS decoded_label FROM valid JOIN idx USING (label)
"""

FEATURE_SUMMARY_SQL = PARSED_LINES_SQL + """
SELECT slot, count(value) AS rows, avg(value) AS mean, stddev_samp(value) AS stddev, min(value) AS min,
       max(value) AS max, count(DISTINCT value) AS distinct
FROM cells GROUP BY slot
"""

_CATEGORY_MAPS = """
, vals AS (SELECT DISTINCT slot, value FROM cells),
cat AS (SELECT slot FROM vals GROUP BY slot HAVING count(*) <= 4),
maps AS (
  SELECT slot, value, (row_number() OVER (PARTITION BY slot ORDER BY value <> 0, value) - 1)::INT AS category_index
  FROM vals JOIN cat USING (slot)
)
"""

DETECT_CATEGORICAL_SQL = PARSED_LINES_SQL + _CATEGORY_MAPS + "SELECT slot, value, category_index FROM maps"

INDEX_FEATURES_SQL = PARSED_LINES_SQL + _CATEGORY_MAPS + """
SELECT line_id, any_value(label) AS label,
       list(coalesce(m.category_index::DOUBLE, c.value) ORDER BY c.slot) AS indexed_features
FROM cells c LEFT JOIN maps m ON m.slot = c.slot AND m.value = c.value
GROUP BY line_id
"""
