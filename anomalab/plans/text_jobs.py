"""Word counts over analyst notes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from anomalab.operators import text
from anomalab.sources.tables import read_table


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.word_count(read_table(spark, data_dir, "analyst_notes").select("body"), "body")


def note_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.top_words(word_count(spark, data_dir), 100)


# Reference SQL (DuckDB) for the tests: split on the ASCII separators, drop empty tokens.
WORD_COUNT_SQL = """
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_split_to_array(body, '[ \\t\\n\\r\\f]+')) AS word FROM analyst_notes WHERE body IS NOT NULL)
WHERE word <> '' GROUP BY word
"""

NOTE_TOP_WORDS_SQL = """
WITH wc AS (
  SELECT word, count(*) AS count
  FROM (SELECT unnest(regexp_split_to_array(body, '[ \\t\\n\\r\\f]+')) AS word FROM analyst_notes WHERE body IS NOT NULL)
  WHERE word <> '' GROUP BY word
)
SELECT (row_number() OVER (ORDER BY count DESC, word))::INT AS rank, word, count FROM wc ORDER BY rank LIMIT 100
"""
