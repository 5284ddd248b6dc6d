"""Word counting over free text.

A word is a maximal run of characters other than ASCII space, tab, line feed, carriage
return and form feed; case, punctuation and all other characters stay part of it.
Tokenising and counting are built-in expressions plus one aggregation with map-side
partial counts, so a very frequent word is pre-summed in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WORD_SEPARATORS = "[ \\t\\n\\r\\f]+"


def words(texts: DataFrame, text_col: str) -> DataFrame:
    """One row per word occurrence."""
    return texts.select(F.explode(F.split(F.col(text_col), WORD_SEPARATORS)).alias("word")).where(
        F.col("word") != ""
    )


def word_count(texts: DataFrame, text_col: str = "body") -> DataFrame:
    return words(texts, text_col).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """The k most frequent words (count descending, then word in code-point order), ranked
    from 1.  The limit is the feature: a distributed top-k, then a rank over k rows."""
    top = counts.orderBy(F.desc("count"), F.asc("word")).limit(k)
    ranked = top.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.desc("count"), F.asc("word"))).cast("int"),
    )
    return ranked.select("rank", "word", "count")
