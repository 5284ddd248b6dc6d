"""Removing lines that many sites repeat.

A HyperLogLog sketch per line counts the distinct sites that carry it; sketches of tasks
merge in the aggregation.  Lines whose estimate lies near the threshold are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from anomalab.session import materialize
from anomalab.sources.tables import read_table

FEWEST_SITES = 5
FEWEST_WORDS = 3
#: Registers as a power of two; the relative error is 1.04 / sqrt(2**12), or 1.6 %.
SKETCH_BITS = 12
ERROR = 0.065


def line_key(line: Column) -> Column:
    """Hash of a line without the blanks around it; null for lines of under three words."""
    trimmed = F.trim(line)
    return F.when(F.regexp_count(trimmed, F.lit(r"[^ \t-\r]+")) >= FEWEST_WORDS, F.xxhash64(trimmed))


def widespread_lines(lines: DataFrame, fewest_sites: int = FEWEST_SITES) -> DataFrame:
    """Keys of the lines on at least ``fewest_sites`` distinct sites, from rows of ``key`` and
    ``site``.  Four standard errors around the threshold count as near."""
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS))
    low, high = fewest_sites * (1 - ERROR), fewest_sites * (1 + ERROR) + 1
    spread = materialize(lines.groupBy("key").agg(estimate.alias("sites")).where(F.col("sites") >= int(low)))
    near = spread.where(F.col("sites") <= high).select("key")
    exact = lines.join(near, "key").groupBy("key").agg(F.count_distinct("site").alias("sites"))
    sure = spread.where(F.col("sites") > high).select("key")
    return materialize(sure.union(exact.where(F.col("sites") >= fewest_sites).select("key")))


def remove_boilerplate(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", site: str = "source", fewest_sites: int = FEWEST_SITES
) -> DataFrame:
    """Documents without the lines that ``fewest_sites`` or more sites carry.

    Keeps all columns, with the remaining text in ``text``, and adds ``n_lines`` and
    ``n_removed``, replacing input columns of these names.  Lines of under three words stay.
    A null site is a site of its own; a null text stays null and has no lines.
    """
    split = F.split(F.col(text), "\n")
    lines = docs.select(
        F.col(doc_id).alias("id"),
        F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"),
        F.explode(F.transform(split, line_key)).alias("key"),
    ).where("key is not null")
    widespread = widespread_lines(lines.select("key", "site"), fewest_sites)
    found = lines.join(widespread, "key").groupBy("id").agg(F.collect_set("key").alias("_keys"))
    own = [c for c in docs.columns if c not in ("n_lines", "n_removed", text)]
    marked = docs.join(found, docs[doc_id].eqNullSafe(found["id"]), "left").select(
        *[docs[c] for c in own], F.split(docs[text], "\n").alias("_lines"), "_keys"
    )
    stays = lambda line: ~F.coalesce(F.array_contains("_keys", line_key(line)), F.lit(False))
    cleaned = marked.withColumn("_kept", F.when(F.col("_keys").isNull(), F.col("_lines")).otherwise(F.filter("_lines", stays)))
    size = lambda lines: F.coalesce(F.when(F.col("_lines").isNotNull(), F.size(lines)), F.lit(0)).cast("long")
    return cleaned.select(
        *own,
        F.array_join("_kept", "\n").alias(text),
        size("_lines").alias("n_lines"),
        (size("_lines") - size("_kept")).alias("n_removed"),
    )


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that five or more sources repeat."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return remove_boilerplate(docs).select("doc_id", "n_lines", "n_removed", "text")
