"""Reproducible train/test splits.

The keyed split puts a row in train when ``md5('<seed>:<key>')`` (first 8 hex digits, mod
10000) falls below ``train_share * 10000``.  It is a plain filter: no sort, no shuffle, and
the same rows land on the same side however the input is partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anomalab.functions.columns import hash_bucket

BUCKETS = 10_000
EXPERIMENT_SEEDS = [100 * r for r in range(1, 11)]


def keyed_split(df: DataFrame, seed: int, key: str = "line_id", train_share: float = 0.7) -> DataFrame:
    """Add ``seed``, ``bucket`` and ``is_train`` to every row."""
    cut = int(round(train_share * BUCKETS))
    return (
        df.withColumn("seed", F.lit(seed).cast("int"))
        .withColumn("bucket", hash_bucket(seed, F.col(key), BUCKETS))
        .withColumn("is_train", F.col("bucket") < F.lit(cut))
    )


def with_sides(df: DataFrame, seeds: Sequence[int], key: str = "line_id", train_share: float = 0.7) -> DataFrame:
    """Add the side of every row for each seed, as ``is_train_<seed>``.  Persisted, they spare
    :func:`marked_split` the hashing each time that the rows are read."""
    cut = int(round(train_share * BUCKETS))
    return df.withColumns({f"is_train_{seed}": hash_bucket(seed, F.col(key), BUCKETS) < F.lit(cut) for seed in seeds})


def train_test(
    df: DataFrame, seed: int, key: str = "line_id", train_share: float = 0.7, method: str = "keyed"
) -> tuple[DataFrame, DataFrame]:
    """The two sides of a split.

    ``method="keyed"`` (the default) is the keyed hash split above.  ``method="random"`` is
    Spark's ``randomSplit``: each partition is sorted and sampled with the seed, so the
    sides depend on how the input is partitioned as well as on the seed.  Persist the
    input first, or the two sides may be drawn from different orderings of it.
    """
    if method == "random":
        train, test = df.randomSplit([train_share, 1.0 - train_share], seed)
        return train, test
    if method != "keyed":
        raise ValueError(f"unknown split method {method!r}")
    marked = keyed_split(df, seed, key, train_share)
    return marked.where("is_train").drop("bucket", "is_train", "seed"), marked.where("NOT is_train").drop(
        "bucket", "is_train", "seed"
    )


def marked_split(df: DataFrame, seed: int, key: str = "line_id", train_share: float = 0.7, method: str = "keyed") -> DataFrame:
    """Every row with ``is_train``, by either split method of :func:`train_test`."""
    if method == "keyed":
        if f"is_train_{seed}" in df.columns:
            return df.withColumn("is_train", F.col(f"is_train_{seed}"))
        return keyed_split(df, seed, key, train_share)
    train, test = train_test(df, seed, key, train_share, method)
    return train.withColumn("is_train", F.lit(True)).unionByName(test.withColumn("is_train", F.lit(False)))


def split_sizes_by_seed(
    labeled: DataFrame, seeds: Sequence[int] = tuple(EXPERIMENT_SEEDS), key: str = "line_id", train_share: float = 0.7
) -> DataFrame:
    """Train/test row and anomaly counts for several seeds in one pass over the rows.

    Each row is expanded once per seed (a fixed, small multiplier) and counted with a
    single aggregation keyed by seed.
    """
    cut = int(round(train_share * BUCKETS))
    per_seed = labeled.select(
        F.explode(F.array(*[F.lit(s) for s in seeds])).alias("seed"), F.col(key), "label"
    ).withColumn("is_train", hash_bucket(F.col("seed"), F.col(key), BUCKETS) < F.lit(cut))
    anomaly = F.col("label") == 0.0
    return per_seed.groupBy(F.col("seed").cast("int").alias("seed")).agg(
        F.count_if(F.col("is_train")).alias("train_rows"),
        F.count_if(~F.col("is_train")).alias("test_rows"),
        F.count_if(F.col("is_train") & anomaly).alias("train_anomalies"),
        F.count_if(~F.col("is_train") & anomaly).alias("test_anomalies"),
    )
