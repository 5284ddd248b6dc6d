"""Locating and reading the Parquet tables a job reads."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(table_path(data_dir, name))


def read_or_empty(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a table that a job writes, or an empty one where nothing has been written yet.
    Any other failure to read it is raised: taking it for an empty table would lose rows."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def spread_by_key(df: DataFrame, key: str) -> DataFrame:
    """Hash-partition a scan by ``key`` when it has fewer splits than the cluster has cores.

    A large table arrives in many splits and is left alone.  A table stored as one small
    file is a single split, so all parsing would run in one task; spreading it by its key
    (with the shuffle partition count) lets the work run in parallel, and later
    aggregations or joins on the same key reuse that partitioning instead of shuffling
    again.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(partitions, cores), key)


def read_keyed_table(spark: SparkSession, data_dir: str, name: str, key: str) -> DataFrame:
    """Read a table, spread by its key when it is stored as too few splits."""
    return spread_by_key(read_table(spark, data_dir, name), key)
