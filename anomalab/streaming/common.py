"""Shared pieces of the streaming jobs: file-stream sources and exactly-once appends."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from anomalab.sources.tables import read_or_empty, table_path


def file_stream(
    spark: SparkSession, source_dir: str, file_glob: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files arriving in ``source_dir`` (matching ``file_glob``) as a stream.

    The schema is taken from the files already present, since a stream cannot infer it.
    """
    static = spark.read.option("pathGlobFilter", file_glob).parquet(source_dir)
    reader = spark.readStream.schema(static.schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def table_files(data_dir: str, name: str) -> str:
    """Where a stream finds the files of a data folder's table, which is one file or a folder of them.

    It is a pattern that only the table matches: Spark takes a plain path for a folder.
    """
    folder, _, file = table_path(data_dir, name).rpartition("/")
    return f"{folder}/{{{file}}}"


def append_new_keys(batch: DataFrame, out_path: str, key: str) -> None:
    """Append the rows of a micro-batch whose key is not in the output yet.

    Within the batch one row per key is kept.  Keys already written (by an earlier batch,
    or by this batch before a restart replayed it) are removed with an anti-join that
    reads only the key column of the output, so replays add nothing.
    """
    written = read_or_empty(batch.sparkSession, out_path, batch.select(key).schema)
    batch.dropDuplicates([key]).join(written, key, "left_anti").write.mode("append").parquet(out_path)


def write_batch_once(batch: DataFrame, out_path: str, batch_id: int) -> None:
    """Write a micro-batch as the folder ``batch=<id>`` of the output.

    A restart that replays a batch rewrites the same folder with the same rows, so every
    batch lands exactly once and whole, and the write costs only the batch itself.
    """
    batch.write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}")


def once_per_key(out_path: str, key: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer for a stream that has dropped its own repeats of ``key``.

    Batches go to ``query=<id>/batch=<number>`` of the output; the query's id lasts as long
    as its checkpoint.  A query that starts under a new checkpoint over a table with rows
    thus leaves those alone, and skips the keys in them.  They are looked up once per start,
    and a query that was the table's only writer has none to compare with.
    """
    others: DataFrame | None = None

    def write(batch: DataFrame, batch_id: int) -> None:
        nonlocal others
        spark = batch.sparkSession
        query = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        if others is None:
            key_type = batch.schema[key].dataType.simpleString()
            written = read_or_empty(spark, out_path, f"{key} {key_type}, query string, batch long")
            others = written.where(F.col("query") != query).select(key)
        write_batch_once(batch.join(others, key, "left_anti"), f"{out_path}/query={query}", batch_id)

    return write


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an available-now query to process everything present, then stop."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
