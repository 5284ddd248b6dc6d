"""Where jobs keep the tables they write, and how they cut lineage.

Jobs that persist results (quarantines, runs tables, stream outputs, model folders) write
under the shared folder named by ``spark.checkpoint.dir``, which on a cluster points at
storage every executor can reach.  A cluster session without that setting gets a clear
error; a session in local mode, where the one machine sees every file, gets a new folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class SharedFolderNotSet(RuntimeError):
    """A job that writes tables ran in a cluster session without a shared folder."""


def shared_dir(spark: SparkSession) -> str:
    """The session's shared folder, also registered as its checkpoint folder."""
    context = spark.sparkContext
    current = context.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and not current:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise SharedFolderNotSet(
                "This job writes tables. Set spark.checkpoint.dir to a folder that the driver "
                "and all executors share when the session is built."
            )
        configured = tempfile.mkdtemp(prefix="anomalab-")
    if not current:
        context.setCheckpointDir(configured)
    return (configured or current).rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared folder for one job's output."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def resumable_path(spark: SparkSession, name: str, *tables: str) -> str:
    """The folder under the shared folder for one job over these table files.

    It stays the same while the files do (their paths, sizes and times), so a job that was
    stopped finds what it had finished; after a change of the input it starts afresh.  Two
    sessions must not run the same job over the same files at once.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(list(tables))
    state = files.agg(F.hex(F.bit_xor(F.xxhash64("path", "length", "modificationTime")))).first()[0]
    return f"{shared_dir(spark)}/{name}-{state}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared folder (survives executor loss)."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def write_and_read(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write a result as Parquet and return the written table, so later steps start from it."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


ROWS_PER_TASK = 100_000


def spread_rows(df: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Deal the rows of a stored table out evenly, in as many partitions as their number asks for.

    A table in a few large files is read in as many tasks, however many cores there are.  That
    is too few where each row takes much longer to work on than to move.
    """
    tasks = -(-df.count() // rows_per_task)
    return df.repartition(tasks) if tasks > 1 else df


def persist_for_fits(df: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Persist rows that a fit reads once per iteration, in as few partitions as their number
    asks for: on few rows, starting tasks takes far longer than the tasks.

    ``df`` should be a written table, as its rows are counted first.
    """
    tasks = -(-df.count() // rows_per_task)
    return df.coalesce(max(tasks, 1)).persist(StorageLevel.MEMORY_AND_DISK)
