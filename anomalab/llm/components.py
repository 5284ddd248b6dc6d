"""Connected components of a graph held as a table of links, and whole groups inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anomalab.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Every node of ``links`` (columns ``a`` and ``b``) with ``component``, the smallest node
    it is connected to.

    Each round a node takes the smallest label among its neighbours and then its label's own
    label, so long chains shorten by half or more.  Labels are written after each round.
    """
    both = materialize(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct())
    labels = materialize(both.groupBy("a").agg(F.min("b").alias("_near")).select("a", F.least("a", "_near").alias("component")))
    while True:
        near = both.join(labels.withColumnRenamed("a", "b"), "b").groupBy("a").agg(F.min("component").alias("_near"))
        stepped = labels.join(near, "a").select("a", "component", F.least("component", "_near").alias("_next"))
        of_label = labels.select(F.col("a").alias("_next"), F.col("component").alias("_far"))
        jumped = stepped.join(of_label, "_next").select("a", "component", F.least("_next", "_far").alias("_next"))
        moved = materialize(jumped)
        labels = moved.select("a", F.col("_next").alias("component"))
        if moved.where(F.col("component") != F.col("_next")).isEmpty():
            return labels.withColumnRenamed("a", "node")


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Regroup record batches sorted by ``key`` so that none cuts a group; with each batch come
    the rows where its groups start, and its length."""
    held: list[pa.RecordBatch] = []

    def cut(rows: pa.RecordBatch) -> np.ndarray:
        keys = rows.column(key).to_numpy(zero_copy_only=False)
        return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])

    for batch in batches:
        if not batch.num_rows:
            continue
        if held and batch.column(key)[-1] == held[0].column(key)[0]:
            held.append(batch)
            continue
        rows = pa.concat_batches([*held, batch])
        starts = cut(rows)
        if len(starts) > 2:
            yield rows.slice(0, starts[-2]), starts[:-1]
        held = [rows.slice(starts[-2])]
    if held:
        rows = pa.concat_batches(held)
        yield rows, cut(rows)
