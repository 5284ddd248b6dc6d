"""Running totals along an ordered key, spread over tasks whatever the group sizes.

The rows are range-partitioned by (group, key) and written once with the number of their
part.  Totals run inside each part; a small table of totals per part and group then gives
every part the sum of the parts before it.  The number of parts follows the number of
rows, so a group that holds most of the rows is cut into many parts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from anomalab.session import materialize

ROWS_PER_PART = 1_000_000


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on key columns where null keys match each other (a null group is a group)."""
    keys = list(keys)
    if not keys:
        raise ValueError("join_on_keys needs at least one key column")
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def range_parts(df: DataFrame, keys: Sequence[str], rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """Write the rows in key order over as many parts as their number asks for, and add
    ``_part``, the number of the part; parts hold consecutive key ranges."""
    rows = materialize(df)
    wanted = -(-rows.count() // rows_per_part)
    parts = max(wanted, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return materialize(rows.repartitionByRange(parts, *keys).withColumn("_part", F.spark_partition_id()))


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    key: str,
    value_cols: Sequence[str],
    with_next_key: bool = False,
    rows_per_part: int = ROWS_PER_PART,
) -> DataFrame:
    """Add ``cum_<v>`` (sum of ``v`` over rows with key <= this row's key, within the group)
    and ``tot_<v>`` (the group total) for each value column.  Keys must be distinct within
    a group.  With ``with_next_key`` also add ``next_key``: the next larger key in the
    group, or null.
    """
    group_cols = list(group_cols)
    if not group_cols:
        # A single group: give it a constant key so the join below is an equi-join.
        whole = running_totals(
            df.withColumn("_all", F.lit(0)), ["_all"], key, value_cols, with_next_key, rows_per_part
        )
        return whole.drop("_all")

    placed = range_parts(df, [*group_cols, key], rows_per_part)
    in_part = Window.partitionBy("_part", *group_cols).orderBy(key)
    running = in_part.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = placed.groupBy("_part", *group_cols).agg(
        *[F.sum(v).alias(f"_part_{v}") for v in value_cols], F.min(key).alias("_first_key")
    )
    by_part = Window.partitionBy(*group_cols).orderBy("_part")
    earlier = by_part.rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_part",
        *group_cols,
        *[F.coalesce(F.sum(f"_part_{v}").over(earlier), F.lit(0)).alias(f"_before_{v}") for v in value_cols],
        *[F.sum(f"_part_{v}").over(Window.partitionBy(*group_cols)).alias(f"tot_{v}") for v in value_cols],
        F.lead("_first_key").over(by_part).alias("_next_first_key"),
    )
    inside = placed.select("*", *[F.sum(v).over(running).alias(f"_in_{v}") for v in value_cols])
    if with_next_key:
        inside = inside.withColumn("_next_inside", F.lead(key).over(in_part))
    out = join_on_keys(inside, offsets, ["_part", *group_cols])
    columns = [*df.columns]
    for v in value_cols:
        columns += [(F.col(f"_before_{v}") + F.col(f"_in_{v}")).alias(f"cum_{v}"), F.col(f"tot_{v}")]
    if with_next_key:
        columns.append(F.coalesce("_next_inside", "_next_first_key").alias("next_key"))
    return out.select(*columns)
