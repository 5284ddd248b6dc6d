"""Sums over the recent past of every row, in time that does not depend on how much that is.

A row counts from its own position to a fixed distance after it.  It enters a running total
there and leaves it again, so each row's sum is a running total and no window is read twice.
Positions are cut into parts; a row near the end of a part also enters the next one.  A group
that holds a large share of all rows is thus spread over as many tasks as it has parts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sliding_sums(
    rows: DataFrame, groups: Sequence[str], at: str, width: int, part_width: int, values: Mapping[str, Column],
    within: str | None = None, within_values: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add a column per entry of ``values``: its sum over the rows of the same group whose
    position ``at`` (a long) lies from ``width`` before this row's up to this row's, both
    included.  Rows at the same position count for each other.  Null groups are groups.

    ``part_width``, greater than ``width``, is the length of a part in positions.

    The entries of ``within_values`` are summed over those of these rows that also agree in the
    column ``within``.  Both kinds of sums share one exchange of the rows.
    """
    if part_width <= width:
        raise ValueError("parts must be longer than the window")
    part = lambda position: F.floor(position / F.lit(part_width)).cast("long")
    position, leaves = F.col(at), F.col(at) + F.lit(width + 1)
    first, last = part(position), part(position + F.lit(width))
    # Each row moves once for each part that it counts in, dealt out by group and part, so that
    # rows are in place for both windows.  What it does there is written out after the move.
    placed = rows.select("*", F.explode(F.when(last > first, F.array(first, last)).otherwise(F.array(first))).alias("_part"))
    # With their number given, Spark does not merge partitions by their size on the way, which
    # says little about the memory that sorting takes here.
    placed = placed.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *groups, "_part")
    keys = [f"_group_{k}" for k in range(len(groups))]
    # Columns that the windows go by are beside the rest of the row, not in it as well.
    beside = {**({within: "_within"} if within else {}), **dict(zip(groups, keys, strict=True))}
    row, nothing = F.struct(*[c for c in rows.columns if c not in beside]), F.lit(None)
    event = lambda when, sign, kept: F.struct(when.alias("_when"), F.lit(sign).alias("_sign"), kept.alias("_row"))
    moves = F.array(
        event(position, 1, F.when(F.col("_part").eqNullSafe(first), row)),
        F.when(part(leaves) == F.col("_part"), event(leaves, -1, nothing)),
    )
    inner = dict(within_values or {})
    events = placed.select("*", F.explode(moves).alias("_event")).where(F.col("_event").isNotNull()).select(
        *[F.col(g).alias(k) for g, k in zip(groups, keys, strict=True)],
        "_part",
        (F.lit(None) if within is None else F.col(within)).alias("_within"),
        "_event._when",
        "_event._row",
        *[(F.col("_event._sign") * value.cast("long")).alias(f"_value_{name}") for name, value in {**values, **inner}.items()],
    )
    # The default frame: everything up to this position, rows at the same position included.
    running = Window.partitionBy(*keys, "_part").orderBy("_when")
    running_within = Window.partitionBy(*keys, "_part", "_within").orderBy("_when")
    total = lambda name, window: F.sum(f"_value_{name}").over(window).alias(name)
    summed = events.select(
        "_row", *beside.values(), *[total(name, running) for name in values], *[total(name, running_within) for name in inner]
    )
    columns = [F.col(beside.get(c, f"_row.{c}")).alias(c) for c in rows.columns]
    return summed.where(F.col("_row").isNotNull()).select(*columns, *values, *inner)
