"""How far the values of each feature slot have moved from those of a reference table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anomalab.operators.ordered import join_on_keys, running_totals
from anomalab.session import fresh_path, write_and_read


def _value_counts(rows: DataFrame, groups: Sequence[str], name: str) -> DataFrame:
    """Rows per group, slot and value; -0.0 is 0.0."""
    return rows.select(*groups, F.posexplode("features").alias("slot", "value")).groupBy(
        *groups, "slot", (F.col("value") + F.lit(0.0)).alias("value")
    ).agg(F.count("*").alias(name))


def feature_drift(
    reference: DataFrame, current: DataFrame, group: str, coded_slots: Sequence[int], rows_per_part: int = 1_000_000
) -> DataFrame:
    """Per ``group`` of ``current`` and slot: its ``records`` and the ``distance`` between the
    slot's values there and in ``reference`` (both have ``features``).

    In coded slots, whose order means nothing, the distance is half the summed difference of
    the values' shares; in the others the largest difference between the shares of values up
    to any point.  It is null without reference rows.

    Reference counts are totalled once, over the values of both tables, and looked up by each
    group's own values: between two of these only the reference changes, so the largest
    difference lies at one of them or just before it.
    """
    # Asked for twice below.  The counts are few beside the rows, which are thus worked out once.
    now = write_and_read(_value_counts(current, [group], "n"), fresh_path(current.sparkSession, "value-counts"))
    known = _value_counts(reference, [], "r").unionByName(now.select("slot", "value", F.lit(0).cast("long").alias("r")))
    totals = running_totals(known.groupBy("slot", "value").agg(F.sum("r").alias("r")), ["slot"], "value", ["r"], rows_per_part=rows_per_part)
    running = running_totals(now, [group, "slot"], "value", ["n"], rows_per_part=rows_per_part)
    met = join_on_keys(running, totals, ["slot", "value"])

    share = lambda part, whole: F.try_divide(part.cast("double"), F.col(whole))
    here, before = share(F.col("cum_n"), "tot_n"), share(F.col("cum_n") - F.col("n"), "tot_n")
    there, there_before = share(F.col("cum_r"), "tot_r"), share(F.col("cum_r") - F.col("r"), "tot_r")
    farthest = F.max(F.greatest(F.abs(here - there), F.abs(before - there_before)))
    moved = F.sum(F.abs(share(F.col("n"), "tot_n") - share(F.col("r"), "tot_r")))
    # Values that only the reference has add their whole share.
    gone = F.max(F.col("tot_r")) - F.sum("r")
    coded = (moved + F.try_divide(gone.cast("double"), F.max("tot_r"))) / 2.0
    return met.groupBy(group, "slot").agg(
        F.max("tot_n").alias("records"),
        F.when(F.col("slot").isin(list(coded_slots)), coded).otherwise(farthest).alias("distance"),
    )
