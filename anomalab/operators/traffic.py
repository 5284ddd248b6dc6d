"""What connections tell about each other: recent traffic per host and service, and attacks
as episodes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from anomalab.functions.columns import ANOMALY, clean_class
from anomalab.operators.ordered import join_on_keys, running_totals
from anomalab.operators.sliding import sliding_sums
from anomalab.session import materialize
from anomalab.sources.connections import dedupe_records

RECENT_MICROS = 2_000_000
RECENT_RECORDS = 255
TIME_PART_MICROS = 600_000_000
RECORD_PART = 100_000

# Connection states of an attempt without a full answer, and of a rejected one.
SYN_ERRORS = ["S0", "S1", "S2", "S3"]
REJECTED = "REJ"

EPISODE_GAP_MICROS = 30 * 60 * 1_000_000
EPISODE_PART_MICROS = 6 * 60 * 60 * 1_000_000


def derive_traffic_features(
    records: DataFrame, time_part: int = TIME_PART_MICROS, record_part: int = RECORD_PART, rows_per_part: int = 1_000_000
) -> DataFrame:
    """Per ``conn_id`` the traffic features that follow from the connections themselves.

    ``count`` to ``srv_diff_host_rate`` look at the two seconds up to a connection, to its host
    and with its service.  The columns with ``dst_host_`` before these names look at the last
    255 connections instead, by time and then conn_id.  Null services are a service.
    """
    flag = F.coalesce(F.col("flag"), F.lit(""))
    rows = dedupe_records(records).select(
        "dst_host", "service",
        F.struct("ts", "conn_id").alias("place"),
        flag.isin(SYN_ERRORS).cast("int").alias("syn"),
        (flag == REJECTED).cast("int").alias("rej"),
        F.lit(1).alias("one"),
    )
    for group, name in (("dst_host", "host_place"), ("service", "service_place")):
        placed = running_totals(rows, [group], "place", ["one"], rows_per_part=rows_per_part)
        rows = placed.withColumnRenamed("cum_one", name).drop("tot_one")
    rows = rows.select("*", "place.conn_id", F.unix_micros("place.ts").alias("at")).drop("place", "one")

    one, syn, rej = F.lit(1), F.col("syn"), F.col("rej")
    recent = (RECENT_MICROS, time_part)
    last = (RECENT_RECORDS - 1, record_part)
    for group, at, (width, part), values, within, same in (
        ("dst_host", "at", recent, {"h": one, "h_syn": syn, "h_rej": rej}, "service", "hs"),
        ("service", "at", recent, {"s": one, "s_syn": syn, "s_rej": rej}, None, None),
        ("dst_host", "host_place", last, {"lh": one, "lh_syn": syn, "lh_rej": rej}, "service", "lh_same"),
        ("service", "service_place", last, {"ls": one, "ls_syn": syn, "ls_rej": rej}, "dst_host", "ls_same"),
    ):
        rows = sliding_sums(rows, [group], at, width, part, values, within, {same: one} if same else None)
        if (group, at) != ("dst_host", "at"):
            rows = rows.drop(at)  # no later sum asks for it, so it need not move again

    def features(prefix: str, h: str, s: str, same_service: str, same_host: str) -> list:
        # Each set holds the connection itself, so no divisor is zero.
        share = lambda part, whole: part.cast("double") / F.col(whole)
        return [c.alias(prefix + name) for name, c in {
            "count": F.col(h),
            "srv_count": F.col(s),
            "serror_rate": share(F.col(f"{h}_syn"), h),
            "srv_serror_rate": share(F.col(f"{s}_syn"), s),
            "rerror_rate": share(F.col(f"{h}_rej"), h),
            "srv_rerror_rate": share(F.col(f"{s}_rej"), s),
            "same_srv_rate": share(F.col(same_service), h),
            "diff_srv_rate": share(F.col(h) - F.col(same_service), h),
            "srv_diff_host_rate": share(F.col(s) - F.col(same_host), s),
        }.items()]

    return rows.select("conn_id", *features("", "h", "s", "hs", "hs"), *features("dst_host_", "lh", "ls", "lh_same", "ls_same"))


def paused(start: str, before: Column, gap_micros: int) -> Column:
    """Whether ``start`` lies more than the gap after the time before it, or is the first."""
    return F.coalesce(F.unix_micros(start) - F.unix_micros(before) > F.lit(gap_micros), F.lit(True))


def number_episodes(seen: DataFrame, run: Sequence[str], gap_micros: int) -> DataFrame:
    """Add ``episode``, numbered per host, to rows of runs of connections.

    The columns in ``run`` name a run within its ``dst_host``; ``first_ts`` and ``last_ts`` are the
    ends of each row.  Runs that follow each other within the gap are one episode.  ``seen`` is
    read twice and should be a written table.
    """
    runs = seen.groupBy("dst_host", *run).agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
    # Runs are few beside connections, so a host's runs fit in one window.
    of_host = Window.partitionBy("dst_host").orderBy("first_ts")
    stitched = runs.withColumn("_starts", paused("first_ts", F.lag("last_ts").over(of_host), gap_micros).cast("int")).select(
        "dst_host", *run, F.sum("_starts").over(of_host).alias("episode")
    )
    return join_on_keys(seen, stitched, ["dst_host", *run])


def attack_episodes(
    records: DataFrame, gap_micros: int = EPISODE_GAP_MICROS, part_micros: int = EPISODE_PART_MICROS
) -> DataFrame:
    """Anomalous connections to each host as episodes: runs without a pause over the gap.

    Runs are first found within parts of some hours, so that a host under constant attack is
    spread over tasks.  The few runs of each part are then stitched where they follow each
    other within the gap.
    """
    at = F.unix_micros("ts")
    anomalies = dedupe_records(records).where(clean_class(F.col("class")) == ANOMALY).select(
        "dst_host", "src_host", "attack_type", "ts", F.floor(at / F.lit(part_micros)).alias("part")
    )
    in_part = Window.partitionBy("dst_host", "part").orderBy("ts")
    flagged = anomalies.withColumn("_starts", paused("ts", F.lag("ts").over(in_part), gap_micros).cast("int"))
    numbered = flagged.withColumn("run", F.sum("_starts").over(in_part))
    # One row per run, source and type: all that the episodes ask for.
    seen = materialize(
        numbered.groupBy("dst_host", "part", "run", "src_host", "attack_type").agg(
            F.count("*").alias("n"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
        )
    )
    return number_episodes(seen, ["part", "run"], gap_micros).groupBy("dst_host", "episode").agg(
        F.min("first_ts").alias("start_ts"),
        F.max("last_ts").alias("end_ts"),
        F.sum("n").alias("anomalies"),
        F.count_distinct("src_host").alias("sources"),
        F.sort_array(F.collect_set("attack_type")).alias("attack_types"),
    ).drop("episode")
