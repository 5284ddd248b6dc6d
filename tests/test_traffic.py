"""Traffic features and attack episodes: hand-worked cases, one very busy host, equal times,
and windows and runs that cross many parts."""

import random
from datetime import datetime, timedelta

import pytest

from anomalab.operators import traffic
from anomalab.operators.sliding import sliding_sums
from pyspark.sql import functions as F

START = datetime(2026, 3, 2)
SCHEMA = "conn_id long, ts timestamp, dst_host string, src_host string, service string, flag string, class string, attack_type string"


def record(conn_id, seconds, host="h", service="http", flag="SF", src="a", cls="anomaly", attack=None):
    return conn_id, START + timedelta(seconds=seconds), host, src, service, flag, cls, attack


def by_definition(rows):
    """The features of every record, by looking at all records for each."""
    rows = sorted(set(rows), key=lambda r: (r[1], r[0]))
    out = {}
    for place, c in enumerate(rows):
        near = [r for r in rows if c[1] - timedelta(seconds=2) <= r[1] <= c[1]]
        to_host, of_service = (lambda r: r[2] == c[2]), (lambda r: r[4] == c[4])
        values = []
        for h, s in (
            (list(filter(to_host, near)), list(filter(of_service, near))),
            (list(filter(to_host, rows[: place + 1]))[-255:], list(filter(of_service, rows[: place + 1]))[-255:]),
        ):
            share = lambda test, rows: sum(map(test, rows)) / len(rows)
            syn, rejected = (lambda r: r[5] in ("S0", "S1", "S2", "S3")), (lambda r: r[5] == "REJ")
            values += [
                len(h), len(s), share(syn, h), share(syn, s), share(rejected, h), share(rejected, s),
                share(of_service, h), share(lambda r: not of_service(r), h), share(lambda r: not to_host(r), s),
            ]
        out[c[0]] = tuple(values)
    return out


def test_features_of_a_busy_host_and_equal_times(spark):
    rng = random.Random(8)
    rows = [
        record(
            i, rng.choice([5, 5, rng.randint(0, 40), rng.random() * 40]), rng.choice(["busy", "busy", "b", "c"]),
            rng.choice(["http", "http", "HTTP", None]), rng.choice(["SF", "S0", "S3", "REJ", None]),
        )
        for i in range(900)
    ]
    table = spark.createDataFrame([*rows, *rows[:50]], SCHEMA)
    # Parts of three seconds and 300 records, so that most windows cross a border.
    found = traffic.derive_traffic_features(table, time_part=3_000_000, record_part=300, rows_per_part=100)
    got = {r["conn_id"]: tuple(r)[1:] for r in found.collect()}
    wanted = by_definition(rows)
    assert got.keys() == wanted.keys()
    for conn_id, values in wanted.items():
        assert got[conn_id] == pytest.approx(values), conn_id


def test_window_ends_are_included(spark):
    rows = [record(1, 0), record(2, 2), record(3, 4.000001), record(4, 4.000001, host="other")]
    found = traffic.derive_traffic_features(spark.createDataFrame(rows, SCHEMA))
    got = {r["conn_id"]: (r["count"], r["srv_count"], r["dst_host_count"], r["srv_diff_host_rate"]) for r in found.collect()}
    assert got == {1: (1, 1, 1, 0.0), 2: (2, 2, 2, 0.0), 3: (1, 2, 3, 0.5), 4: (1, 2, 1, 0.5)}


def test_sliding_sums_keep_null_groups_and_refuse_short_parts(spark):
    rows = spark.createDataFrame([(None, 1, 5), (None, 3, 7), ("a", 3, 1), (None, -4, 2)], "g string, at long, v long")
    got = sliding_sums(rows, ["g"], "at", 4, 5, {"total": F.col("v")}).collect()
    assert sorted((r["v"], r["total"]) for r in got) == [(1, 1), (2, 2), (5, 5), (7, 12)]
    with pytest.raises(ValueError, match="longer"):
        sliding_sums(rows, ["g"], "at", 5, 5, {"total": F.col("v")})


def episodes(spark, rows, **sizes):
    found = traffic.attack_episodes(spark.createDataFrame(rows, SCHEMA), **sizes).collect()
    return {(r["dst_host"], (r["start_ts"] - START).total_seconds()): tuple(r)[2:] for r in found}


def test_episodes_by_hand(spark):
    rows = [
        record(1, 0, src="a", attack="smurf"), record(2, 1800, src="b", attack="neptune", cls="Anomaly."),
        record(3, 3600.000001, src="a"), record(3, 3600.000001, src="a"), record(4, 3700, cls="normal"),
        record(5, 3700, cls=None), record(6, 100, host="g", cls=" anomaly "),
    ]
    at = lambda seconds: START + timedelta(seconds=seconds)
    assert episodes(spark, rows) == {
        ("h", 0.0): (at(1800), 2, 2, ["neptune", "smurf"]),
        ("h", 3600.000001): (at(3600.000001), 1, 1, []),
        ("g", 100.0): (at(100), 1, 1, []),
    }


def test_an_episode_over_many_parts_is_one(spark):
    minutes = [*range(0, 6000, 29), *range(6060, 9000, 30)]
    rows = [record(i, 60 * m, src=f"s{i % 7}", attack="udpstorm" if i % 2 else None) for i, m in enumerate(minutes)]
    random.Random(1).shuffle(rows)
    for hours in (1, 6, 10_000):
        found = episodes(spark, rows, part_micros=hours * 3_600_000_000)
        assert [(k[1] / 60, v[1], v[2]) for k, v in sorted(found.items())] == [(0, 207, 7), (6060, 98, 7)]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert traffic.derive_traffic_features(empty).count() == 0
    assert traffic.attack_episodes(empty).count() == 0


def test_sums_within_a_column_share_the_exchange(spark):
    rows = spark.createDataFrame([(1, "h", "a"), (2, "h", "b"), (3, "h", "a"), (9, "h", "a"), (3, "g", None)], "at long, host string, service string")
    one = F.lit(1)
    summed = sliding_sums(rows, ["host"], "at", 2, 5, {"all": one}, "service", {"same": one})
    assert sorted((r["host"], r["at"], r["all"], r["same"]) for r in summed.collect()) == [
        ("g", 3, 1, 1), ("h", 1, 1, 1), ("h", 2, 2, 1), ("h", 3, 3, 2), ("h", 9, 1, 1)
    ]
    plan = summed._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    assert plan.count("Exchange") == 1


def test_rows_move_once_and_not_once_per_event(spark):
    rows = spark.createDataFrame([(1, "h", "a"), (2, "h", "b")], "at long, host string, service string")
    summed = sliding_sums(rows, ["host"], "at", 2, 5, {"all": F.lit(1)}, "service", {"same": F.lit(1)})
    plan = summed._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    above, below = plan.split("Exchange")
    assert "_when" in above and "_when" not in below


def test_rows_without_a_position_are_kept(spark):
    rows = spark.createDataFrame([(None, "h"), (None, "h"), (1, "h"), (None, None)], "at long, host string")
    got = sliding_sums(rows, ["host"], "at", 2, 5, {"all": F.lit(1)}).collect()
    assert sorted((str(r["host"]), str(r["at"]), r["all"]) for r in got) == [
        ("None", "None", 1), ("h", "1", 1), ("h", "None", 2), ("h", "None", 2)
    ]
