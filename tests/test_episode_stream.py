"""Attack episodes of a stream equal those of the whole table, in any order of arrival."""

import random
from datetime import datetime, timedelta

from anomalab.operators import traffic
from anomalab.streaming import episodes

START = datetime(2026, 3, 2)
SCHEMA = "conn_id long, ts timestamp, ingest_ts timestamp, dst_host string, src_host string, class string, attack_type string"


def record(i, minutes, host="h", cls="anomaly", seen=None):
    at = START + timedelta(minutes=minutes)
    return i, at, START + timedelta(minutes=seen if seen is not None else minutes + 1), host, f"s{i % 5}", cls, None


def deliver(spark, rows, source):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(source)


def test_late_connections_join_episodes_across_restarts(spark, tmp_path):
    source, out, checkpoint = (str(tmp_path / name) for name in ("source", "out", "checkpoint"))
    run = lambda: sorted(tuple(r) for r in episodes.attack_episodes_stream(spark, source, "*.parquet", out, checkpoint).collect())
    at = lambda minutes: START + timedelta(minutes=minutes)
    deliver(spark, [record(1, 0), record(2, 50), record(3, 50, cls="normal")], source)
    assert run() == [("h", at(0), at(0), 1, 1, at(1)), ("h", at(50), at(50), 1, 1, at(51))]
    deliver(spark, [record(2, 50), record(4, 25, seen=900), record(5, 55)], source)
    assert run() == [("h", at(0), at(55), 4, 4, at(1))]
    assert run() == [("h", at(0), at(55), 4, 4, at(1))]


def test_any_order_and_any_batches(spark, tmp_path):
    rng = random.Random(5)
    rows = [record(i, rng.random() * 3000, host=rng.choice("ab"), cls=rng.choice(["anomaly", "Anomaly.", None])) for i in range(400)]
    whole = traffic.attack_episodes(spark.createDataFrame(rows, SCHEMA)).drop("attack_types")
    wanted = sorted(tuple(r) for r in whole.collect())
    assert len(wanted) > 10
    rng.shuffle(rows)
    source = str(tmp_path / "source")
    for start in range(0, 400, 150):
        deliver(spark, [*rows[start : start + 150], *rows[:20]], source)
    found = episodes.attack_episodes_stream(
        spark, source, "*.parquet", str(tmp_path / "out"), str(tmp_path / "checkpoint"), max_files_per_trigger=1
    )
    assert sorted(tuple(r)[:5] for r in found.collect()) == wanted
