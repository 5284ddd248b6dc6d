"""Streaming jobs survive restarts: input arriving over several runs yields each key once."""

import datetime

import pytest
from pyspark.sql import functions as F

from anomalab.sources.tables import read_table
from anomalab.streaming import episodes, jobs
from anomalab.streaming.common import write_batch_once


def _records(spark, rows):
    return spark.createDataFrame(
        rows, "conn_id long, ts timestamp, ingest_ts timestamp, dst_host string, class string"
    )


def _t(h, m=0):
    return datetime.datetime(2026, 3, 2, h, m)


def test_ingest_dedupes_across_batches_and_restarts(spark, tmp_path):
    src, out, cp = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "cp")
    first = [(1, _t(1), _t(1, 1), "h", "normal"), (2, _t(1), _t(1, 2), "h", "anomaly"), (2, _t(1), _t(1, 2), "h", "anomaly")]
    _records(spark, first).coalesce(1).write.mode("append").parquet(src)
    jobs.ingest_connections_stream(spark, src, "*.parquet", out, cp, max_files_per_trigger=1)
    # A second delivery arrives after a stop: a repeat of conn 2, a new record, a late one.
    second = [(2, _t(1), _t(1, 2), "h", "anomaly"), (3, _t(2), _t(2, 1), "h", None), (4, _t(0), _t(20), "h", "normal")]
    _records(spark, second).coalesce(1).write.mode("append").parquet(src)
    table = jobs.ingest_connections_stream(spark, src, "*.parquet", out, cp, max_files_per_trigger=1)
    ids = sorted(r["conn_id"] for r in table.collect())
    assert ids == [1, 2, 3, 4]


def test_ingest_under_a_new_checkpoint_adds_no_repeats(spark, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    rows = [(i, _t(1), _t(1, i), "h", "normal") for i in range(1, 5)]
    _records(spark, rows[:3]).coalesce(1).write.mode("append").parquet(src)
    jobs.ingest_connections_stream(spark, src, "*.parquet", out, str(tmp_path / "cp1"))
    _records(spark, rows[2:]).coalesce(1).write.mode("append").parquet(src)
    for checkpoint in ("cp2", "cp1", "cp2"):
        table = jobs.ingest_connections_stream(spark, src, "*.parquet", out, str(tmp_path / checkpoint))
        assert sorted(r["conn_id"] for r in table.collect()) == [1, 2, 3, 4]


def test_a_half_written_batch_is_completed(spark, tmp_path):
    whole = _records(spark, [(i, _t(1), _t(1, i), "h", "normal") for i in range(1, 5)])
    out = str(tmp_path / "out")
    write_batch_once(whole.where("conn_id < 3"), out, 0)
    write_batch_once(whole, out, 0)
    assert sorted(r["conn_id"] for r in spark.read.parquet(out).collect()) == [1, 2, 3, 4]


def test_windowed_counts_set_late_rows_aside(spark, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    rows = [
        (1, _t(1, 5), _t(1, 6), "h", "normal"),
        (2, _t(1, 10), _t(1, 11), "h", "Normal."),
        (2, _t(1, 10), _t(1, 11), "h", "Normal."),
        (3, _t(2, 0), _t(2, 1), "h", "anomaly"),
        (4, _t(1, 30), _t(5, 0), "h", "anomaly"),
    ]
    _records(spark, rows).coalesce(1).write.mode("append").parquet(src)
    counts = jobs.windowed_class_counts_stream(spark, src, "*.parquet", out)
    got = {(r["window_start"].hour, r["class"]): r["records"] for r in counts.collect()}
    assert got == {(1, "normal"): 2, (2, "anomaly"): 1}
    assert spark.read.parquet(f"{out}/late").select("conn_id").collect()[0][0] == 4


def test_alerts_raised_once(spark, tmp_path):
    src, out, cp = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "cp")
    schema = "score_id long, conn_id long, detector string, score double, scored_at timestamp"
    spark.createDataFrame(
        [(1, 10, "a", 0.95, _t(1)), (2, 10, "b", 0.99, _t(2)), (3, 11, "a", 0.5, _t(1))], schema
    ).coalesce(1).write.mode("append").parquet(src)
    jobs.detector_alerts_stream(spark, src, "*.parquet", out, cp, max_files_per_trigger=1)
    spark.createDataFrame([(4, 10, "c", 0.97, _t(3)), (5, 11, "a", 0.91, _t(3))], schema).coalesce(1).write.mode(
        "append"
    ).parquet(src)
    alerts = jobs.detector_alerts_stream(spark, src, "*.parquet", out, cp, max_files_per_trigger=1)
    got = {r["conn_id"]: r["score_id"] for r in alerts.collect()}
    assert got == {10: 1, 11: 5}
    assert alerts.groupBy("conn_id").count().where(F.col("count") > 1).count() == 0


def test_stream_scores_equal_batch_scores(spark, small_dir, tmp_path):
    from anomalab.plans import model_jobs
    from anomalab.sources import connections
    from anomalab.sources.tables import read_table

    records = read_table(spark, small_dir, "conn_records")
    codebook = read_table(spark, small_dir, "codebook")
    model, threshold = model_jobs.scoring_model(spark, small_dir)
    model_dir = str(tmp_path / "model")
    jobs.save_scoring_model(spark, model, threshold, model_dir)

    src, out, cp = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "cp")
    cut = records.agg(F.percentile_approx("ingest_ts", 0.5)).first()[0]
    early = records.where(F.col("ingest_ts") <= F.lit(cut))
    early.coalesce(1).write.mode("append").parquet(src)
    jobs.score_connections_stream(spark, src, "*.parquet", codebook, model_dir, out, cp, max_files_per_trigger=1)
    # After a stop, the rest arrives together with a replay of the first delivery.
    records.where(F.col("ingest_ts") > F.lit(cut)).unionByName(early).coalesce(1).write.mode("append").parquet(src)
    streamed = jobs.score_connections_stream(spark, src, "*.parquet", codebook, model_dir, out, cp, max_files_per_trigger=1)

    encoded = connections.encode_records(records, codebook, require_class=False).where(F.col("reason").isNull())
    batch = model_jobs.score_records(encoded.dropDuplicates(["conn_id"]), model, threshold)
    got = {r["conn_id"]: (r["probability"], r["prediction"]) for r in streamed.collect()}
    want = {r["conn_id"]: (r["probability"], r["prediction"]) for r in batch.collect()}
    assert streamed.count() == len(got)
    assert got.keys() == want.keys() and len(got) > 0
    for k, (p, pred) in want.items():
        assert abs(got[k][0] - p) < 1e-12 and got[k][1] == pred


@pytest.mark.parametrize("job", [
    jobs.stream_ingest_connections,
    jobs.stream_windowed_class_counts,
    jobs.stream_detector_alerts,
    episodes.stream_attack_episodes,
])
def test_a_table_may_be_several_files(spark, small_dir, tmp_path, job):
    for name in ("conn_records", "detector_scores"):
        read_table(spark, small_dir, name).repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    found, wanted = (sorted(map(str, job(spark, folder).drop("query").collect())) for folder in (str(tmp_path), small_dir))
    assert found == wanted and len(found) > 0


def test_scored_tables_may_be_several_files(spark, small_dir, tmp_path):
    for name in ("conn_records", "codebook", "kdd_lines"):
        read_table(spark, small_dir, name).repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    found, wanted = (
        {r["conn_id"]: r["probability"] for r in jobs.stream_score_connections(spark, folder).collect()}
        for folder in (str(tmp_path), small_dir)
    )
    assert found == pytest.approx(wanted, abs=1e-6) and len(found) > 0
