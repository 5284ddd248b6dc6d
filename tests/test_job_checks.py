"""Jobs whose output is approximate or depends on a fit, checked on the small tables against
exact counts, stated error bounds, and each other."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from anomalab.plans import connection_jobs, detector_jobs, fit_metrics, line_jobs, model_jobs
from anomalab.sources import connections
from anomalab.sources.tables import read_table


@pytest.fixture(scope="module")
def features(spark, small_dir):
    pdf = line_jobs.labeled_rows(spark, small_dir).select("features").toPandas()
    # Adding 0.0 turns -0.0 into 0.0, which counts as the same value.
    return np.array(pdf["features"].tolist(), dtype=float) + 0.0


def test_distinct_estimates_within_bound(spark, small_dir, features):
    got = {r["slot"]: r["approx_distinct"] for r in line_jobs.feature_distinct_approx(spark, small_dir).collect()}
    assert sorted(got) == list(range(features.shape[1]))
    for slot in range(features.shape[1]):
        exact = len(np.unique(features[:, slot]))
        if exact <= 100:
            assert got[slot] == exact, slot
        else:
            assert abs(got[slot] - exact) <= 0.05 * exact, slot


def test_quantiles_within_rank_bound(spark, small_dir, features):
    rows = line_jobs.feature_quantiles_approx(spark, small_dir).orderBy("slot", "quantile").collect()
    n = features.shape[0]
    by_slot = {}
    for r in rows:
        column = np.sort(features[:, r["slot"]])
        ranks = np.nonzero(column == r["value"])[0] + 1
        assert len(ranks) > 0, r
        target = r["quantile"] * n
        nearest = ranks[np.argmin(np.abs(ranks - target))]
        assert abs(nearest - target) <= 0.001 * n + 1, r
        by_slot.setdefault(r["slot"], []).append(r["value"])
    assert len(by_slot) == features.shape[1]
    for values in by_slot.values():
        assert len(values) == 5 and values == sorted(values)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_source_estimates_within_bound(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    exact = {r["dst_host"]: r["sources"] for r in connection_jobs.dst_host_load(spark, data_dir).collect()}
    got = {r["dst_host"]: r["approx_sources"] for r in connection_jobs.dst_host_sources_approx(spark, data_dir).collect()}
    assert got.keys() == exact.keys()
    for host, n in exact.items():
        assert abs(got[host] - n) <= max(0.05 * n, 2), host


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_binned_auc_close_to_exact(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    exact = {r["detector"]: r["auc"] for r in detector_jobs.detector_roc_auc(spark, data_dir).collect()}
    distinct = {
        r["detector"]: r["n"]
        for r in detector_jobs.scored_rows(spark, data_dir).groupBy("detector")
        .agg(F.countDistinct("score").alias("n")).collect()
    }
    binned = detector_jobs.detector_auc_binned(spark, data_dir).collect()
    assert {r["detector"] for r in binned} == set(exact)
    for r in binned:
        assert r["points"] <= 1002
        if exact[r["detector"]] is None:
            assert r["auc"] is None
            continue
        if distinct[r["detector"]] <= 1000:
            assert r["auc"] == pytest.approx(exact[r["detector"]], abs=1e-12)
        assert abs(r["auc"] - exact[r["detector"]]) <= 0.01 * exact[r["detector"]]


def test_per_seed_tuning_agrees_with_seed_100_curve(spark, small_dir):
    tuned = {r["seed"]: r for r in model_jobs.logreg_threshold_tuning(spark, small_dir).collect()}
    assert sorted(tuned) == list(range(100, 1001, 100))
    best = fit_metrics.best_threshold(spark, small_dir).first()
    assert tuned[100]["best_threshold"] == pytest.approx(best["best_threshold"], abs=1e-9)
    assert tuned[100]["max_f1"] == pytest.approx(best["f1"], abs=1e-9)


def test_per_seed_coefficients(spark, small_dir):
    coef = model_jobs.logreg_coefficients(spark, small_dir)
    counts = {r["seed"]: r["count"] for r in coef.groupBy("seed").count().collect()}
    assert counts == {s: 42 for s in range(100, 1001, 100)}
    assert coef.where(F.col("coefficient").isNull() | F.isnan("coefficient")).count() == 0


def test_tree_jobs_agree(spark, small_dir):
    imp = model_jobs.tree_importances(spark, small_dir)
    selected = model_jobs.tree_selected_count(spark, small_dir).first()["selected"]
    assert selected == imp.where(F.col("importance") != 0).count() >= 1
    nodes = model_jobs.tree_nodes(spark, small_dir)
    profile = model_jobs.tree_depth_profile(spark, small_dir).collect()
    assert sum(r["nodes"] for r in profile) == nodes.count()
    assert max(r["depth"] for r in profile) <= 10
    root = [r for r in profile if r["depth"] == 0][0]
    assert root["nodes"] == 1 and root["rows"] == model_jobs.tree_model_score(spark, small_dir).where("is_train").count()
    stages = model_jobs.tree_model_fit(spark, small_dir).orderBy("stage").collect()
    assert [r["name"] for r in stages] == ["label_indexer", "feature_indexer", "tree", "label_decoder"]


def test_tree_scores_and_preview(spark, small_dir):
    scored = model_jobs.tree_model_score(spark, small_dir)
    test_rows = scored.where("NOT is_train")
    acc = test_rows.agg(F.avg((F.col("prediction") == F.col("indexed_label")).cast("double"))).first()[0]
    reported = fit_metrics.accuracy(spark, small_dir).where("model = 'tree' AND rows = 'test'").first()["accuracy"]
    assert acc == pytest.approx(reported, abs=1e-12)
    first_ten = [r["line_id"] for r in test_rows.orderBy("line_id").limit(10).collect()]
    preview = model_jobs.prediction_preview(spark, small_dir).orderBy("line_id").collect()
    assert [r["line_id"] for r in preview] == first_ten
    labeled = {r["line_id"]: r for r in line_jobs.labeled_rows(spark, small_dir).where(F.col("line_id").isin(first_ten)).collect()}
    for r in preview:
        assert r["predicted_label"] in ("0.0", "1.0")
        assert r["label"] == labeled[r["line_id"]]["label"]
        assert list(r["features"]) == list(labeled[r["line_id"]]["features"])


def test_batch_scores_cover_every_encodable_record(spark, small_dir):
    scored = model_jobs.batch_score_connections(spark, small_dir)
    encoded = connections.encode_records(
        read_table(spark, small_dir, "conn_records"), read_table(spark, small_dir, "codebook"), require_class=False
    ).where(F.col("reason").isNull())
    want = {r["conn_id"] for r in encoded.select("conn_id").distinct().collect()}
    rows = scored.collect()
    assert len(rows) == len(want) and {r["conn_id"] for r in rows} == want
    assert all(r["is_anomaly"] == (r["prediction"] == 0.0) and 0.0 <= r["probability"] <= 1.0 for r in rows)
    flagged = [r["probability"] for r in rows if r["prediction"] == 1.0]
    normal = [r["probability"] for r in rows if r["prediction"] == 0.0]
    if flagged and normal:
        assert max(normal) < min(flagged)
