"""Indexers, small trees and logistic fits against hand-worked results."""

import math

import pytest
from pyspark.sql import functions as F

from anomalab.operators import indexing, logreg, split, tree


def _labeled(spark, rows):
    return spark.createDataFrame(
        [(i, [float(x) for x in f], float(y)) for i, (f, y) in enumerate(rows)],
        "line_id long, features array<double>, label double",
    )


INDEXER_ROWS = [
    ([-1, 5, 0, 1, 7], 1), ([0, 7, 0, 2, 7], 0), ([2, 9, 0, 3, 7], 1),
    ([2, 9, 0, 4, 7], 0), ([0, 11, 0, 5, 7], 1), ([0, 11, 0, 5, 7], 0),
]


def test_category_maps(spark):
    labeled = _labeled(spark, INDEXER_ROWS)
    maps = indexing.category_maps(spark, indexing.fit_feature_indexer(labeled))
    got = {(r["slot"], r["value"]): r["category_index"] for r in maps.collect()}
    assert got == {
        (0, 0.0): 0, (0, -1.0): 1, (0, 2.0): 2,
        (1, 5.0): 0, (1, 7.0): 1, (1, 9.0): 2, (1, 11.0): 3,
        (2, 0.0): 0, (4, 7.0): 0,
    }


def test_label_index_ties_and_round_trip(spark):
    labeled = _labeled(spark, INDEXER_ROWS)
    model = indexing.fit_label_indexer(labeled)
    assert list(model.labels) == ["0.0", "1.0"]
    decoded = indexing.decode_labels(labeled, model).collect()
    assert all(r["decoded_label"] == str(r["label"]) for r in decoded)


def test_two_level_tree(spark, tmp_path):
    rows = [([0, 0, 7], 0)] * 2 + [([0, 1, 7], 0)] * 2 + [([1, 0, 7], 0)] + [([1, 1, 7], 1)] * 3
    labeled = _labeled(spark, rows)
    label_model = indexing.fit_label_indexer(labeled)
    feature_model = indexing.fit_feature_indexer(labeled)
    model = tree.fit_tree_model(labeled, label_model, feature_model)
    fitted = tree.fitted_tree(model)
    assert fitted.numNodes == 5
    imp = [r["importance"] for r in tree.importances(spark, fitted, 3).orderBy("feature_index").collect()]
    assert imp == pytest.approx([0.6, 0.4, 0.0])
    scored = tree.score_tree_model(model, labeled)
    assert scored.where(F.col("prediction") != F.col("indexed_label")).count() == 0
    # Root splits on slot 0; its right side (x0 = 1: one 0 and three 1s) splits on slot 1.
    node_table = tree.nodes(spark, fitted, str(tmp_path / "nodes"))
    profile = tree.depth_profile(node_table, fitted.depth).orderBy("depth").collect()
    assert [tuple(r) for r in profile] == [(0, 1, 0, 1, 8), (1, 2, 1, 1, 8), (2, 2, 2, 0, 4)]


def test_root_split_matches_brute_force(spark):
    import random

    rng = random.Random(3)
    rows = [([rng.randint(0, 6), round(rng.random(), 1), 5], int(rng.random() < 0.5)) for _ in range(60)]
    got = tree.root_split(_labeled(spark, rows)).first()

    def gini(a, n):
        return 0.0 if n == 0 else 1 - (a / n) ** 2 - ((n - a) / n) ** 2

    n = len(rows)
    a = sum(1 for _, y in rows if y == 0)
    best = None
    for slot in range(3):
        values = sorted({f[slot] for f, _ in rows})
        for lo, hi in zip(values, values[1:]):
            t = (lo + hi) / 2
            left = [y for f, y in rows if f[slot] <= t]
            al = sum(1 for y in left if y == 0)
            gain = gini(a, n) - len(left) / n * gini(al, len(left)) - (n - len(left)) / n * gini(a - al, n - len(left))
            if best is None or gain > best[0] + 1e-12:
                best = (gain, slot, t)
    assert got["slot"] == best[1] and got["threshold"] == pytest.approx(best[2])
    assert got["gain"] == pytest.approx(best[0])


def test_logistic_without_signal(spark):
    rows = [([0], 0), ([0], 1), ([0], 1), ([0], 1), ([1], 0), ([1], 1), ([1], 1), ([1], 1)]
    model = logreg.fit_logreg(_labeled(spark, rows), tol=1e-10)
    assert model.coefficients[0] == pytest.approx(0.0, abs=1e-9)
    assert model.intercept == pytest.approx(math.log(3), abs=1e-6)


def test_logistic_rejects_single_class(spark):
    with pytest.raises(ValueError):
        logreg.fit_logreg(_labeled(spark, [([0], 1), ([1], 1)]))


def test_keyed_split_is_disjoint_complete_and_stable(spark):
    labeled = _labeled(spark, [([i], i % 2) for i in range(500)])
    a = {r["line_id"]: r["is_train"] for r in split.keyed_split(labeled, 100).collect()}
    b = {r["line_id"]: r["is_train"] for r in split.keyed_split(labeled.repartition(7), 100).collect()}
    assert a == b and len(a) == 500
    assert 0.6 < sum(a.values()) / 500 < 0.8


def test_keyed_split_matches_known_bucket(spark):
    df = spark.createDataFrame([(1,)], "line_id long")
    bucket = split.keyed_split(df, 100).first()["bucket"]
    import hashlib

    assert bucket == int(hashlib.md5(b"100:1").hexdigest()[:8], 16) % 10000


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_logreg_fit_meets_optimality_conditions(spark, data_root, folder):
    """The returned weights satisfy the optimality conditions of mean log-loss plus
    0.24 sum|v| + 0.03 sum v^2 on standardised weights v = w s, checked with numpy."""
    import numpy as np

    from anomalab.plans import line_jobs, model_jobs

    data_dir = f"{data_root}/{folder}"
    pdf = line_jobs.labeled_rows(spark, data_dir).select("features", "label").toPandas()
    x = np.array(pdf["features"].tolist(), dtype=float)
    y = pdf["label"].to_numpy(dtype=float)
    terms = {r["term"]: r["coefficient"] for r in model_jobs.logreg_fit(spark, data_dir).collect()}
    w = np.array([terms[f"f{j}"] for j in range(x.shape[1])])
    b = terms["intercept"]
    s = x.std(axis=0, ddof=1)
    p = 1.0 / (1.0 + np.exp(-(x @ w + b)))
    assert abs(np.mean(p - y)) < 1e-4
    live = s > 0
    g = ((p - y)[:, None] * x[:, live]).mean(axis=0) / s[live]
    v = w[live] * s[live]
    assert np.all(w[~live] == 0.0)
    assert np.count_nonzero(np.abs(v) > 1e-6) >= 1
    for gj, vj in zip(g, v):
        if abs(vj) > 1e-6:
            assert abs(gj + 0.24 * np.sign(vj) + 0.06 * vj) < 1e-3
        else:
            assert abs(gj) <= 0.24 + 1e-3


def test_random_split_is_disjoint_and_complete(spark):
    labeled = _labeled(spark, [([i], i % 2) for i in range(500)]).persist()
    train, test = split.train_test(labeled, 100, method="random")
    a = {r["line_id"] for r in train.collect()}
    b = {r["line_id"] for r in test.collect()}
    assert not a & b and len(a | b) == 500
    assert 0.6 < len(a) / 500 < 0.8
    again = {r["line_id"] for r in split.train_test(labeled, 100, method="random")[0].collect()}
    assert again == a
    with pytest.raises(ValueError):
        split.train_test(labeled, 100, method="stratified")
    labeled.unpersist()
