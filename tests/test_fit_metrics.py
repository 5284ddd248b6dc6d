"""Training-row metrics of the seed-100 models against MLlib's evaluators and a brute-force
curve over the same scored rows."""

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from anomalab.operators import curves
from anomalab.plans import fit_metrics, line_jobs, model_jobs


@pytest.fixture(scope="module")
def scores(spark, small_dir):
    return fit_metrics.training_scores(spark, small_dir).toPandas()


def _brute_f1(pdf):
    positives = int((pdf["y"] == 1).sum())
    out = {}
    for t in sorted(pdf["score"].unique()):
        flagged = pdf[pdf["score"] >= t]
        tp = int((flagged["y"] == 1).sum())
        fp = len(flagged) - tp
        out[t] = 0.0 if tp == 0 else 2.0 * tp / (tp + fp + positives)
    return out


def test_auc_matches_mllib_exact(spark, scores):
    rows = spark.createDataFrame(scores).select(
        array_to_vector(F.array(1.0 - F.col("score"), F.col("score"))).alias("rawPrediction"),
        F.col("y").cast("double").alias("label"),
    )
    expected = BinaryClassificationEvaluator(numBins=0).evaluate(rows)
    got = curves.roc_auc(curves.threshold_counts(spark.createDataFrame(scores), ["seed"]), ["seed"]).first()
    assert got["auc"] == pytest.approx(expected, abs=1e-12)


def test_f1_curve_and_best_threshold_brute_force(spark, scores):
    expected = _brute_f1(scores)
    counts = curves.threshold_counts(spark.createDataFrame(scores), ["seed"])
    f1 = curves.f1_by_threshold(counts, ["seed"])
    got = {r["threshold"]: r["f1"] for r in f1.collect()}
    assert got.keys() == expected.keys()
    for t, v in expected.items():
        assert got[t] == pytest.approx(v, abs=1e-12)
    top = max(expected.values())
    best_t = max(t for t, v in expected.items() if v == top)
    best = curves.best_threshold(f1, ["seed"]).first()
    assert best["best_threshold"] == best_t
    assert best["f1"] == pytest.approx(top)


def test_roc_curve_end_points(spark, small_dir):
    roc = fit_metrics.roc_curve(spark, small_dir).orderBy("point").collect()
    assert (roc[0]["fpr"], roc[0]["tpr"]) == (0.0, 0.0)
    assert (roc[-1]["fpr"], roc[-1]["tpr"]) == (1.0, 1.0)
    assert [r["point"] for r in roc] == list(range(len(roc)))
    fprs = [r["fpr"] for r in roc]
    assert fprs == sorted(fprs)


def test_weighted_precision_matches_evaluator(spark, small_dir, scores):
    pdf = scores.assign(prediction=(scores["score"] > 0.5).astype(float), label=scores["y"].astype(float))
    expected = MulticlassClassificationEvaluator(metricName="weightedPrecision").evaluate(
        spark.createDataFrame(pdf[["label", "prediction"]])
    )
    got = fit_metrics.weighted_precision(spark, small_dir).first()
    assert got["rows"] == len(scores)
    assert got["weighted_precision"] == pytest.approx(expected, abs=1e-12)


def test_accuracy_rows(spark, small_dir, scores):
    rows = {(r["model"], r["rows"]): r for r in fit_metrics.accuracy(spark, small_dir).collect()}
    assert set(rows) == {("logreg", "train"), ("logreg", "test"), ("tree", "train"), ("tree", "test")}
    labeled = line_jobs.labeled_rows(spark, small_dir).count()
    for model in ("logreg", "tree"):
        assert rows[(model, "train")]["row_count"] + rows[(model, "test")]["row_count"] == labeled
    assert rows[("logreg", "train")]["row_count"] == len(scores)
    train_acc = ((scores["score"] > 0.5).astype(int) == scores["y"]).mean()
    assert rows[("logreg", "train")]["accuracy"] == pytest.approx(train_acc, abs=1e-12)
    same = model_jobs.logreg_train_accuracy(spark, small_dir).first()["train_accuracy"]
    assert rows[("logreg", "train")]["accuracy"] == pytest.approx(same, abs=1e-12)
    assert rows[("logreg", "test")]["threshold"] is not None
    assert all(0.0 <= r["accuracy"] <= 1.0 for r in rows.values())


def test_assemble_vector_keeps_field_order(spark, small_dir):
    vec = line_jobs.assemble_vector(spark, small_dir).select(
        "line_id", vector_to_array("features").alias("features"), "label"
    )
    labeled = line_jobs.labeled_rows(spark, small_dir)
    assert vec.count() == labeled.count()
    assert vec.exceptAll(labeled.select("line_id", "features", "label")).count() == 0


def test_confusion_matrix_agrees_with_accuracy(spark, small_dir):
    conf = fit_metrics.confusion_matrix(spark, small_dir).collect()
    acc = {(r["model"], r["rows"]): r["accuracy"] for r in fit_metrics.accuracy(spark, small_dir).collect()}
    totals, right = {}, {}
    for r in conf:
        k = (r["model"], r["rows"])
        assert r["label"] in (0.0, 1.0) and r["prediction"] in (0.0, 1.0)
        totals[k] = totals.get(k, 0) + r["row_count"]
        right[k] = right.get(k, 0) + (r["row_count"] if r["label"] == r["prediction"] else 0)
    assert set(totals) == set(acc)
    labeled = line_jobs.labeled_rows(spark, small_dir).count()
    for model in ("logreg", "tree"):
        assert totals[(model, "train")] + totals[(model, "test")] == labeled
    for k, a in acc.items():
        assert right[k] / totals[k] == pytest.approx(a, abs=1e-12)
