"""Choosing models on held-out rows: what the choice may depend on, and what is saved."""

import random
from glob import glob

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import functions as F

from anomalab.operators import logreg, split
from anomalab.plans import model_choice

LABELED = "line_id long, features array<double>, label double"


@pytest.fixture(scope="module")
def labeled(spark):
    """Made-up rows: one telling feature, one of noise, one constant."""
    rng = random.Random(2)
    rows = []
    for i in range(900):
        label = float(rng.random() < 0.6)
        rows.append((i, [label + rng.gauss(0, 0.7), rng.gauss(0, 5), 3.0], label))
    return spark.createDataFrame(rows, LABELED).repartition(3).persist()


def search(labeled, tmp_path, name="search"):
    path = str(tmp_path / name)
    found = model_choice.search_logreg(labeled, path, penalties=(0.5, 0.01), mixes=(0.0, 0.8)).collect()
    return {(r["penalty"], r["mix"]): (r["log_loss"], r["accuracy"], r["best"]) for r in found}, path


def test_search_matches_folds_scored_by_hand_and_saves_the_best(spark, labeled, tmp_path):
    found, path = search(labeled, tmp_path)
    assert len(found) == 4
    assert [k for k, v in found.items() if v[2]] == [min(found, key=lambda k: found[k][0])] != [(0.5, 0.8)]

    marked = split.keyed_split(labeled, 100)
    losses, hits = [], []
    for fold in range(3):
        held_out = marked.where(F.col("is_train") & (F.col("bucket") % 3 == fold))
        model = logreg.fit_logreg(marked.where(F.col("is_train") & (F.col("bucket") % 3 != fold)), 1000, 0.01, 0.0, 1e-9)
        for row in held_out.collect():
            p = 1 / (1 + np.exp(-(np.dot(model.coefficients.toArray(), row["features"]) + model.intercept)))
            losses.append(-np.log(p if row["label"] == 1 else 1 - p))
            hits.append((p > 0.5) == (row["label"] == 1))
    assert found[0.01, 0.0][:2] == pytest.approx((np.mean(losses), np.mean(hits)), abs=1e-5)

    saved = LogisticRegressionModel.load(f"{path}/model")
    test = marked.where("NOT is_train")
    assert tuple(spark.read.parquet(f"{path}/test").first()) == pytest.approx(logreg.quality(logreg.probability(saved, test)))


def test_test_rows_have_no_part_in_the_choice(labeled, tmp_path):
    marked = split.keyed_split(labeled, 100)
    turned = marked.withColumn("label", F.when(F.col("is_train"), F.col("label")).otherwise(1 - F.col("label")))
    assert search(turned.select("line_id", "features", "label"), tmp_path, "turned")[0] == search(labeled, tmp_path, "plain")[0]


def test_the_better_model_is_saved_and_ties_keep_the_current_one(spark, labeled, tmp_path):
    examples = labeled.withColumnRenamed("line_id", "conn_id")
    train = split.keyed_split(examples, 100, key="conn_id").where("is_train")
    same = logreg.fit_logreg(train)
    tied = model_choice.choose_model(same, 5, examples, str(tmp_path / "tied")).collect()
    assert [(r["model"], r["chosen"]) for r in tied] == [("current", True), ("retrained", False)]
    assert tied[0]["log_loss"] == tied[1]["log_loss"] and tied[0]["train_rows"] == 5
    assert tied[1]["train_rows"] == train.count() and tied[0]["test_rows"] == 900 - train.count()

    wrong = logreg.fit_logreg(labeled.withColumn("label", 1 - F.col("label")))
    better = model_choice.choose_model(wrong, 900, examples, str(tmp_path / "better")).collect()
    assert [r["chosen"] for r in better] == [False, True]
    saved = LogisticRegressionModel.load(str(tmp_path / "better"))
    assert saved.coefficients.toArray() == pytest.approx(same.coefficients.toArray())


def test_corrections_decide_the_labels_of_examples(spark, small_dir):
    tables = [spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("conn_records", "codebook", "label_corrections")]
    examples = model_choice.corrected_examples(*tables)
    assert examples.count() == examples.select("conn_id").distinct().count()
    corrected = tables[2].groupBy("conn_id").agg(F.max_by(F.lower(F.trim("new_class")), F.struct("revised_at", "correction_id")).alias("now"))
    checked = examples.join(corrected, "conn_id").select(F.col("label") == (F.col("now") == "normal").cast("double")).distinct()
    assert [r[0] for r in checked.collect()] == [True]


def test_attack_types_are_named_and_counted(spark, tmp_path):
    rng = random.Random(6)
    # Made-up types, told by one feature each; blanks and case count, and one is too rare to learn.
    kinds = ["smurf", "Smurf", "back ", "pod"]
    rows = [(i, [float(i % 3 == 0), float(i % 3), rng.random()], kinds[i % 3]) for i in range(600)] + [(600, [0.0, 9.0, 0.0], "pod")]
    path = str(tmp_path / "types")
    _, report = model_choice.fit_attack_types(spark.createDataFrame(rows, "conn_id long, features array<double>, label string"), path)
    found = {r["attack_type"]: r for r in report.collect()}
    assert found.keys() == set(kinds)
    assert sum(r["train_rows"] + r["test_rows"] for r in found.values()) == 601
    assert sum(r["predicted"] for r in found.values()) == sum(r["test_rows"] for r in found.values())
    for kind in kinds[:3]:
        assert found[kind]["recall"] == 1.0 and found[kind]["precision"] > 0.9
    assert found["pod"]["correct"] == 0 and None in (found["pod"]["precision"], found["pod"]["recall"])
    assert set(PipelineModel.load(path).stages[0].labels) == set(kinds) and glob(f"{path}/stages/*")


def test_attack_types_beat_the_most_frequent_one(spark, small_dir):
    report = model_choice.classify_attack_types(spark, small_dir).collect()
    assert sum(r["correct"] for r in report) > max(r["test_rows"] for r in report)
