"""Distinct examples, label history, suspect labels, calibration and unseen attack types."""

import random
from datetime import datetime

import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import IsotonicRegressionModel

from anomalab.operators import examples, label_history
from anomalab.operators.split import keyed_split
from anomalab.plans import calibration

LABELED = "line_id long, features array<double>, label double"


def day(d):
    return datetime(2026, 3, d)


def test_label_history_by_hand_and_in_any_order(spark):
    records = spark.createDataFrame(
        [(1, "Anomaly.", "smurf"), (1, "Anomaly.", "smurf"), (2, None, None)], "conn_id long, class string, attack_type string"
    )
    made = [
        (10, 1, "normal ", None, day(3)), (11, 1, "anomaly", "satan", day(3)), (12, 1, "normal", None, day(5)),
        (13, 1, "normal", None, day(4)), (14, 99, "normal", None, day(4)),
    ]
    corrections = spark.createDataFrame(
        made, "correction_id long, conn_id long, new_class string, new_attack_type string, revised_at timestamp"
    )
    first = label_history.first_versions(records)
    whole = label_history.merge_corrections(first, corrections)
    wanted = [
        (1, 0, None, day(3), "anomaly", "smurf", None), (1, 1, day(3), day(4), "anomaly", "satan", 11),
        (1, 2, day(4), day(5), "normal", None, 13), (1, 3, day(5), None, "normal", None, 12), (2, 0, None, None, None, None, None),
    ]
    rows = lambda df: sorted((tuple(r) for r in df.collect()), key=lambda r: r[:2])
    assert rows(whole) == wanted
    assert rows(label_history.merge_corrections(whole, corrections)) == wanted
    late = label_history.merge_corrections(first, corrections.where("correction_id >= 12"))
    assert rows(label_history.merge_corrections(late, corrections.where("correction_id < 12"))) == wanted

    at = lambda time: {r["conn_id"]: (r["class"], r["attack_type"]) for r in label_history.labels_as_of(whole, time).collect()}
    assert at(day(2)) == {1: ("anomaly", "smurf"), 2: (None, None)}
    assert at(day(3)) == {1: ("anomaly", "satan"), 2: (None, None)}
    assert at(day(9)) == {1: ("normal", None), 2: (None, None)}


def test_calibration_keeps_the_order_and_lowers_the_error(spark, tmp_path):
    rng = random.Random(6)
    rows = []
    for i in range(6000):
        x = rng.gauss(0, 1)
        rows.append((i, [x, 1.0], float(rng.random() < (0.05 if x < 0 else 0.9))))
    path = str(tmp_path / "calibrated")
    found = calibration.calibrate(spark.createDataFrame(rows, LABELED), path).toPandas().sort_values("probability")
    assert found["calibrated"].between(0, 1).all() and found["calibrated"].is_monotonic_increasing
    error = lambda name: ((found[name] - found["label"]) ** 2).mean()
    assert error("calibrated") < error("probability")
    quality = {r["scores"]: r["log_loss"] for r in spark.read.parquet(f"{path}/quality").collect()}
    assert quality["calibrated"] < quality["probability"]
    again = IsotonicRegressionModel.load(f"{path}/calibration")
    assert len(LogisticRegressionModel.load(f"{path}/model").coefficients) == 2
    assert again.predict(0.0) == pytest.approx(found["calibrated"].min(), abs=0.1)


def test_calibration_is_the_nearest_monotone_function(spark):
    rows = [(0.1, 0.0), (0.2, 1.0), (0.3, 0.0), (0.3, 0.0), (0.4, 1.0), (0.5, 1.0)]
    scored = spark.createDataFrame(rows, "probability double, label double")
    model = calibration.fit_calibration(scored)
    # 0.2 and both rows of 0.3 fall, so they share their mean.
    assert [model.predict(x) for x in (0.0, 0.1, 0.2, 0.3, 0.4, 0.9)] == pytest.approx([0, 0, 1 / 3, 1 / 3, 1, 1])
    assert calibration.fit_calibration(scored.limit(0)) is None
