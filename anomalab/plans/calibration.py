"""Probabilities of the logistic model that match how often connections really are normal."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anomalab.operators import logreg, split
from anomalab.plans.line_jobs import labeled_rows
from anomalab.session import fresh_path, materialize, persist_for_fits, write_and_read

SPLIT_SEED = 100
SET_APART = 3


def fit_calibration(scored: DataFrame) -> IsotonicRegressionModel | None:
    """The never-decreasing function of ``probability`` that lies nearest to ``label``; none
    without rows.  Equal probabilities are merged first, and between neighbours it is linear."""
    merged = materialize(
        scored.groupBy("probability").agg(F.avg("label").alias("label"), F.count("*").cast("double").alias("weight"))
    )
    if merged.isEmpty():
        return None
    return IsotonicRegression(featuresCol="probability", weightCol="weight", predictionCol="calibrated").fit(merged)


def calibrate(labeled: DataFrame, path: str) -> DataFrame:
    """Fit the logistic model on two thirds of the training rows, calibrate it on the others and
    apply both to the test rows.

    Saves ``path``/model and ``path``/calibration; ``path``/quality has log-loss and accuracy on
    the test rows before and after.
    """
    spark = labeled.sparkSession
    marked = persist_for_fits(materialize(split.keyed_split(labeled, SPLIT_SEED)))
    try:
        train, apart = marked.where("is_train"), F.col("bucket") % SET_APART == 0
        model = logreg.fit_logreg(train.where(~apart))
        calibration = fit_calibration(logreg.probability(model, train.where(apart)))
        test = logreg.probability(model, marked.where("NOT is_train")).select("line_id", "label", "probability")
        if calibration is None:
            calibrated = test.withColumn("calibrated", F.lit(None).cast("double"))
        else:
            calibrated = calibration.transform(test)
            calibration.write().overwrite().save(f"{path}/calibration")
        model.write().overwrite().save(f"{path}/model")
        result = write_and_read(calibrated, f"{path}/test")
    finally:
        marked.unpersist()
    quality = [
        (name, *logreg.quality(result.select("label", F.col(name).alias("probability")).where("probability IS NOT NULL")))
        for name in ("probability", "calibrated")
    ]
    spark.createDataFrame(quality, "scores string, rows long, log_loss double, accuracy double").write.mode("overwrite").parquet(
        f"{path}/quality"
    )
    return result


def calibrate_logreg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the test lines before and after calibration."""
    return calibrate(labeled_rows(spark, data_dir), fresh_path(spark, "calibrated-logreg"))
