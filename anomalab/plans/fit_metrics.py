"""Metrics of the models fitted on one seed's training rows (seed 100 by default).

The logistic model is judged on its own training rows, as a training summary reports it:
the exact ROC curve with its end points, the area under it, F1 of class 1.0 at every
distinct training probability, the largest F1 and the threshold reaching it (ties go to
the highest threshold), and weighted precision at probability 0.5.  Class 1.0 (records
whose class token is not ``anomaly``) is the positive class, so these F1 values measure
how well normal records are found.

``accuracy`` and ``confusion_matrix`` report both models on the seed's training and test
rows: the logistic model at 0.5 on training rows and at its F1-tuned threshold on test
rows, the tree on both.

Each job fits once, writes the scored training rows to the shared folder and reads them
back, so the curve and its checks start from a written table rather than re-running the
model.  The curves are group-by aggregations with bucketed running totals
(:mod:`anomalab.operators.curves`), so the single seed group is spread over many tasks.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anomalab.operators import curves, indexing, logreg, split, tree
from anomalab.plans.line_jobs import labeled_rows
from anomalab.session import fresh_path, write_and_read

SEED = 100
GROUP = ["seed"]
DEFAULT_THRESHOLD = 0.5


def training_scores(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """(seed, line_id, score, y): the logistic model's probability of class 1.0 for each of
    its training rows, with y = 1 for label 1.0, written and read back."""
    train, _ = split.train_test(labeled_rows(spark, data_dir), seed)
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = logreg.fit_logreg(train)
        scored = logreg.probability(model, train).select(
            F.lit(seed).cast("int").alias("seed"),
            "line_id",
            F.col("probability").alias("score"),
            F.col("label").cast("int").alias("y"),
        )
        return write_and_read(scored, fresh_path(spark, "training-scores"))
    finally:
        train.unpersist()


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.threshold_counts(training_scores(spark, data_dir), GROUP)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """(seed, point, threshold, fpr, tpr): (0, 0), one point per distinct training
    probability from the highest down, then (1, 1)."""
    return curves.roc_curve(_counts(spark, data_dir), GROUP)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """(seed, positives, negatives, auc): trapezoid area under the exact training ROC."""
    return curves.roc_auc(_counts(spark, data_dir), GROUP)


def f1_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """(seed, threshold, tp, fp, f1): F1 of class 1.0 when flagging probability >= threshold."""
    return curves.f1_by_threshold(_counts(spark, data_dir), GROUP).select("seed", "threshold", "tp", "fp", "f1")


def max_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """(seed, max_f1): the largest value on the F1 curve."""
    f1 = curves.f1_by_threshold(_counts(spark, data_dir), GROUP)
    return f1.groupBy(*GROUP).agg(F.max("f1").alias("max_f1"))


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """(seed, best_threshold, f1, precision, recall) at the F1-best training probability."""
    return curves.best_threshold(curves.f1_by_threshold(_counts(spark, data_dir), GROUP), GROUP)


def weighted_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """(seed, threshold, rows, weighted_precision) of the training rows classified at 0.5;
    a class never predicted has precision 0."""
    scored = training_scores(spark, data_dir)
    conf = curves.confusion(scored, GROUP, F.col("score") > F.lit(DEFAULT_THRESHOLD))
    return curves.weighted_precision_from_confusion(conf).select(
        "seed", F.lit(DEFAULT_THRESHOLD).alias("threshold"), "rows", "weighted_precision"
    )


def split_predictions(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """(model, seed, rows, threshold, line_id, label, prediction) for every labeled row under
    both models, written to the shared folder and read back.

    The logistic model predicts at 0.5 on its training rows and at its F1-tuned threshold on
    test rows; the tree's predicted label index is decoded back to the label value, so both
    models' predictions are in label space.
    """
    labeled = labeled_rows(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train, test = split.train_test(labeled, seed)
        lr = logreg.fit_logreg(train)
        scored_train = write_and_read(
            logreg.probability(lr, train).select("line_id", "probability", "label"),
            fresh_path(spark, "training-probabilities"),
        )
        threshold = logreg.tuned_threshold_value(scored_train)

        def lr_rows(scored: DataFrame, rows: str, t: float) -> DataFrame:
            return logreg.classify(scored, t).select(
                F.lit("logreg").alias("model"), F.lit(rows).alias("rows"),
                F.lit(t).cast("double").alias("threshold"), "line_id", "label", "prediction",
            )

        label_model = indexing.fit_label_indexer(labeled)
        feature_model = indexing.fit_feature_indexer(labeled)
        marked = split.keyed_split(labeled, seed)
        tree_model = tree.fit_tree_model(marked.where("is_train"), label_model, feature_model)
        tree_rows = tree.score_tree_model(tree_model, marked).select(
            F.lit("tree").alias("model"),
            F.when(F.col("is_train"), "train").otherwise("test").alias("rows"),
            F.lit(None).cast("double").alias("threshold"),
            "line_id",
            "label",
            F.col("predicted_label").cast("double").alias("prediction"),
        )
        out = (
            lr_rows(scored_train, "train", DEFAULT_THRESHOLD)
            .unionByName(lr_rows(logreg.probability(lr, test), "test", threshold))
            .unionByName(tree_rows)
            .withColumn("seed", F.lit(seed).cast("int"))
        )
        return write_and_read(out, fresh_path(spark, "split-predictions"))
    finally:
        labeled.unpersist()


def accuracy(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """(model, seed, rows, threshold, row_count, accuracy) for the logistic model and the
    tree on the seed's training and test rows."""
    predictions = split_predictions(spark, data_dir, seed)
    return predictions.groupBy("model", "seed", "rows", "threshold").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
    )


def confusion_matrix(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """(model, seed, rows, label, prediction, row_count): how often each true label receives
    each predicted label, per model and per training or test rows."""
    predictions = split_predictions(spark, data_dir, seed)
    return predictions.groupBy("model", "seed", "rows", "label", "prediction").agg(
        F.count(F.lit(1)).alias("row_count")
    )
