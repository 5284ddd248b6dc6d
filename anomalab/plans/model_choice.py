"""Jobs that compare models on held-out rows and keep the better one: a search over the
logistic model's penalties, retraining on corrected labels, and a tree over attack types.

Rows are held out by the keyed split, so they are the same however the input is partitioned.
Only models and one row of figures per fit reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anomalab.functions.columns import class_to_label
from anomalab.operators import connection_reports, indexing, logreg, split, tree
from anomalab.plans import parallel
from anomalab.plans.line_jobs import labeled_rows
from anomalab.session import fresh_path, materialize, persist_for_fits
from anomalab.sources import connections
from anomalab.sources.tables import read_keyed_table, read_table

SPLIT_SEED = 100
FOLDS = 3
FITS_AT_ONCE = 8
PENALTIES = (0.3, 0.1, 0.01, 0.001)
MIXES = (0.0, 0.8)
# Fits of the search end when the objective settles; the limit is never meant to be reached.
SETTLED, NO_LIMIT = 1e-8, 100_000


class Candidate(NamedTuple):
    penalty: float
    mix: float
    log_loss: float
    accuracy: float


def cross_validate(train: DataFrame, penalties: Sequence[float], mixes: Sequence[float], folds: int = FOLDS) -> list[Candidate]:
    """Every penalty with every mix: log-loss and accuracy over all rows, each judged by a model
    fitted on the other folds.  ``train`` has the ``bucket`` of the keyed split."""
    fold = F.col("bucket") % folds

    def judge(task):
        penalty, mix, held_out = task
        model = logreg.fit_logreg(
            train.where(fold != held_out), max_iter=NO_LIMIT, reg_param=penalty, elastic_net=mix, tol=SETTLED, check_labels=False
        )
        return logreg.quality(logreg.probability(model, train.where(fold == held_out)))

    candidates = list(product(penalties, mixes))
    figures = parallel.run_all(judge, [(*c, k) for c in candidates for k in range(folds)], FITS_AT_ONCE)
    out = []
    for at, (penalty, mix) in enumerate(candidates):
        own = [f for f in figures[at * folds : (at + 1) * folds] if f[0]]
        rows = sum(n for n, _, _ in own)
        mean = lambda k: sum(f[0] * f[k] for f in own) / rows
        out.append(Candidate(penalty, mix, mean(1), mean(2)))
    return out


def search_logreg(
    labeled: DataFrame, path: str, penalties: Sequence[float] = PENALTIES, mixes: Sequence[float] = MIXES
) -> DataFrame:
    """Choose penalty and mix on the training rows, refit the choice on all of them, and save
    the model as ``path``/model.

    Returns one row per candidate.  ``path``/test has the chosen model's rows, log-loss and
    accuracy on the test rows, which have no part in the choice.
    """
    spark = labeled.sparkSession
    marked = persist_for_fits(materialize(split.keyed_split(labeled, SPLIT_SEED)))
    try:
        train = marked.where("is_train")
        logreg.require_both_labels(train)
        candidates = cross_validate(train, penalties, mixes)
        best = min(candidates, key=lambda c: c.log_loss)
        model = logreg.fit_logreg(
            train, max_iter=NO_LIMIT, reg_param=best.penalty, elastic_net=best.mix, tol=SETTLED, check_labels=False
        )
        model.write().overwrite().save(f"{path}/model")
        test = logreg.quality(logreg.probability(model, marked.where("NOT is_train")))
    finally:
        marked.unpersist()
    spark.createDataFrame([test], "rows long, log_loss double, accuracy double").write.mode("overwrite").parquet(f"{path}/test")
    schema = "penalty double, mix double, log_loss double, accuracy double, best boolean"
    return spark.createDataFrame([(*c, c is best) for c in candidates], schema)


def tune_logreg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated log-loss and accuracy of every penalty and mix; the best one is saved."""
    return search_logreg(labeled_rows(spark, data_dir), fresh_path(spark, "tuned-logreg"))


def corrected_examples(records: DataFrame, codebook: DataFrame, corrections: DataFrame) -> DataFrame:
    """Encodable records with their label after analysts' corrections: ``conn_id``,
    ``features`` and ``label``."""
    encoded = connections.encode_records(records, codebook, require_class=False).where("reason IS NULL")
    labels = connection_reports.apply_label_corrections(records, corrections).select(
        "conn_id", class_to_label(F.col("class")).alias("label")
    )
    return encoded.select("conn_id", "features").join(labels.where("label IS NOT NULL"), "conn_id")


def choose_model(
    current: LogisticRegressionModel, current_rows: int, examples: DataFrame, path: str
) -> DataFrame:
    """Fit a model on the training part of ``examples``, compare it with the current one on the
    rest, and save the one with the smaller log-loss under ``path``.  Ties, and a comparison
    without a test row, go to the current model."""
    spark = examples.sparkSession
    marked = persist_for_fits(materialize(split.keyed_split(examples, SPLIT_SEED, key="conn_id")))
    try:
        train, test = marked.where("is_train"), marked.where("NOT is_train")
        retrained = logreg.fit_logreg(train)
        judged = [
            (name, model, rows, *logreg.quality(logreg.probability(model, test)))
            for name, model, rows in (("current", current, current_rows), ("retrained", retrained, train.count()))
        ]
    finally:
        marked.unpersist()
    chosen = judged[1] if judged[1][4] < judged[0][4] else judged[0]
    chosen[1].write().overwrite().save(path)
    schema = "model string, train_rows long, test_rows long, log_loss double, accuracy double, chosen boolean"
    return spark.createDataFrame([(name, *rest, name == chosen[0]) for name, _, *rest in judged], schema)


def retrain_on_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The logistic model of the labeled lines against one fitted on corrected connection
    records, judged on the same held-out records."""
    labeled = persist_for_fits(materialize(labeled_rows(spark, data_dir)))
    current, rows = logreg.fit_logreg(labeled), labeled.count()
    labeled.unpersist()
    examples = corrected_examples(
        read_keyed_table(spark, data_dir, "conn_records", "conn_id"), read_table(spark, data_dir, "codebook"),
        read_table(spark, data_dir, "label_corrections"),
    )
    return choose_model(current, rows, examples, fresh_path(spark, "chosen-logreg"))


def fit_attack_types(typed: DataFrame, path: str) -> tuple[PipelineModel, DataFrame]:
    """Fit a tree that names the attack type and report on the test records, type by type.

    ``typed`` has ``conn_id``, ``features`` and the type as ``label``.  The saved model holds
    the list of types and returns their names.
    """
    marked = persist_for_fits(materialize(split.keyed_split(typed, SPLIT_SEED, key="conn_id")))
    try:
        model = tree.fit_tree_model(
            marked.where("is_train"), indexing.fit_label_indexer(marked), indexing.fit_feature_indexer(marked)
        )
        model.write().overwrite().save(path)
        scored = tree.score_tree_model(model, marked.where("NOT is_train"))
        outcomes = materialize(scored.groupBy("label", "predicted_label").agg(F.count("*").alias("n")))
        parts = materialize(marked.groupBy("label").agg(
            F.count_if("is_train").alias("train_rows"), F.count_if(~F.col("is_train")).alias("test_rows")
        ))
    finally:
        marked.unpersist()
    named = outcomes.groupBy(F.col("predicted_label").alias("label")).agg(
        F.sum("n").alias("predicted"), F.sum(F.when(F.col("label") == F.col("predicted_label"), F.col("n"))).alias("correct")
    )
    counts = parts.join(named, "label", "left").fillna(0, ["predicted", "correct"])
    share = lambda whole: F.try_divide(F.col("correct").cast("double"), F.col(whole))
    return model, counts.select(
        F.col("label").alias("attack_type"), "train_rows", "test_rows", "predicted", "correct",
        share("predicted").alias("precision"), share("test_rows").alias("recall"),
    )


def classify_attack_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well a tree names the attack types of held-out connection records."""
    encoded = connections.encode_records(
        read_keyed_table(spark, data_dir, "conn_records", "conn_id"), read_table(spark, data_dir, "codebook"),
        require_class=False, keep=["attack_type"],
    ).where("reason IS NULL AND attack_type IS NOT NULL")
    typed = encoded.select("conn_id", "features", F.col("attack_type").alias("label"))
    return fit_attack_types(typed, fresh_path(spark, "attack-type-tree"))[1]
