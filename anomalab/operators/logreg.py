"""Elastic-net logistic regression with an F1-tuned decision threshold.

The model minimises mean log-loss plus ``regParam * (elasticNetParam * |v|_1 +
(1 - elasticNetParam) / 2 * |v|_2^2)`` over weights ``v`` on standardised features, with a
free intercept: with the defaults, ``0.24 |v|_1 + 0.03 |v|_2^2``.  MLlib fits it with
OWL-QN: each iteration broadcasts the weights and tree-aggregates gradients, so the data
never leaves the executors.

Scoring uses the probability of class 1.0 and compares it with the threshold ourselves
(``>`` by default), because the tuned threshold is itself a training score and the
curve counts ``>=``.  Training accuracy is read at 0.5 and test accuracy at the tuned
threshold, so their gap does not measure over-fitting.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from anomalab.operators import curves
from anomalab.operators.indexing import without_zeros

MAX_ITER = 100
REG_PARAM = 0.3
ELASTIC_NET = 0.8


def as_training_rows(labeled: DataFrame) -> DataFrame:
    """Labeled rows with the features as an MLlib vector column ``vec``, unless they have it."""
    return labeled if "vec" in labeled.columns else labeled.withColumn("vec", array_to_vector("features"))


def vector_rows(labeled: DataFrame) -> DataFrame:
    """Labeled rows with ``vec`` in place of ``features``.  Persisted, they spare every fit and
    scoring the conversion."""
    return without_zeros(as_training_rows(labeled), "vec").drop("features")


def require_both_labels(train: DataFrame) -> None:
    """Fail fast on single-class input, which would give an infinite intercept."""
    lo, hi = train.agg(F.min("label"), F.max("label")).first()
    if lo is None or lo == hi:
        raise ValueError("logistic regression needs rows of both labels")


def fit_logreg(
    train: DataFrame,
    max_iter: int = MAX_ITER,
    reg_param: float = REG_PARAM,
    elastic_net: float = ELASTIC_NET,
    tol: float = 1e-6,
    check_labels: bool = True,
) -> LogisticRegressionModel:
    """Fit on labeled rows (``features`` array<double>, ``label`` double) or :func:`vector_rows`."""
    if check_labels:
        require_both_labels(train)
    lr = LogisticRegression(
        featuresCol="vec", labelCol="label", maxIter=max_iter, regParam=reg_param,
        elasticNetParam=elastic_net, tol=tol, family="binomial", standardization=True,
    )
    return lr.fit(as_training_rows(train))


def probability(model: LogisticRegressionModel, rows: DataFrame) -> DataFrame:
    """Rows plus ``probability``: the model's probability of class 1.0 (a double)."""
    scored = model.transform(as_training_rows(rows))
    return scored.withColumn("probability", vector_to_array("probability").getItem(1)).drop(
        "vec", "rawPrediction", "prediction"
    )


def classify(scored: DataFrame, threshold, inclusive: bool = False) -> DataFrame:
    """Add ``prediction``: 1.0 when probability exceeds the threshold (or reaches it)."""
    t = threshold if not isinstance(threshold, (int, float)) else F.lit(float(threshold))
    flagged = F.col("probability") >= t if inclusive else F.col("probability") > t
    return scored.withColumn("prediction", F.when(flagged, 1.0).otherwise(0.0))


def tuned_threshold(scored_train: DataFrame, group_cols=()) -> DataFrame:
    """Per group: the training probability with the largest F1 for class 1.0 (ties to the
    highest) and that F1.  Exact over every distinct probability."""
    groups = list(group_cols) or ["_all"]
    rows = scored_train.withColumn("_all", F.lit(0)).select(
        *groups, F.col("probability").alias("score"), F.col("label").cast("int").alias("y")
    )
    counts = curves.threshold_counts(rows, groups)
    best = curves.best_threshold(curves.f1_by_threshold(counts, groups), groups)
    return best.select(*group_cols, F.col("f1").alias("max_f1"), "best_threshold")


def tuned_threshold_value(scored_train: DataFrame) -> float:
    """The tuned threshold as a number (one aggregate row comes back)."""
    return float(tuned_threshold(scored_train).first()["best_threshold"])


def coefficients(spark: SparkSession, model: LogisticRegressionModel, width: int | None = None) -> DataFrame:
    """(term, coefficient): the intercept, then one weight per feature on the input scale."""
    weights = model.coefficients.toArray().tolist()
    if width is not None:
        weights = weights[:width]
    rows = [("intercept", float(model.intercept))] + [(f"f{i}", float(w)) for i, w in enumerate(weights)]
    schema = T.StructType([T.StructField("term", T.StringType()), T.StructField("coefficient", T.DoubleType())])
    return spark.createDataFrame(rows, schema)


def loss_history(spark: SparkSession, model: LogisticRegressionModel) -> DataFrame:
    """(iteration, objective) of the fit, iteration 0 being the starting point."""
    history = model.summary.objectiveHistory
    schema = T.StructType([T.StructField("iteration", T.IntegerType()), T.StructField("objective", T.DoubleType())])
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(history)], schema)


def accuracy(predicted: DataFrame, label: str = "label", prediction: str = "prediction") -> float:
    """Share of rows whose prediction equals the label (one aggregate, one number back)."""
    value = predicted.agg(F.avg((F.col(label) == F.col(prediction)).cast("double"))).first()[0]
    return float(value) if value is not None else float("nan")


def quality(scored: DataFrame) -> tuple[int, float, float]:
    """Rows, mean log-loss and accuracy at 0.5 of rows with ``probability`` and ``label`` (one
    row comes back).  A label's own probability counts as 1e-15 at least."""
    own = F.when(F.col("label") == 1.0, F.col("probability")).otherwise(1.0 - F.col("probability"))
    right = (F.col("label") == 1.0) == (F.col("probability") > 0.5)
    rows, loss, share = scored.agg(
        F.count("*"), F.avg(-F.log(F.greatest(own, F.lit(1e-15)))), F.avg(right.cast("double"))
    ).first()
    return rows, float("nan") if loss is None else loss, float("nan") if share is None else share
