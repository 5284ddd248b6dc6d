"""Model jobs over the labeled lines: logistic regression (fit, loss, threshold tuning,
scoring, per-seed weights), the classification tree (fit, scoring, importances, nodes,
exact root split) and batch scoring of connection records.

Labeled rows are parsed once per job and persisted while several fits read them; every
fit runs on the executors through MLlib, and only model-sized results come back.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from anomalab.operators import indexing, logreg, split, tree
from anomalab.plans import parallel
from anomalab.plans.line_jobs import PARSED_LINES_SQL, labeled_rows
from anomalab.session import fresh_path, write_and_read
from anomalab.sources import connections
from anomalab.sources.lines import DEFAULT_WIDTH
from anomalab.sources.tables import read_keyed_table, read_table

SPLIT_SEED = 100


def _persisted(df: DataFrame) -> DataFrame:
    return df.persist(StorageLevel.MEMORY_AND_DISK)


# ---------------------------------------------------------------- logistic regression


def logreg_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intercept and one weight per feature of the model fitted on all valid rows."""
    labeled = _persisted(labeled_rows(spark, data_dir))
    try:
        model = logreg.fit_logreg(labeled)
        return logreg.coefficients(spark, model, DEFAULT_WIDTH)
    finally:
        labeled.unpersist()


def logreg_loss_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objective value at each solver iteration of the fit on all valid rows."""
    labeled = _persisted(labeled_rows(spark, data_dir))
    try:
        return logreg.loss_history(spark, logreg.fit_logreg(labeled))
    finally:
        labeled.unpersist()


def logreg_train_accuracy(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Accuracy at probability threshold 0.5 on the seed's own training rows."""
    train, _ = split.train_test(labeled_rows(spark, data_dir), seed)
    train = _persisted(train)
    try:
        model = logreg.fit_logreg(train)
        scored = logreg.classify(logreg.probability(model, train), 0.5)
        return scored.agg(
            F.lit(seed).cast("int").alias("seed"),
            F.count(F.lit(1)).alias("train_rows"),
            F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("train_accuracy"),
        )
    finally:
        train.unpersist()


def logreg_score(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Test rows classified at the training F1-best threshold (probability > threshold)."""
    train, test = split.train_test(labeled_rows(spark, data_dir), seed)
    train = _persisted(train)
    model = logreg.fit_logreg(train)
    threshold = logreg.tuned_threshold_value(logreg.probability(model, train))
    train.unpersist()
    out = logreg.classify(logreg.probability(model, test), threshold)
    return out.select("line_id", "label", "probability", "prediction")


def logreg_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of the model fitted on each experiment seed's training rows."""
    labeled = _persisted(labeled_rows(spark, data_dir))
    try:
        def fit(seed):
            train, _ = split.train_test(labeled, seed)
            return logreg.coefficients(spark, logreg.fit_logreg(train), DEFAULT_WIDTH).select(
                F.lit(seed).cast("int").alias("seed"), "term", "coefficient"
            )

        parts = parallel.run_all(fit, split.EXPERIMENT_SEEDS)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
    finally:
        labeled.unpersist()


def logreg_threshold_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seed: the largest training F1 and the threshold reaching it.

    The ten models are fitted first; then all ten scored training sets are evaluated in a
    single curve job grouped by seed.
    """
    labeled = _persisted(labeled_rows(spark, data_dir))
    path = fresh_path(spark, "threshold-tuning")

    def fit(seed):
        train, _ = split.train_test(labeled, seed)
        return seed, logreg.fit_logreg(train)

    try:
        models = parallel.run_all(fit, split.EXPERIMENT_SEEDS)
        scored = None
        for seed, model in models:
            train, _ = split.train_test(labeled, seed)
            part = logreg.probability(model, train).select(
                F.lit(seed).cast("int").alias("seed"), "probability", "label"
            )
            scored = part if scored is None else scored.unionByName(part)
        logreg.tuned_threshold(scored, ["seed"]).write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)
    finally:
        labeled.unpersist()


# ---------------------------------------------------------------------------- trees


def _indexed_split(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED):
    labeled = _persisted(labeled_rows(spark, data_dir))
    label_model = indexing.fit_label_indexer(labeled)
    feature_model = indexing.fit_feature_indexer(labeled)
    marked = split.keyed_split(labeled, seed)
    train = marked.where("is_train")
    return labeled, marked, train, label_model, feature_model


def _fitted_tree_model(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED):
    labeled, marked, train, label_model, feature_model = _indexed_split(spark, data_dir, seed)
    model = tree.fit_tree_model(train, label_model, feature_model)
    return labeled, marked, model


def tree_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the four-stage model on the seed-100 training rows, save it, and describe its
    stages."""
    labeled, _, model = _fitted_tree_model(spark, data_dir)
    path = fresh_path(spark, "tree-model")
    model.write().overwrite().save(path)
    fitted = tree.fitted_tree(model)
    rows = [
        (0, "label_indexer", "labels=" + ",".join(model.stages[0].labels)),
        (1, "feature_indexer", f"categorical_slots={sorted(model.stages[1].categoryMaps)}"),
        (2, "tree", f"depth={fitted.depth},nodes={fitted.numNodes}"),
        (3, "label_decoder", "labels=" + ",".join(model.stages[3].getLabels())),
    ]
    labeled.unpersist()
    schema = T.StructType([
        T.StructField("stage", T.IntegerType()), T.StructField("name", T.StringType()),
        T.StructField("detail", T.StringType()),
    ])
    return spark.createDataFrame(rows, schema).withColumn("model_path", F.lit(path))


def tree_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the depth-10 tree on the seed-100 training rows; return its node table."""
    return tree_nodes(spark, data_dir)


def tree_model_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and test rows with label index, predicted index and decoded label."""
    labeled, marked, model = _fitted_tree_model(spark, data_dir)
    scored = tree.score_tree_model(model, marked)
    columns = ["line_id", "is_train", "indexed_label", "prediction", "predicted_label"]
    out = write_and_read(scored.select(*columns), fresh_path(spark, "tree-scores"))
    labeled.unpersist()
    return out


def tree_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    labeled, _, model = _fitted_tree_model(spark, data_dir)
    out = tree.importances(spark, tree.fitted_tree(model), DEFAULT_WIDTH)
    labeled.unpersist()
    return out


def tree_selected_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return tree_importances(spark, data_dir).agg(
        F.lit(SPLIT_SEED).cast("int").alias("seed"),
        F.count_if(F.col("importance") != 0).cast("int").alias("selected"),
    )


def tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    labeled, _, model = _fitted_tree_model(spark, data_dir)
    out = tree.nodes(spark, tree.fitted_tree(model), fresh_path(spark, "tree-nodes"))
    labeled.unpersist()
    return out


def tree_depth_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape of the seed-100 tree: nodes, leaves, splits and training rows per depth."""
    labeled, _, model = _fitted_tree_model(spark, data_dir)
    fitted = tree.fitted_tree(model)
    node_table = tree.nodes(spark, fitted, fresh_path(spark, "tree-nodes"))
    out = tree.depth_profile(node_table, fitted.depth)
    labeled.unpersist()
    return out


def prediction_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first n test rows by line_id with their predicted label."""
    labeled, marked, model = _fitted_tree_model(spark, data_dir)
    test = marked.where("NOT is_train").orderBy("line_id").limit(n)
    scored = tree.score_tree_model(model, test)
    columns = ["line_id", "predicted_label", "label", "features"]
    out = write_and_read(scored.select(*columns), fresh_path(spark, "prediction-preview"))
    labeled.unpersist()
    return out


def tree_root_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return tree.root_split(labeled_rows(spark, data_dir))


# -------------------------------------------------------------------- batch scoring


def scoring_model(spark: SparkSession, data_dir: str):
    """Fit on all valid lines and tune the threshold on the same rows."""
    labeled = _persisted(labeled_rows(spark, data_dir))
    model = logreg.fit_logreg(labeled)
    threshold = logreg.tuned_threshold_value(logreg.probability(model, labeled))
    labeled.unpersist()
    return model, threshold


def score_records(records_encoded: DataFrame, model, threshold: float) -> DataFrame:
    scored = logreg.classify(logreg.probability(model, records_encoded), threshold)
    return scored.select(
        "conn_id", "probability", "prediction", (F.col("prediction") == 0.0).alias("is_anomaly")
    )


def batch_score_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every encodable record (class ignored) and write the scores."""
    model, threshold = scoring_model(spark, data_dir)
    encoded = connections.encode_records(
        read_keyed_table(spark, data_dir, "conn_records", "conn_id"), read_table(spark, data_dir, "codebook"), require_class=False
    ).where(F.col("reason").isNull())
    path = fresh_path(spark, "scored-connections")
    score_records(encoded, model, threshold).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# Reference SQL (DuckDB) for the exact root split: cumulative counts per slot in value
# order, midpoints to the next distinct value, and the largest gain.
TREE_ROOT_SPLIT_SQL = PARSED_LINES_SQL + """
, per AS (
  SELECT slot, value, count(*) AS n, count(*) FILTER (WHERE label = 0) AS a FROM cells GROUP BY slot, value
), cum AS (
  SELECT *, sum(n) OVER w AS nl, sum(a) OVER w AS al, lead(value) OVER w AS nxt,
         sum(n) OVER (PARTITION BY slot) AS nn, sum(a) OVER (PARTITION BY slot) AS aa
  FROM per WINDOW w AS (PARTITION BY slot ORDER BY value)
), g AS (
  SELECT slot, (value + nxt) / 2 AS threshold,
         (2.0 * aa * (nn - aa) / nn - 2.0 * al * (nl - al) / nl - 2.0 * (aa - al) * ((nn - nl) - (aa - al)) / (nn - nl)) AS d,
         nn, nl::BIGINT AS left_rows, (nn - nl)::BIGINT AS right_rows, al::BIGINT AS left_anomalies,
         (aa - al)::BIGINT AS right_anomalies
  FROM cum WHERE nxt IS NOT NULL
)
SELECT slot, threshold, d / nn AS gain, left_rows, right_rows, left_anomalies, right_anomalies
FROM g WHERE d > 0 ORDER BY d DESC, slot, threshold LIMIT 1
"""
