"""Classification trees over mixed categorical and continuous features.

The four-stage model is label indexer -> feature indexer -> tree -> label decoder.  The
two indexers arrive already fitted (on all rows, once); the tree is fitted on the
training rows against the indexed label with Gini impurity, 32 bins and depth at most
10.  MLlib grows the tree level by level, building split histograms on the executors.
The tree seed is always passed explicitly, because an unset seed differs between
processes.

:func:`root_split` is an exact search for the best first split over every midpoint of
every slot, written as aggregations and running totals so it scales with the rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, StringIndexerModel, VectorIndexerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from anomalab.operators.indexing import with_feature_vector, with_label_text, without_zeros
from anomalab.operators.ordered import running_totals
from anomalab.session import materialize

MAX_DEPTH = 10
MAX_BINS = 32
TREE_SEED = 159147643


def tree_model(
    label_model: StringIndexerModel,
    feature_model: VectorIndexerModel,
    max_depth: int = MAX_DEPTH,
    max_bins: int = MAX_BINS,
    seed: int = TREE_SEED,
) -> Pipeline:
    """The unfitted four-stage pipeline around two fitted indexers."""
    tree = DecisionTreeClassifier(
        featuresCol="indexed_vec", labelCol="indexed_label", maxDepth=max_depth,
        maxBins=max_bins, impurity="gini", seed=seed,
    )
    decoder = IndexToString(inputCol="prediction", outputCol="predicted_label", labels=label_model.labels)
    return Pipeline(stages=[label_model, feature_model, tree, decoder])


def model_input(labeled: DataFrame) -> DataFrame:
    """Labeled rows with the columns the pipeline reads (label text and feature vector)."""
    return with_feature_vector(with_label_text(labeled))


def indexed_rows(labeled: DataFrame, label_model, feature_model) -> DataFrame:
    """Labeled rows with ``indexed_label`` and ``indexed_vec`` in place of ``features``.  Persisted,
    they spare every tree fitted on them or scoring them the indexing."""
    indexed = feature_model.transform(label_model.transform(without_zeros(model_input(labeled), "features_vec")))
    return indexed.drop("features", "features_vec", "label_text")


def fit_tree_model(train: DataFrame, label_model, feature_model, **params) -> PipelineModel:
    """Fit all four stages on labeled rows or on :func:`indexed_rows`."""
    unfitted = tree_model(label_model, feature_model, **params)
    if "indexed_vec" not in train.columns:
        return unfitted.fit(model_input(train))
    *indexers, classifier, decoder = unfitted.getStages()
    return PipelineModel([*indexers, classifier.fit(train), decoder])


def score_tree_model(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Labeled or indexed rows with indexed_label, prediction (a label index) and predicted_label
    (its text)."""
    indexed = "indexed_vec" in rows.columns
    scored = PipelineModel(model.stages[2:]).transform(rows) if indexed else model.transform(model_input(rows))
    return scored.drop("features_vec", "indexed_vec", "rawPrediction", "probability")


def fitted_tree(model: PipelineModel) -> DecisionTreeClassificationModel:
    return model.stages[2]


def importances(spark: SparkSession, tree: DecisionTreeClassificationModel, width: int) -> DataFrame:
    """(feature_index, importance) for every slot; model-sized."""
    values = tree.featureImportances.toArray().tolist()
    values += [0.0] * (width - len(values))
    schema = T.StructType([T.StructField("feature_index", T.IntegerType()), T.StructField("importance", T.DoubleType())])
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(values[:width])], schema)


def nodes(spark: SparkSession, tree: DecisionTreeClassificationModel, path: str) -> DataFrame:
    """The learned tree as a node table, read back from the saved model's node data.

    Leaves have -1 for gain, children and feature index; a continuous split has
    num_categories -1 and its threshold as the only entry of left_categories_or_threshold.
    """
    tree.write().overwrite().save(path)
    data = spark.read.parquet(f"{path}/data")
    is_leaf = F.col("leftChild") < 0
    return data.select(
        F.col("id").alias("node_id"),
        is_leaf.alias("is_leaf"),
        F.col("prediction"),
        F.col("impurity"),
        F.col("rawCount").alias("rows"),
        F.when(~is_leaf, F.col("gain")).alias("gain"),
        F.when(~is_leaf, F.col("leftChild")).alias("left_child"),
        F.when(~is_leaf, F.col("rightChild")).alias("right_child"),
        F.when(~is_leaf, F.col("split.featureIndex")).alias("feature_index"),
        F.when(~is_leaf & (F.col("split.numCategories") < 0), F.col("split.leftCategoriesOrThreshold")[0]).alias("threshold"),
        F.when(~is_leaf & (F.col("split.numCategories") >= 0), F.col("split.leftCategoriesOrThreshold")).alias("left_categories"),
    )


def depth_profile(node_table: DataFrame, max_depth: int = MAX_DEPTH) -> DataFrame:
    """Nodes, leaves, splits and training rows per depth of a node table (root at depth 0).

    Depths are found by following child links from the root one level at a time, the way
    the tree was grown.  A tree of depth at most ``max_depth`` has at most
    2^(max_depth + 1) - 1 nodes, so the node table is small and each level is a small
    join; the walk stops at the first empty level.
    """
    links = node_table.select("node_id", "is_leaf", "rows", "left_child", "right_child").persist()
    level = links.where(F.col("node_id") == 0).withColumn("depth", F.lit(0)).persist()
    levels = [level]
    try:
        for depth in range(1, max_depth + 1):
            children = level.where(~F.col("is_leaf")).select(
                F.explode(F.array("left_child", "right_child")).alias("node_id")
            )
            level = links.join(children, "node_id").withColumn("depth", F.lit(depth)).persist()
            if level.isEmpty():
                level.unpersist()
                break
            levels.append(level)
        profile = levels[0]
        for other in levels[1:]:
            profile = profile.unionByName(other)
        result = profile.groupBy("depth").agg(
            F.count(F.lit(1)).alias("nodes"),
            F.count_if("is_leaf").alias("leaves"),
            F.count_if(~F.col("is_leaf")).alias("splits"),
            F.sum("rows").alias("rows"),
        )
        # Checkpointed while the levels are still cached, so nothing recomputes the walk.
        return materialize(result)
    finally:
        for frame in levels:
            frame.unpersist()
        links.unpersist()


def root_split(labeled: DataFrame) -> DataFrame:
    """The best single Gini split of all rows over every slot and every midpoint between
    adjacent distinct values (rows with value <= threshold go left).

    Ties go to the smallest slot, then the smallest threshold.  Gains are compared through
    the weighted child impurity, computed from counts only, so equal counts compare equal.
    No row when no split has positive gain.
    """
    per_value = (
        labeled.select(F.posexplode("features").alias("slot", "value"), "label")
        .select(F.col("slot").cast("int").alias("slot"), (F.col("value") + F.lit(0.0)).alias("value"), "label")
        .groupBy("slot", "value")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 0.0).alias("a"))
    )
    cum = running_totals(per_value, ["slot"], "value", ["n", "a"], with_next_key=True)
    cand = cum.withColumnRenamed("tot_n", "n_all").withColumnRenamed("tot_a", "a_all").where(
        F.col("next_key").isNotNull()
    )
    nl, al = F.col("cum_n").cast("double"), F.col("cum_a").cast("double")
    nr, ar = (F.col("n_all") - F.col("cum_n")).cast("double"), (F.col("a_all") - F.col("cum_a")).cast("double")
    n, a = F.col("n_all").cast("double"), F.col("a_all").cast("double")
    # n * Gini(S) = 2 a (n - a) / n; the gain is Gini(all) minus the row-weighted child Gini.
    # try_divide: the last key of a slot has no right side and is filtered out, but the
    # filter and the arithmetic may be evaluated in either order.
    parent = F.try_divide(F.lit(2.0) * a * (n - a), n)
    children = F.try_divide(F.lit(2.0) * al * (nl - al), nl) + F.try_divide(F.lit(2.0) * ar * (nr - ar), nr)
    scored = cand.select(
        "slot",
        ((F.col("value") + F.col("next_key")) / F.lit(2.0)).alias("threshold"),
        F.try_divide(parent - children, n).alias("gain"),
        (parent - children).alias("_drop"),
        F.col("cum_n").alias("left_rows"),
        (F.col("n_all") - F.col("cum_n")).alias("right_rows"),
        F.col("cum_a").alias("left_anomalies"),
        (F.col("a_all") - F.col("cum_a")).alias("right_anomalies"),
    ).where(F.col("_drop") > 0)
    return scored.orderBy(F.desc("_drop"), "slot", "threshold").limit(1).drop("_drop")
