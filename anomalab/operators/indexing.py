"""Label and categorical-feature indexing, on MLlib's indexers.

* Labels are numbered from 0 by descending frequency, ties by label text ascending
  (``StringIndexer`` with ``frequencyDesc``).  The index is not the label: when normal
  records are the majority, label 1.0 gets index 0.0.
* A feature slot with at most ``max_categories`` distinct values is categorical; 0.0, if
  present, gets index 0 and the other values follow in ascending order
  (``VectorIndexer``).  Its fit keeps at most ``max_categories + 1`` values per slot in
  every task, so detection is one pass with bounded state.

Both are fitted once over all rows, before any split, so scoring never meets an unseen
value.  The fitted maps are model-sized and are exposed as small DataFrames.
"""

from __future__ import annotations

from pyspark.ml.feature import (
    IndexToString,
    StringIndexer,
    StringIndexerModel,
    VectorAssembler,
    VectorIndexer,
    VectorIndexerModel,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAX_CATEGORIES = 4


def with_feature_vector(labeled: DataFrame, out_col: str = "features_vec") -> DataFrame:
    """Add the features as an MLlib vector; -0.0 is folded into 0.0 so both count as one value."""
    normalized = F.transform("features", lambda x: x + F.lit(0.0))
    return labeled.withColumn(out_col, array_to_vector(normalized))


def without_zeros(rows: DataFrame, column: str) -> DataFrame:
    """Keep the zeros of a vector column out of it where it is smaller so; the vectors stay equal."""
    smaller = VectorAssembler(inputCols=[column], outputCol="_smaller").transform(rows)
    return smaller.withColumn(column, F.col("_smaller")).drop("_smaller")


def with_label_text(labeled: DataFrame) -> DataFrame:
    return labeled.withColumn("label_text", F.col("label").cast("string"))


def fit_label_indexer(labeled: DataFrame) -> StringIndexerModel:
    return StringIndexer(
        inputCol="label_text", outputCol="indexed_label", stringOrderType="frequencyDesc"
    ).fit(with_label_text(labeled))


def index_labels(labeled: DataFrame) -> DataFrame:
    """One row per distinct label: label, label_text, rows and label_index.  The window
    orders the aggregated labels, not the rows."""
    counts = with_label_text(labeled).groupBy("label", "label_text").agg(F.count(F.lit(1)).alias("rows"))
    order = Window.orderBy(F.desc("rows"), F.asc("label_text"))
    return counts.withColumn("label_index", (F.row_number().over(order) - 1).cast("double"))


def decode_labels(labeled: DataFrame, label_model: StringIndexerModel) -> DataFrame:
    """Index each row's label and decode the index back to label text."""
    indexed = label_model.transform(with_label_text(labeled))
    decoder = IndexToString(inputCol="indexed_label", outputCol="decoded_label", labels=label_model.labels)
    return decoder.transform(indexed).select(
        "line_id", "label", F.col("indexed_label").alias("label_index"), "decoded_label"
    )


def fit_feature_indexer(labeled: DataFrame, max_categories: int = MAX_CATEGORIES) -> VectorIndexerModel:
    return VectorIndexer(
        inputCol="features_vec", outputCol="indexed_vec", maxCategories=max_categories
    ).fit(with_feature_vector(labeled))


def category_maps(spark: SparkSession, model: VectorIndexerModel) -> DataFrame:
    """The fitted category maps as (slot, value, category_index) rows."""
    rows = [
        (int(slot), float(value), int(index))
        for slot, mapping in model.categoryMaps.items()
        for value, index in mapping.items()
    ]
    schema = T.StructType([
        T.StructField("slot", T.IntegerType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("category_index", T.IntegerType()),
    ])
    return spark.createDataFrame(rows, schema)


def index_features(labeled: DataFrame, model: VectorIndexerModel) -> DataFrame:
    """Replace categorical values by their category index; continuous values pass through."""
    indexed = model.transform(with_feature_vector(labeled))
    return indexed.select("line_id", "label", vector_to_array("indexed_vec").alias("indexed_features"))
