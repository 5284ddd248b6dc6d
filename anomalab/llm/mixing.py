"""Mixing document sources to target weights.

Each source gets a share of the word budget by weight, at most twice its own size.  A source
whose target reaches its size is taken whole first; what is left is filled by weighted
sampling without replacement: documents get exponential keys divided by their quality
weight, and the smallest keys are taken until the words reach the target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from anomalab.operators.ordered import join_on_keys, running_totals
from anomalab.session import fresh_path, materialize, write_and_read
from anomalab.sources.tables import read_table

WORD = r"[^ \t-\r]+"
WEIGHTS = (5, 2, 1)
BUDGET_SHARE = 1.5
MOST_EPOCHS = 2


def text_quality(text: Column) -> Column:
    """Weight of a text from 0.1 to 1: the more of it is symbols of markup, the lower."""
    plain = F.length(F.translate(text, "#*$%&|<>{}", ""))
    return F.coalesce(F.greatest(F.lit(0.1), 1 - 5 * (1 - F.try_divide(plain, F.length(text)))), F.lit(1.0))


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = BUDGET_SHARE) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``source_size``.

    Sources in code-point order, null last, take ``weights`` in turn.  Targets are the
    weights times one level, cut at twice the source's size; the level is the one at which
    they add up to the budget, which is where resharing the excess by weight ends.
    """
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    weighed = sizes.withColumns({"_weight": weight, "_budget": share * F.sum("source_size").over(everything)})
    limited = weighed.withColumn("_limit", MOST_EPOCHS * F.col("source_size"))
    # In order of limit per weight, a source is cut if the level would be above its limit
    # with all sources before it cut.
    order = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").asc_nulls_last())
    cut_before = F.coalesce(F.sum("_limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weight_left = F.sum("_weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = limited.withColumn("_level", (F.col("_budget") - cut_before) / weight_left)
    free = F.when(F.col("_level") * F.col("_weight") <= F.col("_limit"), F.struct(F.col("_limit") / F.col("_weight"), "_level"))
    level = F.min(free).over(everything)["_level"]
    target = F.least(F.col("_limit").cast("double"), F.coalesce(level * F.col("_weight"), F.col("_limit").cast("double")))
    return levels.select("source", "source_size", target.alias("target"))


PLANNED = ("size", "source_size", "target", "copies")


def plan_mix(docs: DataFrame, **options) -> DataFrame:
    """Add to every document ``size`` (its words), its source's ``source_size`` and ``target``,
    and ``copies``, how often the mix takes it; input columns of these names are replaced.
    Options are those of :func:`mix`.
    """
    own = [c for c in docs.columns if c not in PLANNED]
    return _planned(docs, **options).select(*own, *[F.col(f"_{name}").alias(name) for name in PLANNED])


def _planned(
    docs: DataFrame,
    quality: Column | None = None,
    weights: Sequence[float] = WEIGHTS,
    share: float = BUDGET_SHARE,
    seed: int = 17,
) -> DataFrame:
    """Add the planned columns, each with an underscore before its name.

    Needs ``doc_id``, ``text`` and ``source``.  Null texts have size 0; a null source is a
    source.  The document on which a source's words pass the target is taken if that brings
    them nearer.  Keys depend on ``doc_id`` and ``seed`` alone, so reruns agree, and rows with
    one id are taken together.
    """
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + 0.5) / F.lit(float(1 << 52))
    weight = text_quality(F.col("text")) if quality is None else quality
    keyed = docs.select(
        *docs.columns,
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("_size"),
        (-F.log(uniform) / weight).alias("_key"),
    )
    sizes = materialize(keyed.groupBy("source", "_key").agg(F.sum("_size").alias("_words")))
    targets = source_targets(sizes.groupBy("source").agg(F.sum("_words").alias("source_size")), weights, share)
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size") + 1e-9), F.lit(0))
    targets = materialize(
        targets.withColumn("_epochs", epochs).withColumn("_rest", F.col("target") - F.col("_epochs") * F.col("source_size"))
    )
    ordered = running_totals(sizes, ["source"], "_key", ["_words"])
    middle = F.col("cum__words") - F.col("_words") / 2
    last = (
        join_on_keys(ordered, targets.select("source", "_rest"), ["source"])
        .where((F.col("_rest") > 0) & (middle <= F.col("_rest")))
        .groupBy("source")
        .agg(F.max("_key").alias("_last"))
    )
    # Read back from a written table, whose size Spark knows: documents then need no shuffle.
    by_source = write_and_read(
        join_on_keys(targets, last, ["source"], "left").select(
            "source", "_epochs", "_last", F.col("source_size").alias("_source_size"), F.col("target").alias("_target")
        ),
        fresh_path(docs.sparkSession, "source-targets"),
    )
    copies = F.col("_epochs") + F.coalesce((F.col("_key") <= F.col("_last")).cast("int"), F.lit(0))
    return join_on_keys(keyed, by_source, ["source"]).withColumn("_copies", copies.cast("int"))


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: every document as often as its source's target asks for, with its own
    columns.

    ``quality`` is the weight of a document (by default ``text_quality``), ``weights`` those of
    the sources in turn, ``share`` the words of the mix as a share of all, ``seed`` that of the
    keys documents are drawn by.
    """
    planned = _planned(docs, **options).where("_copies > 0")
    return planned.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*docs.columns)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document, beside its source's size and target."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    planned = plan_mix(docs)
    return planned.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source"
    )
