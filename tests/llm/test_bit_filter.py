"""Rows that a bit filter rules out need no join, and texts that stand alone do not move."""

import re

from pyspark.sql import functions as F

from anomalab.llm import near_duplicates
from anomalab.llm.bit_filter import may_be_in


def test_every_key_passes_and_few_others_do(spark):
    rows = spark.range(20_000).select(F.col("id").cast("string").alias("key"))
    keys = rows.where("key % 100 = 0").union(spark.createDataFrame([(None,)], "key string"))
    passed = {r["key"] for r in rows.where(may_be_in(keys, "key")).collect()}
    assert {str(k) for k in range(0, 20_000, 100)} <= passed and len(passed) < 220
    assert rows.where(may_be_in(keys.limit(0), "key")).isEmpty()


def test_texts_that_stand_alone_do_not_move(spark):
    """Where nothing is small enough to broadcast, only texts with a copy are shuffled."""
    # Made-up texts of random-looking words, the last of them a copy of the first.
    text = F.concat_ws(" ", F.transform(F.sequence(F.lit(1), F.lit(30)), lambda k: F.md5(F.concat_ws(":", F.col("id") % 199, k))))
    docs = spark.range(200).select(F.col("id").alias("doc_id"), text.alias("text")).localCheckpoint()
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = near_duplicates.drop_near_duplicates(docs)
        assert sorted(r["doc_id"] for r in kept.collect()) == list(range(199))
        plan = kept._jdf.queryExecution().executedPlan()
        moved = _shuffled_rows(plan, "text#")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert 0 < moved < 10


def _shuffled_rows(plan, column: str) -> int:
    """Rows written by the shuffles of a finished plan that carry this column."""
    name = plan.nodeName()
    if name == "AdaptiveSparkPlan":
        return _shuffled_rows(plan.executedPlan(), column)
    if re.match("(Shuffle|Broadcast|Result|Table).*QueryStage", name):
        return _shuffled_rows(plan.plan(), column)
    children = plan.children()
    own = 0
    if name == "Exchange" and column in plan.output().mkString(","):
        own = plan.metrics().apply("shuffleRecordsWritten").value()
    return own + sum(_shuffled_rows(children.apply(k), column) for k in range(children.size()))
