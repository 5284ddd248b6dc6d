"""The stages from raw documents to token files, on documents made up for this test."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(11)
    vocabulary = {"aa": "the cat sat on a mat and ran to town".split(), "bb": "der hund lief über die straße nach haus".split()}
    made_up = lambda lang, n: " ".join(rng.choice(vocabulary[lang]) + rng.choice("xyz") * rng.randint(0, 2) for _ in range(n))
    passage = made_up("aa", 40)
    texts = [(made_up(lang, 80), lang) for lang in ("aa", "bb") for _ in range(30)]
    texts += [texts[0], (texts[0][0] + " end", "aa"), (None, None), ("", None), ("12 34", "aa"), (passage + " " + made_up("aa", 30), "aa")]
    rows = [(i, text, lang, f"s{i % 3}" if i % 4 else None, len(text or "")) for i, (text, lang) in enumerate(texts)]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_takes_effect_and_keeps_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("score", F.lit("own")).withColumn("size", F.lit("own"))
    ids, columns = [set(range(66))], docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == columns
        assert {(r["score"], r["size"]) for r in docs.collect()} == {("own", "own")}
        ids.append({r["doc_id"] for r in docs.collect()})
    assert ids[0] - ids[1] == {62, 63, 64}
    assert ids[1] - ids[2] == {60, 61}
    assert ids[2] - ids[3] == {65}
    assert ids[4] <= ids[3] and docs.count() > len(ids[4])


def test_the_whole_pipeline_ends_in_an_index_of_token_files(spark, folder):
    rows = sorted(tuple(r)[:3] for r in corpus_pipeline.run(spark, folder).collect())
    by_start = sorted(rows, key=lambda r: r[1])
    assert by_start[0][1] == 0
    assert all(a[1] + a[2] == b[1] for a, b in zip(by_start, by_start[1:]))


def test_empty_tables(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
