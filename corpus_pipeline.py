"""From raw documents to token files, in stages that each read what the one before wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anomalab.llm import decontamination, language_id, mixing, near_duplicates, token_files
from anomalab.session import fresh_path, write_and_read
from anomalab.sources.tables import read_table


def in_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those whose language is ambiguous, judged by a model
    of the labelled documents."""
    # Under one name, the documents' own columns are safe from those that a prediction adds.
    rows = docs.select(F.struct("*").alias("_document"))
    found = language_id.predict(rows, language_id.fit(docs), text="_document.text")
    return found.where((found["lang_pred"] != language_id.UNKNOWN) & ~found["ambiguous"]).select("_document.*")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontamination.decontaminate(docs, read_table(spark, data_dir, "benchmark"))


def mixed_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or sample documents until each source has its share of the words."""
    return mixing.mix(docs)


def as_token_files(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write all documents as token files and return the index read back from them."""
    return token_files.tokenize(docs)


STAGES = [
    ("language identification", in_known_languages),
    ("near-duplicate removal", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_passages),
    ("source mixing", mixed_to_weights),
    ("token files", as_token_files),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder.  Each stage's result is written
    under the session's shared folder and read again by the next; returns the last one."""
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_and_read(stage(spark, docs, data_dir), fresh_path(spark, f"corpus-stage-{number}"))
    return docs
