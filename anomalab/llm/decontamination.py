"""Finding benchmark passages in training texts, with a few words replaced or not.

Every window of ten words is hashed several times, each time ignoring two of its five word
pairs, so two windows that differ in up to two words share at least one hash.  Hashes of
training windows meet the benchmark's in a join, and each meeting is verified word by word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anomalab.llm.bit_filter import bit_filter, held
from anomalab.llm.words import NOT_ALPHANUMERIC, mix, pieces, words
from anomalab.sources.tables import read_table

WINDOW = 10
SHORTEST_ITEM = 5
MOST_REPLACED = 2

_FACTORS = mix(np.arange(1, WINDOW + 1, dtype=np.uint64)) | np.uint64(1)
_MASKS = list(combinations(range(WINDOW // 2), 2))
_SALTS = mix(np.arange(100, 100 + len(_MASKS), dtype=np.uint64))
_SEED_TYPE = "key long, window array<long>"


def _seeds(hashes: np.ndarray, lengths: Iterable[int]) -> Iterator[tuple[int, np.ndarray]]:
    """Keys of all windows by start position, once per mask and per length of short item.
    A key is a sum of word hashes times a factor for their place."""
    for length in lengths:
        count = len(hashes) - length + 1
        if count <= 0:
            continue
        pairs = [
            sum(hashes[k : k + count] * _FACTORS[k] for k in range(at, min(at + 2, length)))
            for at in range(0, length, 2)
        ]
        whole = sum(pairs) + mix(np.array([length], np.uint64))
        if length < WINDOW:
            yield length, whole
        else:
            for number, (a, b) in enumerate(_MASKS):
                yield length, whole - pairs[a] - pairs[b] + _SALTS[number]


def _rows(ids: pa.Array, found, texts_words, length_of_text) -> Iterator[pa.RecordBatch]:
    """A record batch for each set of keys: id, word position, key and the window's words."""
    hashes, first = texts_words.hashes, texts_words.first
    for length, keys, at in found:
        text = np.searchsorted(first, at, "right") - 1
        inside = at + length <= first[text + 1]
        if length < WINDOW and length_of_text:
            inside &= first[text + 1] - first[text] == length
        at, text = at[inside], text[inside]
        if len(at):
            window = hashes[at[:, None] + np.arange(length)].astype(np.int64).ravel()
            offsets = pa.array(np.arange(0, len(window) + 1, length, dtype=np.int32))
            columns = [ids.take(pa.array(text)), pa.array(at - first[text]), pa.array(keys[inside].astype(np.int64))]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.ListArray.from_arrays(offsets, pa.array(window))], ["id", "at", "key", "window"]
            )


def _benchmark_seeds(benchmark: DataFrame, item_id: str, text: str) -> DataFrame:
    """All windows of all items with their keys."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            w = words(piece.column("text"), NOT_ALPHANUMERIC)
            all_keys = ((n, keys, np.arange(len(keys))) for n, keys in _seeds(w.hashes, range(SHORTEST_ITEM, WINDOW + 1)))
            yield from _rows(piece.column("id"), all_keys, w, True)

    items = benchmark.select(F.col(item_id).alias("id"), F.col(text).alias("text"))
    id_type = benchmark.schema[item_id].dataType.simpleString()
    return items.mapInArrow(make, f"id {id_type}, at long, {_SEED_TYPE}")


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Pairs of documents and benchmark items that share a passage.

    A passage is a window of ten words of which at least eight agree in place, or the whole
    of an item with five to nine words.  Case and punctuation don't count.  Shorter items,
    and null or empty texts, match nothing.  Items with a window in common are all reported.
    Returns ``doc_id``, ``item_id``, ``first_word`` and ``last_word`` of the overlap in the
    document, and ``n_windows`` that agree.
    """
    seeds = _benchmark_seeds(benchmark, item_id, item_text)
    holders = seeds.select(F.col("id").alias("item_id"), F.col("window").alias("item_window")).distinct()
    return (
        _matched_windows(docs, seeds.select("key", "window").distinct(), doc_id, text)
        .join(holders, "item_window")
        .groupBy("doc_id", "item_id")
        .agg(F.min("at").alias("first_word"), F.max("last").alias("last_word"), F.count_distinct("at").alias("n_windows"))
    )


def _matched_windows(docs: DataFrame, seeds: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """First and last word of every window of a document that agrees with a benchmark window,
    and that window, from the benchmark's distinct windows with their keys."""
    spark = docs.sparkSession
    bits = spark.sparkContext.broadcast(bit_filter(seeds))
    short = [r[0] for r in seeds.select(F.size("window").alias("n")).distinct().collect() if r[0] < WINDOW]
    lengths = [*short, WINDOW]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, most=1_000_000):
            w = words(piece.column("text"), NOT_ALPHANUMERIC)
            found = []
            for length, keys in _seeds(w.hashes, lengths):
                at = np.flatnonzero(held(bits.value, keys))
                found.append((length, keys[at], at))
            yield from _rows(piece.column("id"), found, w, False)

    id_type = docs.schema[doc_id].dataType.simpleString()
    hits = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).mapInArrow(
        search, f"id {id_type}, at long, {_SEED_TYPE}"
    )
    items = seeds.select("key", F.col("window").alias("item_window"))
    agree = F.size(F.filter(F.zip_with("window", "item_window", lambda a, b: a == b), lambda same: same))
    needed = F.when(F.size("window") < WINDOW, F.size("window")).otherwise(WINDOW - MOST_REPLACED)
    return (
        hits.join(items, "key")
        .where((F.size("window") == F.size("item_window")) & (agree >= needed))
        .select(F.col("id").alias("doc_id"), "at", (F.col("at") + F.size("window") - 1).alias("last"), "item_window")
        .distinct()
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that share no passage with the benchmark, with all their columns.  Rows with
    one ``doc_id`` are judged together."""
    seeds = _benchmark_seeds(benchmark, "item_id", "text").select("key", "window").distinct()
    leaked = _matched_windows(docs, seeds).select(F.col("doc_id").alias("_leaked")).distinct()
    return docs.join(leaked, docs["doc_id"].eqNullSafe(leaked["_leaked"]), "left_anti")


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the items it comes from."""
    return find_overlaps(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
