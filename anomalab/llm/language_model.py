"""Scoring texts with a hashed maximum-entropy language model.

The softmax over words is factored: first the class of the next word, given features of the
words before it, then the word within its class, by its frequency alone.  Class weights are
trained by gradients that tasks sum over the training texts; word frequencies are exact counts
of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from anomalab.llm.components import whole_groups
from anomalab.llm.words import mix, pieces, words
from anomalab.operators.ordered import join_on_keys
from anomalab.session import fresh_path, materialize, write_and_read
from anomalab.sources.tables import read_table

CLASSES = 32
FEATURE_BITS = 15
UPDATES = 4
RATE, SMOOTHING = 0.5, 2.0
_CLASS_MASK = np.uint64(CLASSES - 1)
_SLICES = 32
_CHUNK_BYTES, _CHUNK_TEXTS = 4_000_000, 60_000


class ClassModel(NamedTuple):
    """Weights by hashed feature and class, and a bias by class."""

    weights: np.ndarray
    bias: np.ndarray


def text_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts with an end token (0) after each, and where each text starts.
    The lowest bits of a hash are the word's class, made of its last two bytes."""
    found = words(texts)
    last = found.data[found.ends - 1].astype(np.uint64)
    previous = np.where(found.ends - found.starts > 1, found.data[np.maximum(found.ends - 2, 0)], 0).astype(np.uint64)
    classes = mix(last << np.uint64(8) | previous) % np.uint64(CLASSES - 1) + np.uint64(1)
    ids = np.insert(found.hashes & ~_CLASS_MASK | classes, found.first[1:], 0)
    return ids, found.first + np.arange(len(found.first))


def _features(ids: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """For each token the hashed features: the word before it, the one before that (a skip
    feature), and the classes of both.  Texts start as if after an end token."""
    before = np.concatenate([[np.uint64(0)], ids[:-1]])
    second = np.concatenate([[np.uint64(0)], before[:-1]])
    second[offsets[:-1]] = 0
    both = (before & _CLASS_MASK) * np.uint64(CLASSES) + (second & _CLASS_MASK)
    shift = np.uint64(64 - FEATURE_BITS)
    return [(mix(x + np.uint64(salt)) >> shift).astype(np.uint16) for salt, x in enumerate((before, second, both), 1)]


def _class_chances(model: ClassModel, features: list[np.ndarray]) -> np.ndarray:
    scores = sum((model.weights[f] for f in features), model.bias)
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    return scores / scores.sum(axis=1, keepdims=True)


def _sum_gradients(texts: DataFrame, model: ClassModel) -> np.ndarray:
    """Observed and expected counts of each feature and class over all texts.  Tasks send their
    sums in slices, so what is added up in one place has a fixed size."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def gradient(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, CLASSES << FEATURE_BITS))
        expected = sums[1].reshape(-1, CLASSES)
        for piece in pieces(batches, most=400_000):
            ids, offsets = text_tokens(piece.column("text"))
            classes, features = (ids & _CLASS_MASK).astype(np.int64), _features(ids, offsets)
            chances = _class_chances(shared.value, features)
            for feature in features:
                sums[0] += np.bincount(feature * np.int64(CLASSES) + classes, minlength=sums.shape[1])
                order = np.argsort(feature, kind="stable")
                ordered = feature[order]
                starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
                expected[ordered[starts]] += np.add.reduceat(chances[order], starts, axis=0)
        parts = [part.astype("<f4").tobytes() for part in np.split(sums, _SLICES, axis=1)]
        yield pa.RecordBatch.from_arrays([pa.array(range(_SLICES), pa.int32()), pa.array(parts, pa.binary())], ["slice", "sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, part in zip(batch.column("slice").to_pylist(), batch.column("sums")):
                totals[number] = totals.get(number, 0) + np.frombuffer(part.as_buffer(), "<f4").astype(np.float64)
        columns = [pa.array(totals, pa.int32()), pa.array([x.tobytes() for x in totals.values()], pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["slice", "sums"])

    schema = "slice int, sums binary"
    added = texts.select("text").mapInArrow(gradient, schema).repartition("slice").mapInArrow(add, schema).collect()
    by_slice = {row["slice"]: np.frombuffer(row["sums"]).reshape(2, -1) for row in added}
    empty = np.zeros((2, (CLASSES << FEATURE_BITS) // _SLICES))
    return np.concatenate([by_slice.get(k, empty) for k in range(_SLICES)], axis=1).reshape(2, -1, CLASSES)


def train(texts: DataFrame, class_tokens: np.ndarray, updates: int = UPDATES) -> ClassModel:
    """Fit the class softmax on rows of ``part`` (a hash) and ``text``.  Each update takes the
    gradient over another share of the texts, so that together they cover every one once; steps
    are scaled by the expected counts."""
    bias = np.log(np.maximum(class_tokens, 0.5) / max(class_tokens.sum(), 1)).astype(np.float32)
    model = ClassModel(np.zeros((1 << FEATURE_BITS, CLASSES), np.float32), bias)
    for update in range(updates):
        share = texts.where(F.pmod("part", F.lit(updates)) == update)
        observed, expected = _sum_gradients(share, model)
        step = RATE * np.clip((observed - expected) / (expected + SMOOTHING), -1, 2)
        model = ClassModel(model.weights + step.astype(np.float32), bias)
    return model


def _word_lists(id_type: str, parts: int):
    """Every chunk of texts as lists of its words by part of the hash range, each with the texts
    that have it and how often, beside a row (part -1) on the texts themselves."""
    schema = f"chunk long, part int, trained int, words binary, texts_of binary, texts binary, times binary, ids array<{id_type}>, hashes array<long>, n_tokens array<long>"
    names = [field.split()[0] for field in schema.split(", ")]

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        bounds = np.array([part * (1 << 64) // parts for part in range(parts)], np.uint64)
        for piece in pieces(batches, most=_CHUNK_BYTES):
            for at in range(0, piece.num_rows, _CHUNK_TEXTS):
                rows = piece.slice(at, _CHUNK_TEXTS)
                held_out = rows.column("held_out").to_numpy(zero_copy_only=False)
                rows, trained = rows.take(pa.array(np.argsort(held_out, kind="stable"))), int((~held_out).sum())
                ids, offsets = text_tokens(rows.column("text"))
                n_tokens = np.diff(offsets)
                text = np.repeat(np.arange(rows.num_rows, dtype=np.uint16), n_tokens)
                order = np.argsort(ids, kind="stable")
                ids, text = ids[order], text[order]
                new_word = np.concatenate([[True], ids[1:] != ids[:-1]])
                pair = np.flatnonzero(new_word | np.concatenate([[True], text[1:] != text[:-1]]))
                times = np.diff(np.append(pair, len(ids)))
                first = np.flatnonzero(new_word[pair])
                ends = np.append(first, len(pair))
                kinds, texts_of = ids[pair[first]], np.diff(ends)
                cuts = [*np.searchsorted(kinds, bounds), len(kinds)]
                packed = [[], [], [], [], []]
                for part in range(parts):
                    a, b = cuts[part], cuts[part + 1]
                    if a < b:
                        of_pair = slice(ends[a], ends[b])
                        values = part, kinds[a:b].tobytes(), texts_of[a:b].astype("<u4").tobytes(), text[pair[of_pair]].tobytes(), times[of_pair].astype("<u4").tobytes()
                        for column, value in zip(packed, values):
                            column.append(value)
                count = len(packed[0])
                fixed = [pa.array([chunk] * count), pa.array(packed[0], pa.int32()), pa.array([trained] * count, pa.int32())]
                binary = [pa.array(x, pa.binary()) for x in packed[1:]]
                lists = [pa.list_(rows.column("id").type), pa.list_(pa.int64()), pa.list_(pa.int64())]
                yield pa.RecordBatch.from_arrays([*fixed, *binary, *(pa.nulls(count, t) for t in lists)], names)
                listed = [pa.ListArray.from_arrays(pa.array([0, rows.num_rows], pa.int32()), x) for x in (rows.column("id"), rows.column("text_hash"), pa.array(n_tokens))]
                about = [pa.array([chunk]), pa.array([-1], pa.int32()), pa.array([trained], pa.int32())]
                yield pa.RecordBatch.from_arrays([*about, *(pa.nulls(1, pa.binary()) for _ in range(4)), *listed], names)
                chunk += 1

    return make, schema


_ANSWERS = "chunk long, texts binary, logs binary, known binary, class int, tokens long, kinds long"


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the words of one part of the hash range over all chunks, and answer each chunk with
    sums over its texts: of log10(count + 0.5), and of tokens whose word has a count."""
    names = [field.split()[0] for field in _ANSWERS.split(", ")]
    for rows, starts in whole_groups(batches, "part"):
        for start, end in zip(starts[:-1], starts[1:]):
            group = rows.slice(start, end - start)
            joined = lambda name, kind: [np.frombuffer(x.as_buffer(), kind) for x in group.column(name)]
            kinds, texts_of, texts, times = joined("words", "<u8"), joined("texts_of", "<u4"), joined("texts", "<u2"), joined("times", "<u4")
            trained = group.column("trained").to_pylist()
            distinct, word = np.unique(np.concatenate(kinds), return_inverse=True)
            of_pair = np.repeat(word, np.concatenate(texts_of))
            learned = np.concatenate([t * (x < n) for t, x, n in zip(times, texts, trained)])
            counts = np.bincount(of_pair, learned, len(distinct))
            logs, known, at = np.log10(counts + 0.5)[of_pair], (counts > 0)[of_pair], 0
            out = [[], [], []]
            for text, time in zip(texts, times):
                present, place = np.unique(text, return_inverse=True)
                here = slice(at, at + len(text))
                out[0].append(present.tobytes())
                out[1].append(np.bincount(place, time * logs[here]).tobytes())
                out[2].append(np.bincount(place, time * known[here]).tobytes())
                at += len(text)
            none = pa.nulls(len(texts), pa.int64())
            columns = [group.column("chunk"), *(pa.array(x, pa.binary()) for x in out), none.cast(pa.int32()), none, none]
            yield pa.RecordBatch.from_arrays(columns, names)
            classes = (distinct & _CLASS_MASK).astype(np.int64)
            totals = [np.bincount(classes, x, CLASSES).astype(np.int64) for x in (counts, counts > 0)]
            empty = pa.nulls(CLASSES, pa.binary())
            columns = [pa.nulls(CLASSES, pa.int64()), empty, empty, empty, pa.array(range(CLASSES), pa.int32()), *map(pa.array, totals)]
            yield pa.RecordBatch.from_arrays(columns, names)


def _add_answers(id_type: str):
    """The answers of all parts to a chunk, added up by text."""
    schema = f"id {id_type}, text_hash long, n_tokens long, n_known long, logs double"

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, starts in whole_groups(batches, "chunk"):
            for start, end in zip(starts[:-1], starts[1:]):
                group = rows.slice(start, end - start)
                about = int(np.flatnonzero(group.column("ids").is_valid().to_numpy(zero_copy_only=False))[0])
                ids, hashes, n_tokens = (group.column(name)[about].values for name in ("ids", "hashes", "n_tokens"))
                logs, known = np.zeros(len(ids)), np.zeros(len(ids))
                for texts, log, some in zip(group.column("texts"), group.column("logs"), group.column("known")):
                    if texts.is_valid:
                        at = np.frombuffer(texts.as_buffer(), "<u2")
                        logs[at] += np.frombuffer(log.as_buffer())
                        known[at] += np.frombuffer(some.as_buffer())
                columns = [ids, hashes, n_tokens, pa.array(known.astype(np.int64)), pa.array(logs)]
                yield pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in schema.split(", ")])

    return add, schema


def _class_scores(texts: DataFrame, model: ClassModel, class_sizes: np.ndarray, id_type: str) -> DataFrame:
    """Sum over each text's tokens of log10 of the class's chance over the class's size."""
    shared = texts.sparkSession.sparkContext.broadcast((model, np.log10(class_sizes)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, sizes = shared.value
        for piece in pieces(batches, most=400_000):
            ids, offsets = text_tokens(piece.column("text"))
            classes = (ids & _CLASS_MASK).astype(np.int64)
            chances = _class_chances(model, _features(ids, offsets))[np.arange(len(ids)), classes]
            sums = np.add.reduceat(np.log10(np.maximum(chances, 1e-30), dtype=np.float64) - sizes[classes], offsets[:-1])
            names = ["id", "text_hash", "held_out"]
            yield pa.RecordBatch.from_arrays([*piece.select(names).columns, pa.array(sums)], [*names, "class_score"])

    return texts.mapInArrow(score, f"id {id_type}, text_hash long, held_out boolean, class_score double")


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score the ``text`` of every row with a model of the rows that are not ``held_out``.

    Words are split at ASCII white space, with A-Z in lower case, and each text ends with an end
    token.  Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens that occur in
    training texts), ``train_tokens``, ``base_score`` (log10 probability by smoothed word
    counts) and ``score`` (by the model).  A null text is empty; a null ``held_out`` is false.
    """
    spark = docs.sparkSession
    id_type = docs.schema["doc_id"].dataType.simpleString()
    own = F.coalesce(held_out, F.lit(False))
    texts = docs.select(F.col("doc_id").alias("id"), "text", F.xxhash64("text").alias("text_hash"), own.alias("held_out"))
    make, lists = _word_lists(id_type, int(spark.conf.get("spark.sql.shuffle.partitions")))
    chunks = write_and_read(texts.mapInArrow(make, lists), fresh_path(spark, "word-lists"))
    asked = chunks.where("part >= 0").drop("ids", "hashes", "n_tokens").repartition("part").sortWithinPartitions("part")
    answers = materialize(asked.mapInArrow(_count_words, _ANSWERS))
    sums = answers.where("chunk is null").groupBy("class").agg(F.sum("tokens"), F.sum("kinds"))
    by_class = {row[0]: row[1:] for row in sums.collect()}
    tokens, kinds = np.array([by_class.get(k, (0, 0)) for k in range(CLASSES)], float).T

    about = chunks.where("part < 0").select("chunk", "ids", "hashes", "n_tokens")
    replies = answers.where("chunk is not null").select("chunk", "texts", "logs", "known")
    together = replies.unionByName(about, allowMissingColumns=True).repartition("chunk").sortWithinPartitions("chunk")
    add, counted_schema = _add_answers(id_type)
    counted = together.mapInArrow(add, counted_schema).dropDuplicates(["id", "text_hash"])

    trained = texts.where(~F.col("held_out")).select(F.xxhash64(F.lit(1), "text_hash").alias("part"), "text")
    model = train(trained, tokens)
    scores = _class_scores(texts, model, tokens + 0.5 * (kinds + 1), id_type)
    total = float(tokens.sum() + 0.5 * (kinds.sum() + 1))
    return join_on_keys(scores, counted, ["id", "text_hash"]).select(
        F.col("id").alias("doc_id"),
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(int(tokens.sum())).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * F.log10(F.lit(total))).alias("base_score"),
        (F.col("logs") + F.col("class_score")).alias("score"),
    )


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document, from a model that has not seen the held-out fifth."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1)
