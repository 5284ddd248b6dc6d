"""Language identification with error-correcting output codes.

Every language has a codeword.  One binary classifier per bit, linear in hashed three-byte
sequences, tells languages with that bit from those without; the language whose codeword
loses least against all answers wins.  Wrong bits are outvoted by the others, and two
codewords with nearly the same loss mark a text as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anomalab.llm.words import pieces, text_bytes
from anomalab.sources.tables import read_table

FEATURE_BITS = 14
SMOOTHING = 1e-5
UNKNOWN = "und"
#: A text is ambiguous if the second-best codeword's loss is within this part of the best's.
AMBIGUOUS_BELOW = 0.505


class LanguageModel(NamedTuple):
    """``codes`` has a row of +1 and -1 per language; ``weights`` a column per bit."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed three-byte sequences of all texts, A-Z as lower case, and where each text starts
    among them.  Each text is read with a blank before and after it."""
    data, offsets = text_bytes(texts)
    count = len(offsets) - 1
    padded = np.full(len(data) + 2 * count, 32, np.uint32)
    first = offsets + 2 * np.arange(count + 1)
    places = np.ones(len(padded), bool)
    places[first[:-1]] = places[first[1:] - 1] = False
    padded[places] = data
    padded[(padded > 64) & (padded < 91)] += 32
    triples = padded[:-2] | padded[1:-1] << np.uint32(8) | padded[2:] << np.uint32(16) if len(padded) > 2 else padded[:0]
    hashed = triples * np.uint32(2654435761) >> np.uint32(32 - FEATURE_BITS)
    return np.concatenate([hashed, np.zeros(min(2, len(padded)), np.uint32)]), first


def codewords(languages: int, seed: int = 0) -> np.ndarray:
    """Balanced codes, the best of some drawn at random: those whose two nearest rows differ most."""
    bits = 8 * max(1, int(np.ceil(np.log2(max(languages, 2)))))
    draw = np.random.default_rng(seed)
    drawn = [np.argsort(draw.random((bits, languages)), axis=1).T for _ in range(200 if languages > 1 else 1)]
    codes = [np.where(order < (languages + 1) // 2, 1, -1) for order in drawn]
    nearest = lambda c: (bits - (c @ c.T - 2 * bits * np.eye(languages)).max()) if languages > 1 else 0
    return max(codes, key=nearest)


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn from all rows with a label.  Tasks count byte sequences per language; the sums
    have a fixed size per language, whatever the number of rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for piece in pieces(batches):
            features, first = _features(piece.column("text"))
            coded = piece.column("lang").dictionary_encode()
            of_feature = np.repeat(coded.indices.to_numpy(), np.diff(first))
            for number, name in enumerate(coded.dictionary.to_pylist()):
                counts = np.bincount(features[: len(of_feature)][of_feature == number], minlength=1 << FEATURE_BITS)
                totals[name] = totals.get(name, 0) + counts
        for name, counts in totals.items():
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(pa.scalar(name), len(seen)), pa.array(seen), pa.array(counts[seen])], ["lang", "feature", "n"]
            )

    rows = labelled.select(F.col(text).alias("text"), F.col(lang).cast("string").alias("lang")).dropna()
    sums = rows.mapInArrow(count, "lang string, feature long, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n"))
    table = sums.toArrow()
    languages = sorted(set(table["lang"].to_pylist()))
    shares = np.zeros((len(languages), 1 << FEATURE_BITS))
    of_row = [languages.index(x) for x in table["lang"].to_pylist()]
    shares[of_row, table["feature"].to_numpy()] = table["n"].to_numpy()
    shares /= np.maximum(shares.sum(axis=1, keepdims=True), 1)
    codes = codewords(len(languages))
    mean = lambda with_bit: with_bit.T @ shares / np.maximum(with_bit.sum(axis=0), 1)[:, None]
    weights = np.log(mean(codes > 0) + SMOOTHING) - np.log(mean(codes < 0) + SMOOTHING)
    return LanguageModel(languages, codes, weights.T.astype(np.float32))


def predict(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1; at 0.5 two languages fit alike) and ``ambiguous``
    to every row, replacing columns of these names.

    A null text and one without a letter get ``und`` and score 0; so does every text if the
    model has no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def decode(texts: pa.Array) -> pa.Array:
        languages, codes, weights = shared.value
        best_names, scores = [], []
        for piece in pieces([pa.RecordBatch.from_arrays([texts], ["text"])], most=500_000):
            features, first = _features(piece.column("text"))
            sums = np.add.reduceat(weights[features], first[:-1], axis=0)
            answers = sums / np.diff(first)[:, None]
            losses = np.exp(-answers[:, None, :] * codes[None]).sum(axis=2)
            order = np.argsort(losses, axis=1, kind="stable")
            least = np.take_along_axis(losses, order[:, :2], axis=1)
            best_names += [languages[k] for k in order[:, 0]]
            scores.append(least[:, -1] / least.sum(axis=1))
        names = pa.array(best_names, pa.string())
        return pa.StructArray.from_arrays([names, pa.array(np.concatenate([*scores, []]))], ["lang_pred", "score"])

    own = [c for c in docs.columns if c not in ("lang_pred", "score", "ambiguous")]
    readable = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)) & F.lit(bool(model.languages))
    found = decode(F.col(text)) if model.languages else F.lit(None).cast("struct<lang_pred: string, score: double>")
    scored = docs.select(*own, readable.alias("_readable"), found.alias("_found"))
    score = F.when(F.col("_readable"), F.col("_found.score")).otherwise(0.0)
    return scored.select(
        *own,
        F.when(F.col("_readable"), F.col("_found.lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        score.alias("score"),
        (score < AMBIGUOUS_BELOW).alias("ambiguous"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, from a model that has not seen the held-out quarter."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = fit(docs.where(~held_out))
    return predict(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")
