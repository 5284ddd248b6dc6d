"""Writing a corpus as token ids in compressed, checksummed files, and reading it back.

A token file is a Parquet table of segments in document order.  A segment holds whole
documents: their ids and lengths, and all their token ids coded by ``range_coder`` in blocks
that can be decoded one by one.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anomalab.llm import range_coder
from anomalab.llm.text_encoder import TextEncoder
from anomalab.llm.words import pieces
from anomalab.operators.ordered import running_totals
from anomalab.session import fresh_path, write_and_read
from anomalab.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
SEGMENT_IDS = 1_000_000

_SEGMENTS = (
    "part int, number int, doc_ids array<{id}>, n_tokens array<long>, frequencies binary, "
    "coded binary, block_bytes array<long>, block_crc32 array<long>"
)


def load_tokenizer(path: str):
    """The tokenizer in a file, as the file sets it up."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks share the cores already
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str) -> DataFrame:
    """Encode the ``text`` of every row and write all ids in ascending ``doc_id`` order.

    Null and empty texts have the end id alone; a null ``doc_id`` comes first.  Returns the
    written table.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number = TextEncoder(load_tokenizer(tokenizer_file)), 0
        held: list[tuple] = []

        def segment() -> pa.RecordBatch:
            ids = np.concatenate([ids for _, ids, _ in held])
            doc_ids = pa.concat_arrays([doc_ids for doc_ids, _, _ in held])
            lengths = np.concatenate([lengths for _, _, lengths in held])
            table, coded, sizes, sums = range_coder.encode(ids)
            listed = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
            return pa.RecordBatch.from_arrays(
                [
                    part, pa.array([number], pa.int32()), listed(doc_ids), listed(pa.array(lengths, pa.int64())),
                    pa.array([table]), pa.array([coded]), listed(pa.array(sizes, pa.int64())), listed(pa.array(sums, pa.int64())),
                ],
                ["part", "number", "doc_ids", "n_tokens", "frequencies", "coded", "block_bytes", "block_crc32"],
            )

        for piece in pieces(batches, most=500_000):
            part = piece.column("part")[:1]
            texts = [text or "" for text in piece.column("text").to_pylist()]
            ids, ends = encoder.encode(texts)
            held.append((piece.column("doc_id"), np.insert(ids, ends, END_ID), np.diff(ends, prepend=0) + 1))
            if sum(len(ids) for _, ids, _ in held) >= SEGMENT_IDS:
                yield segment()
                held, number = [], number + 1
        if held:
            yield segment()

    placed = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    schema = _SEGMENTS.format(id=docs.schema["doc_id"].dataType.simpleString())
    return write_and_read(placed.select("doc_id", "text", F.spark_partition_id().alias("part")).mapInArrow(encode, schema), path)


def read_token_index(segments: DataFrame) -> DataFrame:
    """Decode all segments of a token table, check every block, and return per document its
    ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                value = lambda name: batch.column(name)[at].as_py()
                lengths = batch.column("n_tokens")[at].values.to_numpy()
                ids = range_coder.decode(value("frequencies"), value("coded"), value("block_bytes"), value("block_crc32"), int(lengths.sum()))
                ends = np.cumsum(lengths)
                data = memoryview(ids.astype("<u4").tobytes())
                sums = [zlib.crc32(data[4 * (end - n) : 4 * end]) for end, n in zip(ends.tolist(), lengths.tolist())]
                key = pa.repeat(batch.column("segment")[at], len(lengths))
                yield pa.RecordBatch.from_arrays(
                    [key, batch.column("doc_ids")[at].values, pa.array(ends - lengths), pa.array(lengths), pa.array(sums, pa.int64())],
                    ["segment", "doc_id", "inside", "n_tokens", "ids_crc32"],
                )

    keyed = segments.withColumn("segment", F.shiftleft(F.col("part").cast("long"), 32) + F.col("number"))
    totals = keyed.select("segment", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    starts = running_totals(totals, [], "segment", ["n"]).select("segment", (F.col("cum_n") - F.col("n")).alias("_start"))
    id_type = segments.schema["doc_ids"].dataType.elementType.simpleString()
    schema = f"segment long, doc_id {id_type}, inside long, n_tokens long, ids_crc32 long"
    return keyed.mapInArrow(decode, schema).join(starts, "segment").select(
        "doc_id", (F.col("_start") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32"
    )


def tokenize(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write token files for ``docs`` in the shared folder and return the index read from them.
    ``tokenizer_dir`` defaults to the environment's TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    path = fresh_path(docs.sparkSession, "token-files")
    return read_token_index(write_token_files(docs, os.path.join(folder, TOKENIZER_FILE), path))


def token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document in token files of the whole corpus."""
    return tokenize(read_table(spark, data_dir, "documents"))
