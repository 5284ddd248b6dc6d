"""How far the sources of each language differ in their words, in exact integer arithmetic.

Tasks split texts with Arrow's compute functions and count terms per batch; Spark adds up
these partial counts.  The counts of a language are then dealt into shards of terms, each a
matrix of terms by sources, in which every pair of sources is compared at once.

A term's share in a group (a language's texts from one source, or all of them) is
p = 1 + floor(10^9 (count + 1) / (N + V)), with N the occurrences of all kept terms there and
V the number of kept terms.  Two shares p and q differ by floor((p - q)^2 / q).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from anomalab.llm.words import pieces
from anomalab.session import fresh_path, materialize, write_and_read
from anomalab.sources.tables import read_table

#: Everything in ASCII but letters; all other characters belong to terms.
BETWEEN_TERMS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
LEAST_DOCUMENTS = 3
TOP_TERMS = 200
PARTIAL_ROWS = 500_000
#: Terms times sources in a shard, about.
SHARD_CELLS = 100_000

_COUNTS = "lang string, source string, term string, n long, documents long"


def _count_terms(texts: pa.RecordBatch) -> pa.Table:
    """Occurrences and documents per language, source and term of some texts.  Each group also
    has a row with a null term, which tells that it occurs."""
    lists = pc.split_pattern_regex(pc.ascii_lower(texts.column("text")), pattern=BETWEEN_TERMS)
    terms, of_text = pc.list_flatten(lists), pc.list_parent_indices(lists)
    filled = pc.not_equal(terms, "")
    coded, of_text = terms.filter(filled).dictionary_encode(), of_text.filter(filled)
    per_text = pa.table({"text": of_text, "code": coded.indices}).group_by(["text", "code"]).aggregate([([], "count_all")])
    groups = pa.table({"lang": texts.column("lang"), "source": texts.column("source")})
    keyed = groups.take(per_text["text"]).append_column("code", per_text["code"]).append_column("n", per_text["count_all"])
    counts = keyed.group_by(["lang", "source", "code"]).aggregate([("n", "sum"), ([], "count_all")])
    named = pa.table({
        "lang": counts["lang"], "source": counts["source"], "term": pc.take(coded.dictionary, counts["code"]),
        "n": counts["n_sum"], "documents": counts["count_all"],
    })
    seen = groups.group_by(["lang", "source"]).aggregate([])
    none = pa.nulls(len(seen), pa.string()), *[pa.array(np.zeros(len(seen), np.int64))] * 2
    return pa.concat_tables([named, pa.table([seen["lang"], seen["source"], *none], named.schema.names)])


def term_counts(docs: DataFrame) -> DataFrame:
    """Partial sums of ``n`` occurrences and ``documents`` with the term, per ``lang``,
    ``source`` and ``term``.

    Null texts, languages and sources count as empty.  Every group has rows with a null term.
    A task adds up its batches before it passes them on, so a frequent term costs a task and
    group one row or a few.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []

        def merged() -> pa.Table:
            sums = pa.concat_tables(held).group_by(["lang", "source", "term"]).aggregate([("n", "sum"), ("documents", "sum")])
            return sums.rename_columns(["lang", "source", "term", "n", "documents"])

        for piece in pieces(batches):
            held.append(_count_terms(piece))
            if sum(map(len, held)) > PARTIAL_ROWS:
                held = [merged()]
                if len(held[0]) > PARTIAL_ROWS // 2:
                    yield from held.pop().to_batches()
        if held:
            yield from merged().to_batches()

    filled = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    return filled.mapInArrow(count, _COUNTS)


def kept_terms(docs: DataFrame, least_documents: int) -> DataFrame:
    """Per ``lang`` and ``term`` that enough of the language's documents have: ``counts``, its
    occurrences ``n`` by ``source``.  A null term lists the language's sources."""
    # One shuffle serves both groupings: all sources of a term meet in one task.
    parts = term_counts(docs).repartition("lang", "term")
    sums = parts.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    terms = sums.groupBy("lang", "term").agg(
        F.sum("documents").alias("_documents"), F.collect_list(F.struct("source", "n")).alias("counts")
    )
    return terms.where(F.col("term").isNull() | (F.col("_documents") >= least_documents)).drop("_documents")


def shares(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(10^9 (count + 1) / total) without leaving 64 bits: long division, three
    decimal digits at a time.  Exact for totals up to 9 * 10^15."""
    left, out = counts.astype(np.int64) + 1, np.zeros(np.broadcast_shapes(counts.shape, total.shape), np.int64)
    out, left = np.divmod(left, total)
    for _ in range(3):
        digits, left = np.divmod(left * 1000, total)
        out = out * 1000 + digits
    return out + 1


def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _compare_shard(rows: pa.Table, totals: pa.Table, top: int) -> pa.Table:
    """All pairs of sources over a shard's terms, and each source's terms that stand out most.

    ``totals`` has a row per source of the language with its occurrences (``total``), and the
    language's own under a null source; ``terms`` is V.
    """
    lang, width = totals["lang"][0], len(totals)
    sources = totals["source"].combine_chunks()
    names = rows["term"].combine_chunks().dictionary_encode()
    counts = np.zeros((len(names.dictionary), width), np.int64)
    column = pc.index_in(rows["source"].combine_chunks(), value_set=sources).to_numpy(zero_copy_only=False)
    counts[names.indices.to_numpy(), column] = rows["n"].to_numpy()
    whole = pc.index_in(pa.scalar(None, pa.string()), value_set=sources).as_py()
    counts[:, whole] = counts.sum(axis=1)
    size = totals["total"].to_numpy() + totals["terms"].to_numpy()
    p = shares(counts, size)
    out = []
    for k in range(width):
        if k == whole:
            continue
        sums = difference(p[:, k : k + 1], p).sum(axis=0)
        others = np.flatnonzero((np.arange(width) != k) & (np.arange(width) != whole))
        out.append(("pair", k, sources.take(pa.array(others)), sums[others]))
        standing = np.flatnonzero((counts[:, k] > 0) & (p[:, k] > p[:, whole]))
        value = difference(p[standing, k], p[standing, whole])
        if len(standing) > top:
            # Keep ties with the last of the top values: their order is settled over all shards.
            least = np.partition(value, len(value) - top)[len(value) - top]
            standing, value = standing[value >= least], value[value >= least]
        out.append(("term", k, names.dictionary.take(pa.array(standing)), value))
    lengths = [len(x[3]) for x in out]
    return pa.table({
        "lang": pa.repeat(lang, sum(lengths)),
        "source": sources.take(pa.array(np.repeat([x[1] for x in out], lengths))),
        "part": pa.array(np.repeat([x[0] for x in out], lengths), pa.string()),
        "item": pa.concat_arrays([x[2] for x in out]),
        "value": pa.array(np.concatenate([x[3] for x in out]), pa.int64()),
    })


def audit_sources(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Compare the sources of each language: ``lang``, ``source``, ``part``, ``item``, ``value``
    and ``rank``.

    A language keeps the terms that ``least_documents`` of its documents have.  Part ``pair``
    has one row for every other source of the language, with the differences summed over all
    kept terms (0 if there are none).  Part ``term`` has the source's own terms with a greater
    share there than in the whole language, up to rank ``top``.  Ranks go by value, ties by
    item in byte order.  An empty table has no rows.
    """
    terms = write_and_read(kept_terms(docs, least_documents), fresh_path(docs.sparkSession, "kept-terms"))
    exploded = terms.select("lang", "term", F.inline("counts"))
    groups = exploded.where("term IS NULL").select("lang", "source")
    kept = exploded.where("term IS NOT NULL")
    per_source = exploded.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sizes = per_source.groupBy("lang").agg(F.sum("total").alias("total"), F.count("*").alias("_sources")).join(
        terms.groupBy("lang").agg(F.count("term").alias("terms")), "lang"
    ).where("terms > 0")
    sizes = materialize(sizes.withColumn("_shards", F.ceil(F.col("terms") * F.col("_sources") / SHARD_CELLS).cast("int")))
    whole = sizes.select("lang", F.lit(None).cast("string").alias("source"), "total")
    shard = F.explode(F.sequence(F.lit(0), F.col("_shards") - 1)).alias("shard")
    with_sizes = per_source.union(whole).join(sizes.select("lang", "terms", "_shards"), "lang")
    totals = materialize(with_sizes.select("lang", "source", "total", "terms", shard))
    dealt = kept.join(sizes.select("lang", "_shards"), "lang").select(
        "lang", F.pmod(F.xxhash64("term"), "_shards").cast("int").alias("shard"), "source", "term", "n"
    )

    def compare(rows: pa.Table, totals: pa.Table) -> pa.Table:
        return _compare_shard(rows, totals, top)

    found = materialize(
        dealt.groupBy("lang", "shard").cogroup(totals.groupBy("lang", "shard"))
        .applyInArrow(compare, "lang string, source string, part string, item string, value long")
    )
    pairs = groups.join(groups.withColumnRenamed("source", "item"), "lang").where("source <> item").select(
        "lang", "source", F.lit("pair").alias("part"), "item"
    )
    sums = found.where("part = 'pair'").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    compared = pairs.join(sums, ["lang", "source", "item"], "left").fillna(0, ["value"]).select("lang", "source", "part", "item", "value")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda rows: rows.withColumn("rank", F.row_number().over(order))
    return ranked(compared).union(ranked(found.where("part = 'term'")).where(F.col("rank") <= top))


def diverging_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word differences between the sources of each language over all documents."""
    return audit_sources(read_table(spark, data_dir, "documents"))
