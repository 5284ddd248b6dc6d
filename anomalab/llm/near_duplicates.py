"""Near-duplicate texts: a join on the Jaccard similarity of five-word shingles.

MinHash banding finds candidates: the hashes of a text make one label per band, and texts with
an equal label meet.  Labels are short enough that pairs at the wanted similarity meet in some
band with the target recall.  Texts that meet are linked only to a
few leaders, never to each other, so a group of copies costs no more than its length; the
resulting clusters are then compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from anomalab.llm.bit_filter import may_be_in
from anomalab.llm.components import connected_components, whole_groups
from anomalab.llm.words import mix, pieces, run_starts, shingles, words
from anomalab.session import fresh_path, materialize, write_and_read
from anomalab.sources.tables import read_table

SHINGLE = 5
SIMILARITY = 0.8
TREES, DEPTH = 20, 4
RECALL = 0.9999
#: Largest number of texts of one prefix, or of one cluster, that a task compares at once.
PIECE_ROWS = 20_000
BLOCK_ROWS = 1_000
#: A text belongs to the first leader its sketch agrees with in a COVERED share of places, or
#: leads itself.  Others are linked to a leader if they agree with it at most SLACK less than
#: all its own texts do.  Differences of sketches obey the triangle inequality, so two texts share
#: a leader unless their sketches differ in 40 %, at SIMILARITY over four standard errors off.
#: Leaders of the pieces of one prefix get ACROSS instead.
COVERED, SLACK, ACROSS = 0.65, 0.4, 0.9

_FACTORS = mix(np.arange(1, TREES * DEPTH + 1, dtype=np.uint64)) | np.uint64(1)


def prefix_length(similarity: float = SIMILARITY, recall: float = RECALL) -> int:
    """The longest label prefix at which a pair of this similarity meets with this recall."""
    for length in range(DEPTH, 1, -1):
        if 1 - (1 - similarity**length) ** TREES >= recall:
            return length
    return 1


def text_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of five words, and where each text starts among them.  A text of one
    to four words has one shingle, made of all its words."""
    found = words(texts, lower=False)
    count = np.diff(found.first)
    kept = np.where(count >= SHINGLE, count - SHINGLE + 1, np.minimum(count, 1))
    hashes = np.concatenate([found.hashes, np.zeros(SHINGLE, np.uint64)])
    offsets = np.concatenate([[0], np.cumsum(kept)])
    values = shingles(hashes, SHINGLE)[np.repeat(found.first[:-1], kept) + run_starts(kept)]
    short = np.flatnonzero((count > 0) & (count < SHINGLE))
    whole = mix(count[short].astype(np.uint64))
    for k in range(SHINGLE - 1):
        inside = count[short] > k
        whole[inside] = mix(whole[inside] * np.uint64(31) + hashes[found.first[short[inside]] + k])
    values[offsets[short]] = whole
    return values, offsets


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each text the smallest value of each hash function over its shingles."""
    for piece in pieces(batches, most=1_000_000):
        values, offsets = text_shingles(piece.column("text"))
        filled = np.flatnonzero(np.diff(offsets))
        sketches = np.zeros((piece.num_rows, len(_FACTORS)), "<u4")
        if len(filled):
            for k, factor in enumerate(_FACTORS):
                sketches[filled, k] = np.minimum.reduceat(values * factor, offsets[filled]) >> np.uint64(32)
        column = pa.array([row.tobytes() for row in sketches], pa.binary())
        yield pa.RecordBatch.from_arrays([*piece.select(["id", "text_hash"]).columns, column], ["id", "text_hash", "sketch"])


@F.arrow_udf(T.BinaryType())
def _digest(sketches: pa.Array) -> pa.Array:
    """One byte of each value of a sketch.  Equal values stay equal and others seldom become so, which
    is enough to tell how far two sketches agree."""
    values = np.frombuffer(b"".join(sketches.to_pylist()), "<u4").reshape(len(sketches), -1)
    return pa.array([row.tobytes() for row in values.astype(np.uint8)], pa.binary())


def _link_to_leaders(slack: float):
    """Link each text of a group to the first one it is connected to by way of leaders."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, starts in whole_groups(batches, "group"):
            sketches = np.frombuffer(b"".join(rows.column("digest").to_pylist()), np.uint8).reshape(rows.num_rows, -1)
            roots, leads = np.arange(rows.num_rows), np.zeros(rows.num_rows, bool)
            for start, end in zip(starts[:-1].tolist(), starts[1:].tolist()):
                group, root = sketches[start:end], roots[start:end]
                covered = np.zeros(end - start, bool)
                at = 0
                while at < len(covered):
                    alike = (group == group[at]).mean(axis=1)
                    own = ~covered & (alike >= COVERED)
                    joined = np.unique(root[alike >= alike[own].min() - slack])
                    if len(joined) > 1:
                        root[np.isin(root, joined)] = joined[0]
                    leads[start + at] = True
                    covered |= own
                    rest = np.flatnonzero(~covered[at:])
                    at = at + int(rest[0]) if len(rest) else len(covered)
            # One link per text says all: to the first of those it is connected to.  Leaders of a
            # prefix in several pieces carry their digests on.
            leads &= rows.column("pieces").to_numpy() > 1
            kept = np.flatnonzero((roots != np.arange(len(roots))) | leads)
            linked = rows.take(pa.array(kept))
            digest = pc.if_else(pa.array(leads[kept]), linked.column("digest"), pa.scalar(None, pa.binary()))
            columns = [linked.column("id"), rows.column("id").take(pa.array(roots[kept])), linked.column("bucket"), linked.column("pieces"), digest]
            yield pa.RecordBatch.from_arrays(columns, ["a", "b", "bucket", "pieces", "digest"])

    return link


def shared_buckets(texts: DataFrame) -> DataFrame:
    """Texts that meet under an equal label: ``id``, ``bucket`` and ``pieces``, the number of pieces
    that the bucket is compared in.  Of buckets with the very same texts only one is kept, as near
    copies meet under most of their labels."""
    bytes_used = 4 * prefix_length()
    labels = [F.xxhash64(F.lit(tree), F.substring("sketch", 4 * DEPTH * tree + 1, bytes_used)) for tree in range(TREES)]
    met = texts.select("id", F.explode(F.array(*labels)).alias("bucket"))
    sums = [F.bit_xor(F.xxhash64(F.lit(seed), "id")).alias(f"sum_{seed}") for seed in (1, 2)]
    shared = met.groupBy("bucket").agg(F.count("*").alias("n"), *sums).where("n > 1")
    chosen = shared.groupBy("n", "sum_1", "sum_2").agg(F.min("bucket").alias("bucket"))
    return met.join(chosen, "bucket").select("id", "bucket", F.ceil(F.col("n") / PIECE_ROWS).cast("int").alias("pieces"))


def candidate_links(texts: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect all texts likely to be similar, from ``id`` and ``sketch``."""
    id_type = texts.schema["id"].dataType.simpleString()
    members = shared_buckets(texts).join(texts.select("id", _digest("sketch").alias("digest")), "id")
    piece = F.xxhash64("bucket", F.pmod(F.xxhash64("id"), "pieces"))
    schema = f"a {id_type}, b {id_type}, bucket long, pieces int, digest binary"
    grouped = lambda rows: rows.repartition("group").sortWithinPartitions("group", "id")
    inside = materialize(grouped(members.withColumn("group", piece)).mapInArrow(_link_to_leaders(SLACK), schema))
    leaders = inside.where("pieces > 1 and digest is not null").select(F.col("a").alias("id"), "bucket", "pieces", "digest")
    across = grouped(leaders.withColumn("group", F.col("bucket"))).mapInArrow(_link_to_leaders(ACROSS), schema)
    return to_smallest(inside.select("a", "b").union(across.select("a", "b")))


def to_smallest(links: DataFrame) -> DataFrame:
    """The same components with fewer links: of all that a text is linked to, and the text
    itself, each goes to the smallest.  A text has at most a link or two per tree, so its list
    is short, and texts of a large group mostly share their smallest."""
    lists = links.groupBy("a").agg(F.collect_set("b").alias("_near"))
    together = F.array_union("_near", F.array("a"))
    pairs = lists.select(F.array_min(together).alias("b"), F.explode(together).alias("a"))
    return pairs.where("a <> b").distinct().select("a", "b")


def _alike(values: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which of some sets of shingles have at least this Jaccard similarity, as a matrix."""
    sizes = np.array([len(v) for v in values])
    owner = np.repeat(np.arange(len(values)), sizes)
    _, column, held_by = np.unique(np.concatenate(values), return_inverse=True, return_counts=True)
    common = held_by > 1
    number = np.cumsum(common) - 1
    owner, column = owner[common[column]], number[column[common[column]]]
    both = np.zeros((len(values), len(values)), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for start in range(0, int(common.sum()), 4096):
        low, high = np.searchsorted(column, [start, start + 4096])
        part = np.zeros((len(values), 4096), np.float32)
        part[owner[low:high], column[low:high] - start] = 1
        both += part @ part.T
    return both >= similarity * (sizes[:, None] + sizes - both) - 1e-6


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Exact links inside each group: how many documents each text is linked to, and one text
    that stands for all it is connected to."""
    for rows, starts in whole_groups(batches, "group"):
        side, copies = rows.column("side").to_numpy(zero_copy_only=False), rows.column("copies").to_numpy()
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in rows.column("shingles")]
        links, roots = np.zeros(rows.num_rows, np.int64), np.arange(rows.num_rows)
        for start, end in zip(starts[:-1].tolist(), starts[1:].tolist()):
            if end - start < 2:
                continue
            alike = _alike(sets[start:end], SIMILARITY)
            np.fill_diagonal(alike, False)
            sides = side[start:end]
            if sides.any():  # two blocks of one cluster: only pairs across them
                alike &= sides[:, None] != sides
            links[start:end] = alike @ copies[start:end]
            root, before = np.arange(end - start), None
            while before is None or (root != before).any():
                before = root
                root = np.minimum(root, np.where(alike, root, end - start).min(axis=1))
            roots[start:end] = root + start
        ids = rows.column("id")
        yield pa.RecordBatch.from_arrays([ids, pa.array(links), ids.take(pa.array(roots))], ["id", "links", "root"])


def exact_links(members: DataFrame) -> DataFrame:
    """Compare the texts of each ``component`` exactly, in blocks, from rows of ``id``,
    ``component``, ``copies`` and ``text``.  Returns ``id``, ``links`` and ``root`` per block."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            values, offsets = text_shingles(piece.column("text"))
            sets = [np.unique(values[a:b]).tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
            kept = piece.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(sets, pa.binary())], [*kept.schema.names, "shingles"])

    id_type = members.schema["id"].dataType.simpleString()
    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    rows = members.join(sizes, "component").select("id", "component", "copies", "blocks", "text")
    sets = rows.mapInArrow(collect, f"id {id_type}, component {id_type}, copies long, blocks int, shingles binary")
    own = F.pmod(F.xxhash64("id"), "blocks")
    paired = sets.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    group = F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other"))
    sided = paired.select("id", "copies", "shingles", group.alias("group"), (F.col("own") > F.col("other")).alias("side"))
    return sided.repartition("group").sortWithinPartitions("group").mapInArrow(_compare, f"id {id_type}, links long, root {id_type}")


def _text_hash() -> Column:
    """Equal for rows of equal text; a blank text shares it only with rows of its own id."""
    blank = ~F.coalesce(F.col("text").rlike(r"[^ \t-\r]"), F.lit(False))
    alone = F.concat(F.lit("blank "), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    return F.when(blank, alone).otherwise(F.md5(F.col("text").cast("binary")))


def find_near_duplicates(docs: DataFrame) -> DataFrame:
    """For every row ``doc_id``, ``class_id`` and ``n_links``, with ``text_hash`` and ``component``,
    which rows of equal text and rows of one class share.

    ``n_links`` counts the other documents whose similarity is 0.8 or more, copies included;
    ``class_id`` is the smallest id among all that links connect.  Null, empty and blank texts
    resemble nothing.  Rows that repeat an id with the same text count as copies.
    """
    rows = docs.select(F.col("doc_id").alias("id"), _text_hash().alias("text_hash"), "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    sketched = materialize(rows.mapInArrow(_sketch, f"id {id_type}, text_hash string, sketch binary"))
    # Texts are told apart by hash from here on: an id may be null or stand for several texts.
    texts = materialize(
        sketched.groupBy("text_hash").agg(F.min("id").alias("first_id"), F.count("*").alias("copies"), F.first("sketch").alias("sketch"))
    )
    worded = texts.where(~F.col("text_hash").startswith("blank "))
    clusters = connected_components(candidate_links(worded.select(F.col("text_hash").alias("id"), "sketch")))
    clustered = clusters.withColumnRenamed("node", "text_hash")
    members = (
        clustered.join(texts.select("text_hash", "first_id", "copies"), "text_hash")
        .join(rows.withColumnRenamed("id", "_id").where(may_be_in(clustered, "text_hash")), "text_hash")
        .where(F.col("_id").eqNullSafe(F.col("first_id")))
        .dropDuplicates(["text_hash"])
        .select(F.col("text_hash").alias("id"), "component", "copies", "text")
    )
    compared = materialize(exact_links(members))
    classes = connected_components(compared.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = compared.groupBy(F.col("id").alias("text_hash")).agg(F.sum("links").alias("links"))
    of_text = (
        texts.drop("sketch")
        .join(links, "text_hash", "left")
        .join(classes.withColumnRenamed("node", "text_hash"), "text_hash", "left")
        .withColumn("component", F.coalesce("component", "text_hash"))
    )
    first = of_text.groupBy("component").agg(F.min("first_id").alias("class_id"))
    n_links = F.coalesce("links", F.lit(0)) + F.when(F.col("text_hash").startswith("blank "), 0).otherwise(F.col("copies") - 1)
    found = of_text.join(first, "component").select("text_hash", "class_id", n_links.alias("n_links"), "component")
    return sketched.select(F.col("id").alias("doc_id"), "text_hash").join(found, "text_hash")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each class, the one with the smallest ``doc_id``, with all its columns."""
    spark = docs.sparkSession
    key = lambda text_hash: F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("null")), F.lit(":"), text_hash).alias("_key")
    found = materialize(
        find_near_duplicates(docs).groupBy("component", "doc_id", key(F.col("text_hash"))).agg(F.count("*").alias("rows"))
    )
    chosen = found.groupBy("component").agg(F.min(F.struct("doc_id", "_key"))["_key"].alias("_key"))
    first = F.coalesce("_chosen", F.lit(False))
    # Only what goes, or comes more than once, is looked up, so most texts never move.
    ruled = found.join(chosen.select("_key", F.lit(True).alias("_chosen")), "_key", "left").select("_key", first.alias("_first"), "rows")
    ruled = write_and_read(ruled.where("NOT _first OR rows > 1").select("_key", "_first"), fresh_path(spark, "near-duplicates"))
    keyed = docs.select("*", key(_text_hash()))
    listed = may_be_in(ruled, "_key")
    # Keys that passed the filter by chance are not ruled on, and each has a single row.
    looked_up = keyed.where(listed).join(ruled, "_key", "left").where(F.coalesce("_first", F.lit(True))).dropDuplicates(["_key"])
    return keyed.where(~listed).select(*docs.columns).unionByName(looked_up.select(*docs.columns))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near-duplicates and number of links of every document."""
    found = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "class_id", "n_links")
