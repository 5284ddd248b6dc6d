"""Near-duplicate embeddings by descent through a neighbour graph.

Every vector keeps a short list of its nearest neighbours.  First lists come from sorting the
vectors by the signs of random projections and comparing those close in order.  Then the
neighbours of each vector are compared with one another, which brings a vector together with
its neighbours' neighbours, until the lists settle.  A list that is full of links is enlarged;
if it is full again, its whole connected component is compared in tiles.  A sample of vectors
is held against all others to audit the recall, and further orders are tried while it is too
low.  Links are the pairs at or above the threshold.

Lists hold nothing farther than twice the threshold's angle: no vector beyond it shares a
linked neighbour.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anomalab.llm.components import connected_components, whole_groups
from anomalab.session import materialize
from anomalab.sources.tables import read_table

THRESHOLD = 0.93
LIST_SIZE, ENLARGED_SIZE = 8, 32
ORDERS, SIGNS = 6, 40
NEARBY = 128
GATHERED = 256
TILE = 1024
AUDITED = 2000
LEAST_RECALL = 0.97
MORE_ORDERS = 4

_PAIRS = "a long, b long, cosine double"


def _unit(vectors: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows of length one, in double precision."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = values.reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # squares then stay in range
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _nearest(rows: pa.RecordBatch, size: int, least: float) -> pa.RecordBatch:
    """Each row's ``size`` nearest rows of the same group, with a cosine of ``least`` or more."""
    parts = []
    groups = rows.column("group").dictionary_encode().indices.to_numpy()
    for group in np.unique(groups):  # vectors of one group have one length
        members = np.flatnonzero(groups == group)
        if len(members) < 2:
            continue
        ids = rows.column("id").to_numpy()[members]
        unit = _unit(rows.column("vector").take(pa.array(members)))
        cosine = unit @ unit.T
        cosine[ids[:, None] == ids] = -2
        if len(members) > size:
            best = np.argpartition(-cosine, size - 1, axis=1)[:, :size]
        else:
            best = np.broadcast_to(np.arange(len(members)), cosine.shape)
        value = np.take_along_axis(cosine, best, axis=1)
        row, column = np.nonzero(value >= least)
        parts.append((ids[row], ids[best[row, column]], value[row, column]))
    columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.zeros(0, t) for t in (np.int64, np.int64, np.float64)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["a", "b", "cosine"])


def near_in_order(nodes: DataFrame, seed: int, size: int, least: float) -> DataFrame:
    """Pairs among vectors that are close when sorted by the signs of random projections."""

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            lengths = batch.column("vector").value_lengths().to_numpy()
            codes = np.zeros(batch.num_rows, np.int64)
            for length in np.unique(lengths).tolist():
                at = np.flatnonzero(lengths == length)
                if length not in planes:
                    planes[length] = np.random.default_rng([seed, length]).normal(size=(length, SIGNS))
                unit = _unit(batch.column("vector").take(pa.array(at)))
                codes[at] = (unit @ planes[length] > 0) @ (1 << np.arange(SIGNS, dtype=np.int64)[::-1])
            yield batch.append_column("code", pa.array(codes))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            for at in range(0, batch.num_rows, NEARBY):
                rows = batch.slice(at, NEARBY)
                if held is not None:
                    rows = pa.concat_batches([held, rows])
                yield _nearest(rows, size, least)
                held = rows.slice(max(0, rows.num_rows - NEARBY))

    vector = nodes.schema["vector"].dataType.simpleString()
    rows = nodes.select("id", "group", "vector").mapInArrow(placed, f"id long, group string, vector {vector}, code long")
    return rows.repartitionByRange("group", "code").sortWithinPartitions("group", "code").mapInArrow(compared, _PAIRS)


def _lists(pairs: DataFrame, size: int) -> DataFrame:
    """The ``size`` nearest found for each vector ``a``, in a written table."""
    once = pairs.repartition("a").groupBy("a", "b").agg(F.max("cosine").alias("cosine"))
    ordered = F.sort_array(F.collect_list(F.struct("cosine", "b")), asc=False)
    return materialize(once.groupBy("a").agg(F.slice(ordered, 1, size).alias("near")))


def _as_pairs(lists: DataFrame) -> DataFrame:
    return lists.select("a", F.inline("near")).select("a", "b", "cosine")


def near_through_neighbours(nodes: DataFrame, lists: DataFrame, size: int, least: float, seed: int) -> DataFrame:
    """Pairs among the vectors that have a neighbour in common, or each other.

    A vector that very many others have as a neighbour gets several groups of some hundred of
    them, drawn anew for each seed.
    """
    links = _as_pairs(lists)
    around = materialize(
        links.select(F.col("a").alias("pivot"), F.col("b").alias("id"))
        .union(links.select(F.col("b").alias("pivot"), F.col("a").alias("id")))
        .union(lists.select(F.col("a").alias("pivot"), F.col("a").alias("id")))
        .distinct()
    )
    crowded = around.groupBy("pivot").agg(F.ceil(F.count("*") / GATHERED).alias("_parts")).where("_parts > 1")
    part = F.pmod(F.xxhash64("id", F.lit(seed)), F.coalesce("_parts", F.lit(1)))
    dealt = around.join(crowded, "pivot", "left").select("id", F.xxhash64("pivot", part).alias("key"))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, starts in whole_groups(batches, "key"):
            for start, end in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
                yield _nearest(rows.slice(start, end - start), size, least)

    gathered = dealt.join(nodes.select("id", "group", "vector"), "id")
    return gathered.repartition("key").sortWithinPartitions("key").mapInArrow(compared, _PAIRS)


def _settled(nodes: DataFrame, lists: DataFrame, size: int, least: float, rounds: int = 6) -> DataFrame:
    """Refine the lists until a round improves them by less than a thousandth."""
    total = F.sum(F.aggregate("near", F.lit(0.0), lambda s, x: s + 1 + x["cosine"]))
    before = lists.agg(total).first()[0] or 0.0
    for seed in range(rounds):
        if not before:
            break
        found = near_through_neighbours(nodes, lists, size, least, seed)
        lists = _lists(found.union(_as_pairs(lists)), size)
        after = lists.agg(total).first()[0]
        if after <= before * 1.001:
            break
        before = after
    return lists


def links_in_tiles(members: DataFrame, threshold: float) -> DataFrame:
    """Exact number of links ``n`` per ``id`` within each ``component``, copies included.

    Members are dealt into blocks of about a thousand and every two blocks meet in one task,
    which returns one count per vector and never the pairs.
    """
    blocks = members.groupBy("component").agg(F.ceil(F.count("*") / TILE).cast("int").alias("_blocks"))
    own = F.pmod(F.xxhash64("id"), "_blocks").cast("int")
    placed = members.join(blocks, "component").withColumn("block", own)
    tiles = placed.select("*", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("_other")).select(
        "component", F.least("block", "_other").alias("i"), F.greatest("block", "_other").alias("j"),
        "block", "id", "group", "vector", "copies",
    )

    def count(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        block, i, j = (rows[c].to_numpy() for c in ("block", "i", "j"))
        ids, copies = rows["id"].to_numpy(), rows["copies"].to_numpy()
        group = rows["group"].combine_chunks().dictionary_encode().indices.to_numpy()
        totals = np.zeros(len(ids), np.int64)
        for one in np.unique(group):
            left, right = (np.flatnonzero((group == one) & (block == side)) for side in (i, j))
            if not len(left) or not len(right):
                continue
            units = [_unit(rows["vector"].combine_chunks().take(pa.array(at))) for at in (left, right)]
            linked = (units[0] @ units[1].T >= threshold) & (ids[left][:, None] != ids[right])
            totals[left] += linked @ copies[right]
            if i[0] != j[0]:
                totals[right] += copies[left] @ linked
        return pa.table({"id": ids, "n": totals})

    return tiles.groupBy("component", "i", "j").applyInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def audited_recall(nodes: DataFrame, found: DataFrame, threshold: float, sample: int = AUDITED) -> float:
    """Mean share of links found, over the linked ones among ``sample`` vectors, which are
    compared with all others.  ``found`` has ``id`` and ``n``, its links."""
    drawn = nodes.select("id", "group", "vector").orderBy(F.xxhash64("id"), "id").limit(sample).toArrow().combine_chunks()
    if not len(drawn):
        return 1.0
    shared = nodes.sparkSession.sparkContext.broadcast(drawn)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drawn = shared.value
        ids, groups = drawn["id"].to_numpy(), np.array(drawn["group"].to_pylist(), object)
        members = {g: np.flatnonzero(groups == g) for g in set(groups)}
        units = {g: _unit(drawn["vector"].combine_chunks().take(pa.array(at))) for g, at in members.items()}
        totals = np.zeros(len(ids), np.int64)
        for batch in batches:
            coded = batch.column("group").dictionary_encode()
            for number, group in enumerate(coded.dictionary.to_pylist()):
                if group not in units:
                    continue
                at = np.flatnonzero(coded.indices.to_numpy() == number)
                for some in np.array_split(at, len(at) // 1000 + 1):
                    if len(some):
                        linked = units[group] @ _unit(batch.column("vector").take(pa.array(some))).T >= threshold
                        linked &= ids[members[group]][:, None] != batch.column("id").to_numpy()[some]
                        totals[members[group]] += linked @ batch.column("copies").to_numpy()[some]
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(totals)], ["id", "there"])

    there = nodes.select("id", "group", "vector", "copies").mapInArrow(count, "id long, there long")
    there = there.groupBy("id").agg(F.sum("there").alias("there")).where("there > 0")
    share = F.least(F.lit(1.0), F.coalesce("n", F.lit(0)) / F.col("there"))
    recall = there.join(found, "id", "left").agg(F.avg(share)).first()[0]
    return 1.0 if recall is None else float(recall)


def _found_links(nodes: DataFrame, pairs: DataFrame, threshold: float, least: float) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Settled lists, the links ``n`` of each vector with any, and its component."""
    lists = _settled(nodes, _lists(pairs, LIST_SIZE), LIST_SIZE, least)
    full = lambda size: (F.size("near") == size) & (F.element_at("near", -1)["cosine"] >= threshold)
    if not lists.where(full(LIST_SIZE)).isEmpty():
        lists = _settled(nodes, lists, ENLARGED_SIZE, least)
    links = _as_pairs(lists).where(F.col("cosine") >= threshold)
    components = materialize(connected_components(links).withColumnRenamed("node", "id"))
    crowded = lists.where(full(ENLARGED_SIZE)).select(F.col("a").alias("id")).join(components, "id").select("component").distinct()
    members = components.join(crowded, "component").join(nodes, "id")
    tiled = materialize(links_in_tiles(members, threshold))
    both = links.select("a", "b").union(links.select("b", "a")).distinct()
    listed = both.join(nodes.select(F.col("id").alias("b"), "copies"), "b").groupBy("a").agg(F.sum("copies").alias("n"))
    listed = listed.withColumnRenamed("a", "id").join(tiled, "id", "left_anti").select("id", "n")
    return lists, materialize(listed.union(tiled)), components


def link_embeddings(
    vectors: DataFrame, threshold: float = THRESHOLD, least_recall: float = LEAST_RECALL, orders: int = ORDERS
) -> DataFrame:
    """Link near-duplicate vectors of the same label: ``vec_id``, ``n_links`` (other vectors
    linked directly), ``component_id`` (smallest id reachable by links) and ``kept`` (whether
    that is its own).

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns are left out.
    Vectors with a null label, null, empty or zero ones, and those with a null or non-finite
    component link with nothing.  Vectors of different lengths do not link.  Exact copies are
    compared once and all count.  Each row counts as one vector; rows that share an id share
    their links.
    """
    least = math.cos(min(math.pi, 2 * math.acos(threshold)))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(usable & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull(), F.lit(False))
    group = F.concat_ws(":", F.size("embedding"), "label")
    rows = vectors.select("vec_id", F.when(usable, group).alias("group"), F.when(usable, F.col("embedding")).alias("vector"))
    nodes = materialize(
        rows.where("group IS NOT NULL").groupBy("group", "vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    )
    sorted_pairs = lambda seeds: reduce(DataFrame.union, [near_in_order(nodes, s, LIST_SIZE, least) for s in seeds])
    lists, links, components = _found_links(nodes, sorted_pairs(range(orders)), threshold, least)
    tried = orders
    for _ in range(MORE_ORDERS):
        recall = audited_recall(nodes, links, threshold)
        if recall >= least_recall:
            break
        found = sorted_pairs(range(tried, 2 * tried)).union(_as_pairs(lists))
        lists, links, components = _found_links(nodes, found, threshold, least)
        tried *= 2
    else:
        logging.getLogger(__name__).warning("links found before the last %d orders: %.3f of those sampled", tried // 2, recall)

    copied = nodes.where("copies > 1").select("group", "vector", F.col("id").alias("_first"), (F.col("copies") - 1).alias("_copies"))
    named = rows.join(copied, ["group", "vector"], "left").select(
        "vec_id", F.coalesce("_first", "vec_id").alias("id"), F.coalesce("_copies", F.lit(0)).alias("_copies")
    )
    component = F.coalesce("component", "id")
    return named.join(links, "id", "left").join(components, "id", "left").select(
        "vec_id",
        (F.coalesce("n", F.lit(0)) + F.col("_copies")).cast("long").alias("n_links"),
        component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of near-duplicates among all embeddings."""
    return link_embeddings(read_table(spark, data_dir, "embeddings"))
