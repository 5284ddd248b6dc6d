"""Removing passages of 50 bytes or more that an earlier document holds already.

Every 50-byte string has one anchor: the 20-byte sequence in it with the smallest hash.  Two
equal strings have the same anchor at the same place, so only strings around equal anchors
need comparing.  Stretches that an earlier document has whole are found by their hashes.  Where
they differ, their strings are put in order as suffixes of their texts: by their first bytes
with multikey quicksort, and where long prefixes agree with blind tries, which look only at
the bytes that tell strings apart.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anomalab.llm.components import whole_groups
from anomalab.llm.words import hash_spans, mix, pieces, run_starts, text_bytes
from anomalab.operators.ordered import join_on_keys
from anomalab.sources.tables import read_table

LENGTH = 50
GRAM = 20
PLACES = LENGTH - GRAM + 1
SHALLOW = 24
#: Anchors seen more than once are marked in 2**28 bits (32 MB), of fixed size for any corpus;
#: 2**34 hash values tell anchors apart while they are counted, in 2**10 parts.
FILTER_BITS, SEEN_BITS, PART_BITS = 28, 34, 10

_PIECE = 1_000_000
_MOST_PART_BITS = 12
_NO_ID = -(1 << 63)


def _eights(data: np.ndarray, order: str = "<u8") -> np.ndarray:
    """The eight bytes from each position on, as a number; zeros follow the data."""
    padded = np.concatenate([data, np.zeros(LENGTH + 8, np.uint8)])
    return np.ndarray(len(data) + LENGTH, order, padded, 0, (1,))


def anchored_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All 50-byte strings of the texts, in runs of neighbours with the same anchor.

    Returns the bytes, where texts start, and per run the first string's start, the number of
    strings and the anchor's hash."""
    data, offsets = text_bytes(texts)
    count = len(data) - LENGTH + 1
    if count <= 0:
        none = np.zeros(0, np.int64)
        return data, offsets, none, none, none.astype(np.uint64)
    eights = _eights(data)
    size = len(data) - GRAM + 1
    grams = eights[:size] * np.uint64(0x9E3779B97F4A7C15)
    grams ^= grams >> np.uint64(29)
    grams += eights[8 : size + 8] * np.uint64(0xBF58476D1CE4E5B9)
    grams ^= grams >> np.uint64(31)
    grams += eights[GRAM - 8 : size + GRAM - 8] * np.uint64(0x94D049BB133111EB)
    grams = mix(grams)
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(size, dtype=np.uint64)
    for step in (1, 2, 4, 8, PLACES - 16):
        least = np.minimum(least[:-step], least[step:])
    anchors = least & np.uint64(0xFFFFFFFF)
    inside = np.ones(count, bool)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        inside[max(start, end - LENGTH + 1) : end] = False
    first = inside.copy()
    first[1:] &= (anchors[1:] != anchors[:-1]) | ~inside[:-1]
    starts = np.flatnonzero(first)
    stops = np.flatnonzero(np.concatenate([first[1:] | ~inside[1:], [True]]) & inside) + 1
    # Anchors are the smallest hashes around; mixed again, they spread evenly over all values.
    return data, offsets, starts, stops - starts, mix(grams[anchors[starts].astype(np.int64)])


def _relabel(order: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """Labels from 0 on for rows in ``order``: equal where all keys are."""
    new = np.zeros(len(order), np.int64)
    for key in keys:
        new[1:] |= key[order[1:]] != key[order[:-1]]
    labels = np.empty(len(order), np.int64)
    labels[order] = np.cumsum(new)
    return labels


def sort_strings(data: np.ndarray, at: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Rank of the 50-byte string at each position, from 0 on, by group and then by its bytes;
    equal strings of a group have equal ranks."""
    eights = _eights(data, ">u8")
    labels = groups
    for depth in range(0, SHALLOW, 8):
        word = eights[at + depth]
        labels = _relabel(np.lexsort((word, labels)), labels, word)
    # Blind tries: each group of strings that agree so far branches at the first eight bytes
    # in which any differs from its first string; bytes that all share are never sorted.
    depths = [*range(SHALLOW, LENGTH - 8, 8), LENGTH - 8]
    rows = np.flatnonzero(np.bincount(labels)[labels] > 1)
    while len(rows):
        rows = rows[np.argsort(labels[rows], kind="stable")]
        group = labels[rows]
        starts = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        number = np.repeat(np.arange(len(starts)), np.diff([*starts, len(rows)]))
        deep = np.stack([eights[at[rows] + depth] for depth in depths], axis=1)
        differs = deep != deep[starts][number]
        branch = np.where(differs.any(axis=1), differs.argmax(axis=1), len(depths))
        branch = np.minimum.reduceat(branch, starts)[number]
        open_ = branch < len(depths)
        rows, word = rows[open_], deep[open_, branch[open_]]
        if len(rows):
            ranks = np.zeros(len(labels), np.uint64)
            ranks[rows] = word
            labels = _relabel(np.lexsort((ranks, labels)), labels, ranks)
            rows = rows[np.bincount(labels)[labels[rows]] > 1]
    return labels


def earlier_strings(data: np.ndarray, starts: np.ndarray, counts: np.ndarray, anchors: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each run, a bit per string that a document with a smaller id among these has too."""
    bits = np.zeros(len(starts), np.uint64)
    if not len(starts):
        return bits
    whole = hash_spans(data, starts, starts + counts + LENGTH - 1)
    order = np.lexsort((docs, whole))
    new = np.concatenate([[True], whole[order[1:]] != whole[order[:-1]]])
    owner = order[new]
    owner_of = np.empty(len(order), np.int64)
    owner_of[order] = owner[np.cumsum(new) - 1]
    # Different runs around one anchor may still have some strings in common.
    _, group, sharing = np.unique(anchors[owner], return_inverse=True, return_counts=True)
    mixed = np.flatnonzero(sharing[group] > 1)
    if len(mixed):
        run, group = owner[mixed], group[mixed]
        place = run_starts(counts[run])
        of_string = np.repeat(np.arange(len(run)), counts[run])
        ranks = sort_strings(data, starts[run][of_string] + place, group[of_string])
        ids = docs[run][of_string]
        order = np.lexsort((ids, ranks))
        first = np.concatenate([[True], ranks[order[1:]] != ranks[order[:-1]]])
        found = (ids > ids[order[first]][ranks]).astype(np.uint64) << place.astype(np.uint64)
        bits[run] = np.bitwise_or.reduceat(found, np.cumsum(counts[run]) - counts[run])
    all_bits = (np.uint64(1) << counts.astype(np.uint64)) - np.uint64(1)
    return np.where(docs > docs[owner_of], all_bits, bits[owner_of])


class BitFilter:
    """One bit for each leading part of a hash.  Most bits are zeros, so it travels compressed."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    def __reduce__(self):
        return _unpacked, (zlib.compress(self.bits, 1),)

    def has(self, places: np.ndarray) -> np.ndarray:
        return self.bits[places >> np.uint64(3)] >> (np.uint64(7) - (places & np.uint64(7))).astype(np.uint8) & 1 > 0


def _unpacked(packed: bytes) -> BitFilter:
    return BitFilter(np.frombuffer(zlib.decompress(packed), np.uint8))


def pack(values: np.ndarray) -> bytes:
    """Numbers with all their first bytes before all second ones: the upper bytes of small numbers are
    then long runs of zeros, which a shuffle compresses away."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def unpack(packed: bytes, kind: type) -> np.ndarray:
    """The numbers given to :func:`pack`."""
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def pack_ascending(values: np.ndarray) -> bytes:
    """Ascending 32-bit numbers, packed as their differences."""
    return pack(np.diff(values.astype(np.uint32), prepend=np.zeros(1, np.uint32)))


def unpack_ascending(packed: bytes) -> np.ndarray:
    """The numbers given to :func:`pack_ascending`."""
    return np.cumsum(unpack(packed, np.uint32), dtype=np.uint32)


def _all_anchors(piece: pa.RecordBatch) -> np.ndarray:
    return anchored_runs(piece.column("text"))[-1]


def _repeated_anchors(texts: DataFrame, anchors_of: Callable[[pa.RecordBatch], np.ndarray] = _all_anchors) -> BitFilter:
    """One bit per leading hash bits of an anchor: set if ``anchors_of`` lists it twice or more
    over all pieces, by default once for each run."""
    low = SEEN_BITS - PART_BITS

    def list_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, most=16 * _PIECE):
            found = [anchors_of(part) for part in pieces([piece], most=_PIECE)]
            values = np.sort(np.concatenate(found) >> np.uint64(64 - SEEN_BITS))
            cuts = np.searchsorted(values, np.arange(0, (1 << PART_BITS) + 1, dtype=np.uint64) << np.uint64(low))
            shown = values & np.uint64((1 << low) - 1)
            parts = np.flatnonzero(np.diff(cuts))
            rows = [pack_ascending(shown[cuts[p] : cuts[p + 1]]) for p in parts]
            yield pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), pa.array(rows, pa.binary())], ["part", "anchors"])

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen, twice = None, np.zeros(1 << low, bool), np.zeros(1 << FILTER_BITS - PART_BITS, bool)

        def marked() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([np.packbits(twice).tobytes()])], ["part", "bits"])

        for batch in batches:
            for number, anchors in zip(batch.column("part").to_pylist(), batch.column("anchors").to_pylist()):
                if number != part:
                    if part is not None:
                        yield marked()
                    part = number
                    seen[:] = twice[:] = False
                values = unpack_ascending(anchors)
                again = seen[values]
                again[1:] |= values[1:] == values[:-1]
                twice[values[again] >> SEEN_BITS - FILTER_BITS] = True
                seen[values] = True
        if part is not None:
            yield marked()

    listed = texts.select("id", "text").mapInArrow(list_anchors, "part int, anchors binary")
    marks = listed.repartition("part").sortWithinPartitions("part").mapInArrow(mark, "part int, bits binary")
    return _gathered(marks, PART_BITS)[0]


def run_part_bits(partitions: int) -> int:
    """How many leading bits of an anchor choose the part of the run filters that it belongs to."""
    return min(max(8, int(np.ceil(np.log2(partitions)))), _MOST_PART_BITS)


def owner_places(anchors: np.ndarray, whole: np.ndarray, ids: np.ndarray, part_bits: int) -> np.ndarray:
    """Place in the owner bits of a run, given by its anchor and its own hash, in a document.
    Only the part is the anchor's: runs around a frequent anchor spread over the whole part, as
    they would fill a narrower place and then all pass for first."""
    own = mix(whole ^ ids.view(np.uint64)) & np.uint64((1 << FILTER_BITS - part_bits) - 1)
    return anchors >> np.uint64(64 - FILTER_BITS) ^ own


def _shared_runs(piece: pa.RecordBatch, repeated: BitFilter) -> tuple[np.ndarray, ...]:
    """Runs of a piece whose anchor occurs again: the bytes, starts, numbers of strings, anchors,
    hashes of the whole runs, and the rows and documents they are in."""
    data, offsets, starts, counts, anchors = anchored_runs(piece.column("text"))
    shared = repeated.has(anchors >> np.uint64(64 - FILTER_BITS))
    starts, counts, anchors = starts[shared], counts[shared], anchors[shared]
    row = np.searchsorted(offsets, starts, "right") - 1
    whole = hash_spans(data, starts, starts + counts + LENGTH - 1)
    return data, starts, counts, anchors, whole, row, piece.column("id").to_numpy()[row], offsets


def _run_filters(texts: DataFrame, repeated, part_bits: int) -> tuple[BitFilter, ...]:
    """Two bit filters.  The first has each run together with the first document that has it: a
    document whose bit for a run is missing can't be the first, so an earlier one has the whole
    run.  The second has the anchors of runs that differ.  Bits set by chance must only mean that
    a run is looked at again."""
    def first_of(anchors: np.ndarray, whole: np.ndarray, ids: np.ndarray) -> list[np.ndarray]:
        order = np.lexsort((ids, whole, anchors))
        anchors, whole, ids = anchors[order], whole[order], ids[order]
        first = np.ones(len(order), bool)
        first[1:] = (whole[1:] != whole[:-1]) | (anchors[1:] != anchors[:-1])
        return [anchors[first], whole[first], ids[first]]

    def list_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds = np.arange(1 << part_bits, dtype=np.uint64) << np.uint64(64 - part_bits)
        for piece in pieces(batches, most=8 * _PIECE):
            found = [_shared_runs(part, repeated.value) for part in pieces([piece], most=_PIECE)]
            anchors, whole, ids = first_of(*(np.concatenate([x[k] for x in found]) for k in (3, 4, 6)))
            cuts = np.append(np.searchsorted(anchors, bounds), len(whole))
            parts = np.flatnonzero(np.diff(cuts))
            shown = (anchors << np.uint64(part_bits) >> np.uint64(32)).astype(np.uint32)
            packed = [pa.array([pack(x[cuts[p] : cuts[p + 1]]) for p in parts], pa.binary()) for x in (shown, whole, ids)]
            yield pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), *packed], ["part", "anchors", "runs", "ids"])

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = 1 << FILTER_BITS - part_bits
        for rows, starts in whole_groups(batches, "part"):
            for start, end in zip(starts[:-1], starts[1:]):
                part = rows.slice(start, end - start)
                kinds = {"anchors": np.uint32, "runs": np.uint64, "ids": np.int64}
                shown, whole, ids = (np.concatenate([unpack(x, kind) for x in part.column(name).to_pylist()]) for name, kind in kinds.items())
                anchors, whole, ids = first_of(shown.astype(np.uint64) << np.uint64(32 - part_bits), whole, ids)
                mixed = anchors[1:][anchors[1:] == anchors[:-1]] >> np.uint64(64 - FILTER_BITS)
                filters = []
                for places in (owner_places(anchors, whole, ids, part_bits), mixed):
                    bits = np.zeros(size, bool)
                    bits[places] = True
                    filters.append(pa.array([np.packbits(bits).tobytes()]))
                yield pa.RecordBatch.from_arrays([part.column("part")[:1], *filters], ["part", "owners", "mixed"])

    schema = "part int, anchors binary, runs binary, ids binary"
    listed = texts.select("id", "text").mapInArrow(list_runs, schema).repartition("part").sortWithinPartitions("part")
    return _gathered(listed.mapInArrow(mark, "part int, owners binary, mixed binary"), part_bits)


def _gathered(slices: DataFrame, part_bits: int) -> tuple[BitFilter, ...]:
    """Bit filters of fixed size from the slices that tasks made, one for each column but the first."""
    filters = tuple(np.zeros(1 << FILTER_BITS - 3, np.uint8) for _ in slices.columns[1:])
    size = 1 << FILTER_BITS - 3 - part_bits
    for part, *bits in slices.toLocalIterator():
        for whole, own in zip(filters, bits):
            whole[part * size : (part + 1) * size] = np.frombuffer(own, np.uint8)
    return tuple(map(BitFilter, filters))


def _stretches(strings: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of each stretch of neighbouring strings in a row, as indices."""
    new = (strings[1:] != strings[:-1] + 1) | (row[1:] != row[:-1])
    some = len(strings) > 0
    return np.flatnonzero(np.concatenate([[some], new])[: len(strings)]), np.flatnonzero(np.concatenate([new, [some]])[: len(strings)])


_RUNS = "anchor long, id long, text_hash long, starts array<int>, run binary"


def _candidate_runs(texts: DataFrame, part_bits: int) -> tuple[DataFrame, Broadcast, Broadcast]:
    """The runs, with their bytes, whose strings must be compared with those around equal anchors;
    a run that many documents have travels about once.  All other runs are settled by the bit
    filters of repeated anchors and of runs, which are returned too."""
    context = texts.sparkSession.sparkContext
    repeated = context.broadcast(_repeated_anchors(texts))
    filters = context.broadcast(_run_filters(texts, repeated, part_bits))

    def taken_for_first(piece: pa.RecordBatch) -> np.ndarray:
        """Anchors whose runs are all equal, once for each text that may be the first to have them."""
        _, _, _, anchors, whole, row, ids, _ = _shared_runs(piece, repeated.value)
        owners, mixed = filters.value
        kept = owners.has(owner_places(anchors, whole, ids, part_bits)) & ~mixed.has(anchors >> np.uint64(64 - FILTER_BITS))
        anchors, row = anchors[kept], row[kept]
        order = np.lexsort((anchors, row))
        anchors, row = anchors[order], row[order]
        new = np.ones(len(order), bool)
        new[1:] = (anchors[1:] != anchors[:-1]) | (row[1:] != row[:-1])
        return anchors[new]

    # Only one text is the first to have a run.  Where several pass for it, the bits of some are set
    # by chance, and their runs are compared like those that differ.
    contested = context.broadcast(_repeated_anchors(texts, taken_for_first))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, most=_PIECE):
            data, starts, counts, anchors, whole, row, ids, offsets = _shared_runs(piece, repeated.value)
            owners, mixed = filters.value
            first = owners.has(owner_places(anchors, whole, ids, part_bits))
            hashes = piece.column("text_hash").to_numpy()[row]
            # A run that a text repeats travels once, with all its places.
            leading = anchors >> np.uint64(64 - FILTER_BITS)
            rest = np.flatnonzero(first & (mixed.has(leading) | contested.value.has(leading)))
            rest = rest[np.lexsort((whole[rest], row[rest]))]
            new = np.ones(len(rest), bool)
            new[1:] = (whole[rest[1:]] != whole[rest[:-1]]) | (row[rest[1:]] != row[rest[:-1]])
            one = rest[new]
            sizes = counts[one] + LENGTH - 1
            taken = data[np.repeat(starts[one], sizes) + run_starts(sizes)]
            ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            runs = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(taken)])
            cuts = np.append(np.flatnonzero(new), len(rest)).astype(np.int32)
            listed = pa.ListArray.from_arrays(pa.array(cuts), pa.array((starts - offsets[row])[rest].astype(np.int32)))
            longs = [pa.array(x) for x in (anchors.view(np.int64)[one], ids[one], hashes[one])]
            yield pa.RecordBatch.from_arrays([*longs, listed, runs], ["anchor", "id", "text_hash", "starts", "run"])

    return texts.mapInArrow(find, _RUNS), repeated, filters


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find strings that a smaller document has, in rows sorted by anchor and id.  The runs of the
    last anchor that are first to have some string are kept for the next batch; ids ascend, so
    they stay first, and however often a string occurs, only one run of it is kept."""
    names = ["id", "text_hash", "start", "last"]
    held: pa.RecordBatch | None = None
    for batch in batches:
        rows = pa.concat_batches([held, batch]) if held is not None else batch
        if not batch.num_rows:
            continue
        lengths, data = _binary(rows.column("run"))
        counts, anchors = lengths - LENGTH + 1, rows.column("anchor").to_numpy().view(np.uint64)
        bits = earlier_strings(data, np.cumsum(lengths) - lengths, counts, anchors, rows.column("id").to_numpy())
        row = np.repeat(np.arange(rows.num_rows), counts)
        place = run_starts(counts)
        marked = (bits[row] >> place.astype(np.uint64) & np.uint64(1) > 0) & (row >= rows.num_rows - batch.num_rows)
        place, row = place[marked], row[marked]
        begin, end = _stretches(place, row)
        listed = rows.column("starts")
        times = listed.value_lengths().to_numpy()
        of_row = row[begin]
        again = np.repeat(np.arange(len(begin)), times[of_row])
        at = listed.flatten().to_numpy()[(np.cumsum(times) - times)[of_row][again] + run_starts(times[of_row])]
        found = rows.take(pa.array(of_row[again]))
        columns = [found.column("id"), found.column("text_hash"), *(pa.array((at + place[x][again]).astype(np.int32)) for x in (begin, end))]
        yield pa.RecordBatch.from_arrays(columns, names)
        first = bits != (np.uint64(1) << counts.astype(np.uint64)) - np.uint64(1)
        held = rows.take(pa.array(np.flatnonzero(first & (anchors == anchors[-1]))))


def _binary(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lengths of binary values and their bytes end to end."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return np.diff(offsets), data


def _cut(texts: pa.Array, ids: pa.Array, marks: pa.Array, repeated: BitFilter, owners: BitFilter, part_bits: int) -> pa.Array:
    """The texts' bytes without the marked strings and without runs that an earlier document is
    known to have whole, with counts."""
    sizes, removed, spans, kept = [], [], [], []
    for piece in pieces([pa.RecordBatch.from_arrays([texts, ids, marks], ["text", "id", "marks"])], most=_PIECE):
        data, starts, counts, anchors, whole, _, documents, offsets = _shared_runs(piece, repeated)
        later = ~owners.has(owner_places(anchors, whole, documents, part_bits))
        listed = piece.column("marks")
        of_mark = np.repeat(np.arange(piece.num_rows), pc.fill_null(pc.list_value_length(listed), 0).to_numpy())
        runs = listed.flatten()
        begin, end = (runs.field(name).to_numpy() + offsets[of_mark] for name in ("start", "last"))
        begin, end = np.append(begin, starts[later]), np.append(end, (starts + counts - 1)[later])
        change = np.bincount(begin, minlength=len(data) + 1) - np.bincount(end + LENGTH, minlength=len(data) + 1)
        covered = np.cumsum(change)[:-1] > 0
        opens = covered.copy()
        opens[1:] &= ~covered[:-1]
        opens[offsets[:-1][offsets[:-1] < len(data)]] |= covered[offsets[:-1][offsets[:-1] < len(data)]]
        within = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])
        sizes.append(np.diff(offsets))
        removed.append(within(covered))
        spans.append(within(opens))
        ends = np.concatenate([[0], np.cumsum(sizes[-1] - removed[-1])]).astype(np.int32)
        kept.append(pa.Array.from_buffers(pa.binary(), piece.num_rows, [None, pa.py_buffer(ends), pa.py_buffer(data[~covered])]))
    numbers = [pa.array(np.concatenate([*x, np.zeros(0, np.int64)]).astype(np.int64)) for x in (sizes, removed, spans)]
    return pa.StructArray.from_arrays([*numbers, pa.concat_arrays([*kept, pa.array([], pa.binary())])], ["n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Replace ``text`` by ``kept``: its UTF-8 bytes without those in a 50-byte string that a
    document with a smaller ``doc_id`` has too, and add ``n_bytes``, ``n_removed`` and
    ``n_spans``, the number of removed stretches; input columns of these names are replaced.

    ``doc_id`` is a whole number; a null one is smaller than all others.  Rows that share an id
    don't remove each other's text.  A null text is empty.  Strings are judged on the input.
    """
    new = ("text", "kept", "n_bytes", "n_removed", "n_spans")
    own = [c for c in docs.columns if c not in new]
    keys = {"_id": F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)), "_text_hash": F.xxhash64("text")}
    keyed = docs.select(*own, "text").withColumns(keys)
    texts = keyed.select(F.col("_id").alias("id"), F.col("_text_hash").alias("text_hash"), "text")
    part_bits = run_part_bits(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    runs, repeated, filters = _candidate_runs(texts, part_bits)
    found = runs.repartition("anchor").sortWithinPartitions("anchor", "id").mapInArrow(_settle, "id long, text_hash long, start int, last int")
    marks = found.groupBy(F.col("id").alias("_id"), F.col("text_hash").alias("_text_hash")).agg(
        F.collect_list(F.struct("start", "last")).alias("_marks")
    )

    def cut_texts(texts: pa.Array, ids: pa.Array, marks: pa.Array) -> pa.Array:
        return _cut(texts, ids, marks, repeated.value, filters.value[0], part_bits)

    cut = F.arrow_udf(cut_texts, "struct<n_bytes: long, n_removed: long, n_spans: long, kept: binary>")
    marked = join_on_keys(keyed, marks, ["_id", "_text_hash"], "left")
    return marked.select(*own, cut("text", "_id", "_marks").alias("_cut")).select(*own, "_cut.*")


def unrepeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of earlier ones, as counts and a digest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    cut = remove_repeated_passages(docs)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
