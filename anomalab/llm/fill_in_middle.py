"""Fill-in-the-middle training texts, cut and rearranged in compressed frames.

A text is stored as independent zstandard frames of whole units (a word with the white space
before it), each with the units and characters up to its end.  A cut decompresses only the
frame it falls into; all other frames move to their new place as they are, and digests read
the frames one after another.  A text is thus never unpacked as a whole.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anomalab.llm.words import pieces
from anomalab.session import fresh_path, write_and_read
from anomalab.sources.tables import read_table

FRAME_BYTES = 1 << 16
SEED = 42
PLAIN_BELOW, SUFFIX_FIRST_BELOW = 50, 80

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
UNIT = re.compile(rb"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")
UNIT_END = re.compile(rb"(?<=[^ \t-\r])(?=[ \t-\r])")
MARKER = re.compile(rb"<[PSM]>")

_FRAMES = "frames array<binary>, unit_ends array<long>, char_ends array<long>, marked boolean"


def _characters(data: bytes) -> int:
    return len(data.decode("utf-8", "replace"))


def _frames_of(text: bytes, frame_bytes: int) -> Iterator[bytes]:
    """The text in order, cut where a unit ends after ``frame_bytes`` at the earliest."""
    at = 0
    while at < len(text):
        found = UNIT_END.search(text, at + frame_bytes)
        end = found.start() if found else len(text)
        yield text[at:end]
        at = end


def frame_texts(docs: DataFrame, frame_bytes: int = FRAME_BYTES) -> DataFrame:
    """Store the ``text`` of every row as frames: ``doc_id``, ``frames``, the cumulative
    ``unit_ends`` and ``char_ends``, and ``marked`` (the text holds a marker itself).

    Null and empty texts have no frame.  A unit is never cut, so a frame can be longer than
    ``frame_bytes``.  Other columns are left out.
    """

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor()
        for piece in pieces(batches):
            columns: list[list] = [[], [], [], []]
            for text in piece.column("text").cast(pa.large_binary()):
                text = text.as_py() or b""
                frames, unit_ends, char_ends, units, chars = [], [], [], 0, 0
                for frame in _frames_of(text, frame_bytes):
                    # bytes.split() splits at the same white space; only the last frame can end in it.
                    units += len(frame.split()) + frame[-1:].isspace()
                    chars += _characters(frame)
                    frames.append(packer.compress(frame))
                    unit_ends.append(units)
                    char_ends.append(chars)
                for column, value in zip(columns, (frames, unit_ends, char_ends, MARKER.search(text) is not None), strict=True):
                    column.append(value)
            kinds = (pa.list_(pa.binary()), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.bool_())
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), *[pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]],
                ["doc_id", "frames", "unit_ends", "char_ends", "marked"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(store, f"doc_id {id_type}, {_FRAMES}")


def plan_cut(doc_id: int | None, units: int, marked: bool, seed: int = SEED) -> tuple[str, int, int]:
    """The form (``plain``, ``psm`` or ``spm``) and the units before the middle and before its
    end, drawn from the seed and the document's id alone (a null id draws as an empty one)."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, share, order = (int(digest[at : at + 8], 16) for at in (0, 8, 16, 24))
    first, second = sorted((one % (units + 1), two % (units + 1)))
    if not units or marked or share % 100 >= PLAIN_BELOW:
        return "plain", first, second
    return ("spm" if order % 100 < SUFFIX_FIRST_BELOW else "psm"), first, second


class _Framed:
    """One framed text, cut by units."""

    def __init__(self, frames: list[bytes], unit_ends: list[int], char_ends: list[int]):
        self.frames, self.unit_ends, self.char_ends = frames, unit_ends, char_ends
        self.packer, self.unpacker = zstandard.ZstdCompressor(), zstandard.ZstdDecompressor()

    def place(self, unit: int) -> tuple[int, int, int]:
        """Where a unit count is reached: frame number, bytes into that frame (0: at its start),
        and characters before it.  Decompresses that frame unless the cut is at its start."""
        number = bisect_right(self.unit_ends, unit)
        before = self.unit_ends[number - 1] if number else 0
        chars = self.char_ends[number - 1] if number else 0
        if unit == before:
            return number, 0, chars
        data = self.unpacker.decompress(self.frames[number])
        inside = next(islice(UNIT.finditer(data), unit - before - 1, None)).end()
        return number, inside, chars + _characters(data[:inside])

    def part(self, marker: bytes, start: tuple[int, int, int], end: tuple[int, int, int]) -> list[bytes]:
        """Frames of the text between two places.  The first one opens with the marker."""
        (first, skip, _), (last, stop, _) = start, end
        opening, whole = marker, first
        if skip or first == last:
            data = self.unpacker.decompress(self.frames[first])[skip : stop if first == last else None] if first < len(self.frames) else b""
            opening, whole = marker + data, first + 1
        out = [self.packer.compress(opening), *self.frames[whole:last]]
        if stop and last > first:
            out.append(self.packer.compress(self.unpacker.decompress(self.frames[last])[:stop]))
        return out


_OUTPUT = "n long, form string, prefix_chars long, middle_chars long, output array<binary>"


def rearrange(framed: DataFrame, seed: int = SEED) -> DataFrame:
    """Per framed text: ``doc_id``, its units ``n``, its ``form``, the characters of prefix and
    middle (null if plain), and the ``output`` as frames that follow one another.

    A text without units and one that holds a marker stay plain.  In the other forms every
    marker opens a frame.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list] = [[], [], [], [], []]
            for row in _rows(batch):
                text = _Framed(row["frames"], row["unit_ends"], row["char_ends"])
                n = row["unit_ends"][-1] if row["unit_ends"] else 0
                form, first, second = plan_cut(row["doc_id"], n, row["marked"], seed)
                values = (n, form, None, None, row["frames"])
                if form != "plain":
                    places = [(0, 0, 0), text.place(first), text.place(second), (len(text.frames), 0, 0)]
                    prefix, middle, suffix = (
                        text.part(marker, places[k], places[k + 1]) for k, marker in enumerate((PREFIX, MIDDLE, SUFFIX))
                    )
                    output = [*prefix, *suffix, *middle] if form == "psm" else [*suffix, *prefix, *middle]
                    values = (n, form, places[1][2], places[2][2] - places[1][2], output)
                for column, value in zip(columns, values, strict=True):
                    column.append(value)
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.list_(pa.binary()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
            )

    id_type = framed.schema["doc_id"].dataType.simpleString()
    return framed.mapInArrow(cut, f"doc_id {id_type}, {_OUTPUT}")


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """The rows one by one, so that only one text's frames are held as Python objects."""
    for at in range(batch.num_rows):
        yield {name: batch.column(name)[at].as_py() for name in batch.schema.names}


def restored(output: Iterable[bytes], form: str) -> Iterator[bytes]:
    """The original text, piece by piece, from the frames of an output and its form."""
    unpack = zstandard.ZstdDecompressor().decompress
    if form == "plain":
        yield from map(unpack, output)
        return
    parts: dict[bytes, list[bytes]] = {}
    current: list[bytes] = []
    for frame in output:
        if (opening := zstandard.ZstdDecompressor().stream_reader(frame).read(3)) in (PREFIX, SUFFIX, MIDDLE):
            current = parts[opening] = []
        current.append(frame)
    for marker in (PREFIX, MIDDLE, SUFFIX):
        yield unpack(parts[marker][0])[len(marker) :]
        yield from map(unpack, parts[marker][1:])


def digests(rearranged: DataFrame) -> DataFrame:
    """Replace ``output`` by ``output_sha256`` and ``restored_sha256``, the latter of the text
    rebuilt from output and form.  Both are read frame by frame."""

    def digest(chunks: Iterable[bytes]) -> str:
        total = hashlib.sha256()
        for chunk in chunks:
            total.update(chunk)
        return total.hexdigest()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            sums: list[tuple[str, str]] = []
            for at in range(batch.num_rows):
                output = batch.column("output")[at].as_py()
                sums.append((digest(map(unpack, output)), digest(restored(output, batch.column("form")[at].as_py()))))
            kept = batch.select([name for name in batch.schema.names if name != "output"])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array([a for a, _ in sums], pa.string()), pa.array([b for _, b in sums], pa.string())],
                [*kept.schema.names, "output_sha256", "restored_sha256"],
            )

    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rearranged.schema if f.name != "output")
    return rearranged.mapInArrow(read, f"{kept}, output_sha256 string, restored_sha256 string")


def read_outputs(rearranged: DataFrame) -> DataFrame:
    """The outputs as texts: ``doc_id``, ``form`` and ``output``."""

    @F.arrow_udf("string")
    def unpacked(outputs: pa.Array) -> pa.Array:
        unpack = zstandard.ZstdDecompressor().decompress
        return pc.cast(pa.array([b"".join(map(unpack, frames.as_py())) for frames in outputs], pa.binary()), pa.string())

    return rearranged.select("doc_id", "form", unpacked("output").alias("output"))


def fill_in_middle_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all documents in frames under the shared folder, rearrange them for training on
    missing middles, and return cuts and digests."""
    framed = frame_texts(read_table(spark, data_dir, "documents"))
    return digests(rearrange(write_and_read(framed, fresh_path(spark, "text-frames"))))
