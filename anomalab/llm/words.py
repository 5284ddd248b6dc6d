"""Words of many texts at once, as numpy arrays over the UTF-8 bytes of an Arrow column.

Operators that look at every word of a corpus hash words here instead of looping over
Python strings.  A word is a run of bytes outside a separator set; hashes have 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\v\f\r"
PIECE_BYTES = 4_000_000
_MIX = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """``hashes[i]`` is the hash of word i; text t has words ``first[t]`` to ``first[t + 1]``."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and where each text starts (one more than texts).
    Null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def pieces(batches: Iterable[pa.RecordBatch], column: str = "text", most: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows with about ``most`` bytes of text (one row at
    least), so that the arrays made from them stay small."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total, at = np.cumsum(sizes, dtype=np.int64), 0
        while at < batch.num_rows:
            base = total[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(total, base + most, "right")))
            yield batch.slice(at, end - at)
            at = end


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection)."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, taken eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray(len(data) + 1, "<u8", padded, 0, (1,))
    left = ends - starts
    hashes = mix(left.astype(np.uint64) + np.uint64(1))
    rows, at = np.arange(len(starts)), starts
    while len(rows):
        kept = np.minimum(left, 8).astype(np.uint64)
        value = eights[at] & (np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(8) * (np.uint64(8) - kept)))
        hashes[rows] = mix(hashes[rows] * np.uint64(31) + value)
        more = left > 8
        rows, at, left = rows[more], at[more] + 8, left[more] - 8
    return hashes


def _lookup(chars: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[np.frombuffer(chars, np.uint8)] = True
    return table


#: Everything in ASCII but letters and digits; bytes of other characters belong to words.
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())


def words(texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = True) -> Words:
    """Split every text at runs of ``separators`` and hash its words, by default with A-Z
    as lower case.  Words never cross texts."""
    data, offsets = text_bytes(texts)
    if lower and len(data):
        table = np.arange(256, dtype=np.uint8)
        table[65:91] += 32
        data = table[data]
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), np.zeros(len(offsets), np.int64), none, none, data)
    inside = ~_lookup(separators)[data]
    cuts = np.zeros(len(data) + 1, bool)
    cuts[offsets] = True
    before = np.concatenate([[False], inside[:-1]])
    after = np.concatenate([inside[1:], [False]])
    starts = np.flatnonzero(inside & (~before | cuts[:-1]))
    ends = np.flatnonzero(inside & (~after | cuts[1:])) + 1
    return Words(hash_spans(data, starts, ends), np.searchsorted(starts, offsets), starts, ends, data)


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words; runs that cross texts are included, so
    callers keep those that start early enough in their text."""
    if len(hashes) < size:
        return np.zeros(0, np.uint64)
    count = len(hashes) - size + 1
    out = np.zeros(count, np.uint64)
    for k in range(size):
        out = mix(out * np.uint64(31) + hashes[k : k + count])
    return out


def run_starts(lengths: np.ndarray) -> np.ndarray:
    """For runs of the given lengths laid end to end: each element's position in its run."""
    total = int(lengths.sum())
    return np.arange(total) - np.repeat(np.cumsum(lengths) - lengths, lengths)
