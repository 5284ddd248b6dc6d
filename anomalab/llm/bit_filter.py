"""Bit filters: which of many rows may have one of a set of keys, told without a join."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Size of a filter: 2**26 bits, 8 MB.
FILTER_BITS = 26


def bit_filter(hashes: DataFrame) -> np.ndarray:
    """One bit for each possible value of the leading bits of ``key``, of fixed size for any table."""
    value = F.shiftrightunsigned("key", 64 - FILTER_BITS) + 1
    parts = hashes.groupBy(F.bitmap_bucket_number(value).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(value)).alias("bits")
    )
    bits = np.zeros(1 << FILTER_BITS - 3, np.uint8)
    for row in parts.toLocalIterator():
        start = (row["part"] - 1) * len(row["bits"])
        bits[start : start + len(row["bits"])] = np.frombuffer(row["bits"], np.uint8)
    return bits


def held(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """For unsigned hashes, 1 where the filter has their bit and 0 elsewhere."""
    value = hashes >> np.uint64(64 - FILTER_BITS)
    return bits[value >> np.uint64(3)] >> (value & np.uint64(7)).astype(np.uint8) & 1


def may_be_in(keys: DataFrame, column: str) -> Column:
    """Whether a row's ``column`` may be among the values of that column in ``keys``: true for all
    that are, and for few others.  Wide rows that it rules out need not move for a join."""
    hashed = F.xxhash64(column)
    bits = keys.sparkSession.sparkContext.broadcast(bit_filter(keys.select(hashed.alias("key"))))

    @F.arrow_udf("boolean")
    def listed(hashes: pa.Array) -> pa.Array:
        return pa.array(held(bits.value, hashes.to_numpy(zero_copy_only=False).view(np.uint64)).astype(bool))

    return listed(hashed)
