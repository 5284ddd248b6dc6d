"""Reusable column expressions.  All are built-in Spark expressions (no Python UDFs), so
they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Clean class labels a record may carry after normalisation.
ANOMALY = "anomaly"
NORMAL = "normal"

# A decimal number: optional sign, digits with an optional fraction (or a bare fraction),
# optional exponent.  Anything else in a feature field is not a number.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

MICROS_PER_DAY = 86_400_000_000


def drop_one_trailing(col: Column, char_regex: str) -> Column:
    """Remove one trailing character matched by ``char_regex`` (\\z anchors at the very end)."""
    return F.regexp_replace(col, char_regex + r"\z", "")


def clean_class(col: Column) -> Column:
    """Trim, lower-case and drop one trailing dot; null unless the result is a known class."""
    stripped = drop_one_trailing(F.lower(F.trim(col)), r"\.")
    return F.when(stripped.isin(ANOMALY, NORMAL), stripped)


def class_to_label(clean: Column) -> Column:
    """0.0 for an anomaly, 1.0 for a normal record, null otherwise."""
    return F.when(clean == ANOMALY, F.lit(0.0)).when(clean == NORMAL, F.lit(1.0))


def utc_day(ts: Column) -> Column:
    """Calendar day of a timestamp in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Difference of two timestamps in seconds, with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def hash_bucket(seed: Column | int, key: Column, buckets: int = 10_000) -> Column:
    """Keyed split bucket: first 8 hex digits of md5('<seed>:<key>') as an integer, mod buckets.

    The bucket depends only on the seed and the key, never on partitioning or row order.
    """
    seed_col = seed if isinstance(seed, Column) else F.lit(seed)
    digest = F.md5(F.concat(seed_col.cast("string"), F.lit(":"), key.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % F.lit(buckets)).cast("int")
