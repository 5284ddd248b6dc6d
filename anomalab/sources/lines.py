"""Headerless comma-separated labeled lines: scanning, parsing, labeling and validation.

A line holds numeric feature fields followed by a class token.  Before splitting, one
trailing carriage return and then every trailing comma are dropped.  The last field is
the class token; the fields before it are the features.  A token equal to the negative
token (``anomaly`` by default, compared exactly, without trimming or case folding) gives
label 0.0, anything else 1.0.

Parsing is all column expressions and higher-order functions, so it runs inside the JVM
on every executor; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from anomalab.functions.columns import DECIMAL_PATTERN, drop_one_trailing

DEFAULT_WIDTH = 41
NEGATIVE_TOKEN = "anomaly"

# Quarantine reasons, in the order they are checked.
NO_FEATURES = "no_features"
WRONG_WIDTH = "wrong_width"
NOT_NUMERIC = "not_numeric"
NOT_FINITE = "not_finite"


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of plain text files as ``line_id``, ``file_name`` and ``value``.

    ``line_id`` counts the lines of all files from 0, by file name and then position.  Files
    are read in blocks; each block's number of lines tells where the next one starts, so the
    ids, and every split keyed by them, are the same however the files are cut.
    """
    rows = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
        "value",
    )
    blocks = rows.groupBy("file_name", "_block").agg(F.min("_row").alias("_first"), F.count("*").alias("_lines"))
    # One row per block, so this window stays small.
    earlier = Window.orderBy("file_name", "_block").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) - F.col("_first")
    return rows.join(blocks.select("file_name", "_block", shift.alias("_shift")), ["file_name", "_block"]).select(
        (F.col("_row") + F.col("_shift")).alias("line_id"), "file_name", "value"
    )


def read_line_files(spark: SparkSession, path: str) -> DataFrame:
    """The lines of plain text files as ``file_name``, ``line_number`` and ``value``.

    LF, CR LF and a lone CR end a line; a byte-order mark that opens a file is left out.  Line
    numbers count from 1 in each file, blank lines included, and are the same however the
    files are cut, ordered or read in parallel.  Where the folder names its files by folders
    ``file_name=...``, that is the name; otherwise it is the file's own.
    """
    # Spark escapes these names as in addresses, but for the plus sign.
    files, name = spark.read.text(path), F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    if "file_name" in files.columns:
        # Read as text: left to itself, Spark would take a name such as 007 for a number.
        files, name = spark.read.schema("value string, file_name string").text(path), F.col("file_name")
    rows = files.select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
        name.alias("file_name"),
        "value",
    )
    blocks = rows.groupBy("_path", "_block").agg(F.min("_row").alias("_first"), F.count("*").alias("_lines"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) - F.col("_first") + 1
    return rows.join(blocks.select("_path", "_block", shift.alias("_shift")), ["_path", "_block"]).select(
        "file_name", (F.col("_row") + F.col("_shift")).alias("line_number"), "value"
    )


def load_line_files(
    spark: SparkSession, source: str, path: str, width: int = DEFAULT_WIDTH, negative_token: str = NEGATIVE_TOKEN
) -> tuple[DataFrame, DataFrame]:
    """Load the text files under ``source`` and return the labeled table and the quarantine.

    Both are written in one pass, as the folders ``part=labeled`` and ``part=quarantine`` of
    ``path``, so every line is in exactly one of them.
    """
    rejected = F.col("reason").isNotNull()
    judged = classify_lines(read_line_files(spark, source), width, negative_token)
    judged.select(
        "file_name", "line_number",
        *[F.when(~rejected, F.col(c)).alias(c) for c in ("features", "label")],
        *[F.when(rejected, F.col(c)).alias(c) for c in ("value", "reason")],
        F.when(rejected, "quarantine").otherwise("labeled").alias("part"),
    ).write.mode("overwrite").partitionBy("part").parquet(path)
    written = spark.read.schema(
        "file_name string, line_number long, features array<double>, label double, value string, reason string, part string"
    ).parquet(path)
    labeled = written.where("part = 'labeled'").select("file_name", "line_number", "features", "label")
    return labeled, written.where("part = 'quarantine'").select("file_name", "line_number", "value", "reason")


def split_line(lines: DataFrame) -> DataFrame:
    """Add ``token`` (the class token) and ``fields`` (the raw feature texts) to each line."""
    body = F.rtrim(drop_one_trailing(F.col("value"), r"\r"), F.lit(","))
    parts = F.split(F.col("_body"), ",", -1)
    return lines.withColumn("_body", body).withColumn("_parts", parts).select(
        "*",
        F.element_at("_parts", -1).alias("token"),
        F.slice("_parts", 1, F.size("_parts") - 1).alias("fields"),
    ).drop("_parts")


# A body whose feature fields hold no characters but those of decimal numbers, and blanks.  In
# such a field a cast gives a number exactly where the decimal pattern matches.  Most lines look
# like this, and one look at each character confirms it: the repeat is possessive, so it never
# steps back.
_PLAIN_BODY = r"^[0-9+\-.eE, ]*+[^,]*\z"


def _parse_field(x):
    t = F.trim(x)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double")).when(
        t == F.lit("NaN"), F.lit(float("nan"))
    )


def with_parsed_features(lines: DataFrame) -> DataFrame:
    """Add ``width``, ``features`` (doubles; null where a field is not a decimal number) and
    ``all_decimal`` (every feature field is a decimal number).

    Lines without other characters than those of numbers are cast field by field; only the other
    lines are examined field by field.
    """
    split = split_line(lines)
    # One array cast (code-generated) instead of a per-field lambda.
    fast = F.col("fields").try_cast("array<double>")
    slow = F.transform("fields", _parse_field)
    # Searched for a value that it lacks, an array gives null if it holds nulls, else false.
    complete = F.array_contains("features", float("nan")).isNotNull()
    return (
        split.withColumn("width", F.size("fields").cast("int"))
        .withColumn("_plain", F.col("_body").rlike(_PLAIN_BODY))
        .withColumn("features", F.when(F.col("_plain"), fast).otherwise(slow))
        .withColumn("all_decimal", F.col("_plain") & complete)
        .drop("_body", "_plain")
    )


def label_of(token, negative_token: str = NEGATIVE_TOKEN):
    """0.0 when the token equals the negative token exactly, else 1.0."""
    return F.when(token == F.lit(negative_token), F.lit(0.0)).otherwise(F.lit(1.0))


def parse_features(lines: DataFrame) -> DataFrame:
    """Per line: line_id, width and the parsed feature values (no width check)."""
    return with_parsed_features(lines).select("line_id", "width", "features")


def encode_label(lines: DataFrame, negative_token: str = NEGATIVE_TOKEN) -> DataFrame:
    """Per line: line_id, class token and numeric label."""
    return split_line(lines).select(
        "line_id", "token", label_of(F.col("token"), negative_token).alias("label")
    )


def classify_lines(
    lines: DataFrame, width: int = DEFAULT_WIDTH, negative_token: str = NEGATIVE_TOKEN
) -> DataFrame:
    """Every line with its parsed features, label and the first rule it breaks (null if valid)."""
    parsed = with_parsed_features(lines)
    has_null = F.exists("features", lambda x: x.isNull())
    has_nan = F.exists("features", lambda x: F.isnan(x))
    has_infinite = F.array_contains("features", float("inf")) | F.array_contains("features", float("-inf"))
    # Decimal text never reads as NaN, so all-decimal lines only need the (code-generated)
    # infinity test; the lambdas run only for the rare other lines.
    reason = (
        F.when(F.col("width") == 0, F.lit(NO_FEATURES))
        .when(F.col("width") != F.lit(width), F.lit(WRONG_WIDTH))
        .when(F.col("all_decimal"), F.when(has_infinite, F.lit(NOT_FINITE)))
        .when(has_null, F.lit(NOT_NUMERIC))
        .when(has_nan | has_infinite, F.lit(NOT_FINITE))
    )
    classified = parsed.withColumn("reason", reason).withColumn("label", label_of(F.col("token"), negative_token))
    # Emit each classified line through a one-element generator.  Filters on its output
    # (valid or quarantined) cannot be pushed below a generator, so the parse runs once per
    # line instead of being inlined into every predicate that mentions it.
    keep = [c for c in classified.columns if c not in ("fields", "all_decimal")]
    return classified.select(F.inline(F.array(F.struct(*keep))))


def valid_rows(classified: DataFrame) -> DataFrame:
    """The labeled table: line_id, features (array<double>), label."""
    return classified.where(F.col("reason").isNull()).select("line_id", "features", "label")


def quarantined_rows(classified: DataFrame) -> DataFrame:
    """The quarantine: every rejected line as stored, with its reason."""
    return classified.where(F.col("reason").isNotNull()).select(
        "line_id", "file_name", "value", "reason"
    )


def load_labeled_lines(
    lines: DataFrame, width: int = DEFAULT_WIDTH, negative_token: str = NEGATIVE_TOKEN
) -> DataFrame:
    """Valid labeled rows of a set of lines (see :func:`classify_lines`)."""
    return valid_rows(classify_lines(lines, width, negative_token))


def quarantine_bad_lines(lines: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Rejected lines with the first rule each breaks."""
    return quarantined_rows(classify_lines(lines, width))


WRITTEN_LINES = (
    "line_id long, features array<double>, label double, file_name string, value string, reason string, "
    "rejected boolean"
)


def load_and_quarantine(
    lines: DataFrame, path: str, width: int = DEFAULT_WIDTH, negative_token: str = NEGATIVE_TOKEN
) -> tuple[DataFrame, DataFrame]:
    """Validate every line and write the labeled table and the quarantine in one pass.

    They are the folders ``rejected=false`` and ``rejected=true`` of ``path``, so every
    line_id lands in exactly one of the two.  Returns both, as :func:`read_loaded` does.
    """
    rejected = F.col("reason").isNotNull()
    classify_lines(lines, width, negative_token).select(
        "line_id",
        *[F.when(~rejected, F.col(c)).alias(c) for c in ("features", "label")],
        *[F.when(rejected, F.col(c)).alias(c) for c in ("file_name", "value", "reason")],
        rejected.alias("rejected"),
    ).write.mode("overwrite").partitionBy("rejected").parquet(path)
    return read_loaded(lines.sparkSession, path)


def read_loaded(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The labeled table and the quarantine written by :func:`load_and_quarantine`."""
    written = spark.read.schema(WRITTEN_LINES).parquet(path)
    labeled = written.where(~F.col("rejected")).select("line_id", "features", "label")
    return labeled, written.where("rejected").select("line_id", "file_name", "value", "reason")


def label_token_profile(lines: DataFrame, negative_token: str = NEGATIVE_TOKEN) -> DataFrame:
    """Lines per exact class token, with the label each token maps to."""
    return (
        encode_label(lines, negative_token)
        .groupBy("token")
        .agg(F.first("label").alias("label"), F.count(F.lit(1)).alias("lines"))
    )


def line_width_profile(lines: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Lines per file and feature-field count, flagging the expected width."""
    return (
        split_line(lines)
        .groupBy("file_name", F.size("fields").cast("int").alias("width"))
        .agg(F.count(F.lit(1)).alias("lines"))
        .withColumn("expected", F.col("width") == F.lit(width))
    )


def duplicate_lines_report(lines: DataFrame) -> DataFrame:
    """Stored values that occur under two or more line_ids, byte for byte."""
    return (
        lines.groupBy("value")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("line_id").alias("first_line_id"))
        .where(F.col("copies") >= 2)
    )


def preview_rows(labeled: DataFrame, n: int = 20) -> DataFrame:
    """The n labeled rows with the smallest line_id (a distributed top-k, not a sort)."""
    return labeled.orderBy("line_id").limit(n)
