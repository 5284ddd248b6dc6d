"""Line-first quality cleaning, with DataFrame functions only.

Punctuation, navigation and boilerplate rules judge each line; failing lines are removed,
and a document that loses too much of its text, or fails the whole-text rules on length
and repetition, is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from anomalab.sources.tables import read_table

SPACES = r"[ \t-\r]+"
SYMBOLS = "[#*$%&|<>]"
#: Phrases of navigation bars and page furniture, matched in lower case.
FURNITURE = (
    r"cookie|javascript|click here|read more|sign in|log ?in|subscribe|newsletter|"
    r"all rights reserved|terms of (use|service)|privacy policy|share (this|on)|"
    r"back to top|skip to content|next page|previous page"
)
FEWEST_WORDS = 50
MOST_REPEATED_PERCENT = 50
MOST_SYMBOLS_PER_WORD = 0.3
MOST_LOST_SHARE = 0.4


def line_passes(line: Column) -> Column:
    """Whether a line reads like prose: it is not mostly symbols, does not consist of links set
    apart by bars or arrows, and is not a short line of page furniture."""
    words = F.size(F.split(F.trim(line), SPACES))
    symbols = F.regexp_count(line, F.lit(SYMBOLS))
    navigation = (words <= 12) & F.lower(line).rlike(FURNITURE)
    separators = F.regexp_count(line, F.lit("[|»›>]"))
    links = (separators >= 3) & (separators * 4 >= words)
    return ~(navigation | links | (symbols > MOST_SYMBOLS_PER_WORD * words + 2))


def _repeated_windows(windows: Column) -> Column:
    """Positions, in a sorted array of (hash, position), of windows whose hash has a neighbour."""
    same = lambda w, i: F.coalesce(F.get(windows, i)["hash"] == w["hash"], F.lit(False))
    return F.transform(F.filter(windows, lambda w, i: same(w, i - 1) | same(w, i + 1)), lambda w: w["at"])


def clean(docs: DataFrame, text: str = "text") -> DataFrame:
    """Judge every document and add the cleaning columns to it.

    Adds ``clean_text`` (the lines that pass, in order), ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words`` (words in three-word windows found
    twice or more), ``lost_share``, ``base_failed`` and ``kept``; input columns of these names
    are replaced.  Null, empty and blank texts have no words and are rejected.  Each step is
    its own projection, so that no array is computed once per element of another.
    """
    added = ("clean_text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "lost_share", "base_failed", "kept")
    own = [c for c in docs.columns if c not in added]
    body = F.coalesce(docs[text], F.lit(""))
    split = docs.select(
        *[docs[c] for c in own],
        body.alias("_text"),
        F.filter(F.split(body, SPACES), lambda w: w != "").alias("_words"),
        F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^ \t-\r]")).alias("_lines"),
    )
    words, count = F.col("_words"), F.size("_words")
    windows = F.transform(
        F.when(count >= 3, F.sequence(F.lit(0), count - 3)).otherwise(F.array().cast("array<int>")),
        lambda i: F.struct(F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("at")),
    )
    counted = split.select(
        *own,
        "_lines",
        count.cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.sort_array(windows).alias("_windows"),
        F.filter("_lines", line_passes).alias("_passed"),
    )
    repeated = counted.withColumn("_at", _repeated_windows(F.col("_windows")))
    covered = F.array_distinct(F.flatten(F.transform("_at", lambda i: F.array(i, i + 1, i + 2))))
    letters = lambda lines: F.length(F.array_join(lines, ""))
    judged = repeated.withColumns({
        "clean_text": F.array_join("_passed", "\n"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.size(covered).cast("long"),
        "lost_share": F.coalesce(1 - F.try_divide(letters("_passed"), letters("_lines")), F.lit(1.0)),
    })
    failed = (F.col("n_words") < FEWEST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    )
    return judged.select(
        *own, *added[:7], failed.alias("base_failed"), (~failed & (F.col("lost_share") <= MOST_LOST_SHARE)).alias("kept")
    )


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaning counts and verdict of every document, with the share of text its lines lost."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return clean(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost_share"
    )
