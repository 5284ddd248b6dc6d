"""Word counting splits on ASCII whitespace only and keeps case and punctuation."""

from anomalab.operators import text


def test_word_count_hand_case(spark):
    # Made-up note bodies for the test.
    df = spark.createDataFrame([("a b  a",), ("A\tb.",), ("",), (None,), ("x y\r\nz\f",)], "body string")
    got = {r["word"]: r["count"] for r in text.word_count(df).collect()}
    assert got == {"a": 2, "b": 1, "A": 1, "b.": 1, "x y": 1, "z": 1}


def test_top_words_rank_and_ties(spark):
    df = spark.createDataFrame([("b a c b a d",)], "body string")
    top = text.top_words(text.word_count(df), 3).collect()
    assert [(r["rank"], r["word"], r["count"]) for r in top] == [(1, "a", 2), (2, "b", 2), (3, "c", 1)]
