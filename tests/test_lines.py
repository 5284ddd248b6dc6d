"""Parsing and validation of labeled lines on hand-made lines, odd ones included."""

from anomalab.sources import lines

# Made-up lines for the test: two features, then a class token.
CASES = [
    (1, "1,2.5,anomaly", [1.0, 2.5], 0.0, None),
    (2, "1,2.5,normal", [1.0, 2.5], 1.0, None),
    (3, "1e3, -2 ,other", [1000.0, -2.0], 1.0, None),
    (4, "1,2,Anomaly", [1.0, 2.0], 1.0, None),
    (5, "1,2, anomaly", [1.0, 2.0], 1.0, None),
    (6, '1,2,"anomaly"', [1.0, 2.0], 1.0, None),
    (7, "1,2,anomaly,,", [1.0, 2.0], 0.0, None),
    (8, "1,,normal", None, 1.0, "not_numeric"),
    (9, "a,b,class", None, 1.0, "not_numeric"),
    (10, ",,,", None, 1.0, "no_features"),
    (11, "1,2,", None, 1.0, "wrong_width"),
    (12, "1,2,3,normal", None, 1.0, "wrong_width"),
    (13, "", None, 1.0, "no_features"),
    (14, "NaN,2,normal", None, 1.0, "not_finite"),
    (15, "1,2,anomaly\r", [1.0, 2.0], 0.0, None),
    (16, "1,1e999,normal", None, 1.0, "not_finite"),
    (17, "+.5,7.,anomaly", [0.5, 7.0], 0.0, None),
]


def _lines(spark):
    return spark.createDataFrame([(i, "f", v) for i, v, *_ in CASES], "line_id long, file_name string, value string")


def test_classification_matches_hand_results(spark):
    got = {r["line_id"]: r for r in lines.classify_lines(_lines(spark), width=2).collect()}
    for line_id, _, features, label, reason in CASES:
        row = got[line_id]
        assert row["reason"] == reason, line_id
        assert row["label"] == label, line_id
        if reason is None:
            assert row["features"] == features, line_id


def test_every_line_lands_once(spark):
    df = _lines(spark)
    valid = lines.load_labeled_lines(df, width=2).select("line_id")
    bad = lines.quarantine_bad_lines(df, width=2).select("line_id")
    ids = [r[0] for r in valid.union(bad).collect()]
    assert sorted(ids) == [c[0] for c in CASES]


def test_parse_marks_unparsable_fields(spark):
    got = {r["line_id"]: r for r in lines.parse_features(_lines(spark)).collect()}
    assert got[8]["features"] == [1.0, None]
    assert got[13]["width"] == 0 and got[13]["features"] == []
    assert got[14]["width"] == 2


def test_written_tables_partition_the_lines(spark, tmp_path):
    labeled, quarantine = lines.load_and_quarantine(_lines(spark), str(tmp_path / "lines"), width=2)
    assert labeled.count() + quarantine.count() == len(CASES)
    assert set(quarantine.columns) == {"line_id", "file_name", "value", "reason"}


def test_very_wide_lines_are_rejected_for_their_width(spark):
    wide = [(n, "f", ",".join(["1.5"] * n) + ",normal") for n in (2_500, 100_000)]
    table = spark.createDataFrame(wide, "line_id long, file_name string, value string")
    got = {r["line_id"]: (r["width"], r["reason"]) for r in lines.classify_lines(table, width=41).collect()}
    assert got == {n: (n, "wrong_width") for n, *_ in wide}


def test_text_lines_keep_their_ids_however_files_are_cut(spark, tmp_path):
    from anomalab.operators import split

    (tmp_path / "a.csv").write_text("".join(f"{i},{i * i},normal\n" for i in range(3000)))
    (tmp_path / "b.csv").write_text("7,8,anomaly\r\n\n9,10,normal")
    expected = [f"{i},{i * i},normal" for i in range(3000)] + ["7,8,anomaly\r", "", "9,10,normal"]
    found, blocks = [], []
    for block_size in ("64m", "5000b"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", block_size)
        try:
            table = lines.read_text_lines(spark, str(tmp_path))
            found.append(split.keyed_split(table, 100).select("line_id", "value", "is_train").orderBy("line_id").collect())
            blocks.append(spark.read.text(str(tmp_path)).select("_metadata.file_block_start").distinct().count())
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert blocks[0] == 1 and blocks[1] > 5
    assert found[0] == found[1]
    assert [(r["line_id"], r["value"]) for r in found[0]] == list(enumerate(expected))


def test_fields_of_number_characters_are_still_checked(spark):
    """Fields made of digits, signs, dots and exponents count only where they form a number."""
    fields = {"1-2": None, "": None, " ": None, ".": None, "1e": None, "+-1": None, "1 2": None,
              "1.": 1.0, ".5": 0.5, " +1E2 ": 100.0, "-0": 0.0, "1e999": float("inf"), "1d": None, "0x1p3": None}
    rows = [(k, "f", f"7,{field},3,e5,,") for k, field in enumerate(fields)]
    found = lines.classify_lines(spark.createDataFrame(rows, "line_id long, file_name string, value string"), width=3)
    reasons = {None: "not_numeric", float("inf"): "not_finite"}
    for row, value in zip(found.orderBy("line_id").collect(), fields.values(), strict=True):
        assert (row["token"], row["features"], row["reason"]) == ("e5", [7.0, value, 3.0], reasons.get(value))
