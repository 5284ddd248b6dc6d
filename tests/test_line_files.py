"""Loading plain text files: line numbers, line ends, byte-order marks and the quarantine."""

import pytest

from anomalab.sources import lines

GOOD = ",".join(["1"] * 41)


@pytest.fixture()
def folder(tmp_path):
    """Made-up files: every kind of line end, a lone carriage return inside a value, blank lines,
    and marks at the start of a file and elsewhere."""
    files = {
        "a.txt": f"﻿{GOOD},anomaly\n\n{GOOD},normal\r\n{GOOD},x\r{GOOD},anomaly\nshort,anomaly",
        "b.txt": "".join(f"{i}{GOOD[1:]},normal\r\n" for i in range(10, 400)) + f"﻿{GOOD},normal\n",
        "c.txt": "",
        "d+e %2Fé.txt": f"{GOOD},line separator\x0b\x0c\x85\n",
    }
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    return str(tmp_path)


@pytest.mark.parametrize("bytes_per_split", [97, 1000, 128 << 20])
def test_numbers_and_values_do_not_depend_on_splits(spark, folder, tmp_path_factory, bytes_per_split):
    spark.conf.set("spark.sql.files.maxPartitionBytes", bytes_per_split)
    spark.conf.set("spark.sql.files.openCostInBytes", 1)
    try:
        labeled, quarantine = lines.load_line_files(spark, folder, str(tmp_path_factory.mktemp("loaded")))
        good = {(r["file_name"], r["line_number"]): (r["features"][0], r["label"]) for r in labeled.collect()}
        bad = {(r["file_name"], r["line_number"]): (r["value"], r["reason"]) for r in quarantine.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    wanted = {("a.txt", 1): (1.0, 0.0), ("a.txt", 3): (1.0, 1.0), ("a.txt", 4): (1.0, 1.0), ("a.txt", 5): (1.0, 0.0)}
    wanted |= {("b.txt", i - 9): (float(i), 1.0) for i in range(10, 400)}
    assert good == wanted | {("d+e %2Fé.txt", 1): (1.0, 1.0)}
    assert bad == {
        ("a.txt", 2): ("", "no_features"), ("a.txt", 6): ("short,anomaly", "wrong_width"),
        ("b.txt", 391): (f"﻿{GOOD},normal", "not_numeric"),
    }


def test_names_from_folders_stay_as_stored(spark, tmp_path):
    rows = [("007", GOOD + ",anomaly"), ("2026-03-02", GOOD + ",normal"), ("a/b=c", GOOD + ",normal")]
    source = str(tmp_path / "source")
    spark.createDataFrame(rows, "file_name string, value string").write.partitionBy("file_name").text(source)
    labeled, _ = lines.load_line_files(spark, source, str(tmp_path / "out"))
    assert sorted(r["file_name"] for r in labeled.collect()) == ["007", "2026-03-02", "a/b=c"]
