"""Fill-in-the-middle texts against a version that works on whole Python strings."""

import hashlib
import os
import random
import re

import pytest

from anomalab.llm import fill_in_middle

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def whole_text(doc_id, text):
    """(n, form, prefix characters, middle characters, output) of one text."""
    text = text or ""
    units = TOKEN.findall(text)
    digest = sha256(f"42:{doc_id}")
    one, two, three, four = (int(digest[8 * k : 8 * k + 8], 16) for k in range(4))
    first, second = sorted((one % (len(units) + 1), two % (len(units) + 1)))
    if not text or re.search("<[PSM]>", text) or three % 100 >= 50:
        return len(units), "plain", None, None, text
    prefix, middle, suffix = ("".join(x) for x in (units[:first], units[first:second], units[second:]))
    if four % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with halves of markers, all kinds of white space and many scripts."""
    rng = random.Random(1)
    bits = ["a", "é", "  ", "\n", "\x0b", "x<", "P>", "漢字", " ", "😀", "\x00"]
    rows = [(i, "".join(rng.choice(bits) for _ in range(rng.randint(0, 60)))) for i in range(200)]
    rows += [(1000 + i, text) for i, text in enumerate([None, "", "  \n", "a <P> b", "<M>", "word " * 50_000, "y" * 300_000] * 4)]
    return rows


@pytest.mark.parametrize("frame_bytes", [1, 8, fill_in_middle.FRAME_BYTES])
def test_cuts_outputs_and_digests_match_whole_texts(spark, texts, frame_bytes):
    docs = spark.createDataFrame([(*row, "x") for row in texts], "doc_id long, text string, form string")
    moved = fill_in_middle.rearrange(fill_in_middle.frame_texts(docs, frame_bytes))
    found = {r["doc_id"]: r for r in fill_in_middle.digests(moved).collect()}
    outputs = {r["doc_id"]: r["output"] for r in fill_in_middle.read_outputs(moved).collect()}
    assert len(found) == len(texts)
    for doc_id, text in texts:
        *cut, output = whole_text(doc_id, text)
        row = found[doc_id]
        assert [row["n"], row["form"], row["prefix_chars"], row["middle_chars"]] == cut
        assert outputs[doc_id] == output
        assert row["output_sha256"] == sha256(output)
        assert row["restored_sha256"] == sha256(text or "")


def test_frames_are_independent_and_counts_are_cumulative(spark):
    text = "one two  three\nfour " * 10
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    row = fill_in_middle.frame_texts(docs, 16).first()
    assert len(row["frames"]) > 5
    assert row["unit_ends"][-1] == len(TOKEN.findall(text)) and row["char_ends"][-1] == len(text)
    third = fill_in_middle.zstandard.ZstdDecompressor().decompress(row["frames"][2]).decode()
    assert third == text[row["char_ends"][1] : row["char_ends"][2]]


def test_repeated_and_null_ids_and_an_empty_table(spark):
    rows = [(None, "no id at all"), (7, "same id"), (7, "same id, another text"), (7, "same id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = fill_in_middle.digests(fill_in_middle.rearrange(fill_in_middle.frame_texts(docs)))
    assert sorted(r["restored_sha256"] for r in found.collect()) == sorted(sha256(text) for _, text in rows)
    assert fill_in_middle.digests(fill_in_middle.rearrange(fill_in_middle.frame_texts(docs.limit(0)))).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_documents(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip("this data folder is not there")
    rows = spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text").collect()
    wanted = sorted((doc_id, sha256(whole_text(doc_id, text)[4]), sha256(text or "")) for doc_id, text in rows)
    found = fill_in_middle.fill_in_middle_texts(spark, path)
    assert sorted((r["doc_id"], r["output_sha256"], r["restored_sha256"]) for r in found.collect()) == wanted
