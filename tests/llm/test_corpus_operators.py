"""Corpus operators against brute force on small tables made up for these tests: nulls, empty
and repeated texts, repeated ids, and a column whose name clashes with a result's."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from anomalab.llm import (
    decontamination,
    language_id,
    language_model,
    line_cleaning,
    line_dedup,
    mixing,
    near_duplicates,
    personal_data,
    range_coder,
    repeated_passages,
    token_files,
)

SCHEMA = "doc_id long, text string, lang string, source string, score string"


def _words(rng, n, letters="abcdefg"):
    return ["".join(rng.choice(letters) for _ in range(rng.randint(2, 6))) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    base = _words(rng, 120)
    near = [*base[:60], "changed", *base[61:]]
    passage = " ".join(_words(rng, 20))
    texts = [" ".join(base), " ".join(near), " ".join(base), None, "", " \n ", "a b", "a b", "ab " * 300, "é" * 80]
    texts += [" ".join(_words(rng, 30)) + " " + passage + " " + " ".join(_words(rng, 10)) for _ in range(4)]
    texts += [" ".join(_words(rng, 80, "hijklm")) for _ in range(6)]
    table = [(i, t, "aa" if i < 14 else "hh", f"s{i % 3}" if i % 5 else None, "x") for i, t in enumerate(texts)]
    return [*table, table[0], (3, "same id, another text", None, "s1", "x"), (None, "no id at all", None, None, "x")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_match_all_pairs(docs, rows, empty):
    def shingles(text):
        w = (text or "").split()
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = [shingles(t) for _, t, *_ in rows]
    alike = lambda a, b: len(a & b) >= 0.8 * len(a | b) > 0
    expected = sorted((str(r[0]), sum(alike(sets[i], s) for j, s in enumerate(sets) if j != i)) for i, r in enumerate(rows))
    found = near_duplicates.find_near_duplicates(docs).collect()
    assert sorted((str(r.doc_id), r.n_links) for r in found) == expected
    assert {r.class_id for r in found if r.doc_id in (0, 1, 2)} == {0}
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len({r.component for r in found})
    assert near_duplicates.find_near_duplicates(empty).count() == 0


def test_repeated_passages_match_all_substrings(docs, rows, empty):
    data = [(-1 if i is None else i, (t or "").encode()) for i, t, *_ in rows]
    first = {}
    for i, b in data:
        for k in range(len(b) - 49):
            first[b[k : k + 50]] = min(i, first.get(b[k : k + 50], i))
    expected = []
    for i, b in data:
        gone = {k + j for k in range(len(b) - 49) if first[b[k : k + 50]] < i for j in range(50)}
        kept = bytes(x for k, x in enumerate(b) if k not in gone)
        expected.append((i, len(gone), sum(k - 1 not in gone for k in gone), kept))
    found = repeated_passages.remove_repeated_passages(docs).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_removed, r.n_spans, bytes(r.kept)) for r in found) == sorted(expected)
    assert repeated_passages.remove_repeated_passages(empty).count() == 0


def test_every_copy_in_a_large_group_goes_whole(spark):
    text = " ".join(_words(random.Random(3), 60))
    copies = spark.range(8000).select(F.col("id").alias("doc_id"), F.lit(text).alias("text"))
    left = repeated_passages.remove_repeated_passages(copies).where(F.length("kept") > 0).collect()
    assert [(r.doc_id, r.n_removed, bytes(r.kept)) for r in left] == [(0, 0, text.encode())]


def test_benchmark_passages_with_replaced_words_are_found(spark):
    rng = random.Random(2)
    item, other = _words(rng, 30), _words(rng, 200)
    replaced = [w if k % 7 else "new" for k, w in enumerate(item)]
    texts = [" ".join(other[:50] + item + other[50:]), " ".join(other[:9] + replaced), " ".join(other), None, " ".join(item[:6])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    bench = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "x"), (9, " ".join(item))], "item_id int, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_overlaps(docs, bench).collect()} == {(0, 7), (0, 9), (1, 7), (1, 9)}
    assert {r.doc_id for r in decontamination.decontaminate(docs, bench).collect()} == {2, 3, 4}
    assert decontamination.decontaminate(docs, bench.limit(0)).count() == 5


def test_items_that_share_a_passage_are_all_found(spark):
    passage = " ".join(_words(random.Random(4), 12))
    docs = spark.createDataFrame([(0, f"before {passage} after"), (1, "nothing of it")], "doc_id int, text string")
    bench = spark.createDataFrame([(7, passage), (8, passage), (9, f"{passage} and more")], "item_id int, text string")
    found = decontamination.find_overlaps(docs, bench).collect()
    assert sorted(map(tuple, found)) == [(0, 7, 1, 12, 3), (0, 8, 1, 12, 3), (0, 9, 1, 13, 4)]


def test_token_files_round_trip(docs, rows, spark, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    tokenizer = token_files.load_tokenizer(path)
    found = sorted(token_files.tokenize(docs).collect(), key=lambda r: r.start)
    ids = {str((r[0], r[1])): [*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 0] for r in rows}
    sums = sorted((len(x), zlib.crc32(np.array(x, "<u4").tobytes())) for x in [ids[str((r[0], r[1]))] for r in rows])
    assert sorted((r.n_tokens, r.ids_crc32) for r in found) == sums
    assert [r.doc_id for r in found][1:] == sorted(r.doc_id for r in found[1:])
    assert [r.start for r in found] == np.cumsum([0, *[r.n_tokens for r in found]])[:-1].tolist()
    assert token_files.tokenize(empty).count() == 0


@pytest.mark.parametrize("ids", [[], [0], [7] * 9000, list(range(6000)), [50256, 0, 3] * 3000])
def test_range_coder_round_trip(ids):
    assert range_coder.decode(*range_coder.encode(np.array(ids, np.int64)), len(ids)).tolist() == ids


def test_coded_ids_keep_their_form():
    # Files written earlier must stay readable, so the same ids give the same bytes.
    ids = np.arange(20_000) ** 2 % 997 * (np.arange(20_000) % 50 // 10)
    table, coded, sizes, sums = range_coder.encode(ids)
    assert (zlib.crc32(coded), len(coded), sizes[0], sums[0]) == (1400095667, 16730, 3394, 2475216188)


def test_damaged_blocks_are_noticed():
    table, coded, sizes, sums = range_coder.encode(np.arange(6000))
    for at in (0, len(coded) // 2):
        damaged = coded[:at] + bytes([coded[at] ^ 255]) + coded[at + 1 :]
        with pytest.raises(ValueError):
            range_coder.decode(table, damaged, sizes, sums, 6000)


def test_languages_are_told_apart(docs, empty):
    model = language_id.fit(docs)
    found = {r.text: r for r in language_id.predict(docs, model).collect()}
    assert all(r.lang_pred == r.lang for t, r in found.items() if t and len(t) > 400 and r.lang)
    assert found[None].lang_pred == found[""].lang_pred == "und" and found[None].score == 0
    assert language_id.predict(docs, language_id.fit(empty)).where("lang_pred <> 'und'").count() == 0


def test_known_personal_data_matches_the_plain_patterns():
    # Made-up addresses and numbers, some of them broken on purpose.
    text = "x a.b@c.de, @q.r@s.tu a@b@c.d 1.2.3.4.5 300.1.1.1 0001.2.3.4 or 4539 1488 0343 6467 or +1 (202) 555-0143. +12 12345 x"
    email = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    spans = personal_data.known_spans(text)
    assert [s for s in spans if s[0] == "email"] == email
    assert [text[a:b] for k, a, b in spans if k != "email"] == ["1.2.3.4", "0001.2.3.4", "4539 1488 0343 6467", "+1 (202) 555-0143"]
    assert personal_data.known_spans("a" * 300_000 + "1" * 300_000) == []


def test_contexts_reveal_unknown_identifiers(spark):
    # Made-up numbers: member numbers have no known form, but stand where addresses do.
    known = [(i, f"please write to user{i}@mail.org today") for i in range(40)]
    docs = spark.createDataFrame([*known, (90, "please write to member-77123 today"), (91, "born in 1984-05 there"), (92, None)], "doc_id int, text string")
    found = {r.doc_id: [s.kind for s in r.spans] for r in personal_data.find_personal_data(docs).collect()}
    assert found[90] == ["context"] and found[91] == found[92] == [] and found[0] == ["email"]


def test_one_trusted_context_is_enough(spark):
    # Made-up addresses and member numbers, each with another word after it.
    known = [(i, f"please write to user{i}@mail.org {word}") for i, word in enumerate(_words(random.Random(6), 40))]
    new = [(90, "please write to member-77123 soon"), (91, "then write to member-88456 instead"), (92, "born in 1984-05 there")]
    docs = spark.createDataFrame([*known, *new], "doc_id int, text string")
    found = {r.doc_id: [s.kind for s in r.spans] for r in personal_data.find_personal_data(docs).collect()}
    assert found[90] == found[91] == ["context"] and found[92] == []


def test_widespread_lines_go(spark):
    rows = [(i, f"only in {i} here\nshared by all sites\nok", f"s{i}") for i in range(6)] + [(9, None, "s1"), (10, "", None)]
    cleaned = line_dedup.remove_boilerplate(spark.createDataFrame(rows, "doc_id int, text string, source string"))
    found = {r.doc_id: r for r in cleaned.collect()}
    assert found[0].text == "only in 0 here\nok" and found[0].n_removed == 1
    assert found[9].text is None and found[10].text == ""


def test_line_cleaning_counts(docs, empty):
    prose = " ".join(f"word{i}" for i in range(60))
    table = docs.sparkSession.createDataFrame([(1, f"{prose}\nHome | About | Log in | More\n{prose}"), (2, None), (3, prose)], "doc_id int, text string")
    found = {r.doc_id: r for r in line_cleaning.clean(table).collect()}
    assert (found[1].n_dup_lines, found[1].n_symbols, found[1].n_repeat_words, found[1].base_failed) == (1, 3, 120, True)
    assert "Log in" not in found[1].clean_text and found[3].kept and not found[2].kept
    assert line_cleaning.clean(empty).count() == 0


def test_language_model_beats_word_counts(spark, docs, empty):
    rng = random.Random(1)
    one, two = _words(rng, 40), _words(rng, 40, "hijklm")
    texts = [(i, " ".join(rng.choice(one if i % 2 else two) for _ in range(100))) for i in range(200)]
    scored = language_model.score_texts(spark.createDataFrame(texts, "doc_id int, text string"), F.col("doc_id") % 5 == 0)
    total = scored.where("held_out").agg(F.sum("score"), F.sum("base_score"), F.min("n_tokens")).first()
    assert total[1] < total[0] < 0 and total[2] == 101
    assert language_model.score_texts(docs, F.lit(False)).count() == docs.count()
    assert language_model.score_texts(empty, F.lit(False)).count() == 0


def test_mix_reaches_its_targets(spark, docs, empty):
    rows = [(i, "w " * (i % 9 + 1), f"s{i % 4}" if i % 11 else None) for i in range(3000)]
    table = spark.createDataFrame(rows, "doc_id int, text string, source string")
    found = mixing.plan_mix(table).groupBy("source").agg(F.first("target"), F.sum(F.col("size") * F.col("copies")), F.first("source_size"), F.max("copies"))
    got = found.collect()
    assert all(abs(r[1] - r[2]) <= 9 and r[4] <= 2 for r in got)
    assert sum(r[1] for r in got) == pytest.approx(1.5 * sum(r[3] for r in got))
    assert sorted(map(tuple, mixing.mix(table).collect()), key=str) == sorted(map(tuple, mixing.mix(table.repartition(5)).collect()), key=str)
    assert mixing.mix(docs).columns == docs.columns and mixing.mix(empty).count() == 0


def test_token_ids_are_those_of_the_tokenizer_for_special_strings_too(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    texts = ["before <|endoftext|> after", "<|endoftext|>", None, "plain"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    plain, start = Tokenizer.from_file(path), 0
    for row in sorted(token_files.tokenize(docs).collect()):
        ids = np.array([*plain.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids, 0], "<u4")
        assert tuple(row) == (row["doc_id"], start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_a_mix_keeps_the_documents_own_columns(spark):
    names = "size string, source_size string, target string, copies string, _row string"
    rows = [(i, f"some words of text {i}", f"s{i % 2}", "a", "b", "c", "d", "e") for i in range(20)]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, source string, {names}")
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert {tuple(r) for r in mixed.collect()} <= set(rows)


def test_fewer_links_join_the_same_texts(spark):
    from anomalab.llm.components import connected_components

    rng = random.Random(9)
    links = [(a, rng.randrange(a + 1)) for a in range(1, 40)] + [(a, rng.randrange(50, a + 1)) for a in range(50, 90) for _ in range(6)]
    table = spark.createDataFrame(links, "a long, b long").where("a <> b")
    fewer = near_duplicates.to_smallest(table)
    before, after = ({r["node"]: r["component"] for r in connected_components(t).collect()} for t in (table, fewer))
    assert before == after and fewer.count() < table.count()


def test_runs_of_a_frequent_anchor_spread_over_the_filter():
    """Were they to share a few places, nearly all documents would pass for the first to have them."""
    count = 100_000
    rng = np.random.default_rng(1)
    whole = rng.integers(0, 1 << 63, count).astype(np.uint64)
    places = repeated_passages.owner_places(np.full(count, 12345 << 40, np.uint64), whole, np.arange(count), repeated_passages.run_part_bits(200))
    assert len(np.unique(places)) > 0.9 * count
    ascending = np.sort(rng.integers(0, 1 << 32, 1000)).astype(np.uint32)
    assert (repeated_passages.unpack_ascending(repeated_passages.pack_ascending(ascending)) == ascending).all()


def test_near_copies_are_compared_in_one_bucket(spark):
    words = _words(random.Random(4), 400)
    texts = [(i, " ".join([*words[:200], f"changed{i}", *words[201:]])) for i in range(3)]
    table = spark.createDataFrame(texts, "id long, text string").withColumn("text_hash", F.col("id").cast("string"))
    sketched = table.mapInArrow(near_duplicates._sketch, "id long, text_hash string, sketch binary")
    met = near_duplicates.shared_buckets(sketched).groupBy("bucket").agg(F.sort_array(F.collect_list("id")).alias("ids")).collect()
    together = [tuple(r.ids) for r in met]
    assert (0, 1, 2) in together and len(together) == len(set(together))


def test_anchors_spread_evenly_over_all_hash_values():
    """Bit filters go by an anchor's leading bits; they would fill up if most anchors had small hashes."""
    text = " ".join(_words(random.Random(6), 20_000))
    anchors = repeated_passages.anchored_runs(pa.array([text]))[-1]
    assert 0.45 < np.mean(anchors >> np.uint64(63)) < 0.55
