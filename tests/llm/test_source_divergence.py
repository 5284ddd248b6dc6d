"""The source audit against plain Python integers of any size."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from anomalab.llm import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
SCHEMA = "text string, lang string, source string, rank string"


def expected(rows, least=3, top=200):
    documents, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = [term.translate(LOWER) for term in TERM.findall(text or "")]
        documents[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    out = set()
    for lang, seen in documents.items():
        kept = [term for term, n in seen.items() if n >= least]
        own = {source: [c[term] for term in kept] for (at, source), c in counts.items() if at == lang}

        def share(occurrences):
            total = sum(occurrences) + len(kept)
            return [1 + 10**9 * (n + 1) // total for n in occurrences]

        p, q = {s: share(n) for s, n in own.items()}, share([sum(x) for x in zip(*own.values())])
        for source in own:
            sums = [(-sum((a - b) ** 2 // b for a, b in zip(p[source], p[other])), other.encode()) for other in own if other != source]
            terms = [
                (-((a - b) ** 2 // b), term.encode())
                for a, b, n, term in zip(p[source], q, own[source], kept) if n and a > b
            ]
            for part, items in (("pair", sorted(sums)), ("term", sorted(terms)[:top])):
                out |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)}
    return out


def found(table):
    rows = [tuple(r) for r in table.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts in three languages, one source with a third of them, odd ones included."""
    rng = random.Random(3)
    words = ["Alpha", "beta", "GAMMA", "été", "ÉTÉ", "漢字", "x-y", "don't", "z9z", "\x00a\x7fb", "😀"]
    texts = [(" ".join(rng.choices(words, k=rng.randint(0, 40))), rng.choice("ab"), rng.choice("uuuvwxy")) for _ in range(200)]
    return [
        *texts, *texts[:20], (None, "a", "u"), (None, None, None), ("", "", "v"), ("rare words", "c", "u"),
        ("123 456", "c", "only digits"), ("many " * 20_000, "a", "long"), ("many", "a", None), ("many", "a", ""),
    ]


@pytest.mark.parametrize("cells", [7, source_divergence.SHARD_CELLS])
def test_all_parts_match_plain_integers(spark, rows, cells, monkeypatch):
    monkeypatch.setattr(source_divergence, "SHARD_CELLS", cells)
    docs = spark.createDataFrame([(*row, "x") for row in rows], SCHEMA).repartition(5)
    assert found(source_divergence.audit_sources(docs, top=4)) == expected(rows, top=4)


def test_partial_counts_that_are_passed_on_early_add_up(spark, rows, monkeypatch):
    docs = spark.createDataFrame([(*row, "x") for row in rows], SCHEMA).coalesce(1)
    monkeypatch.setattr(source_divergence, "PARTIAL_ROWS", 10)
    assert found(source_divergence.audit_sources(docs)) == expected(rows)


def test_an_empty_table_has_no_rows(spark):
    assert source_divergence.audit_sources(spark.createDataFrame([], SCHEMA)).count() == 0


def test_shares_are_exact_for_counts_beyond_the_scale_of_a_double():
    counts = np.array([0, 1, 10**15 - 1, 7 * 10**14 + 3])
    total = np.array([9 * 10**15 - 7])
    assert source_divergence.shares(counts, total).tolist() == [1 + 10**9 * (int(c) + 1) // int(total[0]) for c in counts]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_documents(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip("this data folder is not there")
    rows = [tuple(r) for r in spark.read.parquet(f"{path}/documents.parquet").select("text", "lang", "source").collect()]
    assert found(source_divergence.diverging_sources(spark, path)) == expected(rows)
