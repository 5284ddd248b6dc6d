"""Linked embeddings against the cosines of all pairs."""

import math
import os

import numpy as np
import pytest

from anomalab.llm import embedding_neighbours

SCHEMA = "vec_id long, embedding array<double>, label int, id string, n string"


def expected(rows, threshold=0.93):
    """n_links and component_id per vec_id."""
    def usable(vector, label):
        return label is not None and vector and all(x is not None and math.isfinite(x) for x in vector) and any(vector)

    groups = {}
    for vec_id, vector, label in rows:
        if usable(vector, label):
            groups.setdefault((label, len(vector)), []).append((vec_id, vector))
    links, parent = dict.fromkeys((r[0] for r in rows), 0), {r[0]: r[0] for r in rows}

    def root(a):
        while parent[a] != a:
            a = parent[a]
        return a

    for members in groups.values():
        unit = np.array([v for _, v in members], float)
        unit /= np.abs(unit).max(axis=1, keepdims=True)
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        for k, near in enumerate(unit @ unit.T >= threshold):
            for other in np.flatnonzero(near):
                if other != k:
                    links[members[k][0]] += 1
                    low, high = sorted((root(members[k][0]), root(members[other][0])))
                    parent[high] = low
    return {vec_id: (links[vec_id], root(vec_id)) for vec_id in links}


def found(table):
    rows = table.collect()
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in rows)
    out = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in rows}
    assert len(out) == len(rows)
    return out


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors: noise, groups of near copies of 2 to 90, a chain, exact copies, one
    scaled copy, and every kind that links with nothing."""
    rng = np.random.default_rng(4)
    rows = [rng.normal(size=24) for _ in range(300)]
    for size in (2, 2, 3, 12, 90):
        centre = rng.normal(size=24)
        rows += [centre + 0.1 * rng.normal(size=24) for _ in range(size)]
    turn = np.eye(24)
    rows += [math.cos(0.3 * k) * turn[0] + math.sin(0.3 * k) * turn[1] for k in range(9)]
    rows += [rows[5]] * 40 + [rows[6] * 1e200]
    order = rng.permutation(len(rows))
    table = [(int(10 * i), rows[k].tolist(), 1 if k % 50 else 2) for i, k in enumerate(order)]
    one = rows[5].tolist()
    odd = [None, [], [0.0] * 24, [*one[:-1], None], [*one[:-1], math.nan], [*one[:-1], math.inf], one[:7], [*one, 0.0]]
    return [*table, *[(10_001 + i, vector, 1) for i, vector in enumerate(odd)], (10_100, one, None)]


def as_table(spark, rows):
    return spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA).repartition(4)


def test_links_and_components_match_all_pairs(spark, vectors):
    assert found(embedding_neighbours.link_embeddings(as_table(spark, vectors))) == expected(vectors)


def test_large_groups_are_compared_in_tiles(spark, vectors, monkeypatch):
    monkeypatch.setattr(embedding_neighbours, "TILE", 20)
    monkeypatch.setattr(embedding_neighbours, "GATHERED", 16)
    assert found(embedding_neighbours.link_embeddings(as_table(spark, vectors))) == expected(vectors)


def test_the_audit_measures_what_is_missing(spark, vectors):
    rows = as_table(spark, vectors).where("size(embedding) = 24 and label = 1 and vec_id < 10000")
    nodes = rows.selectExpr("vec_id AS id", "'1' AS group", "embedding AS vector", "1L AS copies")
    links = {i: n for i, (n, _) in expected([tuple(r)[:3] for r in rows.collect()]).items() if n}
    half = spark.createDataFrame([(i, n) for k, (i, n) in enumerate(sorted(links.items())) if k % 2], "id long, n long")
    recall = embedding_neighbours.audited_recall(nodes, half, 0.93)
    assert recall == pytest.approx(len(links) // 2 / len(links))
    assert embedding_neighbours.audited_recall(nodes.limit(0), half, 0.93) == 1.0


def test_an_empty_table_and_one_without_usable_vectors(spark, vectors):
    assert embedding_neighbours.link_embeddings(as_table(spark, vectors).limit(0)).count() == 0
    nothing = [row for row in vectors if row[0] > 10_000][:3]
    assert found(embedding_neighbours.link_embeddings(as_table(spark, nothing))) == {r[0]: (0, r[0]) for r in nothing}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_embeddings(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip("this data folder is not there")
    rows = [tuple(r) for r in spark.read.parquet(f"{path}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    assert found(embedding_neighbours.near_duplicate_embeddings(spark, path)) == expected(rows)
