"""Links between embeddings, against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from encore.llm import embedding_links, vector_graph
from encore.llm.embedding_links import linked_embeddings
from encore.llm.vector_graph import VectorGraph

SCHEMA = "vec_id long, embedding array<double>, label int"


def unit(x):
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def two_dense_groups(rng, n_first, n_second, n_others, dim=64):
    """Groups whose vectors are nearly equal and whose centres are just within the range of each other."""
    ends = np.eye(dim)[0], 0.981 * np.eye(dim)[0] + np.sqrt(1 - 0.981**2) * np.eye(dim)[1]
    dense = np.repeat(ends, [n_first, n_second], axis=0)
    return unit(np.concatenate([dense + rng.normal(size=dense.shape) * 1e-5, rng.normal(size=(n_others, dim))]))


def brute_force(x, label):
    """Each vector's number of links and the smallest one it can reach."""
    near = (x @ x.T >= 0.98) & (label[:, None] == label)
    least = np.arange(len(x))
    while True:
        new = np.where(near, least, len(x)).min(1)
        if (new == least).all():
            return near.sum(1) - 1, least
        least = new


@pytest.mark.parametrize("sizes", [(40, 40), (400, 30), (30, 400), (600, 1)])
def test_graph_search_leaves_dense_groups(sizes):
    rng = np.random.default_rng(1)
    x = two_dense_groups(rng, *sizes, 5000)
    rows = np.arange(sum(sizes))
    q, other = VectorGraph(x, rng).within(rows, 0.98)
    assert len(q) == len(rows) * (len(rows) - 1) and (other < len(rows)).all()


def test_graph_search_finds_small_groups_among_many_shards(monkeypatch):
    monkeypatch.setattr(vector_graph, "SHARD", 256)
    rng = np.random.default_rng(2)
    x = unit(np.repeat(rng.normal(size=(800, 32)), 4, axis=0) + rng.normal(size=(3200, 32)) * 0.09)
    q, other = VectorGraph(x, rng).within(np.arange(len(x)), 0.98)
    want = (x @ x.T >= 0.98).sum() - len(x)
    assert want > 3200 and (np.einsum("nd,nd->n", x[q], x[other]) >= 0.98).sum() >= 0.98 * want


def test_links_and_groups_match_brute_force(spark):
    rng = np.random.default_rng(3)
    x = np.concatenate([two_dense_groups(rng, 300, 40, 300), unit(np.repeat(rng.normal(size=(150, 64)), 4, axis=0) + rng.normal(size=(600, 64)) * 0.1)])
    x, label = rng.permutation(x), rng.integers(0, 2, len(x))
    rows = linked_embeddings(spark.createDataFrame([(i, v.tolist(), int(k)) for i, (v, k) in enumerate(zip(x, label, strict=True))], SCHEMA)).collect()
    links, least = brute_force(x, label)
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in rows} == {i: (links[i], least[i], least[i] == i) for i in range(len(x))}
    audited = sum(r.n_audited for r in rows)
    assert audited and sum(r.n_reached for r in rows) >= 0.9 * audited


def test_cells_in_which_the_search_misses_links_are_compared_whole(spark, monkeypatch):
    x = two_dense_groups(np.random.default_rng(4), 20, 20, 0)
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)], SCHEMA)
    batches = table.selectExpr("vec_id id", "1L copies", "embedding", "0L `group`", "0 block", "0 cell_a", "0 cell_b").toArrow().to_batches()
    monkeypatch.setattr(VectorGraph, "within", lambda self, rows, least: (rows[:0], rows[:0]))
    found = next(embedding_links._search(iter(batches))).to_pandas()
    assert found["n_links"].sum() == 40 * 39 == found["n_audited"].sum() and not found["n_reached"].any()


def test_odd_rows_of_embeddings(spark):
    rows = [(1, [1.0, 0.0], 0, "s"), (1, [1.0, 0.0], 0, "s"), (2, [1.0, 0.001], 0, None), (3, [1.0, 0.0, 0.0], 0, "s"), (4, [2.0, 0.0, 0.0], 0, "s"), (5, [], 0, "s"), (6, [1.0, None], 0, "s"), (None, [1.0, 0.0], 0, "s")]
    table = spark.createDataFrame(rows, f"{SCHEMA}, same string").selectExpr("*", "1 AS n_links", "'x' AS kind", "0 AS component_id")
    got = sorted((r.vec_id or 0, r.n_links, r.component_id, r.kept) for r in linked_embeddings(table).filter("vec_id IS NOT NULL").collect())
    assert got == [(1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False), (3, 1, 3, True), (4, 1, 3, False), (5, 0, 5, True), (6, 0, 6, True)]
    assert linked_embeddings(table.limit(0)).count() == 0
