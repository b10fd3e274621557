"""Links between embeddings against a full comparison."""

from __future__ import annotations

import numpy as np

from mandiflow.llm.vector_links import Graph, link_vectors, similar


def test_graph_search_finds_what_a_full_comparison_finds():
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(60, 16))
    vectors = np.concatenate([centres + rng.normal(size=centres.shape) * 0.15 for _ in range(20)]).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    a, b = similar(Graph.build(vectors), vectors, 0.93)
    truth = vectors @ vectors.T >= 0.93
    assert truth[a, b].mean() > 0.999 and len(set(zip(a.tolist(), b.tolist(), strict=True))) >= 0.98 * truth.sum()


def test_rare_links_from_other_vectors_are_found():
    rng = np.random.default_rng(5)

    def unit(x):
        return (x / np.linalg.norm(x, axis=1, keepdims=True)).astype(np.float32)

    vectors = unit(np.repeat(unit(rng.normal(size=(100, 64))), 40, axis=0) + rng.normal(size=(4000, 64)) * 0.0125)
    queries = unit(rng.normal(size=(1000, 64)))
    some = np.setdiff1d(np.arange(1000), np.linspace(0, 999, 64).astype(int))[::3]  # an even sample of the queries has no links
    queries[some] = unit(vectors[rng.choice(4000, len(some))] + rng.normal(size=(len(some), 64)) * 0.0375)
    a, b = similar(Graph.build(vectors), queries, 0.93)
    truth = queries @ vectors.T >= 0.93
    assert truth[a, b].sum() >= 0.98 * truth.sum()


def test_links_of_odd_vectors(spark):
    near, far = [1.0, 0.0], [0.0, 1.0]
    rows = [(1, near, 0), (2, near, 0), (3, [1.0, 0.1], 0), (4, far, 0), (5, near, 1), (6, near, None), (7, None, 0), (8, [0.0, 0.0], 0),
            (9, [1.0, float("nan")], 0), (10, [1.0, None], 0), (11, [], 0), (12, [1.0, 0.0, 0.0], 0), (13, [2e200, 0.0], 0)]
    found = link_vectors(spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, node string"))
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found.collect()}
    linked = {1: (3, 1, True), 2: (3, 1, False), 3: (3, 1, False), 13: (3, 1, False)}
    assert got == {**{i: (0, i, True) for i in range(1, 14)}, **linked}


def test_links_across_shards(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 8))
    vectors = np.concatenate([centres + rng.normal(size=centres.shape) * 0.1 for _ in range(10)])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.93).sum(axis=1) - 1
    rows = spark.createDataFrame([(i, v.tolist(), 4) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r.n_links for r in link_vectors(rows, shard_vectors=70).collect()}
    assert [got[i] for i in range(len(links))] == links.tolist()
