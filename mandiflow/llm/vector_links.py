"""Near duplicates among embeddings, found with navigable small-world graphs.

Vectors are compared within their label. Equal vectors count as one. The rest
is dealt to shards, and each shard gets a hierarchical navigable small-world
graph: upper layers hold ever fewer vectors and lead a search to the right
region of the lowest one. Every vector is searched for in every shard of its
label, many searches side by side. A search widens its beam while all it
holds is similar enough, and all searches of a shard are widened until an
audit against a full comparison finds no more than the allowed share missing.
Links can be rare, so the audit also searches for made-up neighbours of the
shard's own vectors, which are just similar enough to link.
What is found is verified in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mandiflow.llm.components import connected_components
from mandiflow.llm.tables import read, stored
from mandiflow.llm.words import mix
from mandiflow.session import ship_package

LEAST_COSINE = 0.93
SHARD_VECTORS = 4096
#: Neighbours of a vector in the upper layers; the lowest has twice as many.
NEIGHBOURS = 12
BEAM = 32
AUDITED = 64
LEAST_RECALL = 0.98
_TOGETHER = 512

_SHARD = "label string, size int, shard long, ids binary, copies binary, vectors binary, graph binary"
_FOUND = "node long, links long, peer long"


class Graph:
    """A navigable small-world graph over unit vectors; ``layers`` run from the lowest up, -1 marks a free place."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]):
        self.vectors, self.layers = vectors, layers

    @classmethod
    def build(cls, vectors: np.ndarray) -> Graph:
        """Add the vectors in rounds that double the graph; those of a round meet the graph and each other."""
        n = len(vectors)
        draw = (mix(np.arange(n, dtype=np.uint64) + np.uint64(1)) >> np.uint64(11)) / float(1 << 53)
        height = np.minimum((-np.log(np.maximum(draw, 1e-12)) / np.log(NEIGHBOURS)).astype(int), 8)
        order = np.argsort(-height, kind="stable")
        graph = cls(vectors, [np.full((n, NEIGHBOURS * (1 if k else 2)), -1, np.int32) for k in range(height.max(initial=0) + 1)])
        graph.entry, done = order[0] if n else 0, 0
        while done < n:
            new = order[done : done + max(NEIGHBOURS, min(done, _TOGETHER))]
            for k, layer in enumerate(graph.layers):
                own = new[height[new] >= k]
                if len(own):
                    found, near = graph.search(vectors[own], BEAM, k) if done else (np.empty((len(own), 0), int), np.empty((len(own), 0)))
                    among = vectors[own] @ vectors[own].T
                    np.fill_diagonal(among, -2)
                    found = np.hstack([found, np.broadcast_to(own, among.shape)])
                    graph._connect(layer, own, found, np.hstack([near, among]))
            done += len(new)
        return graph

    def _connect(self, layer: np.ndarray, own: np.ndarray, found: np.ndarray, near: np.ndarray) -> None:
        """Link new vectors with the nearest found, and these back, keeping each one's nearest and some far links."""
        width = layer.shape[1]
        best = np.argsort(-near, axis=1)[:, : width // 2]
        a, b = np.repeat(own, best.shape[1]), np.take_along_axis(found, best, 1).ravel()
        keep = (np.take_along_axis(near, best, 1).ravel() > -2) & (b >= 0)
        a, b = np.concatenate([a[keep], b[keep]]), np.concatenate([b[keep], a[keep]])
        touched = np.unique(a)
        old = layer[touched]
        a, b = np.concatenate([np.repeat(touched, width), a]), np.concatenate([old.ravel(), b])
        a, b = np.unique(np.stack([a[b >= 0], b[b >= 0]]), axis=1)
        order = np.lexsort((-np.einsum("ij,ij->i", self.vectors[a], self.vectors[b]), a))
        a, b = a[order], b[order]
        rank = np.arange(len(a)) - np.searchsorted(a, a)
        total = np.bincount(a, minlength=len(self.vectors))[a]
        # half the places go to the nearest, the others are spread over the rest
        half = width // 2
        place = np.where((rank < half) | (total <= width), rank, half + (rank - half) * (width - half) // np.maximum(1, total - half))
        layer[touched] = -1
        layer[a, place] = b

    def search(self, queries: np.ndarray, beam: int, lowest: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest vectors that each query meets, and their cosines; -1 fills up."""
        at = np.full((len(queries), 1), self.entry)
        for k in range(len(self.layers) - 1, lowest, -1):
            at = self._walk(queries, at, 2, self.layers[k])[0]
        return self._walk(queries, at, beam, self.layers[lowest])

    def _walk(self, queries: np.ndarray, at: np.ndarray, beam: int, layer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        q = np.arange(len(queries))
        seen = np.zeros((len(queries), len(self.vectors) + 1), dtype=bool)  # the last column stands for -1
        seen[:, -1] = True
        ids = np.full((len(queries), beam), -1)
        near, open_ = np.full(ids.shape, -2.0, np.float32), np.zeros(ids.shape, dtype=bool)
        ids[:, : at.shape[1]] = at[:, :beam]
        fresh = ids >= 0
        near[fresh] = np.einsum("ij,ij->i", self.vectors[ids[fresh]], queries[np.nonzero(fresh)[0]])
        open_ |= fresh
        seen[q[:, None], ids] = True
        active, at_once = q, max(1, beam // 16)
        while True:
            pick = np.argpartition(np.where(open_[active], -near[active], 3), at_once - 1, axis=1)[:, :at_once]
            go = np.take_along_axis(open_[active], pick, 1)
            some = go.any(axis=1)
            active, pick, go = active[some], pick[some], go[some]
            if not len(active):
                break
            open_[active[:, None], pick] = False
            nexts = np.where(go[:, :, None], layer[ids[active[:, None], pick]], -1).reshape(len(active), -1)
            nexts.sort(axis=1)
            new = ~seen[active[:, None], nexts]
            new[:, 1:] &= nexts[:, 1:] != nexts[:, :-1]
            seen[active[:, None], nexts] = True
            cosine = np.full(nexts.shape, -2.0, np.float32)
            cosine[new] = np.einsum("ij,ij->i", self.vectors[nexts[new]], queries[active[np.nonzero(new)[0]]])
            all_near = np.hstack([near[active], cosine])
            best = np.argpartition(-all_near, beam - 1, axis=1)[:, :beam]
            near[active] = np.take_along_axis(all_near, best, 1)
            ids[active] = np.take_along_axis(np.hstack([ids[active], np.where(new, nexts, -1)]), best, 1)
            open_[active] = np.take_along_axis(np.hstack([open_[active], new]), best, 1) & (near[active] > -2)
        return ids, near


def _neighbours(vectors: np.ndarray, least: float) -> np.ndarray:
    """For a sample of unit vectors, one vector each with a cosine of ``least``, in a random direction."""
    own = vectors[np.linspace(0, len(vectors) - 1, min(AUDITED, len(vectors))).astype(int)]
    away = np.random.default_rng(len(vectors)).normal(size=own.shape)
    away -= np.einsum("ij,ij->i", away, own)[:, None] * own
    away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-12)
    return (least * own + np.sqrt(max(0.0, 1 - least * least)) * away).astype(np.float32)


def similar(graph: Graph, queries: np.ndarray, least: float = LEAST_COSINE) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a query and a vector of the graph with a cosine of about ``least`` or more.

    Where no beam finds enough, because parts of the graph are out of reach, all are compared.
    """
    n, margin = len(graph.vectors), least - 1e-4

    def search(queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        pairs = []
        for low in range(0, len(queries), _TOGETHER):
            if beam >= n > BEAM:
                a, b = np.nonzero(queries[low : low + _TOGETHER] @ graph.vectors.T >= margin)
                pairs.append((a + low, b))
                continue
            rows, width = np.arange(low, min(len(queries), low + _TOGETHER)), min(beam, n)
            while len(rows):
                ids, near = graph.search(queries[rows], width)
                full = (near >= margin).all(axis=1) & (width < n)  # there may be more beyond the beam
                hit = (near >= margin) & ~full[:, None]
                pairs.append((rows[np.nonzero(hit)[0]], ids[hit]))
                rows, width = rows[full], min(2 * width, n)
        a, b = map(np.concatenate, zip(*pairs, strict=True))
        return a, b

    beam = BEAM
    for audited in (_neighbours(graph.vectors, least), queries[np.linspace(0, len(queries) - 1, min(AUDITED, len(queries))).astype(int)]):
        truth = (audited @ graph.vectors.T >= margin).sum()
        while beam < n and len(search(audited, beam)[0]) < LEAST_RECALL * truth:
            beam *= 4
    return search(queries, beam)


def _pack_shard(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    vectors = np.stack(rows["embedding"].to_numpy()).astype(np.float64)
    unit = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    unit = (unit / np.linalg.norm(unit, axis=1, keepdims=True)).astype(np.float32)
    graph = Graph.build(unit)
    head = np.array([graph.entry, len(graph.layers)], np.int32)
    return pd.DataFrame([(*key, rows["node"].to_numpy(np.int64).tobytes(), rows["copies"].to_numpy(np.int64).tobytes(), vectors.tobytes(),
                          head.tobytes() + b"".join(x.tobytes() for x in graph.layers))], columns=[c.split()[0] for c in _SHARD.split(", ")])


def _unpack_shard(row: dict, side: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, Graph]:
    ids, copies = np.frombuffer(row[f"ids{side}"], np.int64), np.frombuffer(row[f"copies{side}"], np.int64)
    vectors = np.frombuffer(row[f"vectors{side}"], np.float64).reshape(len(ids), -1)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    flat, layers = np.frombuffer(row[f"graph{side}"], np.int32), []
    at = 2
    for k in range(flat[1]):
        width = NEIGHBOURS * (1 if k else 2)
        layers.append(flat[at : at + len(ids) * width].reshape(-1, width))
        at += len(ids) * width
    graph = Graph(vectors.astype(np.float32), layers)
    graph.entry = int(flat[0])
    return ids, copies, vectors, graph


def _finder(least: float):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links between two shards, or inside one: each vector's number of links, and a vector it is connected with."""
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                x_ids, x_copies, x, x_graph = _unpack_shard(row, "")
                same = row["shard"] == row["shard_b"]
                y_ids, y_copies, y, y_graph = (x_ids, x_copies, x, x_graph) if same else _unpack_shard(row, "_b")
                a, b = similar(y_graph, x_graph.vectors, least)
                c, d = b, a
                if not same:
                    d, c = similar(x_graph, y_graph.vectors, least)
                a, b = np.concatenate([a, c]), np.concatenate([b, d])
                a, b = np.divmod(np.unique(a.astype(np.int64) * len(y_ids) + b), len(y_ids))
                keep = np.zeros(len(a), dtype=bool)
                for low in range(0, len(a), 100_000):
                    part = slice(low, low + 100_000)
                    keep[part] = np.einsum("ij,ij->i", x[a[part]], y[b[part]]) >= least
                if same:
                    keep &= a != b
                a, b = a[keep], b[keep]
                nodes = x_ids if same else np.concatenate([x_ids, y_ids])
                links = np.bincount(a, y_copies[b], len(nodes)).astype(np.int64)
                other = b if same else b + len(x_ids)
                if not same:
                    links += np.bincount(other, x_copies[a], len(nodes)).astype(np.int64)
                group = np.arange(len(nodes))
                while len(a):  # the smallest position that links reach
                    before = group.copy()
                    low = np.minimum(group[a], group[other])
                    np.minimum.at(group, a, low)
                    np.minimum.at(group, other, low)
                    group = group[group]
                    if (group == before).all():
                        break
                linked = np.flatnonzero(links)
                yield pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(links[linked]), pa.array(nodes[group[linked]])],
                                                 names=["node", "links", "peer"])

    return find


def link_vectors(vectors: DataFrame, least: float = LEAST_COSINE, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors(vec_id, embedding, label)``.

    Vectors link when their labels are equal and their cosine is at least
    ``least``. A null label, and a vector that is null, empty, zero or holds a
    null or non-finite part, links with nothing; so do vectors of different
    lengths. Rows without a ``vec_id`` are left out. ``component_id`` is the
    smallest ``vec_id`` that links reach, and only that vector is ``kept``.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.where("vec_id is not null").select(
        F.col("vec_id").cast("long"), F.col("label").cast("string").alias("label"), F.col("embedding").cast("array<double>").alias("embedding"))
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("label").isNotNull() & whole & F.exists("embedding", lambda x: x != 0))
    nodes = stored(usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "vectors")
    sizes = nodes.groupBy("label", F.size("embedding").alias("size")).agg(F.ceil(F.count("*") / shard_vectors).alias("shards"))
    dealt = nodes.withColumn("size", F.size("embedding")).join(sizes, ["label", "size"])
    shards = stored(dealt.withColumn("shard", F.pmod(F.xxhash64("node"), F.col("shards"))).groupBy("label", "size", "shard")
                    .applyInPandas(_pack_shard, _SHARD), "vectors")
    other = shards.select("label", "size", *(F.col(c).alias(f"{c}_b") for c in ("shard", "ids", "copies", "vectors", "graph")))
    pairs = shards.join(other, ["label", "size"]).where("shard <= shard_b")
    n = max(1, shards.count())
    found = stored(pairs.repartition(2 * n, "label", "size", "shard", "shard_b").mapInArrow(_finder(least), _FOUND), "vectors")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("peer").alias("b")))
    by_node = stored(nodes.join(links, "node", "left").join(groups, "node", "left").select(
        "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id")), "vectors")
    linked = usable.join(by_node, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(~F.coalesce(F.col("label").isNotNull() & whole & F.exists("embedding", lambda x: x != 0), F.lit(False)))
    return (linked.union(alone.select("vec_id", F.lit(0).cast("long"), "vec_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def linked_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's number of near duplicates and the group it belongs to."""
    return link_vectors(read(spark, tables_dir, "embeddings"))
