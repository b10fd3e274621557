"""Similarity join of documents on their word shingles.

Two documents link when their sets of distinct five-word shingles have a
Jaccard similarity of at least 80 percent. The join is a prefix join on
groups: a document's shingles are put in one global order, rarest first, and
two similar sets must share a shingle in their short leading parts, the
prefixes. Documents with the same prefix and size form one group; only groups
that share a prefix shingle are paired, and only their members are verified.

How often each shingle occurs is counted over all documents. A chunk of
documents sends its shingles as packed arrays, one per hash range, and gets
back those that occur elsewhere as well. A shingle that is common inside a
chunk is sent once with its count, so a passage in a third of all documents
costs one entry per chunk. A document with more unique shingles than its
prefix is long cannot link with anything and goes no further.

Groups that share a shingle are not paired all with all. Each group first meets
one other; then, round by round, a few groups of each list (one, six,
twenty-four, ...) meet the rest of it. Pairs already known to be connected are
left out, so a family of thousands of near copies costs about one comparison
per member. Once few pairs are left in all lists, one last round compares them
all. No pair that could join two components is skipped.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from mandiflow.llm.components import connected_components
from mandiflow.llm.tables import read, stored, text_chunks
from mandiflow.llm.words import Words
from mandiflow.operators.joins import bounded_broadcast
from mandiflow.session import ship_package

WORDS = 5
PERCENT = 80
#: When the lists hold no more pairs than this, all of them are compared in one round.
LAST_PAIRS = 1_000_000
#: Shingles counted together in one task, about.
RANGE_SHINGLES = 1_500_000
#: A shingle in more documents of a chunk than this is sent once, with its count.
COMMON = 64
_ALL = 0xFFFF

_PACKED = "part long, chunk long, keys binary, docs binary, counts binary"
_SCORED = "chunk long, part long, keys binary, docs binary, counts binary"
_PREFIXES = "doc_id long, n long, digest binary, unique long, tokens array<long>"


def _packer(bits: int, k: int):
    """Pack each chunk's shingles by hash range; the range is the top ``bits`` of the hash, the key the next 32."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = TaskContext.get().partitionId() << 24
        for number, (ids, texts) in enumerate(text_chunks(batches)):
            chunk = base + number
            sets = Words(texts, lower=True).shingle_sets(k)
            sizes = np.array([len(s) for s in sets], dtype=np.int64)
            token = np.concatenate(sets) >> np.uint64(32 - bits)
            doc = np.repeat(np.arange(len(ids)), sizes)
            order = np.argsort(token, kind="stable")
            token, doc = token[order], doc[order]
            first = np.flatnonzero(np.diff(token, prepend=~token[:1]) != 0) if len(token) else np.empty(0, np.int64)
            run = np.diff(np.append(first, len(token)))
            common = np.repeat(run > COMMON, run)
            digests = b"".join(hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets)
            rows = [(-1 - chunk, chunk, np.array(ids, np.int64).tobytes() + sizes.tobytes(), digests,
                     token[common].tobytes() + doc[common].astype(np.int64).tobytes())]
            head = first[run > COMMON]
            keep = ~common
            keep[head] = True
            counts = np.ones(len(token), np.uint32)
            counts[head] = run[run > COMMON]
            doc[head] = _ALL
            token, doc, counts = token[keep], doc[keep].astype(np.uint16), counts[keep]
            cut = np.searchsorted(token >> np.uint64(32), np.arange((1 << bits) + 1, dtype=np.uint64))
            for part in np.flatnonzero(np.diff(cut)):
                at = slice(cut[part], cut[part + 1])
                rows.append((int(part), chunk, token[at].astype(np.uint32).tobytes(), doc[at].tobytes(),
                             counts[at][doc[at] == _ALL].tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [pa.int64()] * 2 + [pa.binary()] * 3, strict=True)],
                names=["part", "chunk", "keys", "docs", "counts"])

    return pack


def _repeated(key: tuple, packed: pd.DataFrame) -> pd.DataFrame:
    """Of one hash range, the shingles that occur in two documents or more, sent back to their chunks with a rank class."""
    if key[0] < 0:
        return packed[["chunk", "part", "keys", "docs", "counts"]]
    size = packed["docs"].map(len).to_numpy() // 2
    keys = np.frombuffer(b"".join(packed["keys"]), np.uint32)
    docs = np.frombuffer(b"".join(packed["docs"]), np.uint16)
    weight = np.ones(len(keys), np.int64)
    weight[docs == _ALL] = np.frombuffer(b"".join(packed["counts"]), np.uint32)
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    first = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
    total = np.add.reduceat(weight[order], first)
    per = np.empty(len(keys), np.int64)
    per[order] = np.repeat(total, np.diff(np.append(first, len(keys))))
    rank = np.minimum(4 * np.log2(per), 255).astype(np.uint8)
    rows, at = [], 0
    for chunk, n in zip(packed["chunk"], size, strict=True):
        own = slice(at, at + n)
        keep = per[own] > 1
        if keep.any():
            rows.append((chunk, key[0], keys[own][keep].tobytes(), docs[own][keep].tobytes(), rank[own][keep].tobytes()))
        at += n
    return pd.DataFrame(rows, columns=["chunk", "part", "keys", "docs", "counts"])


def _prefixer(percent: int):
    def prefixes(rows: pd.DataFrame) -> pd.DataFrame:
        """Each document of one chunk with its size and the repeated shingles in its prefix, rarest first."""
        head = rows[rows["part"] < 0].iloc[0]
        ids, sizes = np.frombuffer(head["keys"], np.int64).reshape(2, -1)
        rows = rows[rows["part"] >= 0]
        doc = np.frombuffer(b"".join(rows["docs"]), np.uint16).astype(np.int64)
        part = np.repeat(rows["part"].to_numpy(np.uint64), rows["docs"].map(len).to_numpy(np.int64) // 2)
        token = part << np.uint64(32) | np.frombuffer(b"".join(rows["keys"]), np.uint32)
        rank = np.frombuffer(b"".join(rows["counts"]), np.uint8)
        common_token, common_doc = np.frombuffer(head["counts"], np.uint64).reshape(2, -1)
        if len(common_token):  # sent once for the chunk: give them back to their documents
            at = np.flatnonzero(doc == _ALL)
            at = at[np.argsort(token[at])]
            common_rank = rank[at][np.searchsorted(token[at], common_token)]
            keep = doc != _ALL
            doc = np.append(doc[keep], common_doc.astype(np.int64))
            token, rank = np.append(token[keep], common_token), np.append(rank[keep], common_rank)
        order = np.lexsort((token, rank, doc))
        doc, token = doc[order], token[order].astype(np.int64)
        repeated = np.bincount(doc, minlength=len(ids))
        unique = sizes - repeated
        length = sizes - -(-percent * sizes // 100) + 1
        start = np.concatenate([[0], np.cumsum(repeated)])
        take = np.where(sizes > 0, np.clip(length - unique, 0, repeated), 0)
        return pd.DataFrame({
            "doc_id": ids, "n": sizes, "unique": unique,
            "digest": [head["docs"][16 * i : 16 * i + 16] for i in range(len(ids))],
            "tokens": [token[s : s + t] if t else None for s, t in zip(start, take, strict=False)],
        })[["doc_id", "n", "digest", "unique", "tokens"]]

    return prefixes


def shingle_prefixes(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Every document's set size, set digest and prefix shingles; ``tokens`` is null where nothing can link with it."""
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    bits = min(32, max(0, int(chars / 6 / RANGE_SHINGLES).bit_length()))
    return (docs.select("doc_id", "text").mapInArrow(_packer(bits, words), _PACKED)
            .groupBy("part").applyInPandas(_repeated, _SCORED)
            .groupBy("chunk").applyInPandas(_prefixer(percent), _PREFIXES))


def _set_rows(words: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_chunks(batches):
            sets = Words(texts, lower=True).shingle_sets(words)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())],
                                             names=["node", "shingles"])

    return rows


def _verifier(percent: int):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.concatenate([x, y])
                both.sort(kind="stable")
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return verify


def _relabelled(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Give every node the smallest label among itself and the nodes it links with, then that node's own label.

    Nodes with one label are always connected; connected ones may still differ.
    """
    ends = links.union(links.select("b", "a")).toDF("node", "other")
    seen = ends.join(labels.select(F.col("node").alias("other"), "label"), "other").select("node", "label")
    least = labels.union(seen).groupBy("node").agg(F.min("label").alias("label"))
    return (least.join(least.select(F.col("node").alias("label"), F.col("label").alias("next")), "label")
            .select("node", F.col("next").alias("label")))


def near_copies(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs(doc_id, text)``.

    A-Z count as a-z. A text with fewer words than a shingle has its whole
    sequence as one; a null, empty or blank text has none and links with
    nothing. ``component_id`` is the smallest ``doc_id`` that links reach,
    itself included. Other columns are ignored, an empty table gives an empty
    result, rows without a ``doc_id`` are left out, and a row repeated as a
    whole comes back as often. Read ``docs`` from a stored table, so that a task
    run again sees the same rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    found = stored(shingle_prefixes(docs, words, percent), "shingles")

    # one node for each distinct set, then one group for each size and prefix
    copies = found.where("tokens is not null")
    nodes = stored(copies.groupBy("digest").agg(F.min("doc_id").alias("node"), F.first("n").alias("n"),
                                                F.first("unique").alias("unique"), F.first("tokens").alias("tokens")), "shingles")
    alike = Window.partitionBy("n", "unique", "tokens")
    members = nodes.select(F.min("node").over(alike).alias("g"), "node", F.count("*").over(alike).alias("k"))
    members = stored(members, "shingles")
    groups = nodes.join(members.where("g = node"), "node").select("g", "n", "k", "unique", F.posexplode("tokens").alias("pos", "token"))
    by_token = Window.partitionBy("token")
    # a set leaves the lists of shingles that stand too late in it to be the first shared with even their smallest set
    smallest = F.greatest(F.min("n").over(by_token), F.ceil(percent * F.col("n") / 100))
    lists = stored(groups.select("token", "g", "n", (F.col("pos") + F.col("unique")).alias("pos"), smallest.alias("smallest"))
                   .where((100 + percent) * (F.col("n") - F.col("pos")) >= percent * (F.col("n") + F.col("smallest"))).drop("smallest")
                   .withColumn("rn", F.row_number().over(by_token.orderBy("g", "pos")))
                   .withColumn("length", F.count("*").over(by_token)).where("length > 1"), "shingles")
    size = members.where("k > 1 and g = node").select("g")
    linkable = lists.select("g").union(size).distinct().join(members, "g").select(F.col("node").alias("doc_id")).distinct()
    sets = stored(docs.join(bounded_broadcast(linkable), "doc_id", "left_semi")
                  .dropDuplicates(["doc_id"]).mapInArrow(_set_rows(words), "node long, shingles binary"), "shingles")

    labels = members.select("node", F.col("node").alias("label"))
    hubs = lists.select("token", F.col("g").alias("h"), F.col("n").alias("m"), F.col("pos").alias("at"), F.col("rn").alias("rm"))
    similar_size = 100 * F.least("n", "m") >= percent * F.greatest("n", "m")
    # the first shingle that two sets share must leave enough of both
    enough_left = (100 + percent) * F.least(F.col("n") - F.col("pos"), F.col("m") - F.col("at")) >= percent * (F.col("n") + F.col("m"))
    # first every group meets one other at most, which joins most families
    pairs = (lists.where("rn > 1").join(hubs.where("rm = 1"), "token").where((F.col("g") != F.col("h")) & similar_size & enough_left)
             .groupBy("g").agg(F.min("h").alias("h")).union(size.select("g", F.col("g").alias("h"))))
    links, low, high = [], 1, 2
    while True:
        side = members.select("g", "node").join(labels, "node")
        expanded = (pairs.join(side.select("g", F.col("node").alias("a"), F.col("label").alias("la")), "g")
                    .join(side.select(F.col("g").alias("h"), F.col("node").alias("b"), F.col("label").alias("lb")), "h")
                    .where("la <> lb and (g <> h or a < b)").select("a", "b"))
        found_links = stored(expanded.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a")
                             .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b")
                             .select("a", "b", "x", "y").mapInArrow(_verifier(percent), "a long, b long"), "shingles")
        links.append(found_links)
        labels = stored(_relabelled(labels, found_links), "shingles")
        split = (lists.join(members, "g").join(labels, "node").groupBy("token", "length")
                 .agg(F.min("label").alias("x"), F.max("label").alias("y")).where("x <> y and length > " + str(low)))
        lists = stored(lists.join(split.select("token"), "token", "left_semi"), "shingles")
        longest, pairs_left = lists.agg(F.max("length"), F.sum("length") / 2).first()
        if longest is None:
            break
        if pairs_left <= LAST_PAIRS:
            high = max(high, longest + 1)
        ends = members.join(labels, "node").groupBy("g").agg(F.min("label").alias("x"), F.max("label").alias("y"))
        labelled = lists.join(ends, "g")
        hubs = labelled.select("token", F.col("g").alias("h"), F.col("n").alias("m"), F.col("pos").alias("at"),
                               F.col("rn").alias("rm"), F.col("x").alias("xh"), F.col("y").alias("yh")).where(f"rm >= {low} and rm < {high}")
        # groups whose members all have one and the same label have nothing left to join
        pairs = (labelled.join(hubs, "token").where("rn > rm and g <> h and (x <> xh or x <> y or xh <> yh)").where(similar_size & enough_left)
                 .select(F.least("g", "h").alias("g"), F.greatest("g", "h").alias("h")).distinct())
        low, high = high, 4 * high

    labels = connected_components(reduce(DataFrame.union, links)).withColumnRenamed("component", "label")
    by_set = (nodes.select("digest", "node").join(labels, "node", "left")
              .select("digest", F.coalesce("label", "node").alias("label")))
    return (found.join(by_set, "digest", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("label", "doc_id").alias("component_id")))


def near_copy_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shingle count and the group of near copies it belongs to."""
    return near_copies(read(spark, tables_dir, "documents"))
