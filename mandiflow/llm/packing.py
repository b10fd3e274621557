"""Pack tokenized documents into as few sequences of a fixed length as possible.

A document longer than a sequence is cut into full pieces, with the remainder
first. Pieces are dealt at random to groups of bounded size; each group is
packed best fit first, longest piece first. Then a local search improves it:
pieces move, or are exchanged one for one or two for one, from emptier to
fuller sequences, so that the sum of squared fills grows until sequences are
empty. It ends when no fewer sequences could hold the tokens, or
when no exchange is left.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mandiflow.llm.tables import read, stored, text_chunks
from mandiflow.llm.token_ids import Encoder, default_tokenizer
from mandiflow.session import ship_package

SEQUENCE = 2048
END = 0
#: Pieces packed together in one task, about.
GROUP_PIECES = 8192

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PACKED = _PIECES + ", sequence_id long, offset long"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE) -> DataFrame:
    """Each document's ids with the end id, as pieces of at most ``capacity``; only the first may be shorter."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = Encoder(tokenizer)
        for doc_ids, texts in text_chunks(batches, chars=2_000_000):
            rows = []
            for doc, ids in zip(doc_ids, encode(texts, END), strict=True):
                edges = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                rows += [(doc, k, a, b - a, zlib.crc32(ids[a:b])) for k, (a, b) in enumerate(zip(edges, edges[1:], strict=False))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [pa.int64(), pa.int32()] + 3 * [pa.int64()], strict=True)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, _PIECES)


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each piece: longest first, each into the fullest bin that has room."""
    bins = np.empty(len(lengths), dtype=np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, opened = 0, 0  # bit r of rooms: a bin has r free
    for i in np.argsort(-lengths, kind="stable"):
        size = int(lengths[i])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            b = with_room[room].pop()
            if not with_room[room]:
                rooms &= ~(1 << room)
        else:
            room, b, opened = capacity, opened, opened + 1
        bins[i] = b
        if room > size:
            with_room[room - size].append(b)
            rooms |= 1 << (room - size)
    return bins


def _best_exchange(source: int, lengths: np.ndarray, bins: np.ndarray, fill: np.ndarray, capacity: int) -> tuple | None:
    """The move out of ``source`` that shifts most tokens to a bin at least as full: the pieces out, the bin, and the piece back or -1."""
    own = np.flatnonzero(bins == source)
    open_ = (fill < capacity) & (fill >= fill[source])
    open_[source] = False
    targets, others = np.flatnonzero(open_), np.flatnonzero(open_[bins])
    into = np.concatenate([targets, bins[others]])
    back = np.concatenate([np.full(len(targets), -1), others])
    given = np.concatenate([np.zeros(len(targets), np.int64), lengths[others]])
    best, found = 0, None
    for out in [*combinations(own, 1), *combinations(own, 2)]:
        shift = lengths[list(out)].sum() - given
        shift = np.where(shift <= capacity - fill[into], shift, 0)
        if len(shift) and shift.max() > best:
            at = int(shift.argmax())
            best, found = int(shift[at]), (list(out), int(into[at]), int(back[at]))
    return found


def empty_bins(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Empty bins by moves and exchanges that each raise the sum of squared fills, out of the least filled bin that has one."""
    bins = bins.copy()
    fill = np.bincount(bins, lengths).astype(np.int64)
    fewest = max(math.ceil(lengths.sum() / capacity), np.count_nonzero(2 * lengths > capacity))
    while np.count_nonzero(fill) > fewest:
        sources = np.flatnonzero((fill > 0) & (fill < capacity))
        moves = (_best_exchange(s, lengths, bins, fill, capacity) for s in sources[np.argsort(fill[sources], kind="stable")])
        move = next((m for m in moves if m), None)
        if not move:
            break
        out, into, back = move
        source = bins[out[0]]
        bins[out] = into
        if back >= 0:
            bins[back] = source
        fill = np.bincount(bins, lengths, len(fill)).astype(np.int64)
    return bins


def _packer(capacity: int):
    def pack(key: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
        lengths = pieces["length"].to_numpy()
        part = lengths < capacity
        bins = np.empty(len(lengths), dtype=np.int64)
        bins[part] = empty_bins(lengths[part], best_fit(lengths[part], capacity), capacity) if part.any() else 0
        bins[~part] = np.arange(np.count_nonzero(~part)) + len(lengths)
        pieces = pieces.assign(sequence_id=bins + (int(key[0]) << 32)).sort_values(["sequence_id", "doc_id", "piece"])
        pieces["offset"] = pieces.groupby("sequence_id")["length"].cumsum() - pieces["length"]
        return pieces[["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]]

    return pack


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = SEQUENCE) -> DataFrame:
    """One row for each piece of ``docs(doc_id, text)``: its tokens' place in the document and in a sequence.

    ``tokenizer`` is a file that every executor can read. A null text counts
    as empty: its one token is the end id. Rows repeated with their ``doc_id``
    are packed as often, a null ``doc_id`` stays null, an empty table gives no
    rows, other columns are ignored.
    """
    ship_package(docs.sparkSession)
    pieces = stored(token_pieces(docs, tokenizer or default_tokenizer(), capacity), "packing")
    groups = max(1, round(pieces.count() / GROUP_PIECES))
    return (pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
            .groupBy("group").applyInPandas(_packer(capacity), PACKED))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    return pack_documents(read(spark, tables_dir, "documents"))
