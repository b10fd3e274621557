"""Store token ids with a range coder driven by mixed context predictions.

Every id is predicted three ways: by the id that most often follows the two ids
before it (order 2), by the one that most often follows the id before it (order
1), and by how often each id occurs where both are wrong (order 0). The three are
mixed by how often each is right where both are as sure as here, and the mixture
narrows the interval of a range coder. The ids of a file share one model, which
the file holds. They are cut into blocks with a checksum each. All blocks of a
file are coded side by side, one id of every block at a time, with numpy.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mandiflow.llm.files import read_part, write_new
from mandiflow.llm.tables import read, stored, text_chunks
from mandiflow.llm.token_ids import default_tokenizer, shared_encoder
from mandiflow.session import run_dir, ship_package

END = 2
BLOCK_IDS = 1024
#: Most ids in a file, unless a few texts alone have more.
FILE_IDS = 4_000_000
MAGIC = b"IDRANGE2"

_KEY_BITS = 16  # of the hashed ids before an id
_SLOT_BITS = 17  # the order-0 shares add up to this many slots
_LEAST = 4  # times that an id follows others before it is predicted
_MIXES = 128
_U = np.uint64

FILES = "part long, number long, file string, n_ids long"
STORED = "doc_id long, start long, n_tokens long, ids_crc32 long"


def _keys(before: np.ndarray, last: np.ndarray) -> np.ndarray:
    return before * np.uint32(0x9E3779B1) + last * np.uint32(0x85EBCA6B) >> np.uint32(32 - _KEY_BITS)


def _followers(keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each key the id found most often with it, times 8, plus its share of the key's ids in eighths."""
    kind, bits = (np.uint32, 16) if ids.max() < 1 << 16 else (_U, 32)
    pairs = (keys.astype(kind) << kind(bits) | ids).ravel()
    pairs.sort()
    at = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1]))
    times, pairs = np.diff(at, append=len(pairs)), pairs[at]
    key = pairs >> kind(bits)
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    best = np.maximum.reduceat(times << 32 | (pairs & kind((1 << bits) - 1)).astype(np.int64), first)
    share = np.minimum((best >> 32) * 8 // np.add.reduceat(times, first), 7)
    found = np.zeros(1 << _KEY_BITS, np.uint32)
    found[key[first]] = np.where(best >> 32 < _LEAST, 0, (best & 0xFFFFFFFF) << 3 | share)
    return found


class _Model:
    """What a file's ids are predicted from.

    ``one`` and ``two`` hold the followers by one and two ids before, ``right``
    the 256ths in which each is right for every mix, ``slots`` the order-0
    share of each id.
    """

    def __init__(self, one: np.ndarray, two: np.ndarray, right: np.ndarray | None = None, slots: np.ndarray | None = None):
        self.one, self.two, self.right, self.slots = one, two, right, slots
        if right is not None:
            two_right, one_right = right.reshape(2, _MIXES).astype(_U)
            self.first, self.both = two_right << _U(_SLOT_BITS), two_right + one_right << _U(_SLOT_BITS)
            self.unit = _U(256) - two_right - one_right
            self.width = slots.astype(_U)
            self.start = np.cumsum(self.width) - self.width
            self.id = np.repeat(np.arange(len(slots), dtype=np.uint32), slots)

    @classmethod
    def fit(cls, columns: np.ndarray) -> tuple[_Model, np.ndarray]:
        """The model of ids whose blocks are columns, and for each id its mix times 3 plus the order that gives it."""
        earlier = np.concatenate([np.zeros((2, columns.shape[1]), np.uint32), columns])
        before, last = earlier[:-2], earlier[1:-1]
        model = cls(_followers(last & np.uint32((1 << _KEY_BITS) - 1), columns), _followers(_keys(before, last), columns))
        kinds, counts = np.empty(columns.shape, np.uint16), np.zeros(int(columns.max()) + 1, np.int64)
        for at in range(0, len(columns), 32):  # small arrays stay in the processor's cache
            some = slice(at, at + 32)
            a, b, mix = model.guess(before[some], last[some])
            kinds[some] = mix * np.uint32(3) + np.where(a == columns[some], np.uint32(0), np.uint32(2) - (b == columns[some]))
            counts += np.bincount(columns[some][kinds[some] % 3 == 2], minlength=len(counts))
        found = np.bincount(kinds.ravel(), minlength=3 * _MIXES).reshape(_MIXES, 3)
        right = 1 + found[:, :2] * 253 // np.maximum(1, found.sum(axis=1, keepdims=True))
        if not counts.any():
            counts[0] = 1
        used = np.flatnonzero(counts)
        edges = np.cumsum(counts[used]) * ((1 << _SLOT_BITS) - len(used)) // counts.sum() + np.arange(1, len(used) + 1)
        slots = np.zeros(len(counts), np.uint32)
        slots[used] = np.diff(edges, prepend=0)
        return cls(model.one, model.two, right.T.astype(np.uint8).ravel(), slots), kinds

    def guess(self, before: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids that orders 2 and 1 predict, and the mix: how sure both are, and whether they agree."""
        two, one = self.two[_keys(before, last)], self.one[last & np.uint32((1 << _KEY_BITS) - 1)]
        a, b = two >> np.uint32(3), one >> np.uint32(3)
        return a, b, (two & np.uint32(7)) << np.uint32(4) | (one & np.uint32(7)) << np.uint32(1) | (a == b)

    def to_bytes(self) -> bytes:
        return zlib.compress(b"".join(part.tobytes() for part in (self.one, self.two, self.right, self.slots)), 1)

    @classmethod
    def from_bytes(cls, data: bytes) -> _Model:
        data, keys = zlib.decompress(data), 1 << _KEY_BITS
        one, two = np.frombuffer(data, "<u4", 2 * keys).reshape(2, keys)
        return cls(one, two, np.frombuffer(data, np.uint8, 2 * _MIXES, 8 * keys), np.frombuffer(data, "<u4", offset=8 * keys + 2 * _MIXES))


def _settle(low: np.ndarray, width: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Widen narrow intervals; returns their blocks and the leading 32 bits, which are settled."""
    done = np.flatnonzero(width < _U(1 << 32))
    at = low[done]
    width[done] = np.minimum(width[done], _U(1 << 32) - (at & _U(0xFFFFFFFF))) << _U(32)
    low[done] = at << _U(32)
    return done, at >> _U(32)


def encode_blocks(ids: np.ndarray) -> tuple[_Model, np.ndarray, np.ndarray]:
    """Code each row of ``ids``; returns the model, the number of 32-bit words of each row, and all words."""
    n, size = ids.shape
    columns = np.ascontiguousarray(ids.T)
    model, kinds = _Model.fit(columns)
    nothing = np.zeros(_MIXES, _U)
    base, wide, unit = (np.stack(parts, axis=1).ravel() for parts in (
        (nothing, model.first, model.both), (model.first, model.both - model.first, nothing), (nothing, nothing, model.unit)))
    low, width = np.zeros(n, _U), np.full(n, ~_U(0))
    out, used = np.zeros((n, size + 2), np.uint32), np.zeros(n, np.int64)
    for at in range(0, size, 32):
        kind, x = kinds[at : at + 32], columns[at : at + 32]
        part = unit[kind]
        for start, share in zip(base[kind] + part * model.start[x], wide[kind] + part * model.width[x], strict=True):
            step = width >> _U(_SLOT_BITS + 8)
            low += step * start
            width = step * share
            done, settled = _settle(low, width)
            out[done, used[done]] = settled
            used[done] += 1
    row = np.arange(n)
    out[row, used], out[row, used + 1] = low >> _U(32), low & _U(0xFFFFFFFF)
    return model, used + 2, out[np.arange(size + 2) < used[:, None] + 2]


def decode_blocks(model: _Model, lengths: np.ndarray, words: np.ndarray, size: int) -> np.ndarray:
    """The inverse of ``encode_blocks`` for blocks of ``size`` ids."""
    n, at = len(lengths), np.cumsum(lengths) - lengths
    ahead = words[at].astype(_U) << _U(32) | words[at + 1]  # how far the code lies above the interval's start
    at += 2
    low, width = np.zeros(n, _U), np.full(n, ~_U(0))
    ids = np.zeros((size + 2, n), np.uint32)
    for i in range(size):
        a, b, mix = model.guess(ids[i], ids[i + 1])
        step = width >> _U(_SLOT_BITS + 8)
        first, both, unit = step * model.first[mix], step * model.both[mix], step * model.unit[mix]
        hit, other = ahead < first, ahead >= both
        x = model.id.take(((ahead - both) // unit).view(np.int64), mode="clip")
        start = np.where(other, both + unit * model.start[x], np.where(hit, _U(0), first))
        width = np.where(other, unit * model.width[x], np.where(hit, first, both - first))
        ids[i + 2] = np.where(other, x, np.where(hit, a, b))
        low += start
        ahead -= start
        done, _ = _settle(low, width)
        ahead[done] = ahead[done] << _U(32) | words.take(at[done], mode="clip")
        at[done] += 1
    return np.ascontiguousarray(ids[2:].T)


def pack_file(doc_ids: list[int], docs: list[np.ndarray]) -> bytes:
    """A file of documents: their ids and lengths, the model, then length and checksum of each block, then the blocks."""
    ids = np.concatenate(docs)
    if ids.max() >= 1 << _SLOT_BITS:
        raise ValueError(f"token ids from {1 << _SLOT_BITS} on are not supported")
    size = min(BLOCK_IDS, len(ids))
    blocks = np.zeros((-(-len(ids) // size), size), "<u4")
    blocks.ravel()[: len(ids)] = ids
    model, lengths, words = encode_blocks(blocks)
    table = np.stack([lengths, [zlib.crc32(b) for b in blocks]], axis=1).astype("<u4").tobytes()
    index = zlib.compress(np.array(doc_ids, "<i8").tobytes() + np.array([len(d) for d in docs], "<i8").tobytes())
    shared = model.to_bytes()
    head = struct.pack("<QIIIII", len(docs), len(index), len(shared), len(blocks), size, zlib.crc32(index + shared))
    return MAGIC + head + index + shared + table + words.astype("<u4").tobytes()


def unpack_file(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document ids, their lengths, and all token ids of a file; a damaged block is an error."""
    n, index_bytes, model_bytes, blocks, size, check = struct.unpack_from("<QIIIII", data, 8)
    middle = 36 + index_bytes
    at = middle + model_bytes
    if data[:8] != MAGIC or zlib.crc32(data[36:at]) != check:
        raise ValueError("not a file of coded token ids, or damaged")
    doc_ids, lengths = np.frombuffer(zlib.decompress(data[36:middle]), "<i8").reshape(2, n)
    table = np.frombuffer(data, "<u4", 2 * blocks, at).reshape(-1, 2)
    words = np.frombuffer(data[at + 8 * blocks :], "<u4")
    if table[:, 0].sum() != len(words):
        raise ValueError("a file of token ids is cut short, or damaged")
    ids = decode_blocks(_Model.from_bytes(data[middle:at]), table[:, 0].astype(np.int64), words, size)
    if any(zlib.crc32(block) != crc for block, crc in zip(ids, table[:, 1], strict=True)):
        raise ValueError("a block of token ids is damaged")
    return doc_ids, lengths, ids.ravel()[: lengths.sum()]


def write_ids(docs: DataFrame, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Encode ``docs(doc_id, text)`` in ascending ``doc_id`` order to files below ``folder``; returns their stored list.

    A null text counts as empty and has its end id alone. Rows without a
    ``doc_id`` have no place in the order and are left out; repeated rows are
    written as often; an empty table gives no files.
    """
    spark = docs.sparkSession
    ship_package(spark)
    tokenizer = tokenizer or default_tokenizer()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = shared_encoder(tokenizer), TaskContext.get().partitionId()
        doc_ids, ids, size, number = [], [], 0, 0
        for some, texts in text_chunks(batches, chars=4_000_000):
            new = encode(texts, END)
            more = sum(map(len, new))
            if ids and size + more > FILE_IDS:
                yield row(part, number, doc_ids, ids, size)
                doc_ids, ids, size, number = [], [], 0, number + 1
            doc_ids, ids, size = doc_ids + some, ids + new, size + more
        if ids:
            yield row(part, number, doc_ids, ids, size)

    def row(part: int, number: int, doc_ids: list, ids: list, size: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"part": part, "number": number, "file": write_new(folder, ".ids", pack_file(doc_ids, ids)), "n_ids": size}])

    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = max(1, round(chars / 2 / FILE_IDS))
    ordered = (docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
               .repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id"))
    return stored(ordered.mapInArrow(write, FILES), "token_ids")


def read_ids(files: DataFrame) -> DataFrame:
    """For each document in the files: the ids of all documents before it, its own number of ids, and their checksum."""
    ship_package(files.sparkSession)
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("file", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                doc_ids, lengths, ids = unpack_file(read_part(row["file"]))
                edges = np.concatenate([[0], np.cumsum(lengths)])
                crc = [zlib.crc32(ids[a:b]) for a, b in zip(edges, edges[1:], strict=False)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids), pa.array(edges[:-1] + row["start"]), pa.array(lengths), pa.array(crc, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return placed.repartition(max(1, files.count())).mapInArrow(scan, STORED)


def stored_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids to coded files, and list the documents as read back from them."""
    return read_ids(write_ids(read(spark, tables_dir, "documents"), run_dir(spark, "id_files")))
