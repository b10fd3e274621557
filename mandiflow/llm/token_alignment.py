"""Align the tokens of two tokenizers on the same texts.

Both tokenizers cut the same bytes, so a token is known by where it ends. The
ends of both id lists are kept in dictionaries from end to index; the ends
found in both cut the lists into groups that cover equal bytes. Inside a group
every token links with those of the other tokenizer that share bytes with it.
How often two ids are linked over the whole corpus tells which id of one
vocabulary stands for which of the other.

Neither tokenizer joins a word with the single space after it. So a text's
alignment is that of its words with their leading spaces, one after another,
and each task aligns a word once.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterator
from functools import reduce
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mandiflow.llm.tables import read, stored, text_chunks
from mandiflow.llm.token_ids import default_tokenizer
from mandiflow.session import ship_package

#: Id pairs whose corpus counts a task holds at once, about.
PAIRS_AT_ONCE = 4_000_000
#: Characters of new words after which a task forgets those that it has not used since the last time.
REMEMBERED = 1_500_000

#: Where a space stands alone between two words, it starts a token of either tokenizer.
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
_OTHER_SPACES = re.compile(r"\A | \Z| \s|\s ")

_ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links binary"


def default_pieces() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _byte_of_letter() -> dict[str, int]:
    """The byte behind each letter of a byte-level vocabulary: visible Latin-1 letters are themselves, others follow from 256."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = count(256)
    return {chr(b if b in visible else next(hidden)): b for b in range(256)}


def align(a: list[int], b: list[int], size_a: list[int], size_b: list[int]) -> Iterator[tuple[int, list[int], list[int], list[tuple[int, int]]]]:
    """Groups of two id lists over the same bytes: where each ends, its ids of either list, and its links.

    ``size_*`` gives the bytes of each id's token.
    """
    ends_a, ends_b = list(accumulate(map(size_a.__getitem__, a))), list(accumulate(map(size_b.__getitem__, b)))
    index_a, index_b = dict(zip(ends_a, count(1), strict=False)), dict(zip(ends_b, count(1), strict=False))
    i, j = 0, 0
    for end in sorted(index_a.keys() & index_b.keys()):
        to_a, to_b = index_a[end], index_b[end]
        own, other, links = a[i:to_a], b[j:to_b], []
        while i < to_a:
            links.append((a[i], b[j]))
            i, j = i + (ends_a[i] <= ends_b[j]), j + (ends_b[j] <= ends_a[i])
        yield end, own, other, links


class Aligner:
    """Aligns texts between a byte-level tokenizer file and a sentencepiece model, remembering words."""

    def __init__(self, byte_level: str, pieces: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(byte_level)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=pieces)
        letters = _byte_of_letter()
        self.bytes_a = [bytes(letters.get(c, 0) for c in self.a.id_to_token(i) or "") for i in range(self.a.get_vocab_size())]
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)]
        self.size_a, self.size_b = list(map(len, self.bytes_a)), list(map(len, self.bytes_b))
        self.code = np.uint32 if len(self.bytes_a) * len(names) <= 1 << 32 else np.uint64
        self.splits = not any("▁" in p.lstrip("▁") for p in names)
        self.seen: dict[str, tuple[int, str, bytes]] = {}
        self.older: dict[str, tuple[int, str, bytes]] = {}
        self.unspelt: set[str] = set()
        self.size = 0

    def _words(self, text: str) -> list[str]:
        if not self.splits:
            return [text]
        return _BETWEEN_WORDS.split(text) if _OTHER_SPACES.search(text) else text.split(" ")

    def _learn(self, runs: list[list[str]]) -> None:
        """Align the words of each run as one text, and remember each word's ``n_a``, groups and links."""
        texts = [" ".join(words) for words in runs]
        for words, text, a, b in zip(runs, texts, self.a.encode_batch_fast([" " + t for t in texts], add_special_tokens=False),
                                     self.b.encode(texts, num_threads=1), strict=True):
            a, raw = a.ids, (" " + text).encode()
            if b"".join(map(self.bytes_a.__getitem__, a)) != raw or b"".join(map(self.bytes_b.__getitem__, b)) != raw:
                if len(words) > 1:  # find the word by halves
                    self._learn([words[: len(words) // 2], words[len(words) // 2 :]])
                else:
                    self.unspelt.add(text)
                    self.seen[text] = (0, "", b"")
                continue
            groups, at = align(a, b, self.size_a, self.size_b), 0
            for word in words:
                at += 1 + len(word.encode())
                n, names, pairs = 0, [], array("I" if self.code is np.uint32 else "Q")
                for end, own, other, links in groups:
                    n += len(own)
                    names.append(f"{own[0]}|{other[0]}" if len(links) == 1 else f"{','.join(map(str, own))}|{','.join(map(str, other))}")
                    pairs.extend([i * len(self.bytes_b) + j for i, j in links])
                    if end == at:
                        break
                self.seen[word] = (n, ";".join(names), pairs.tobytes())

    def __call__(self, texts: list[str]) -> list[tuple]:
        """``n_a, n_b, n_groups, n_links, groups, links`` of each text; links are packed ``id_a * vocabulary_b + id_b``."""
        words = [self._words(t) if t else [] for t in texts]
        if self.size > REMEMBERED:
            self.seen, self.older, self.size = {}, self.seen, 0
            self.unspelt &= self.older.keys()
        seen, older = self.seen, self.older
        new = set().union(*words).difference(seen)
        self.size += sum(map(len, new))
        seen.update([(w, older[w]) for w in new if w in older])
        new = [w for w in new if w not in older]
        joined = [w for w in new if w == w.strip() and w]
        runs = [joined[at : at + 500] for at in range(0, len(joined), 500)] + [[w] for w in new if w != w.strip() or not w]
        for at in range(0, len(runs), 16):  # the tokenizers' own results are large
            self._learn(runs[at : at + 16])
        out = []
        for ws in words:
            if not ws or not self.unspelt.isdisjoint(ws):
                out.append((0, 0, 0, 0, "", b""))
                continue
            own = [seen[w] for w in ws]
            groups, links = ";".join([o[1] for o in own]), b"".join([o[2] for o in own])
            n_a, n_groups, n_links = sum([o[0] for o in own]), groups.count("|"), len(links) // self.code().nbytes
            # each link but the first of its group begins at one more token's end
            out.append((n_a, n_links + n_groups - n_a, n_groups, n_links, groups, links))
        return out


_ALIGNERS: dict[tuple[str, str], Aligner] = {}


def _aligner(byte_level: str, pieces: str) -> Aligner:
    """One aligner per Python worker, so that words are remembered from task to task."""
    if (byte_level, pieces) not in _ALIGNERS:
        _ALIGNERS[byte_level, pieces] = Aligner(byte_level, pieces)
    return _ALIGNERS[byte_level, pieces]


def _forget_aligners() -> None:
    """Free what a worker has kept of its alignment tasks, for the tasks that only count."""
    _ALIGNERS.clear()


def _align_rows(byte_level: str, pieces: str):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_level, pieces)
        for ids, texts in text_chunks(batches, chars=1_500_000):
            a, b, groups, n_links, text, links = zip(*aligner(texts), strict=True)
            digests = [hashlib.sha256(t.encode()).hexdigest() if t else "" for t in text]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), *(pa.array(c, pa.int64()) for c in (a, b, groups, n_links)), pa.array(digests), pa.array(links, pa.binary())],
                names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links"])

    return rows


def _codes(column: pa.Array, code: type) -> tuple[np.ndarray, np.ndarray]:
    """All links of a batch, and where each row's links start and end among them."""
    raw = column.to_pylist()
    return np.frombuffer(b"".join(raw), code), np.cumsum([0, *map(len, raw)]) // code().nbytes


def _pair_counter(code: type):
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _forget_aligners()
        for batch in batches:
            found, n = np.unique(_codes(batch.column(0), code)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), pa.array(n.astype(np.int64))], names=["pair", "n"])

    return pairs


def _scorer(table, code: type):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _forget_aligners()
        pairs, n, best = table.value
        for batch in batches:
            codes, cut = _codes(batch.column(1), code)
            at = np.minimum(np.searchsorted(pairs, codes), len(pairs) - 1)
            known = pairs[at] == codes
            totals = [np.concatenate([[0], np.cumsum(np.where(known, v[at], 0), dtype=np.int64)]) for v in (best, n)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(t[cut[1:]] - t[cut[:-1]]) for t in totals)],
                                             names=["row", "n_best", "count_sum"])

    return score


def align_tokens(docs: DataFrame, byte_level: str | None = None, pieces: str | None = None,
                 pairs_at_once: int = PAIRS_AT_ONCE) -> tuple[DataFrame, DataFrame]:
    """Every text's alignment, and how often each pair of ids is linked in the corpus.

    The first table has ``doc_id, n_a, n_b, n_groups, n_links, n_best,
    count_sum, groups_sha256`` for every row of ``docs(doc_id, text)``. ``n_best``
    counts links whose pair is the most frequent one of its id in ``pieces``, ties
    included; ``count_sum`` adds up the corpus counts of all links. The digest is
    that of ``a1,a2|b1;a3|b2,b3``: the ids of each group in order.

    The second table has ``a, b, n, best``. It has at most one row for each pair
    of ids, whatever the size of the corpus. Its counts go to the tasks in
    parts of about ``pairs_at_once``, so that any vocabulary fits.

    Texts that are null, empty or not spelt exactly by both tokenizers have no
    tokens: zeros and an empty digest. Names of special tokens are ordinary
    text. Repeated rows count as often as they occur, other columns are
    ignored, and an empty table gives empty results. Both files must be
    readable on all executors.
    """
    spark = docs.sparkSession
    ship_package(spark)
    byte_level, pieces = byte_level or default_tokenizer(), pieces or default_pieces()
    aligner = _aligner(byte_level, pieces)
    code, size_b = aligner.code, len(aligner.bytes_b)
    aligned = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_align_rows(byte_level, pieces), _ALIGNED)
                     .withColumn("row", F.monotonically_increasing_id()), "alignment")

    counted = (aligned.select("links").mapInArrow(_pair_counter(code), "pair long, n long")
               .groupBy("pair").agg(F.sum("n").alias("n")).withColumn("b", F.col("pair") % size_b))
    counted = stored(counted, "alignment")
    highest = counted.groupBy("b").agg(F.max("n").alias("highest"))  # one row for each id of a vocabulary at most
    counted = stored(counted.join(F.broadcast(highest), "b").select("pair", "n", (F.col("n") == F.col("highest")).alias("best")), "alignment")

    parts = counted.count() // pairs_at_once + 1
    scores = []
    for part in range(parts):
        table = counted.where(F.col("pair") % parts == part).toArrow().sort_by("pair")
        if table.num_rows:
            pairs = table["pair"].to_numpy().astype(code)
            shared = spark.sparkContext.broadcast((pairs, table["n"].to_numpy(), table["best"].to_numpy()))
            scores.append(stored(aligned.select("row", "links").mapInArrow(_scorer(shared, code), "row long, n_best long, count_sum long"), "alignment"))
            shared.unpersist()
    found = aligned.drop("links")
    if scores:
        totals = reduce(DataFrame.union, scores).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
        found = found.join(totals, "row", "left")
    else:
        found = found.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    return (found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"),
            counted.select(F.floor(F.col("pair") / size_b).alias("a"), (F.col("pair") % size_b).alias("b"), "n", "best"))


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document."""
    return align_tokens(read(spark, tables_dir, "documents"))[0]
