"""Tell the language of texts by cross-parsing them against samples of each language.

A text is read from left to right in phrases: each is the longest piece that
also occurs somewhere in a language's sample. The better the sample knows the
language, the longer the phrases and the fewer of them. A suffix automaton of
the sample holds all its pieces and finds a phrase in one step per byte.
Phrases, weighted by the bits it takes to point into the sample and divided by
the text's length, estimate the cross-entropy; the language with the least wins.

Texts are parsed whole, in blocks of bounded length that numpy steps through
together; a phrase ends at the end of its block.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from mandiflow.llm.tables import read, stored, text_chunks
from mandiflow.session import ship_package

#: Bytes of sample text over all languages together, shared evenly. They bound the automata.
SAMPLE_BYTES = 240_000
#: At most this many documents of each language give an excerpt to its sample.
SAMPLE_DOCS = 300
BLOCK = 2048
UNKNOWN = "und"

_LETTER = re.compile(r"[^\W\d_]")
#: Bytes as they count for a language: all ASCII signs but letters are one.
_FOLD = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))

PREDICTED = "doc_id long, lang_pred string, score double"


def held_out() -> F.Column:
    """True for the quarter of all documents, by a checksum of their id, that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def language_samples(docs: DataFrame, size: int = SAMPLE_BYTES, per_language: int = SAMPLE_DOCS) -> dict[str, bytes]:
    """A sample of equal length for each language of ``docs(doc_id, text, lang)``.

    Up to ``per_language`` documents, drawn by a hash of their ids before any
    text is read, each give an excerpt. Rows without a language, a text or a
    letter in it are left out. Samples are cut to the shortest one unless that
    is shorter than a quarter of its share.
    """
    order, labelled = [F.xxhash64("doc_id"), "doc_id"], docs.where("lang is not null and text is not null").select("doc_id", "lang")
    for groups in (["lang", F.pmod(F.xxhash64("doc_id"), F.lit(64))], ["lang"]):  # first in parts: one language may hold most rows
        place = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
        labelled = labelled.withColumn("place", place).where(F.col("place") <= per_language)
    picked = stored(labelled, "languages")
    languages = max(1, picked.select("lang").distinct().count())
    each = size // languages
    excerpt = F.substring("text", 1, max(100, 2 * each // per_language))
    rows = (docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
            .select("lang", "place", "doc_id", excerpt.alias("text")).toArrow().to_pylist())
    found: dict[str, list[bytes]] = {}
    for row in sorted(rows, key=lambda r: (r["lang"], r["place"], r["text"])):
        if _LETTER.search(row["text"]):
            found.setdefault(row["lang"], []).append(_folded(row["text"]))
    joined = {lang: b" ".join(texts)[:each] for lang, texts in found.items()}
    shortest = max(min(map(len, joined.values()), default=0), each // 4)
    return {lang: text[:shortest] for lang, text in joined.items()}


def _folded(text: str) -> bytes:
    return text.lower().encode().translate(_FOLD)


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """The steps from each state by byte; state 0 is the start, and every piece of ``text`` is a walk from it."""
    steps: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for byte in text:
        new, at = len(steps), last
        steps.append({})
        length.append(length[last] + 1)
        link.append(0)
        while at >= 0 and byte not in steps[at]:
            steps[at][byte] = new
            at = link[at]
        if at >= 0:
            to = steps[at][byte]
            if length[at] + 1 < length[to]:  # the walk to ``to`` has longer pieces too: give the short ones a state of their own
                copy = len(steps)
                steps.append(dict(steps[to]))
                length.append(length[at] + 1)
                link.append(link[to])
                while at >= 0 and steps[at].get(byte) == to:
                    steps[at][byte] = copy
                    at = link[at]
                link[to] = copy
                to = copy
            link[new] = to
        last = new
    return steps


class Languages:
    """The automata of all samples in one table: ``table[state, symbol]`` is the next state, 0 if the phrase ends."""

    def __init__(self, samples: tuple[tuple[str, bytes], ...]):
        self.names = [name for name, _ in samples]
        self.bits = np.log2([max(2, len(text)) for _, text in samples])
        known = sorted(set(b"".join(text for _, text in samples)))
        self.symbol = np.zeros(256, np.uint8)
        self.symbol[known] = np.arange(1, len(known) + 1)
        automata = [suffix_automaton(text) for _, text in samples]
        starts = np.cumsum([1, *map(len, automata)])
        self.root = starts[:-1].astype(np.int32)
        self.table = np.zeros((starts[-1], len(known) + 1), np.int32)
        for start, steps in zip(starts, automata, strict=False):
            state = np.repeat(np.arange(len(steps)), [len(s) for s in steps])
            byte = np.fromiter((b for s in steps for b in s), np.int64)
            self.table[start + state, self.symbol[byte]] = start + np.fromiter((t for s in steps for t in s.values()), np.int64)

    def phrases(self, texts: list[bytes]) -> np.ndarray:
        """The number of phrases of each text in each language."""
        raw = self.symbol[np.frombuffer(b"".join(texts), np.uint8)]
        size = np.array([len(t) for t in texts])
        blocks = -(-size // BLOCK)
        text = np.repeat(np.arange(len(texts)), blocks)
        inside = (np.arange(len(text)) - np.repeat(np.cumsum(blocks) - blocks, blocks)) * BLOCK
        begin = np.repeat(np.cumsum(size) - size, blocks) + inside
        length = np.minimum(BLOCK, size[text] - inside)
        order = np.argsort(-length, kind="stable")
        text, begin, length = text[order], begin[order], length[order]
        running = np.searchsorted(-length, -np.arange(length[0] if len(length) else 0), side="left")  # blocks longer than each step
        state = np.zeros((len(self.names), len(text)), np.int32)
        count = np.zeros(state.shape, np.int32)
        first = self.table[self.root]
        for step, n in enumerate(running):
            symbol = raw[begin[:n] + step]
            to = self.table[state[:, :n], symbol]
            ends = to == 0
            count[:, :n] += ends
            state[:, :n] = np.where(ends, first[:, symbol], to)
        return np.array([np.bincount(text, c, len(texts)) for c in count]).reshape(len(self.names), len(texts))

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Each text's language, and by which share its cross-entropy lies below the next one's."""
        folded = [_folded(t) if t and _LETTER.search(t) else b"" for t in texts]
        if not self.names:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        size = np.array([len(t) for t in folded])
        entropy = self.phrases(folded) * self.bits[:, None] / np.maximum(1, size)
        best = entropy.argmin(axis=0)
        ranked = np.sort(entropy, axis=0)
        lead = 1 - ranked[0] / np.maximum(ranked[1], 1e-9) if len(self.names) > 1 else np.ones(len(texts))
        return [self.names[b] if n else UNKNOWN for b, n in zip(best, size, strict=True)], np.where(size > 0, lead, 0.0)


@lru_cache(maxsize=1)
def _languages(samples: tuple[tuple[str, bytes], ...]) -> Languages:
    """Built once per Python worker."""
    return Languages(samples)


def identify_languages(docs: DataFrame, samples: dict[str, bytes]) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs(doc_id, text)``.

    ``lang_pred`` is one of the languages in ``samples``, the first in the
    alphabet if two fit equally, or ``und`` for a text that is null, has no
    letter, or where there are no samples. ``score``, from 0 to 1, is the share by
    which the best language's cross-entropy lies below the second one's. Repeated rows come back as often, a null ``doc_id`` stays null,
    other columns are ignored, and an empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    known = tuple(sorted(samples.items()))

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = _languages(known)
        for ids, texts in text_chunks(batches):
            names, score = languages.predict(texts)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(names, pa.string()), pa.array(score, pa.float64())],
                                             names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(identify, PREDICTED)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learnt from three quarters of the labelled ones."""
    docs = read(spark, tables_dir, "documents")
    found = identify_languages(docs, language_samples(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
