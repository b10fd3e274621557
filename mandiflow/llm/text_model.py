"""Linear models on hashed text features, for grades in an order.

A text is seen as two blocks of hashed features: which words it holds
(lower-cased, each counted once) and which stems longer words begin with, with
one more that says how often it repeats itself, and the share of each run of
three bytes in it. The first finds single telling words in long texts, also in
languages that inflect or join them, the second the texture of lists, markup
and noise.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mandiflow.llm.tables import text_chunks
from mandiflow.llm.words import Words, mix

WORD_BITS = 18
BYTE_BITS = 14
SIZE = (1 << WORD_BITS) + (1 << BYTE_BITS)
#: Weight of the byte block against the word block.
BYTE_SCALE = 150.0
#: Standard errors by which a feature's correlation with the grade must differ from zero.
LEAST_SIGNAL = 4.0
#: Bytes in a stem; only longer words have one.
STEMS = (4, 5, 6, 7)

_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)


def _stems(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the stems of all longer words, and the text of each."""
    size = words.end - words.start
    long = np.flatnonzero(size > STEMS[0])
    size, start = size[long], words.start[long]
    stem, hashes, texts = np.zeros(len(long), np.uint64), [], []
    for j in range(STEMS[-1]):
        if j in STEMS:
            keep = size > j
            long, size, start, stem = long[keep], size[keep], start[keep], stem[keep]
            hashes.append(mix(stem))
            texts.append(words.doc[long])
        stem = stem << np.uint64(8) | _LOWER[words.bytes[start + j]]
    keep = size > STEMS[-1]
    return np.concatenate([*hashes, mix(stem[keep])]), np.concatenate([*texts, words.doc[long[keep]]])


def _word_features(words: Words) -> np.ndarray:
    """Distinct ``text << WORD_BITS | feature`` of each text's words and stems, in order; feature 0 to 15 is the share of new words."""
    n = len(words.text_start) - 1
    bits, top = np.uint64(WORD_BITS), np.uint64(64 - WORD_BITS)
    keys = np.unique(words.doc.astype(np.uint64) << bits | np.maximum(words.hash >> top, np.uint64(16)))
    new = np.bincount((keys >> bits).astype(np.int64), minlength=n) / np.maximum(1, np.diff(words.first))
    share = np.minimum(15, 16 * np.sqrt(new)).astype(np.uint64)
    stem, text = _stems(words)
    stems = text.astype(np.uint64) << bits | np.maximum(stem >> top, np.uint64(16))
    return np.unique(np.concatenate([keys, stems, np.arange(n, dtype=np.uint64) << bits | share]))


def _byte_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The hashed feature of the three bytes that start at each byte, and each text's share for one of them."""
    b = words.bytes.astype(np.uint32)
    grams = b.copy()
    grams[:-1] |= b[1:] << 8
    grams[:-2] |= b[2:] << 16
    grams *= np.uint32(2654435761)
    return grams >> np.uint32(32 - BYTE_BITS), BYTE_SCALE / np.diff(words.text_start)


def scores(words: Words, weights: np.ndarray) -> np.ndarray:
    """Each text's weighted sum of features."""
    keys = _word_features(words)
    n = len(words.text_start) - 1
    by_word = np.bincount((keys >> np.uint64(WORD_BITS)).astype(np.int64),
                          weights[(keys & np.uint64((1 << WORD_BITS) - 1)).astype(np.int64)], n)
    grams, share = _byte_features(words)
    return by_word + np.add.reduceat(weights[1 << WORD_BITS :][grams], words.text_start[:-1]) * share


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for grades, texts in text_chunks(batches, docs=256):
        words = Words(texts, lower=True, letters=True)
        keys = _word_features(words)
        cut = np.searchsorted(keys, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(WORD_BITS))
        grams, share = _byte_features(words)
        columns, values = [], []
        for i in range(len(texts)):
            own, count = np.unique(grams[words.text_start[i] : words.text_start[i + 1]], return_counts=True)
            word = keys[cut[i] : cut[i + 1]] & np.uint64((1 << WORD_BITS) - 1)
            columns.append(np.concatenate([word.astype(np.uint32), own + np.uint32(1 << WORD_BITS)]).tobytes())
            values.append(np.concatenate([np.ones(len(word)), count * share[i]]).astype(np.float32).tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(grades, pa.int32()), pa.array(columns, pa.binary()), pa.array(values, pa.binary())],
                                         names=["grade", "columns", "values"])


def _vectors(rows: list) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for grade, columns, values in rows:
        yield grade, np.frombuffer(columns, np.uint32), np.frombuffer(values, np.float32)


def telling_features(rows: list, least_share: float) -> np.ndarray:
    """For each feature, whether it is worth a weight, given feature ``rows``.

    At least ``least_share`` of the texts, and three, must have it, and its
    correlation with reaching some grade must be ``LEAST_SIGNAL`` standard errors
    from none. With all others a model would only learn the training texts by heart.
    """
    grades = np.array([r[0] for r in rows], dtype=np.int64)
    n, steps = max(1, len(grades)), np.unique(grades)[1:]
    reached = np.array([(grades >= g) - np.mean(grades >= g) for g in steps]).reshape(len(steps), len(grades))
    having, total, squares, along = np.zeros(SIZE), np.zeros(SIZE), np.zeros(SIZE), np.zeros((len(steps), SIZE))
    for i, (_, column, value) in enumerate(_vectors(rows)):  # a text has each feature once
        having[column] += 1
        total[column] += value
        squares[column] += value.astype(float) ** 2
        for sums, r in zip(along, reached[:, i], strict=True):
            sums[column] += value * r
    spread = np.sqrt(np.maximum(squares - total**2 / n, 1e-9))
    tells = np.zeros(SIZE, dtype=bool)
    for sums, r in zip(along, reached, strict=True):
        tells |= np.abs(sums) >= LEAST_SIGNAL * spread * r.std()
    return tells & (having >= max(3, int(least_share * len(grades))))


class Features:
    """Feature vectors of graded texts, one after another in flat arrays, with only the features in ``used``."""

    def __init__(self, rows: list, used: np.ndarray):
        self.grade = np.array([r[0] for r in rows], dtype=np.int64)
        kept = [(column[used[column]].astype(np.int64), value[used[column]]) for _, column, value in _vectors(rows)]
        self.column = np.concatenate([np.empty(0, np.int64), *(c for c, _ in kept)])
        self.value = np.concatenate([np.empty(0, np.float32), *(v for _, v in kept)])
        self.row = np.repeat(np.arange(len(rows)), [len(c) for c, _ in kept])

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.column] * self.value, len(self.grade))


def graded_features(docs: DataFrame, grades: DataFrame, limit: int) -> DataFrame:
    """Feature rows of at most ``limit`` of the ``docs(doc_id, text)`` with one of ``grades(doc_id, grade)``.

    They are drawn by a hash of the id before any text is read.
    """
    picked = (docs.select("doc_id").join(grades.dropDuplicates(["doc_id"]), "doc_id")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    return (docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select(F.col("grade").cast("int"), "text")
            .mapInArrow(_feature_rows, "grade int, columns binary, values binary"))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit(features: Features, grades: int, steps: int = 120, rate: float = 0.1, decay: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ``grades - 1`` ascending thresholds of a cumulative-link model, by full-batch Adam.

    The chance of a grade above ``k`` is ``sigmoid(score - threshold[k])``.
    """
    y, n = features.grade, max(1, len(features.grade))
    params = np.zeros(SIZE + grades - 1)
    params[SIZE:] = np.linspace(-1, 1, grades + 1)[1:-1]
    first, second = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1 if len(y) else 1):
        edge = np.concatenate([[-np.inf], np.sort(params[SIZE:]), [np.inf]])
        score = features.scores(params)
        above, below = sigmoid(score - edge[y]), sigmoid(score - edge[y + 1])
        chance = np.maximum(above - below, 1e-9)
        up, down = above * (1 - above) / chance, below * (1 - below) / chance
        slope = np.zeros_like(params)
        slope[:SIZE] = np.bincount(features.column, (down - up)[features.row] * features.value, SIZE) / n + decay * params[:SIZE]
        slope[SIZE:] = (np.bincount(y, up, grades)[1:] - np.bincount(y, down, grades)[:-1]) / n
        first += 0.1 * (slope - first)
        second += 0.001 * (slope**2 - second)
        params -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return params[:SIZE].astype(np.float32), np.sort(params[SIZE:])
