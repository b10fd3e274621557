"""Rule-based quality counts of documents, with a trained and calibrated verdict.

The counts are plain facts about a text: words, signs, repeated lines,
repeated passages. Texts that fail their fixed limits are refused. All others
are judged by a logistic regression on hashed word and character n-grams,
whose scores are turned into probabilities on labelled rows that it was not
trained on, and compared with a fixed threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mandiflow.llm.tables import learnt, read, text_chunks
from mandiflow.llm.text_model import Features, fit, graded_features, scores, sigmoid, telling_features
from mandiflow.llm.words import SPACE, Words, mix
from mandiflow.session import ship_package

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: The model is fitted and calibrated on this many labelled documents at most, drawn by a hash of their ids.
TRAINING_ROWS = 4000
LEAST_SHARE = 0.002
#: A document is kept when its calibrated chance of being good is at least this.
KEEP_CHANCE = 0.3

_SIGN = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_LETTER_START = ~SPACE & (np.arange(256) & 0xC0 != 0x80)

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
JUDGED = "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, good_chance double, kept boolean"


def rule_counts(texts: list[str]) -> dict[str, np.ndarray]:
    """For each text: words, characters in words, signs, lines equal to an earlier one, words in repeated runs of three."""
    words = Words(texts)
    n = len(texts)
    at_text = words.text_start[:-1]
    runs, at = words.windows(3)
    _, which, times = np.unique(mix(runs + mix(words.doc[at] + 1)), return_inverse=True, return_counts=True)
    repeated = at[times[which] > 1]
    covered = np.zeros(len(words.hash), dtype=bool)
    for j in range(3):
        covered[repeated + j] = True
    lines = [[x for x in t.split("\n") if x.strip(" \t\v\f\r")] if "\n" in t else [] for t in texts]
    return {
        "n_words": np.diff(words.first),
        "word_chars": np.add.reduceat(_LETTER_START[words.bytes], at_text, dtype=np.int64),
        "n_symbols": np.add.reduceat(_SIGN[words.bytes], at_text, dtype=np.int64),
        "n_dup_lines": np.array([len(x) - len(set(x)) for x in lines], dtype=np.int64),
        "n_repeat_words": np.bincount(words.doc[covered], minlength=n),
    }


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> tuple[np.ndarray, float, float]:
    """Weights, slope and offset: the chance of being good is ``sigmoid(slope * score + offset)``.

    ``labels(doc_id, grade)`` has grade 1 for good and 0 for poor texts. A fifth
    of the at most ``rows`` labelled texts is held back to calibrate.
    """
    ship_package(docs.sparkSession)
    return learnt(graded_features(docs, labels, rows), _calibrated)


def _calibrated(found: list) -> tuple[np.ndarray, float, float]:
    """The model of ``fit_quality`` from its feature rows."""
    train = [r for i, r in enumerate(found) if i % 5]
    used = telling_features(train, LEAST_SHARE)
    weights, _ = fit(Features(train, used), 2)
    rest = Features(found[::5], used)
    score, good = rest.scores(weights), rest.grade
    # soft targets keep the slope finite when the two kinds are fully apart
    target = np.where(good == 1, (good.sum() + 1) / (good.sum() + 2), 1 / (len(good) - good.sum() + 2))
    x, a = np.stack([score, np.ones(len(score))], axis=1), np.array([1.0, 0.0])
    for _ in range(50):
        p = sigmoid(x @ a)
        a -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2), x.T @ (p - target))
    return weights, float(a[0]), float(a[1])


def judge_quality(docs: DataFrame, model: tuple[np.ndarray, float, float], keep_chance: float = KEEP_CHANCE) -> DataFrame:
    """The counts and the verdict for every row of ``docs(doc_id, text)``.

    A null text has no words and is refused. Repeated rows come back as often,
    a null ``doc_id`` stays null, other columns are ignored.
    """
    ship_package(docs.sparkSession)
    weights, slope, offset = model

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_chunks(batches):
            counts = rule_counts(texts)
            failed = (counts["n_words"] < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"])
            chance = sigmoid(slope * scores(Words(texts, lower=True, letters=True), weights) + offset)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), *(pa.array(counts[c], pa.int64()) for c in COUNTS), pa.array(failed), pa.array(chance),
                 pa.array(~failed & (chance >= keep_chance))],
                names=["doc_id", *COUNTS, "base_failed", "good_chance", "kept"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(judge, JUDGED)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality counts, and whether it is kept."""
    docs = read(spark, tables_dir, "documents")
    labels = read(spark, tables_dir, "labels").where("quality is not null").select("doc_id", F.col("quality").alias("grade"))
    return judge_quality(docs, fit_quality(docs, labels))
