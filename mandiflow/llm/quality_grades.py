"""Grade documents on an ordered scale, and select the good ones.

Ratings are grades in an order: 0 for poor text, 1 for sound but abusive
text, 2 for clean text. One set of hashed-text weights gives each document a
score, and ascending thresholds turn it into the chance of reaching each
grade (a cumulative-link model). The expected grade ranks documents; the
chance of the top grade selects them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mandiflow.llm.tables import learnt, read, text_chunks
from mandiflow.llm.text_model import Features, fit, graded_features, scores, sigmoid, telling_features
from mandiflow.llm.words import Words
from mandiflow.session import ship_package

GRADES = 3
#: The model is fitted on this many rated documents at most, drawn by a hash of their ids.
TRAINING_ROWS = 4000
#: Features in a smaller share of the training texts are left out.
LEAST_SHARE = 0.002
#: A document is selected when its chance of the top grade is at least this.
KEEP_CHANCE = 0.4

SCORED = "doc_id long, expected_grade double, top_chance double, kept boolean"


def ratings(labels: DataFrame) -> DataFrame:
    """``doc_id, grade`` of the rated documents; a null mark for abuse counts as none."""
    return labels.where("quality is not null").select(
        "doc_id", F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).otherwise(2).alias("grade"))


def fit_grades(docs: DataFrame, rated: DataFrame, grades: int = GRADES, rows: int = TRAINING_ROWS) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ascending thresholds learnt from at most ``rows`` of the ``docs`` with a grade in ``rated``."""
    ship_package(docs.sparkSession)
    return learnt(graded_features(docs, rated, rows), lambda found: fit(Features(found, telling_features(found, LEAST_SHARE)), grades))


def grade_documents(docs: DataFrame, model: tuple[np.ndarray, np.ndarray], keep_chance: float = KEEP_CHANCE) -> DataFrame:
    """``doc_id, expected_grade, top_chance, kept`` for every row of ``docs(doc_id, text)``.

    A null text counts as empty. Repeated rows come back as often, a null
    ``doc_id`` stays null, other columns are ignored.
    """
    ship_package(docs.sparkSession)
    weights, edges = model

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_chunks(batches):
            reached = sigmoid(scores(Words(texts, lower=True, letters=True), weights)[:, None] - edges)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(reached.sum(axis=1)), pa.array(reached[:, -1]),
                 pa.array(reached[:, -1] >= keep_chance)], names=["doc_id", "expected_grade", "top_chance", "kept"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(grade, SCORED)


def document_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's expected grade, chance of being clean, and whether it is selected."""
    docs = read(spark, tables_dir, "documents")
    return grade_documents(docs, fit_grades(docs, ratings(read(spark, tables_dir, "labels"))))


def select_documents(docs: DataFrame, model: tuple[np.ndarray, np.ndarray], keep_chance: float = KEEP_CHANCE) -> DataFrame:
    """The rows of ``docs`` whose text the model selects, with all their columns."""
    ship_package(docs.sparkSession)
    weights, edges = model
    place = docs.columns.index("text")

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                score = scores(Words(part.column(place).to_pylist(), lower=True, letters=True), weights)
                yield part.filter(pa.array(sigmoid(score - edges[-1]) >= keep_chance))

    return docs.mapInArrow(select, docs.schema)
