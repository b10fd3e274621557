"""Prepare a corpus for training: from raw documents to packed sequences.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame. Its
result is written as Parquet and read again as the next stage's ``docs``. All
stages but the last return the columns of the documents table, whose
``doc_id`` is unique.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mandiflow.llm.packing import pack_documents
from mandiflow.llm.personal_data import fit_finder, mask_personal_data
from mandiflow.llm.quality_grades import fit_grades, ratings, select_documents
from mandiflow.llm.shingle_join import near_copies
from mandiflow.llm.source_mix import mix_sources
from mandiflow.llm.tables import read, stored
from mandiflow.operators.joins import bounded_broadcast


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects; it is trained on the rated ones among them."""
    return select_documents(docs, fit_grades(docs, ratings(read(spark, tables_dir, "labels"))))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    copies = near_copies(docs).where("component_id <> doc_id").select("doc_id")
    return docs.join(bounded_broadcast(stored(copies, "pipeline")), "doc_id", "left_anti").select(docs.columns)


def mask_private(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    masked = mask_personal_data(docs, fit_finder(docs))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Draw documents so that no source, language or topic takes more than its share."""
    return mix_sources(docs).where("mix_drawn").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near copies", drop_near_copies),
    ("personal data", mask_private),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "pipeline")
    return docs
