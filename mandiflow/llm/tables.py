"""Reading the corpus tables, and writing intermediate tables to the shared folder."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mandiflow.session import run_dir


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder of the shared storage and read it back.

    The result is computed once, has no lineage, and survives lost executors.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def learnt(sample: DataFrame, learn: Callable[[list[tuple]], Any]) -> Any:
    """What ``learn`` returns for the rows of a bounded ``sample``, in their order.

    It runs in one task, so that neither the rows nor the memory it works in
    burden the driver, which gets the result alone.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(learn(rows))], pa.binary())], names=["result"])

    ordered = sample.withColumn("_place", F.monotonically_increasing_id()).repartition(1).sortWithinPartitions("_place").drop("_place")
    result = ordered.mapInArrow(run, "result binary").collect()
    return pickle.loads(result[0][0]) if result else learn([])  # no rows may mean no task


def text_chunks(batches: Iterator[pa.RecordBatch], docs: int = 4096, chars: int = 3_000_000) -> Iterator[tuple[list, list]]:
    """The rows of ``(id, text)`` batches as chunks of ids and texts, bounded in number and in characters.

    A single longer text is a chunk of its own.
    """
    ids, texts, size = [], [], 0
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            for i, t in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                t = t or ""
                if ids and (len(ids) == docs or size + len(t) > chars):
                    yield ids, texts
                    ids, texts, size = [], [], 0
                ids.append(i)
                texts.append(t)
                size += len(t)
    if ids:
        yield ids, texts
