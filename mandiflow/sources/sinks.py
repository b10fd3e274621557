"""Writers: JSON lines, CSV exports and tables stored under a declared schema.

Every writer targets a folder the caller names and writes it in one Spark
job; files are never gathered on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_json_lines(df: DataFrame, path: str) -> None:
    """One JSON object per row; NULL fields are written as ``null``, not dropped."""
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)


def export_csv(df: DataFrame, path: str) -> None:
    """Headered CSV; fields with commas, quotes or line breaks are quoted.

    ``2,150`` therefore stays one field. Empty strings are written as ``""``
    so they read back as empty strings, while NULLs stay unquoted-empty.
    Surrounding spaces are kept: Spark's CSV writer trims them by default.
    """
    (
        df.write.mode("errorifexists")
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


# An unquoted empty field already reads as NULL; no text field should also turn into NULL,
# so the reader's NULL marker is a character CSV text never holds.
NO_NULL_TEXT = "\u0000"


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read headered CSV written by ``export_csv`` with every column as text."""
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", "true")
        .option("nullValue", NO_NULL_TEXT)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def persist_table(df: DataFrame, schema: T.StructType, path: str) -> None:
    """Write ``df`` with the declared column types, failing when a required column holds NULL.

    Columns are selected and cast in the declared order. A required column
    (``nullable=False`` in ``schema``) is wrapped in ``raise_error`` for NULL
    rows, inside the projection that is written, so a violating row stops the
    write instead of being stored.
    """
    cols = []
    for f in schema.fields:
        c = F.col(f.name).cast(f.dataType)
        if not f.nullable:
            c = F.when(c.isNull(), F.raise_error(F.lit(f"required column {f.name} is NULL"))).otherwise(c)
        cols.append(c.alias(f.name))
    df.select(*cols).write.mode("errorifexists").parquet(path)


def read_persisted(spark: SparkSession, schema: T.StructType, path: str) -> DataFrame:
    """Read a table written by ``persist_table`` under the same schema."""
    return spark.read.schema(schema).parquet(path)
