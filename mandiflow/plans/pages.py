"""Queries over saved live price pages: extraction, ingest and the quarantine of refused pages."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mandiflow.operators import ingest as IG
from mandiflow.session import run_dir
from mandiflow.sources import pages as PG
from mandiflow.sources.tables import read_table

log = logging.getLogger(__name__)

QUOTES_SCHEMA = (
    "snapshot_id bigint, row_ord bigint, state string, market string, commodity string, min_price string, "
    "modal_price string, max_price string, price double, price_ok boolean"
)


def extract_table_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cell texts of every data row of every saved price page."""
    return PG.extract_table_rows(read_table(spark, tables_dir, "quote_pages"))


def ingest_pages(spark: SparkSession, pages: DataFrame, out: str) -> dict:
    """Extract every page once, store the page records, then write quotes and rejects from them.

    The parsed records are written first, so the HTML is parsed a single time
    however many tables are derived, and a lost executor never re-parses
    pages already stored.
    """
    PG.extract_pages(pages).write.parquet(f"{out}/page_records")
    records = spark.read.schema(PG.PAGE_ROWS_SCHEMA).parquet(f"{out}/page_records")
    IG.shape_quote_rows(records).write.parquet(f"{out}/quotes")
    rejects = IG.quote_page_rejects(records)
    rejects.where(F.col("reason") == "over_wide").select("snapshot_id", "reason").write.parquet(f"{out}/rejects")
    empty = rejects.count()
    report = {"pages": records.count(), "pages_without_quotes": empty}
    spark.createDataFrame([report]).coalesce(1).write.json(f"{out}/report")
    log.info("ingested pages into %s: %s", out, report)
    return report


def ingest_quote_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse every saved page once, store typed quotes and the refused pages, and return the stored quotes."""
    out = run_dir(spark, "ingest_quote_pages")
    ingest_pages(spark, read_table(spark, tables_dir, "quote_pages"), out)
    return spark.read.schema(QUOTES_SCHEMA).parquet(f"{out}/quotes")


def quote_page_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved pages that yield no quotes, with the reason, rows seen and widest row."""
    return IG.quote_page_rejects(PG.extract_pages(read_table(spark, tables_dir, "quote_pages")))
