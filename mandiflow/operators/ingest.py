"""Shaping extracted page rows into typed quotes, and the quarantine of refused pages.

Rules per page: the first extracted row is a header and is dropped (the
first of the page, not of each table body); short rows are padded with empty
strings; a page where any remaining row has more than six cells yields no
quotes at all and is listed as ``over_wide``. Pages with no remaining rows
(an error page, or a header alone) are listed as ``empty``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mandiflow.operators.quotes import QUOTE_TEXT_COLUMNS, clean_prices

QUOTE_CELLS = len(QUOTE_TEXT_COLUMNS)
QUOTE_COLUMNS = ["snapshot_id", "row_ord", *QUOTE_TEXT_COLUMNS, "price", "price_ok"]


def assess_pages(page_records: DataFrame) -> DataFrame:
    """Add ``body`` (rows after the header), ``rows_seen``, ``max_cells`` and ``reason`` per page."""
    body = F.slice(F.col("rows"), 2, F.greatest(F.size("rows") - 1, F.lit(0)))
    p = page_records.withColumn("body", F.when(F.size("rows") > 1, body).otherwise(F.array().cast("array<array<string>>")))
    p = p.withColumn("rows_seen", F.size("body").cast("long")).withColumn(
        "max_cells", F.array_max(F.transform("body", lambda r: F.size(r)))
    )
    reason = F.when(F.col("max_cells") > QUOTE_CELLS, F.lit("over_wide")).when(F.col("rows_seen") == 0, F.lit("empty"))
    return p.withColumn("reason", reason)


def shape_quote_rows(page_records: DataFrame) -> DataFrame:
    """Typed quotes of every accepted page: six text cells plus ``price`` and ``price_ok``, and the page's ``fetched_at`` if known."""
    dated = [c for c in page_records.columns if c == "fetched_at"]
    accepted = assess_pages(page_records).where(F.col("reason").isNull())
    rows = accepted.select("snapshot_id", *dated, F.posexplode("body").alias("pos", "cells"))
    cells = [F.coalesce(F.get(F.col("cells"), i), F.lit("")).alias(c) for i, c in enumerate(QUOTE_TEXT_COLUMNS)]
    quotes = rows.select("snapshot_id", (F.col("pos") + 1).cast("long").alias("row_ord"), *cells, *dated)
    return clean_prices(quotes).select(*QUOTE_COLUMNS, *dated)


def quote_page_rejects(page_records: DataFrame) -> DataFrame:
    """Pages that yield no quotes: snapshot_id, reason (``over_wide`` or ``empty``), rows_seen, max_cells."""
    return assess_pages(page_records).where(F.col("reason").isNotNull()).select(
        "snapshot_id", "reason", "rows_seen", "max_cells"
    )
