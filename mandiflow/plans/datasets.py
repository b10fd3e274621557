"""Queries for analysts: price downloads and checks of the official data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mandiflow.operators import datasets as DS
from mandiflow.operators import ingest as IG
from mandiflow.operators.aliases import suggest_aliases as _suggest_aliases
from mandiflow.plans.sql_parts import PRICED_QUOTES, plain_number_sql
from mandiflow.session import run_dir
from mandiflow.sources import pages as PG
from mandiflow.sources.sinks import export_csv, read_csv_text
from mandiflow.sources.tables import read_table

DAILY_PRICES = {
    "source": "string", "commodity_key": "string", "state_key": "string", "market": "string", "day": "date",
    "observations": "long", "low": "double", "avg_price": "double", "high": "double",
}


def daily_price_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write daily prices of every commodity and market as CSV, from the history and the saved pages, and return the files as read back."""
    live = IG.shape_quote_rows(PG.extract_pages(read_table(spark, tables_dir, "quote_pages"), dated=True))
    daily = DS.daily_price_dataset(live, read_table(spark, tables_dir, "commodity_aliases"), read_table(spark, tables_dir, "price_history"))
    out = run_dir(spark, "daily_prices")
    export_csv(daily.select(*DAILY_PRICES), out)
    return read_csv_text(spark, out, list(DAILY_PRICES)).select(*[F.col(c).cast(kind) for c, kind in DAILY_PRICES.items()])


def reported_price_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Official prices beside the median of what farmers report for the same crop and market."""
    return DS.reported_price_check(read_table(spark, tables_dir, "shipments"), read_table(spark, tables_dir, "live_quotes"))


REPORTED_PRICE_CHECK_SQL = f"""
WITH {PRICED_QUOTES.strip()},
reports AS (
  SELECT crop, destination, {plain_number_sql("price")} AS reported FROM shipments
  WHERE crop <> '' AND destination <> '' AND {plain_number_sql("price")} > 0
),
official AS (
  SELECT commodity AS crop, market_label AS destination, price,
         {plain_number_sql("replace(min_price, ',', '')")} AS low, {plain_number_sql("replace(max_price, ',', '')")} AS high
  FROM priced WHERE price_ok
  QUALIFY row_number() OVER (PARTITION BY commodity, market_label ORDER BY snapshot_id DESC, row_ord DESC) = 1
)
SELECT crop, destination, count(*) AS reports, median(reported) AS reported_price, any_value(price) AS official_price,
       CASE WHEN any_value(low) IS NOT NULL AND any_value(high) IS NOT NULL
            THEN count(*) FILTER (reported BETWEEN least(low, high) AND greatest(low, high)) END AS within,
       (median(reported) - any_value(price)) / nullif(any_value(price), 0) * 100 AS difference_pct
FROM reports LEFT JOIN official USING (crop, destination) GROUP BY crop, destination
"""


def suggest_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history commodity that each live commodity name most likely means, to complete the alias list."""
    return _suggest_aliases(*(read_table(spark, tables_dir, t) for t in ("live_quotes", "commodity_aliases", "price_history")))
