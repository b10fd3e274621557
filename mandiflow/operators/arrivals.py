"""Quantities brought to market, beside the prices paid there."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mandiflow.functions import live_price, live_price_ok
from mandiflow.operators.history import history_key, monthly_market_average, parse_history_date

MARKET_MONTH = ["commodity_key", "state_key", "market_name", "month"]


def monthly_arrivals(reports: DataFrame) -> DataFrame:
    """``arrivals`` in tonnes and the number of ``reports`` for each commodity, market and month.

    A report sent again counts once. Reports without a commodity, state, market
    or valid day, and those whose quantity is unreadable or negative, are left out.
    """
    tonnes = F.col("arrival_tonnes")
    once = reports.where(live_price_ok(tonnes)).dropDuplicates(["report_id"])
    return (once.select(history_key(F.col("commodity")).alias("commodity_key"), history_key(F.col("state")).alias("state_key"), "market_name",
                        F.date_format(parse_history_date(F.col("report_date")), "yyyy-MM").alias("month"), live_price(tonnes).alias("tonnes"))
            .dropna().where("tonnes >= 0")
            .groupBy(*MARKET_MONTH).agg(F.sum("tonnes").alias("arrivals"), F.count("*").alias("reports")))


def arrivals_vs_price(reports: DataFrame, history: DataFrame) -> DataFrame:
    """Monthly arrivals with the month's mean price in the same market, NULL where none is known.

    Both sides are summed up to one row per market and month before they meet,
    so several prices never multiply the arrivals.
    """
    return monthly_arrivals(reports).join(monthly_market_average(history), MARKET_MONTH, "left")
