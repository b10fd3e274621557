"""Price tables for analysis elsewhere, and checks of official prices against reported ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mandiflow.functions import live_price, live_price_ok, plain_number, strip
from mandiflow.operators.history import history_key, parse_history_date
from mandiflow.operators.quotes import clean_prices, label_markets
from mandiflow.operators.trends import resolve_names


def _board_number(text: Column) -> Column:
    """A price as the board writes it, NULL when unreadable."""
    return F.when(live_price_ok(text), live_price(text))


def daily_price_dataset(live_quotes: DataFrame, aliases: DataFrame, history: DataFrame) -> DataFrame:
    """Daily observations, mean, lowest and highest price per source, commodity, state and market.

    ``history`` is the raw price history, ``live_quotes`` are quotes of saved
    pages with their ``fetched_at``. Live names are given their history name
    where they have one. Rows that lack a price or a key are left out.
    """
    key = F.coalesce("canonical_key", history_key(F.col("commodity")))
    sources = [
        ("history", history, history_key(F.col("commodity")), "market_name", parse_history_date(F.col("price_date")), plain_number(F.col("modal_price"))),
        ("live", resolve_names(live_quotes.where("price_ok"), aliases), key, "market", F.to_date("fetched_at"), F.col("price")),
    ]
    history_rows, live_rows = (
        rows.select(F.lit(source).alias("source"), commodity.alias("commodity_key"), history_key(F.col("state")).alias("state_key"),
                    strip(F.col(market)).alias("market"), day.alias("day"), price.alias("price"),
                    _board_number(F.col("min_price")).alias("low"), _board_number(F.col("max_price")).alias("high"))
        for source, rows, commodity, market, day, price in sources)
    usable = "price is not null and day is not null and commodity_key <> '' and state_key <> '' and market <> ''"
    return history_rows.union(live_rows).where(usable).groupBy("source", "commodity_key", "state_key", "market", "day").agg(
        F.count("*").alias("observations"), F.min("low").alias("low"), F.avg("price").alias("avg_price"), F.max("high").alias("high"))


def reported_price_check(shipments: DataFrame, quotes: DataFrame) -> DataFrame:
    """The median price that farmers report for a crop at a market, beside the market's latest official quote.

    Equal reports are counted first, so a busy market's reports meet its quote
    as one row per price.
    """
    reports = (shipments.select("crop", "destination", plain_number(F.col("price")).alias("reported"))
               .where("crop <> '' and destination <> '' and reported > 0").groupBy("crop", "destination", "reported").count())
    quote = F.struct("price", _board_number(F.col("min_price")).alias("low"), _board_number(F.col("max_price")).alias("high"))
    official = (label_markets(clean_prices(quotes)).where("price_ok")
                .groupBy(F.col("commodity").alias("crop"), F.col("market_label").alias("destination"))
                .agg(F.max_by(quote, F.struct("snapshot_id", "row_ord")).alias("quote")))
    low, high = F.col("quote.low"), F.col("quote.high")
    inside = F.when(low.isNotNull() & high.isNotNull(),
                    F.when(F.col("reported").between(F.least(low, high), F.greatest(low, high)), F.col("count")).otherwise(0))
    checked = reports.join(official, ["crop", "destination"], "left").groupBy("crop", "destination").agg(
        F.sum("count").alias("reports"), F.expr("percentile(reported, 0.5, count)").alias("reported_price"),
        F.first("quote.price").alias("official_price"), F.sum(inside).alias("within"))
    change = F.try_divide(F.col("reported_price") - F.col("official_price"), F.col("official_price")) * 100
    return checked.withColumn("difference_pct", change)
