"""The whole price page of one snapshot as nested report rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mandiflow.operators import quotes as Q
from mandiflow.operators import rankings as R
from mandiflow.sources.tables import read_table

LISTS = ("state_low", "state_high", "national_low", "national_high")


def price_board(quotes: DataFrame, snapshot_id: int | None = None) -> DataFrame:
    """One row per (commodity, state name) of a snapshot (the newest by default).

    Each row carries both averages, the four ranked lists as arrays of
    (rank, label, price) in rank order, the states quoting the commodity and
    the commodities quoted in the state: everything the price page draws.
    Lists hold at most ten entries, so gathering them per row stays small.
    """
    if snapshot_id is None:
        quotes = Q.newest_snapshot(quotes)
    else:
        quotes = quotes.where(F.col("snapshot_id") == snapshot_id)
    report = R.price_comparison_report(quotes)
    keys = ["snapshot_id", "commodity", "state_name"]
    nested = report.groupBy(*keys).agg(
        F.first("national_avg").alias("national_avg"),
        F.first("state_avg").alias("state_avg"),
        F.first("has_state_data").alias("has_state_data"),
        *[
            F.array_sort(
                F.collect_list(F.when(F.col("list_name") == name, F.struct("rank", "label", "price")))
            ).alias(name)
            for name in LISTS
        ],
    )
    states = Q.states_by_commodity(quotes)
    commodities = Q.commodities_by_state(quotes).select(
        "snapshot_id", Q.request_state(F.col("state")).alias("state_name"), "commodities"
    ).groupBy("snapshot_id", "state_name").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("commodities")))).alias("commodities_in_state")
    )
    return (
        nested.join(states.withColumnRenamed("states", "states_for_commodity"), ["snapshot_id", "commodity"], "left")
        .join(commodities, ["snapshot_id", "state_name"], "left")
        .select(*keys, "national_avg", "state_avg", "has_state_data", *LISTS, "states_for_commodity",
                "commodities_in_state")
    )


def commodity_price_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest snapshot's whole price page as nested rows: averages, ranked lists and pickers per commodity and state."""
    return price_board(read_table(spark, tables_dir, "live_quotes"))
