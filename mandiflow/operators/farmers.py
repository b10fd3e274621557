"""What the newest board pays for the crops that farmers grow."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mandiflow.functions import round2
from mandiflow.operators.community import user_crop_lists
from mandiflow.operators.history import history_key
from mandiflow.operators.quotes import request_state
from mandiflow.operators.transport import newest_board
from mandiflow.operators.trends import resolve_names


def farmer_crop_prices(users: DataFrame, quotes: DataFrame, aliases: DataFrame) -> DataFrame:
    """One row per farmer and listed crop: mean prices nationally and in their state, and the state's best market.

    A quote belongs to a crop by its own name or by the history commodity it
    maps to. It is listed once under each different name, so a quote that
    matches by both counts once. Prices are summed up for each crop and state
    before they meet the farmers.
    """
    farmers = users.where(F.col("user_type") == "farmer")
    crops = (user_crop_lists(farmers).select("user_id", F.lower("crop").alias("crop")).where("crop <> ''").distinct()
             .join(farmers.select(F.col("id").alias("user_id"), F.nullif(request_state(F.col("state")), F.lit("")).alias("state_key")), "user_id"))
    board = resolve_names(newest_board(quotes), aliases)
    names = F.array_distinct(F.array_compact(F.array(history_key(F.col("commodity")), F.col("canonical_key"))))
    named = board.select(F.explode(names).alias("crop"), request_state(F.col("state")).alias("state_key"), "market_label", "price", "row_ord")
    national = named.groupBy("crop").agg(round2(F.avg("price")).alias("national_avg"))
    by_state = named.groupBy("crop", "state_key").agg(
        round2(F.avg("price")).alias("state_avg"),
        F.max_by(F.struct("market_label", "price"), F.struct("price", -F.col("row_ord"))).alias("best"))
    return crops.join(national, "crop", "left").join(by_state, ["crop", "state_key"], "left").select(
        "user_id", "crop", "national_avg", "state_avg", F.col("best.market_label").alias("best_market"), F.col("best.price").alias("best_price"))
