"""Forecasts of monthly national mean prices, with a backtest.

Prices follow the harvests, so a month is guided by the same month a year
before; where that is unknown, by the mean of the latest twelve months. How far
prices go towards this guide within a month is one number, learnt from all
commodities together: the slope of the next change on the distance from the
guide, over all months before the one to forecast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mandiflow.operators.history import UNPARSED_MONTH, monthly_national_average
from mandiflow.session import checkpointed

#: Months of a series before its first target.
LEAST_MONTHS = 12
#: Latest months that the backtest covers.
TESTED_MONTHS = 6


def _months_later(month: str, n: int) -> Column:
    return F.date_format(F.add_months(F.to_date(month, "yyyy-MM"), n), "yyyy-MM")


def forecast_monthly_prices(history: DataFrame) -> DataFrame:
    """``actual``, ``naive`` and ``forecast`` price of each commodity's latest six months and of the month to come.

    A target has at least twelve earlier months in its series. A forecast uses
    only months before its target, so later rows never change it.
    """
    series = (monthly_national_average(history).where((F.col("month") != UNPARSED_MONTH) & F.col("avg_price").isNotNull())
              .select("commodity_key", "month", F.col("avg_price").alias("actual")))
    coming = series.groupBy("commodity_key").agg(F.max("month").alias("month")).select(
        "commodity_key", _months_later("month", 1).alias("month"),
        F.lit(None).cast("double").alias("actual"))
    last_year = series.select("commodity_key", _months_later("month", 12).alias("month"), F.col("actual").alias("year_before"))
    by_month = Window.partitionBy("commodity_key").orderBy("month")
    before = by_month.rowsBetween(-LEAST_MONTHS, -1)
    targets = checkpointed(series.unionByName(coming).join(last_year, ["commodity_key", "month"], "left").select(
        "commodity_key", "month", "actual", F.lag("actual").over(by_month).alias("naive"),
        F.coalesce("year_before", F.avg("actual").over(before)).alias("guide"),
        (F.row_number().over(by_month) - 1).alias("earlier"),
        F.row_number().over(Window.partitionBy("commodity_key").orderBy(F.desc("month"))).alias("latest")))

    # relative distances, so that dear and cheap commodities weigh alike
    distance, change = F.col("guide") / F.col("naive") - 1, F.col("actual") / F.col("naive") - 1
    months = (targets.where("naive > 0 and earlier > 1").groupBy("month")
              .agg(F.sum(distance * change).alias("along"), F.sum(distance * distance).alias("spread")))
    learnt = targets.select("month").distinct().join(months, "month", "left")  # one row per month
    past = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    share = F.coalesce(F.try_divide(F.sum("along").over(past), F.sum("spread").over(past)), F.lit(0.0))
    shares = learnt.select("month", F.least(F.greatest(share, F.lit(0.0)), F.lit(1.0)).alias("share"))
    return targets.where((F.col("earlier") >= LEAST_MONTHS) & (F.col("latest") <= TESTED_MONTHS + 1)).join(shares, "month").select(
        "commodity_key", "month", "actual", "naive", (F.col("naive") + F.col("share") * (F.col("guide") - F.col("naive"))).alias("forecast"))
