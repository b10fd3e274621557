"""Cleaning and monthly series of the price history file.

The raw history is all text. Cleaning adds match keys (commodity and state
stripped of surrounding whitespace and lower-cased), a parsed day, its
``yyyy-MM`` month (``NaT`` when the date does not parse) and a numeric modal
price. Market names are kept exactly as stored: a trailing space makes
another market.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mandiflow.functions import plain_number, round2, strip
from mandiflow.session import checkpointed

UNPARSED_MONTH = "NaT"
# Day (1-2 digits), English month abbreviation in any case, 4-digit year, single spaces.
_HISTORY_DATE = r"^[0-9]{1,2} [A-Za-z]{3} [0-9]{4}$"


def history_key(text: Column) -> Column:
    """Match key of a history commodity or state: stripped, lower-cased; NULL stays NULL."""
    return F.lower(strip(text))


def parse_history_date(text: Column) -> Column:
    """``05 Jan 2025`` style dates; any other form or an impossible day gives NULL."""
    return F.when(text.rlike(_HISTORY_DATE), F.try_to_date(text, "d MMM yyyy"))


def clean_history(history_raw: DataFrame) -> DataFrame:
    """Typed history rows: one per input row, repeated rows kept."""
    day = parse_history_date(F.col("price_date"))
    return history_raw.select(
        history_key(F.col("commodity")).alias("commodity_key"),
        history_key(F.col("state")).alias("state_key"),
        F.col("market_name"),
        day.alias("price_day"),
        F.coalesce(F.date_format(day, "yyyy-MM"), F.lit(UNPARSED_MONTH)).alias("month"),
        plain_number(F.col("modal_price")).alias("modal_price"),
    )


def _cleaned(history: DataFrame) -> DataFrame:
    return history if "commodity_key" in history.columns else clean_history(history)


def bucket_history_months(history: DataFrame) -> DataFrame:
    """Rows and priced rows per (commodity_key, month); NULL commodity and NaT are buckets of their own."""
    return _cleaned(history).groupBy("commodity_key", "month").agg(
        F.count("*").alias("rows"), F.count("modal_price").alias("priced")
    )


def _monthly_mean(history: DataFrame, keys: list[str]) -> DataFrame:
    h = _cleaned(history)
    for k in keys:
        h = h.where(F.col(k).isNotNull())
    return h.groupBy(*keys, "month").agg(round2(F.avg("modal_price")).alias("avg_price"))


def monthly_national_average(history: DataFrame) -> DataFrame:
    """Mean modal price per commodity and month over all markets (NULL when none parsed)."""
    return _monthly_mean(history, ["commodity_key"])


def monthly_state_average(history: DataFrame) -> DataFrame:
    """Mean modal price per commodity, state and month."""
    return _monthly_mean(history, ["commodity_key", "state_key"])


def monthly_market_average(history: DataFrame) -> DataFrame:
    """Mean modal price per commodity, state, market (as stored) and month."""
    return _monthly_mean(history, ["commodity_key", "state_key", "market_name"])


def monthly_levels(history: DataFrame) -> DataFrame:
    """National, state and market monthly means from one scan.

    ``GROUPING SETS`` expands every row into its three groupings before the
    partial aggregation, so the history is read once instead of three times.
    ``level`` names the grouping; keys outside it are NULL.
    """
    h = _cleaned(history).where(F.col("commodity_key").isNotNull())
    grouped = h.groupingSets(
        [["commodity_key", "month"], ["commodity_key", "state_key", "month"],
         ["commodity_key", "state_key", "market_name", "month"]],
        "commodity_key", "state_key", "market_name", "month",
    ).agg(round2(F.avg("modal_price")).alias("avg_price"), F.grouping_id().alias("_g"))
    level = (
        F.when(F.col("_g") == 6, F.lit("national")).when(F.col("_g") == 2, F.lit("state")).otherwise(F.lit("market"))
    )
    return grouped.select(
        "commodity_key", "state_key", F.col("market_name").alias("market"), "month", level.alias("level"), "avg_price"
    ).where(
        ((F.col("_g") == 6))
        | ((F.col("_g") == 2) & F.col("state_key").isNotNull())
        | ((F.col("_g") == 0) & F.col("state_key").isNotNull() & F.col("market").isNotNull())
    )


def history_market_list(history: DataFrame) -> DataFrame:
    """Sorted distinct markets with history for each (commodity_key, state_key)."""
    h = _cleaned(history).where(
        F.col("commodity_key").isNotNull() & F.col("state_key").isNotNull() & F.col("market_name").isNotNull()
    )
    distinct = h.select("commodity_key", "state_key", "market_name").distinct()
    return distinct.groupBy("commodity_key", "state_key").agg(F.sort_array(F.collect_list("market_name")).alias("markets"))


def month_spine(history: DataFrame) -> DataFrame:
    """The months in which each commodity has rows, numbered in text order (NaT last).

    This is the observed axis, not a calendar range: months without rows are absent.
    """
    months = _cleaned(history).where(F.col("commodity_key").isNotNull()).select("commodity_key", "month").distinct()
    w = Window.partitionBy("commodity_key").orderBy("month")
    return months.select("commodity_key", F.row_number().over(w).alias("pos"), "month")


def _series_keys(means: DataFrame) -> DataFrame:
    # One key row per series to draw: national and state for each (commodity, state)
    # with history, and one per market of that state. All come from the state and
    # market levels of the monthly means, which are already small.
    pairs = means.where(F.col("level") == "state").select("commodity_key", "state_key").distinct()
    markets = (
        means.where(F.col("level") == "market")
        .select("commodity_key", "state_key", "market")
        .distinct()
        .withColumn("level", F.lit("market"))
    )
    national = pairs.select("commodity_key", "state_key", F.lit("national").alias("level"),
                            F.lit(None).cast("string").alias("market"))
    state = pairs.select("commodity_key", "state_key", F.lit("state").alias("level"),
                         F.lit(None).cast("string").alias("market"))
    return national.unionByName(state).unionByName(markets)


def spine_of(means: DataFrame) -> DataFrame:
    """The month axis from the national level: every month with a row, NaT included."""
    return means.where(F.col("level") == "national").select("commodity_key", "month")


def level_means(means: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The national, state and market means as separate join-ready tables."""
    national = means.where(F.col("level") == "national").select("commodity_key", "month", F.col("avg_price").alias("n_avg"))
    state = means.where(F.col("level") == "state").select("commodity_key", "state_key", "month",
                                                          F.col("avg_price").alias("s_avg"))
    market = means.where(F.col("level") == "market").select("commodity_key", "state_key", "market", "month",
                                                            F.col("avg_price").alias("m_avg"))
    return national, state, market


def place_on_axis(keys: DataFrame, means: DataFrame) -> DataFrame:
    """Series keys (commodity, state, level, market) times the commodity's months, with the means.

    Months without rows in a series give NULL, never zero or a carried-forward value.
    """
    national, state, market = level_means(means)
    grid = keys.join(spine_of(means), "commodity_key")
    out = (
        grid.join(national, ["commodity_key", "month"], "left")
        .join(state, ["commodity_key", "state_key", "month"], "left")
        .join(market, ["commodity_key", "state_key", "market", "month"], "left")
    )
    avg = (
        F.when(F.col("level") == "national", F.col("n_avg"))
        .when(F.col("level") == "state", F.col("s_avg"))
        .otherwise(F.col("m_avg"))
    )
    return out.withColumn("avg_price", avg).drop("n_avg", "s_avg", "m_avg")


def align_series(history: DataFrame) -> DataFrame:
    """Every national, state and market series of each (commodity, state) on the commodity's month axis.

    The history is scanned once: one grouping-sets aggregate yields all
    means, and the axis and series keys are read off that small result, so
    every join below runs on aggregates rather than on history rows.
    """
    means = checkpointed(monthly_levels(history))
    return place_on_axis(_series_keys(means), means).select(
        "commodity_key", "state_key", "level", "market", "month", "avg_price"
    )


def monthly_history_coverage(history: DataFrame) -> DataFrame:
    """Markets, commodities, rows and priced rows reporting per (state_key, month)."""
    h = _cleaned(history).where(F.col("state_key").isNotNull() & (F.col("month") != UNPARSED_MONTH))
    return h.groupBy("state_key", "month").agg(
        F.count_distinct("market_name").alias("markets"),
        F.count_distinct("commodity_key").alias("commodities"),
        F.count("*").alias("rows"),
        F.count("modal_price").alias("priced"),
    )


def approx_history_quantiles(history: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile prices per commodity and month (sketch-merged map-side)."""
    h = _cleaned(history).where(
        F.col("commodity_key").isNotNull() & (F.col("month") != UNPARSED_MONTH) & F.col("modal_price").isNotNull()
    )
    q = h.groupBy("commodity_key", "month").agg(
        F.count("*").alias("n"), F.percentile_approx("modal_price", [0.1, 0.5, 0.9], accuracy).alias("q")
    )
    return q.select("commodity_key", "month", "n", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p90"))


def seasonal_price_index(history: DataFrame) -> DataFrame:
    """How each calendar month's prices compare with the commodity's overall mean (100 = average).

    Tells a farmer in which months a commodity usually sells dear or cheap.
    Only dated, priced rows count. The history is scanned once; the overall
    means come from its monthly sums.
    """
    h = _cleaned(history).where(
        F.col("commodity_key").isNotNull() & F.col("price_day").isNotNull() & F.col("modal_price").isNotNull()
    )
    by_month = h.groupBy("commodity_key", F.month("price_day").alias("calendar_month")).agg(
        F.sum("modal_price").alias("_sum"), F.count("*").alias("rows")
    )
    year = Window.partitionBy("commodity_key")  # twelve rows at most
    mean, overall = F.col("_sum") / F.col("rows"), F.sum("_sum").over(year) / F.sum("rows").over(year)
    return by_month.select(
        "commodity_key", "calendar_month", "rows", round2(mean).alias("avg_price"),
        round2(F.try_divide(mean, F.nullif(overall, F.lit(0.0))) * 100).alias("index"),
    )


def price_volatility_by_market(history: DataFrame) -> DataFrame:
    """Month-to-month movement of each market's monthly mean price, to flag unstable markets.

    Per (commodity, state, market): months with a mean, the mean of those
    monthly means, their population standard deviation, and the largest
    absolute change in percent between consecutive observed months. The
    window runs over one market's months, so it is as small as the series.
    """
    monthly = monthly_market_average(history).where(
        (F.col("month") != UNPARSED_MONTH) & F.col("avg_price").isNotNull()
    )
    w = Window.partitionBy("commodity_key", "state_key", "market_name").orderBy("month")
    prev = F.lag("avg_price").over(w)
    change = F.abs(F.try_divide(F.col("avg_price") - prev, F.nullif(prev, F.lit(0.0)))) * 100
    moves = monthly.withColumn("change_pct", change)
    return moves.groupBy("commodity_key", "state_key", "market_name").agg(
        F.count("*").alias("months"),
        round2(F.avg("avg_price")).alias("mean_price"),
        round2(F.stddev_pop("avg_price")).alias("price_stddev"),
        round2(F.max("change_pct")).alias("max_change_pct"),
    )


def filter_history(history: DataFrame, requests: DataFrame) -> DataFrame:
    """History rows of the requested (commodity, state) pairs, matched stripped and case-insensitively.

    ``requests`` has ``commodity`` (a history name) and ``state``; a left
    semi-join keeps each history row once however many requests match it.
    """
    keys = requests.select(
        history_key(F.col("commodity")).alias("commodity_key"), history_key(F.col("state")).alias("state_key")
    ).distinct()
    return _cleaned(history).join(keys, ["commodity_key", "state_key"], "left_semi")
