"""Averages and top-k rankings of live quotes, and the price comparison report.

Rankings rank rows, not distinct markets: a market quoted twice can hold two
places. Ties on price go to the row listed first (lower ``row_ord``).

Top-k is ``row_number`` over a window followed by ``rank <= k``; Spark plans
that as a ``WindowGroupLimit`` that keeps only ``k`` rows per group on the map
side, so a commodity filling a tenth of the board ships ``k`` rows per map
task through the shuffle, not its whole share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mandiflow.functions import round2
from mandiflow.operators.quotes import chart_label, clean_prices, request_state, state_key

STATE_K = 5
NATIONAL_K = 10


def _priced(quotes: DataFrame) -> DataFrame:
    return clean_prices(quotes) if "price" not in quotes.columns else quotes


def state_sums(quotes: DataFrame) -> DataFrame:
    """Sum and count of prices per (snapshot, commodity, state as stored): the base of every average.

    Means at any coarser level are re-aggregated from these small sums, so a
    report needs one pass over the quotes for all of its averages and requests.
    """
    return _priced(quotes).groupBy("snapshot_id", "commodity", "state").agg(
        F.sum("price").alias("price_sum"), F.count("*").alias("n")
    )


def _mean(sums: DataFrame, keys: list, name: str) -> DataFrame:
    return sums.groupBy(*keys).agg(round2(F.sum("price_sum") / F.sum("n")).alias(name), F.sum("n").alias("quotes"))


def national_average(quotes: DataFrame) -> DataFrame:
    """Mean price per (snapshot, commodity), unparsed prices counted as 0, half-even at 2 places."""
    return _priced(quotes).groupBy("snapshot_id", "commodity").agg(
        round2(F.avg("price")).alias("national_avg"), F.count("*").alias("quotes")
    )


def _state_means(quotes: DataFrame) -> DataFrame:
    # Averages per upper-cased (unstripped) state: the key requests are matched on.
    return (
        _priced(quotes)
        .groupBy("snapshot_id", "commodity", state_key(F.col("state")).alias("state_name"))
        .agg(round2(F.avg("price")).alias("state_avg"))
    )


def state_requests(quotes: DataFrame) -> DataFrame:
    """Every (snapshot, commodity, state name) a visitor can ask for.

    State names are the distinct stripped, upper-cased states of the
    snapshot, crossed with the snapshot's commodities through an equi-join on
    ``snapshot_id``; both sides are as small as the domains.
    """
    states = quotes.select("snapshot_id", request_state(F.col("state")).alias("state_name")).distinct()
    commodities = quotes.select("snapshot_id", "commodity").distinct()
    return commodities.join(states, "snapshot_id")


def present_requests(quotes: DataFrame) -> DataFrame:
    """The (snapshot, commodity, state name) pairs that occur in the quotes."""
    return quotes.select("snapshot_id", "commodity", request_state(F.col("state")).alias("state_name")).distinct()


def attach_state_average(requests: DataFrame, quotes: DataFrame, sums: DataFrame | None = None) -> DataFrame:
    """Add ``state_avg`` and ``has_state_data``; a state without quotes gives 0 and false."""
    if sums is None:
        means = _state_means(quotes)
    else:
        means = _mean(
            sums.withColumn("state_name", state_key(F.col("state"))),
            ["snapshot_id", "commodity", "state_name"], "state_avg",
        ).drop("quotes")
    joined = requests.join(means, ["snapshot_id", "commodity", "state_name"], "left")
    return joined.select(
        *requests.columns,
        F.coalesce(F.col("state_avg"), F.lit(0.0)).alias("state_avg"),
        F.col("state_avg").isNotNull().alias("has_state_data"),
    )


def state_average(quotes: DataFrame, requests: DataFrame | None = None) -> DataFrame:
    """State averages for every requested (snapshot, commodity, state name)."""
    if requests is None:
        requests = state_requests(quotes)
    return attach_state_average(requests, quotes)


def top_k(quotes: DataFrame, keys: list, k: int, highest: bool) -> DataFrame:
    """The ``k`` lowest or highest priced rows of each group, ranked from 1."""
    order = F.col("price").desc() if highest else F.col("price").asc()
    w = Window.partitionBy(*keys).orderBy(order, F.col("row_ord").asc())
    return _priced(quotes).withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_k_both(quotes: DataFrame, keys: list, k: int) -> DataFrame:
    """The ``k`` lowest and the ``k`` highest priced rows of each group in one window.

    Each row is emitted once per direction (``_dir`` low or high) and ordered
    by the price signed for its direction, so one shuffle and one
    ``WindowGroupLimit`` serve both lists instead of two scans.
    """
    both = _priced(quotes).withColumn("_dir", F.explode(F.array(F.lit("low"), F.lit("high"))))
    signed = F.when(F.col("_dir") == "high", -F.col("price")).otherwise(F.col("price"))
    w = Window.partitionBy(*keys, "_dir").orderBy(signed.asc(), F.col("row_ord").asc())
    return both.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def _state_list(quotes: DataFrame, k: int, highest: bool) -> DataFrame:
    keyed = _priced(quotes).withColumn("state_key", state_key(F.col("state")))
    ranked = top_k(keyed, ["snapshot_id", "commodity", "state_key"], k, highest)
    return ranked.select(
        "snapshot_id", "commodity", "state_key", "rank", F.col("market").alias("label"), "price", "row_ord"
    )


def _national_list(quotes: DataFrame, k: int, highest: bool) -> DataFrame:
    ranked = top_k(quotes, ["snapshot_id", "commodity"], k, highest)
    return ranked.select(
        "snapshot_id", "commodity", "rank", chart_label(F.col("market"), F.col("state")).alias("label"),
        "price", "row_ord",
    )


def state_lowest_prices(quotes: DataFrame, k: int = STATE_K) -> DataFrame:
    """The ``k`` cheapest quotes of each commodity in each state, labelled by market."""
    return _state_list(quotes, k, highest=False)


def state_highest_prices(quotes: DataFrame, k: int = STATE_K) -> DataFrame:
    """The ``k`` best-paying quotes of each commodity in each state, labelled by market."""
    return _state_list(quotes, k, highest=True)


def national_lowest_prices(quotes: DataFrame, k: int = NATIONAL_K) -> DataFrame:
    """The ``k`` cheapest quotes of each commodity nationally, labelled "market, state"."""
    return _national_list(quotes, k, highest=False)


def national_highest_prices(quotes: DataFrame, k: int = NATIONAL_K) -> DataFrame:
    """The ``k`` best-paying quotes of each commodity nationally, labelled "market, state"."""
    return _national_list(quotes, k, highest=True)


def attach_benchmarks(quotes: DataFrame, k: int = NATIONAL_K) -> DataFrame:
    """National best-paying quotes repeated under every requested state, with both averages."""
    priced = _priced(quotes)
    requests = attach_state_average(present_requests(priced), priced)
    national = national_average(priced).drop("quotes")
    ranked = national_highest_prices(priced, k)
    return (
        requests.join(ranked, ["snapshot_id", "commodity"])
        .join(national, ["snapshot_id", "commodity"])
        .select(
            "snapshot_id", "commodity", "state_name", "rank", "label", "price", "national_avg", "state_avg",
            "has_state_data",
        )
    )


def price_comparison_report(
    quotes: DataFrame, requests: DataFrame | None = None, state_k: int = STATE_K, national_k: int = NATIONAL_K
) -> DataFrame:
    """Four ranked lists per (snapshot, commodity, state name), each row with both averages.

    Rankings are computed once per group and joined to the requests after
    ranking, so the join fans out by at most ``k`` rows per request.
    """
    priced = _priced(quotes)
    sums = state_sums(priced)
    if requests is None:
        requests = sums.select(
            "snapshot_id", "commodity", request_state(F.col("state")).alias("state_name")
        ).distinct()
    averaged = attach_state_average(requests, priced, sums).join(
        _mean(sums, ["snapshot_id", "commodity"], "national_avg").drop("quotes"), ["snapshot_id", "commodity"]
    )
    keyed = priced.withColumn("state_key", state_key(F.col("state")))
    state_lists = top_k_both(keyed, ["snapshot_id", "commodity", "state_key"], state_k).select(
        "snapshot_id", "commodity", "state_key", F.concat(F.lit("state_"), F.col("_dir")).alias("list_name"), "rank",
        F.col("market").alias("label"), "price",
    )
    national_lists = top_k_both(priced, ["snapshot_id", "commodity"], national_k).select(
        "snapshot_id", "commodity", F.concat(F.lit("national_"), F.col("_dir")).alias("list_name"), "rank",
        chart_label(F.col("market"), F.col("state")).alias("label"), "price",
    )
    cols = [
        "snapshot_id", "commodity", "state_name", "list_name", "rank", "label", "price", "national_avg",
        "state_avg", "has_state_data",
    ]
    state_rows = averaged.join(
        state_lists.withColumnRenamed("state_key", "state_name"), ["snapshot_id", "commodity", "state_name"]
    ).select(*cols)
    national_rows = averaged.join(national_lists, ["snapshot_id", "commodity"]).select(*cols)
    return state_rows.unionByName(national_rows)
