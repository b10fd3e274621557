"""Cleaning, labelling, facets and lookups over live board quotes.

Input is ``live_quotes``: one row per board row with ``snapshot_id`` (a
scrape, higher is newer) and ``row_ord`` (position on the page), all other
columns text exactly as shown on the board.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mandiflow.functions import live_price, live_price_ok, strip, title_case
from mandiflow.operators.joins import bounded_broadcast

QUOTE_TEXT_COLUMNS = ("state", "market", "commodity", "min_price", "modal_price", "max_price")


def clean_prices(quotes: DataFrame) -> DataFrame:
    """Add ``price`` (modal price parsed, unparsed = 0) and ``price_ok``.

    Min and max prices are shown on the board but never used in arithmetic,
    so they stay text.
    """
    return quotes.withColumn("price", live_price(F.col("modal_price"))).withColumn(
        "price_ok", live_price_ok(F.col("modal_price"))
    )


def state_key(state: Column) -> Column:
    """State as the rankings match it: upper-cased, not stripped."""
    return F.upper(state)


def request_state(state: Column) -> Column:
    """State as a request names it: stripped and upper-cased."""
    return F.upper(strip(state))


def market_label(market: Column, state: Column) -> Column:
    """Destination label of the transport form: market, then the title-cased state."""
    return F.concat(market, F.lit(", "), title_case(F.upper(strip(state))))


def chart_label(market: Column, state: Column) -> Column:
    """Label of a national ranking: market, then the state as stored."""
    return F.concat(market, F.lit(", "), state)


def label_markets(quotes: DataFrame) -> DataFrame:
    """Add ``chart_label`` (raw state) and ``market_label`` (title-cased state)."""
    return quotes.withColumn("chart_label", chart_label(F.col("market"), F.col("state"))).withColumn(
        "market_label", market_label(F.col("market"), F.col("state"))
    )


def search_rows(quotes: DataFrame, text: str = "pur") -> DataFrame:
    """Keep rows where any text cell contains ``text``, ignoring case.

    The match is a literal substring test, so pattern characters in the
    search text have no special meaning. An empty text keeps every row.
    """
    if text == "":
        return quotes
    needle = F.lit(text.upper())
    hit = F.lit(False)
    for c in QUOTE_TEXT_COLUMNS:
        hit = hit | F.coalesce(F.upper(F.col(c)).contains(needle), F.lit(False))
    return quotes.where(hit)


def _sorted_distinct(df: DataFrame, keys: list[str], value: Column, name: str) -> DataFrame:
    # Deduplicate first (partial aggregation removes repeats before the shuffle),
    # then gather the distinct values of each group into a sorted array.
    distinct = df.select(*keys, value.alias("_v")).where(F.col("_v").isNotNull()).distinct()
    return distinct.groupBy(*keys).agg(F.sort_array(F.collect_list("_v")).alias(name))


def commodities_by_state(quotes: DataFrame) -> DataFrame:
    """Sorted distinct commodities quoted in each state of each snapshot (both as stored)."""
    return _sorted_distinct(quotes, ["snapshot_id", "state"], F.col("commodity"), "commodities")


def states_by_commodity(quotes: DataFrame) -> DataFrame:
    """Sorted distinct states quoting each commodity of each snapshot (both as stored)."""
    return _sorted_distinct(quotes, ["snapshot_id", "commodity"], F.col("state"), "states")


def markets_by_commodity(quotes: DataFrame) -> DataFrame:
    """Sorted distinct destination labels the transport form offers for each commodity."""
    return _sorted_distinct(
        quotes, ["snapshot_id", "commodity"], market_label(F.col("market"), F.col("state")), "market_labels"
    )


def distinct_domains(quotes: DataFrame) -> DataFrame:
    """Every distinct state and commodity of each snapshot, numbered in code-point order.

    The value lists are as large as the domains themselves (states,
    commodities), so numbering them with a window per (snapshot, kind) stays small.
    """
    values = (
        quotes.select(
            "snapshot_id",
            F.explode(
                F.array(
                    F.struct(F.lit("state").alias("kind"), F.col("state").alias("value")),
                    F.struct(F.lit("commodity").alias("kind"), F.col("commodity").alias("value")),
                )
            ).alias("kv"),
        )
        .select("snapshot_id", "kv.kind", "kv.value")
        .where(F.col("value").isNotNull())
        .distinct()
    )
    w = Window.partitionBy("snapshot_id", "kind").orderBy("value")
    return values.select("snapshot_id", "kind", F.row_number().over(w).alias("pos"), "value")


def price_lookup(quotes: DataFrame) -> DataFrame:
    """One price per (snapshot, commodity, market_label): the row listed last wins.

    ``max_by`` is an ordinary aggregate with a map-side partial step, so a
    commodity that fills a tenth of the board does not gather in one task.
    """
    return (
        clean_prices(quotes)
        .withColumn("market_label", market_label(F.col("market"), F.col("state")))
        .groupBy("snapshot_id", "commodity", "market_label")
        .agg(F.max_by("price", "row_ord").alias("price"))
    )


def price_lookup_json(quotes: DataFrame) -> DataFrame:
    """The price lookup of each (snapshot, commodity) as one JSON object keyed by market label."""
    entries = price_lookup(quotes).groupBy("snapshot_id", "commodity").agg(
        F.array_sort(F.collect_list(F.struct("market_label", "price"))).alias("entries")
    )
    return entries.select("snapshot_id", "commodity", F.to_json(F.map_from_entries("entries")).alias("json"))


def coverage_counts(quotes: DataFrame) -> DataFrame:
    """Exact distinct markets, commodities and states of each snapshot, raw texts compared."""
    return quotes.groupBy("snapshot_id").agg(
        F.count_distinct("market").alias("markets"),
        F.count_distinct("commodity").alias("commodities"),
        F.count_distinct("state").alias("states"),
    )


def approx_coverage_counts(quotes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog distinct counts per snapshot, plus a NULL-snapshot row for all snapshots.

    One ``rollup`` pass computes both levels; the sketches merge map-side, so
    the cost does not depend on how many distinct values there are.
    """
    return quotes.rollup("snapshot_id").agg(
        F.approx_count_distinct("market", rsd).alias("markets"),
        F.approx_count_distinct("commodity", rsd).alias("commodities"),
        F.approx_count_distinct("state", rsd).alias("states"),
        F.grouping_id().alias("_g"),
    ).where((F.col("_g") == 1) | F.col("snapshot_id").isNotNull()).drop("_g")


def snapshot_price_change(quotes: DataFrame) -> DataFrame:
    """Change of each (commodity, market label) price between consecutive snapshots.

    The window runs over the snapshots of one pair, so its size is bounded by
    the number of snapshots, not by the number of quotes.
    """
    lookup = price_lookup(quotes)
    w = Window.partitionBy("commodity", "market_label").orderBy("snapshot_id")
    paired = lookup.select(
        "commodity",
        "market_label",
        F.lag("snapshot_id").over(w).alias("prev_snapshot_id"),
        "snapshot_id",
        F.lag("price").over(w).alias("price1"),
        F.col("price").alias("price2"),
    ).where(F.col("prev_snapshot_id").isNotNull())
    return compare_prices(paired, "price1", "price2").select(
        "commodity", "market_label", "prev_snapshot_id", "snapshot_id", "price1", "price2", "difference",
        "percentage", "higher",
    )


def approx_median_price(quotes: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of the parsed prices of each commodity in each snapshot.

    ``percentile_approx`` keeps a mergeable sketch per group, so the hot
    commodity is summarised map-side instead of being sorted in one task.
    """
    parsed = clean_prices(quotes).where("price_ok")
    return parsed.groupBy("snapshot_id", "commodity").agg(
        F.count("*").alias("n"),
        F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy).alias("q"),
    ).select("snapshot_id", "commodity", "n", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"),
             F.col("q")[2].alias("p75"))


def normalize_keys(df: DataFrame, style: str = "live") -> DataFrame:
    """Add matching keys: ``state_key`` and ``commodity_key``.

    ``live``: state stripped and upper-cased, commodity exact (board and
    transport matching). ``history``: both stripped and lower-cased. Inner
    spaces are kept, so a double space only matches a double space.
    """
    if style == "live":
        return df.withColumn("state_key", request_state(F.col("state"))).withColumn("commodity_key", F.col("commodity"))
    if style == "history":
        return df.withColumn("state_key", F.lower(strip(F.col("state")))).withColumn(
            "commodity_key", F.lower(strip(F.col("commodity")))
        )
    raise ValueError(f"unknown key style {style!r}")


def filter_by_commodity(quotes: DataFrame, commodity: str | None) -> DataFrame:
    """Rows of exactly this commodity (case-sensitive); an empty argument keeps every row."""
    if not commodity:
        return quotes
    return quotes.where(F.col("commodity") == F.lit(commodity))


def filter_by_state(quotes: DataFrame, state: str | None) -> DataFrame:
    """Rows of this state, ignoring case (not stripped); an empty argument keeps every row."""
    if not state:
        return quotes
    return quotes.where(F.upper(F.col("state")) == F.upper(F.lit(state)))


def compare_prices(df: DataFrame, price1: str, price2: str) -> DataFrame:
    """Add ``difference`` (price2 - price1), ``percentage`` of price1 at 2 places (NULL for a zero
    base) and ``higher`` (price2 > price1)."""
    p1, p2 = F.col(price1), F.col(price2)
    diff = p2 - p1
    return (
        df.withColumn("difference", diff)
        .withColumn("percentage", F.round(F.try_divide(diff, F.nullif(p1, F.lit(0.0))) * 100, 2))
        .withColumn("higher", p2 > p1)
    )


def newest_snapshot(quotes: DataFrame) -> DataFrame:
    """The quotes of the largest snapshot_id.

    The id is resolved first (one aggregate over a single column) and then
    used as a literal filter, which reaches the Parquet scan: row groups of
    older snapshots are skipped by their min/max statistics instead of being
    read and semi-joined. An empty table gives no rows.
    """
    newest = quotes.agg(F.max("snapshot_id")).first()[0]
    if newest is None:
        return quotes.where(F.lit(False))
    return quotes.where(F.col("snapshot_id") == F.lit(newest))


def price_table(quotes: DataFrame, searches: DataFrame) -> DataFrame:
    """The newest board's rows for each of ``searches(commodity_filter, state_filter)``; a blank filter keeps every row.

    The commodity must match exactly, the state in any case. Each quote is
    given the keys of all searches that could keep it, so one equality join
    answers filled and blank filters alike.
    """
    state = F.upper("state")
    keys = F.array_distinct(F.array(*(
        F.struct(c.alias("_c"), s.alias("_s")) for c in (F.col("commodity"), F.lit("")) for s in (state, F.lit("")))))
    board = newest_snapshot(quotes).select("row_ord", *QUOTE_TEXT_COLUMNS, F.explode(keys).alias("_k")).select("*", "_k.*")
    asked = searches.select("commodity_filter", "state_filter").distinct().select(
        "*", F.col("commodity_filter").alias("_c"), F.upper("state_filter").alias("_s"))
    return board.join(bounded_broadcast(asked), ["_c", "_s"]).select("commodity_filter", "state_filter", "row_ord", *QUOTE_TEXT_COLUMNS)
