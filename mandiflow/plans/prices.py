"""Queries over the live price board: cleaning, facets, rankings and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mandiflow.operators import quotes as Q
from mandiflow.operators import rankings as R
from mandiflow.plans.sql_parts import PRICED_QUOTES, round2_sql, strip_sql
from mandiflow.sources.tables import read_table


def _quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "live_quotes")


def clean_live_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every quote's modal price as a number (commas removed; unreadable = 0) with a flag saying whether it parsed."""
    return Q.clean_prices(_quotes(spark, tables_dir)).select("snapshot_id", "row_ord", "price", "price_ok")


CLEAN_LIVE_PRICES_SQL = f"""
WITH {PRICED_QUOTES}
SELECT snapshot_id, row_ord, price, price_ok FROM priced
"""


def label_markets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display labels of every quote: market with the state as shown (rankings) and with the title-cased state (transport form)."""
    return Q.label_markets(_quotes(spark, tables_dir)).select("snapshot_id", "row_ord", "chart_label", "market_label")


LABEL_MARKETS_SQL = f"""
WITH {PRICED_QUOTES}
SELECT snapshot_id, row_ord, market || ', ' || state AS chart_label, market_label FROM priced
"""


def search_rows(spark: SparkSession, tables_dir: str, text: str = "pur") -> DataFrame:
    """Quote rows where any text cell contains ``text`` (default 'pur'), ignoring case, as the board's search box filters."""
    return Q.search_rows(_quotes(spark, tables_dir), text).select(
        "snapshot_id", "row_ord", "state", "market", "commodity", "modal_price"
    )


SEARCH_ROWS_SQL = """
SELECT snapshot_id, row_ord, state, market, commodity, modal_price FROM live_quotes
WHERE contains(upper(state), 'PUR') OR contains(upper(market), 'PUR') OR contains(upper(commodity), 'PUR')
   OR contains(upper(min_price), 'PUR') OR contains(upper(modal_price), 'PUR') OR contains(upper(max_price), 'PUR')
"""


def national_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean price of each commodity in each snapshot, unreadable prices counted as 0."""
    return R.national_average(_quotes(spark, tables_dir))


NATIONAL_AVERAGE_SQL = f"""
WITH {PRICED_QUOTES}
SELECT snapshot_id, commodity, {round2_sql("avg(price)")} AS national_avg, count(*) AS quotes
FROM priced GROUP BY snapshot_id, commodity
"""


def state_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean price of each commodity in every state of each snapshot, 0 and a false flag when the state has no quotes."""
    return R.state_average(_quotes(spark, tables_dir)).select(
        "snapshot_id", "commodity", "state_name", "state_avg", "has_state_data"
    )


STATE_AVERAGE_SQL = f"""
WITH {PRICED_QUOTES},
req AS (
  SELECT c.snapshot_id, c.commodity, s.state_name
  FROM (SELECT DISTINCT snapshot_id, commodity FROM live_quotes) c
  JOIN (SELECT DISTINCT snapshot_id, upper({strip_sql("state")}) AS state_name FROM live_quotes) s
    USING (snapshot_id)
),
m AS (
  SELECT snapshot_id, commodity, upper(state) AS state_name, {round2_sql("avg(price)")} AS state_avg
  FROM priced GROUP BY ALL
)
SELECT r.snapshot_id, r.commodity, r.state_name, coalesce(m.state_avg, 0.0) AS state_avg,
       m.state_avg IS NOT NULL AS has_state_data
FROM req r LEFT JOIN m USING (snapshot_id, commodity, state_name)
"""


def state_lowest_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five cheapest quotes of each commodity in each state per snapshot."""
    return R.state_lowest_prices(_quotes(spark, tables_dir))


def state_highest_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best-paying quotes of each commodity in each state per snapshot."""
    return R.state_highest_prices(_quotes(spark, tables_dir))


def national_lowest_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten cheapest quotes of each commodity nationally per snapshot."""
    return R.national_lowest_prices(_quotes(spark, tables_dir))


def national_highest_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best-paying quotes of each commodity nationally per snapshot."""
    return R.national_highest_prices(_quotes(spark, tables_dir))


def _state_list_sql(direction: str) -> str:
    return f"""
WITH {PRICED_QUOTES},
r AS (
  SELECT snapshot_id, commodity, upper(state) AS state_key,
         CAST(row_number() OVER (PARTITION BY snapshot_id, commodity, upper(state)
                                 ORDER BY price {direction}, row_ord) AS INTEGER) AS rank,
         market AS label, price, row_ord
  FROM priced
)
SELECT * FROM r WHERE rank <= 5
"""


def _national_list_sql(direction: str) -> str:
    return f"""
WITH {PRICED_QUOTES},
r AS (
  SELECT snapshot_id, commodity,
         CAST(row_number() OVER (PARTITION BY snapshot_id, commodity ORDER BY price {direction}, row_ord) AS INTEGER)
           AS rank,
         market || ', ' || state AS label, price, row_ord
  FROM priced
)
SELECT * FROM r WHERE rank <= 10
"""


STATE_LOWEST_PRICES_SQL = _state_list_sql("ASC")
STATE_HIGHEST_PRICES_SQL = _state_list_sql("DESC")
NATIONAL_LOWEST_PRICES_SQL = _national_list_sql("ASC")
NATIONAL_HIGHEST_PRICES_SQL = _national_list_sql("DESC")


def attach_benchmarks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """National best-paying quotes beside the national average and each requested state's average."""
    return R.attach_benchmarks(_quotes(spark, tables_dir))


_REQUEST_AVERAGES = f"""
req AS (SELECT DISTINCT snapshot_id, commodity, upper({strip_sql("state")}) AS state_name FROM live_quotes),
sm AS (
  SELECT snapshot_id, commodity, upper(state) AS state_name, {round2_sql("avg(price)")} AS state_avg
  FROM priced GROUP BY ALL
),
nm AS (SELECT snapshot_id, commodity, {round2_sql("avg(price)")} AS national_avg FROM priced GROUP BY ALL),
ra AS (
  SELECT req.*, nm.national_avg, coalesce(sm.state_avg, 0.0) AS state_avg, sm.state_avg IS NOT NULL AS has_state_data
  FROM req JOIN nm USING (snapshot_id, commodity) LEFT JOIN sm USING (snapshot_id, commodity, state_name)
)"""

ATTACH_BENCHMARKS_SQL = f"""
WITH {PRICED_QUOTES},
{_REQUEST_AVERAGES},
nh AS (
  SELECT * FROM (
    SELECT snapshot_id, commodity,
           CAST(row_number() OVER (PARTITION BY snapshot_id, commodity ORDER BY price DESC, row_ord) AS INTEGER) AS rank,
           market || ', ' || state AS label, price
    FROM priced) WHERE rank <= 10
)
SELECT ra.snapshot_id, ra.commodity, ra.state_name, nh.rank, nh.label, nh.price, ra.national_avg, ra.state_avg,
       ra.has_state_data
FROM ra JOIN nh USING (snapshot_id, commodity)
"""


def price_comparison_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every snapshot, commodity and state: the four ranked lists with both averages, what the price page shows."""
    return R.price_comparison_report(_quotes(spark, tables_dir))


PRICE_COMPARISON_REPORT_SQL = f"""
WITH {PRICED_QUOTES},
{_REQUEST_AVERAGES},
ranked AS (
  SELECT snapshot_id, commodity, upper(state) AS state_key, market, state, price,
    row_number() OVER (PARTITION BY snapshot_id, commodity, upper(state) ORDER BY price ASC, row_ord) AS s_lo,
    row_number() OVER (PARTITION BY snapshot_id, commodity, upper(state) ORDER BY price DESC, row_ord) AS s_hi,
    row_number() OVER (PARTITION BY snapshot_id, commodity ORDER BY price ASC, row_ord) AS n_lo,
    row_number() OVER (PARTITION BY snapshot_id, commodity ORDER BY price DESC, row_ord) AS n_hi
  FROM priced
),
lists AS (
  SELECT snapshot_id, commodity, state_key, 'state_low' AS list_name, s_lo AS rank, market AS label, price
  FROM ranked WHERE s_lo <= 5
  UNION ALL
  SELECT snapshot_id, commodity, state_key, 'state_high', s_hi, market, price FROM ranked WHERE s_hi <= 5
  UNION ALL
  SELECT snapshot_id, commodity, NULL, 'national_low', n_lo, market || ', ' || state, price FROM ranked WHERE n_lo <= 10
  UNION ALL
  SELECT snapshot_id, commodity, NULL, 'national_high', n_hi, market || ', ' || state, price FROM ranked WHERE n_hi <= 10
)
SELECT ra.snapshot_id, ra.commodity, ra.state_name, l.list_name, CAST(l.rank AS INTEGER) AS rank, l.label, l.price,
       ra.national_avg, ra.state_avg, ra.has_state_data
FROM ra JOIN lists l
  ON l.snapshot_id = ra.snapshot_id AND l.commodity = ra.commodity
 AND (l.state_key IS NULL OR l.state_key = ra.state_name)
"""


def commodities_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sorted commodities quoted in each state of each snapshot (the page's commodity picker)."""
    return Q.commodities_by_state(_quotes(spark, tables_dir))


COMMODITIES_BY_STATE_SQL = """
SELECT snapshot_id, state, list_sort(list(DISTINCT commodity)) AS commodities
FROM live_quotes GROUP BY snapshot_id, state
"""


def states_by_commodity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sorted states quoting each commodity of each snapshot (the page's state picker)."""
    return Q.states_by_commodity(_quotes(spark, tables_dir))


STATES_BY_COMMODITY_SQL = """
SELECT snapshot_id, commodity, list_sort(list(DISTINCT state)) AS states
FROM live_quotes GROUP BY snapshot_id, commodity
"""


def markets_by_commodity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sorted destination labels the transport form offers for each commodity."""
    return Q.markets_by_commodity(_quotes(spark, tables_dir))


MARKETS_BY_COMMODITY_SQL = f"""
WITH {PRICED_QUOTES}
SELECT snapshot_id, commodity, list_sort(list(DISTINCT market_label)) AS market_labels
FROM priced GROUP BY snapshot_id, commodity
"""


def distinct_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All states and commodities of each snapshot, numbered in sorted order."""
    return Q.distinct_domains(_quotes(spark, tables_dir))


DISTINCT_DOMAINS_SQL = """
WITH v AS (
  SELECT DISTINCT snapshot_id, 'state' AS kind, state AS value FROM live_quotes
  UNION
  SELECT DISTINCT snapshot_id, 'commodity', commodity FROM live_quotes
)
SELECT snapshot_id, kind,
       CAST(row_number() OVER (PARTITION BY snapshot_id, kind ORDER BY value) AS INTEGER) AS pos, value
FROM v
"""


def price_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One price per commodity and destination label per snapshot, the last listed row winning (the form's price fill)."""
    return Q.price_lookup(_quotes(spark, tables_dir))


PRICE_LOOKUP_SQL = f"""
WITH {PRICED_QUOTES}
SELECT snapshot_id, commodity, market_label, arg_max(price, row_ord) AS price
FROM priced GROUP BY snapshot_id, commodity, market_label
"""


def coverage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct markets, commodities and states of each snapshot."""
    return Q.coverage_counts(_quotes(spark, tables_dir))


COVERAGE_COUNTS_SQL = """
SELECT snapshot_id, count(DISTINCT market) AS markets, count(DISTINCT commodity) AS commodities,
       count(DISTINCT state) AS states
FROM live_quotes GROUP BY snapshot_id
"""


def approx_coverage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog distinct counts per snapshot and over all snapshots, within 5%, for fast dashboards."""
    return Q.approx_coverage_counts(_quotes(spark, tables_dir))


def snapshot_price_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each market's price for a commodity moved between consecutive snapshots."""
    return Q.snapshot_price_change(_quotes(spark, tables_dir))


SNAPSHOT_PRICE_CHANGE_SQL = f"""
WITH {PRICED_QUOTES},
lk AS (SELECT snapshot_id, commodity, market_label, arg_max(price, row_ord) AS price FROM priced GROUP BY ALL),
p AS (
  SELECT commodity, market_label,
         lag(snapshot_id) OVER w AS prev_snapshot_id, snapshot_id,
         lag(price) OVER w AS price1, price AS price2
  FROM lk WINDOW w AS (PARTITION BY commodity, market_label ORDER BY snapshot_id)
)
SELECT commodity, market_label, prev_snapshot_id, snapshot_id, price1, price2, price2 - price1 AS difference,
       CASE WHEN price1 <> 0 THEN round((price2 - price1) / price1 * 100, 2) END AS percentage,
       price2 > price1 AS higher
FROM p WHERE prev_snapshot_id IS NOT NULL
"""


def approx_median_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartile prices of each commodity in each snapshot, from mergeable sketches."""
    return Q.approx_median_price(_quotes(spark, tables_dir))


def export_price_lookup_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the per-commodity price maps as JSON lines and return them as read back."""
    from mandiflow.session import run_dir
    from mandiflow.sources.sinks import write_json_lines

    out = run_dir(spark, "price_lookup_json")
    written = Q.price_lookup_json(_quotes(spark, tables_dir))
    write_json_lines(written, out)
    return spark.read.schema("snapshot_id bigint, commodity string, json string").json(out)


QUOTE_COLUMNS = ["snapshot_id", "row_ord", "state", "market", "commodity", "min_price", "modal_price", "max_price"]


def export_prices_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the quotes table as headered CSV and return the files read back as text."""
    from mandiflow.session import run_dir
    from mandiflow.sources.sinks import export_csv, read_csv_text

    out = run_dir(spark, "prices_csv")
    export_csv(_quotes(spark, tables_dir).select(*QUOTE_COLUMNS), out)
    return read_csv_text(spark, out, QUOTE_COLUMNS)


EXPORT_PRICES_CSV_SQL = """
SELECT CAST(snapshot_id AS VARCHAR) AS snapshot_id, CAST(row_ord AS VARCHAR) AS row_ord, state, market, commodity,
       min_price, modal_price, max_price
FROM live_quotes
"""
