"""Queries over the price history file: cleaning, monthly series and trend reports."""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mandiflow.operators import history as H
from mandiflow.operators import trends as TR
from mandiflow.plans.sql_parts import CLEAN_HISTORY, PRICED_QUOTES, round2_sql, strip_sql
from mandiflow.session import run_dir
from mandiflow.sources.tables import read_table

log = logging.getLogger(__name__)


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "price_history")


CLEANED_HISTORY_COLUMNS = ["commodity_key", "state_key", "market_name", "price_day", "month", "modal_price"]
CLEANED_HISTORY_SCHEMA = (
    "commodity_key string, state_key string, market_name string, price_day date, month string, modal_price double"
)


def write_clean_history(spark: SparkSession, history_raw: DataFrame, out: str) -> dict:
    """Write the cleaned history partitioned by commodity and report unparsed dates and prices.

    A ``REBALANCE`` on the commodity key lets AQE size the write tasks from
    the data: a commodity holding a tenth of the file is split over several
    tasks, small commodities are packed together, and each task writes few
    commodity folders. Rows are sorted by state and month within each task so
    row groups carry tight min/max ranges for pruning. The counts come from
    the written table, so the report never re-reads the raw text.
    """
    # A folder name cannot tell an empty key from a missing one, so the key itself stays in the files.
    cleaned = H.clean_history(history_raw).withColumn("folder", F.coalesce("commodity_key", F.lit("")))
    (
        cleaned.hint("rebalance", "folder")
        .sortWithinPartitions("commodity_key", "state_key", "month")
        .write.mode("errorifexists")
        .partitionBy("folder")
        .parquet(out)
    )
    stored = read_clean_history(spark, out)
    counts = stored.agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("price_day").isNull()).alias("unparsed_dates"),
        F.count_if(F.col("modal_price").isNull()).alias("unparsed_prices"),
    ).first().asDict()
    spark.createDataFrame([counts]).coalesce(1).write.json(f"{out}_report")
    log.info("cleaned history at %s: %s", out, json.dumps(counts))
    return counts


def read_clean_history(spark: SparkSession, path: str) -> DataFrame:
    """Read a cleaned history table written by ``write_clean_history``."""
    return spark.read.schema(CLEANED_HISTORY_SCHEMA + ", folder string").parquet(path).select(*CLEANED_HISTORY_COLUMNS)


def load_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the raw history, store it keyed for lookups, and return the stored table."""
    out = run_dir(spark, "price_history")
    write_clean_history(spark, _history(spark, tables_dir), out)
    return read_clean_history(spark, out)


LOAD_PRICE_HISTORY_SQL = f"""
WITH {CLEAN_HISTORY}
SELECT commodity_key, state_key, market_name, price_day, month, modal_price FROM hist
"""


def bucket_history_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and priced rows per commodity and month, unreadable dates in the NaT bucket."""
    return H.bucket_history_months(_history(spark, tables_dir))


BUCKET_HISTORY_MONTHS_SQL = f"""
WITH {CLEAN_HISTORY}
SELECT commodity_key, month, count(*) AS rows, count(modal_price) AS priced FROM hist GROUP BY ALL
"""


def monthly_national_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly mean price of every history commodity over all markets."""
    return H.monthly_national_average(_history(spark, tables_dir))


MONTHLY_NATIONAL_AVERAGE_SQL = f"""
WITH {CLEAN_HISTORY}
SELECT commodity_key, month, {round2_sql('avg(modal_price)')} AS avg_price
FROM hist WHERE commodity_key IS NOT NULL GROUP BY ALL
"""


def monthly_state_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly mean price of every history commodity in every state."""
    return H.monthly_state_average(_history(spark, tables_dir))


MONTHLY_STATE_AVERAGE_SQL = f"""
WITH {CLEAN_HISTORY}
SELECT commodity_key, state_key, month, {round2_sql('avg(modal_price)')} AS avg_price
FROM hist WHERE commodity_key IS NOT NULL AND state_key IS NOT NULL GROUP BY ALL
"""


def monthly_market_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly mean price of every history commodity in every market of every state."""
    return H.monthly_market_average(_history(spark, tables_dir))


MONTHLY_MARKET_AVERAGE_SQL = f"""
WITH {CLEAN_HISTORY}
SELECT commodity_key, state_key, market_name, month, {round2_sql('avg(modal_price)')} AS avg_price
FROM hist WHERE commodity_key IS NOT NULL AND state_key IS NOT NULL AND market_name IS NOT NULL GROUP BY ALL
"""


def history_market_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sorted markets with history for each commodity and state."""
    return H.history_market_list(_history(spark, tables_dir))


HISTORY_MARKET_LIST_SQL = f"""
WITH {CLEAN_HISTORY}
SELECT commodity_key, state_key, list_sort(list(DISTINCT market_name)) AS markets
FROM hist WHERE commodity_key IS NOT NULL AND state_key IS NOT NULL AND market_name IS NOT NULL GROUP BY ALL
"""


def month_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The months in which each history commodity has rows, in order."""
    return H.month_spine(_history(spark, tables_dir))


MONTH_SPINE_SQL = f"""
WITH {CLEAN_HISTORY}
SELECT commodity_key, CAST(row_number() OVER (PARTITION BY commodity_key ORDER BY month) AS INTEGER) AS pos, month
FROM (SELECT DISTINCT commodity_key, month FROM hist WHERE commodity_key IS NOT NULL)
"""


def align_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """National, state and market monthly series of each commodity and state on one month axis, gaps NULL."""
    return H.align_series(_history(spark, tables_dir))


_SERIES_MEANS = f"""
nat AS (SELECT commodity_key, month, {round2_sql('avg(modal_price)')} AS a FROM hist GROUP BY ALL),
sta AS (SELECT commodity_key, state_key, month, {round2_sql('avg(modal_price)')} AS a
        FROM hist WHERE state_key IS NOT NULL GROUP BY ALL),
mkt AS (SELECT commodity_key, state_key, market_name AS market, month, {round2_sql('avg(modal_price)')} AS a
        FROM hist WHERE state_key IS NOT NULL AND market_name IS NOT NULL GROUP BY ALL),
spine AS (SELECT DISTINCT commodity_key, month FROM hist)"""

ALIGN_SERIES_SQL = f"""
WITH {CLEAN_HISTORY},
h2 AS (SELECT * FROM hist WHERE commodity_key IS NOT NULL),
{_SERIES_MEANS.replace('FROM hist', 'FROM h2')},
pairs AS (SELECT DISTINCT commodity_key, state_key FROM h2 WHERE state_key IS NOT NULL),
markets AS (SELECT DISTINCT commodity_key, state_key, market_name AS market FROM h2
            WHERE state_key IS NOT NULL AND market_name IS NOT NULL)
SELECT p.commodity_key, p.state_key, 'national' AS level, CAST(NULL AS VARCHAR) AS market, s.month, nat.a AS avg_price
FROM pairs p JOIN spine s USING (commodity_key) LEFT JOIN nat USING (commodity_key, month)
UNION ALL
SELECT p.commodity_key, p.state_key, 'state', NULL, s.month, sta.a
FROM pairs p JOIN spine s USING (commodity_key) LEFT JOIN sta USING (commodity_key, state_key, month)
UNION ALL
SELECT m.commodity_key, m.state_key, 'market', m.market, s.month, mkt.a
FROM markets m JOIN spine s USING (commodity_key) LEFT JOIN mkt USING (commodity_key, state_key, market, month)
"""


def monthly_history_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Markets, commodities, rows and priced rows reporting per state and month."""
    return H.monthly_history_coverage(_history(spark, tables_dir))


MONTHLY_HISTORY_COVERAGE_SQL = f"""
WITH {CLEAN_HISTORY}
SELECT state_key, month, count(DISTINCT market_name) AS markets, count(DISTINCT commodity_key) AS commodities,
       count(*) AS rows, count(modal_price) AS priced
FROM hist WHERE state_key IS NOT NULL AND month <> 'NaT' GROUP BY ALL
"""


def approx_history_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile prices per history commodity and month."""
    return H.approx_history_quantiles(_history(spark, tables_dir))


def resolve_commodity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every live commodity name with the history commodity it maps to, NULL when unmapped."""
    return TR.resolve_commodity(read_table(spark, tables_dir, "live_quotes"),
                                read_table(spark, tables_dir, "commodity_aliases"))


RESOLVE_COMMODITY_SQL = f"""
SELECT c.commodity, upper({strip_sql('c.commodity')}) AS live_key, a.canonical,
       lower({strip_sql('a.canonical')}) AS canonical_key
FROM (SELECT DISTINCT commodity FROM live_quotes) c
LEFT JOIN commodity_aliases a ON a.live_name = upper({strip_sql('c.commodity')})
"""


def price_trend_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every commodity and state on the board: the aligned monthly trends, or why there are none."""
    return TR.price_trend_report(
        read_table(spark, tables_dir, "live_quotes"),
        read_table(spark, tables_dir, "commodity_aliases"),
        _history(spark, tables_dir),
    )


PRICE_TREND_REPORT_SQL = f"""
WITH {CLEAN_HISTORY},
h2 AS (SELECT * FROM hist WHERE commodity_key IS NOT NULL),
{_SERIES_MEANS.replace('FROM hist', 'FROM h2')},
req AS (
  SELECT r.commodity, r.state, lower({strip_sql('a.canonical')}) AS ck, a.canonical IS NOT NULL AS mapped,
         lower({strip_sql('r.state')}) AS sk
  FROM (SELECT DISTINCT commodity, state FROM live_quotes) r
  LEFT JOIN commodity_aliases a ON a.live_name = upper({strip_sql('r.commodity')})
),
checked AS (
  SELECT req.*, CASE WHEN NOT mapped THEN 'unmapped_commodity'
                     WHEN NOT EXISTS (SELECT 1 FROM h2 WHERE h2.commodity_key = req.ck) THEN 'no_commodity_history'
                     WHEN NOT EXISTS (SELECT 1 FROM h2 WHERE h2.commodity_key = req.ck AND h2.state_key = req.sk)
                       THEN 'no_state_history'
                     ELSE 'ok' END AS status
  FROM req
),
ok AS (SELECT * FROM checked WHERE status = 'ok'),
markets AS (SELECT DISTINCT commodity_key, state_key, market_name AS market FROM h2
            WHERE state_key IS NOT NULL AND market_name IS NOT NULL)
SELECT ok.commodity, ok.state, 'ok' AS status, 'national' AS level, CAST(NULL AS VARCHAR) AS market, s.month,
       nat.a AS avg_price
FROM ok JOIN spine s ON s.commodity_key = ok.ck LEFT JOIN nat ON nat.commodity_key = ok.ck AND nat.month = s.month
UNION ALL
SELECT ok.commodity, ok.state, 'ok', 'state', NULL, s.month, sta.a
FROM ok JOIN spine s ON s.commodity_key = ok.ck
LEFT JOIN sta ON sta.commodity_key = ok.ck AND sta.state_key = ok.sk AND sta.month = s.month
UNION ALL
SELECT ok.commodity, ok.state, 'ok', 'market', m.market, s.month, mkt.a
FROM ok JOIN markets m ON m.commodity_key = ok.ck AND m.state_key = ok.sk
JOIN spine s ON s.commodity_key = ok.ck
LEFT JOIN mkt ON mkt.commodity_key = ok.ck AND mkt.state_key = ok.sk AND mkt.market = m.market AND mkt.month = s.month
UNION ALL
SELECT commodity, state, status, NULL, NULL, NULL, NULL FROM checked WHERE status <> 'ok'
"""


def live_vs_history_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each mapped commodity's newest live national average against its latest monthly history average."""
    return TR.live_vs_history_gap(
        read_table(spark, tables_dir, "live_quotes"),
        read_table(spark, tables_dir, "commodity_aliases"),
        _history(spark, tables_dir),
    )


LIVE_VS_HISTORY_GAP_SQL = f"""
WITH {PRICED_QUOTES}, {CLEAN_HISTORY},
live AS (
  SELECT lower({strip_sql('a.canonical')}) AS canonical_key, {round2_sql('avg(p.price)')} AS live_avg
  FROM priced p JOIN commodity_aliases a ON a.live_name = upper({strip_sql('p.commodity')})
  WHERE p.snapshot_id = (SELECT max(snapshot_id) FROM live_quotes)
  GROUP BY ALL
),
latest AS (SELECT commodity_key, max(month) AS hist_month FROM hist
           WHERE commodity_key IS NOT NULL AND month <> 'NaT' GROUP BY ALL),
ha AS (SELECT h.commodity_key, l.hist_month, {round2_sql('avg(h.modal_price)')} AS hist_avg
       FROM hist h JOIN latest l ON h.commodity_key = l.commodity_key AND h.month = l.hist_month GROUP BY ALL)
SELECT live.canonical_key, live_avg, ha.hist_month, ha.hist_avg, live_avg - ha.hist_avg AS gap,
       CASE WHEN ha.hist_avg <> 0 THEN (live_avg - ha.hist_avg) / ha.hist_avg * 100 END AS gap_pct
FROM live LEFT JOIN ha ON ha.commodity_key = live.canonical_key
"""


def seasonal_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each calendar month's mean price against the commodity's overall mean, to advise when to sell."""
    return H.seasonal_price_index(_history(spark, tables_dir))


SEASONAL_PRICE_INDEX_SQL = f"""
WITH {CLEAN_HISTORY},
h2 AS (SELECT * FROM hist WHERE commodity_key IS NOT NULL AND price_day IS NOT NULL AND modal_price IS NOT NULL),
bm AS (SELECT commodity_key, CAST(month(price_day) AS INTEGER) AS calendar_month, avg(modal_price) AS m,
              count(*) AS rows FROM h2 GROUP BY ALL),
oa AS (SELECT commodity_key, avg(modal_price) AS a FROM h2 GROUP BY ALL)
SELECT bm.commodity_key, calendar_month, rows, {round2_sql('m')} AS avg_price,
       CASE WHEN a <> 0 THEN {round2_sql('m / a * 100')} END AS index
FROM bm JOIN oa USING (commodity_key)
"""


def price_volatility_by_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spread and largest month-to-month move of each market's monthly mean price, to flag unstable markets."""
    return H.price_volatility_by_market(_history(spark, tables_dir))


# Stated in SQL for a tolerance check: engines compute standard deviations differently in the last bits.
PRICE_VOLATILITY_BY_MARKET_STATEMENT = f"""
WITH {CLEAN_HISTORY},
mm AS (
  SELECT commodity_key, state_key, market_name, month, {round2_sql('avg(modal_price)')} AS avg_price
  FROM hist WHERE commodity_key IS NOT NULL AND state_key IS NOT NULL AND market_name IS NOT NULL GROUP BY ALL
),
mv AS (
  SELECT *, abs(CASE WHEN lag(avg_price) OVER w <> 0
                     THEN (avg_price - lag(avg_price) OVER w) / lag(avg_price) OVER w END) * 100 AS change_pct
  FROM mm WHERE month <> 'NaT' AND avg_price IS NOT NULL
  WINDOW w AS (PARTITION BY commodity_key, state_key, market_name ORDER BY month)
)
SELECT commodity_key, state_key, market_name, count(*) AS months, {round2_sql('avg(avg_price)')} AS mean_price,
       {round2_sql('stddev_pop(avg_price)')} AS price_stddev, {round2_sql('max(change_pct)')} AS max_change_pct
FROM mv GROUP BY ALL
"""
