"""Queries that help farmers decide what to sell where and when."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mandiflow.operators import ingest as IG
from mandiflow.operators import transport as TP
from mandiflow.operators import trends as TR
from mandiflow.operators.arrivals import arrivals_vs_price as _arrivals_vs_price
from mandiflow.operators.farmers import farmer_crop_prices as _farmer_crop_prices
from mandiflow.operators.forecast import forecast_monthly_prices as _forecast_monthly_prices
from mandiflow.operators.quotes import newest_snapshot
from mandiflow.plans.sql_parts import CLEAN_HISTORY, NEWEST_BOARD, PARSED_SHIPMENTS, plain_number_sql, round2_sql, strip_sql
from mandiflow.sources import pages as PG
from mandiflow.sources.tables import read_table


def best_net_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every shipment, the reachable market that leaves the most money after transport."""
    return TP.best_net_market(
        read_table(spark, tables_dir, "shipments"), newest_snapshot(read_table(spark, tables_dir, "live_quotes")),
        read_table(spark, tables_dir, "places"), read_table(spark, tables_dir, "routes"))


BEST_NET_MARKET_SQL = f"""
WITH {PARSED_SHIPMENTS.strip()}, {NEWEST_BOARD.strip()},
options AS (
  SELECT ps.shipment_id, b.market_label, b.price, b.row_ord, round(fr.distance_m / 1000) AS km,
         round(round(fr.distance_m / 1000) * rate) AS transport_cost, q * b.price AS gross
  FROM ps JOIN board b ON b.commodity = ps.crop JOIN fr ON fr.origin = ps.origin AND fr.destination = b.market_label
  WHERE ps.origin IN (SELECT place FROM places) AND b.market_label IN (SELECT place FROM places)
),
ranked AS (
  SELECT *, round(gross - transport_cost) AS net_revenue, count(*) OVER (PARTITION BY shipment_id) AS candidates,
         row_number() OVER (PARTITION BY shipment_id ORDER BY round(gross - transport_cost) DESC, km, row_ord) AS place
  FROM options
)
SELECT ps.shipment_id, coalesce(candidates, 0) AS candidates, market_label, r.price, km, transport_cost, net_revenue
FROM ps LEFT JOIN (SELECT * FROM ranked WHERE place = 1) r USING (shipment_id)
"""


def farmer_crop_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the newest board pays for every farmer's crops, nationally and in their state."""
    return _farmer_crop_prices(
        read_table(spark, tables_dir, "users"), newest_snapshot(read_table(spark, tables_dir, "live_quotes")),
        read_table(spark, tables_dir, "commodity_aliases"))


FARMER_CROP_PRICES_SQL = f"""
WITH {NEWEST_BOARD.strip()},
items AS (
  SELECT DISTINCT id AS user_id, lower({strip_sql("i")}) AS crop, nullif(upper({strip_sql("state")}), '') AS state_key
  FROM (SELECT id, state, unnest(string_split(primary_crops, ',')) AS i FROM users WHERE user_type = 'farmer')
  WHERE {strip_sql("i")} <> ''
),
quotes AS (
  SELECT b.*, lower({strip_sql("b.commodity")}) AS own, lower({strip_sql("a.canonical")}) AS mapped, upper({strip_sql("b.state")}) AS state_key
  FROM board b LEFT JOIN commodity_aliases a ON a.live_name = upper({strip_sql("b.commodity")})
),
crops AS (SELECT DISTINCT crop, state_key FROM items),
found AS (
  SELECT c.crop, c.state_key, {round2_sql("avg(price)")} AS national_avg,
         {round2_sql("avg(price) FILTER (q.state_key = c.state_key)")} AS state_avg,
         arg_max({{'m': market_label, 'p': price}}, {{'p': price, 'o': -row_ord}}) FILTER (q.state_key = c.state_key) AS best
  FROM crops c JOIN quotes q ON q.own = c.crop OR q.mapped = c.crop GROUP BY ALL
)
SELECT user_id, i.crop, national_avg, state_avg, best.m AS best_market, best.p AS best_price
FROM items i LEFT JOIN found f ON f.crop = i.crop AND f.state_key IS NOT DISTINCT FROM i.state_key
"""


def arrivals_vs_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly quantity brought to each market beside the mean price paid there."""
    return _arrivals_vs_price(read_table(spark, tables_dir, "market_arrivals"), read_table(spark, tables_dir, "price_history"))


ARRIVALS_VS_PRICE_SQL = f"""
WITH {CLEAN_HISTORY.strip()},
once AS (
  SELECT DISTINCT report_id, lower({strip_sql("commodity")}) AS commodity_key, lower({strip_sql("state")}) AS state_key, market_name,
         CASE WHEN regexp_full_match(report_date, '[0-9]{{1,2}} [A-Za-z]{{3}} [0-9]{{4}}')
              THEN strftime(try_strptime(report_date, '%d %b %Y'), '%Y-%m') END AS month,
         {plain_number_sql("replace(arrival_tonnes, ',', '')")} AS tonnes
  FROM market_arrivals
),
a AS (
  SELECT commodity_key, state_key, market_name, month, sum(tonnes) AS arrivals, count(*) AS reports FROM once
  WHERE tonnes >= 0 AND commodity_key IS NOT NULL AND state_key IS NOT NULL AND market_name IS NOT NULL AND month IS NOT NULL GROUP BY ALL
),
p AS (SELECT commodity_key, state_key, market_name, month, {round2_sql("avg(modal_price)")} AS avg_price FROM hist GROUP BY ALL)
SELECT a.*, avg_price FROM a LEFT JOIN p USING (commodity_key, state_key, market_name, month)
"""


def forecast_monthly_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecasts of every commodity's national mean price for its latest six months and the coming one."""
    return _forecast_monthly_prices(read_table(spark, tables_dir, "price_history"))


def fill_trend_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly state price trend, completed from the saved live pages where the history has no price."""
    live = IG.shape_quote_rows(PG.extract_pages(read_table(spark, tables_dir, "quote_pages"), dated=True))
    return TR.fill_trend_gaps(live, read_table(spark, tables_dir, "commodity_aliases"), read_table(spark, tables_dir, "price_history"))
