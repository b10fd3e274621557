"""Queries over shipments: validation, profit, board prices, routes and the transport report."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mandiflow.operators import transport as TP
from mandiflow.operators import trends as TR
from mandiflow.operators.quotes import newest_snapshot
from mandiflow.operators.quotes import price_table as search_board
from mandiflow.plans.sql_parts import NEWEST_BOARD, PARSED_SHIPMENTS, bad_sql, blank_sql, plain_number_sql, strip_sql
from mandiflow.session import run_dir
from mandiflow.sources.tables import read_table

log = logging.getLogger(__name__)


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _board(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Only the newest board prices shipments; resolving it once here lets every
    # later step read just that snapshot's row groups.
    return newest_snapshot(read_table(spark, tables_dir, "live_quotes"))


def split_market_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each shipment's destination split into its state key and short market name."""
    return TP.split_market_labels(_t(spark, tables_dir, "shipments")).select("shipment_id", "dest_state", "short_market")


SPLIT_MARKET_LABELS_SQL = f"""
SELECT shipment_id,
       CASE WHEN destination IS NULL THEN NULL
            WHEN contains(destination, ',') THEN upper({strip_sql("split_part(destination, ',', -1)")})
            ELSE '' END AS dest_state,
       split_part(destination, ',', 1) AS short_market
FROM shipments
"""


def validate_shipments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which shipment forms the calculator would refuse, and the first failed rule."""
    return TP.validate_shipments(_t(spark, tables_dir, "shipments")).select("shipment_id", "is_valid", "reason")


def shipment_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transport cost, revenue, net and per-quintal profit of every shipment whose amounts parse."""
    return TP.shipment_profit(_t(spark, tables_dir, "shipments"))


SHIPMENT_PROFIT_SQL = f"""
WITH {PARSED_SHIPMENTS}
SELECT shipment_id, q AS quantity, p AS price, dist AS distance, rate AS rate_per_km,
       dist * rate AS transport_cost, q * p AS gross_revenue, q * p - dist * rate AS net_revenue,
       CASE WHEN q > 0 THEN (q * p - dist * rate) / q ELSE 0.0 END AS profit_per_qtl,
       CASE WHEN q <> 0 THEN q * p / q END AS unit_price
FROM ps
"""


def autofill_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each shipment's price: the typed one, else the newest board price of its crop at its destination."""
    return TP.autofill_price(_t(spark, tables_dir, "shipments"), _board(spark, tables_dir)).select(
        "shipment_id", "filled_price", "source"
    )


AUTOFILL_PRICE_SQL = f"""
WITH {NEWEST_BOARD},
lk AS (SELECT commodity, market_label, arg_max(price, row_ord) AS price FROM board GROUP BY ALL)
SELECT s.shipment_id,
       CASE WHEN NOT {blank_sql('s.price')} THEN {plain_number_sql('s.price')} ELSE nullif(lk.price, 0) END
         AS filled_price,
       CASE WHEN NOT {blank_sql('s.price')} THEN 'given' WHEN nullif(lk.price, 0) IS NOT NULL THEN 'lookup' END
         AS source
FROM shipments s LEFT JOIN lk ON lk.commodity = s.crop AND lk.market_label = s.destination
"""


def attach_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Origin and destination coordinates of every shipment from each place's first geocoder hit."""
    return TP.attach_coordinates(_t(spark, tables_dir, "shipments"), _t(spark, tables_dir, "places")).select(
        "shipment_id", "origin_lat", "origin_lon", "dest_lat", "dest_lon"
    )


ATTACH_COORDINATES_SQL = """
WITH hits AS (SELECT place, arg_min(lat, hit_rank) AS lat, arg_min(lon, hit_rank) AS lon FROM places GROUP BY place)
SELECT s.shipment_id, o.lat AS origin_lat, o.lon AS origin_lon, d.lat AS dest_lat, d.lon AS dest_lon
FROM shipments s LEFT JOIN hits o ON o.place = s.origin LEFT JOIN hits d ON d.place = s.destination
"""


def attach_route_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first road route's distance of every shipment, with a status when it is missing."""
    return TP.attach_route_distance(
        _t(spark, tables_dir, "shipments"), _t(spark, tables_dir, "places"), _t(spark, tables_dir, "routes")
    ).select("shipment_id", "route_status", "km", "km_1dp")


_ROUTE_STATUS = """
  CASE WHEN o.place IS NULL THEN 'origin_not_found' WHEN d.place IS NULL THEN 'destination_not_found'
       WHEN fr.origin IS NULL THEN 'no_route' ELSE 'ok' END"""

ATTACH_ROUTE_DISTANCE_SQL = f"""
WITH hits AS (SELECT DISTINCT place FROM places),
fr AS (SELECT origin, destination, arg_min(distance_m, route_rank) AS distance_m FROM routes GROUP BY ALL),
j AS (
  SELECT s.shipment_id, {_ROUTE_STATUS} AS route_status, fr.distance_m
  FROM shipments s LEFT JOIN hits o ON o.place = s.origin LEFT JOIN hits d ON d.place = s.destination
  LEFT JOIN fr ON fr.origin = s.origin AND fr.destination = s.destination
)
SELECT shipment_id, route_status,
       CASE WHEN route_status = 'ok' THEN distance_m / 1000 END AS km,
       CASE WHEN route_status = 'ok' THEN round(distance_m / 100) / 10 END AS km_1dp
FROM j
"""


def national_opportunities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best-paying newest-board markets for each shipment's crop nationally."""
    return TP.national_opportunities(_t(spark, tables_dir, "shipments"), _board(spark, tables_dir))


def state_opportunities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best-paying newest-board markets for each shipment's crop in the destination's state."""
    return TP.state_opportunities(_t(spark, tables_dir, "shipments"), _board(spark, tables_dir))


_OPPORTUNITIES = f"""
{NEWEST_BOARD},
{PARSED_SHIPMENTS.strip()},
nat AS (
  SELECT * FROM (SELECT commodity, market_label, price,
         row_number() OVER (PARTITION BY commodity ORDER BY price DESC, row_ord) AS rank FROM board) WHERE rank <= 5
),
sta AS (
  SELECT * FROM (SELECT commodity, upper({strip_sql('state')}) AS sk, market_label, price,
         row_number() OVER (PARTITION BY commodity, upper({strip_sql('state')}) ORDER BY price DESC, row_ord) AS rank
         FROM board) WHERE rank <= 5
),
psd AS (
  SELECT ps.*, CASE WHEN destination IS NULL THEN NULL
                    WHEN contains(destination, ',') THEN upper({strip_sql("split_part(destination, ',', -1)")})
                    ELSE '' END AS dest_state
  FROM ps
),
opps AS (
  SELECT psd.shipment_id, 'national' AS scope, CAST(nat.rank AS INTEGER) AS rank, nat.market_label, nat.price,
         psd.q * nat.price AS gross_revenue, psd.rate AS rate_per_km, psd.origin
  FROM psd JOIN nat ON nat.commodity = psd.crop
  UNION ALL
  SELECT psd.shipment_id, 'state', CAST(sta.rank AS INTEGER), sta.market_label, sta.price, psd.q * sta.price,
         psd.rate, psd.origin
  FROM psd JOIN sta ON sta.commodity = psd.crop AND sta.sk = psd.dest_state
)"""

NATIONAL_OPPORTUNITIES_SQL = f"""
WITH {_OPPORTUNITIES}
SELECT shipment_id, rank, market_label, price, gross_revenue, rate_per_km FROM opps WHERE scope = 'national'
"""

STATE_OPPORTUNITIES_SQL = f"""
WITH {_OPPORTUNITIES}
SELECT shipment_id, rank, market_label, price, gross_revenue, rate_per_km FROM opps WHERE scope = 'state'
"""

_ROUTED_OPPORTUNITIES = f"""
{_OPPORTUNITIES},
ro AS (
  SELECT opps.*, {_ROUTE_STATUS} AS route_status,
         CASE WHEN o.place IS NOT NULL AND d.place IS NOT NULL THEN round(fr.distance_m / 1000) END AS km
  FROM opps LEFT JOIN (SELECT DISTINCT place FROM places) o ON o.place = opps.origin
  LEFT JOIN (SELECT DISTINCT place FROM places) d ON d.place = opps.market_label
  LEFT JOIN fr ON fr.origin = opps.origin AND fr.destination = opps.market_label
),
onr AS (
  SELECT shipment_id, scope, rank, market_label, route_status, km, round(km * rate_per_km) AS transport_cost,
         round(gross_revenue - round(km * rate_per_km)) AS net_revenue,
         round(gross_revenue - round(km * rate_per_km)) > 0 AS is_profitable, gross_revenue
  FROM ro
)"""


def opportunity_net_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-rupee transport cost and net revenue of every alternative market with a route."""
    return TP.opportunity_net_revenue(
        _t(spark, tables_dir, "shipments"), _board(spark, tables_dir),
        _t(spark, tables_dir, "places"), _t(spark, tables_dir, "routes"),
    ).drop("gross_revenue")


OPPORTUNITY_NET_REVENUE_SQL = f"""
WITH {_ROUTED_OPPORTUNITIES}
SELECT shipment_id, scope, rank, market_label, route_status, km, transport_cost, net_revenue, is_profitable FROM onr
"""


def opportunity_money_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rupee display texts of the alternatives' gross revenue, cost and net revenue."""
    return TP.opportunity_money_text(
        TP.opportunity_net_revenue(
            _t(spark, tables_dir, "shipments"), _board(spark, tables_dir),
            _t(spark, tables_dir, "places"), _t(spark, tables_dir, "routes"),
        )
    )


def transport_trip_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chosen trip of every shipment: board-filled price, routed distance and profit."""
    return TP.transport_trip_report(
        _t(spark, tables_dir, "shipments"), _board(spark, tables_dir),
        _t(spark, tables_dir, "places"), _t(spark, tables_dir, "routes"),
    ).drop("destination")


_TRIPS_BODY = f"""
lk AS (SELECT commodity, market_label, arg_max(price, row_ord) AS price FROM board GROUP BY ALL),
t1 AS (
  SELECT ps.*, {_ROUTE_STATUS} AS route_status,
         coalesce(CASE WHEN price_given THEN {plain_number_sql('ps.price')} ELSE nullif(lk.price, 0) END, 0.0) AS fp,
         CASE WHEN distance_given THEN dist
              WHEN o.place IS NOT NULL AND d.place IS NOT NULL AND fr.origin IS NOT NULL
                THEN round(fr.distance_m / 100) / 10
              ELSE 0.0 END AS dused
  FROM ps LEFT JOIN lk ON lk.commodity = ps.crop AND lk.market_label = ps.destination
  LEFT JOIN (SELECT DISTINCT place FROM places) o ON o.place = ps.origin
  LEFT JOIN (SELECT DISTINCT place FROM places) d ON d.place = ps.destination
  LEFT JOIN fr ON fr.origin = ps.origin AND fr.destination = ps.destination
),
trips AS (
  SELECT shipment_id, destination, fp AS price, dused AS distance, route_status, dused * rate AS transport_cost,
         q * fp AS gross_revenue, q * fp - dused * rate AS net_revenue,
         CASE WHEN q > 0 THEN (q * fp - dused * rate) / q ELSE 0.0 END AS profit_per_qtl
  FROM t1
)"""

_TRIPS = f"""
{NEWEST_BOARD},
{PARSED_SHIPMENTS.strip()},
{_TRIPS_BODY.strip()}"""

TRANSPORT_TRIP_REPORT_SQL = f"""
WITH {_TRIPS}
SELECT shipment_id, price, distance, route_status, transport_cost, gross_revenue, net_revenue, profit_per_qtl
FROM trips
"""


def transport_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full report, written with the refused shipments beside it; returns the stored report."""
    shipments = _t(spark, tables_dir, "shipments")
    report = TP.transport_report(
        shipments, _board(spark, tables_dir), _t(spark, tables_dir, "places"), _t(spark, tables_dir, "routes")
    )
    out = run_dir(spark, "transport_report")
    report.write.parquet(f"{out}/report")
    TP.validate_shipments(shipments).where(~F.col("is_valid")).select("shipment_id", "reason").write.parquet(
        f"{out}/refused"
    )
    return spark.read.parquet(f"{out}/report")


TRANSPORT_REPORT_SQL = f"""
WITH {_ROUTED_OPPORTUNITIES.strip()},
{_TRIPS_BODY.strip()}
SELECT shipment_id, 'chosen' AS scope, 0 AS rank, destination AS market_label, distance AS km, transport_cost,
       gross_revenue, net_revenue, route_status
FROM trips
UNION ALL
SELECT shipment_id, scope, rank, market_label, km, transport_cost, gross_revenue, net_revenue, route_status FROM onr
"""


def _indian_sql(x: str) -> str:
    # Whole number with Indian grouping: reverse the digits above the last three and
    # put a comma after every pair.
    s = f"CAST(CAST(abs({x}) AS BIGINT) AS VARCHAR)"
    grouped = (
        f"CASE WHEN length({s}) <= 3 THEN {s} ELSE reverse(trim(regexp_replace(reverse(left({s}, length({s}) - 3)), "
        f"'([0-9]{{2}})', '\\1,', 'g'), ',')) || ',' || right({s}, 3) END"
    )
    return f"CASE WHEN {x} IS NOT NULL THEN '₹' || CASE WHEN {x} < 0 THEN '-' ELSE '' END || {grouped} END"


OPPORTUNITY_MONEY_TEXT_SQL = f"""
WITH {_ROUTED_OPPORTUNITIES}
SELECT shipment_id, scope, rank,
       '₹' || CAST(CAST(round_even(gross_revenue, 0) AS BIGINT) AS VARCHAR) AS gross_text,
       {_indian_sql('transport_cost')} AS cost_text,
       {_indian_sql('net_revenue')} AS net_text,
       '₹' || CAST(CAST(round(gross_revenue / 1000) AS BIGINT) AS VARCHAR) || 'K' AS gross_k
FROM onr
"""


def _validation_reason_sql() -> str:
    amounts = ("quantity", "price", "distance", "rate_per_km")
    whens = [f"WHEN {bad_sql(a)} THEN 'bad_{a}'" for a in amounts]
    whens += [f"WHEN {plain_number_sql(a)} < 0 THEN 'negative_{a}'" for a in amounts]
    whens += [f"WHEN {blank_sql(c)} THEN 'missing_{c}'" for c in ("crop", "origin", "destination")]
    return "CASE " + " ".join(whens) + " END"


# The first failed rule is named: unreadable amounts, then negative amounts, then missing fields.
VALIDATE_SHIPMENTS_SQL = f"""
SELECT shipment_id, reason IS NULL AS is_valid, reason
FROM (SELECT shipment_id, {_validation_reason_sql()} AS reason FROM shipments)
"""


def price_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest board's quotes for each crop and destination state that shipments ask for, either of which may be blank."""
    asked = TP.split_market_labels(_t(spark, tables_dir, "shipments")).select(
        F.coalesce("crop", F.lit("")).alias("commodity_filter"), F.coalesce("dest_state", F.lit("")).alias("state_filter"))
    return search_board(read_table(spark, tables_dir, "live_quotes"), asked)


PRICE_TABLE_SQL = f"""
SELECT a.commodity_filter, a.state_filter, q.row_ord, q.state, q.market, q.commodity, q.min_price, q.modal_price, q.max_price
FROM live_quotes q JOIN (
  SELECT DISTINCT coalesce(crop, '') AS commodity_filter,
         CASE WHEN contains(destination, ',') THEN upper({strip_sql("split_part(destination, ',', -1)")}) ELSE '' END AS state_filter
  FROM shipments
) a ON (a.commodity_filter = '' OR a.commodity_filter = q.commodity) AND (a.state_filter = '' OR upper(q.state) = upper(a.state_filter))
WHERE q.snapshot_id = (SELECT max(snapshot_id) FROM live_quotes)
"""


def trend_chart_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The months and the national, state and market price series of every crop and state that shipments ask for."""
    return TR.trend_chart_payload(*(_t(spark, tables_dir, t) for t in ("shipments", "commodity_aliases", "price_history")))
