"""Advice to farmers: small worked cases, written for these tests."""

from __future__ import annotations

import datetime as dt

import pytest

from mandiflow.operators.arrivals import arrivals_vs_price
from mandiflow.operators.farmers import farmer_crop_prices
from mandiflow.operators.forecast import forecast_monthly_prices
from mandiflow.operators.transport import best_net_market, opportunity_net_revenue
from mandiflow.plans.advice import forecast_monthly_prices as forecast_query
from mandiflow.sources.tables import SCHEMAS, read_table

QUOTE = "snapshot_id long, row_ord long, state string, market string, commodity string, modal_price string"
HISTORY = "state string, market_name string, commodity string, price_date string, modal_price string"


def test_best_market_after_transport(spark):
    board = spark.createDataFrame([
        (2, 1, "GOA", "Near", "RICE", "1,000"), (2, 2, "GOA", "Far", "RICE", "1,100"), (2, 3, "GOA", "Lost", "RICE", "9000"),
        (2, 4, "GOA", "Twin", "RICE", "1,000"), (1, 9, "GOA", "Old", "RICE", "5000")], QUOTE)
    names = ["Home", "Near, Goa", "Far, Goa", "Twin, Goa", "Old, Goa"]
    places = spark.createDataFrame([(n, 1, 0.0, 0.0) for n in names], SCHEMAS["places"])
    routes = spark.createDataFrame([("Home", "Near, Goa", 1, 10_400.0), ("Home", "Twin, Goa", 1, 10_000.0), ("Home", "Far, Goa", 1, 60_000.0),
                                    ("Home", "Lost, Goa", 1, 1000.0), ("Home", "Old, Goa", 1, 1000.0)], SCHEMAS["routes"])
    forms = [("10", "25"), ("20", "25"), ("", "25"), ("-1", "25"), ("10", "-25"), ("x", "25")]
    shipments = spark.createDataFrame(
        [(i, "RICE", "Home", "Near, Goa", q, "", "", r) for i, (q, r) in enumerate(forms)] + [(9, None, "Home", None, "1", "1", "1", "1")],
        "shipment_id long, crop string, origin string, destination string, quantity string, price string, distance string, rate_per_km string")
    got = {r.shipment_id: tuple(r)[1:] for r in best_net_market(shipments, board, places, routes).collect()}
    assert got == {
        0: (3, "Near, Goa", 1000.0, 10.0, 250.0, 9750.0),  # Twin is as far and pays as much, but is listed later
        1: (3, "Far, Goa", 1100.0, 60.0, 1500.0, 20500.0),
        2: (3, "Near, Goa", 1000.0, 10.0, 250.0, -250.0),
        3: (3, "Near, Goa", 1000.0, 10.0, 250.0, -1250.0),
        4: (3, "Far, Goa", 1100.0, 60.0, -1500.0, 12500.0),
        9: (0, None, None, None, None, None),
    }


def test_best_market_beats_every_alternative(spark, sf001):
    tables = [read_table(spark, sf001, t) for t in ("shipments", "live_quotes", "places", "routes")]
    best = best_net_market(*tables).select("shipment_id", "net_revenue")
    others = opportunity_net_revenue(*tables).where("route_status = 'ok'").select("shipment_id", "net_revenue")
    assert best.join(others.withColumnRenamed("net_revenue", "other"), "shipment_id").where("other > net_revenue or net_revenue is null").count() == 0


def test_a_quote_that_matches_a_crop_twice_counts_once(spark):
    users = spark.createDataFrame([(1, "farmer", " goa ", "Onion, onion,,Rice"), (2, "farmer", "", "Onion"), (3, "trader", "Goa", "Onion")],
                                  "id long, user_type string, state string, primary_crops string")
    quotes = spark.createDataFrame([(1, 1, "GOA", "A", "ONION", "100"), (1, 2, "Goa ", "B", "ONION RED", "300"), (1, 3, "KERALA", "C", "ONION", "NA"),
                                    (1, 4, "GOA", "D", "Onion Red", "300")], QUOTE)
    aliases = spark.createDataFrame([("ONION", "Onion"), ("ONION RED", "Onion ")], SCHEMAS["commodity_aliases"])
    got = sorted((tuple(r) for r in farmer_crop_prices(users, quotes, aliases).collect()), key=str)
    assert got == [(1, "onion", 175.0, 233.33, "B, Goa", 300.0), (1, "rice", None, None, None, None), (2, "onion", 175.0, None, None, None)]


def test_prices_do_not_multiply_arrivals(spark):
    reports = spark.createDataFrame(
        [(1, " Goa", "M", "ONION", "05 Jan 2025", "1,000.5"), (1, " Goa", "M", "ONION", "05 Jan 2025", "1,000.5"), (2, "goa", "M", "Onion", "6 Jan 2025", "0"),
         (3, "goa", "M", "Onion", "6 Jan 2025", "NR"), (4, "goa", "M", "Onion", "unknown", "5"), (5, "goa", None, "Onion", "6 Jan 2025", "5"),
         (6, "goa", "M", "Onion", "6 Jan 2025", "-5"), (7, "goa", "N", "Onion", "6 Jan 2025", "5")], SCHEMAS["market_arrivals"])
    history = spark.createDataFrame([("GOA", "M", "onion", f"0{d} Jan 2025", str(100 * d)) for d in (1, 2, 3)], HISTORY)
    got = sorted((tuple(r)[2:] for r in arrivals_vs_price(reports, history).collect()), key=str)
    assert got == [("M", "2025-01", 1000.5, 2, 200.0), ("N", "2025-01", 5.0, 1, None)]


@pytest.fixture(scope="module")
def forecasts(spark, sf001):
    return forecast_query(spark, sf001).toPandas()


def test_forecasts_beat_the_last_price(forecasts):
    tested = forecasts.dropna(subset=["actual"])
    assert len(tested) >= 100 and forecasts.forecast.notna().all()
    assert (tested.forecast - tested.actual).abs().sum() < 0.9 * (tested.naive - tested.actual).abs().sum()


def test_later_rows_change_no_forecast(spark, sf001, forecasts):
    last = forecasts.month.max()
    cut = forecasts[forecasts.month < last].month.max()
    history = read_table(spark, sf001, "price_history")
    early = history.where(f"try_to_date(price_date, 'd MMM yyyy') < '{cut}-01'")
    again = forecast_monthly_prices(early).toPandas().merge(forecasts, on=["commodity_key", "month"], suffixes=("", "_all"))
    assert (again.month == cut).any() and (again.forecast - again.forecast_all).abs().max() < 1e-6
