"""Filters, key normalisation, price comparison, money texts and front-page placeholders."""

from __future__ import annotations

from pyspark.sql import functions as F

from mandiflow.operators import community as C
from mandiflow.operators import history as H
from mandiflow.operators import quotes as Q
from mandiflow.operators.money import format_money_columns
from mandiflow.sources.tables import SCHEMAS


def quotes(spark, rows):
    return spark.createDataFrame([(0, i + 1, *r) for i, r in enumerate(rows)], SCHEMAS["live_quotes"])


def test_filters(spark):
    q = quotes(spark, [("Goa", "A", "ONION", "", "1", ""), (" goa", "B", "onion", "", "1", ""), ("GOA", "C", "RICE", "", "1", "")])
    assert Q.filter_by_commodity(q, "").count() == 3
    assert [r.market for r in Q.filter_by_commodity(q, "ONION").collect()] == ["A"]
    assert sorted(r.market for r in Q.filter_by_state(q, "goa").collect()) == ["A", "C"]
    keys = {r.market: (r.state_key, r.commodity_key) for r in Q.normalize_keys(q).collect()}
    assert keys["B"] == ("GOA", "onion")


def test_filter_history_and_history_keys(spark):
    raw = spark.createDataFrame(
        [(" Goa\t", "Onion ", "05 Jan 2025", "10"), ("Kerala", "onion", "05 Jan 2025", "20")],
        "state string, commodity string, price_date string, modal_price string",
    )
    for c in ["district", "market_name", "variety", "grade", "min_price", "max_price"]:
        raw = raw.withColumn(c, F.lit(None).cast("string"))
    req = raw.sparkSession.createDataFrame([("ONION", "goa")], "commodity string, state string")
    got = H.filter_history(raw, req).collect()
    assert [(r.commodity_key, r.state_key, r.modal_price) for r in got] == [("onion", "goa", 10.0)]
    keys = Q.normalize_keys(raw, "history").select("state_key", "commodity_key").collect()
    assert ("goa", "onion") in {(r.state_key, r.commodity_key) for r in keys}


def test_compare_prices(spark):
    df = spark.createDataFrame([(100.0, 112.5), (0.0, 5.0), (8.0, 7.0)], "a double, b double")
    got = [(r.difference, r.percentage, r.higher) for r in Q.compare_prices(df, "a", "b").collect()]
    assert got == [(12.5, 12.5, True), (5.0, None, True), (-1.0, -12.5, False)]


def test_money_styles(spark):
    df = spark.createDataFrame([(12345678.0,), (-1250.0,), (2.5,), (1234.5,), (None,)], "x double")
    rows = {}
    for style in ("fixed0", "fixed2", "indian", "thousands", "rupee"):
        rows[style] = [r.x_text for r in format_money_columns(df, ["x"], style).collect()]
    assert rows["fixed0"] == ["₹12345678", "₹-1250", "₹2", "₹1234", None]
    assert rows["fixed2"] == ["₹12345678.00", "₹-1250.00", "₹2.50", "₹1234.50", None]
    assert rows["indian"] == ["₹1,23,45,678", "₹-1,250", "₹2.5", "₹1,234.5", None]
    assert rows["thousands"] == ["₹12346K", "₹-1K", "₹0K", "₹1K", None]
    assert rows["rupee"] == ["₹1,23,45,678", "-₹1,250", "₹2.5", "₹1,234.5", None]


def test_placeholders_only_when_asked(spark):
    users = spark.createDataFrame([], SCHEMAS["users"])
    empty = spark.createDataFrame([], SCHEMAS["live_quotes"])
    plain = C.overview_stats(users, empty).first()
    assert (plain.farmers, plain.markets, plain.is_placeholder) == (0, 0, False)
    shown = C.overview_stats(users, empty, placeholders=True).first()
    assert (shown.farmers, shown.markets, shown.commodities, shown.states, shown.is_placeholder) == (10000, 500, 50, 20, True)


def test_date_texts_ignore_the_session_zone(spark):
    import datetime as dt

    from mandiflow.operators.community import format_activity_dates

    # Hours that clocks in this zone skip on this day.
    rows = spark.createDataFrame([(1, dt.datetime(2025, 3, 9, 2, 5)), (2, dt.datetime(2025, 3, 9, 0, 0)), (3, None)], "id long, created_at timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = {r.id: (r.feed_text, r.long_time_text) for r in format_activity_dates(rows).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == {1: ("Mar 09, 2025 at 02:05 AM", "March 09, 2025 at 02:05 AM"), 2: ("Mar 09, 2025 at 12:00 AM", "March 09, 2025 at 12:00 AM"), 3: (None, None)}
