"""Hand-worked cases for the board's rules, on small tables built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from mandiflow.functions import indian_grouping, title_case
from mandiflow.operators import community as C
from mandiflow.operators import history as H
from mandiflow.operators import quotes as Q
from mandiflow.operators import rankings as R
from mandiflow.operators import registrations as RG
from mandiflow.operators import transport as TP
from mandiflow.operators.likes import apply_like_events
from mandiflow.sources.tables import SCHEMAS

QUOTE_SCHEMA = SCHEMAS["live_quotes"]


def quotes(spark, rows):
    return spark.createDataFrame(
        [(0, i + 1, *r) for i, r in enumerate(rows)], QUOTE_SCHEMA
    )


def test_bad_live_prices_count_as_zero(spark):
    q = quotes(spark, [("Goa", "A", "ONION", "", v, "") for v in ["1,200", "1800", "NA"]])
    got = [r.price for r in Q.clean_prices(q).orderBy("row_ord").collect()]
    assert got == [1200.0, 1800.0, 0.0]
    avg = R.national_average(q).first()
    assert avg.national_avg == 1000.0 and avg.quotes == 3
    cheapest = R.national_lowest_prices(q).where("rank = 1").first()
    assert cheapest.price == 0.0


def test_cast_guard_refuses_non_decimal_forms(spark):
    q = quotes(spark, [("Goa", "A", "X", "", v, "") for v in ["12d", "0x1p3", "NaN", " 7 ", "-3.5e2", ".5"]])
    got = [(r.price, r.price_ok) for r in Q.clean_prices(q).orderBy("row_ord").collect()]
    assert got == [(0.0, False), (0.0, False), (0.0, False), (7.0, True), (-350.0, True), (0.5, True)]


def test_means_round_half_to_even(spark):
    q = quotes(spark, [("Goa", "A", "X", "", "1000", "")] * 7 + [("Goa", "A", "X", "", "1001", "")])
    assert R.national_average(q).first().national_avg == 1000.12


def test_state_match_strips_request_not_quote(spark):
    q = quotes(spark, [("Goa", "A", "ONION", "", "10", ""), (" Goa ", "B", "ONION", "", "20", "")])
    req = spark.createDataFrame([(0, "ONION", "GOA"), (0, "onion", "GOA")], "snapshot_id long, commodity string, state_name string")
    got = {(r.commodity, r.state_avg, r.has_state_data) for r in R.state_average(q, req).collect()}
    assert got == {("ONION", 10.0, True), ("onion", 0.0, False)}


def test_title_case_restarts_after_any_non_letter(spark):
    df = spark.createDataFrame([("jowar(sorghum)",), ("NORTH KAULRU",)], "s string")
    assert [r.t for r in df.select(title_case(F.col("s")).alias("t")).collect()] == ["Jowar(Sorghum)", "North Kaulru"]


def test_top_k_ties_go_to_lower_row_ord(spark):
    q = quotes(spark, [("Goa", f"M{i}", "X", "", "100", "") for i in range(6)])
    got = [r.label for r in R.state_lowest_prices(q).orderBy("rank").collect()]
    assert got == ["M0", "M1", "M2", "M3", "M4"]


def test_history_dates_and_missing_month(spark):
    raw = spark.createDataFrame(
        [(d,) for d in ["5 Jan 2025", "05 JAN 2025", "31 Feb 2025", "2025-01-05", None, "5  Jan 2025"]],
        "price_date string",
    )
    for c in ["state", "district", "market_name", "commodity", "variety", "grade", "min_price", "max_price", "modal_price"]:
        raw = raw.withColumn(c, F.lit(None).cast("string"))
    got = [r.month for r in H.clean_history(raw).collect()]
    assert got == ["2025-01", "2025-01", "NaT", "NaT", "NaT", "NaT"]


def test_history_mean_skips_missing_prices(spark):
    raw = spark.createDataFrame(
        [("Goa", "onion", "05 Jan 2025", p) for p in ["1200", "1800", None, "1,250"]],
        "state string, commodity string, price_date string, modal_price string",
    )
    for c in ["district", "market_name", "variety", "grade", "min_price", "max_price"]:
        raw = raw.withColumn(c, F.lit("m" if c == "market_name" else None).cast("string"))
    assert H.monthly_national_average(raw).first().avg_price == 1500.0


def test_month_axis_has_gaps_not_calendar(spark):
    raw = spark.createDataFrame(
        [("A", "Goa", "05 Jan 2025", "10"), ("B", "Kerala", "05 Mar 2025", "30"), ("A", "Goa", "05 Mar 2025", "20")],
        "market_name string, state string, price_date string, modal_price string",
    ).withColumn("commodity", F.lit("onion"))
    for c in ["district", "variety", "grade", "min_price", "max_price"]:
        raw = raw.withColumn(c, F.lit(None).cast("string"))
    aligned = {(r.state_key, r.level, r.market, r.month): r.avg_price for r in H.align_series(raw).collect()}
    assert ("kerala", "state", None, "2025-01") in aligned and aligned[("kerala", "state", None, "2025-01")] is None
    assert not any(k[3] == "2025-02" for k in aligned)
    assert aligned[("goa", "national", None, "2025-03")] == 25.0


SHIP = "shipment_id long, crop string, origin string, destination string, quantity string, price string, distance string, rate_per_km string"


def test_shipment_defaults_and_profit(spark):
    s = spark.createDataFrame(
        [(1, "X", "O", "M, Goa", "10", "2000", "100", ""), (2, "X", "O", "M, Goa", "10", "2000", "100", "0"),
         (3, "X", "O", "M, Goa", "0", "2000", "100", ""), (4, "X", "O", "M, Goa", "far", "", "", "")],
        SHIP,
    )
    got = {r.shipment_id: r for r in TP.shipment_profit(s).collect()}
    assert (got[1].transport_cost, got[1].gross_revenue, got[1].net_revenue, got[1].profit_per_qtl) == (2500.0, 20000.0, 17500.0, 1750.0)
    assert (got[2].transport_cost, got[2].net_revenue) == (0.0, 20000.0)
    assert (got[3].net_revenue, got[3].profit_per_qtl, got[3].unit_price) == (-2500.0, 0.0, None)
    assert 4 not in got


def test_destination_label_split(spark):
    s = spark.createDataFrame([(1, None, None, "North, Yard, Goa", None, None, None, None),
                               (2, None, None, "Yard", None, None, None, None)], SHIP)
    got = {r.shipment_id: (r.dest_state, r.short_market) for r in TP.split_market_labels(s).collect()}
    assert got == {1: ("GOA", "North"), 2: ("", "Yard")}


def test_staged_rounding_of_alternatives(spark):
    s = spark.createDataFrame([(1, "X", "O", "Y, Goa", "1", "", "", "22.5")], SHIP)
    q = quotes(spark, [("Goa", "Y", "X", "", "1000", "")])
    places = spark.createDataFrame([("O", 1, 0.0, 0.0), ("Y, Goa", 1, 1.0, 1.0)], SCHEMAS["places"])
    routes = spark.createDataFrame([("O", "Y, Goa", 1, 12500.0)], SCHEMAS["routes"])
    got = TP.opportunity_net_revenue(s, q, places, routes).where("scope = 'national'").first()
    assert (got.km, got.transport_cost, got.net_revenue, got.route_status) == (13.0, 293.0, 707.0, "ok")


def test_opportunities_rank_by_price_not_net(spark):
    s = spark.createDataFrame([(1, "X", "O", "X1, Goa", "10", "", "", "25")], SHIP)
    q = quotes(spark, [("Goa", "X1", "X", "", "3000", ""), ("Goa", "Y1", "X", "", "2900", "")])
    places = spark.createDataFrame([("O", 1, 0.0, 0.0), ("X1, Goa", 1, 1.0, 1.0), ("Y1, Goa", 1, 1.0, 1.0)], SCHEMAS["places"])
    routes = spark.createDataFrame([("O", "X1, Goa", 1, 900000.0), ("O", "Y1, Goa", 1, 10000.0)], SCHEMAS["routes"])
    got = {r.rank: (r.market_label, r.net_revenue) for r in TP.opportunity_net_revenue(s, q, places, routes).where("scope = 'national'").collect()}
    assert got == {1: ("X1, Goa", 7500.0), 2: ("Y1, Goa", 28750.0)}


def test_autofill_ignores_unreadable_board_price(spark):
    s = spark.createDataFrame([(1, "X", "O", "M, Goa", "1", "", "", "")], SHIP)
    q = quotes(spark, [("Goa", "M", "X", "", "1500", ""), ("Goa", "M", "X", "", "NA", "")])
    got = TP.autofill_price(s, q).first()
    assert (got.filled_price, got.source) == (None, None)


def test_indian_grouping(spark):
    df = spark.createDataFrame([(12345678.0,), (-1250.0,), (999.0,)], "x double")
    got = [r.t for r in df.select(indian_grouping(F.col("x")).alias("t")).collect()]
    assert got == ["1,23,45,678", "-1,250", "999"]


def test_feed_date_text(spark):
    df = spark.createDataFrame([(1, dt.datetime(2025, 1, 5, 0, 7))], "id long, created_at timestamp_ntz")
    assert C.format_activity_dates(df).first().feed_text == "Jan 05, 2025 at 12:07 AM"


def test_excerpt_boundary(spark):
    df = spark.createDataFrame([(1, "a" * 100), (2, "b" * 101)], "id long, content string")
    got = {r.id: r.excerpt_100 for r in C.post_excerpts(df).collect()}
    assert got[1] == "a" * 100 and got[2] == "b" * 100 + "..."


def test_crop_lists_keep_empties(spark):
    df = spark.createDataFrame([(1, ""), (2, "a, b,"), (3, None)], "id long, primary_crops string")
    got = [(r.user_id, r.pos, r.crop) for r in C.user_crop_lists(df).orderBy("user_id", "pos").collect()]
    assert got == [(2, 1, "a"), (2, 2, "b"), (2, 3, "")]


POSTS = "id long, user_id long, title string, content string, category string, likes long, created_at timestamp_ntz, updated_at timestamp_ntz"
EVENTS = "event_id long, ts timestamp_ntz, user_id long, action string, post_id long, success boolean"


def test_like_order_matters(spark):
    t0 = dt.datetime(2025, 1, 1)
    posts = spark.createDataFrame([(1, 1, "t", "c", None, 0, t0, t0), (2, 1, "t", "c", None, 0, t0, t0),
                                   (3, 1, "t", "c", None, 1, t0, t0)], POSTS)

    def ev(i, post, action):
        return (i, t0 + dt.timedelta(minutes=i), 1, action, post, None)

    events = spark.createDataFrame(
        [ev(1, 1, "unlike"), ev(2, 1, "like"), ev(3, 2, "like"), ev(4, 2, "unlike"),
         ev(5, 3, "unlike"), ev(6, 3, "unlike"), ev(7, 3, "like"), ev(8, 9, "like")], EVENTS)
    got = {r.post_id: r.likes for r in apply_like_events(posts, events).collect()}
    assert got == {1: 1, 2: 0, 3: 1}


def test_registration_rejected_rows_reserve_nothing(spark):
    users = spark.createDataFrame([], SCHEMAS["users"])
    regs = spark.createDataFrame(
        [(1, dt.datetime(2025, 1, 1), "A", "e1", "p1", "farmer", None, None, None, None),
         (2, dt.datetime(2025, 1, 1), "B", "e1", "p2", "farmer", None, None, None, None),
         (3, dt.datetime(2025, 1, 1), "C", "e2", "p2", "farmer", None, None, None, None)],
        SCHEMAS["registrations"],
    )
    got = {r.seq: r.admitted for r in RG.admit_registrations(users, regs).collect()}
    assert got == {1: True, 2: False, 3: True}


def test_one_market_in_two_states_counts_once(spark):
    q = quotes(spark, [("Goa", "Yard", "X", "", "1", ""), ("Kerala", "Yard", "X", "", "1", "")])
    got = Q.coverage_counts(q).first()
    assert (got.markets, got.states) == (1, 2)


def test_every_aligned_series_spans_its_axis(spark, sf001):
    from mandiflow.sources.tables import read_table

    history = read_table(spark, sf001, "price_history")
    spine = {r.commodity_key: r.n for r in H.month_spine(history).groupBy("commodity_key").count()
             .withColumnRenamed("count", "n").collect()}
    lengths = H.align_series(history).groupBy("commodity_key", "state_key", "level", "market").count().collect()
    assert lengths
    for r in lengths:
        assert r["count"] == spine[r.commodity_key]
