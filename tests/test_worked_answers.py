"""Small made-up tables with answers worked out by hand."""

from __future__ import annotations

from datetime import datetime

import pytest

from mandiflow.operators.community import community_feed, user_profiles
from mandiflow.operators.quotes import price_table
from mandiflow.operators.registrations import admit_registrations, append_new_posts
from mandiflow.operators.transport import opportunities
from mandiflow.plans.history import read_clean_history, write_clean_history
from mandiflow.session import run_dir
from mandiflow.sources.tables import SCHEMAS


@pytest.mark.parametrize("acres,text", [
    (4.0, "4.0"), (3.93, "3.93"), (0.0005, "0.0005"), (0.00025, "0.00025"), (10_000_000.0, "10000000.0"), (12_345_678.5, "12345678.5"),
    (-0.5, "-0.5"), (1e16, "1e+16"), (1.5e-05, "1.5e-05"), (2.5e100, "2.5e+100"),
])
def test_farm_size_text(spark, acres, text):
    users = spark.createDataFrame([(1, "farmer", None, None, acres)], "id long, user_type string, state string, district string, farm_size double")
    assert user_profiles(users).first().farm_size_text == f"{text} acres"


def _forms(spark, rows):
    return spark.createDataFrame(
        [(seq, datetime(2025, 1, 1), "A Name", email, phone, "farmer", None, None, None, None) for seq, email, phone in rows],
        "seq long, submitted_at timestamp_ntz, full_name string, email string, phone string, user_type string, state string, "
        "district string, farm_size string, crops array<string>")


def test_a_chain_of_conflicts_is_settled_form_by_form(spark):
    users = spark.createDataFrame([(90, "taken@x", "0")], "id long, email string, phone string")
    # Each form shares its email with the one before and its phone with the one after, so every second one is admitted.
    plans = []
    for length in (6, 16):
        forms = _forms(spark, [(i - 3, f"e{i // 2}", f"p{(i + 1) // 2}") for i in range(length)])
        out = admit_registrations(users, forms)
        plans.append(len(out._jdf.queryExecution().optimizedPlan().toString().splitlines()))
        rows = out.orderBy("seq").collect()
        assert [r.admitted for r in rows] == [i % 2 == 0 for i in range(length)]
        assert [r.new_id for r in rows[:3]] == [91, None, 93]
    assert plans[0] == plans[1]


def test_new_ids_are_above_old_ones_for_any_sequence(spark):
    posts = spark.createDataFrame([(50,)], "id long")
    new = spark.createDataFrame([(-7, "t", "c"), (-5, "", "c"), (0, "t", "c")], "seq long, title string, content string").selectExpr(
        "*", "1L AS user_id", "'x' AS category", "timestamp_ntz '2025-01-01' AS submitted_at")
    assert [r.new_id for r in append_new_posts(posts, new).orderBy("seq").collect()] == [51, None, 58]


def _history(spark, rows):
    columns = [f.name for f in SCHEMAS["price_history"]]
    made = [{"state": s, "market_name": m, "commodity": c, "modal_price": p, "price_date": d} for s, m, c, p, d in rows]
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in made], SCHEMAS["price_history"])


def test_a_blank_commodity_stays_blank_when_stored(spark):
    out = run_dir(spark, "blank_key")
    write_clean_history(spark, _history(spark, [("Goa", "M", " ", "5", "05 Jan 2025"), ("Goa", "M", None, "6", "05 Jan 2025")]), out)
    assert {(r.commodity_key, r.modal_price) for r in read_clean_history(spark, out).collect()} == {("", 5.0), (None, 6.0)}


def _quotes(spark):
    return spark.createDataFrame([
        (1, 1, "Goa", "Old", "FIG", "1", "1", "1"), (2, 1, "Goa", "Rasa", "FIG", "1", "30", "3"),
        (2, 2, "goa", "Tibar", "fig", "1", "NA", "3"), (2, 3, " Goa", "Mapa", "FIG", "1", "20", "3")], SCHEMAS["live_quotes"])


def test_blank_filters_keep_every_row_of_the_newest_board(spark):
    asked = spark.createDataFrame([("FIG", "GOA"), ("FIG", ""), ("", "GOA"), ("", ""), ("RICE", "")], "commodity_filter string, state_filter string")
    found = {}
    for r in price_table(_quotes(spark), asked).collect():
        found.setdefault((r.commodity_filter, r.state_filter), set()).add(r.row_ord)
    assert found == {("FIG", "GOA"): {1}, ("FIG", ""): {1, 3}, ("", "GOA"): {1, 2}, ("", ""): {1, 2, 3}}


def test_shipments_are_not_shuffled_by_crop(spark):
    shipments = spark.createDataFrame([(1, "FIG", "A", "Rasa, Goa", "2", None, None, None)], SCHEMAS["shipments"])
    found = opportunities(shipments, _quotes(spark), "national")
    assert [(r.rank, r.market_label, r.gross_revenue) for r in found.orderBy("rank").collect()] == [(1, "Rasa, Goa", 60.0), (2, "Mapa, Goa", 40.0)]
    assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()


def test_feed_names_authors_without_shuffling_users(spark):
    users = spark.createDataFrame([(1, "Asha"), (2, "Binu")], "id long, full_name string")
    posts = spark.createDataFrame([(5, 1, "t", "c", "x", 0), (6, 3, "u", "c", "x", 0)], "id long, user_id long, title string, content string, category string, likes long"
                                  ).selectExpr("*", "timestamp_ntz '2025-01-01' AS created_at")
    feed = community_feed(posts, users)
    assert [(r.id, r.author) for r in feed.orderBy("rank").collect()] == [(6, "Unknown"), (5, "Asha")]
    assert "SortMergeJoin" not in feed._jdf.queryExecution().executedPlan().toString()
