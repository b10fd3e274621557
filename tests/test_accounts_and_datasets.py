"""Merged accounts, crop threads, daily prices and reported prices: small worked cases, all rows made up for these tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from mandiflow.operators.accounts import duplicate_accounts, merge_duplicate_accounts
from mandiflow.operators.aliases import suggest_aliases
from mandiflow.operators.datasets import daily_price_dataset, reported_price_check
from mandiflow.operators.discussions import crop_discussions, crop_mentions, numbered
from mandiflow.sources.tables import SCHEMAS, read_table

USERS = "id long, email string, phone string, created_at timestamp_ntz, last_login timestamp_ntz"


def day(n: int) -> dt.datetime:
    return dt.datetime(2025, 1, n)


def test_accounts_match_by_contact_and_posts_follow(spark):
    users = spark.createDataFrame([
        (5, " Ana@x.in", "+91 1", day(3), None), (7, "ana@X.in ", "2", day(1), day(4)), (9, "b@x.in", "(2)", day(2), day(6)),
        (2, "c@x.in", "n/a", day(5), None), (3, "d@x.in", "", day(5), None), (4, " ", None, day(5), None), (6, "", "-", day(5), None)], USERS)
    posts = spark.createDataFrame([(1, 9), (2, 5), (3, 99), (4, 2)], "id long, user_id long")
    people, owned = merge_duplicate_accounts(users, posts)
    got = {r.id: (r.email, r.accounts, r.created_at, r.last_login) for r in people.collect()}
    assert got.pop(5) == (" Ana@x.in", 3, day(1), day(6))
    assert {i: r[1] for i, r in got.items()} == {2: 1, 3: 1, 4: 1, 6: 1}
    assert {r.id: r.user_id for r in owned.collect()} == {1: 5, 2: 5, 3: 99, 4: 2}
    assert duplicate_accounts(people).isEmpty()


def test_a_long_chain_of_accounts_is_one_person(spark):
    # Each account shares its e-mail with one neighbour and its phone with the other.
    chain = spark.range(1, 301).select("id", F.concat(F.floor(F.col("id") / 2), F.lit("@x.in")).alias("email"),
                                       F.floor((F.col("id") + 1) / 2).cast("string").alias("phone"))
    assert [tuple(r) for r in duplicate_accounts(chain).groupBy("person").count().collect()] == [(1, 299)]


def test_mentions_are_whole_words(spark):
    names = spark.createDataFrame([("rice", "rice"), ("paddy (dhan)", "rice"), ("red gram", "gram"), ("gram", "gram"), ("a\\e", "odd"), ("&", "and")],
                                  "name string, commodity_key string")
    texts = ["Rice!", "price riced rice2", "PADDY \n (Dhan)", "red  gram", "gramme", "x a\\E y", "salt & pepper", "a&b", None, "ríce ricé"]
    posts = spark.createDataFrame([(i, None, t) for i, t in enumerate(texts)], "id long, title string, content string")
    got = sorted(tuple(r) for r in crop_mentions(posts, names).collect())
    assert got == [(0, "rice"), (2, "rice"), (3, "gram"), (5, "odd"), (6, "and")]


def test_threads_by_crop_and_state(spark):
    users = spark.createDataFrame([(1, " Goa"), (2, "goa "), (3, " ")], "id long, state string")
    posts = spark.createDataFrame([(1, 1, "onion", "", day(1)), (2, 2, "Onion", "lal kanda", day(2)), (3, 1, "", "kanda", None), (4, 3, "onion", "", day(1)),
                                   (5, 9, "onion", "", day(1)), (6, 1, "hello", "", day(1))],
                                  "id long, user_id long, title string, content string, created_at timestamp_ntz")
    aliases = spark.createDataFrame([("KANDA", "Onion "), ("", "Onion")], SCHEMAS["commodity_aliases"])
    history = spark.createDataFrame([(" ONION",), (None,)], "commodity string").select("commodity", *[
        F.lit(None).cast("string").alias(c) for c in ("state", "market_name", "price_date", "modal_price")])
    got = sorted((tuple(r) for r in crop_discussions(posts, users, aliases, history).collect()), key=lambda r: r[3])
    assert got == [("onion", "goa", 2, 1), ("onion", "goa", 1, 2), ("onion", "goa", 3, 3), ("onion", None, 2, 4), ("onion", None, 1, 5)]


def test_numbering_goes_on_across_ranges(spark):
    rows = spark.range(20_000).select("id", F.when(F.col("id") % 3 > 0, F.lit("hot")).alias("k"))
    got = numbered(rows, ["k"], [F.col("id").desc()])
    assert got.groupBy("k").agg(F.count_distinct("position").alias("n"), F.max("position").alias("top"), F.count("*").alias("rows")).where(
        "n <> top or n <> rows").isEmpty()
    assert {r.k: r.id for r in got.where("position = 1").collect()} == {"hot": 19_999, None: 19_998}


def test_daily_prices_keep_sources_apart(spark):
    row = {"state": " Goa", "market_name": "M ", "commodity": "Onion", "min_price": "1,000", "max_price": "x", "modal_price": "10", "price_date": "05 Jan 2025"}
    history = spark.createDataFrame([row, row | {"modal_price": "25", "min_price": "NA"}, row | {"modal_price": "x"}, row | {"market_name": " "},
                                     row | {"commodity": None}, row | {"price_date": "soon"}], SCHEMAS["price_history"])
    live = spark.createDataFrame([("ONION RED", "goa", " M", "1", "3", 2.0, True, day(5)), ("Leek", "goa", "M", "", "3", 4.0, True, day(6)),
                                  ("Leek", "goa", "M", "1", "3", 0.0, False, day(6))],
                                 "commodity string, state string, market string, min_price string, max_price string, price double, price_ok boolean, fetched_at timestamp_ntz")
    aliases = spark.createDataFrame([("ONION RED", "Onion ")], SCHEMAS["commodity_aliases"])
    got = sorted(tuple(r) for r in daily_price_dataset(live, aliases, history).collect())
    assert got == [("history", "onion", "goa", "M", day(5).date(), 2, 1000.0, 17.5, None), ("live", "leek", "goa", "M", day(6).date(), 1, None, 4.0, 3.0),
                   ("live", "onion", "goa", "M", day(5).date(), 1, 1.0, 2.0, 3.0)]


def test_daily_price_files_read_back(spark, odd_dir):
    from mandiflow.operators.ingest import shape_quote_rows
    from mandiflow.plans.datasets import daily_price_dataset as query
    from mandiflow.sources.pages import extract_pages

    live = shape_quote_rows(extract_pages(read_table(spark, odd_dir, "quote_pages"), dated=True))
    made = daily_price_dataset(live, read_table(spark, odd_dir, "commodity_aliases"), read_table(spark, odd_dir, "price_history"))
    back = query(spark, odd_dir)
    keys = ["source", "commodity_key", "state_key", "market", "day", "observations", "low", "high"]
    assert back.count() == made.count() > 0
    assert made.select(keys).exceptAll(back.select(keys)).isEmpty()


def test_reported_prices_against_the_latest_quote(spark):
    reports = [("R", "A, Goa", p) for p in ("10", "20", "40", "30", "0", "x", "")] + [("R", "B, Goa", "5"), ("R", "Z", "7"), ("", "A, Goa", "1"), ("R", None, "1")]
    quotes = spark.createDataFrame([(1, 9, "GOA", "A", "R", "1", "99", "1"), (2, 1, "goa", "A", "R", "30", "20", "15"), (3, 1, "goa", "A", "R", "1", "NA", "1"),
                                    (1, 1, "GOA", "B", "R", "-", "0", "9")],
                                   "snapshot_id long, row_ord long, state string, market string, commodity string, min_price string, modal_price string, max_price string")
    got = sorted((tuple(r) for r in reported_price_check(spark.createDataFrame(reports, "crop string, destination string, price string"), quotes)
                  .select("destination", "reports", "reported_price", "official_price", "within", "difference_pct").collect()))
    assert got == [("A, Goa", 4, 25.0, 20.0, 2, 25.0), ("B, Goa", 1, 5.0, 0.0, None, None), ("Z", 1, 7.0, None, None, None)]


def _suggested(spark, names, aliases, known):
    quotes = spark.createDataFrame([(n,) for n in names], "commodity string")
    history = spark.createDataFrame([(k,) for k in known], "commodity_key string")
    return {r.live_key: r for r in suggest_aliases(quotes, spark.createDataFrame(aliases, SCHEMAS["commodity_aliases"]), history).collect()}


def test_suggestions_follow_the_telling_words(spark):
    names = ["Wheat", "WHEAT RED", "PALAK (LEAFY) RED", "ONION RED", "ONION LOCAL", "RED", "-", "Kiwi", " kiwi "]
    known = ["wheat", "palak", "onion(kanda)", "red gram", None, "-"]
    got = _suggested(spark, names, [("KIWI", "Onion")], known)
    assert {k: r.suggestion for k, r in got.items()} == {
        "WHEAT": "wheat", "WHEAT RED": "wheat", "PALAK (LEAFY) RED": "palak", "ONION RED": "onion(kanda)", "ONION LOCAL": "onion(kanda)",
        "RED": None, "-": "-", "KIWI": None}
    assert got["WHEAT"].score == 1 and got["KIWI"].score is None and got["KIWI"].canonical_key == "onion"
    others = _suggested(spark, names, [("WHEAT RED", "Onion(Kanda)")], known)
    assert {k: (r.suggestion, r.score) for k, r in others.items()} == {k: (r.suggestion, r.score) for k, r in got.items()}


def test_suggestions_agree_with_the_alias_list(spark, sf001):
    from mandiflow.plans.datasets import suggest_aliases as query

    mapped = query(spark, sf001).where("canonical_key is not null").collect()
    assert sum(r.suggestion == r.canonical_key for r in mapped) >= 0.9 * len(mapped) > 0
