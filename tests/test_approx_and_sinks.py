"""Approximate answers stay within their stated error; sinks read back what they wrote."""

from __future__ import annotations

import json
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from mandiflow.operators import history as H
from mandiflow.operators import quotes as Q
from mandiflow.sources.sinks import persist_table, read_persisted
from mandiflow.sources.tables import declared_schema, read_table


def test_approx_coverage_within_five_percent(spark, sf001):
    quotes = read_table(spark, sf001, "live_quotes")
    exact = {r.snapshot_id: r for r in Q.coverage_counts(quotes).collect()}
    total = quotes.agg(F.count_distinct("market").alias("markets"), F.count_distinct("commodity").alias("commodities"),
                       F.count_distinct("state").alias("states")).first()
    approx = {r.snapshot_id: r for r in Q.approx_coverage_counts(quotes).collect()}
    assert set(approx) == set(exact) | {None}
    for sid, row in approx.items():
        ref = exact.get(sid, total)
        for c in ("markets", "commodities", "states"):
            assert abs(row[c] - ref[c]) <= 0.05 * ref[c]


def _rank_ok(values, q, got):
    values = np.sort(np.asarray(values))
    n = len(values)
    target = q * (n - 1)
    ranks = np.nonzero(values == got)[0]
    return len(ranks) > 0 and np.min(np.abs(ranks - target)) <= max(1.0, 0.01 * n)


def test_approx_median_price_ranks(spark, sf001):
    quotes = read_table(spark, sf001, "live_quotes")
    groups = {}
    for r in Q.clean_prices(quotes).where("price_ok").select("snapshot_id", "commodity", "price").collect():
        groups.setdefault((r.snapshot_id, r.commodity), []).append(r.price)
    got = Q.approx_median_price(quotes).collect()
    assert len(got) == len(groups)
    for r in got:
        vals = groups[(r.snapshot_id, r.commodity)]
        assert r.n == len(vals)
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert _rank_ok(vals, q, v)


def test_approx_history_quantile_ranks(spark, sf001):
    history = read_table(spark, sf001, "price_history")
    cleaned = H.clean_history(history).where("commodity_key IS NOT NULL AND month <> 'NaT' AND modal_price IS NOT NULL")
    groups = {}
    for r in cleaned.select("commodity_key", "month", "modal_price").collect():
        groups.setdefault((r.commodity_key, r.month), []).append(r.modal_price)
    for r in H.approx_history_quantiles(history).collect():
        vals = groups[(r.commodity_key, r.month)]
        assert r.n == len(vals)
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert _rank_ok(vals, q, v)


def test_persisted_users_read_back_unchanged(spark, sf001):
    users = read_table(spark, sf001, "users")
    out = tempfile.mkdtemp(prefix="persist-") + "/users"
    persist_table(users, declared_schema("users"), out)
    back = read_persisted(spark, declared_schema("users"), out)
    assert sorted(back.collect()) == sorted(users.collect())


def test_persist_refuses_missing_required_value(spark):
    schema = declared_schema("posts")
    # Made-up post without a title.
    df = spark.createDataFrame([(1, 1, None, "c", None, 0, None, None)], read_table.__globals__["SCHEMAS"]["posts"])
    with pytest.raises(Exception):
        persist_table(df, schema, tempfile.mkdtemp(prefix="persist-bad-") + "/posts")


def test_price_lookup_json_parses_to_the_lookup(spark, sf001):
    quotes = read_table(spark, sf001, "live_quotes")
    lookup = {(r.snapshot_id, r.commodity, r.market_label): r.price for r in Q.price_lookup(quotes).collect()}
    seen = 0
    for r in Q.price_lookup_json(quotes).collect():
        m = json.loads(r.json)
        assert list(m) == sorted(m)
        for k, v in m.items():
            assert lookup[(r.snapshot_id, r.commodity, k)] == v
            seen += 1
    assert seen == len(lookup)


def test_csv_round_trip_keeps_awkward_text(spark):
    from mandiflow.sources.sinks import export_csv, read_csv_text

    # Made-up cells: grouped numbers, quotes, line breaks, padding, empty and missing values.
    rows = [("1", "2,150", 'say "hi"', "line\nbreak"), ("2", "", " padded ", None), ("3", "NA", ",", '"')]
    df = spark.createDataFrame(rows, "k string, a string, b string, c string")
    out = tempfile.mkdtemp(prefix="csv-") + "/export"
    export_csv(df, out)
    back = read_csv_text(spark, out, ["k", "a", "b", "c"])
    assert sorted(back.collect()) == sorted(df.collect())
