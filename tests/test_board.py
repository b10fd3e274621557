"""The nested price board holds exactly the rows of the flat comparison report for its snapshot."""

from __future__ import annotations

from pyspark.sql import functions as F

from mandiflow.operators import rankings as R
from mandiflow.plans.board import LISTS, price_board
from mandiflow.sources.tables import read_table


def test_board_unnests_to_report(spark, sf001):
    quotes = read_table(spark, sf001, "live_quotes")
    newest = quotes.agg(F.max("snapshot_id")).first()[0]
    report = R.price_comparison_report(quotes.where(F.col("snapshot_id") == newest))
    flat = {
        (r.commodity, r.state_name, r.list_name, r.rank, r.label, r.price, r.national_avg, r.state_avg)
        for r in report.collect()
    }
    nested = set()
    for r in price_board(quotes).collect():
        assert r.snapshot_id == newest
        for name in LISTS:
            ranks = [e.rank for e in r[name]]
            assert ranks == sorted(ranks)
            for e in r[name]:
                nested.add((r.commodity, r.state_name, name, e.rank, e.label, e.price, r.national_avg, r.state_avg))
        assert r.commodity in r.commodities_in_state or not r.has_state_data
    assert nested == flat
