"""Seasonal index and market volatility against their SQL statements."""

from __future__ import annotations

import math

from mandiflow.plans import history
from duck_compare import duck


def test_volatility_matches_sql_within_rounding(spark, sf001):
    got = {
        (r.commodity_key, r.state_key, r.market_name): r
        for r in history.price_volatility_by_market(spark, sf001).collect()
    }
    res = duck(sf001).execute(history.PRICE_VOLATILITY_BY_MARKET_STATEMENT)
    cols = [d[0] for d in res.description]
    rows = [dict(zip(cols, r)) for r in res.fetchall()]
    assert len(rows) == len(got)
    for e in rows:
        g = got[(e["commodity_key"], e["state_key"], e["market_name"])]
        assert g.months == e["months"]
        for c in ("mean_price", "price_stddev", "max_change_pct"):
            a, b = g[c], e[c]
            assert (a is None and b is None) or math.isclose(a, b, abs_tol=0.011)
