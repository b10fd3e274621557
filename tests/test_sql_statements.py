"""Every query that has an SQL statement gives the same rows as that statement run on DuckDB."""

from __future__ import annotations

import pytest

from mandiflow.plans import advice, community, datasets, history, prices, streams, transport
from duck_compare import assert_same, duck

MODULES = (advice, datasets, prices, history, transport, community, streams)


def _pairs():
    out = []
    for mod in MODULES:
        for name in dir(mod):
            if name.endswith("_SQL") and not name.startswith("_"):
                fn = getattr(mod, name[: -len("_SQL")].lower(), None)
                if callable(fn):
                    out.append(pytest.param(fn, getattr(mod, name), id=f"{mod.__name__.rsplit('.', 1)[-1]}.{fn.__name__}"))
    return out


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("query,sql", _pairs())
def test_matches_sql_statement(spark, sf001, con, query, sql):
    assert_same(query(spark, sf001), con, sql)


@pytest.mark.parametrize("query,sql", [p for p in _pairs() if "stream" not in p.id])
def test_matches_sql_statement_on_odd_rows(spark, odd_dir, query, sql):
    assert_same(query(spark, odd_dir), duck(odd_dir), sql)
