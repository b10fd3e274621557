"""The command-line runner lists and runs queries."""

from __future__ import annotations

import tempfile

from mandiflow.__main__ import main
from mandiflow.plans.catalog import QUERIES


def test_catalog_covers_queries():
    assert len(QUERIES) >= 80 and "price_comparison_report" in QUERIES


def test_run_writes_result(spark, sf0001):
    out = tempfile.mkdtemp(prefix="cli-") + "/national_average"
    assert main(["run", "national_average", "--tables", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
