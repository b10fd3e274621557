"""Physical plans: filters reach the scan, Python runs only where planned, no Cartesian products."""

from __future__ import annotations

from mandiflow.operators import rankings as R
from mandiflow.operators import transport as TP
from mandiflow.plans import community, history, prices, transport
from mandiflow.sources.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_or_cartesian_in_board_and_transport(spark, sf001):
    for df in (
        prices.price_comparison_report(spark, sf001),
        history.price_trend_report(spark, sf001),
        transport.opportunity_net_revenue(spark, sf001),
        community.user_dashboard(spark, sf001),
    ):
        text = plan(df)
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
        assert "Python" not in text and "ArrowEval" not in text


def test_top_k_is_limited_before_the_shuffle(spark, sf001):
    df = R.national_highest_prices(read_table(spark, sf001, "live_quotes"))
    assert "WindowGroupLimit" in plan(df)


def test_scan_reads_only_needed_columns(spark, sf001):
    df = TP.split_market_labels(read_table(spark, sf001, "shipments")).select("shipment_id", "dest_state")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<shipment_id:bigint,destination:string>" in text


PYTHON_ALLOWED = {
    "extract_table_rows", "ingest_quote_pages", "quote_page_rejects", "stream_quote_ingest", "refresh_overview_stream",
}


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from mandiflow.operators.likes import apply_like_events

    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            report = prices.price_comparison_report(spark, sf001).collect()
            likes = apply_like_events(read_table(spark, sf001, "posts"), read_table(spark, sf001, "site_events")).collect()
            trend = history.price_trend_report(spark, sf001).collect()
            results.append((sorted(report), sorted(likes), sorted(trend, key=str)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_newest_board_filter_reaches_the_scan(spark, sf001):
    from mandiflow.operators.quotes import newest_snapshot

    text = plan(newest_snapshot(read_table(spark, sf001, "live_quotes")))
    scan = [line for line in text.split("\n") if "FileScan parquet" in line][0]
    assert "PushedFilters: [IsNotNull(snapshot_id), EqualTo(snapshot_id," in scan
