"""Every end-to-end query by name, for the command-line runner."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from mandiflow.plans import advice, board, community, datasets, history, pages, prices, streams, transport

Query = Callable[[SparkSession, str], DataFrame]


def _public(module, names: str) -> dict[str, Query]:
    return {n: getattr(module, n) for n in names.split()}


QUERIES: dict[str, Query] = {
    **_public(prices, "clean_live_prices label_markets search_rows national_average state_average "
                      "state_lowest_prices state_highest_prices national_lowest_prices national_highest_prices "
                      "attach_benchmarks price_comparison_report commodities_by_state states_by_commodity "
                      "markets_by_commodity distinct_domains price_lookup coverage_counts approx_coverage_counts "
                      "snapshot_price_change approx_median_price export_price_lookup_json export_prices_csv"),
    **_public(board, "commodity_price_board"),
    **_public(pages, "extract_table_rows ingest_quote_pages quote_page_rejects"),
    **_public(history, "load_price_history bucket_history_months resolve_commodity monthly_national_average "
                       "monthly_state_average monthly_market_average history_market_list month_spine align_series "
                       "live_vs_history_gap approx_history_quantiles price_trend_report monthly_history_coverage "
                       "seasonal_price_index price_volatility_by_market"),
    **_public(transport, "split_market_labels validate_shipments shipment_profit autofill_price attach_coordinates "
                         "attach_route_distance national_opportunities state_opportunities opportunity_net_revenue "
                         "opportunity_money_text transport_trip_report transport_report price_table trend_chart_payload"),
    **_public(community, "posts_with_author lookup_users farmer_count user_post_count user_total_likes recent_posts "
                         "recent_posts_per_user post_excerpts format_activity_dates user_crop_lists user_profiles "
                         "validate_posts_trimmed overview_stats community_feed user_dashboard "
                         "post_engagement_by_category admit_registrations append_new_posts apply_like_events "
                         "update_last_login persist_community_tables cascade_delete_users merge_duplicate_accounts "
                         "crop_discussions"),
    **_public(datasets, "daily_price_dataset reported_price_check suggest_aliases"),
    **_public(advice, "best_net_market farmer_crop_prices arrivals_vs_price forecast_monthly_prices fill_trend_gaps"),
    **_public(streams, "stream_like_counts stream_last_login stream_quote_ingest refresh_overview_stream "
                       "stream_new_posts stream_latest_prices"),
}
