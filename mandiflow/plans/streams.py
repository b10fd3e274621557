"""Streaming queries: each runs its stream over the arriving table files until caught up,
then returns the maintained result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mandiflow.plans.community import _REPLAYED
from mandiflow.plans.pages import QUOTES_SCHEMA
from mandiflow.session import run_dir
from mandiflow.sources.tables import read_table
from mandiflow.streaming import jobs as J


def stream_like_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the like-count stream over the arriving events until caught up; return the current counts."""
    out = run_dir(spark, "stream_like_counts")
    J.run_like_counts(spark, tables_dir, read_table(spark, tables_dir, "posts"), out)
    return J.current_like_counts(spark, out)


STREAM_LIKE_COUNTS_SQL = f"""
WITH {_REPLAYED.format(order="event_id")}
SELECT post_id, CAST(max(s_last + greatest(l0, -m_all)) AS BIGINT) AS likes FROM x GROUP BY post_id
"""


def stream_last_login(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the login stream until caught up; return every user's last successful login."""
    out = run_dir(spark, "stream_last_login")
    users = read_table(spark, tables_dir, "users")
    J.run_last_login(spark, tables_dir, users, out)
    return J.current_users(spark, users, out).select("id", "last_login")


def stream_quote_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the page ingest stream until caught up; return the stored quotes."""
    out = run_dir(spark, "stream_quote_ingest")
    J.run_quote_ingest(spark, tables_dir, out)
    return spark.read.schema(QUOTES_SCHEMA).parquet(f"{out}/quotes")


def refresh_overview_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the front-page refresh until caught up; return the last good counts."""
    out = run_dir(spark, "refresh_overview_stream")
    J.run_overview_refresh(spark, tables_dir, out)
    return J.current_overview(spark, read_table(spark, tables_dir, "users"), out)


def stream_new_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the submission stream until caught up; return each submission's decision."""
    out = run_dir(spark, "stream_new_posts")
    J.run_new_posts(spark, tables_dir, read_table(spark, tables_dir, "posts"), out)
    return J.streamed_decisions(spark, out).select("seq", "accepted", "reason")


STREAM_NEW_POSTS_SQL = """
SELECT seq, coalesce(length(title) > 0 AND length(content) > 0, false) AS accepted,
       CASE WHEN coalesce(length(title), 0) = 0 THEN 'missing_title'
            WHEN coalesce(length(content), 0) = 0 THEN 'missing_content' END AS reason
FROM new_posts
"""


def stream_latest_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the price stream over the arriving pages until caught up; return the last known price of each commodity and market."""
    out = run_dir(spark, "stream_latest_prices")
    J.run_latest_prices(spark, tables_dir, out)
    return J.current_latest_prices(spark, out).drop("row_ord")
