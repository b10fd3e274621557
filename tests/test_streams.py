"""Streams equal their batch counterparts, also when stopped and restarted midway."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pandas as pd
import pytest
import pyarrow as pa
import pyarrow.parquet as pq

from mandiflow.operators import ingest as IG
from mandiflow.operators.likes import replay_likes, like_events
from mandiflow.sources import pages as PG
from mandiflow.sources.tables import SCHEMAS, read_table
from mandiflow.streaming import jobs as J
from pyspark.sql import functions as F


def _split(src: str, table: str, dest: str, parts: int) -> list[str]:
    """Write ``table`` as ``parts`` files in arrival (first column) order; returns their paths."""
    data = pq.read_table(os.path.join(src, f"{table}.parquet"))
    data = data.sort_by(data.column_names[0])
    size = -(-data.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(dest, f"{table}-{i:03d}.parquet")
        pq.write_table(data.slice(i * size, size), path)
        paths.append(path)
    return paths


def _compacting(spark, arrivals, posts, out, max_files):
    return J.run_like_counts(spark, arrivals, posts, out, max_files=max_files, compact_every=2)


@pytest.mark.parametrize("runner,reader", [
    (J.run_like_counts, J.current_like_counts),
    (_compacting, J.current_like_counts),
])
def test_like_counts_survive_a_restart(spark, sf001, runner, reader):
    arrivals = tempfile.mkdtemp(prefix="arrivals-")
    staged = tempfile.mkdtemp(prefix="staged-")
    files = _split(sf001, "site_events", staged, 4)
    out = tempfile.mkdtemp(prefix="likes-out-")
    posts = read_table(spark, sf001, "posts")
    for f in files[:2]:
        os.link(f, os.path.join(arrivals, os.path.basename(f)))
    runner(spark, arrivals, posts, out, max_files=1)
    for f in files[2:]:
        os.link(f, os.path.join(arrivals, os.path.basename(f)))
    runner(spark, arrivals, posts, out, max_files=1)
    got = {r.post_id: r.likes for r in reader(spark, out).collect()}

    events = read_table(spark, sf001, "site_events")
    start = posts.select(F.col("id").alias("post_id"), F.col("likes").alias("likes0"))
    expected = {r.post_id: r.likes for r in replay_likes(like_events(events, posts), start, ["event_id"]).collect()}
    assert got == expected


def test_quote_ingest_is_exactly_once_across_restarts(spark, sf001):
    arrivals = tempfile.mkdtemp(prefix="pages-")
    staged = tempfile.mkdtemp(prefix="pages-staged-")
    files = _split(sf001, "quote_pages", staged, 2)
    out = tempfile.mkdtemp(prefix="ingest-out-")
    os.link(files[0], os.path.join(arrivals, os.path.basename(files[0])))
    J.run_quote_ingest(spark, arrivals, out)
    J.run_quote_ingest(spark, arrivals, out)
    os.link(files[1], os.path.join(arrivals, os.path.basename(files[1])))
    J.run_quote_ingest(spark, arrivals, out)
    got = sorted(spark.read.parquet(f"{out}/quotes").collect())
    expected = sorted(IG.shape_quote_rows(PG.extract_pages(read_table(spark, sf001, "quote_pages"))).collect())
    assert got == expected


def test_overview_keeps_last_good_page(spark, sf001):
    # A made-up error page with a newer snapshot than every real page.
    arrivals = tempfile.mkdtemp(prefix="overview-")
    frame = pd.read_parquet(os.path.join(sf001, "quote_pages.parquet"))
    pq.write_table(pq.read_table(os.path.join(sf001, "quote_pages.parquet")),
                   os.path.join(arrivals, "quote_pages-000.parquet"))
    bad = frame.iloc[:1].copy()
    bad["snapshot_id"] = frame["snapshot_id"].max() + 1
    bad["html"] = "<html><body>Service unavailable</body></html>"
    out = tempfile.mkdtemp(prefix="overview-out-")
    J.run_overview_refresh(spark, arrivals, out)
    bad.to_parquet(os.path.join(arrivals, "quote_pages-001.parquet"), index=False)
    J.run_overview_refresh(spark, arrivals, out)
    got = J.current_overview(spark, read_table(spark, sf001, "users"), out).first()
    assert got.snapshot_id == frame["snapshot_id"].max()
    assert got.markets > 0


def test_last_login_stream_resumes(spark, sf001):
    from mandiflow.operators.likes import update_last_login

    arrivals = tempfile.mkdtemp(prefix="logins-")
    staged = tempfile.mkdtemp(prefix="logins-staged-")
    files = _split(sf001, "site_events", staged, 3)
    out = tempfile.mkdtemp(prefix="logins-out-")
    users = read_table(spark, sf001, "users")
    os.link(files[0], os.path.join(arrivals, os.path.basename(files[0])))
    J.run_last_login(spark, arrivals, users, out)
    for f in files[1:]:
        os.link(f, os.path.join(arrivals, os.path.basename(f)))
    J.run_last_login(spark, arrivals, users, out)
    J.run_last_login(spark, arrivals, users, out)
    got = sorted(J.current_users(spark, users, out).select("id", "last_login").collect())
    expected = sorted(update_last_login(users, read_table(spark, sf001, "site_events")).select("id", "last_login").collect())
    assert got == expected


def test_new_posts_stream_appends_each_post_once(spark, sf001):
    from mandiflow.operators.registrations import append_new_posts

    arrivals = tempfile.mkdtemp(prefix="subs-")
    staged = tempfile.mkdtemp(prefix="subs-staged-")
    files = _split(sf001, "new_posts", staged, 2)
    out = tempfile.mkdtemp(prefix="subs-out-")
    posts = read_table(spark, sf001, "posts")
    os.link(files[0], os.path.join(arrivals, os.path.basename(files[0])))
    J.run_new_posts(spark, arrivals, posts, out)
    J.run_new_posts(spark, arrivals, posts, out)
    os.link(files[1], os.path.join(arrivals, os.path.basename(files[1])))
    J.run_new_posts(spark, arrivals, posts, out)
    table = J.current_posts(spark, posts, out)
    expected = append_new_posts(posts, read_table(spark, sf001, "new_posts")).where("accepted")
    assert table.count() == posts.count() + expected.count()
    assert table.select("id").distinct().count() == table.count()
    got = sorted(J.streamed_decisions(spark, out).select("seq", "accepted", "reason", "new_id").collect())
    assert got == sorted(append_new_posts(posts, read_table(spark, sf001, "new_posts")).select(
        "seq", "accepted", "reason", "new_id").collect())


def test_overview_stream_equals_batch_counts(spark, sf001):
    from mandiflow.operators.community import overview_stats

    arrivals = tempfile.mkdtemp(prefix="overview-eq-")
    pq.write_table(pq.read_table(os.path.join(sf001, "quote_pages.parquet")),
                   os.path.join(arrivals, "quote_pages-000.parquet"))
    out = tempfile.mkdtemp(prefix="overview-eq-out-")
    J.run_overview_refresh(spark, arrivals, out)
    users = read_table(spark, sf001, "users")
    streamed = J.current_overview(spark, users, out).first()
    quotes = IG.shape_quote_rows(PG.extract_pages(read_table(spark, sf001, "quote_pages")))
    batch = overview_stats(users, quotes).first()
    assert (streamed.farmers, streamed.markets, streamed.commodities, streamed.states) == (
        batch.farmers, batch.markets, batch.commodities, batch.states)


def test_streams_read_tables_that_are_folders_of_files(spark):
    # Made-up pages and events, written by Spark as folders.
    arrivals, out = tempfile.mkdtemp(prefix="folders-"), tempfile.mkdtemp(prefix="folders-out-")
    users = spark.createDataFrame([], SCHEMAS["users"])
    J.run_overview_refresh(spark, arrivals, f"{out}/overview")
    assert J.current_overview(spark, users, f"{out}/overview").collect() == []

    row = "<tr>" + "".join(f"<td>{c}</td>" for c in ("Goa", "Mapusa", "Onion", "10", "20", "30")) + "</tr>"
    pages = [(i, datetime(2025, 1, i), f"<table><tbody class='tbodya'><tr><td>State</td></tr>{row * i}</tbody></table>") for i in (1, 2)]
    spark.createDataFrame(pages, SCHEMAS["quote_pages"]).repartition(2).write.parquet(f"{arrivals}/quote_pages.parquet")
    events = [(i, datetime(2025, 1, 1), 7, "like", 1, None) for i in range(3)]
    spark.createDataFrame(events, SCHEMAS["site_events"]).repartition(2).write.parquet(f"{arrivals}/site_events.parquet")

    J.run_overview_refresh(spark, arrivals, f"{out}/overview")
    assert [tuple(r) for r in J.current_overview(spark, users, f"{out}/overview").collect()] == [(2, 0, 1, 1, 1)]
    J.run_like_counts(spark, arrivals, spark.createDataFrame([(1, 5)], "id long, likes long"), f"{out}/likes")
    assert [tuple(r) for r in J.current_like_counts(spark, f"{out}/likes").collect()] == [(1, 8)]


def test_overview_refresh_on_a_timer(spark, sf001):
    arrivals = tempfile.mkdtemp(prefix="overview-timer-")
    pq.write_table(pq.read_table(os.path.join(sf001, "quote_pages.parquet")),
                   os.path.join(arrivals, "quote_pages-000.parquet"))
    out = tempfile.mkdtemp(prefix="overview-timer-out-")
    query = J.run_overview_refresh(spark, arrivals, out, trigger={"processingTime": "1 second"}, wait=False)
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    got = J.current_overview(spark, read_table(spark, sf001, "users"), out).first()
    assert got.markets > 0


def test_likes_that_arrive_late_count_once(spark):
    # Made-up events: the second file brings lower, unseen ids, and repeats one delivery of the first.
    arrivals, out = tempfile.mkdtemp(prefix="late-"), tempfile.mkdtemp(prefix="late-out-")
    posts = spark.createDataFrame([(1, 5), (2, None)], "id long, likes long")

    def arrive(name, rows):
        frame = spark.createDataFrame([(i, datetime(2025, 1, 1), 7, a, p, None) for i, a, p in rows], SCHEMAS["site_events"])
        pq.write_table(frame.toArrow(), os.path.join(arrivals, f"site_events-{name}.parquet"))

    arrive("0", [(10, "like", 1), (11, "like", 1), (12, "like", 2)])
    J.run_like_counts(spark, arrivals, posts, out)
    arrive("1", [(3, "like", 1), (4, "like", 1), (11, "like", 1), (5, "unlike", 2)])
    J.run_like_counts(spark, arrivals, posts, out)
    J.run_like_counts(spark, arrivals, posts, out)
    assert {r.post_id: r.likes for r in J.current_like_counts(spark, out).collect()} == {1: 9, 2: 0}


def test_a_damaged_log_is_an_error(spark):
    out = tempfile.mkdtemp(prefix="damaged-")
    os.makedirs(os.path.join(out, "log"))
    with open(os.path.join(out, "log", "part-0.parquet"), "w") as file:
        file.write("not parquet")
    with pytest.raises(Exception, match="(?i)parquet"):
        J.current_like_counts(spark, out).collect()


def _new_posts(folder, name, seqs):
    table = {"seq": seqs, "user_id": [1] * len(seqs), "title": [f"Title {s}" for s in seqs], "content": ["Text"] * len(seqs),
             "category": [None] * len(seqs), "submitted_at": [datetime(2025, 1, 1, 0, s) for s in seqs]}
    types = {"category": pa.string(), "submitted_at": pa.timestamp("us")}
    pq.write_table(pa.table({c: pa.array(v, types.get(c)) for c, v in table.items()}), os.path.join(folder, name))


def test_late_submissions_replace_no_posts(spark, sf001):
    posts = read_table(spark, sf001, "posts").orderBy("id").limit(5)
    arrivals, out = tempfile.mkdtemp(prefix="late-posts-"), tempfile.mkdtemp(prefix="late-posts-out-")
    for name, seqs in (("new_posts-0.parquet", [10, 11]), ("new_posts-1.parquet", [6, 7]), ("new_posts-2.parquet", [3, 12])):
        _new_posts(arrivals, name, seqs)
        J.run_new_posts(spark, arrivals, posts, out)  # each time as after a restart
    table = J.current_posts(spark, posts, out)
    old, new = table.join(posts.select("id"), "id", "left_semi"), table.join(posts.select("id"), "id", "left_anti")
    assert sorted(old.select("id", "title").collect()) == sorted(posts.select("id", "title").collect())
    rows = new.orderBy("id").collect()
    assert [r.title for r in rows] == [f"Title {s}" for s in (10, 11, 6, 7, 3, 12)]
    assert rows[0].id > posts.agg({"id": "max"}).first()[0]


def _price_page(rows):
    cells = "".join(f"<tr>{''.join(f'<td>{c}</td>' for c in row)}</tr>" for row in [("State", "Market", "Commodity", "Min", "Modal", "Max"), *rows])
    return f"<table><tbody class='tbodya'>{cells}</tbody></table>"


def test_latest_prices_whatever_the_order_of_pages(spark):
    # Made-up pages: page i quotes markets i to i + 2, some without a readable price, one market twice.
    rows = {i: [("GOA ", f"M{m}", "ONION", "1", "NA" if (i + m) % 4 == 0 else f"1,{i:02}{m:02}", "9") for m in (i, i + 1, i + 2, i)] for i in range(12)}
    expected = {}
    for i in range(12):
        for row in rows[i]:
            if row[4] != "NA":
                expected[f"{row[1]}, Goa"] = (float(row[4].replace(",", "")), i, datetime(2025, 1, 1 + i))
    results = []
    for order, size in ((list(range(12)), 12), ([7, 2, 11, 0, 5, 9, 1, 10, 3, 8, 6, 4], 2)):
        arrivals, out = tempfile.mkdtemp(prefix="latest-"), tempfile.mkdtemp(prefix="latest-out-")
        for at in range(0, 12, size):
            own = order[at : at + size]
            pq.write_table(pa.table({"snapshot_id": own, "fetched_at": pa.array([datetime(2025, 1, 1 + i) for i in own], pa.timestamp("us")),
                                     "html": [_price_page(rows[i]) for i in own]}), os.path.join(arrivals, f"quote_pages-{at:02}.parquet"))
            if at == 4:
                J.run_latest_prices(spark, arrivals, out, max_files=1)  # stopped here and resumed below
        J.run_latest_prices(spark, arrivals, out, max_files=2)
        results.append({r.market_label: (r.price, r.snapshot_id, r.fetched_at) for r in J.current_latest_prices(spark, out).collect()})
    assert results == [expected, expected]
