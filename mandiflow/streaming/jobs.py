"""The streaming jobs: like counters, last logins, page ingest, front-page counts, new posts."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mandiflow.operators import community as C
from mandiflow.operators import ingest as IG
from mandiflow.operators.likes import LIKE_ACTIONS, successful_logins
from mandiflow.operators.quotes import market_label
from mandiflow.session import checkpointed, ship_package
from mandiflow.sources import pages as PG
from mandiflow.sources.tables import SCHEMAS


def read_stream(spark: SparkSession, folder: str, table: str, max_files: int | None = None) -> DataFrame:
    """Stream the rows of ``table`` arriving in ``folder``, with the declared schema.

    They come as ``<table>*.parquet``, each a file or, as Spark writes tables, a folder of files.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{folder.rstrip('/')}/{table}*.parquet")


def _run(writer, trigger: dict, checkpoint: str, wait: bool = True):
    """Start a stream; with ``wait`` block until it ends (``availableNow`` ends once caught up).

    A ``processingTime`` trigger runs until stopped, so callers pass ``wait=False``
    and keep the returned query handle.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
    if wait:
        query.awaitTermination()
    return query


# --- like counters -----------------------------------------------------------

LIKE_LOG = "post_id long, likes long, batch_id long"
LIKE_SNAPSHOT = "post_id long, likes long, as_of long"
APPLIED = "event_id long, batch_id long"
COMPACT_EVERY = 50


def _stored(spark: SparkSession, schema: str, path: str) -> DataFrame:
    """The table in ``path``, empty when nothing has been written there yet; any other fault is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as fault:
        if fault.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _counts_as_of(spark: SparkSession, out: str, before: int = 2**62) -> DataFrame:
    """Likes per post after the batches earlier than ``before``: the last full snapshot and the log after it.

    A batch that is run again after a failure so starts from the same counts
    as the first time.
    """
    marks = _stored(spark, "as_of long", f"{out}/marks").where(F.col("as_of") < before)
    mark = marks.agg(F.max("as_of")).first()[0]
    log = _stored(spark, LIKE_LOG, f"{out}/log").where(F.col("batch_id") < before)
    if mark is not None:
        snapshot = _stored(spark, LIKE_SNAPSHOT, f"{out}/snapshots").where(F.col("as_of") == mark)
        log = log.where(F.col("batch_id") > mark).unionByName(snapshot.withColumnRenamed("as_of", "batch_id"))
    return log.groupBy("post_id").agg(F.max_by("likes", "batch_id").alias("likes"))


def run_like_counts(
    spark: SparkSession, folder: str, posts: DataFrame, out: str, trigger: dict | None = None,
    max_files: int | None = None, compact_every: int = COMPACT_EVERY, wait: bool = True,
):
    """Keep like counts current, one micro-batch at a time, with the skew-safe batch replay.

    Each batch: keep like/unlike events on existing posts, drop re-deliveries,
    start from the post's latest count (or its stored likes), replay in event
    id order with the chunked replay, and append the new counts to the log
    ``out``/log. A re-delivery is an event whose id is in ``out``/applied, the
    record of all applied events; only the part of it within the batch's range
    of ids is read. A new event counts however late it arrives. Every
    ``compact_every`` batches the counts are written as a snapshot and marked,
    so later batches read one snapshot and the log after it; nothing is
    deleted. A failed batch that is run again appends the same rows again,
    which readers ignore.
    """
    from mandiflow.operators.likes import replay_likes

    stored = posts.select(F.col("id").alias("post_id"), F.col("likes").alias("stored_likes"))
    events = read_stream(spark, folder, "site_events", max_files).where(F.col("action").isin(*LIKE_ACTIONS))

    def apply(batch: DataFrame, batch_id: int) -> None:
        ids = batch.agg(F.min("event_id"), F.max("event_id")).first()
        if ids[0] is None:
            return
        applied = _stored(spark, APPLIED, f"{out}/applied").where(
            (F.col("batch_id") < batch_id) & F.col("event_id").between(ids[0], ids[1]))
        # The batch's events feed several jobs below; stored once per batch.
        ev = checkpointed(
            batch.select("event_id", "post_id", F.when(F.col("action") == "like", 1).otherwise(-1).alias("delta"))
            .dropDuplicates(["event_id"])
            .join(stored.select("post_id"), "post_id", "left_semi")
            .join(applied.select("event_id"), "event_id", "left_anti")
        )
        touched = ev.select("post_id").distinct()
        previous = _counts_as_of(spark, out, before=batch_id).join(touched, "post_id", "left_semi")
        start = stored.join(touched, "post_id", "left_semi").join(previous, "post_id", "left").select(
            "post_id", F.coalesce(F.col("likes"), F.col("stored_likes")).alias("likes0")
        )
        number = F.lit(batch_id).cast("long").alias("batch_id")
        replay_likes(ev, start, ["event_id"]).select("post_id", "likes", number).write.mode("append").parquet(f"{out}/log")
        ev.select("event_id", number).sortWithinPartitions("event_id").write.mode("append").parquet(f"{out}/applied")
        if batch_id > 0 and batch_id % compact_every == 0:
            snapshot = _counts_as_of(spark, out, before=batch_id + 1)
            snapshot.withColumn("as_of", F.lit(batch_id).cast("long")).write.mode("append").partitionBy(
                "as_of"
            ).parquet(f"{out}/snapshots")
            spark.createDataFrame([(batch_id,)], "as_of long").write.mode("append").parquet(f"{out}/marks")

    writer = events.writeStream.foreachBatch(apply)
    return _run(writer, trigger or {"availableNow": True}, f"{out}/checkpoint", wait)


def current_like_counts(spark: SparkSession, out: str) -> DataFrame:
    """The current count per post kept by ``run_like_counts``."""
    return _counts_as_of(spark, out)


# --- last logins ---------------------------------------------------------------

def run_last_login(spark: SparkSession, folder: str, users: DataFrame, out: str, trigger: dict | None = None,
                   max_files: int | None = None, wait: bool = True):
    """Keep the users table in ``out``/users current with each user's newest successful login.

    The table starts as a copy of ``users``. Each batch appends the whole rows
    of the users it changes, and ``current_users`` takes the newest row of each.
    """
    logins = successful_logins(read_stream(spark, folder, "site_events", max_files))
    if _stored(spark, _versioned(users), f"{out}/users").isEmpty():
        users.withColumn("batch_id", F.lit(-1).cast("long")).write.mode("append").parquet(f"{out}/users")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        changed = users.join(batch.withColumnRenamed("user_id", "id"), "id")
        last = F.greatest(F.col("last_login"), F.col("login_ts"))
        changed.withColumn("last_login", last).select(*users.columns, F.lit(batch_id).cast("long").alias("batch_id")).write.mode(
            "append").parquet(f"{out}/users")

    writer = logins.writeStream.outputMode("update").foreachBatch(upsert)
    return _run(writer, trigger or {"availableNow": True}, f"{out}/checkpoint", wait)


def _versioned(table: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in table.schema) + ", batch_id long"


def current_users(spark: SparkSession, users: DataFrame, out: str) -> DataFrame:
    """The users table kept by ``run_last_login``, with the columns of ``users``."""
    rows = _stored(spark, _versioned(users), f"{out}/users")
    return rows.groupBy(F.col("id").alias("_id")).agg(F.max_by(F.struct(*users.columns), "batch_id").alias("r")).select("r.*")


# --- saved pages ---------------------------------------------------------------

def run_quote_ingest(spark: SparkSession, folder: str, out: str, trigger: dict | None = None,
                     max_files: int | None = None, wait: bool = True):
    """Append the quotes of arriving pages to ``out``/quotes and refused pages to ``out``/rejects.

    Each page is parsed once, into the records of ``out``/pages, an exactly-once
    file sink. Two more streams derive the tables from these records; with
    ``wait`` they run when the first has caught up, else all three keep running.
    """
    ship_package(spark)
    trig = trigger or {"availableNow": True}
    records = PG.extract_pages(read_stream(spark, folder, "quote_pages", max_files))
    first = _run(records.writeStream.format("parquet").option("path", f"{out}/pages"), trig, f"{out}/checkpoint_pages", wait=False)
    if wait:
        first.awaitTermination()
    else:
        spark.createDataFrame([], records.schema).write.mode("append").parquet(f"{out}/pages")
    parsed = spark.readStream.schema(records.schema).parquet(f"{out}/pages")
    queries = [first]
    for name, table in (("quotes", IG.shape_quote_rows(parsed)), ("rejects", IG.quote_page_rejects(parsed))):
        writer = table.writeStream.format("parquet").option("path", f"{out}/{name}")
        queries.append(_run(writer, trig, f"{out}/checkpoint_{name}", wait=False))
    if wait:
        for query in queries[1:]:
            query.awaitTermination()
    return tuple(queries)


# --- last known prices -----------------------------------------------------------

LATEST_PRICES = "commodity string, market_label string, price double, snapshot_id long, fetched_at timestamp_ntz, row_ord long"


def run_latest_prices(spark: SparkSession, folder: str, out: str, trigger: dict | None = None,
                      max_files: int | None = None, wait: bool = True):
    """Keep the newest known price of every commodity at every market in ``out``/prices, as pages arrive.

    The stream's state holds one row per commodity and market: the price with
    the largest snapshot, then the largest row. So a late page changes nothing
    that a newer page has told, and batches may be cut in any way. Each batch
    appends the rows it touched; one that is run again appends them again, and
    ``current_latest_prices`` takes the newest.
    """
    ship_package(spark)
    pages = read_stream(spark, folder, "quote_pages", max_files)
    quotes = IG.shape_quote_rows(PG.extract_pages(pages, dated=True)).where("price_ok")
    newest = _newest_prices(quotes.withColumn("market_label", market_label(F.col("market"), F.col("state"))))

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{out}/prices")

    return _run(newest.writeStream.outputMode("update").foreachBatch(store), trigger or {"availableNow": True}, f"{out}/checkpoint", wait)


def _newest_prices(prices: DataFrame) -> DataFrame:
    version = F.struct("snapshot_id", "row_ord")
    return (prices.groupBy("commodity", "market_label")
            .agg(F.max_by(F.struct("price", "snapshot_id", "fetched_at", "row_ord"), version).alias("r"))
            .select("commodity", "market_label", "r.*"))


def current_latest_prices(spark: SparkSession, out: str) -> DataFrame:
    """The table kept by ``run_latest_prices``."""
    return _newest_prices(_stored(spark, LATEST_PRICES, f"{out}/prices"))


# --- front-page counts -----------------------------------------------------------

OVERVIEW_SCHEMA = "snapshot_id long, markets long, commodities long, states long, batch_id long"


def run_overview_refresh(spark: SparkSession, folder: str, out: str, trigger: dict | None = None,
                         max_files: int | None = None, wait: bool = True):
    """Recompute the board counts from each batch's newest good page into ``out``/results.

    ``trigger`` is ``{"processingTime": "1 hour"}`` for the hourly refresh or
    ``{"availableNow": True}`` on demand. A page is good when it yields a
    quote; refused and empty pages add nothing, so the last good row stays.
    """
    ship_package(spark)
    pages = read_stream(spark, folder, "quote_pages", max_files)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        # counted for every snapshot of the batch in one pass; the newest is kept
        counts = IG.shape_quote_rows(PG.extract_pages(batch)).groupBy("snapshot_id").agg(
            F.count_distinct("market").alias("markets"),
            F.count_distinct("commodity").alias("commodities"),
            F.count_distinct("state").alias("states"),
        ).orderBy(F.desc("snapshot_id")).limit(1)
        counts.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(f"{out}/results")

    writer = pages.writeStream.foreachBatch(refresh)
    return _run(writer, trigger or {"availableNow": True}, f"{out}/checkpoint", wait)


def current_overview(spark: SparkSession, users: DataFrame, out: str) -> DataFrame:
    """The last good counts (largest snapshot among good pages) with the farmer count."""
    results = _stored(spark, OVERVIEW_SCHEMA, f"{out}/results")
    best = results.agg(F.max_by(F.struct("snapshot_id", "markets", "commodities", "states"), "snapshot_id").alias("r"))
    farmers = C.farmer_count(users)
    return best.select(
        F.col("r.snapshot_id").alias("snapshot_id"), farmers.scalar().alias("farmers"),
        F.col("r.markets").alias("markets"), F.col("r.commodities").alias("commodities"),
        F.col("r.states").alias("states"),
    ).where(F.col("snapshot_id").isNotNull())


# --- new posts -----------------------------------------------------------------

def run_new_posts(spark: SparkSession, folder: str, posts: DataFrame, out: str, trigger: dict | None = None,
                  max_files: int | None = None, wait: bool = True):
    """Check arriving submissions, log the decisions, and append accepted posts to the table in ``out``/posts.

    The table starts as a copy of ``posts``. Each batch gets the ids after the
    largest one given before, in the order of ``seq``, however late its
    submissions are. Where a batch starts is stored before its posts are, so a
    batch that is run again gives the same ids, and readers take each id once.
    """
    from mandiflow.operators.registrations import append_new_posts, appended_posts

    schema = "batch_id long, base_id long, first_seq long, last_id long"

    def decide(batch: DataFrame, batch_id: int) -> None:
        starts = _stored(spark, schema, f"{out}/starts")
        start = starts.where(F.col("batch_id") == batch_id).first()
        if start is None:
            first_seq, last_seq = batch.agg(F.min("seq"), F.max("seq")).first()
            if first_seq is None:
                return
            base = starts.agg(F.max("last_id")).first()[0]
            if base is None:
                posts.write.mode("append").parquet(f"{out}/posts")
                base = posts.agg(F.max("id")).first()[0] or 0
            start = (batch_id, base, first_seq, base + last_seq - first_seq + 1)
            spark.createDataFrame([start], schema).write.mode("append").parquet(f"{out}/starts")
        decisions = append_new_posts(posts, batch, base_id=start[1], first_seq=start[2])
        decisions.write.mode("append").parquet(f"{out}/decisions")
        appended_posts(posts.limit(0), decisions).write.mode("append").parquet(f"{out}/posts")

    writer = read_stream(spark, folder, "new_posts", max_files).writeStream.foreachBatch(decide)
    return _run(writer, trigger or {"availableNow": True}, f"{out}/checkpoint", wait)


DECISION_SCHEMA = (
    "seq long, accepted boolean, reason string, new_id long, user_id long, title string, content string, "
    "category string, submitted_at timestamp_ntz"
)


def streamed_decisions(spark: SparkSession, out: str) -> DataFrame:
    """The decisions logged by the submission stream."""
    return _stored(spark, DECISION_SCHEMA, f"{out}/decisions").dropDuplicates(["seq"])


def current_posts(spark: SparkSession, posts: DataFrame, out: str) -> DataFrame:
    """The posts table kept by ``run_new_posts``, with the columns of ``posts``."""
    return spark.read.schema(posts.schema).parquet(f"{out}/posts").dropDuplicates(["id"])
