"""Like counters replayed from events, and last logins.

A like adds one; an unlike subtracts one only when the count is above zero.
The result depends on event order (unlike-then-like from 0 gives 1, like-then-
unlike gives 0), so it cannot be a plain sum. Each event is the function
``x -> max(x + a, b)`` (like: a=1, b=1; unlike: a=-1, b=0 for x >= 0), and
such functions compose associatively:

    max(max(x + a1, b1) + a2, b2) = max(x + (a1 + a2), max(b1 + a2, b2))

so a run of events collapses to one pair ``(a, b)``, computed from its
running sum ``S`` as ``a = S_n`` and ``b = S_n - min(0, min S)``.

That lets one hot post be split into bounded chunks. Events are
range-partitioned on (post, time, event id); a range partition holds one
contiguous slice of a post's ordered events, so the partition index is a
chunk number that follows event order. Chunks are summarised in parallel,
then combined per post with a window over at most one row per partition.
No task ever holds all events of a post.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mandiflow.session import checkpointed

LIKE_ACTIONS = ("like", "unlike")


def like_events(site_events: DataFrame, posts: DataFrame) -> DataFrame:
    """Like and unlike requests (exact action text), re-deliveries dropped, on existing posts only."""
    ev = (
        site_events.where(F.col("action").isin(*LIKE_ACTIONS))
        .select("event_id", "ts", "post_id", "action")
        .dropDuplicates(["event_id"])
    )
    ev = ev.join(posts.select(F.col("id").alias("post_id")), "post_id", "left_semi")
    return ev.withColumn("delta", F.when(F.col("action") == "like", F.lit(1)).otherwise(F.lit(-1)))


ROWS_PER_CHUNK = 2_000_000


def chunk_count(events: DataFrame, rows_per_chunk: int = ROWS_PER_CHUNK) -> int:
    """Range partitions for the replay: the session default, or more when the events need them.

    AQE can merge small range partitions but never splits large ones, so the
    count grows with the data to keep every chunk near ``rows_per_chunk``.
    """
    default = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(default, -(-events.count() // rows_per_chunk))


def _chunked(events: DataFrame, order: list[str], partitions: int | None) -> DataFrame:
    """Per event: its chunk, and the running sum and running minimum before it within the chunk."""
    n = partitions or chunk_count(events)
    ranged = events.repartitionByRange(n, "post_id", *order).withColumn("chunk", F.spark_partition_id())
    w = Window.partitionBy("post_id", "chunk").orderBy(*order)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    s = F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return ranged.select(
        "post_id", "chunk", *order, "delta",
        (s - F.col("delta")).alias("s_prev"),
        F.least(F.lit(0), F.coalesce(F.min(s).over(before), F.lit(0))).alias("m_prev"),
        s.alias("s"),
    )


def replay_likes(
    events: DataFrame, start: DataFrame, order: list[str], partitions: int | None = None
) -> DataFrame:
    """Final count and time of the last change per post, replaying ``events`` in ``order``.

    ``events``: post_id, delta (+1 like, -1 unlike), and the ``order`` columns.
    ``start``: post_id, likes0 (count before the first event, NULL as 0).
    Returns post_id, likes, last_change (NULL when no event changed the count).
    """
    per_event = checkpointed(_chunked(events, order, partitions))

    chunks = per_event.groupBy("post_id", "chunk").agg(
        F.sum("delta").alias("a"), F.least(F.lit(0), F.min("s")).alias("m")
    )
    chunks = chunks.withColumn("b", F.col("a") - F.col("m"))
    starts = start.select("post_id", F.coalesce(F.col("likes0"), F.lit(0)).cast("long").alias("l0"))
    w = Window.partitionBy("post_id").orderBy("chunk")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # After chunk i: A_i + max(L0, max_{j<=i}(b_j - A_j)), A_i the running sum of a.
    composed = (
        chunks.join(starts, "post_id", "left")
        .withColumn("l0", F.coalesce(F.col("l0"), F.lit(0)))
        .withColumn("A", F.sum("a").over(upto))
        .withColumn("after", F.col("A") + F.greatest(F.col("l0"), F.max(F.col("b") - F.col("A")).over(upto)))
        .withColumn("x_in", F.coalesce(F.lag("after").over(w), F.col("l0")))
    )
    inputs = composed.select("post_id", "chunk", "x_in")
    finals = composed.groupBy("post_id").agg(F.max_by("after", "chunk").alias("likes"))

    # Count just before each event: max(x_in + S_prev, S_prev - M_prev). A like always
    # changes the count; an unlike only when that count is above zero.
    before = F.greatest(F.col("x_in") + F.col("s_prev"), F.col("s_prev") - F.col("m_prev"))
    changed = (F.col("delta") > 0) | (before > 0)
    last = (
        per_event.join(inputs, ["post_id", "chunk"])
        .where(changed)
        .groupBy("post_id")
        .agg(F.max_by(F.col(order[0]), F.struct(*order)).alias("last_change"))
    )
    return finals.join(last, "post_id", "left").select("post_id", F.col("likes").cast("long").alias("likes"),
                                                       "last_change")


def apply_like_events(posts: DataFrame, site_events: DataFrame, partitions: int | None = None) -> DataFrame:
    """Replay likes and unlikes in (ts, event_id) order onto each post's stored count.

    One row per post with at least one event: final likes, and ``updated_at``
    = the time of the last event that changed the count, or the post's stored
    ``updated_at`` when none did.
    """
    # Counted, sampled for the range bounds and shuffled: stored once so the
    # de-duplication and the post check run a single time.
    events = checkpointed(like_events(site_events, posts))
    start = posts.select(F.col("id").alias("post_id"), F.col("likes").alias("likes0"))
    replayed = replay_likes(events, start, ["ts", "event_id"], partitions)
    stored = posts.select(F.col("id").alias("post_id"), F.col("updated_at").alias("_stored"))
    return replayed.join(stored, "post_id").select(
        "post_id", "likes", F.coalesce(F.col("last_change"), F.col("_stored")).alias("updated_at")
    )


def updated_posts(posts: DataFrame, applied: DataFrame) -> DataFrame:
    """The posts table with replayed likes and ``updated_at``; other posts unchanged."""
    a = applied.select(F.col("post_id").alias("id"), F.col("likes").alias("_likes"), F.col("updated_at").alias("_upd"))
    return posts.join(a, "id", "left").select(
        *[
            F.when(F.col("_likes").isNotNull(), F.col("_likes")).otherwise(F.col("likes")).alias("likes")
            if c == "likes"
            else F.when(F.col("_likes").isNotNull(), F.col("_upd")).otherwise(F.col("updated_at")).alias("updated_at")
            if c == "updated_at"
            else F.col(c)
            for c in posts.columns
        ]
    )


def successful_logins(site_events: DataFrame) -> DataFrame:
    """Latest successful login time per user id (action exactly ``login``, success true)."""
    logins = site_events.where((F.col("action") == "login") & F.col("success") & F.col("user_id").isNotNull())
    return logins.groupBy("user_id").agg(F.max("ts").alias("login_ts"))


def update_last_login(users: DataFrame, site_events: DataFrame) -> DataFrame:
    """The users table with ``last_login`` set to the later of the stored value and the newest login.

    Only the maximum matters, so repeated and late events need no special
    care, and the per-user maximum is a partial aggregate.
    """
    latest = successful_logins(site_events).withColumnRenamed("user_id", "id")
    joined = users.join(latest, "id", "left")
    last = F.greatest(F.col("last_login"), F.col("login_ts"))
    return joined.select(*[last.alias("last_login") if c == "last_login" else F.col(c) for c in users.columns])
