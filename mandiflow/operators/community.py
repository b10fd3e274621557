"""Community tables: authors, counts, recent posts, display texts and summaries.

Per-user work aggregates posts first (map-side partial aggregation absorbs
the few accounts that write a large share of posts) and then joins the
small per-user result to ``users``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mandiflow.functions import clock_text, day_text, excerpt, strip
from mandiflow.operators.quotes import newest_snapshot

FEED_K = 10
DASHBOARD_K = 5
FEED_EXCERPT = 100
DASHBOARD_EXCERPT = 80

# Display formats: feed, dashboard month and day, profile day and time (English names).
MONTH_DATE = "MMM yyyy"
DAY_DATE = "MMM dd, yyyy"
LONG_DAY_DATE = "MMMM dd, yyyy"


def posts_with_author(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Every post with its author's full name, ``Unknown`` when the author no longer exists."""
    authors = users.select(F.col("id").alias("user_id"), F.col("full_name").alias("_name"), F.lit(True).alias("_found"))
    return posts.join(authors, "user_id", "left").withColumn(
        "author", F.when(F.col("_found").isNull(), F.lit("Unknown")).otherwise(F.col("_name"))
    ).drop("_name", "_found")


def lookup_users(keys: DataFrame, users: DataFrame, by: str = "email") -> DataFrame:
    """Resolve a table of keys to user records by exact equality; a miss gives NULL fields.

    The users table is first narrowed to the requested keys with a semi-join
    against the (broadcast, once proven small) key set, so a small lookup
    does not shuffle every user.
    """
    from mandiflow.operators.joins import bounded_broadcast

    keys = keys.where(F.col(by).isNotNull())
    wanted = bounded_broadcast(keys.select(by).distinct(), bound_by=keys)
    u = users.join(wanted, by, "left_semi").select(F.col(by), F.col("id").alias("user_id"), "full_name", "user_type")
    return keys.join(u, by, "left")


def farmer_count(users: DataFrame) -> DataFrame:
    """Users whose type is exactly ``farmer``; no placeholder when there are none."""
    return users.agg(F.count_if(F.col("user_type") == "farmer").alias("farmers"))


def _per_user(posts: DataFrame) -> DataFrame:
    return posts.groupBy("user_id").agg(
        F.count("*").alias("posts_count"), F.coalesce(F.sum("likes"), F.lit(0)).alias("total_likes")
    )


def user_post_count(users: DataFrame, posts: DataFrame) -> DataFrame:
    """Posts written by every user, 0 for users without posts."""
    counts = _per_user(posts)
    return users.select(F.col("id").alias("user_id")).join(counts, "user_id", "left").select(
        "user_id", F.coalesce(F.col("posts_count"), F.lit(0)).cast("long").alias("posts_count")
    )


def user_total_likes(users: DataFrame, posts: DataFrame) -> DataFrame:
    """Likes received on every user's posts, 0 when none."""
    counts = _per_user(posts)
    return users.select(F.col("id").alias("user_id")).join(counts, "user_id", "left").select(
        "user_id", F.coalesce(F.col("total_likes"), F.lit(0)).cast("long").alias("total_likes")
    )


def _newest_first():
    return [F.col("created_at").desc_nulls_last(), F.col("id").desc()]


def recent_posts(posts: DataFrame, k: int = FEED_K) -> DataFrame:
    """The ``k`` newest posts overall, ties by higher id.

    ``orderBy(...).limit(k)`` runs as a per-partition top-k merged once, so
    only ``k`` rows per partition reach the final step.
    """
    top = posts.orderBy(*_newest_first()).limit(k)
    w = Window.orderBy(*_newest_first())
    return top.withColumn("rank", F.row_number().over(w))


def recent_posts_per_user(posts: DataFrame, k: int = DASHBOARD_K) -> DataFrame:
    """The ``k`` newest posts of every user id (known or not), ranked from 1."""
    w = Window.partitionBy("user_id").orderBy(*_newest_first())
    return posts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def post_excerpts(posts: DataFrame) -> DataFrame:
    """Feed (100 characters) and dashboard (80 characters) excerpts of every post."""
    return posts.select(
        "id",
        excerpt(F.col("content"), FEED_EXCERPT).alias("excerpt_100"),
        excerpt(F.col("content"), DASHBOARD_EXCERPT).alias("excerpt_80"),
    )


def _at(moment: Column, day: str) -> Column:
    return F.concat(day_text(moment, day), F.lit(" at "), clock_text(moment))


def format_activity_dates(df: DataFrame, col: str = "created_at") -> DataFrame:
    """Add the feed, dashboard and profile display texts of a timestamp column."""
    c = F.col(col)
    return df.select(
        "id",
        _at(c, DAY_DATE).alias("feed_text"),
        day_text(c, MONTH_DATE).alias("month_text"),
        day_text(c, DAY_DATE).alias("day_text"),
        day_text(c, LONG_DAY_DATE).alias("long_day_text"),
        _at(c, LONG_DAY_DATE).alias("long_time_text"),
    )


def user_crop_lists(users: DataFrame) -> DataFrame:
    """One row per listed crop: split on every comma, each item stripped, repeats and empties kept."""
    crops = F.transform(F.split(F.col("primary_crops"), ","), lambda c: strip(c))
    listed = users.where(F.col("primary_crops").isNotNull() & (F.col("primary_crops") != ""))
    return listed.select(F.col("id").alias("user_id"), F.posexplode(crops).alias("pos0", "crop")).select(
        "user_id", (F.col("pos0") + 1).alias("pos"), "crop"
    )


def pack_crops(crops) -> F.Column:
    """The inverse of ``user_crop_lists``: a crop array packed into one comma-joined text."""
    return F.array_join(crops, ",")


def user_profiles(users: DataFrame) -> DataFrame:
    """Role label, farm location and farm size text of every user (location and size for farmers only)."""
    farmer = F.col("user_type") == "farmer"
    role = (
        F.when(farmer, F.lit("Farmer"))
        .when(F.col("user_type") == "ngo", F.lit("NGO / Policy Researcher"))
        .otherwise(F.lit("Trader / Buyer"))
    )
    has_state = F.col("state").isNotNull() & (F.col("state") != "")
    location = F.when(
        farmer & has_state,
        F.concat(F.coalesce(F.nullif(F.col("district"), F.lit("")), F.lit("N/A")), F.lit(", "), F.col("state")),
    )
    acres = F.col("farm_size").cast("string")
    plain = F.abs("farm_size").between(1e-4, 1e16) & (F.abs("farm_size") != 1e16)
    # Spark writes large and small numbers with an exponent; its digits are right, only their form is not.
    digits, power = F.regexp_replace(F.regexp_replace(acres, r"(\.0)?E.*", ""), "[.-]", ""), F.regexp_extract(acres, r"E(-?\d+)$", 1).try_cast("int")
    sign = F.when(F.col("farm_size") < 0, "-").otherwise("")
    large = F.concat(F.rpad(F.substring(digits, F.lit(1), power + 1), power + 1, F.lit("0")), F.lit("."),
                     F.coalesce(F.nullif(F.substring(digits, power + 2, F.lit(40)), F.lit("")), F.lit("0")))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    exponent = F.concat(F.regexp_replace(acres, r"(\.0)?E.*", ""), F.when(power < 0, "e-").otherwise("e+"),
                        F.lpad(F.abs(power).cast("string"), F.greatest(F.lit(2), F.length(F.abs(power).cast("string"))), F.lit("0")))
    text = (F.when(power.isNull(), acres).when(~plain, exponent)
            .when(power > 0, F.concat(sign, large)).otherwise(F.concat(sign, small)))
    size = F.when(
        farmer & F.col("farm_size").isNotNull() & (F.col("farm_size") != 0),
        F.concat(text, F.lit(" acres")),
    )
    return users.select("id", role.alias("role_label"), location.alias("location"), size.alias("farm_size_text"))


def validate_posts(new_posts: DataFrame, trim: bool = False) -> DataFrame:
    """Add ``is_valid`` and ``reason``: title and content must be non-empty.

    The server accepts whitespace-only text; ``trim=True`` applies the
    stricter browser rule that strips surrounding whitespace first.
    """
    def filled(c):
        v = strip(F.col(c)) if trim else F.col(c)
        return F.coalesce(F.length(v) > 0, F.lit(False))

    reason = F.when(~filled("title"), F.lit("missing_title")).when(~filled("content"), F.lit("missing_content"))
    return new_posts.withColumn("reason", reason).withColumn("is_valid", F.col("reason").isNull())


def validate_posts_trimmed(new_posts: DataFrame) -> DataFrame:
    """Browser rule beside the server rule for every submission."""
    both = validate_posts(new_posts, trim=False).withColumnRenamed("is_valid", "server_valid")
    return validate_posts(both, trim=True).select("seq", "is_valid", "server_valid")


def community_feed(posts: DataFrame, users: DataFrame, k: int = FEED_K) -> DataFrame:
    """The ``k`` newest posts with author, excerpt and display date, ranked in feed order.

    The top-k runs first, and the users table is narrowed to its authors
    before the join, so neither table is shuffled.
    """
    top = recent_posts(posts, k)
    authors = users.join(F.broadcast(top.select(F.col("user_id").alias("id")).distinct()), "id", "left_semi")
    with_author = posts_with_author(top, F.broadcast(authors))
    return with_author.select(
        "rank", "id", "title", "content", excerpt(F.col("content"), FEED_EXCERPT).alias("excerpt"), "category",
        "likes", "author", _at(F.col("created_at"), DAY_DATE).alias("created_text"), "user_id",
    )


def user_dashboard(users: DataFrame, posts: DataFrame, k: int = DASHBOARD_K) -> DataFrame:
    """Post count, likes received and the ``k`` newest posts of every user.

    Counts are a partial aggregate; the newest posts come from a per-user
    top-k (``WindowGroupLimit``), so at most ``k`` rows per user are gathered
    into each array.
    """
    counts = _per_user(posts)
    recent = (
        recent_posts_per_user(posts, k)
        .groupBy("user_id")
        .agg(
            F.array_sort(
                F.collect_list(F.struct("rank", "id", "title", day_text(F.col("created_at"), DAY_DATE).alias("created_text")))
            ).alias("_r")
        )
        .select("user_id", F.transform("_r", lambda r: F.struct(r["id"].alias("id"), r["title"].alias("title"),
                                                                 r["created_text"].alias("created_text"))).alias("recent_posts"))
    )
    base = users.select(
        F.col("id").alias("user_id"), "user_type", day_text(F.col("created_at"), MONTH_DATE).alias("member_since")
    )
    out = base.join(counts, "user_id", "left").join(recent, "user_id", "left")
    return out.select(
        "user_id", "user_type", "member_since",
        F.coalesce(F.col("posts_count"), F.lit(0)).cast("long").alias("posts_count"),
        F.coalesce(F.col("total_likes"), F.lit(0)).cast("long").alias("total_likes"),
        F.coalesce(F.col("recent_posts"), F.array().cast(
            "array<struct<id:bigint,title:string,created_text:string>>")).alias("recent_posts"),
    )


def post_engagement_by_category(posts_now: DataFrame) -> DataFrame:
    """Posts, distinct authors, likes and the most-liked post (ties by higher id) per category."""
    likes = F.coalesce(F.col("likes"), F.lit(0))
    return posts_now.groupBy("category").agg(
        F.count("*").alias("posts"),
        F.count_distinct("user_id").alias("authors"),
        F.sum(likes).cast("long").alias("likes"),
        F.max_by("id", F.struct(likes, F.col("id"))).alias("top_post_id"),
    )


# Figures the front page showed instead of empty counts: markets, commodities, states, farmers.
PLACEHOLDER_COUNTS = {"markets": 500, "commodities": 50, "states": 20, "farmers": 10000}


def overview_stats(users: DataFrame, quotes: DataFrame, placeholders: bool = False) -> DataFrame:
    """Front-page counts: farmers, and markets, commodities and states on the newest snapshot.

    True counts by default. ``placeholders=True`` shows the page's stand-in
    figures instead of empty counts (no quotes: 500, 50, 20; no farmers:
    10,000) and sets ``is_placeholder`` when any was used.
    """
    board = newest_snapshot(quotes)
    coverage = board.agg(
        F.count_distinct("market").alias("markets"),
        F.count_distinct("commodity").alias("commodities"),
        F.count_distinct("state").alias("states"),
        F.count("*").alias("_rows"),
    )
    farmers = users.agg(F.count_if(F.col("user_type") == "farmer").alias("farmers"))
    out = coverage.select(farmers.scalar().alias("farmers"), "markets", "commodities", "states", "_rows")
    if not placeholders:
        return out.select("farmers", "markets", "commodities", "states", F.lit(False).alias("is_placeholder"))
    no_quotes = F.col("_rows") == 0
    no_farmers = F.col("farmers") == 0
    return out.select(
        F.when(no_farmers, F.lit(PLACEHOLDER_COUNTS["farmers"]).cast("long")).otherwise(F.col("farmers")).alias("farmers"),
        *[
            F.when(no_quotes, F.lit(PLACEHOLDER_COUNTS[c]).cast("long")).otherwise(F.col(c)).alias(c)
            for c in ("markets", "commodities", "states")
        ],
        (no_quotes | no_farmers).alias("is_placeholder"),
    )
