"""Queries over the community tables: users, posts, submissions and site events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mandiflow.operators import community as C
from mandiflow.operators import likes as LK
from mandiflow.operators import registrations as RG
from mandiflow.operators.accounts import merge_duplicate_accounts as _merge_duplicate_accounts
from mandiflow.operators.discussions import crop_discussions as _crop_discussions
from mandiflow.plans.sql_parts import CLEAN_HISTORY, plain_number_sql, strip_sql
from mandiflow.session import run_dir
from mandiflow.sources.sinks import persist_table, read_persisted
from mandiflow.sources.tables import declared_schema, read_table


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def posts_with_author(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every post with its author's name, Unknown when the account is gone."""
    return C.posts_with_author(_t(spark, tables_dir, "posts"), _t(spark, tables_dir, "users")).select(
        "id", "user_id", "author"
    )


POSTS_WITH_AUTHOR_SQL = """
SELECT p.id, p.user_id, CASE WHEN u.id IS NULL THEN 'Unknown' ELSE u.full_name END AS author
FROM posts p LEFT JOIN users u ON u.id = p.user_id
"""


def lookup_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sign-up form's email resolved to an existing account, empty when none."""
    keys = _t(spark, tables_dir, "registrations").select("seq", "email")
    return C.lookup_users(keys, _t(spark, tables_dir, "users")).select(
        "seq", "email", "user_id", "full_name", "user_type"
    )


LOOKUP_USERS_SQL = """
SELECT r.seq, r.email, u.id AS user_id, u.full_name, u.user_type
FROM registrations r LEFT JOIN users u ON u.email = r.email WHERE r.email IS NOT NULL
"""


def farmer_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of accounts of type farmer."""
    return C.farmer_count(_t(spark, tables_dir, "users"))


FARMER_COUNT_SQL = "SELECT count(*) FILTER (WHERE user_type = 'farmer') AS farmers FROM users"


def user_post_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts written by every user, 0 when none."""
    return C.user_post_count(_t(spark, tables_dir, "users"), _t(spark, tables_dir, "posts"))


USER_POST_COUNT_SQL = """
SELECT u.id AS user_id, count(p.id) AS posts_count FROM users u LEFT JOIN posts p ON p.user_id = u.id GROUP BY u.id
"""


def user_total_likes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likes received on every user's posts, 0 when none."""
    return C.user_total_likes(_t(spark, tables_dir, "users"), _t(spark, tables_dir, "posts"))


USER_TOTAL_LIKES_SQL = """
SELECT u.id AS user_id, CAST(coalesce(sum(p.likes), 0) AS BIGINT) AS total_likes
FROM users u LEFT JOIN posts p ON p.user_id = u.id GROUP BY u.id
"""


def recent_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten newest posts."""
    return C.recent_posts(_t(spark, tables_dir, "posts")).select("rank", "id", "user_id", "title", "created_at")


RECENT_POSTS_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY created_at DESC NULLS LAST, id DESC) AS INTEGER) AS rank,
         id, user_id, title, created_at FROM posts
) WHERE rank <= 10
"""


def recent_posts_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five newest posts of every user."""
    return C.recent_posts_per_user(_t(spark, tables_dir, "posts")).select("user_id", "rank", "id", "title", "created_at")


RECENT_POSTS_PER_USER_SQL = """
SELECT * FROM (
  SELECT user_id,
         CAST(row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC NULLS LAST, id DESC) AS INTEGER) AS rank,
         id, title, created_at FROM posts
) WHERE rank <= 5
"""


def post_excerpts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed and dashboard excerpts of every post."""
    return C.post_excerpts(_t(spark, tables_dir, "posts"))


POST_EXCERPTS_SQL = """
SELECT id,
       CASE WHEN length(content) > 100 THEN substring(content, 1, 100) || '...' ELSE content END AS excerpt_100,
       CASE WHEN length(content) > 80 THEN substring(content, 1, 80) || '...' ELSE content END AS excerpt_80
FROM posts
"""


def format_activity_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed, dashboard and profile date texts of every post."""
    return C.format_activity_dates(_t(spark, tables_dir, "posts"))


FORMAT_ACTIVITY_DATES_SQL = """
SELECT id, strftime(created_at, '%b %d, %Y at %I:%M %p') AS feed_text, strftime(created_at, '%b %Y') AS month_text,
       strftime(created_at, '%b %d, %Y') AS day_text, strftime(created_at, '%B %d, %Y') AS long_day_text,
       strftime(created_at, '%B %d, %Y at %I:%M %p') AS long_time_text
FROM posts
"""


def user_crop_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user's comma-packed crop list as one row per crop."""
    return C.user_crop_lists(_t(spark, tables_dir, "users"))


USER_CROP_LISTS_SQL = f"""
SELECT id AS user_id, CAST(pos AS INTEGER) AS pos, {strip_sql('crop')} AS crop
FROM (SELECT id, unnest(string_split(primary_crops, ',')) AS crop,
             unnest(generate_series(1, len(string_split(primary_crops, ',')))) AS pos
      FROM users WHERE primary_crops IS NOT NULL AND primary_crops <> '')
"""


def user_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Role label, farm location and farm size text of every user."""
    return C.user_profiles(_t(spark, tables_dir, "users"))


USER_PROFILES_SQL = """
SELECT id,
       CASE user_type WHEN 'farmer' THEN 'Farmer' WHEN 'ngo' THEN 'NGO / Policy Researcher' ELSE 'Trader / Buyer' END
         AS role_label,
       CASE WHEN user_type = 'farmer' AND state IS NOT NULL AND state <> ''
            THEN coalesce(nullif(district, ''), 'N/A') || ', ' || state END AS location,
       CASE WHEN user_type = 'farmer' AND farm_size IS NOT NULL AND farm_size <> 0
            THEN CAST(farm_size AS VARCHAR) || ' acres' END AS farm_size_text
FROM users
"""


def validate_posts_trimmed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The browser's stricter post check beside the server's."""
    return C.validate_posts_trimmed(_t(spark, tables_dir, "new_posts"))


VALIDATE_POSTS_TRIMMED_SQL = f"""
SELECT seq,
       coalesce(length({strip_sql('title')}) > 0 AND length({strip_sql('content')}) > 0, false) AS is_valid,
       coalesce(length(title) > 0 AND length(content) > 0, false) AS server_valid
FROM new_posts
"""


def overview_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The front page's farmers, markets, commodities and states on the newest snapshot."""
    return C.overview_stats(_t(spark, tables_dir, "users"), _t(spark, tables_dir, "live_quotes"))


OVERVIEW_STATS_SQL = """
SELECT (SELECT count(*) FILTER (WHERE user_type = 'farmer') FROM users) AS farmers,
       count(DISTINCT market) AS markets, count(DISTINCT commodity) AS commodities, count(DISTINCT state) AS states,
       false AS is_placeholder
FROM live_quotes WHERE snapshot_id = (SELECT max(snapshot_id) FROM live_quotes)
"""


def community_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten newest posts ready for the feed: author, excerpt and date text."""
    return C.community_feed(_t(spark, tables_dir, "posts"), _t(spark, tables_dir, "users"))


COMMUNITY_FEED_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY p.created_at DESC NULLS LAST, p.id DESC) AS INTEGER) AS rank,
         p.id, p.title, p.content,
         CASE WHEN length(p.content) > 100 THEN substring(p.content, 1, 100) || '...' ELSE p.content END AS excerpt,
         p.category, p.likes, CASE WHEN u.id IS NULL THEN 'Unknown' ELSE u.full_name END AS author,
         strftime(p.created_at, '%b %d, %Y at %I:%M %p') AS created_text, p.user_id
  FROM posts p LEFT JOIN users u ON u.id = p.user_id
) WHERE rank <= 10
"""


def user_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user's activity summary: posts, likes received and five newest posts."""
    return C.user_dashboard(_t(spark, tables_dir, "users"), _t(spark, tables_dir, "posts"))


USER_DASHBOARD_SQL = """
WITH agg AS (SELECT user_id, count(*) AS n, coalesce(sum(likes), 0) AS l FROM posts GROUP BY user_id),
r AS (
  SELECT user_id, id, title, strftime(created_at, '%b %d, %Y') AS created_text,
         row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC NULLS LAST, id DESC) AS rk
  FROM posts
),
rl AS (
  SELECT user_id, list({'id': id, 'title': title, 'created_text': created_text} ORDER BY rk) AS recent_posts
  FROM r WHERE rk <= 5 GROUP BY user_id
)
SELECT u.id AS user_id, u.user_type, strftime(u.created_at, '%b %Y') AS member_since,
       coalesce(agg.n, 0) AS posts_count, CAST(coalesce(agg.l, 0) AS BIGINT) AS total_likes,
       coalesce(rl.recent_posts, []) AS recent_posts
FROM users u LEFT JOIN agg ON agg.user_id = u.id LEFT JOIN rl ON rl.user_id = u.id
"""


def apply_like_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay like events, write the updated posts table, and return the per-post result."""
    posts = _t(spark, tables_dir, "posts")
    applied = LK.apply_like_events(posts, _t(spark, tables_dir, "site_events"))
    out = run_dir(spark, "apply_like_events")
    applied.write.parquet(f"{out}/likes")
    stored = spark.read.parquet(f"{out}/likes")
    LK.updated_posts(posts, stored).write.parquet(f"{out}/posts")
    return stored


# Closed form of the ordered replay: with running sum S and start L0, the count after
# an event is S + max(L0, -min(0, min S so far)).
_REPLAYED = """
ev AS (
  SELECT DISTINCT ON (event_id) event_id, ts, post_id, action FROM site_events WHERE action IN ('like', 'unlike')
),
e AS (
  SELECT ev.*, CASE WHEN action = 'like' THEN 1 ELSE -1 END AS d, coalesce(p.likes, 0) AS l0, p.updated_at AS stored
  FROM ev JOIN posts p ON p.id = ev.post_id
),
w AS (
  SELECT *, sum(d) OVER (PARTITION BY post_id ORDER BY {order} ROWS UNBOUNDED PRECEDING) AS s,
         least(0, coalesce(min(s0) OVER (PARTITION BY post_id ORDER BY {order}
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) AS m_prev
  FROM (SELECT *, sum(d) OVER (PARTITION BY post_id ORDER BY {order} ROWS UNBOUNDED PRECEDING) AS s0 FROM e)
),
x AS (
  SELECT *, s - d + greatest(l0, -m_prev) AS before, least(0, min(s) OVER (PARTITION BY post_id)) AS m_all,
         last_value(s) OVER (PARTITION BY post_id ORDER BY {order}
                             ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS s_last
  FROM w
)"""

APPLY_LIKE_EVENTS_SQL = f"""
WITH {_REPLAYED.format(order="ts, event_id")}
SELECT post_id, CAST(max(s_last + greatest(l0, -m_all)) AS BIGINT) AS likes,
       coalesce(max(ts) FILTER (WHERE d > 0 OR before > 0), max(stored)) AS updated_at
FROM x GROUP BY post_id
"""


def update_last_login(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the users table with refreshed last logins and return (id, last_login)."""
    users = LK.update_last_login(_t(spark, tables_dir, "users"), _t(spark, tables_dir, "site_events"))
    out = run_dir(spark, "update_last_login")
    users.write.parquet(out)
    return spark.read.parquet(out).select("id", "last_login")


UPDATE_LAST_LOGIN_SQL = """
WITH l AS (SELECT user_id, max(ts) AS t FROM site_events WHERE action = 'login' AND success GROUP BY user_id)
SELECT u.id, CASE WHEN u.last_login IS NULL THEN l.t WHEN l.t IS NULL THEN u.last_login
                  ELSE greatest(u.last_login, l.t) END AS last_login
FROM users u LEFT JOIN l ON l.user_id = u.id
"""


def post_engagement_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts, authors, likes and the most-liked post per category after replaying like events."""
    posts = _t(spark, tables_dir, "posts")
    applied = LK.apply_like_events(posts, _t(spark, tables_dir, "site_events"))
    return C.post_engagement_by_category(LK.updated_posts(posts, applied))


POST_ENGAGEMENT_BY_CATEGORY_SQL = f"""
WITH {_REPLAYED.format(order="ts, event_id")},
fin AS (SELECT post_id, max(s_last + greatest(l0, -m_all)) AS likes FROM x GROUP BY post_id),
pn AS (SELECT p.id, p.user_id, p.category, coalesce(fin.likes, p.likes, 0) AS likes
       FROM posts p LEFT JOIN fin ON fin.post_id = p.id)
SELECT category, count(*) AS posts, count(DISTINCT user_id) AS authors, CAST(sum(likes) AS BIGINT) AS likes,
       arg_max(id, (likes, id)) AS top_post_id
FROM pn GROUP BY category
"""


def admit_registrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check the sign-up batch, write the new users table and the refused forms, return the decisions."""
    users = _t(spark, tables_dir, "users")
    decisions = RG.admit_registrations(users, _t(spark, tables_dir, "registrations"))
    out = run_dir(spark, "admit_registrations")
    decisions.write.parquet(f"{out}/decisions")
    stored = spark.read.parquet(f"{out}/decisions")
    RG.admitted_users(users, stored).write.parquet(f"{out}/users")
    stored.where(~F.col("admitted")).select("seq", "email", "phone", "reason").write.parquet(f"{out}/rejected")
    return stored.select("seq", "admitted", "new_id", "email", "phone", "farm_size")


def append_new_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check the submitted posts, write the new posts table, return the decisions."""
    posts = _t(spark, tables_dir, "posts")
    decisions = RG.append_new_posts(posts, _t(spark, tables_dir, "new_posts"))
    out = run_dir(spark, "append_new_posts")
    decisions.write.parquet(f"{out}/decisions")
    stored = spark.read.parquet(f"{out}/decisions")
    RG.appended_posts(posts, stored).write.parquet(f"{out}/posts")
    return stored.select("seq", "accepted", "reason", "new_id")


def cascade_delete_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete every inactive user with their posts; write both tables and return the remaining posts."""
    users = _t(spark, tables_dir, "users")
    ids = users.where(F.col("is_active") == F.lit(False)).select("id")
    remaining_users, remaining_posts = RG.cascade_delete_users(users, _t(spark, tables_dir, "posts"), ids)
    out = run_dir(spark, "cascade_delete_users")
    remaining_users.write.parquet(f"{out}/users")
    remaining_posts.write.parquet(f"{out}/posts")
    return spark.read.parquet(f"{out}/posts").select("id", "user_id", "title", "likes")


CASCADE_DELETE_USERS_SQL = """
SELECT id, user_id, title, likes FROM posts
WHERE user_id NOT IN (SELECT id FROM users WHERE is_active = false)
"""


def persist_community_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store users and posts under their declared schemas, check the posts read back, and return users as read back."""
    out = run_dir(spark, "community_tables")
    for name in ("users", "posts"):
        persist_table(_t(spark, tables_dir, name), declared_schema(name), f"{out}/{name}")
    posts = read_persisted(spark, declared_schema("posts"), f"{out}/posts")
    if not posts.exceptAll(_t(spark, tables_dir, "posts").select(*posts.columns)).isEmpty():
        raise RuntimeError(f"posts in {out} differ from the table they were written from")
    return read_persisted(spark, declared_schema("users"), f"{out}/users").select(
        "id", "full_name", "email", "phone", "user_type", "state", "district", "farm_size", "primary_crops",
        "created_at", "last_login", "is_active",
    )


PERSIST_COMMUNITY_TABLES_SQL = """
SELECT id, full_name, email, phone, user_type, state, district, farm_size, primary_crops, created_at, last_login,
       is_active
FROM users
"""


APPEND_NEW_POSTS_SQL = """
SELECT seq, ok AS accepted,
       CASE WHEN coalesce(length(title), 0) = 0 THEN 'missing_title'
            WHEN coalesce(length(content), 0) = 0 THEN 'missing_content' END AS reason,
       CASE WHEN ok THEN (SELECT max(id) FROM posts) + seq - (SELECT min(seq) FROM new_posts) + 1 END AS new_id
FROM (SELECT *, coalesce(length(title) > 0 AND length(content) > 0, false) AS ok FROM new_posts)
"""


# Sign-up admission walked form by form in submission order: a form is admitted when it
# is eligible and neither its email nor its phone was admitted before.
ADMIT_REGISTRATIONS_SQL = f"""
WITH RECURSIVE
forms AS (
  SELECT r.*, {plain_number_sql('r.farm_size')} AS fs,
         full_name IS NOT NULL AND email IS NOT NULL AND phone IS NOT NULL AND user_type IS NOT NULL
         AND (farm_size IS NULL OR {strip_sql('farm_size')} = '' OR {plain_number_sql('farm_size')} IS NOT NULL)
         AND email NOT IN (SELECT email FROM users) AND phone NOT IN (SELECT phone FROM users) AS eligible,
         row_number() OVER (ORDER BY seq) AS rn
  FROM registrations r
),
walk(rn, emails, phones, seq, admitted) AS (
  SELECT 0, CAST([] AS VARCHAR[]), CAST([] AS VARCHAR[]), CAST(NULL AS BIGINT), false
  UNION ALL
  SELECT f.rn,
         CASE WHEN f.eligible AND NOT list_contains(w.emails, f.email) AND NOT list_contains(w.phones, f.phone)
              THEN list_append(w.emails, f.email) ELSE w.emails END,
         CASE WHEN f.eligible AND NOT list_contains(w.emails, f.email) AND NOT list_contains(w.phones, f.phone)
              THEN list_append(w.phones, f.phone) ELSE w.phones END,
         f.seq,
         f.eligible AND NOT list_contains(w.emails, f.email) AND NOT list_contains(w.phones, f.phone)
  FROM walk w JOIN forms f ON f.rn = w.rn + 1
)
SELECT f.seq, w.admitted, CASE WHEN w.admitted THEN (SELECT max(id) FROM users) + f.seq - (SELECT min(seq) FROM registrations) + 1 END AS new_id,
       f.email, f.phone, CASE WHEN w.admitted THEN f.fs END AS farm_size
FROM forms f JOIN walk w ON w.seq = f.seq
"""


def merge_duplicate_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge accounts of the same person, store the new users and posts tables, and summarise every person."""
    out = run_dir(spark, "merged_accounts")
    users, posts = _merge_duplicate_accounts(_t(spark, tables_dir, "users"), _t(spark, tables_dir, "posts"))
    forms = {"users": declared_schema("users").add("accounts", "long"), "posts": declared_schema("posts")}
    persist_table(users, forms["users"], f"{out}/users")
    persist_table(posts, forms["posts"], f"{out}/posts")
    written = read_persisted(spark, forms["posts"], f"{out}/posts").groupBy(F.col("user_id").alias("id")).agg(F.count("*").alias("posts"))
    return read_persisted(spark, forms["users"], f"{out}/users").join(written, "id", "left").select(
        "id", "accounts", "created_at", "last_login", F.coalesce("posts", F.lit(0)).alias("posts"))


MERGE_DUPLICATE_ACCOUNTS_SQL = f"""
WITH RECURSIVE contacts AS (
  SELECT id, 'e' || lower({strip_sql("email")}) AS contact FROM users WHERE {strip_sql("email")} <> ''
  UNION ALL
  SELECT id, 'p' || regexp_replace(phone, '[^0-9]', '', 'g') FROM users WHERE regexp_replace(phone, '[^0-9]', '', 'g') <> ''
),
links AS (SELECT DISTINCT a.id, b.id AS other FROM contacts a JOIN contacts b USING (contact)),
reached AS (SELECT id, id AS other FROM users UNION SELECT r.id, l.other FROM reached r JOIN links l ON l.id = r.other),
owners AS (SELECT id, min(other) AS person FROM reached GROUP BY id),
written AS (SELECT user_id, count(*) AS n FROM posts GROUP BY user_id)
SELECT person AS id, count(*) AS accounts, min(created_at) AS created_at, max(last_login) AS last_login,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS posts
FROM owners JOIN users USING (id) LEFT JOIN written ON user_id = id GROUP BY person
"""


def crop_discussions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts sorted into threads by the crops they mention and the state of their author, newest first."""
    return _crop_discussions(*(_t(spark, tables_dir, t) for t in ("posts", "users", "commodity_aliases", "price_history")))


def _plain_text_sql(x: str) -> str:
    return f"regexp_replace(lower({x}), '\\s+', ' ', 'g')"


CROP_DISCUSSIONS_SQL = f"""
WITH {CLEAN_HISTORY.strip()},
known AS (
  SELECT commodity_key AS name, commodity_key FROM hist
  UNION SELECT live_name, lower({strip_sql("canonical")}) FROM commodity_aliases
  UNION SELECT canonical, lower({strip_sql("canonical")}) FROM commodity_aliases
),
names AS (SELECT DISTINCT {_plain_text_sql(strip_sql("name"))} AS name, commodity_key FROM known WHERE {strip_sql("name")} <> '' AND commodity_key <> ''),
texts AS (SELECT id, {_plain_text_sql("title")} AS text FROM posts UNION ALL SELECT id, {_plain_text_sql("content")} FROM posts),
near AS (SELECT id, text, name, commodity_key FROM texts JOIN names ON contains(text, name)),
found AS (
  SELECT DISTINCT id AS post_id, commodity_key FROM near
  WHERE regexp_matches(text, '(^|[^\\pL\\p{{Nd}}\\pM])' || regexp_escape(name) || '($|[^\\pL\\p{{Nd}}\\pM])')
)
SELECT commodity_key, nullif(lower({strip_sql("u.state")}), '') AS state_key,
       row_number() OVER (PARTITION BY commodity_key, nullif(lower({strip_sql("u.state")}), '') ORDER BY p.created_at DESC NULLS LAST, post_id DESC) AS position,
       post_id
FROM found JOIN posts p ON p.id = post_id LEFT JOIN users u ON u.id = p.user_id
"""
