"""Bulk loads into the community tables: sign-ups, new posts and deletions.

Plain Parquet has no ``MERGE``; each operator returns the new table (and a
per-form decision), which the caller writes to a new folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mandiflow.functions import PLAIN_NUMBER, plain_number, strip
from mandiflow.operators.community import pack_crops, validate_posts
from mandiflow.operators.joins import bounded_broadcast
from mandiflow.session import checkpointed, run_dir

REQUIRED_SIGNUP_FIELDS = ("full_name", "email", "phone", "user_type")


def _taken(users: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Values of ``key`` in the batch that some existing user already has."""
    wanted = bounded_broadcast(batch.select(key).where(F.col(key).isNotNull()).distinct(), bound_by=batch)
    return users.select(key).join(wanted, key, "left_semi").distinct()


def _eligible(users: DataFrame, registrations: DataFrame) -> DataFrame:
    """Forms with every required field, a readable farm size, and an email and phone nobody has yet."""
    r = registrations
    reason = F.lit(None).cast("string")
    checks = [(F.col(c).isNull(), f"missing_{c}") for c in REQUIRED_SIGNUP_FIELDS]
    fs = F.col("farm_size")
    checks.append((~(fs.isNull() | (strip(fs) == "") | strip(fs).rlike(PLAIN_NUMBER)), "bad_farm_size"))
    for cond, name in reversed(checks):
        reason = F.when(cond, F.lit(name)).otherwise(reason)
    r = r.withColumn("reason", reason)
    # The batch is small next to the users table: its keys are broadcast (once proven
    # small) and the users table is semi-joined against them without a shuffle, so
    # only the taken keys, at most one per form, meet the forms again.
    taken_email = _taken(users, registrations, "email").withColumn("_te", F.lit("email_taken"))
    taken_phone = _taken(users, registrations, "phone").withColumn("_tp", F.lit("phone_taken"))
    r = r.join(taken_email, "email", "left").join(taken_phone, "phone", "left")
    return r.withColumn("reason", F.coalesce("reason", "_te", "_tp")).drop("_te", "_tp")


def _admission_rounds(candidates: DataFrame) -> DataFrame:
    """Sequential admission over two unique keys, computed in rounds.

    In each round a candidate is admitted when it comes first (lowest
    ``seq``) among the remaining candidates for both its email and its phone;
    candidates sharing a key with a newly admitted row are then rejected. The
    smallest remaining ``seq`` is always admitted, so every round makes
    progress, and the result equals processing the forms one by one: a
    rejected form reserves nothing. Forms that share no key with another
    candidate are admitted without any round. Each round stores its decisions
    and what remains, so the plan stays the same however long a chain of
    conflicts is.
    """
    c = candidates.select("seq", "email", "phone")
    # Keys used once need no rounds. Counting per key is a partial aggregate, and a
    # key used once identifies its only form, so no join back to a hot key is needed.
    single_e = c.groupBy("email").agg(F.count("*").alias("n"), F.min("seq").alias("seq")).where("n = 1")
    single_p = c.groupBy("phone").agg(F.count("*").alias("n"), F.min("seq").alias("seq")).where("n = 1")
    free = single_e.select("seq").join(single_p.select("seq"), "seq").select("seq", F.lit(True).alias("admitted"))
    out, form = run_dir(c.sparkSession, "admission"), "seq long, email string, phone string, admitted boolean"
    decided, number = c.join(free, "seq", "left").select("seq", "email", "phone", "admitted"), 0
    while True:
        decided.write.parquet(f"{out}/round={number}")
        remaining = c.sparkSession.read.schema(form).parquet(f"{out}/round={number}").where("admitted is null").drop("admitted")
        if remaining.isEmpty():
            break
        first_e = remaining.groupBy("email").agg(F.min("seq").alias("seq")).select("seq")
        first_p = remaining.groupBy("phone").agg(F.min("seq").alias("seq")).select("seq")
        known = remaining.join(first_e.join(first_p, "seq").withColumn("_first", F.lit(True)), "seq", "left")
        taken = known.where("_first")
        clash_e = taken.select("email", F.lit(False).alias("_e"))
        clash_p = taken.select("phone", F.lit(False).alias("_p"))
        decided = known.join(clash_e, "email", "left").join(clash_p, "phone", "left").select(
            "seq", "email", "phone", F.coalesce("_first", "_e", "_p").alias("admitted"))
        number += 1
    return c.sparkSession.read.schema(f"{form}, round int").parquet(out).where("admitted is not null").select("seq", "admitted")


def admit_registrations(users: DataFrame, registrations: DataFrame) -> DataFrame:
    """A decision per form: seq, admitted, new_id, email, phone, farm_size and the refusal reason.

    New ids count on from the current largest id by the distance to the
    smallest ``seq``: distinct, above every existing id and increasing with
    ``seq``, without a global row numbering.
    """
    checked = checkpointed(_eligible(users, registrations))
    candidates = checked.where(F.col("reason").isNull())
    decisions = _admission_rounds(candidates)
    max_id = users.agg(F.max("id")).scalar()
    first_seq = registrations.agg(F.min("seq")).scalar()
    out = checked.join(decisions, "seq", "left")
    admitted = F.coalesce(F.col("admitted"), F.lit(False))
    reason = F.when(admitted, F.lit(None)).otherwise(F.coalesce(F.col("reason"), F.lit("duplicate_in_batch")))
    return out.select(
        "seq",
        admitted.alias("admitted"),
        F.when(admitted, F.coalesce(max_id, F.lit(0)) + F.col("seq") - first_seq + 1).alias("new_id"),
        "email",
        "phone",
        F.when(admitted, plain_number(F.col("farm_size"))).alias("farm_size"),
        reason.alias("reason"),
        "submitted_at", "full_name", "user_type", "state", "district", "crops",
    )


def admitted_users(users: DataFrame, decisions: DataFrame) -> DataFrame:
    """The users table after the batch: old rows plus admitted forms as new accounts."""
    new = decisions.where("admitted").select(
        F.col("new_id").alias("id"), "full_name", "email", "phone", "user_type", "state", "district",
        "farm_size", pack_crops(F.col("crops")).alias("primary_crops"),
        F.col("submitted_at").alias("created_at"), F.lit(None).cast("timestamp_ntz").alias("last_login"),
        F.lit(True).alias("is_active"),
    )
    return users.unionByName(new.select(*users.columns))


def append_new_posts(posts: DataFrame, new_posts: DataFrame, base_id: int | None = None,
                     first_seq: int | None = None) -> DataFrame:
    """A decision per submission: seq, accepted, reason, new_id (counting on from the largest id).

    ``base_id`` and ``first_seq`` fix the largest existing id and the smallest
    ``seq`` up front, as a stream needs; by default they are read from the tables.
    """
    checked = validate_posts(new_posts, trim=False)
    max_id = F.lit(base_id) if base_id is not None else posts.agg(F.max("id")).scalar()
    first = F.lit(first_seq) if first_seq is not None else new_posts.agg(F.min("seq")).scalar()
    return checked.select(
        "seq",
        F.col("is_valid").alias("accepted"),
        "reason",
        F.when(F.col("is_valid"), F.coalesce(max_id, F.lit(0)) + F.col("seq") - first + 1).alias("new_id"),
        "user_id", "title", "content", "category", "submitted_at",
    )


def appended_posts(posts: DataFrame, decisions: DataFrame) -> DataFrame:
    """The posts table with the accepted submissions: zero likes, both times = submission time."""
    new = decisions.where("accepted").select(
        F.col("new_id").alias("id"), "user_id", "title", "content", "category", F.lit(0).cast("long").alias("likes"),
        F.col("submitted_at").alias("created_at"), F.col("submitted_at").alias("updated_at"),
    )
    return posts.unionByName(new.select(*posts.columns))


def cascade_delete_users(users: DataFrame, posts: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Remove the users in ``ids`` (column ``id``) and all of their posts; posts of unknown users stay."""
    remaining_users = users.join(ids.select("id"), "id", "left_anti")
    remaining_posts = posts.join(ids.select(F.col("id").alias("user_id")), "user_id", "left_anti")
    return remaining_users, remaining_posts.select(*posts.columns)
