"""Accounts of the same person, merged into one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mandiflow.functions import strip
from mandiflow.operators.joins import bounded_broadcast
from mandiflow.session import checkpointed


def _contacts(users: DataFrame) -> DataFrame:
    """Each account's e-mail and phone as people would compare them; blank ones are left out."""
    email = F.concat(F.lit("e"), F.nullif(F.lower(strip(F.col("email"))), F.lit("")))
    phone = F.concat(F.lit("p"), F.nullif(F.regexp_replace("phone", "[^0-9]", ""), F.lit("")))
    return users.select("id", F.explode(F.array_compact(F.array(email, phone))).alias("contact"))


def lowest_linked(links: DataFrame) -> DataFrame:
    """``(id, person)`` for every id in ``links(a, b)`` that reaches a lower one: the lowest it reaches.

    Each pass links higher neighbours, then lower ones, to the lowest id seen.
    Distances shrink by a share each time, so a long chain needs few passes.
    """
    links = checkpointed(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    seen = None
    while True:
        around = links.union(links.select("b", "a"))
        lowest = around.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        higher = around.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = higher.union(lowest.where("low < a")).distinct()
        lowest = links.groupBy("a").agg(F.min("b").alias("low"))
        lower = links.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = checkpointed(lower.union(lowest).distinct())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select(F.col("a").alias("id"), F.col("b").alias("person"))
        seen = state


def duplicate_accounts(users: DataFrame) -> DataFrame:
    """``(id, person)`` of every account that belongs to a person with a lower account id.

    Accounts match by e-mail, whatever its case, or by the digits of the
    phone, and matches carry on from account to account. All accounts with one
    contact are linked to the lowest of them, never to each other.
    """
    contacts = _contacts(users)
    shared = contacts.groupBy("contact").agg(F.min("id").alias("b"), F.max("id").alias("top")).where("top > b").select("contact", "b")
    return lowest_linked(contacts.join(shared, "contact").select(F.col("id").alias("a"), "b"))


def merge_duplicate_accounts(users: DataFrame, posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The users table with one account per person, and the posts table pointing at these accounts.

    The account with the lowest id stays, with the earliest sign-up and the
    latest login of all, and ``accounts``, their number. Posts of unknown users
    stay as they are.
    """
    moved = checkpointed(duplicate_accounts(users))
    # Only accounts that go away need a lookup; every other row passes through unchanged.
    moved = bounded_broadcast(moved)
    people = users.join(moved, "id", "left").groupBy(F.coalesce("person", "id").alias("id")).agg(
        F.count("*").alias("accounts"), F.min("created_at").alias("created_at"), F.max("last_login").alias("last_login"))
    kept = users.drop("created_at", "last_login").join(people, "id").select(*users.columns, "accounts")
    owner = moved.select(F.col("id").alias("user_id"), "person")
    owned = posts.join(owner, "user_id", "left").withColumn("user_id", F.coalesce("person", "user_id")).select(*posts.columns)
    return kept, owned
