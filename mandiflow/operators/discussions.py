"""Forum posts sorted into threads by the crops they mention and their author's state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mandiflow.functions import strip
from mandiflow.functions.text import WHITESPACE
from mandiflow.operators.history import _cleaned, history_key
from mandiflow.operators.joins import bounded_broadcast
from mandiflow.session import checkpointed

WORD = r"[\p{L}\p{Nd}\p{M}]"


def _plain(text: Column) -> Column:
    """Lower case, with any run of white space as one space."""
    return F.regexp_replace(F.lower(text), f"[{WHITESPACE}]+", " ")


def crop_names(history: DataFrame, aliases: DataFrame) -> DataFrame:
    """``(name, commodity_key)``: every name under which a commodity of the history is known."""
    own = _cleaned(history).select(F.col("commodity_key").alias("name"), "commodity_key").distinct()
    key = history_key(F.col("canonical"))
    known = aliases.select(F.explode(F.array("live_name", "canonical")).alias("name"), key.alias("commodity_key"))
    return (own.union(known).select(_plain(strip(F.col("name"))).alias("name"), "commodity_key")
            .where("name <> '' and commodity_key <> ''").distinct())


def crop_mentions(posts: DataFrame, names: DataFrame) -> DataFrame:
    """``(post_id, commodity_key)`` for every commodity that a post's title or content names as whole words.

    A text can only hold a name if it holds the name's first word, so texts meet
    names by that word before the whole name is looked for. Names without any
    letter or digit have the empty word, which every text has too.
    """
    first = F.regexp_extract("name", f"{WORD}+", 0)
    literal = F.concat(F.lit(r"\Q"), F.replace(F.col("name"), F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    pattern = F.concat(F.lit(f"(?<!{WORD})"), literal, F.lit(f"(?!{WORD})"))
    wanted = bounded_broadcast(checkpointed(names.select(first.alias("word"), pattern.alias("pattern"), "commodity_key")))
    texts = posts.select(F.col("id").alias("post_id"), F.explode(F.array("title", "content")).alias("text")).where("text is not null")
    texts = texts.withColumn("text", _plain(F.col("text")))
    words = F.array_distinct(F.concat(F.regexp_extract_all("text", F.lit(f"{WORD}+"), 0), F.array(F.lit(""))))
    return (texts.withColumn("word", F.explode(words)).join(wanted, "word")
            .where(F.rlike("text", F.col("pattern"))).select("post_id", "commodity_key").distinct())


def numbered(rows: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Add ``position``, each row's place from 1 among those with equal ``keys`` (NULL is a key too).

    Rows are split into sorted ranges, numbered within each, and moved on by
    the rows of the same keys in earlier ranges, so a large group is never
    sorted in one task.
    """
    ranges = checkpointed(rows.repartitionByRange(*keys, *order).withColumn("range", F.spark_partition_id()))
    sizes = ranges.groupBy("range", *keys).count()
    before = F.sum("count").over(Window.partitionBy(*keys).orderBy("range")) - F.col("count")
    starts = sizes.select(F.col("range").alias("_range"), *[F.col(k).alias(f"_{k}") for k in keys], before.alias("_before"))
    here = F.row_number().over(Window.partitionBy("range", *keys).orderBy(*order))
    same = F.col("range") == F.col("_range")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    return ranges.withColumn("_here", here).join(starts, same).withColumn("position", F.col("_before") + F.col("_here")).select(*rows.columns, "position")


def crop_discussions(posts: DataFrame, users: DataFrame, aliases: DataFrame, history: DataFrame) -> DataFrame:
    """One row per post and commodity it mentions, with its place in that commodity's thread of the author's state, newest first."""
    states = users.select(F.col("id").alias("user_id"), F.nullif(history_key(F.col("state")), F.lit("")).alias("state_key"))
    dated = posts.select(F.col("id").alias("post_id"), "user_id", "created_at").join(states, "user_id", "left")
    found = crop_mentions(posts, crop_names(history, aliases)).join(dated, "post_id")
    order = [F.col("created_at").desc_nulls_last(), F.col("post_id").desc()]
    return numbered(found, ["commodity_key", "state_key"], order).select("commodity_key", "state_key", "position", "post_id")
