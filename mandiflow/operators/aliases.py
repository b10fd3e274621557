"""Suggestions for the list that maps live commodity names to history commodities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mandiflow.operators.history import _cleaned
from mandiflow.operators.joins import bounded_broadcast
from mandiflow.operators.trends import resolve_commodity
from mandiflow.session import checkpointed

LEAST_SCORE = 0.5
# What a word that only the live name has (a grade, colour or variety) costs, against one that only the history name has.
EXTRA_WORD_COST = 0.25


def _words(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{Nd}\p{M}]+"), 0))


def _total(words: Column) -> Column:
    return F.aggregate(words, F.lit(0.0), lambda sum_, w: sum_ + w["weight"])


def _weighted(names: DataFrame, weights: DataFrame, default: Column) -> DataFrame:
    """``words`` as (weight, word) pairs, the most telling first."""
    split = names.select("*", F.explode("words").alias("word")).drop("words").join(weights, "word", "left")
    pair = F.struct(F.coalesce("weight", default).alias("weight"), "word")
    return split.groupBy(*[c for c in names.columns if c != "words"]).agg(F.sort_array(F.collect_list(pair), asc=False).alias("words"))


def suggest_aliases(quotes: DataFrame, aliases: DataFrame, history: DataFrame) -> DataFrame:
    """One row per live name: its alias, the history commodity it most likely means, and how certain that is.

    A name that is a history commodity means that one. Others are compared by
    words, with and without what the history name adds in brackets; the fewer
    live names use a word, the more it counts. The most telling word of the
    history name must be there, so names meet by that word alone. Aliases are
    only shown beside the suggestions and never steer them.
    """
    live = checkpointed(resolve_commodity(quotes, aliases).groupBy("live_key").agg(F.max("canonical_key").alias("canonical_key")))
    known = checkpointed(_cleaned(history).select("commodity_key").where("commodity_key <> ''").distinct())
    total = live.count()
    named = live.select("live_key", _words(F.col("live_key")).alias("words"))
    weights = named.select(F.explode("words").alias("word")).groupBy("word").agg(
        (1 + F.log((1.0 + total) / (1 + F.count("*")))).alias("weight"))
    forms = known.select("commodity_key", F.explode(F.array_distinct(F.array("commodity_key", F.substring_index("commodity_key", "(", 1)))).alias("form"))
    rarest = 1 + F.log(F.lit(1.0 + total))
    sought = _weighted(forms.select("commodity_key", "form", _words(F.col("form")).alias("words")), weights, rarest)
    sought = sought.select("commodity_key", F.col("words").alias("sought"), F.col("words")[0]["word"].alias("lead"))
    met = _weighted(named, weights, rarest).select("live_key", "words", F.explode("words.word").alias("lead")).join(bounded_broadcast(sought), "lead")
    shared = _total(F.array_intersect("words", "sought"))
    cost = (_total(F.col("sought")) - shared) + EXTRA_WORD_COST * (_total(F.col("words")) - shared)
    scored = met.select("live_key", "commodity_key", (shared / (shared + cost)).alias("score")).where(F.col("score") >= LEAST_SCORE)
    same = live.join(known, F.lower("live_key") == F.col("commodity_key")).select("live_key", "commodity_key", F.lit(2.0).alias("score"))
    best = scored.union(same).groupBy("live_key").agg(F.min(F.struct((-F.col("score")).alias("order"), "commodity_key")).alias("best"))
    return live.join(best, "live_key", "left").select(
        "live_key", "canonical_key", F.col("best.commodity_key").alias("suggestion"), F.when(F.col("best").isNotNull(), F.least(-F.col("best.order"), F.lit(1.0))).alias("score"))
