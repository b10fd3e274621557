"""Sample documents so that sources, languages and topics get target shares of the tokens.

Token weights are summed for each combination of source, language and topic.
Iterative proportional fitting scales these cells until the totals of every
source, language and topic meet their targets. A cell's factor, divided by
the largest one, is the chance with which each of its documents is drawn, so
the expected tokens of the sample have the target shares and the cell that is
scarcest is kept whole. Everything is DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mandiflow.llm.tables import read, stored
from mandiflow.operators.joins import bounded_broadcast

DIMENSIONS = ("source", "lang", "topic")
#: Default targets: today's shares, but none above these.
LARGEST_SHARE = {"source": 0.2, "lang": 0.5, "topic": 0.6}
TOLERANCE = 1e-3
SEED = 17


def text_topic() -> Column:
    """The form of a text, which stands in for its topic where the table names none."""
    text = F.coalesce("text", F.lit(""))
    bars = F.length(text) - F.length(F.replace(text, F.lit("|"), F.lit("")))
    return (F.when(50 * bars > F.length(text), "table").when(F.length(text) < 300, "note")
            .when(F.length(text) < 6000, "article").otherwise("long read"))


def token_weight() -> Column:
    """Estimated tokens of a text: one for every four bytes, and one for its end."""
    return 1 + F.coalesce(F.octet_length("text"), F.lit(0)) / 4


def _key(name: str) -> Column:
    return F.coalesce(F.concat(F.lit("="), F.col(name).cast("string")), F.lit("")).alias(name)


def capped_targets(cells: DataFrame, name: str, largest: float) -> DataFrame:
    """``(name, target)``: the share of each value in the tokens, cut to ``largest`` and scaled to one in all."""
    shares = cells.groupBy(name).agg(F.sum("tokens").alias("tokens"))
    total = shares.agg(F.sum("tokens")).first()[0] or 1.0
    shares = shares.select(name, F.least(F.col("tokens") / total, F.lit(largest)).alias("target"))
    return shares.withColumn("target", F.col("target") / (shares.agg(F.sum("target")).first()[0] or 1.0))


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = TOLERANCE) -> DataFrame:
    """Add ``factor`` to ``cells(*dimensions, tokens)``, so that ``factor * tokens`` has the ``targets`` as marginals.

    A value with no target, or one of zero or less, gets the factor 0 in all its
    cells, and the rest is fitted without it. Ends when every marginal is within
    ``tolerance`` of its target, or when the largest gap has stopped shrinking
    because the targets contradict each other.
    """
    fitted = cells
    for name, target in targets.items():
        target = target.groupBy(name).agg(F.sum("target").alias(f"{name}_target"))
        fitted = fitted.join(bounded_broadcast(target), name, "left")
    wanted = reduce(Column.__and__, (F.coalesce(F.col(f"{name}_target") > 0, F.lit(False)) for name in targets))
    refused = fitted.where(~wanted).select(*targets, "tokens", F.lit(0.0).alias("factor"))
    fitted = fitted.where(wanted).withColumn("factor", F.lit(1.0))
    gap = float("inf")
    while True:
        off = []
        for name in targets:
            now = fitted.groupBy(name).agg((F.first(f"{name}_target") / F.sum(F.col("tokens") * F.col("factor"))).alias("step"))
            fitted = (fitted.drop("step", f"{name}_step").join(now, name)
                      .withColumn("factor", F.col("factor") * F.col("step")).withColumnRenamed("step", f"{name}_step"))
            off.append(F.abs(F.col(f"{name}_step") - 1))
        fitted = stored(fitted, "source_mix")
        before, gap = gap, fitted.agg(F.max(reduce(F.greatest, off))).first()[0] or 0.0
        if gap <= tolerance or gap > 0.99 * before:
            return fitted.select(*targets, "tokens", "factor").union(refused)


def mix_sources(docs: DataFrame, topic: Column | None = None, targets: dict[str, DataFrame] | None = None,
                seed: int = SEED) -> DataFrame:
    """``docs`` with ``mix_chance`` and ``mix_drawn``: the chance of each document, and whether it is in the sample.

    ``docs`` has ``doc_id, text, source, lang``; its other columns stay.
    ``targets`` gives ``(name, target)`` tables for the three dimensions, with
    values written ``=value`` and '' for null; by default each dimension keeps
    its shares up to a cap. A document whose source, language or topic has no
    target, or a target of 0, stays in the result with a chance of 0. Columns
    already named ``mix_chance`` or ``mix_drawn`` are replaced. Nulls form a group of their own, and an empty table
    gives an empty result. Drawing depends on ``doc_id`` and ``seed`` alone, so
    repeated rows are drawn together and a run again draws the same.
    """
    docs = docs.drop("mix_chance", "mix_drawn")
    keyed = docs.select(_key("source"), _key("lang"),
                        F.concat(F.lit("="), text_topic() if topic is None else topic).alias("topic"), token_weight().alias("tokens"))
    cells = stored(keyed.groupBy(*DIMENSIONS).agg(F.sum("tokens").alias("tokens")), "source_mix")
    fitted = rake(cells, targets or {d: capped_targets(cells, d, LARGEST_SHARE[d]) for d in DIMENSIONS})
    largest = fitted.agg(F.max("factor")).first()[0] or 1.0
    chance = fitted.select(*(F.col(d).alias(f"_mix_{d}") for d in DIMENSIONS), (F.col("factor") / largest).alias("mix_chance"))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    marked = docs.withColumns({"_mix_source": _key("source"), "_mix_lang": _key("lang"),
                               "_mix_topic": F.concat(F.lit("="), text_topic() if topic is None else topic)})
    return (marked.join(bounded_broadcast(chance), [f"_mix_{d}" for d in DIMENSIONS])
            .drop(*(f"_mix_{d}" for d in DIMENSIONS)).withColumn("mix_drawn", draw < F.col("mix_chance")))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's chance of being drawn for the mix, and whether it is."""
    docs = read(spark, tables_dir, "documents")
    return mix_sources(docs).select("doc_id", "source", "lang", text_topic().alias("topic"), token_weight().alias("tokens"),
                                    "mix_chance", "mix_drawn")
