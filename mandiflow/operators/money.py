"""Money as display text, in the styles of the service's pages.

- ``fixed0``: rupee sign, whole rupees rounded half to even, no grouping (2.5 gives 2).
- ``fixed2``: rupee sign, two decimals.
- ``indian``: rupee sign, then the amount with Indian digit grouping (last three
  digits, then pairs) and up to three decimals; a minus sign follows the rupee sign.
- ``thousands``: rupee sign, amount / 1000 rounded half away from zero, then ``K``.
- ``rupee``: the currency style: minus sign first, rupee sign, Indian grouping,
  up to two decimals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mandiflow.functions import indian_grouping

RUPEE = "₹"


def _grouped(x: Column, max_decimals: int) -> Column:
    scaled = F.round(F.abs(x), max_decimals)
    whole = F.floor(scaled)
    frac = F.format_string(f"%.{max_decimals}f", scaled - whole)
    frac_digits = F.regexp_replace(F.regexp_extract(frac, r"\.(\d+)$", 1), "0+$", "")
    text = F.concat(indian_grouping(whole), F.when(frac_digits != "", F.concat(F.lit("."), frac_digits)).otherwise(""))
    return text


def money_text(x: Column, style: str) -> Column:
    """One amount as text in ``style``; NULL stays NULL."""
    sign = F.when(x < 0, F.lit("-")).otherwise(F.lit(""))
    if style == "fixed0":
        text = F.concat(F.lit(RUPEE), F.rint(x).cast("bigint").cast("string"))
    elif style == "fixed2":
        text = F.concat(F.lit(RUPEE), F.format_string("%.2f", F.bround(x, 2)))
    elif style == "indian":
        text = F.concat(F.lit(RUPEE), sign, _grouped(x, 3))
    elif style == "thousands":
        text = F.concat(F.lit(RUPEE), F.round(x / 1000, 0).cast("bigint").cast("string"), F.lit("K"))
    elif style == "rupee":
        text = F.concat(sign, F.lit(RUPEE), _grouped(x, 2))
    else:
        raise ValueError(f"unknown money style {style!r}")
    return F.when(x.isNotNull(), text)


def format_money_columns(df: DataFrame, cols: list[str], style: str, suffix: str = "_text") -> DataFrame:
    """Add ``<col><suffix>`` text columns for ``cols`` in one money ``style``."""
    for c in cols:
        df = df.withColumn(f"{c}{suffix}", money_text(F.col(c), style))
    return df
