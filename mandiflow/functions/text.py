"""Text expressions: stripping, title case, excerpts and money texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace, as Python's str.strip removes it: tab, newline, vertical tab,
# form feed, carriage return, file/group/record/unit separators, space, next line,
# no-break space, ogham space mark, en quad to hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace (plain ``trim`` only removes spaces).

    ``trim`` with an explicit character set runs without a regular expression.
    """
    return F.trim(text, F.lit(WHITESPACE))


def title_case(text: Column) -> Column:
    """Title case where every run of letters starts upper case.

    ``initcap`` only restarts after a space; here a word restarts after any
    non-letter, so ``jowar(sorghum)`` becomes ``Jowar(Sorghum)``.
    """
    runs = F.regexp_extract_all(text, F.lit(r"\p{L}+|\P{L}+"), 0)
    return F.array_join(F.transform(runs, lambda w: F.initcap(w)), "")


def excerpt(text: Column, n: int) -> Column:
    """The first ``n`` characters followed by ``...``, or the text when it is short enough."""
    return F.when(F.length(text) > n, F.concat(F.substring(text, 1, n), F.lit("..."))).otherwise(text)


def indian_grouping(whole: Column) -> Column:
    """Digits of a whole number grouped the Indian way: 1,23,45,678.

    The last three digits form a group, the rest go in pairs. A minus sign,
    when present, stays in front of the digits.
    """
    digits = F.abs(whole).cast("bigint").cast("string")
    grouped = F.regexp_replace(digits, r"(\d)(?=(\d\d)*\d{3}$)", "$1,")
    return F.when(whole.isNull(), F.lit(None)).otherwise(
        F.concat(F.when(whole < 0, F.lit("-")).otherwise(F.lit("")), grouped)
    )


def day_text(moment: Column, pattern: str) -> Column:
    """A timestamp's day in ``pattern``, whatever the session's time zone."""
    return F.date_format(F.to_date(moment), pattern)


def clock_text(moment: Column) -> Column:
    """A timestamp's time of day like ``02:05 PM``; hours that a time zone skips stay as they are."""
    hour = F.pmod(F.hour(moment) + 11, F.lit(12)) + 1
    return F.concat(F.lpad(hour.cast("string"), 2, "0"), F.lit(":"), F.lpad(F.minute(moment).cast("string"), 2, "0"),
                    F.when(F.hour(moment) < 12, F.lit(" AM")).otherwise(F.lit(" PM")))
