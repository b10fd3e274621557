"""Number parsing and rounding.

Every price and amount arrives as text. A value counts as a number only when
it is a plain decimal: optional sign, digits with an optional fraction or a
fraction alone, and an optional exponent. The regular expression guards the
cast, because Spark's cast also accepts forms such as ``12d``, ``0x1p3`` and
``NaN`` that a price board never means as numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mandiflow.functions.text import strip

# A plain decimal number: sign, digits and fraction (or a fraction alone), exponent.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def plain_number(text: Column) -> Column:
    """The double value of ``text`` after stripping, or NULL when it is not a plain decimal."""
    s = strip(text)
    return F.when(s.rlike(PLAIN_NUMBER), s.try_cast("double"))


def _live_text(modal_price: Column) -> Column:
    return F.replace(modal_price, F.lit(","), F.lit(""))


def live_price(modal_price: Column) -> Column:
    """Live board price: commas removed, then parsed; anything else becomes 0.

    A zero keeps the board's behaviour where an unreadable price lowers the
    averages and heads the cheapest lists; ``live_price_ok`` tells them apart.
    """
    return F.coalesce(plain_number(_live_text(modal_price)), F.lit(0.0))


def live_price_ok(modal_price: Column) -> Column:
    """Whether the live board price parsed."""
    return plain_number(_live_text(modal_price)).isNotNull()


def round2(x: Column) -> Column:
    """Round half to even at 2 places, as NumPy does for the board's means.

    ``rint`` on the scaled value matches NumPy on tie-heavy data where
    ``round`` and ``bround`` at 2 places do not.
    """
    return F.rint(x * 100) / 100
