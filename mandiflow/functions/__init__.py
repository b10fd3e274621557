"""Column expressions shared by the operators. All are Spark built-ins."""

from mandiflow.functions.numbers import (
    live_price,
    live_price_ok,
    plain_number,
    round2,
    PLAIN_NUMBER,
)
from mandiflow.functions.text import (
    clock_text,
    day_text,
    excerpt,
    indian_grouping,
    strip,
    title_case,
)

__all__ = [
    "PLAIN_NUMBER",
    "clock_text",
    "day_text",
    "excerpt",
    "indian_grouping",
    "live_price",
    "live_price_ok",
    "plain_number",
    "round2",
    "strip",
    "title_case",
]
