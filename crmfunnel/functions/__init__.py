"""Column-level building blocks: strict text parsing and exact rates."""

from crmfunnel.functions.parsing import (
    blank_to_null,
    has_text,
    is_blank,
    parse_digits,
    parse_date,
    parse_int,
    parse_long,
    parse_premium,
    parse_timestamp,
    stripped,
)
from crmfunnel.functions.rates import half_up_ratio, pct

__all__ = [
    "blank_to_null",
    "half_up_ratio",
    "has_text",
    "is_blank",
    "parse_digits",
    "parse_date",
    "parse_int",
    "parse_long",
    "parse_premium",
    "parse_timestamp",
    "pct",
    "stripped",
]
