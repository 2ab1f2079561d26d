"""Column expressions shared by the operators (all built-in Spark functions)."""

from salesforge.functions.expressions import (
    clamp,
    is_missing,
    normalize_text,
    pearson,
    round_half_up,
    strict_date,
    utc_date,
)

__all__ = [
    "clamp",
    "is_missing",
    "normalize_text",
    "pearson",
    "round_half_up",
    "strict_date",
    "utc_date",
]
