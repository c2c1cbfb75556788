"""Column expressions shared by the jobs."""

from velomart.functions.dates import parse_date_text, with_parsed_dates
from velomart.functions.money import (
    cents,
    line_amount,
    loyalty_points_from_spend,
    percent_of,
)

__all__ = [
    "cents",
    "line_amount",
    "loyalty_points_from_spend",
    "parse_date_text",
    "percent_of",
    "with_parsed_dates",
]
