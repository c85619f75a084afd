"""Column helpers with the missing-value rules the analyses need."""

from yardline.functions.nulls import (
    in_set_or_false, not_in_keep_null, strict_count_equal, strict_sum,
)
from yardline.functions.text import clean_text, parse_month_day_year

__all__ = [
    "in_set_or_false", "not_in_keep_null", "strict_count_equal", "strict_sum",
    "clean_text", "parse_month_day_year",
]
