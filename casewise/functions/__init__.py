"""Column expressions shared by the operators; all are built-in Spark functions."""

from casewise.functions.calendar import (
    MONTH_NAMES,
    add_calendar_parts,
    month_cos,
    month_name,
    month_number,
    month_sin,
    period_index,
    period_label,
    three_seasons,
    two_seasons,
    utc_time,
)
from casewise.functions.text import code_of, disease_key, disease_of, strip_whitespace, title_case

__all__ = [
    "MONTH_NAMES", "add_calendar_parts", "month_cos", "month_name", "month_number", "month_sin",
    "period_index", "period_label", "three_seasons", "two_seasons", "utc_time",
    "code_of", "disease_key", "disease_of", "strip_whitespace", "title_case",
]
