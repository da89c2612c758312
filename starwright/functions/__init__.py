"""Column expressions shared by the operators: text comparison, dates, keys and rule chains."""

from starwright.functions.dates import (
    date_key,
    date_of_key,
    hours_between,
    sunday_week,
)
from starwright.functions.keys import prefixed_key, stable_id
from starwright.functions.rules import first_match, map_values, replace_outliers
from starwright.functions.text import ci, ci_equal, fold, strip_chars

__all__ = [
    "ci",
    "ci_equal",
    "date_key",
    "date_of_key",
    "first_match",
    "fold",
    "hours_between",
    "map_values",
    "prefixed_key",
    "replace_outliers",
    "stable_id",
    "strip_chars",
    "sunday_week",
]
