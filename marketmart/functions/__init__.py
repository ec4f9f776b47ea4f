"""Column expressions shared by the builders. All are built-in Spark functions, so they stay
inside whole-stage code generation."""

from marketmart.functions.calendar import (
    day_name,
    iso_week,
    month_name,
    weekday_sunday_zero,
)
from marketmart.functions.numeric import percent_change, round_half_up, safe_divide
from marketmart.functions.text import normalized_name, title_case

__all__ = [
    "day_name",
    "iso_week",
    "month_name",
    "normalized_name",
    "percent_change",
    "round_half_up",
    "safe_divide",
    "title_case",
    "weekday_sunday_zero",
]
