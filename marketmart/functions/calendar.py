"""Calendar expressions for the day dimension."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def weekday_sunday_zero(date: Column) -> Column:
    """Day of week with Sunday = 0 and Saturday = 6."""
    return F.dayofweek(date) - 1


def iso_week(date: Column) -> Column:
    """ISO-8601 week number (2000-01-01 lies in week 52 of 1999)."""
    return F.weekofyear(date)


def month_name(date: Column) -> Column:
    """Full English month name, blank-padded to nine characters."""
    return F.rpad(F.date_format(date, "MMMM"), 9, " ")


def day_name(date: Column) -> Column:
    """Full English day name, blank-padded to nine characters."""
    return F.rpad(F.date_format(date, "EEEE"), 9, " ")
