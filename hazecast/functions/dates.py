"""Calendar expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, dayofyear, element_at, lit, weekday

# India's meteorological seasons and their months.
SEASONS = {
    "Winter": (12, 1, 2),
    "Summer": (3, 4, 5),
    "Monsoon": (6, 7, 8, 9),
    "Post-Monsoon": (10, 11),
}
_SATURDAY = 5


def month_to_season(month: Column) -> Column:
    """Map a month number (1 to 12) to its season."""
    season_by_month = {
        month_num: season for season, months in SEASONS.items() for month_num in months
    }
    return element_at(
        lit([season_by_month[month_num] for month_num in sorted(season_by_month)]),
        month,
    )


def is_weekend(date: Column | str) -> Column:
    """Return whether a date is a Saturday or Sunday."""
    return weekday(date) >= _SATURDAY


def calendar_features(date: Column | str) -> dict[str, Column]:
    """Build columns for month and day of year (both 1-based), day of week (Monday = 0), weekend flag and season."""
    return {
        "month": F.month(date),
        "day_of_year": dayofyear(date),
        "day_of_week": weekday(date),
        "is_weekend": is_weekend(date).cast("int"),
        "season": month_to_season(F.month(date)),
    }


def span_days(start_date: Column | str, end_date: Column | str) -> Column:
    """Count the calendar days from ``start_date`` to ``end_date``, inclusive."""
    return (datediff(end_date, start_date) + 1).cast("bigint")
