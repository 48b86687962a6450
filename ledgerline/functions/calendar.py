"""Date parts used across the reports, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def weekday(day: Column) -> Column:
    """Weekday with Monday = 0 and Sunday = 6."""
    return F.weekday(day)


def month_start(day: Column) -> Column:
    return F.trunc(day, "month")


def iso_date(day: Column) -> Column:
    return F.date_format(day, "yyyy-MM-dd")


def month_name(day: Column) -> Column:
    """English month name with a capital initial ('January')."""
    return F.date_format(day, "MMMM")


def calendar_features(day: Column) -> dict[str, Column]:
    """All date parts of ``day`` keyed by output column name."""
    return {
        "year": F.year(day),
        "month": F.month(day),
        "day_of_month": F.dayofmonth(day),
        "month_name": month_name(day),
        "weekday": weekday(day),
        "month_start": month_start(day),
        "iso_date": iso_date(day),
    }


def parse_iso_date(text: Column) -> Column:
    """``yyyy-MM-dd`` text to a date; NULL when the text is not such a date."""
    return F.try_to_date(text, "yyyy-MM-dd")
