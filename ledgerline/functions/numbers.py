"""Ratios, rounding and labels of the reports, as Column expressions.

Ratios divide as doubles through ``try_divide`` so a zero or NULL divisor gives
NULL instead of an error; rounding is half to even (``rint``) after scaling.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(value: Column, places: int) -> Column:
    scale = 10.0**places
    return F.rint(value * F.lit(scale)) / F.lit(scale)


def ratio(numerator: Column, denominator: Column) -> Column:
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def pct_deviation(current: Column, base: Column) -> Column:
    """``(current / base - 1) * 100`` to 2 places; NULL on a NULL or zero base."""
    return round_half_even((ratio(current, base) - F.lit(1.0)) * F.lit(100.0), 2)


def pct_of_budget(amount: Column, budget: Column) -> Column:
    """``amount / budget * 100`` to 1 place; NULL on a NULL or zero budget."""
    return round_half_even(ratio(amount, budget) * F.lit(100.0), 1)


def signed_label(pct: Column) -> Column:
    """Truncate toward zero, then '+ n' when positive, else '- n' (so 0 gives '- 0')."""
    whole = pct.cast("bigint")
    sign = F.when(whole > 0, F.lit("+ ")).otherwise(F.lit("- "))
    return F.when(whole.isNotNull(), F.concat(sign, F.abs(whole).cast("string")))


def millions_label(amount: Column) -> Column:
    """Money in millions to one place, as on the chart annotations ('12.3'); NULL without an amount."""
    return F.when(amount.isNotNull(), F.format_string("%.1f", F.rint(amount.cast("double") / F.lit(100000.0)) / F.lit(10.0)))


def headline_label(amount: Column, pct: Column) -> Column:
    """The chart headline 'amount (sign n%)', amount in millions."""
    return F.concat(millions_label(amount), F.lit(" ("), signed_label(pct), F.lit("%)"))


def day_count_label(name: Column, days: Column) -> Column:
    """'NAME (1 day)' or 'NAME (N days)'."""
    unit = F.when(days == 1, F.lit("day")).otherwise(F.lit("days"))
    return F.format_string("%s (%d %s)", name, days, unit)
