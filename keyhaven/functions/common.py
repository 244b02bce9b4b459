"""Column helpers shared by the jobs: exact means, half-up rounding, dates."""

from __future__ import annotations

import calendar
from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F


def months_before(day: date, months: int) -> date:
    """Calendar-month offset, clamped to the month end (31 Dec minus 18 months is 30 Jun)."""
    index = day.year * 12 + (day.month - 1) - months
    year, month0 = divmod(index, 12)
    last = calendar.monthrange(year, month0 + 1)[1]
    return date(year, month0 + 1, min(day.day, last))


def start_of(day: date) -> datetime:
    """Midnight at the start of ``day``."""
    return datetime.combine(day, time(0, 0))


def as_date(value) -> date:
    """Accept a ``date``, a ``datetime`` or ISO text for a report date."""
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    return date.fromisoformat(str(value))


def dec(col: Column | str, precision: int = 28, scale: int = 2) -> Column:
    """Cast to an exact decimal so sums and ratios are computed without float error."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(f"decimal({precision},{scale})")


def ratio(numerator: Column, denominator: Column, num_scale: int = 10, den_scale: int = 0) -> Column:
    """Exact ``numerator / denominator``, NULL when the denominator is 0 or NULL.

    Spark sizes a decimal quotient from its operands and keeps only six
    decimals when they are wide, which can turn 37.1549997 into 37.155 and
    then round it the wrong way.  Narrowing the operands (18 integer digits
    on top, 20 below) leaves at least 18 exact decimals for the half-up
    rounding that follows.  Where an operand is wider than that, its whole
    28 digits are used and the quotient has ten decimals.
    """
    exact = F.try_divide(numerator.try_cast(f"decimal(28,{num_scale})"),
                         denominator.try_cast(f"decimal(20,{den_scale})"))
    wide = F.try_divide(numerator.try_cast(f"decimal(38,{num_scale})"),
                        denominator.try_cast(f"decimal(28,{den_scale})"))
    return F.coalesce(exact, wide)


def exact_mean(col: Column | str, scale: int = 10) -> Column:
    """Mean that skips NULLs, exact to well beyond the places any report rounds to."""
    c = F.col(col) if isinstance(col, str) else col
    return ratio(F.sum(c.try_cast(f"decimal(28,{scale})")), F.count(c), scale, 0)


def weighted_mean(value_sum: Column, weight_sum: Column) -> Column:
    """Ratio of two exact sums, NULL when the weight is 0 or NULL."""
    return ratio(value_sum, weight_sum)


def rounded(col: Column, places: int) -> Column:
    """Round half up (Spark rounds decimals HALF_UP) and present the result as a double."""
    return F.round(col, places).cast("double")


def percent(numerator: Column, denominator: Column) -> Column:
    """Exact 100 × n / d, NULL when d is 0 or NULL (unrounded decimal)."""
    exact = ratio(numerator.try_cast("decimal(24,8)") * 100, denominator)
    return F.coalesce(exact, ratio(numerator.try_cast("decimal(34,6)") * 100, denominator))


def count_where(condition: Column) -> Column:
    """Number of rows for which ``condition`` is true (NULL counts as false)."""
    return F.count_if(F.coalesce(condition, F.lit(False)))
