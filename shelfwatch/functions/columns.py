"""Column expressions: rounding, day numbers, lost-sales arithmetic.

Narrowing a decimal with ``cast`` rounds half away from zero, which is how the
stored tables round to cents; doubles go through six decimal places first so
that a value such as 1.005 computed in floating point rounds the same way on
every engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwatch.schemas import CENTS, MICROS


def cents(c: Column) -> Column:
    """Round to DECIMAL(15,2), half away from zero."""
    return c.cast(CENTS)


def micros(c: Column) -> Column:
    """Round to DECIMAL(21,6), half away from zero."""
    return c.cast(MICROS)


def day_number(c: Column | str) -> Column:
    """Days since 1970-01-01: an integer order key for range frames over dates."""
    return F.unix_date(F.col(c) if isinstance(c, str) else c)


def true_or_false(c: Column) -> Column:
    """Three-valued predicate to two values: NULL counts as false."""
    return F.coalesce(c, F.lit(False))


def lost_amount(units: Column, price: Column, baseline: Column) -> Column:
    """max(baseline - units, 0) x price in cents; 0 when any input is NULL.

    Negative units (returns) raise the shortfall; units above the baseline
    give 0.
    """
    shortfall = F.greatest(baseline - units, F.lit(0).cast(CENTS))
    return (F.when(units.isNull() | price.isNull() | baseline.isNull(), F.lit(0).cast(CENTS))
            .otherwise(cents(shortfall * price)))


def week_start(c: Column, first_day: str = "Saturday") -> Column:
    """The first day of the week containing ``c``, weeks starting on ``first_day``."""
    names = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]
    first = names.index(first_day.capitalize()) + 1  # dayofweek numbering, Sunday = 1
    return F.date_sub(c, (F.dayofweek(c) - F.lit(first) + F.lit(7)) % 7)


def rank_of(fraction: float, n: Column) -> Column:
    """The ascending rank ceil(fraction x n) that a discrete percentile reads."""
    return F.ceil(F.lit(fraction) * n)
