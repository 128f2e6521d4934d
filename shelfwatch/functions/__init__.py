"""Column expressions used across operators (all JVM-side built-ins)."""

from shelfwatch.functions.columns import (
    cents, micros, day_number, lost_amount, true_or_false, week_start, rank_of,
)
