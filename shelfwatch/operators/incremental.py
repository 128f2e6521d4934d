"""Incremental processing: pending dates, high-water marks and change detection.

Every daily stage keeps a high-water mark, the newest audit ``load_ts`` it has
consumed.  A run freezes the dates loaded after the mark, works on them, writes
its output and only then advances the mark, so a run that stops early is
simply repeated; :func:`new_keys` and :func:`changed_rows` make the repeat
harmless.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.schemas import DATE, LOAD_TS


def pending_dates(audit: DataFrame, mark: dt.datetime | None, latest_only: bool = True) -> DataFrame:
    """Sales dates loaded after ``mark``.

    With ``latest_only`` one row per date with its newest later load; otherwise
    every distinct (date, load) after the mark.  ``mark=None`` (no mark yet)
    gives no rows: a stage without a mark must be seeded by an initial load.
    """
    if mark is None:
        return audit.select(DATE, LOAD_TS).limit(0)
    later = audit.filter(F.col(LOAD_TS) > F.lit(mark)).select(DATE, LOAD_TS)
    if latest_only:
        return later.groupBy(DATE).agg(F.max(LOAD_TS).alias(LOAD_TS))
    return later.distinct()


def advance_mark(pending: DataFrame, mark: dt.datetime | None) -> DataFrame:
    """One row: the newest load time consumed, or the old mark when nothing was pending.

    The mark never moves backwards.
    """
    newest = pending.agg(F.max(LOAD_TS).alias("_m"))
    old = F.lit(mark).cast("timestamp") if mark is not None else F.lit(None).cast("timestamp")
    return newest.select(F.greatest(F.col("_m"), old).alias(LOAD_TS))


#: The runs of days each daily stage reads around a pending date: (name, first offset, last offset).
STAGE_WINDOWS = (("phantom", -4, 0), ("voids", -1, 0), ("cleanup", -21, 0), ("forecast", 1, 7))


def expand_dates(dates: DataFrame, windows=STAGE_WINDOWS, date_column: str = DATE) -> DataFrame:
    """Each date to the calendar days of each window: (pending_dt, window_nm, sales_dt)."""
    spec = F.array(*[F.struct(F.lit(n).alias("n"), F.lit(a).alias("a"), F.lit(b).alias("b"))
                     for n, a, b in windows])
    return (dates.select(F.col(date_column).alias("pending_dt"), F.explode(spec).alias("w"))
            .select("pending_dt", F.col("w.n").alias("window_nm"),
                    F.explode(F.sequence(F.date_add("pending_dt", F.col("w.a")),
                                         F.date_add("pending_dt", F.col("w.b")))).alias(DATE)))


def collect_dates(dates: DataFrame, column: str = DATE) -> list[dt.date]:
    """The frozen work list of a run.  Bounded by the calendar, so it may live on the driver."""
    return sorted(r[0] for r in dates.select(column).distinct().collect())


def new_keys(batch: DataFrame, existing: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``batch`` whose key is not stored yet: the first write wins."""
    return batch.join(existing.select(*keys).distinct(), list(keys), "left_anti")


def changed_rows(batch: DataFrame, existing: DataFrame, keys: Sequence[str],
                 values: Sequence[str], order: str = LOAD_TS) -> DataFrame:
    """Rows of ``batch`` that are new or differ, NULL-safely, from the newest stored version."""
    from shelfwatch.operators.versions import latest
    current = latest(existing.select(*keys, *values, order), keys, order, tie_break=list(values))
    cond = [batch[k] == current[k] for k in keys] + [batch[v].eqNullSafe(current[v]) for v in values]
    return batch.join(current, cond, "left_anti")


def add_source_column(df: DataFrame, source: str, column: str = "record_source_cd") -> DataFrame:
    """A legacy table with a constant baseline-source column appended."""
    return df.withColumn(column, F.lit(source))


def reconcile_counts(spark: SparkSession, **tables: DataFrame) -> DataFrame:
    """Labelled row counts, one row per table: (table_nm, row_count)."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_nm"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def changed_partitions(stored: DataFrame, current: DataFrame, partition: str, columns: Sequence[str]) -> DataFrame:
    """The values of ``partition`` whose rows differ between two tables, whatever their order.

    Each partition is summed up by its number of rows and two checksums, so only these are compared.
    """
    row = F.xxhash64(*columns)
    sums = [df.groupBy(partition).agg(F.count(F.lit(1)).alias(f"{side}_n"), F.sum(row.cast("decimal(20,0)")).alias(f"{side}_sum"), F.bit_xor(row).alias(f"{side}_xor"))
            for side, df in (("stored", stored), ("current", current))]
    same = [F.col(f"stored_{c}").eqNullSafe(F.col(f"current_{c}")) for c in ("n", "sum", "xor")]
    return sums[0].join(sums[1], partition, "full").filter(~(same[0] & same[1] & same[2])).select(partition)


def row_differences(stored: DataFrame, current: DataFrame, partition: str, key: Sequence[str], values: Sequence[str]) -> DataFrame:
    """How two tables with unique keys differ in each partition: rows on either side, missing, extra and changed ones."""
    sides = [df.select(partition, *key, F.struct(*values).alias(side)) for side, df in (("stored", stored), ("current", current))]
    old, new = F.col("stored"), F.col("current")
    return sides[0].join(sides[1], [partition, *key], "full").groupBy(partition).agg(
        F.count(old).alias("stored_row_count"), F.count(new).alias("current_row_count"), F.count_if(old.isNull()).alias("missing_row_count"),
        F.count_if(new.isNull()).alias("extra_row_count"), F.count_if(old.isNotNull() & new.isNotNull() & ~old.eqNullSafe(new)).alias("changed_row_count"))
