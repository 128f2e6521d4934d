"""Tables that a stream keeps current: monthly snapshots of the newest rows, and the changes since.

Every micro-batch appends its rows as one change set.  Every ``every`` batches the change sets of
that time are merged into new snapshots of the months that they touch, one row per key.  A reader
names the months it needs and opens their snapshots and at most ``every`` change sets, however long
the stream has run and however often a row was restated.

Folders, named by the batch that wrote them::

    changes/<batch>                    the batch's rows
    snapshots/<batch>/month=<month>    the newest row of each key of that month
    index/<batch>                      the batch that wrote each month's snapshot, written last

Batches are numbered from 0 without gaps and are read as of a batch, so one that is replayed after a
failure sees what it saw before; rows that it writes twice count once.  Nothing is deleted: snapshots
that the two newest indexes don't name are no longer read and can be expired by the storage.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwatch.operators.versions import latest
from shelfwatch.schemas import DATE

_INDEX = "month date, batch long"


def months_of(rows: DataFrame, back: int = 0, ahead: int = 0) -> list[dt.date]:
    """First days of the months with a date of ``rows``, or with one up to ``back`` days earlier or ``ahead`` days later.

    Both reaches are below 28 days, so the ends of each date's range name all its months.
    """
    ends = F.array(*(F.trunc(F.date_add(DATE, days), "month") for days in (-back, 0, ahead)))
    found = rows.where(F.col(DATE).isNotNull()).select(F.explode(ends).alias("month")).distinct()
    return sorted(row.month for row in found.collect())


def within_months(rows: DataFrame, months: Iterable[dt.date]) -> DataFrame:
    """The rows dated in any of the months, as ranges of dates that a scan can skip files by."""
    ranges: list[tuple[dt.date, dt.date]] = []
    for month in sorted(months):
        after = (month + dt.timedelta(days=32)).replace(day=1)
        if ranges and ranges[-1][1] == month:
            ranges[-1] = (ranges[-1][0], after)
        else:
            ranges.append((month, after))
    tests = [(F.col(DATE) >= F.lit(start)) & (F.col(DATE) < F.lit(end)) for start, end in ranges]
    return rows.where(reduce(lambda a, b: a | b, tests, F.lit(False)))


class CurrentRows:
    """The newest row of each key by the column ``newest``, under ``root``."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType | str, keys: Sequence[str], newest: str, every: int = 16):
        self.spark, self.root = spark, root
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys, self.newest, self.every = list(keys), newest, every

    def add(self, rows: DataFrame, batch: int) -> None:
        """Append a batch's rows, and renew the snapshots if it is the last of its ``every`` batches."""
        rows.select(*self.schema.names).write.mode("append").parquet(f"{self.root}/changes/{batch}")
        if (batch + 1) % self.every:
            return
        touched = months_of(self._changes(self._merged(batch) + 1, batch))
        if touched:
            (self.read(batch, touched).withColumn("month", F.trunc(DATE, "month")).hint("rebalance", F.col("month"))
             .write.mode("append").partitionBy("month").parquet(f"{self.root}/snapshots/{batch}"))
        index = self._snapshots(batch) | dict.fromkeys(touched, batch)
        self.spark.createDataFrame(list(index.items()), _INDEX).coalesce(1).write.mode("append").parquet(f"{self.root}/index/{batch}")

    def read(self, batch: int, months: Sequence[dt.date] | None = None) -> DataFrame:
        """The newest rows as of ``batch``, of the given months or of all."""
        return latest(self.candidates(batch, months).drop("touched"), self.keys, self.newest)

    def candidates(self, batch: int, months: Sequence[dt.date] | None = None) -> DataFrame:
        """The rows that :meth:`read` takes the newest of; those that came with ``batch`` itself are ``touched``."""
        held = self._snapshots(batch)
        paths = [f"{self.root}/snapshots/{by}/month={month}" for month, by in held.items() if months is None or month in months]
        rows = self._changes(batch, batch).withColumn("touched", F.lit(True))
        if batch - 1 > self._merged(batch):
            rows = rows.unionByName(self._changes(self._merged(batch) + 1, batch - 1).withColumn("touched", F.lit(False)))
        if months is not None:
            rows = within_months(rows, months)
        if paths:
            rows = rows.unionByName(self.spark.read.schema(self.schema).parquet(*paths).withColumn("touched", F.lit(False)))
        return rows

    def last_batch(self) -> int | None:
        """The newest batch that has written rows."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/changes")
        files = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return max((int(f.getPath().getName()) for f in files.listStatus(path)), default=None) if files.exists(path) else None

    def current(self) -> DataFrame:
        """The newest rows as of the last batch."""
        last = self.last_batch()
        return self.spark.createDataFrame([], self.schema) if last is None else self.read(last)

    def _merged(self, batch: int) -> int:
        """The last batch before ``batch`` that renewed snapshots, or -1."""
        return batch // self.every * self.every - 1

    def _changes(self, first: int, last: int) -> DataFrame:
        """All rows that came with the batches from ``first`` to ``last``."""
        return self.spark.read.schema(self.schema).parquet(*(f"{self.root}/changes/{b}" for b in range(first, last + 1)))

    def _snapshots(self, batch: int) -> dict[dt.date, int]:
        """The batch that wrote each month's snapshot, as ``batch`` reads them."""
        merged = self._merged(batch)
        if merged < 0:
            return {}
        return {row.month: row.batch for row in self.spark.read.schema(_INDEX).parquet(f"{self.root}/index/{merged}").collect()}
