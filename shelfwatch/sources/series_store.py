"""Daily facts stored by series, so that everything computed per store and item needs no shuffle.

Sales, prices and baselines are kept in three tables with the same number of buckets by store and
item.  A task reads the same bucket of all three, so the current panel, its windows and its rules run
without an exchange: the facts are shuffled once, when they are stored, not in each job that reads them.
Partitions by month let a job skip the months outside its range.

Choose ``buckets`` so that one bucket of the months that jobs usually read fits in a task.  It can't
be changed later without storing the facts anew.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.operators.versions import current_panel
from shelfwatch.schemas import DATE, ITEM, K, LOAD_TS, STORE
from shelfwatch.sources.storage import path_exists
from shelfwatch.sources.tables import Inputs

_VALUES = {
    "sales": ["pos_item_qty", "pos_amt", "on_hand_inventory_qty"],
    "prices": ["unit_price_amt"],
    "baselines": ["baseline_pos_item_qty"],
}
#: Spark keeps the buckets of a union only if the keys get new names below it.
_READ_AS = {STORE: "store_key", ITEM: "item_key"}


class SeriesStore:
    """The three facts of one folder of inputs, in tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str, buckets: int):
        self.spark, self.root = spark, root.rstrip("/")
        self.database = "series_" + uuid.uuid5(uuid.NAMESPACE_URL, self.root).hex[:16]
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.root}/_db'")
        for name, values in _VALUES.items():
            columns = ", ".join(f"{v} DECIMAL(15,2)" for v in values)
            spark.sql(f"CREATE TABLE IF NOT EXISTS {self.database}.{name} ({STORE} STRING, {ITEM} STRING, {DATE} DATE, {columns}, "
                      f"{LOAD_TS} TIMESTAMP, month DATE) USING parquet PARTITIONED BY (month) "
                      f"CLUSTERED BY ({STORE}, {ITEM}) SORTED BY ({STORE}, {ITEM}, {DATE}) INTO {buckets} BUCKETS LOCATION '{self.root}/{name}'")
            if path_exists(spark, f"{self.root}/{name}"):
                spark.catalog.recoverPartitions(f"{self.database}.{name}")
        self.buckets = buckets

    def load(self, inputs: Inputs, after: dt.datetime | None = None) -> None:
        """Add all versions, or those loaded later than ``after``. Versions that are added twice count once."""
        for name, values in _VALUES.items():
            rows = getattr(inputs, name)([*K, DATE, *values, LOAD_TS])
            if after is not None:
                rows = rows.where(F.col(LOAD_TS) > F.lit(after))
            (rows.withColumn("month", F.trunc(DATE, "month")).repartition(self.buckets, *K)
             .write.insertInto(f"{self.database}.{name}"))

    def panel(self, dates: tuple[dt.date | None, dt.date | None] = (None, None)) -> DataFrame:
        """The current panel of an inclusive range of dates, partitioned by series without a shuffle."""
        first, last = dates

        def stored(name: str) -> DataFrame:
            rows = self.spark.table(f"{self.database}.{name}")
            if first is not None:
                rows = rows.where((F.col("month") >= F.lit(first.replace(day=1))) & (F.col(DATE) >= F.lit(first)))
            if last is not None:
                rows = rows.where((F.col("month") <= F.lit(last.replace(day=1))) & (F.col(DATE) <= F.lit(last)))
            return rows.withColumnsRenamed(_READ_AS)

        panel = current_panel(*map(stored, _VALUES), keys=list(_READ_AS.values()), placed=True)
        return panel.withColumnsRenamed({new: old for old, new in _READ_AS.items()})
