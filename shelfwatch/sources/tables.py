"""Reading the input tables.

Inputs are Parquet tables in one folder, ``<folder>/<name>.parquet`` (a file
or a directory of part files, possibly partitioned by date).  Every reader
selects only the columns its caller names, so the scan's ReadSchema is pruned,
and an optional date range becomes a pushed-down filter (partition pruning
when the table is partitioned by ``sales_dt``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.schemas import DATE, ITEM, K, LOAD_TS, STORE

SALES_COLUMNS = [*K, DATE, "pos_item_qty", "pos_amt", "on_hand_inventory_qty",
                 "link_epos_summary_hk", LOAD_TS]
PRICE_COLUMNS = [*K, DATE, "unit_price_amt", LOAD_TS]
BASELINE_COLUMNS = [*K, DATE, "baseline_pos_item_qty", "model_id", "record_source_cd", LOAD_TS]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str,
               columns: Sequence[str] | None = None,
               dates: tuple[dt.date | None, dt.date | None] | None = None,
               date_column: str = DATE) -> DataFrame:
    """Scan ``name`` from ``folder``, pruned to ``columns`` and an inclusive date range."""
    df = spark.read.parquet(table_path(folder, name))
    if dates is not None:
        lo, hi = dates
        if lo is not None:
            df = df.filter(F.col(date_column) >= F.lit(lo))
        if hi is not None:
            df = df.filter(F.col(date_column) <= F.lit(hi))
    if columns is not None:
        df = df.select(*columns)
    return df


class Inputs:
    """The source tables of one tenant (or of all tenants) in one folder.

    ``restrict`` optionally narrows every keyed fact to the series of a tenant:
    a DataFrame of (store key, item key) pairs is not needed, because tenant
    scoping is a semi-join on the two hubs, applied per table.
    """

    def __init__(self, spark: SparkSession, folder: str,
                 stores: DataFrame | None = None, items: DataFrame | None = None,
                 visible_until=None, pairs: tuple[DataFrame, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder
        self._stores = stores
        self._items = items
        self.visible_until = visible_until
        self._pairs = pairs

    def _keyed(self, name: str, columns: Sequence[str], dates=None) -> DataFrame:
        df = read_table(self.spark, self.folder, name, None, dates)
        if self.visible_until is not None:
            df = df.filter(F.col(LOAD_TS) <= F.lit(self.visible_until))
        if self._stores is not None:
            df = df.join(self._stores.select(STORE), STORE, "left_semi")
        if self._items is not None:
            df = df.join(self._items.select(ITEM), ITEM, "left_semi")
        if self._pairs is not None:
            store_tenants, item_tenants = self._pairs
            df = (df.join(store_tenants.select(STORE, "tenant_cd"), STORE)
                  .join(item_tenants.select(ITEM, "tenant_cd"), [ITEM, "tenant_cd"]).drop("tenant_cd"))
        return df.select(*columns)

    def sales(self, columns: Iterable[str] = SALES_COLUMNS, dates=None) -> DataFrame:
        return self._keyed("epos_daily", list(columns), dates)

    def prices(self, columns: Iterable[str] = PRICE_COLUMNS, dates=None) -> DataFrame:
        return self._keyed("unit_price", list(columns), dates)

    def baselines(self, columns: Iterable[str] = BASELINE_COLUMNS, dates=None) -> DataFrame:
        return self._keyed("baseline_forecast", list(columns), dates)

    def audit(self) -> DataFrame:
        df = read_table(self.spark, self.folder, "load_audit", [DATE, LOAD_TS])
        if self.visible_until is not None:
            df = df.filter(F.col(LOAD_TS) <= F.lit(self.visible_until))
        return df

    def stores(self) -> DataFrame:
        df = read_table(self.spark, self.folder, "store_hub",
                        [STORE, "organization_unit_num", "retailer_cd", "country_cd"])
        if self._stores is not None:
            df = df.join(self._stores.select(STORE), STORE, "left_semi")
        return df

    def items(self) -> DataFrame:
        df = read_table(self.spark, self.folder, "item_hub", [ITEM, "retailer_item_id", "client_cd"])
        if self._items is not None:
            df = df.join(self._items.select(ITEM), ITEM, "left_semi")
        return df

    def table(self, name: str, columns: Sequence[str] | None = None) -> DataFrame:
        return read_table(self.spark, self.folder, name, columns)

    def scoped(self, stores: DataFrame, items: DataFrame) -> "Inputs":
        """The same folder narrowed to the given store and item keys."""
        return Inputs(self.spark, self.folder, stores, items, self.visible_until, self._pairs)

    def for_tenants(self, store_tenants: DataFrame, item_tenants: DataFrame) -> "Inputs":
        """The same folder narrowed to store-item pairs of the given tenants.

        ``store_tenants`` and ``item_tenants`` pair keys with ``tenant_cd``; a
        series belongs to a tenant when both its store and its item do.
        """
        return Inputs(self.spark, self.folder, self._stores, self._items, self.visible_until,
                      (store_tenants, item_tenants))

    def as_of_load(self, visible_until) -> "Inputs":
        """The same folder as it stood when ``visible_until`` was the newest load."""
        return Inputs(self.spark, self.folder, self._stores, self._items, visible_until, self._pairs)
