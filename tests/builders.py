"""Small hand-made inputs for operator tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

SALES_DDL = ("hub_organization_unit_hk STRING, hub_retailer_item_hk STRING, sales_dt DATE, "
             "pos_item_qty DECIMAL(15,2), pos_amt DECIMAL(15,2), on_hand_inventory_qty DECIMAL(15,2), "
             "load_ts TIMESTAMP")
PRICE_DDL = ("hub_organization_unit_hk STRING, hub_retailer_item_hk STRING, sales_dt DATE, "
             "unit_price_amt DECIMAL(15,2), load_ts TIMESTAMP")
BASE_DDL = ("hub_organization_unit_hk STRING, hub_retailer_item_hk STRING, sales_dt DATE, "
            "baseline_pos_item_qty DECIMAL(15,2), load_ts TIMESTAMP")

D0 = dt.date(2024, 3, 1)
TS = dt.datetime(2024, 3, 20, 6, 0)


def dec(v):
    return None if v is None else Decimal(str(v))


def day(i: int) -> dt.date:
    return D0 + dt.timedelta(days=i)


def sales(spark: SparkSession, rows) -> DataFrame:
    """rows: (day index, units, stock[, store, item, load_ts])."""
    out = []
    for r in rows:
        i, units, stock = r[:3]
        store, item = (r[3], r[4]) if len(r) > 4 else ("S1", "I1")
        ts = r[5] if len(r) > 5 else TS
        out.append((store, item, day(i), dec(units), dec(units), dec(stock), ts))
    return spark.createDataFrame(out, SALES_DDL)


def prices(spark: SparkSession, rows) -> DataFrame:
    """rows: (day index, price[, store, item, load_ts])."""
    out = []
    for r in rows:
        store, item = (r[2], r[3]) if len(r) > 3 else ("S1", "I1")
        ts = r[4] if len(r) > 4 else TS
        out.append((store, item, day(r[0]), dec(r[1]), ts))
    return spark.createDataFrame(out, PRICE_DDL)


def baselines(spark: SparkSession, rows) -> DataFrame:
    """rows: (day index, baseline[, store, item, load_ts])."""
    out = []
    for r in rows:
        store, item = (r[2], r[3]) if len(r) > 3 else ("S1", "I1")
        ts = r[4] if len(r) > 4 else TS
        out.append((store, item, day(r[0]), dec(r[1]), ts))
    return spark.createDataFrame(out, BASE_DDL)
