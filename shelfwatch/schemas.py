"""Column names, types and fixed labels shared by every operator."""

from __future__ import annotations

from pyspark.sql.types import DecimalType

STORE = "hub_organization_unit_hk"
ITEM = "hub_retailer_item_hk"
#: The series key: one daily time series per store and item.
K = (STORE, ITEM)
DATE = "sales_dt"
LOAD_TS = "load_ts"

#: Every stored quantity, amount and cover figure.
CENTS = DecimalType(15, 2)
#: Intermediate precision for means and regression output before cents.
MICROS = DecimalType(21, 6)

#: Alert labels written into the alert tables.
PHANTOM_MSG = "Availability (Phantom Inventory/Book Stock Error)"
VOIDS_MSG = "Availability (Voids)"
SLOW_MSG = "Slow Sales"
OSA_TYPE = "OnShelfAvailability"
CLEANUP_TYPE = "Inv Cleanup"
CLEANUP_MSG = ""
LOW_EXPECTED_TYPE = "LowExpectedSales"
LOW_EXPECTED_MSG = "low expected sales"

#: Baseline sources: the supplied (external model) baseline and our LOESS one.
SUPPLIED = "drfe"
LOESS = "loess"

ALERT_COLUMNS = [STORE, ITEM, DATE, "alert_message_desc", "alert_type_nm",
                 "on_hand_inventory_qty", "lost_sales_amt", "record_source_cd"]
CLEANUP_COLUMNS = [STORE, ITEM, DATE, "alert_message_desc", "alert_type_nm",
                   "on_hand_inventory_qty", "weeks_cover_num", "lost_sales_amt",
                   "record_source_cd"]
LOW_EXPECTED_COLUMNS = [STORE, ITEM, "organization_unit_num", "retailer_item_id", DATE,
                        "group_nm", "alert_message_desc", "alert_type_nm",
                        "on_hand_inventory_qty", "lost_sales_amt", "record_source_cd"]
LOST_SALES_COLUMNS = [STORE, ITEM, DATE, "lost_sales_amt", "record_source_cd"]
GROUP_COLUMNS = ["organization_unit_num", "retailer_item_id", STORE, ITEM, "group_nm",
                 "minimum_pos_item_qty", "mid_threshold_qty", "top_threshold_qty",
                 "days_in_group_num", "membership_threshold_num", "record_source_code"]
