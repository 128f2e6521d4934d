"""Lost sales: the value of the shortfall of actual units against the baseline."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.columns import lost_amount
from shelfwatch.schemas import DATE, K, SUPPLIED


def lost_sales_column() -> Column:
    """Lost sales of a panel row; NULL unless the day has sales, price and baseline rows."""
    complete = F.col("has_sales") & F.col("has_price") & F.col("has_baseline")
    return F.when(complete, lost_amount(F.col("pos_item_qty"), F.col("unit_price_amt"),
                                        F.col("baseline_pos_item_qty")))


def lost_sales(panel: DataFrame, source: str = SUPPLIED, keys: Sequence[str] = K) -> DataFrame:
    """One row per (series, day) with a sales, a price and a baseline row.

    ``lost_sales_amt`` = max(baseline - units, 0) x price, rounded to cents, or 0
    when units, price or baseline is NULL.  Zero rows are kept, since later
    rules read them.  ``panel`` is :func:`shelfwatch.operators.versions.current_panel`.
    """
    return (panel.withColumn("lost_sales_amt", lost_sales_column())
            .filter(F.col("lost_sales_amt").isNotNull())
            .select(*keys, DATE, "lost_sales_amt", F.lit(source).alias("record_source_cd")))
