"""On-shelf-availability alerts: phantom inventory, voids and slow sales.

All three rules look back a few calendar days within one series.  Instead of
expanding each alert date into its run of days and joining back (a 5x fan-out
and a second shuffle), they are range windows over a day number on the
current panel, which is already hash-partitioned by the series key: one sort,
one window operator, no extra exchange.  A missing calendar day is absent from
the frame, so it breaks a run, as it must.

Rules, per series and day ``d``; a day "qualifies" only when it has a sales, a
price and a baseline row and no tested value is NULL:

* phantom inventory: d-4..d all have units = 0, baseline >= 1 and stock > 0,
  and the lost sales of d exceed 0;
* voids: d-1..d all have units = 0 and baseline >= 2, lost sales of d > 0;
* slow sales: the lost sales of d-1 and d, whichever exist, sum to more than 0.

One alert per (series, day): phantom before voids before slow sales.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.columns import day_number, true_or_false
from shelfwatch.operators.lost_sales import lost_sales_column
from shelfwatch.schemas import (DATE, ITEM, K, OSA_TYPE, PHANTOM_MSG, SLOW_MSG, STORE, SUPPLIED,
                                VOIDS_MSG, CENTS)


def _days_passing(days: int, test: Column, w) -> Column:
    """How many of the ``days`` calendar days ending today pass ``test``."""
    return F.count(F.when(true_or_false(test), F.lit(1))).over(w.rangeBetween(-(days - 1), 0))


def shelf_flags(panel: DataFrame, keys: Sequence[str] = K, phantom_days: int = 5,
                phantom_min_baseline: float = 1, voids_days: int = 2,
                voids_min_baseline: float = 2) -> DataFrame:
    """The panel with lost sales and the three rules evaluated on every row.

    Adds ``lost_sales_amt`` (NULL without all three inputs), ``phantom``,
    ``phantom_without_stock``, ``voids``, ``slow_sales_amt`` (the two-day sum)
    and ``next_day_gap`` (no panel row on the following day).  All window
    expressions share one partitioning and order and sit in one projection,
    so they run in a single sort and window pass.
    """
    w = Window.partitionBy(*keys).orderBy(day_number(DATE))
    units, base, stock = F.col("pos_item_qty"), F.col("baseline_pos_item_qty"), F.col("on_hand_inventory_qty")
    complete = F.col("has_sales") & F.col("has_price") & F.col("has_baseline")
    idle = complete & (units == 0)
    phantom_test = idle & (base >= F.lit(phantom_min_baseline))
    with_lost = panel.withColumn("lost_sales_amt", lost_sales_column())
    lost = F.col("lost_sales_amt")
    counted = with_lost.select(
        "*",
        _days_passing(phantom_days, phantom_test & (stock > 0), w).alias("_phantom_days"),
        _days_passing(phantom_days, phantom_test, w).alias("_phantom_any_stock_days"),
        _days_passing(voids_days, idle & (base >= F.lit(voids_min_baseline)), w).alias("_void_days"),
        F.sum(lost).over(w.rangeBetween(-1, 0)).cast(CENTS).alias("slow_sales_amt"),
        F.lead(day_number(DATE)).over(w).alias("_next_day"))
    positive = true_or_false(lost > 0)
    return (counted
            .withColumn("phantom", (F.col("_phantom_days") == phantom_days) & positive)
            .withColumn("phantom_without_stock", (F.col("_phantom_any_stock_days") == phantom_days) & positive)
            .withColumn("voids", (F.col("_void_days") == voids_days) & positive)
            .withColumn("next_day_gap", F.coalesce(F.col("_next_day") != day_number(DATE) + 1, F.lit(True)))
            .drop("_phantom_days", "_phantom_any_stock_days", "_void_days", "_next_day"))


def _flag_rows(flags: DataFrame, flag: str, keys: Sequence[str]) -> DataFrame:
    return flags.filter(F.col(flag)).select(*keys, DATE, "lost_sales_amt")


def phantom_inventory(flags: DataFrame, keys: Sequence[str] = K, require_stock: bool = True) -> DataFrame:
    """Days ending five running days of stock, demand and no sale; amount is that day's loss."""
    return _flag_rows(flags, "phantom" if require_stock else "phantom_without_stock", keys)


def availability_voids(flags: DataFrame, keys: Sequence[str] = K) -> DataFrame:
    """Days ending two running days of solid demand and no sale; amount is that day's loss."""
    return _flag_rows(flags, "voids", keys)


def slow_sales(flags: DataFrame, keys: Sequence[str] = K) -> DataFrame:
    """Days whose lost sales over the day and the day before sum to more than 0.

    The day needs no row of its own: a loss on the last day of a run also
    raises an alert on the following, empty, day.
    """
    own = F.struct(F.col(DATE).alias("d"), F.col("slow_sales_amt").alias("amt"))
    following = F.when(F.col("next_day_gap") & (F.col("lost_sales_amt") > 0),
                       F.struct(F.date_add(F.col(DATE), 1).alias("d"),
                                F.col("lost_sales_amt").alias("amt")))
    return (flags.select(*keys, F.explode(F.array(own, following)).alias("c"))
            .filter(F.col("c").isNotNull() & (F.col("c.amt") > 0))
            .select(*keys, F.col("c.d").alias(DATE), F.col("c.amt").alias("lost_sales_amt")))


def shelf_alerts(flags: DataFrame, keys: Sequence[str] = K, source: str = SUPPLIED, carry: Sequence[str] = (),
                 quiet: bool = False) -> DataFrame:
    """One prioritised alert per (series, day) that has a sales row, with the columns ``carry`` of its day.

    A slow-sales alert needs a sales row on its day but not a lost-sales row
    there: its loss may come from the day before.  With ``quiet``, days without
    an alert are returned too; their message is NULL.
    """
    msg = (F.when(F.col("phantom"), F.lit(PHANTOM_MSG))
           .when(F.col("voids"), F.lit(VOIDS_MSG))
           .when(F.col("slow_sales_amt") > 0, F.lit(SLOW_MSG)))
    amount = F.when(F.col("phantom") | F.col("voids"), F.col("lost_sales_amt")).otherwise(F.col("slow_sales_amt"))
    return (flags.filter(F.col("has_sales"))
            .withColumn("alert_message_desc", msg)
            .filter(F.col("alert_message_desc").isNotNull() | F.lit(quiet))
            .select(*keys, DATE, "alert_message_desc", F.lit(OSA_TYPE).alias("alert_type_nm"),
                    "on_hand_inventory_qty", amount.alias("lost_sales_amt"),
                    F.lit(source).alias("record_source_cd"), *carry))


def revised_alerts(panel: DataFrame, reach: int = 4, keys: Sequence[str] = K) -> DataFrame:
    """The alerts of each ``touched`` day and the ``reach`` days after it, and the days among them without one.

    ``is_alert`` tells them apart. All is found in the panel's own partitions.
    """
    before = Window.partitionBy(*keys).orderBy(day_number(DATE)).rangeBetween(-reach, 0)
    affected = shelf_flags(panel, keys).withColumn("_affected", F.max("touched").over(before)).filter("_affected")
    return shelf_alerts(affected, keys, quiet=True).withColumn("is_alert", F.col("alert_message_desc").isNotNull())


def weekly_alert_summary(alerts: DataFrame, stores: DataFrame, week_start_day: str = "Saturday") -> DataFrame:
    """Alerts per store, week and message: how many and the lost sales at stake.

    A follow-up list for field teams: weeks start on ``week_start_day``; the
    store number comes from the store hub (alerts of unknown stores drop out).
    """
    from shelfwatch.functions.columns import week_start
    return (alerts.join(stores.select("hub_organization_unit_hk", "organization_unit_num"),
                        "hub_organization_unit_hk")
            .groupBy("organization_unit_num", week_start(F.col(DATE), week_start_day).alias("wk_strt_date"),
                     "alert_message_desc")
            .agg(F.count(F.lit(1)).alias("alert_count"),
                 F.countDistinct("hub_retailer_item_hk").alias("item_count"),
                 F.sum("lost_sales_amt").cast("decimal(25,2)").alias("lost_sales_amt")))


def alert_episodes(alerts: DataFrame, newest: dt.date | None, keys: Sequence[str] = K, carry: Sequence[str] = ()) -> DataFrame:
    """Empty-shelf cases: runs of phantom-inventory and void alerts of a series on consecutive days.

    A day without such an alert ends a case; slow-sales alerts don't count. The message and the
    columns ``carry`` are those of the last day. A case is open when it lasts until ``newest``, the newest sales date.
    """
    w = Window.partitionBy(*keys).orderBy(DATE)
    return (alerts.filter(F.col("alert_message_desc").isin(PHANTOM_MSG, VOIDS_MSG))
            .withColumn("_run", F.date_sub(F.col(DATE), F.row_number().over(w)))
            .groupBy(*keys, "_run")
            .agg(F.min(DATE).alias("start_dt"), F.max(DATE).alias("end_dt"), F.count(F.lit(1)).cast("int").alias("day_num"),
                 *(F.max_by(c, DATE).alias(c) for c in ("alert_message_desc", *carry)),
                 F.sum("lost_sales_amt").cast("decimal(25,2)").alias("lost_sales_amt"))
            .drop("_run")
            .withColumn("is_open", true_or_false(F.col("end_dt") == F.lit(newest).cast("date"))))


def recoveries(panel: DataFrame, keys: Sequence[str] = K) -> DataFrame:
    """The panel with the first later date on which each row's series sold again (``recovery_dt``)."""
    later = Window.partitionBy(*keys).orderBy(F.desc(DATE)).rowsBetween(Window.unboundedPreceding, -1)
    return panel.withColumn("recovery_dt", F.min(F.when(F.col("pos_item_qty") > 0, F.col(DATE))).over(later))


def follow_up(cases: DataFrame, visits: DataFrame) -> DataFrame:
    """Each empty-shelf case with its next sale and the first store visit between its start and that sale.

    ``cases`` is :func:`alert_episodes` with the ``recovery_dt`` of :func:`recoveries`, ``visits`` one
    row per store with the array ``visit_dates``. Without a later sale, any visit from the start on counts.
    """
    found = (cases.join(visits, STORE, "left")
             .withColumn("visit_dt", F.array_min(F.filter("visit_dates", lambda d: d >= F.col("start_dt"))))
             .withColumn("visit_dt", F.when(F.coalesce(F.col("visit_dt") <= F.col("recovery_dt"), F.lit(True)), F.col("visit_dt"))))
    return found.select(*K, "start_dt", "end_dt", "lost_sales_amt", "visit_dt", "recovery_dt",
                        F.datediff("recovery_dt", "start_dt").alias("empty_day_num"),
                        F.datediff("recovery_dt", "visit_dt").alias("visit_to_sale_day_num"))


def most_valuable(alerts: DataFrame, by: Sequence[str], number: int = 5) -> DataFrame:
    """The ``number`` alerts with the greatest amount of each group ``by``, counted from 1 in ``priority_num``.

    Alerts without an amount above 0 drop out; equal amounts go by the smaller item key.
    """
    order = Window.partitionBy(*by).orderBy(F.desc("lost_sales_amt"), ITEM)
    return alerts.filter("lost_sales_amt > 0").withColumn("priority_num", F.row_number().over(order)).filter(F.col("priority_num") <= number)
