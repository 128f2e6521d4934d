"""Store peer groups: stores that steadily sell an item in its top or middle tier.

Over a trailing window of weeks, each store-item day is tiered by where its
quantity falls among all stores' days of the same item (the item's P60 and
P80); stores that sit in a tier on enough days form that tier's peer group.
Built on supplied baselines the groups feed the low-expected-sales alerts;
built on units sold they are a snapshot for screening invalid alerts.

Per-item percentiles are grouped ``percentile_approx`` aggregates, which
combine partial digests before the shuffle, so an item carried by every store
never lands whole in one task; the small per-item results are joined back
(adaptive execution broadcasts them when they are small at run time).  With
the default accuracy the result is exact for groups below ~50,000 rows and
within n/100,000 ranks above.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.schemas import CENTS, DATE, ITEM, STORE, SUPPLIED

ACCURACY = 100_000


def grouping_input(facts: DataFrame, stores: DataFrame, items: DataFrame, measure: str,
                   as_of: dt.date, weeks: int = 12, grouping_type: str | None = None,
                   extra: Sequence[str] = ()) -> DataFrame:
    """Trailing non-negative quantities with business keys.

    ``facts`` holds one current row per (series, day) with ``measure``; rows
    dated in (as_of - 7 x weeks, as_of] with a non-NULL quantity >= 0 whose
    store and item are in the hubs are kept, as ``pos_item_qty``.
    """
    lo = as_of - dt.timedelta(days=7 * weeks)
    rows = (facts.filter((F.col(DATE) > F.lit(lo)) & (F.col(DATE) <= F.lit(as_of)))
            .filter(F.col(measure).isNotNull() & (F.col(measure) >= 0))
            .select(*extra, STORE, ITEM, DATE, F.col(measure).cast(CENTS).alias("pos_item_qty")))
    rows = (rows.join(stores.select(STORE, "organization_unit_num"), STORE)
            .join(items.select(ITEM, "retailer_item_id"), ITEM))
    cols = [*extra, "organization_unit_num", "retailer_item_id", STORE, ITEM, DATE, "pos_item_qty"]
    if grouping_type is not None:
        return rows.select(F.lit(grouping_type).alias("grouping_type"), *cols)
    return rows.select(*cols)


def item_percentiles(rows: DataFrame, fractions: Sequence[float], by: Sequence[str],
                     value: str = "pos_item_qty", accuracy: int = ACCURACY) -> DataFrame:
    """Per group ``by``: row count and the observed value at rank ceil(p x n) for each fraction."""
    pct = F.percentile_approx(value, list(fractions), accuracy)
    return (rows.groupBy(*by).agg(F.count(F.lit(1)).alias("n_rows"), pct.alias("_p"))
            .select(*by, "n_rows", *[F.col("_p")[i].alias(f"_p{i}") for i in range(len(fractions))]))


def exact_item_percentiles(rows: DataFrame, fractions: Sequence[float], by: Sequence[str],
                           value: str = "pos_item_qty") -> DataFrame:
    """As ``item_percentiles``, but exact for any number of rows.

    Rows are counted per distinct value first, so a window holds an item's distinct quantities, not its rows.
    """
    counts = rows.filter(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*by)
    running = (counts.withColumn("_upto", F.sum("_n").over(w.orderBy(value)))
               .withColumn("n_rows", F.sum("_n").over(w)))
    # decimal fractions: a double would move the rank of 0.6 x 5 by one
    rank = [F.ceil(F.lit(Decimal(str(f))) * F.col("n_rows")) for f in fractions]
    return running.groupBy(*by).agg(
        F.max("n_rows").alias("n_rows"),
        *[F.min(F.when(F.col("_upto") >= r, F.col(value))).alias(f"_p{i}") for i, r in enumerate(rank)])


def sales_tiers(rows: DataFrame, high: float = 0.8, mid: float = 0.6, minimum: float = 3,
                by: Sequence[str] = ("grouping_type",)) -> DataFrame:
    """Label each row ``top``, ``middle`` or ``slow`` against its item's percentiles.

    If the item's mid percentile is under ``minimum`` every row is slow;
    otherwise q <= mid is slow, mid < q <= top middle and q > top top.
    """
    keys = [*by, ITEM]
    p = (exact_item_percentiles(rows, [mid, high], keys)
         .select(*keys, F.col("_p0").cast("double").alias("mid_threshold_qty"),
                 F.col("_p1").cast("double").alias("top_threshold_qty")))
    q = F.col("pos_item_qty").cast("double")
    m, t = F.col("mid_threshold_qty"), F.col("top_threshold_qty")
    tier = (F.when(m < F.lit(float(minimum)), F.lit("slow"))
            .when(q <= m, F.lit("slow"))
            .when(q <= t, F.lit("middle"))
            .otherwise(F.lit("top")))
    return rows.join(p, keys).withColumn("group_nm", tier)


def membership_counts(tiers: DataFrame, weeks: int = 12, percentile: float = 0.8,
                      min_days_ratio: float = 0.4, by: Sequence[str] = ("grouping_type",),
                      accuracy: int = ACCURACY, carry: Sequence[str] = ()) -> DataFrame:
    """Days per (item, store, tier) in a non-slow tier, the tier's threshold and whether it is kept.

    The threshold is the count at rank ceil(percentile x s) over the tier's s
    stores; a store is kept when its days reach the threshold and the
    threshold reaches 7 x weeks x min_days_ratio.  ``carry`` names columns
    that depend only on (item, store), kept through the count.
    """
    keys = [*by, ITEM, "group_nm"]
    days = (tiers.filter(F.col("group_nm") != "slow")
            .groupBy(*keys, STORE, *carry).agg(F.count(F.lit(1)).cast("int").alias("days_in_group_num")))
    thr = (days.groupBy(*keys)
           .agg(F.percentile_approx("days_in_group_num", percentile, accuracy).cast("int")
                .alias("membership_threshold_num")))
    floor = 7 * weeks * min_days_ratio
    kept = ((F.col("days_in_group_num") >= F.col("membership_threshold_num"))
            & (F.col("membership_threshold_num") >= F.lit(floor)))
    return days.join(thr, keys).withColumn("kept", kept)


def peer_groups(rows: DataFrame, weeks: int = 12, high: float = 0.8, mid: float = 0.6,
                minimum: int = 3, percentile: float = 0.8, min_days_ratio: float = 0.4,
                by: Sequence[str] = ("grouping_type",), source: str = SUPPLIED,
                accuracy: int = ACCURACY) -> DataFrame:
    """Stable peer groups from :func:`grouping_input` rows: one row per kept (series, tier)."""
    tiers = sales_tiers(rows, high, mid, minimum, by)
    # business keys depend on the store and item, thresholds on the item: carried through the count
    carry = ["organization_unit_num", "retailer_item_id", "mid_threshold_qty", "top_threshold_qty"]
    counts = membership_counts(tiers, weeks, percentile, min_days_ratio, by, accuracy, carry)
    return (counts.filter("kept")
            .select(*by, "organization_unit_num", "retailer_item_id", STORE, ITEM, "group_nm",
                    F.lit(int(minimum)).alias("minimum_pos_item_qty"), "mid_threshold_qty",
                    "top_threshold_qty", "days_in_group_num", "membership_threshold_num",
                    F.lit(source).alias("record_source_code")))


#: Size of a sketch. Ranks read from merged sketches are off by less than one in a thousand.
SKETCH_SIZE = 8192


def quantity_sketches(rows: DataFrame, keys: Sequence[str], value: str = "pos_item_qty") -> DataFrame:
    """One quantile sketch of each day's quantities per ``keys``, with their number ``n_rows``.

    Sketches can be stored and merged, so a percentile of many weeks needs no second look at the
    rows. Days with few rows keep all of them, so small items stay exact.
    """
    return (rows.filter(F.col(value).isNotNull()).groupBy(*keys, DATE)
            .agg(F.count(F.lit(1)).alias("n_rows"), F.kll_sketch_agg_double(F.col(value).cast("double"), F.lit(SKETCH_SIZE)).alias("sketch")))


def rolling_percentiles(sketches: DataFrame, ends: Sequence[dt.date], keys: Sequence[str], fractions: dict[str, float], weeks: int = 12) -> DataFrame:
    """Percentiles over the ``weeks`` up to each of ``ends``, from daily :func:`quantity_sketches`.

    ``fractions`` names the columns. Only sketches are read and shuffled, one for each day and key.
    """
    into = F.filter(F.array(*map(F.lit, ends)), lambda end: (F.col(DATE) <= end) & (F.col(DATE) > F.date_sub(end, 7 * weeks)))
    merged = (sketches.withColumn("as_of_dt", F.explode(into)).groupBy(*keys, "as_of_dt")
              .agg(F.sum("n_rows").alias("n_rows"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch")))
    found = [F.kll_sketch_get_quantile_double("sketch", F.lit(f)).cast(CENTS).alias(name) for name, f in fractions.items()]
    return merged.select(*keys, "as_of_dt", "n_rows", *found)
