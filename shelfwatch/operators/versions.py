"""Current state of versioned tables.

Facts arrive as append-only versions: a reloaded sales date brings rows with
the same key and a later ``load_ts``.  Readers want the newest version of each
key.  Two forms are offered:

* :func:`latest` keeps whole rows, newest first with a deterministic tie-break
  (``row_number() = 1``, which Spark plans as a group limit with a partial
  top-1 before the shuffle).
* :func:`current_panel` fuses the three daily facts (sales, price, baseline)
  into one row per series and day.  The three sources are unioned and shuffled
  once by the series key; ``max_by`` then picks each source's newest values in
  a hash aggregate.  Because the data is hash-partitioned by the series key,
  the aggregate by (series, day) and every later window by series reuse that
  single exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.schemas import CENTS, DATE, K, LOAD_TS
from shelfwatch.sources.storage import file_bytes


def latest(df: DataFrame, keys: Sequence[str], order: str = LOAD_TS,
           tie_break: Sequence[str] | None = None) -> DataFrame:
    """The newest row of each key by ``order``; ties broken by ``tie_break`` columns."""
    tie = list(tie_break) if tie_break is not None else [c for c in df.columns
                                                          if c not in keys and c != order]
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc_nulls_last(),
                                          *[F.col(c).desc_nulls_last() for c in tie])
    return (df.withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") == 1).drop("_rn"))


def _newest(value: str, source: Column, tag: str) -> Column:
    return F.max_by(F.col(value), F.when(source == tag, F.col(LOAD_TS)))


#: Bytes of input files for each partition of a panel: about fifty thousand rows.
PART_BYTES = 2**20


def by_series(rows: DataFrame, keys: Sequence[str] = K, least: int = 0) -> DataFrame:
    """``rows`` partitioned by series, in partitions that don't grow with the input; ``least`` of them or more.

    Hash keys shrink to a few bytes in a shuffle, so partitions merged by their shuffled size
    would take fifty times as much memory. With few series in each, they also shrink best.
    """
    number = -(-file_bytes(rows) // PART_BYTES)
    if number < 2:
        return rows.repartition(*keys)
    return rows.repartition(max(number, least, rows.sparkSession.sparkContext.defaultParallelism), *keys)


def by_day(rows: DataFrame, keys: Sequence[str] = K) -> DataFrame:
    """``rows`` partitioned by series and day, to be joined on both, in partitions that don't grow with the input.

    A join keeps these partitions only if it would not make more itself.
    """
    return by_series(rows, [*keys, DATE], int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def current_panel(sales: DataFrame | None, prices: DataFrame | None = None,
                  baselines: DataFrame | None = None, keys: Sequence[str] = K,
                  baseline_column: str = "baseline_pos_item_qty", placed: bool = False, place=by_series) -> DataFrame:
    """One row per (series, day) present in any input, with each input's newest version.

    Columns: keys, ``sales_dt``, ``has_sales``, ``has_price``, ``has_baseline``,
    ``pos_item_qty``, ``pos_amt``, ``on_hand_inventory_qty``, ``unit_price_amt``,
    ``baseline_pos_item_qty`` and ``sales_load_ts``.  A value is NULL when its
    input has no row that day or when the newest version holds NULL.  Any input
    may be omitted.  Inputs need a ``load_ts`` column; exact copies are harmless.
    The result is hash-partitioned by ``keys``; ``placed`` inputs are so already. Where each day
    is joined to other rows and none looks at its series, ``place`` is :func:`by_day`.

    If ``sales`` marks rows as ``touched``, so are the days that have such a row.
    """
    keys = list(keys)
    parts = []
    null_dec = F.lit(None).cast(CENTS)

    marks = ["touched"] if sales is not None and "touched" in sales.columns else []

    def shape(df, tag, qty=None, amt=None, stock=None, price=None, base=None):
        return df.select(*keys, DATE, LOAD_TS, F.lit(tag).alias("_src"), *((F.col(m) if tag == "s" else F.lit(False)).alias(m) for m in marks),
                         (F.col(qty) if qty else null_dec).cast(CENTS).alias("pos_item_qty"),
                         (F.col(amt) if amt else null_dec).cast(CENTS).alias("pos_amt"),
                         (F.col(stock) if stock else null_dec).cast(CENTS).alias("on_hand_inventory_qty"),
                         (F.col(price) if price else null_dec).cast(CENTS).alias("unit_price_amt"),
                         (F.col(base) if base else null_dec).cast(CENTS).alias("baseline_pos_item_qty"))

    if sales is not None:
        parts.append(shape(sales, "s", qty="pos_item_qty",
                           amt="pos_amt" if "pos_amt" in sales.columns else None,
                           stock="on_hand_inventory_qty" if "on_hand_inventory_qty" in sales.columns else None))
    if prices is not None:
        parts.append(shape(prices, "p", price="unit_price_amt"))
    if baselines is not None:
        parts.append(shape(baselines, "b", base=baseline_column))
    unioned = parts[0]
    for p in parts[1:]:
        unioned = unioned.unionByName(p)
    src = F.col("_src")
    return ((unioned if placed else place(unioned, keys))
            .groupBy(*keys, DATE)
            .agg(*(F.max(m).alias(m) for m in marks), F.max(F.when(src == "s", F.col(LOAD_TS))).alias("sales_load_ts"),
                 F.max(F.when(src == "p", F.col(LOAD_TS))).alias("_price_ts"),
                 F.max(F.when(src == "b", F.col(LOAD_TS))).alias("_base_ts"),
                 _newest("pos_item_qty", src, "s").alias("pos_item_qty"),
                 _newest("pos_amt", src, "s").alias("pos_amt"),
                 _newest("on_hand_inventory_qty", src, "s").alias("on_hand_inventory_qty"),
                 _newest("unit_price_amt", src, "p").alias("unit_price_amt"),
                 _newest("baseline_pos_item_qty", src, "b").alias("baseline_pos_item_qty"))
            .withColumn("has_sales", F.col("sales_load_ts").isNotNull())
            .withColumn("has_price", F.col("_price_ts").isNotNull())
            .withColumn("has_baseline", F.col("_base_ts").isNotNull())
            .drop("_price_ts", "_base_ts"))


def attach_baseline(panel: DataFrame, baselines: DataFrame, keys: Sequence[str] = K,
                    column: str = "baseline_pos_item_qty") -> DataFrame:
    """Replace the panel's baseline with ``baselines`` (one row per series and day).

    The two inputs are unioned and merged by (series, day); when both are
    partitioned by the series key, as the panel and the LOESS output are, the
    merge needs no further shuffle.  Target days without a panel row appear
    with only a baseline.
    """
    value_cols = ["pos_item_qty", "pos_amt", "on_hand_inventory_qty", "unit_price_amt",
                  "sales_load_ts", "has_sales", "has_price"]
    left = panel.select(*keys, DATE, *value_cols, F.lit(None).cast(CENTS).alias(column),
                        F.lit(False).alias("has_baseline"))
    right = baselines.select(*keys, DATE, *[F.lit(None).cast(panel.schema[c].dataType).alias(c)
                                            for c in value_cols],
                             F.col(column).cast(CENTS).alias(column), F.lit(True).alias("has_baseline"))
    both = left.unionByName(right)
    return both.groupBy(*keys, DATE).agg(
        *[F.max(c).alias(c) if c.startswith("has_") else F.first(c, ignorenulls=True).alias(c)
          for c in value_cols],
        F.first(column, ignorenulls=True).alias(column), F.max("has_baseline").alias("has_baseline"))
