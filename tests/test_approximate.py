"""Approximate percentiles stay within the stated rank error of the exact ones."""

import math

import pandas as pd
from pyspark.sql import functions as F

from shelfwatch.plans import queries
from tests.helpers import data_root


def _within(values: pd.Series, got, fraction: float) -> bool:
    v = sorted(values.tolist())
    n = len(v)
    exact = math.ceil(fraction * n)
    tol = math.ceil(n / 1000)
    ranks = [i + 1 for i, x in enumerate(v) if x == got]
    return any(abs(r - exact) <= tol for r in ranks)


def test_item_percentiles(spark):
    folder = str(data_root() / "sf0.01")
    rows = queries.grouping_input(spark, folder).toPandas()
    got = queries.approximate_item_percentiles(spark, folder).toPandas()
    assert len(got) == rows.groupby(["grouping_type", "hub_retailer_item_hk"]).ngroups
    for r in got.itertuples():
        values = rows[(rows.grouping_type == r.grouping_type) & (rows.hub_retailer_item_hk == r.hub_retailer_item_hk)]
        assert r.n_rows == len(values)
        assert _within(values.pos_item_qty, r.p60_qty, 0.6) and _within(values.pos_item_qty, r.p80_qty, 0.8)
        assert r.p60_qty <= r.p80_qty


def test_tier_thresholds_are_exact_for_a_large_item(spark):
    from shelfwatch.operators.groups import exact_item_percentiles

    rows = spark.range(200_003).select(F.lit("i").alias("item"), (F.col("id") * 7 % 200_003).alias("pos_item_qty"))
    found = exact_item_percentiles(rows, [0.6, 0.8], ["item"]).first()
    # quantities are 0 to 200,002, so the value at rank r is r - 1
    assert (found["n_rows"], found["_p0"], found["_p1"]) == (200_003, 120_001, 160_002)


def test_percentiles_of_twelve_weeks_from_stored_sketches(spark):
    import datetime as dt

    from shelfwatch.operators.groups import quantity_sketches, rolling_percentiles

    end, n = dt.date(2024, 6, 30), 1_200_000
    # quantities are 0 to n - 1 in cents, spread over 84 days; the value at rank r is r - 1 cents
    rows = spark.range(n).select(F.lit("i").alias("item"), F.date_sub(F.lit(end), (F.col("id") % 84).cast("int")).alias("sales_dt"),
                                 (F.col("id") * 7919 % n / 100).cast("decimal(15,2)").alias("pos_item_qty"))
    daily = quantity_sketches(rows, ["item"]).checkpoint()
    assert daily.count() == 84
    found = rolling_percentiles(daily, [end], ["item"], {"p60": 0.6, "p80": 0.8}).first()
    assert found["n_rows"] == n
    assert abs(float(found["p60"]) * 100 - 0.6 * n) <= n / 1000 and abs(float(found["p80"]) * 100 - 0.8 * n) <= n / 1000


def test_rolling_percentiles_equal_those_of_the_rows(spark):
    import datetime as dt

    from shelfwatch.plans import runs

    folder = str(data_root() / "sf0.01")
    rows = queries.grouping_input(spark, folder).toPandas()
    got = runs.rolling_item_percentiles(spark, folder).toPandas()
    assert got.as_of_dt.nunique() == 13
    last = got[got.as_of_dt == dt.date(2024, 6, 30)]
    assert len(last) == rows.groupby(["grouping_type", "hub_retailer_item_hk"]).ngroups
    for r in last.itertuples():
        values = rows[(rows.grouping_type == r.grouping_type) & (rows.hub_retailer_item_hk == r.hub_retailer_item_hk)].pos_item_qty
        assert r.n_rows == len(values) and _within(values, r.p60_qty, 0.6) and _within(values, r.p80_qty, 0.8)
