"""Hand-worked cases for lost sales, shelf alerts and inventory clean-up."""

from decimal import Decimal

from pyspark.sql import functions as F

from shelfwatch.operators import lost_sales, shelf, versions
from tests.builders import TS, baselines, day, prices, sales


def _panel(spark, s, p, b):
    return versions.current_panel(sales(spark, s), prices(spark, p), baselines(spark, b))


def test_lost_sales_amounts(spark):
    # baseline 10, price 2.50; units 4, 12, -2 (a return), NULL
    s = [(0, 4, 1), (1, 12, 1), (2, -2, 1), (3, None, 1)]
    p = [(i, "2.50") for i in range(4)]
    b = [(i, 10) for i in range(4)]
    got = {r["sales_dt"]: r["lost_sales_amt"] for r in lost_sales.lost_sales(_panel(spark, s, p, b)).collect()}
    assert got == {day(0): Decimal("15.00"), day(1): Decimal("0.00"), day(2): Decimal("30.00"),
                   day(3): Decimal("0.00")}


def test_missing_input_gives_no_lost_sales_row(spark):
    s = [(0, 1, 1), (1, 1, 1)]
    p = [(0, 2)]
    b = [(0, 5), (1, 5)]
    got = lost_sales.lost_sales(_panel(spark, s, p, b)).collect()
    assert [r["sales_dt"] for r in got] == [day(0)]


def test_newest_version_wins_even_when_null(spark):
    later = TS.replace(day=25)
    s = [(0, 1, 1), (0, None, 1, "S1", "I1", later)]
    p = [(0, 2)]
    b = [(0, 5)]
    row = lost_sales.lost_sales(_panel(spark, s, p, b)).collect()[0]
    assert row["lost_sales_amt"] == Decimal("0.00")


def _alerts(spark, s, p, b):
    return {r["sales_dt"]: (r["alert_message_desc"], r["lost_sales_amt"])
            for r in shelf.shelf_alerts(shelf.shelf_flags(_panel(spark, s, p, b))).collect()}


def test_phantom_inventory_after_five_days(spark):
    s = [(i, 0, 3) for i in range(5)]
    got = _alerts(spark, s, [(i, 2) for i in range(5)], [(i, 1) for i in range(5)])
    assert got[day(4)] == ("Availability (Phantom Inventory/Book Stock Error)", Decimal("2.00"))
    assert got[day(3)] == ("Slow Sales", Decimal("4.00"))


def test_no_stock_or_gap_gives_slow_sales(spark):
    no_stock = _alerts(spark, [(i, 0, 0) for i in range(5)], [(i, 2) for i in range(5)],
                       [(i, 1) for i in range(5)])
    assert no_stock[day(4)] == ("Slow Sales", Decimal("4.00"))
    gap = _alerts(spark, [(i, 0, 3) for i in range(5) if i != 2], [(i, 2) for i in range(5)],
                  [(i, 1) for i in range(5)])
    assert gap[day(4)] == ("Slow Sales", Decimal("4.00"))


def test_voids_after_two_days(spark):
    got = _alerts(spark, [(0, 0, 0), (1, 0, 0)], [(0, 2), (1, 2)], [(0, 2), (1, 2)])
    assert got[day(1)] == ("Availability (Voids)", Decimal("4.00"))
    assert got[day(0)] == ("Slow Sales", Decimal("4.00"))


def test_null_stock_never_qualifies_for_phantom(spark):
    s = [(i, 0, None) for i in range(5)]
    p, b = [(i, 2) for i in range(5)], [(i, 1) for i in range(5)]
    flags = shelf.shelf_flags(_panel(spark, s, p, b))
    assert shelf.phantom_inventory(flags).count() == 0
    assert shelf.phantom_inventory(flags, require_stock=False).count() == 1


def test_slow_sales_on_the_day_after_the_last_row(spark):
    flags = shelf.shelf_flags(_panel(spark, [(0, 0, 0)], [(0, 2)], [(0, 3)]))
    got = {r["sales_dt"]: r["lost_sales_amt"] for r in shelf.slow_sales(flags).collect()}
    assert got == {day(0): Decimal("6.00"), day(1): Decimal("6.00")}
    # the shelf alert needs a sales row on its day
    assert [r["sales_dt"] for r in shelf.shelf_alerts(flags).collect()] == [day(0)]


def test_one_alert_per_store_item_day(spark):
    s = [(i, 0, 3) for i in range(8)]
    got = shelf.shelf_alerts(shelf.shelf_flags(_panel(spark, s, [(i, 2) for i in range(8)],
                                                      [(i, 2) for i in range(8)])))
    assert got.count() == got.select("sales_dt").distinct().count() == 8


def test_panel_reuses_one_shuffle(spark):
    s = [(i, 0, 3) for i in range(5)]
    df = shelf.shelf_alerts(shelf.shelf_flags(_panel(spark, s, [(i, 2) for i in range(5)],
                                                     [(i, 1) for i in range(5)])))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
