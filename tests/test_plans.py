"""Physical plans: pushed-down date filters, partial aggregation of percentiles, no Python or cartesian steps."""

import datetime as dt

from pyspark.sql import functions as F

from shelfwatch.operators import groups, shelf, versions
from shelfwatch.plans import queries, stages as st
from shelfwatch.sources.storage import Mart, file_bytes, fresh_folder
from shelfwatch.sources.tables import Inputs
from tests.builders import sales
from tests.helpers import data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_stage_scans_are_pruned(spark):
    inputs = Inputs(spark, str(data_root() / "sf0.001"))
    mart = Mart(spark, fresh_folder(spark, "plan-mart")).create()
    dates = [dt.date(2024, 6, 28), dt.date(2024, 6, 29)]
    panel = st.baseline_panel(inputs, mart, "drfe", st._window_dates(dates, 4))
    plan = _plan(shelf.shelf_alerts(shelf.shelf_flags(panel)))
    assert plan.count("PushedFilters: [In(sales_dt") == 3
    assert "on_hand_inventory_qty" in plan and "link_epos_summary_hk" not in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_item_percentiles_aggregate_partially(spark):
    rows = queries.grouping_rows(Inputs(spark, str(data_root() / "sf0.001")))
    plan = _plan(groups.sales_tiers(rows))
    assert "partial_count" in plan


def test_panel_partitions_grow_in_number_not_in_size(spark, tmp_path, monkeypatch):
    rows = [(i, 1, 1, f"S{s}", "I1") for s in range(40) for i in range(20)]
    sales(spark, rows).coalesce(1).write.parquet(str(tmp_path / "sales"))
    read = spark.read.parquet(str(tmp_path / "sales"))
    monkeypatch.setattr(versions, "PART_BYTES", -(-file_bytes(read) // 30))
    assert versions.current_panel(read).rdd.getNumPartitions() == 30
