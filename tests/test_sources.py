"""Sources and small operators: CSV and JSON settings, prior-year weeks, table scans."""

import datetime as dt
import json
import tempfile
from pathlib import Path

from pyspark.sql import functions as F
from shelfwatch.sources.storage import read_csv
from shelfwatch.sources.tables import read_table
from tests.helpers import data_root


def test_calendar_csv_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="calendar-csv-")
    (Path(folder) / "calendar.csv").write_text("day_id,day_date\n20240301, 03/01/2024 \n20240302,03/02/2024\n")
    df = read_csv(spark, folder, "day_id INT, day_date DATE", header=True, dateFormat="MM/dd/yyyy",
                  ignoreLeadingWhiteSpace=True, ignoreTrailingWhiteSpace=True)
    assert [r["day_date"] for r in df.orderBy("day_id").collect()] == [dt.date(2024, 3, 1), dt.date(2024, 3, 2)]


def test_table_scan_prunes_columns_and_dates(spark):
    df = read_table(spark, str(data_root() / "sf0.001"), "epos_daily", ["sales_dt", "pos_item_qty"],
                    (dt.date(2024, 6, 1), dt.date(2024, 6, 30)))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(sales_dt,2024-06-01)" in plan and "load_ts" not in plan
    assert df.agg(F.min("sales_dt")).collect()[0][0] >= dt.date(2024, 6, 1)


def test_mart_setup_lists_tables_and_views(spark):
    from shelfwatch.plans import runs
    from shelfwatch.sources.storage import CURRENT_VIEWS, TABLES
    rows = {r["table_nm"]: r for r in runs.information_mart_setup(spark, str(data_root() / "sf0.001")).collect()}
    assert set(TABLES) <= set(rows)
    assert {f"vw_{t}_current" for t in CURRENT_VIEWS} <= set(rows)
    assert rows["intervention_measurement"]["row_count"] == 0
    assert rows["lost_sales"]["partition_columns"] == "sales_dt,record_source_cd"
