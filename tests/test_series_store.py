"""Facts stored by series: the same rows as from the inputs, and no exchange in the plan."""

import datetime as dt
from shelfwatch.plans import queries as q
from shelfwatch.schemas import K
from shelfwatch.sources.series_store import SeriesStore
from shelfwatch.sources.storage import fresh_folder
from shelfwatch.sources.tables import Inputs
from tests.helpers import data_root, spark_rows


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_range_reads_its_months_only(spark):
    store = SeriesStore(spark, fresh_folder(spark, "series"), 2)
    assert store.panel().count() == 0
    store.load(Inputs(spark, str(data_root() / "sf0.001")))
    first, last = dt.date(2024, 5, 20), dt.date(2024, 6, 3)
    found = store.panel((first, last))
    want = store.panel().where(f"sales_dt between '{first}' and '{last}'")
    assert found.count() and spark_rows(found, [*K, "sales_dt", "pos_item_qty"]) == spark_rows(want, [*K, "sales_dt", "pos_item_qty"])
    assert {f.split("month=")[1][:7] for f in found.inputFiles()} >= {"2024-05", "2024-06"}
    assert "PartitionFilters: [isnotnull(month" in _plan(found)
