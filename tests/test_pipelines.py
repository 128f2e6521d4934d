"""Incremental jobs: reruns add nothing, empty batches do nothing, marks round-trip, streams converge."""

import datetime as dt
import random

from pyspark.sql import functions as F
from shelfwatch.plans import queries as q
from shelfwatch.plans import stages as st
from shelfwatch.sources.storage import Mart, fresh_folder, read_mark, write_mark
from shelfwatch.sources.tables import Inputs
from shelfwatch.streaming.arrival import maintain_shelf_alerts, upsert_lost_sales
from tests.helpers import data_root, spark_rows

UTC = dt.timezone.utc
MARK = dt.datetime(2024, 6, 23, tzinfo=UTC)
RUN = dt.datetime(2024, 7, 1, 8, tzinfo=UTC)


def _mart(spark, mark=MARK):
    mart = Mart(spark, fresh_folder(spark, "test-mart")).create()
    if mark is not None:
        st.seed_marks(mart, mark, mark)
    return mart


def _inputs(spark, name="sf0.001"):
    return Inputs(spark, str(data_root() / name))


def test_rerun_after_stop_adds_nothing(spark):
    inputs, mart = _inputs(spark), _mart(spark)
    st.lost_sales_stage(inputs, mart, RUN)
    st.shelf_alert_stage(inputs, mart, RUN)
    st.cleanup_alert_stage(inputs, mart, RUN)
    first = {t: mart.table(t).count() for t in ("lost_sales", "shelf_alerts", "cleanup_alerts")}
    assert first["lost_sales"] > 0 and first["shelf_alerts"] > 0
    # a stop before the marks moved: put the old marks back and run again
    st.seed_marks(mart, MARK, MARK)
    later = RUN + dt.timedelta(hours=1)
    st.lost_sales_stage(inputs, mart, later)
    st.shelf_alert_stage(inputs, mart, later)
    st.cleanup_alert_stage(inputs, mart, later)
    assert {t: mart.table(t).count() for t in first} == first


def test_nothing_pending_and_no_mark(spark):
    inputs = _inputs(spark)
    mart = _mart(spark, None)
    assert "no mark" in st.lost_sales_stage(inputs, mart, RUN).status
    future = dt.datetime(2030, 1, 1, tzinfo=UTC)
    st.seed_marks(mart, future, future)
    res = st.shelf_alert_stage(inputs, mart, RUN)
    assert "nothing loaded" in res.status and mart.table("shelf_alerts").count() == 0
    assert mart.read_mark("shelf_alerts", "drfe") == future


def test_mark_advances_after_write_and_even_without_alerts(spark):
    inputs, mart = _inputs(spark), _mart(spark)
    newest = inputs.audit().agg(F.max("load_ts")).collect()[0][0].astimezone(UTC)
    st.shelf_alert_stage(inputs, mart, RUN)
    assert mart.read_mark("shelf_alerts", "drfe") == newest.replace(microsecond=0)


def test_mark_file_keeps_the_clock(spark):
    for hh, mm in ((15, 4), (0, 30)):
        path = fresh_folder(spark, "mark")
        t = dt.datetime(2024, 6, 23, hh, mm, 5, tzinfo=UTC)
        write_mark(spark, path, t, RUN)
        assert read_mark(spark, path) == t


def _shuffled_copy(spark, parts=7):
    """The smallest tables with the sales fact split into parts in a random order."""
    src = data_root() / "sf0.001"
    folder = fresh_folder(spark, "stream-input")
    sales = spark.read.parquet(str(src / "epos_daily.parquet")).withColumn("_part", (F.rand(7) * parts).cast("int"))
    order = list(range(parts))
    random.Random(3).shuffle(order)
    for p in order:
        sales.filter(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append") \
            .parquet(f"{folder}/epos_daily.parquet")
    for t in ("unit_price", "baseline_forecast"):
        spark.read.parquet(str(src / f"{t}.parquet")).write.parquet(f"{folder}/{t}.parquet")
    audit = spark.read.parquet(str(src / "load_audit.parquet")).orderBy("load_ts").withColumn(
        "_part", F.dayofmonth("load_ts") % 3)
    for p in range(3):
        audit.filter(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append") \
            .parquet(f"{folder}/load_audit.parquet")
    return folder


def test_streams_converge_to_the_batch_result(spark):
    folder = _shuffled_copy(spark)
    inputs = Inputs(spark, folder)
    state = fresh_folder(spark, "stream-state")
    streamed = upsert_lost_sales(spark, inputs, state, f"{state}/_ck", max_files=2, every=2)
    assert spark_rows(streamed) == spark_rows(q.lost_sales_value(spark, folder))
    state2 = fresh_folder(spark, "stream-state")
    alerts = maintain_shelf_alerts(spark, inputs, state2, f"{state2}/_ck", max_files=2, every=2)
    assert spark_rows(alerts) == spark_rows(q.shelf_alerts(spark, folder))
    # a restart with the same checkpoint consumes nothing new and changes nothing
    again = maintain_shelf_alerts(spark, inputs, state2, f"{state2}/_ck", max_files=2, every=2)
    assert spark_rows(again) == spark_rows(alerts)


def test_joint_daily_run_equals_separate_tenant_runs(spark):
    folder = str(data_root() / "sf0.001")
    from shelfwatch.plans import runs
    joint = {tuple(r[:3]): r[3] for r in runs.all_tenants_daily_run(spark, folder).collect()}
    assert joint
    for tenant in {k[0] for k in joint}:
        alone = {(tenant, r[0], r[1]): r[2] for r in runs.tenant_daily_run(spark, folder, tenant=tenant).collect()}
        assert {k: v for k, v in joint.items() if k[0] == tenant} == alone


def test_audit_arrivals_drive_the_daily_stages(spark):
    from shelfwatch.streaming.arrival import run_on_arrival
    folder = _shuffled_copy(spark)
    inputs = Inputs(spark, folder)
    start = dt.datetime(2024, 6, 16, tzinfo=UTC)
    mart = _mart(spark, start)
    run_on_arrival(spark, inputs, mart, fresh_folder(spark, "audit-ck"), start, max_files=1)
    cols = ["hub_organization_unit_hk", "hub_retailer_item_hk", "sales_dt", "alert_message_desc",
            "on_hand_inventory_qty", "lost_sales_amt"]
    dates = [r[0] for r in inputs.audit().filter(F.col("load_ts") > F.lit(start)).select("sales_dt").distinct().collect()]
    want = q.shelf_alerts(spark, folder).filter(F.col("sales_dt").isin(dates))
    assert spark_rows(mart.current("shelf_alerts"), cols) == spark_rows(want, cols)
