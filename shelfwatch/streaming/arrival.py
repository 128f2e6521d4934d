"""Streaming runs of the daily stages.

* :func:`run_on_arrival` reads the load audit as a file stream; each
  micro-batch's records are the pending loads of a daily lost-sales and
  shelf-alert run, which moves the marks forward.  The stream's checkpoint
  hands each record over once; a batch replayed after a failure finds its
  rows already stored and adds nothing.
* :func:`upsert_lost_sales` and :func:`maintain_shelf_alerts` read sales
  versions as a stream in any order.  Each micro-batch appends the versions it
  brings, recomputes only the store-item days they can affect (for alerts, the
  following four days too, whose windows contain them) from the newest
  version seen so far, and appends the result tagged with the batch id.  The
  current state is the newest entry per key; an alert that no longer holds is
  recorded as a tombstone, so it disappears from the current state.

All writes are appends keyed by the batch id, so a batch replayed after a
failure rewrites identical entries and the current state is unchanged.  Both
state tables are :class:`~shelfwatch.streaming.state.CurrentRows`: a batch reads
the snapshots of the months it touches and the few change sets since, not every
version ever seen; prices and baselines are read for those months only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.operators import lost_sales as lost, shelf, versions
from shelfwatch.plans import stages as st
from shelfwatch.schemas import ALERT_COLUMNS, DATE, K, LOAD_TS, LOST_SALES_COLUMNS, SUPPLIED
from shelfwatch.sources.storage import Mart
from shelfwatch.sources.tables import Inputs, table_path
from shelfwatch.streaming.state import CurrentRows, months_of, within_months

_KEY = "hub_organization_unit_hk string, hub_retailer_item_hk string, sales_dt date"
_LOST_SALES = f"{_KEY}, lost_sales_amt decimal(15,2), record_source_cd string, batch_id int"
_ALERTS = (f"{_KEY}, alert_message_desc string, alert_type_nm string, on_hand_inventory_qty decimal(15,2), "
           "lost_sales_amt decimal(15,2), record_source_cd string, is_alert boolean, batch_id int")
SALES_VERSION_COLUMNS = [*K, DATE, "pos_item_qty", "pos_amt", "on_hand_inventory_qty", LOAD_TS]


def stream_table(spark: SparkSession, inputs: Inputs, name: str, schema,
                 max_files: int | None = None) -> DataFrame:
    """A table as a file stream: a folder of part files, or a single Parquet file."""
    path = table_path(inputs.folder, name)
    jvm = spark.sparkContext._jvm
    hp = jvm.org.apache.hadoop.fs.Path(path)
    fs = hp.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if fs.getFileStatus(hp).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", hp.getName()).parquet(hp.getParent().toString())


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    q = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def run_on_arrival(spark: SparkSession, inputs: Inputs, mart: Mart, checkpoint: str,
                   start_mark: dt.datetime, max_files: int | None = None) -> None:
    """Drive lost sales, then shelf alerts, from load-audit records as they arrive."""
    schema = inputs.audit().schema
    audit = (stream_table(spark, inputs, "load_audit", schema, max_files)
             .filter(F.col(LOAD_TS) > F.lit(start_mark)))

    def handle(batch: DataFrame, batch_id: int) -> None:
        # the batch's own records are its pending loads, in whatever order they arrive;
        # the stream's checkpoint hands each record over once, and the marks only move forward
        loads = batch.groupBy(DATE).agg(F.max(LOAD_TS).alias(LOAD_TS)).collect()
        if not loads:
            return
        work = (sorted(r[DATE] for r in loads), max(r[LOAD_TS] for r in loads))
        run_ts = dt.datetime.now(dt.timezone.utc)
        st.lost_sales_stage(inputs, mart, run_ts, work=work)
        st.shelf_alert_stage(inputs, mart, run_ts, work=work)

    _run(audit, handle, checkpoint)


def _sales_stream(spark: SparkSession, inputs: Inputs, max_files: int | None = None) -> DataFrame:
    schema = spark.read.parquet(table_path(inputs.folder, "epos_daily")).schema
    return stream_table(spark, inputs, "epos_daily", schema, max_files).select(*SALES_VERSION_COLUMNS)


def _current_versions(spark: SparkSession, inputs: Inputs, state: str, every: int) -> CurrentRows:
    """The newest sales version of each store-item day seen so far."""
    schema = inputs.sales(SALES_VERSION_COLUMNS).schema
    return CurrentRows(spark, f"{state}/sales_versions", schema, [*K, DATE], LOAD_TS, every)


def _touched_panel(inputs: Inputs, sales: CurrentRows, batch_id: int, touched: DataFrame, reach: int) -> DataFrame:
    """Current panel of the touched series, whole for ``reach`` days around each touched day."""
    span = (touched.groupBy(*K).agg(F.date_sub(F.min(DATE), reach).alias("_lo"),
                                    F.date_add(F.max(DATE), reach).alias("_hi")))
    months = months_of(touched, reach, reach)

    def within(df: DataFrame) -> DataFrame:
        return (df.join(span, list(K)).filter(F.col(DATE).between(F.col("_lo"), F.col("_hi")))
                .drop("_lo", "_hi"))

    return versions.current_panel(
        within(sales.candidates(batch_id, months)), within(within_months(inputs.prices(), months)),
        within(within_months(inputs.baselines([*K, DATE, "baseline_pos_item_qty", LOAD_TS]), months)))


def upsert_lost_sales(spark: SparkSession, inputs: Inputs, state: str, checkpoint: str,
                      max_files: int | None = None, every: int = 16) -> DataFrame:
    """Keep lost sales current as sales versions stream in; returns the current table."""
    sales = _current_versions(spark, inputs, state, every)
    out = CurrentRows(spark, f"{state}/lost_sales", _LOST_SALES, [*K, DATE], "batch_id", every)

    def handle(batch: DataFrame, batch_id: int) -> None:
        sales.add(batch, batch_id)
        rows = lost.lost_sales(_touched_panel(inputs, sales, batch_id, batch, 0).filter("touched"))
        out.add(rows.withColumn("batch_id", F.lit(batch_id)), batch_id)

    _run(_sales_stream(spark, inputs, max_files), handle, checkpoint)
    return out.current().select(*LOST_SALES_COLUMNS)


def maintain_shelf_alerts(spark: SparkSession, inputs: Inputs, state: str, checkpoint: str,
                          reach: int = 4, max_files: int | None = None, every: int = 16) -> DataFrame:
    """Keep shelf alerts current as sales versions stream in; returns the current alerts."""
    sales = _current_versions(spark, inputs, state, every)
    out = CurrentRows(spark, f"{state}/shelf_alerts", _ALERTS, [*K, DATE], "batch_id", every)

    def handle(batch: DataFrame, batch_id: int) -> None:
        sales.add(batch, batch_id)
        entries = shelf.revised_alerts(_touched_panel(inputs, sales, batch_id, batch, reach), reach)
        if batch_id == 0:  # no alert is stored yet that could have to go
            entries = entries.filter("is_alert")
        out.add(entries.withColumn("batch_id", F.lit(batch_id)), batch_id)

    _run(_sales_stream(spark, inputs, max_files), handle, checkpoint)
    return out.current().filter("is_alert").select(*ALERT_COLUMNS)
