"""Named runs of the incremental jobs: each writes to a fresh mart and returns what it wrote.

A run creates a new mart under the session's work folder
(``spark.checkpoint.dir``), seeds every stage's mark, runs the stages and
returns the written table read back, so the result reflects the real write
path (partitioned Parquet, de-duplication, marks).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.operators import interventions as iv
from shelfwatch.operators import shelf
from shelfwatch.plans import queries as q
from shelfwatch.plans import stages as st
from shelfwatch.schemas import ALERT_COLUMNS, CLEANUP_COLUMNS, DATE, GROUP_COLUMNS, K, LOAD_TS, LOESS, \
    LOW_EXPECTED_COLUMNS, LOST_SALES_COLUMNS, SUPPLIED
from shelfwatch.sources.storage import Mart, fresh_folder
from shelfwatch.sources.tables import Inputs

MARK, RUN_TS, AS_OF = q.MARK, q.RUN_TS, q.AS_OF


def new_mart(spark: SparkSession, mark: dt.datetime | None = MARK, created: dt.datetime = MARK) -> Mart:
    mart = Mart(spark, fresh_folder(spark, "mart")).create()
    if mark is not None:
        st.seed_marks(mart, mark, created)
    return mart


def lost_sales_daily_load(spark: SparkSession, folder: str, mark: dt.datetime = MARK,
                          run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Lost sales appended for the dates loaded since the mark."""
    mart = new_mart(spark, mark)
    st.lost_sales_stage(Inputs(spark, folder), mart, run_ts)
    return mart.table("lost_sales").select(*LOST_SALES_COLUMNS, LOAD_TS)


def shelf_alert_daily_load(spark: SparkSession, folder: str, mark: dt.datetime = MARK,
                           run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Shelf alerts appended for the dates loaded since the mark."""
    mart = new_mart(spark, mark)
    st.shelf_alert_stage(Inputs(spark, folder), mart, run_ts)
    return mart.table("shelf_alerts").select(*ALERT_COLUMNS, LOAD_TS)


def inventory_cleanup_daily_load(spark: SparkSession, folder: str, mark: dt.datetime = MARK,
                                 run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Clean-up alerts appended for the dates loaded since the mark."""
    mart = new_mart(spark, mark)
    st.cleanup_alert_stage(Inputs(spark, folder), mart, run_ts)
    return mart.table("cleanup_alerts").select(*CLEANUP_COLUMNS, LOAD_TS)


def low_expected_alert_daily_load(spark: SparkSession, folder: str, mark: dt.datetime = MARK,
                                  run_ts: dt.datetime = RUN_TS, as_of: dt.date = AS_OF) -> DataFrame:
    """Low-expected-sales alerts for the dates loaded since the mark, against fresh peer groups."""
    inputs = Inputs(spark, folder)
    mart = new_mart(spark, mark)
    from shelfwatch.plans import pipelines as pl
    pl.refresh_groups(inputs, mart, as_of, run_ts)
    st.low_expected_stage(inputs, mart, run_ts)
    return mart.table("low_expected_alerts").select(*LOW_EXPECTED_COLUMNS, LOAD_TS)


def loess_baseline_daily_load(spark: SparkSession, folder: str, mark: dt.datetime = MARK,
                              run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """LOESS forecasts appended for the week after each newly loaded date."""
    mart = new_mart(spark, mark)
    st.loess_forecast_stage(Inputs(spark, folder), mart, run_ts)
    return mart.table("loess_baseline").select(*K, DATE, "baseline_pos_item_qty", "record_source_cd", LOAD_TS)


# Reruns, restatements and replays ------------------------------------------------

def _newest_load_on_or_before(inputs: Inputs, until: dt.datetime) -> dt.datetime:
    return inputs.audit().filter(F.col(LOAD_TS) <= F.lit(until)).agg(F.max(LOAD_TS)).collect()[0][0]


FIRST_MARK = dt.datetime(2024, 6, 16, tzinfo=dt.timezone.utc)
FIRST_CUTOFF = dt.datetime(2024, 6, 23, 23, 59, 59, tzinfo=dt.timezone.utc)
FIRST_RUN_TS = dt.datetime(2024, 6, 24, 8, tzinfo=dt.timezone.utc)


def _two_shelf_runs(spark: SparkSession, folder: str) -> Mart:
    """Run 1 sees the loads up to the first cut-off; run 2, a week later, sees everything."""
    inputs = Inputs(spark, folder)
    cutoff = _newest_load_on_or_before(inputs, FIRST_CUTOFF)
    mart = new_mart(spark, FIRST_MARK)
    st.shelf_alert_stage(inputs.as_of_load(cutoff), mart, FIRST_RUN_TS)
    st.shelf_alert_stage(inputs, mart, RUN_TS)
    return mart


def shelf_alert_rerun_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts the second daily run appends after late reloads: new keys and changed values."""
    mart = _two_shelf_runs(spark, folder)
    return (mart.table("shelf_alerts").filter(F.col(LOAD_TS) == F.lit(RUN_TS).cast("timestamp"))
            .select(*ALERT_COLUMNS))


def current_shelf_alert_state(spark: SparkSession, folder: str) -> DataFrame:
    """The newest stored version of each alert after the two runs."""
    return _two_shelf_runs(spark, folder).current("shelf_alerts").select(*ALERT_COLUMNS, LOAD_TS)


RESTATE_CUTOFF = dt.datetime(2024, 6, 16, tzinfo=dt.timezone.utc)


def lost_sales_restated(spark: SparkSession, folder: str, cutoff: dt.datetime = RESTATE_CUTOFF,
                        run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Lost sales that change once reloaded sales, prices and baselines are taken into account.

    The stored table holds the values computed from the versions loaded up to
    ``cutoff``; the restatement appends new keys and changed amounts as newer
    versions and returns them with the amount they replace.
    """
    from shelfwatch.operators import incremental as inc, lost_sales as lost
    inputs = Inputs(spark, folder)
    mart = new_mart(spark, None)
    stored_rows = lost.lost_sales(q.supplied_panel(inputs.as_of_load(cutoff)))
    mart.append(stored_rows.withColumn(LOAD_TS, F.lit(cutoff).cast("timestamp")), "lost_sales")
    stored = mart.current("lost_sales")
    restated = inc.changed_rows(lost.lost_sales(q.supplied_panel(inputs)), stored, [*K, DATE],
                                ["lost_sales_amt"])
    mart.append(restated.withColumn(LOAD_TS, F.lit(run_ts).cast("timestamp")), "lost_sales")
    written = mart.table("lost_sales").filter(F.col(LOAD_TS) == F.lit(run_ts).cast("timestamp"))
    before = mart.table("lost_sales").filter(F.col(LOAD_TS) == F.lit(cutoff).cast("timestamp")) \
        .select(*K, DATE, F.col("lost_sales_amt").alias("previous_lost_sales_amt"))
    return (written.join(before, [*K, DATE], "left")
            .select(*K, DATE, "lost_sales_amt", "previous_lost_sales_amt", "record_source_cd"))


def daily_replay_lost_sales(spark: SparkSession, folder: str, start: dt.datetime = FIRST_MARK) -> DataFrame:
    """Replay the daily lost-sales load once per audit load after ``start``, each from the last mark."""
    inputs = Inputs(spark, folder)
    mart = new_mart(spark, start, start)
    audit = inputs.audit()
    loads = sorted(r[0] for r in audit.filter(F.col(LOAD_TS) > F.lit(start)).select(LOAD_TS).distinct().collect())
    for t in loads:
        st.lost_sales_stage(inputs, mart, t, loads=audit.filter(F.col(LOAD_TS) <= F.lit(t)))
    return mart.table("lost_sales").select(*LOST_SALES_COLUMNS, LOAD_TS)


def mark_file_round_trip(spark: SparkSession, folder: str, mark: dt.datetime = MARK,
                         created: dt.datetime = RUN_TS) -> DataFrame:
    """Save the advanced mark as a headerless line and read it back."""
    from shelfwatch.operators import incremental as inc
    from shelfwatch.sources.storage import read_mark_table, write_mark
    newest = inc.advance_mark(inc.pending_dates(Inputs(spark, folder).audit(), mark), mark).collect()[0][0]
    path = fresh_folder(spark, "mark")
    write_mark(spark, path, newest, created)
    return read_mark_table(spark, path)


def source_partition_migration(spark: SparkSession, folder: str, start: dt.date = dt.date(2024, 6, 1),
                               end: dt.date = dt.date(2024, 6, 30), source: str = SUPPLIED) -> DataFrame:
    """Rewrite a legacy lost-sales table with a source column, partitioned by date and source.

    The legacy table (partitioned by date only) is copied to a backup first,
    rewritten to a new location, and the before and after counts are returned;
    the backup stays in place.
    """
    from shelfwatch.operators import incremental as inc, lost_sales as lost
    inputs = Inputs(spark, folder)
    legacy_path, backup_path, new_path = (fresh_folder(spark, n) for n in ("legacy", "backup", "migrated"))
    legacy_rows = (lost.lost_sales(q.supplied_panel(inputs, (start, end)))
                   .filter(F.col(DATE).between(F.lit(start), F.lit(end))).drop("record_source_cd"))
    legacy_rows.write.partitionBy(DATE).parquet(legacy_path)
    legacy = spark.read.parquet(legacy_path)
    legacy.write.partitionBy(DATE).parquet(backup_path)
    (inc.add_source_column(spark.read.parquet(backup_path), source)
     .repartition(DATE, "record_source_cd").write.partitionBy(DATE, "record_source_cd").parquet(new_path))
    return inc.reconcile_counts(spark, before=spark.read.parquet(legacy_path),
                                after=spark.read.parquet(new_path))


def information_mart_setup(spark: SparkSession, folder: str) -> DataFrame:
    """Create a mart and list its tables and views with their partition columns and row counts."""
    from shelfwatch.sources.storage import TABLES
    mart = new_mart(spark, None)
    rows = []
    for t in spark.catalog.listTables(mart.database):
        parts = ",".join(TABLES[t.name][1]) if t.name in TABLES else ""
        rows.append((t.name, t.tableType, parts, spark.table(f"{mart.database}.{t.name}").count()))
    return spark.createDataFrame(rows, "table_nm STRING, table_type STRING, partition_columns STRING, "
                                       "row_count BIGINT")


# Pipelines ------------------------------------------------------------------------

TENANT = "northmart_acmefoods_us"
BACKFILL = (dt.date(2024, 1, 1), dt.date(2024, 6, 30))


def initial_backfill_run(spark: SparkSession, folder: str, start: dt.date = BACKFILL[0],
                         end: dt.date = BACKFILL[1], run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """First load of a date range; returns the shelf alerts written for the supplied source."""
    from shelfwatch.plans import pipelines as pl
    mart = new_mart(spark, None)
    pl.run_initial(Inputs(spark, folder), mart, start, end, run_ts)
    return (mart.table("shelf_alerts").filter(F.col("record_source_cd") == SUPPLIED)
            .select(*ALERT_COLUMNS, LOAD_TS))


def tenant_daily_run(spark: SparkSession, folder: str, tenant: str = TENANT, mark: dt.datetime = MARK,
                     run_ts: dt.datetime = RUN_TS, as_of: dt.date = AS_OF) -> DataFrame:
    """One tenant's whole daily run; rows written per table and source."""
    from shelfwatch.plans import pipelines as pl
    inputs = Inputs(spark, folder)
    settings = [s for s in pl.read_settings(inputs.table("tenant_config")) if s.tenant_cd == tenant][0]
    scoped = pl.tenant_inputs(inputs, settings)
    mart = new_mart(spark, mark)
    pl.refresh_groups(scoped, mart, as_of, run_ts, settings)
    counts = pl.run_daily(scoped, mart, settings, run_ts)
    return spark.createDataFrame(counts, "table_nm STRING, record_source_cd STRING, row_count BIGINT")


def all_tenants_peer_group_refresh(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Peer groups of every tenant, each with its own window and thresholds, stored and read back."""
    from shelfwatch.plans import pipelines as pl
    inputs = Inputs(spark, folder)
    mart = new_mart(spark, None)
    pl.store_groups(mart, pl.refresh_all_tenant_groups(inputs, inputs.table("tenant_config"), as_of), RUN_TS)
    return _stored_groups(mart, "tenant_cd").drop(LOAD_TS)


def _joint_run(spark: SparkSession, folder: str, mark: dt.datetime, run_ts: dt.datetime,
               as_of: dt.date) -> tuple[Mart, DataFrame]:
    from shelfwatch.plans import pipelines as pl
    inputs = Inputs(spark, folder)
    config = inputs.table("tenant_config")
    mart = new_mart(spark, None)
    for s in pl.read_settings(config):
        st.seed_marks(mart, mark, mark, s.tenant_cd, s.sources)
    found = pl.refresh_all_tenant_groups(inputs, config, as_of)
    return mart, pl.run_all_tenants_together(inputs, config, mart, run_ts, found)


def all_tenants_daily_run(spark: SparkSession, folder: str, mark: dt.datetime = MARK,
                          run_ts: dt.datetime = RUN_TS, as_of: dt.date = AS_OF) -> DataFrame:
    """Every configured tenant's daily stages; rows written per tenant, table and source."""
    return _joint_run(spark, folder, mark, run_ts, as_of)[1]


def tenant_daily_run_rows(spark: SparkSession, folder: str, mark: dt.datetime = MARK,
                          run_ts: dt.datetime = RUN_TS, as_of: dt.date = AS_OF) -> DataFrame:
    """Every row that the tenants' daily stages write, read back from the tables."""
    from shelfwatch.plans import pipelines as pl
    return pl.written_rows(_joint_run(spark, folder, mark, run_ts, as_of)[0], run_ts)


def tenants_initial_load(spark: SparkSession, folder: str, settings: str, start: dt.date = BACKFILL[0],
                         end: dt.date = BACKFILL[1], run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """First load of every tenant whose settings file is under ``settings``; rows and amounts stored per date."""
    from shelfwatch.plans import pipelines as pl
    from shelfwatch.sources.storage import settings_from_json
    mart = new_mart(spark, None)
    pl.load_all_tenants(Inputs(spark, folder), settings_from_json(spark, settings), mart, start, end, run_ts)
    return pl.stored_totals(mart)


SUNDAYS = [AS_OF - dt.timedelta(weeks=i) for i in range(12, -1, -1)]


def rolling_item_percentiles(spark: SparkSession, folder: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """How each item's tier thresholds moved: its 60th and 80th percentile quantities of the twelve weeks up to each of 13 Sundays.

    The days are read once, into stored sketches; every window then merges 84 of them.
    """
    from shelfwatch.operators import groups
    from shelfwatch.plans import pipelines as pl
    mart = new_mart(spark, None)
    pl.refresh_sketches(Inputs(spark, folder), mart, SUNDAYS[0] - dt.timedelta(days=83), SUNDAYS[-1], run_ts)
    return groups.rolling_percentiles(mart.table("quantity_sketches"), SUNDAYS, ["grouping_type", "hub_retailer_item_hk"], {"p60_qty": 0.6, "p80_qty": 0.8})


NIGHTS = [FIRST_RUN_TS + dt.timedelta(days=i) for i in range(8)]


def loess_nightly_replay(spark: SparkSession, folder: str, mark: dt.datetime = MARK) -> DataFrame:
    """Eight nights of the LOESS branch from an empty mart; the lost sales, each with the forecast it used."""
    from shelfwatch.plans import pipelines as pl
    return pl.replay_loess(Inputs(spark, folder), new_mart(spark, mark), NIGHTS)


# Streams --------------------------------------------------------------------------

def audit_arrival_stream(spark: SparkSession, folder: str, start: dt.datetime = MARK) -> DataFrame:
    """Lost sales and shelf alerts driven by load-audit records arriving as a stream."""
    from shelfwatch.streaming.arrival import run_on_arrival
    mart = new_mart(spark, start, start)
    run_on_arrival(spark, Inputs(spark, folder), mart, fresh_folder(spark, "audit-stream"), start)
    return mart.current("shelf_alerts").select(*ALERT_COLUMNS, LOAD_TS)


def lost_sales_upsert_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Lost sales kept current while sales versions stream in."""
    from shelfwatch.streaming.arrival import upsert_lost_sales
    state = fresh_folder(spark, "lost-sales-stream")
    return upsert_lost_sales(spark, Inputs(spark, folder), state, f"{state}/_checkpoint")


def shelf_alerts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Shelf alerts kept current while sales versions stream in."""
    from shelfwatch.streaming.arrival import maintain_shelf_alerts
    state = fresh_folder(spark, "shelf-alert-stream")
    return maintain_shelf_alerts(spark, Inputs(spark, folder), state, f"{state}/_checkpoint")


def series_store_shelf_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Shelf alerts from facts stored by series: shuffled once when stored, and by no job that reads them."""
    from shelfwatch.sources.series_store import SeriesStore
    store = SeriesStore(spark, fresh_folder(spark, "series"), int(spark.conf.get("spark.sql.shuffle.partitions")))
    store.load(Inputs(spark, folder))
    return shelf.shelf_alerts(shelf.shelf_flags(store.panel()))


def intervention_effect_measurement(spark: SparkSession, folder: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Each intervention's effect on its store-item's sales against the supplied baseline.

    The daily measurements fill the mart's measurement table; the result is the
    per-intervention summary read back from it.
    """
    return iv.effect_summary(_measured(spark, folder, run_ts))


def _measured(spark: SparkSession, folder: str, run_ts: dt.datetime) -> DataFrame:
    """The daily measurements of all interventions, written to a mart and read back."""
    mart = new_mart(spark, None)
    mart.append(iv.measure_effects(q.intervention_sales_window(spark, folder)).withColumn(LOAD_TS, F.lit(run_ts).cast("timestamp")),
                "intervention_measurement")
    return mart.table("intervention_measurement")


def intervention_effect_summary(spark: SparkSession, folder: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Units sold over each intervention's effect window against the supplied baseline, absolute and relative."""
    found = iv.effect_summary(_measured(spark, folder, run_ts))
    return found.select(
        F.col("intervention_id").alias("InterventionId"), F.col("callfile_visit_id").alias("CallfileVisitId"), *K,
        "intervention_type", "intervention_group_nm", F.col("window_days").cast("int").alias("window_day_num"),
        F.col("measured_days").cast("int").alias("counted_day_num"), "pos_item_qty", "baseline_item_qty",
        F.col("intervention_effect").cast("decimal(25,2)").alias("intervention_effect_qty"),
        F.col("qintervention_effect").alias("intervention_effect_ratio"))


# Jobs whose result is what they wrote -------------------------------------------------

def peer_group_refresh(spark: SparkSession, folder: str, as_of: dt.date = AS_OF,
                       run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Both kinds of peer groups, computed first and then each snapshot replaced whole."""
    from shelfwatch.plans import pipelines as pl
    mart = new_mart(spark, None)
    pl.refresh_groups(Inputs(spark, folder), mart, as_of, run_ts)
    return _stored_groups(mart)


def _stored_groups(mart: Mart, *extra: str) -> DataFrame:
    parts = [mart.table(t).select(*extra, F.lit(kind).alias("grouping_type"), *GROUP_COLUMNS, LOAD_TS)
             for kind, t in (("low_expected", "low_expected_groups"), ("invalid_alert", "invalid_alert_groups"))]
    return parts[0].unionByName(parts[1])


def drfe_forecast_request(spark: SparkSession, folder: str, mark: dt.datetime = MARK,
                          run_ts: dt.datetime = RUN_TS, retailer: str = "northmart",
                          client: str = "acmefoods") -> DataFrame:
    """The request to the external model, written as one JSON line and read back."""
    mart = new_mart(spark, mark)
    _, written = st.forecast_request_stage(Inputs(spark, folder), mart, run_ts, retailer, client)
    return written


LOESS_ALERT_RANGE = (dt.date(2024, 1, 1), dt.date(2024, 6, 30))


def loess_branch_alerts(spark: SparkSession, folder: str, start: dt.date = LOESS_ALERT_RANGE[0],
                        end: dt.date = LOESS_ALERT_RANGE[1], run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """The LOESS branch: baselines written first, then lost sales, then shelf alerts, all 'loess'."""
    from shelfwatch.operators import forecast as fc, versions
    inputs = Inputs(spark, folder)
    mart = new_mart(spark, None)
    current = versions.current_panel(inputs.sales([*K, DATE, "pos_item_qty", LOAD_TS]))
    # the alerts of [start, end] read baselines from four days before start on
    reach = F.col(DATE).between(F.lit(start - dt.timedelta(days=4)), F.lit(end))
    mart.append(fc.loess_baseline(current, end=end).filter(reach).select(*K, DATE, "baseline_pos_item_qty",
                                                  F.lit(LOESS).alias("record_source_cd"),
                                                  F.lit(run_ts).cast("timestamp").alias(LOAD_TS)),
                "loess_baseline")
    dates = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
    work = (dates, run_ts)
    st.lost_sales_stage(inputs, mart, run_ts, LOESS, work=work)
    st.shelf_alert_stage(inputs, mart, run_ts, LOESS, work=work)
    return mart.table("shelf_alerts").filter(F.col("record_source_cd") == LOESS).select(*ALERT_COLUMNS)
