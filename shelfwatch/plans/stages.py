"""Incremental daily stages over an information mart.

Each stage: read its mark; freeze the sales dates loaded after it; compute
its output for those dates, reading only the days its rules look back on
(pushed down to the scans); write; then advance the mark.  Without a mark or
without pending dates a stage does nothing and says why.  Every write is
idempotent under a repeat: lost sales and forecasts keep the first write per
key, alerts append only rows that are new or changed against the newest
stored version, and low-expected alerts replace the processed dates whole.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators import cleanup, forecast as fc, incremental as inc, lost_sales as lost
from shelfwatch.operators import low_expected as low, shelf, versions
from shelfwatch.schemas import DATE, K, LOAD_TS, LOESS, SUPPLIED
from shelfwatch.sources.storage import Mart, write_json
from shelfwatch.sources.tables import Inputs


#: The most days before a date that any alert rule reads: the demand window of clean-up alerts.
LOOK_BACK = 21


@dataclass
class StageResult:
    stage: str
    source: str
    status: str
    dates: list[dt.date] = field(default_factory=list)
    rows: int = 0


def _window_dates(dates: list[dt.date], back: int, ahead: int = 0) -> list[dt.date]:
    out = set()
    for d in dates:
        for k in range(-back, ahead + 1):
            out.add(d + dt.timedelta(days=k))
    return sorted(out)


def _freeze(inputs: Inputs, mart: Mart, stage: str, source: str, tenant: str | None,
            loads: DataFrame | None = None, work: tuple | None = None):
    """(mark, pending dates, newest pending load) or a reason to stop.

    ``work`` = (dates, newest load) bypasses the mark, for a backfill.
    """
    if work is not None:
        return (None, sorted(work[0]), work[1]), None
    mark = mart.read_mark(stage, source, tenant)
    if mark is None:
        return None, f"{stage}/{source}: no mark; run the initial load first"
    audit = loads if loads is not None else inputs.audit()
    pending = inc.pending_dates(audit, mark).collect()
    if not pending:
        return None, f"{stage}/{source}: nothing loaded after {mark:%Y-%m-%d %H:%M:%S}"
    dates = sorted(r[DATE] for r in pending)
    newest = max(r[LOAD_TS] for r in pending)
    return (mark, dates, newest), None


def advance(mart: Mart, stage: str, source: str, newest: dt.datetime, run_ts: dt.datetime,
             tenant: str | None) -> None:
    """Save the newest consumed load as the stage's mark; a mark never moves backwards."""
    old = mart.read_mark(stage, source, tenant)
    if newest is None or (old is not None and old >= newest.astimezone(dt.timezone.utc)):
        return
    mart.write_mark(stage, source, newest, run_ts, tenant)


def baseline_panel(inputs: Inputs, mart: Mart, source: str, dates: list[dt.date]) -> DataFrame:
    """Current sales, prices and the source's baselines on ``dates``."""
    sales = inputs.sales([*K, DATE, "pos_item_qty", "pos_amt", "on_hand_inventory_qty", LOAD_TS])
    sales = sales.filter(F.col(DATE).isin(dates))
    prices = inputs.prices().filter(F.col(DATE).isin(dates))
    if source == LOESS:
        base = mart.current("loess_baseline").filter(F.col(DATE).isin(dates))
    else:
        base = inputs.baselines([*K, DATE, "baseline_pos_item_qty", LOAD_TS]).filter(F.col(DATE).isin(dates))
    return versions.current_panel(sales, prices, base.select(*K, DATE, "baseline_pos_item_qty", LOAD_TS))


class Panels:
    """Panels that the stages of one run share: built once for the same source and dates.

    A held panel reaches as far back as any stage looks, and its baselines are those stored
    when it was built. It keeps its partitioning by series.
    """

    def __init__(self) -> None:
        self._held: dict = {}

    def of(self, inputs: Inputs, mart: Mart, source: str, dates: list[dt.date], back: int) -> DataFrame:
        key = (inputs, source, tuple(dates))
        if key not in self._held:
            self._held[key] = baseline_panel(inputs, mart, source, _window_dates(dates, LOOK_BACK)).checkpoint()
        return self._held[key].filter(F.col(DATE).isin(_window_dates(dates, back)))


def _panel(panels: Panels | None, inputs: Inputs, mart: Mart, source: str, dates: list[dt.date], back: int = 0) -> DataFrame:
    """The panel of ``dates`` and the ``back`` days before each, shared if the run has several stages."""
    if panels is not None:
        return panels.of(inputs, mart, source, dates, back)
    return baseline_panel(inputs, mart, source, _window_dates(dates, back))


def lost_sales_stage(inputs: Inputs, mart: Mart, run_ts: dt.datetime, source: str = SUPPLIED,
                     tenant: str | None = None, loads: DataFrame | None = None,
        work: tuple | None = None, panels: Panels | None = None) -> StageResult:
    """Value the shortfall for the pending dates; keys already stored are kept as they are."""
    frozen, why = _freeze(inputs, mart, "lost_sales", source, tenant, loads, work)
    if frozen is None:
        return StageResult("lost_sales", source, why)
    _, dates, newest = frozen
    rows = lost.lost_sales(_panel(panels, inputs, mart, source, dates), source)
    stored = mart.table("lost_sales").filter(F.col("record_source_cd") == source).filter(F.col(DATE).isin(dates))
    new = inc.new_keys(rows, stored, [*K, DATE]).withColumn(LOAD_TS, F.lit(run_ts).cast("timestamp"))
    mart.append(new, "lost_sales")
    advance(mart, "lost_sales", source, newest, run_ts, tenant)
    return StageResult("lost_sales", source, "done", dates)


def shelf_alert_stage(inputs: Inputs, mart: Mart, run_ts: dt.datetime, source: str = SUPPLIED,
                      tenant: str | None = None, loads: DataFrame | None = None,
        work: tuple | None = None, panels: Panels | None = None) -> StageResult:
    """Raise shelf alerts for the pending dates; append the new or changed ones."""
    frozen, why = _freeze(inputs, mart, "shelf_alerts", source, tenant, loads, work)
    if frozen is None:
        return StageResult("shelf_alerts", source, why)
    _, dates, newest = frozen
    panel = _panel(panels, inputs, mart, source, dates, 4)
    alerts = shelf.shelf_alerts(shelf.shelf_flags(panel), source=source).filter(F.col(DATE).isin(dates))
    stored = (mart.table("shelf_alerts").filter(F.col("record_source_cd") == source)
              .filter(F.col(DATE).isin(dates)))
    values = ["alert_message_desc", "on_hand_inventory_qty", "lost_sales_amt"]
    changed = inc.changed_rows(alerts, stored, [*K, DATE], values)
    mart.append(changed.withColumn(LOAD_TS, F.lit(run_ts).cast("timestamp")), "shelf_alerts")
    advance(mart, "shelf_alerts", source, newest, run_ts, tenant)
    return StageResult("shelf_alerts", source, "done", dates)


def cleanup_alert_stage(inputs: Inputs, mart: Mart, run_ts: dt.datetime, source: str = SUPPLIED,
                        tenant: str | None = None, loads: DataFrame | None = None,
        work: tuple | None = None, panels: Panels | None = None) -> StageResult:
    """Weeks of cover and stock value for the pending dates; append new or changed rows.

    Demand is the greater of baseline and units sold, so days without a baseline count their units.
    """
    frozen, why = _freeze(inputs, mart, "cleanup_alerts", source, tenant, loads, work)
    if frozen is None:
        return StageResult("cleanup_alerts", source, why)
    _, dates, newest = frozen
    panel = _panel(panels, inputs, mart, source, dates, LOOK_BACK)
    rows = cleanup.inventory_cleanup_alerts(panel, source=source).filter(F.col(DATE).isin(dates))
    stored = (mart.table("cleanup_alerts").filter(F.col("record_source_cd") == source)
              .filter(F.col(DATE).isin(dates)))
    values = ["alert_message_desc", "alert_type_nm", "on_hand_inventory_qty", "weeks_cover_num", "lost_sales_amt"]
    changed = inc.changed_rows(rows, stored, [*K, DATE], values)
    mart.append(changed.withColumn(LOAD_TS, F.lit(run_ts).cast("timestamp")), "cleanup_alerts")
    advance(mart, "cleanup_alerts", source, newest, run_ts, tenant)
    return StageResult("cleanup_alerts", source, "done", dates)


def low_expected_stage(inputs: Inputs, mart: Mart, run_ts: dt.datetime, source: str = SUPPLIED,
                       multiplier: float | DataFrame = 1.0, tenant: str | None = None,
                       loads: DataFrame | None = None, work: tuple | None = None,
                       tenants: Sequence[str] | None = None, panels: Panels | None = None) -> StageResult:
    """Flag members at or under their peer group's lower fence on the pending dates.

    Always compares supplied baselines.  Replaces the processed date partitions.
    ``multiplier`` is one number, or a table of (tenant_cd, multiplier) when the
    ``tenants`` with different settings share the run.  Stores are compared
    with those of their own tenant only.
    """
    groups = mart.table("low_expected_groups")
    if groups.isEmpty():
        return StageResult("low_expected_alerts", source, "low_expected_alerts: the peer-group table is empty")
    frozen, why = _freeze(inputs, mart, "low_expected_alerts", source, tenant, loads, work)
    if frozen is None:
        return StageResult("low_expected_alerts", source, why)
    _, dates, newest = frozen
    panel = _panel(panels, inputs, mart, SUPPLIED, dates)
    if tenants:
        groups = groups.filter(F.col("tenant_cd").isin(list(tenants)))
    members = low.peer_baselines(panel, groups, ("tenant_cd",), low.STOCK)
    if isinstance(multiplier, DataFrame):
        members = members.join(multiplier.select("tenant_cd", F.col("multiplier").cast("decimal(10,4)").alias("_mult")),
                               "tenant_cd")
        multiplier = "_mult"
    alerts = low.low_expected_alerts(low.low_expected_outliers(members, multiplier, ("tenant_cd",)), source, ("tenant_cd",))
    mart.replace_partitions(alerts.withColumn(LOAD_TS, F.lit(run_ts).cast("timestamp")), "low_expected_alerts",
                            [{"tenant_cd": t, "sales_dt": d, "record_source_cd": source}
                             for t in tenants or [mart.tenant] for d in dates])
    advance(mart, "low_expected_alerts", source, newest, run_ts, tenant)
    return StageResult("low_expected_alerts", source, "done", dates)


def loess_forecast_stage(inputs: Inputs, mart: Mart, run_ts: dt.datetime, weeks: int = 12,
                         horizon: int = 7, tenant: str | None = None,
                         loads: DataFrame | None = None, work: tuple | None = None) -> StageResult:
    """Forecast the next ``horizon`` days for every series seen on a pending date.

    Targets already stored are never rewritten, even with a NULL baseline.
    """
    frozen, why = _freeze(inputs, mart, "loess_baseline", LOESS, tenant, loads, work)
    if frozen is None:
        return StageResult("loess_baseline", LOESS, why)
    _, dates, newest = frozen
    stored = mart.table("loess_baseline").filter(F.col(DATE).between(F.lit(min(dates)), F.lit(max(dates) + dt.timedelta(days=horizon))))
    reach = (min(dates) - dt.timedelta(days=7 * weeks - 1), max(dates) + dt.timedelta(days=max(horizon - 7, 0)))
    panel = versions.current_panel(inputs.sales([*K, DATE, "pos_item_qty", LOAD_TS], reach), None,
                                   stored.select(*K, DATE, "baseline_pos_item_qty", LOAD_TS))
    fitted = fc.next_days(panel, dates, weeks=weeks, horizon=horizon)
    out = fitted.select(*K, DATE, "baseline_pos_item_qty", F.lit(LOESS).alias("record_source_cd"),
                        F.lit(run_ts).cast("timestamp").alias(LOAD_TS))
    mart.append(out, "loess_baseline")
    advance(mart, "loess_baseline", LOESS, newest, run_ts, tenant)
    return StageResult("loess_baseline", LOESS, "done", dates)


def forecast_request_stage(inputs: Inputs, mart: Mart, run_ts: dt.datetime, retailer: str, client: str,
                           days: int = 7, max_days: int = 14, tenant: str | None = None,
                           loads: DataFrame | None = None) -> tuple[StageResult, DataFrame]:
    """Write the external model's request as one JSON line; keep the mark when 0 days are asked."""
    mark = mart.read_mark("forecast_request", SUPPLIED, tenant)
    audit = loads if loads is not None else inputs.audit()
    pending = inc.pending_dates(audit, mark)
    req = fc.forecast_request(pending, inputs.sales([DATE]), retailer, client, days, max_days)
    path = f"{mart.root}/_requests/{tenant + '_' if tenant else ''}forecast_request"
    write_json(req, path)
    written = mart.spark.read.schema(req.schema).json(path)
    asked = written.collect()[0]["num_days_to_predict_param"]
    if asked > 0:
        newest = pending.agg(F.max(LOAD_TS)).collect()[0][0]
        mart.write_mark("forecast_request", SUPPLIED, newest, run_ts, tenant)
        return StageResult("forecast_request", SUPPLIED, "done"), written
    return StageResult("forecast_request", SUPPLIED, "nothing to request; mark kept"), written


STAGES = ("lost_sales", "shelf_alerts", "cleanup_alerts", "low_expected_alerts", "loess_baseline",
          "forecast_request")


def seed_marks(mart: Mart, mark: dt.datetime, created: dt.datetime, tenant: str | None = None,
               sources=(SUPPLIED, LOESS)) -> None:
    """Give every stage and source the same starting mark."""
    for stage in STAGES:
        for source in sources:
            if stage == "loess_baseline" and source != LOESS:
                continue
            if stage == "forecast_request" and source != SUPPLIED:
                continue
            mart.write_mark(stage, source, mark, created, tenant)
