"""Named queries over a folder of input tables.

Each function takes a SparkSession and the folder holding the input Parquet
tables and returns a lazy DataFrame.  They are the building blocks a data
team runs ad hoc or schedules; the incremental jobs in
:mod:`shelfwatch.plans.stages` wrap the same operators with storage and
high-water marks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.operators import  groups, incremental as inc
from shelfwatch.operators import interventions as iv
from shelfwatch.operators import lost_sales as lost, shelf, versions
from shelfwatch.schemas import DATE, ITEM, K, LOAD_TS, LOESS, LOW_EXPECTED_TYPE, STORE, SUPPLIED
from shelfwatch.sources.storage import work_root
from shelfwatch.sources.tables import Inputs


def supplied_panel(inputs: Inputs, dates=None) -> DataFrame:
    """Current sales, prices and supplied baselines, one row per series and day."""
    return versions.current_panel(
        inputs.sales([*K, DATE, "pos_item_qty", "pos_amt", "on_hand_inventory_qty", LOAD_TS], dates),
        inputs.prices(dates=dates),
        inputs.baselines([*K, DATE, "baseline_pos_item_qty", LOAD_TS], dates))


# Current state -------------------------------------------------------------

def current_sales_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Newest loaded version of each store-item day of the sales fact."""
    inputs = Inputs(spark, folder)
    return versions.latest(inputs.sales(), [*K, DATE]).select(
        *K, DATE, "pos_item_qty", "pos_amt", "on_hand_inventory_qty", "link_epos_summary_hk", LOAD_TS)


def current_unit_price(spark: SparkSession, folder: str) -> DataFrame:
    """Newest loaded shelf price of each store-item day."""
    return versions.latest(Inputs(spark, folder).prices(), [*K, DATE]).select(
        *K, DATE, "unit_price_amt", LOAD_TS)


def current_supplied_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Newest supplied baseline of each store-item day, whatever its source label."""
    b = Inputs(spark, folder).baselines([*K, DATE, "baseline_pos_item_qty", "model_id", LOAD_TS])
    return versions.latest(b, [*K, DATE]).select(*K, DATE, "baseline_pos_item_qty", "model_id", LOAD_TS)


# Lost sales and shelf alerts -------------------------------------------------

def lost_sales_value(spark: SparkSession, folder: str) -> DataFrame:
    """Lost sales against the supplied baseline over the whole priced history."""
    return lost.lost_sales(supplied_panel(Inputs(spark, folder)), SUPPLIED)


def _flags(spark, folder):
    return shelf.shelf_flags(supplied_panel(Inputs(spark, folder)))


def phantom_inventory_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Five running days of stock, demand and no sale."""
    return shelf.phantom_inventory(_flags(spark, folder))


def phantom_inventory_without_stock_test(spark: SparkSession, folder: str) -> DataFrame:
    """Five running days of demand and no sale, stock not tested."""
    return shelf.phantom_inventory(_flags(spark, folder), require_stock=False)


def availability_void_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Two running days of solid demand and no sale."""
    return shelf.availability_voids(_flags(spark, folder))


def slow_sales_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Lost sales over the day and the day before above 0."""
    return shelf.slow_sales(_flags(spark, folder))


def shelf_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """One prioritised on-shelf-availability alert per store-item day."""
    return shelf.shelf_alerts(_flags(spark, folder))


# Inventory clean-up ----------------------------------------------------------


# Run parameters ----------------------------------------------------------------

UTC = dt.timezone.utc
#: The daily run these queries describe: it consumes loads after ``MARK`` and runs at ``RUN_TS``.
MARK = dt.datetime(2024, 6, 23, tzinfo=UTC)
RUN_TS = dt.datetime(2024, 7, 1, 8, tzinfo=UTC)
#: As-of date of peer-group and year-over-year reporting.
AS_OF = dt.date(2024, 6, 30)


# Pending dates and marks -------------------------------------------------------

def pending_sales_dates(spark: SparkSession, folder: str, mark: dt.datetime = MARK) -> DataFrame:
    """Dates loaded after the mark, each with its newest load."""
    return inc.pending_dates(Inputs(spark, folder).audit(), mark)


def pending_sales_loads(spark: SparkSession, folder: str, mark: dt.datetime = MARK) -> DataFrame:
    """Every distinct load of every date after the mark."""
    return inc.pending_dates(Inputs(spark, folder).audit(), mark, latest_only=False)


def advanced_mark(spark: SparkSession, folder: str, mark: dt.datetime = MARK) -> DataFrame:
    """The mark a stage saves after consuming everything loaded after ``mark``."""
    audit = Inputs(spark, folder).audit()
    return inc.advance_mark(inc.pending_dates(audit, mark), mark)


def alert_date_windows(spark: SparkSession, folder: str, mark: dt.datetime = MARK) -> DataFrame:
    """Each pending date expanded to the days each stage reads."""
    return inc.expand_dates(inc.pending_dates(Inputs(spark, folder).audit(), mark))


# Forecasting ---------------------------------------------------------------------

def _frozen_dates(inputs: Inputs, mark) -> list[dt.date]:
    return inc.collect_dates(inc.pending_dates(inputs.audit(), mark))


# Peer groups ---------------------------------------------------------------------

GROUP_KINDS = {"low_expected": "baseline_pos_item_qty", "invalid_alert": "pos_item_qty"}


def grouping_rows(inputs: Inputs, as_of: dt.date = AS_OF, weeks: int = 12,
                  kinds: tuple[str, ...] = ("low_expected", "invalid_alert")) -> DataFrame:
    """Grouping input of each kind: trailing current baselines or units with business keys."""
    lo = as_of - dt.timedelta(days=7 * weeks - 1)
    parts = []
    for kind in kinds:
        if kind == "low_expected":
            facts = versions.current_panel(None, None, inputs.baselines(
                [*K, DATE, "baseline_pos_item_qty", LOAD_TS], (lo, as_of)))
        else:
            facts = versions.current_panel(inputs.sales([*K, DATE, "pos_item_qty", LOAD_TS], (lo, as_of)))
        parts.append(groups.grouping_input(facts, inputs.stores(), inputs.items(), GROUP_KINDS[kind],
                                           as_of, weeks, kind))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def grouping_input(spark: SparkSession, folder: str, as_of: dt.date = AS_OF, weeks: int = 12) -> DataFrame:
    """Trailing twelve weeks of non-negative quantities, both grouping kinds."""
    return grouping_rows(Inputs(spark, folder), as_of, weeks)


def sales_tiers(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Each store-item day tiered top, middle or slow against its item's percentiles."""
    t = groups.sales_tiers(grouping_rows(Inputs(spark, folder), as_of))
    return t.select("grouping_type", *K, DATE, "pos_item_qty", "mid_threshold_qty",
                    "top_threshold_qty", "group_nm")


def group_membership_counts(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Days per store in an item's tier, the tier's threshold and whether the store stays."""
    c = groups.membership_counts(groups.sales_tiers(grouping_rows(Inputs(spark, folder), as_of)))
    return c.select("grouping_type", *K, "group_nm", "days_in_group_num", "membership_threshold_num", "kept")


def approximate_item_percentiles(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Per-item row count and approximate 60th and 80th percentile quantities."""
    p = groups.item_percentiles(grouping_rows(Inputs(spark, folder), as_of), [0.6, 0.8],
                                ["grouping_type", ITEM], accuracy=10_000)
    return p.select("grouping_type", ITEM, "n_rows", F.col("_p0").alias("p60_qty"),
                    F.col("_p1").alias("p80_qty"))


def peer_group_refresh(spark: SparkSession, folder: str, as_of: dt.date = AS_OF,
                       run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Both kinds of peer groups, stamped with the run time."""
    g = groups.peer_groups(grouping_rows(Inputs(spark, folder), as_of))
    return g.withColumn(LOAD_TS, F.lit(run_ts).cast("timestamp"))


def _groups_of(inputs: Inputs, kind: str, as_of: dt.date = AS_OF) -> DataFrame:
    return groups.peer_groups(grouping_rows(inputs, as_of, kinds=(kind,))).drop("grouping_type")


def low_expected_peer_groups(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Peer groups built on supplied baselines."""
    return _groups_of(Inputs(spark, folder), "low_expected", as_of)


def invalid_alert_peer_groups(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Peer groups built on units sold."""
    return _groups_of(Inputs(spark, folder), "invalid_alert", as_of)


# Low expected sales ----------------------------------------------------------------


# Tenants -----------------------------------------------------------------------------


# Weekly reporting ------------------------------------------------------------------


# Field interventions -------------------------------------------------------------------

#: The company whose rules apply and the chain whose outlets are reported.
COMPANY_ID = 1001
CHAIN_ID = 111


def product_retailer_codes(spark: SparkSession, folder: str, company_id: int = COMPANY_ID) -> DataFrame:
    """Cleaned retailer item code of each of a company's products at each parent chain."""
    return iv.product_references(Inputs(spark, folder).table("product_ref"), company_id)


def survey_rule_matches(spark: SparkSession, folder: str, company_id: int = COMPANY_ID) -> DataFrame:
    """Which intervention rules each survey answer satisfies."""
    inputs = Inputs(spark, folder)
    m = iv.match_interventions(inputs.table("survey_answer"), inputs.table("intervention_rule"), company_id)
    return m.select("survey_item_response_id", "rule_id", "intervention_rank")


def _interventions(inputs: Inputs, company_id: int, chain_id: int) -> DataFrame:
    t = inputs.table
    return iv.interventions(t("survey_visit"), t("survey_answer"), t("intervention_rule"), t("outlet"),
                            t("product_ref"), company_id, chain_id)


def store_visit_interventions(spark: SparkSession, folder: str, company_id: int = COMPANY_ID,
                              chain_id: int = CHAIN_ID) -> DataFrame:
    """Best-ranked intervention per call file, outlet, product and visit date."""
    return _interventions(Inputs(spark, folder), company_id, chain_id).drop("day_start", "day_end")


def intervention_sales_window(spark: SparkSession, folder: str, company_id: int = COMPANY_ID,
                              chain_id: int = CHAIN_ID) -> DataFrame:
    """Daily units and supplied baseline of the visited store-item over each effect window."""
    inputs = Inputs(spark, folder)
    work_root(spark)  # sets a checkpoint folder on a local master that has none
    # each intervention becomes a row for each day of its window, so few of them share a partition
    found = versions.by_series(_interventions(inputs, company_id, chain_id), ["InterventionId"]).checkpoint()
    # only the stores, items and dates of the interventions are read from the facts
    reach = found.agg(F.min(F.date_add("InterventionDate", F.least("day_start", "day_end"))),
                      F.max(F.date_add("InterventionDate", F.greatest("day_start", "day_end")))).first()
    facts = inputs.scoped(*iv.visited(found, inputs.stores(), inputs.items()))
    current = versions.current_panel(
        facts.sales([*K, DATE, "pos_item_qty", LOAD_TS], tuple(reach)), None,
        facts.baselines([*K, DATE, "baseline_pos_item_qty", LOAD_TS], tuple(reach)), place=versions.by_day)
    return iv.intervention_sales_window(found, inputs.stores(), inputs.items(), current)


def shelf_alert_weekly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Shelf alerts per store, week and message, with the lost sales at stake."""
    inputs = Inputs(spark, folder)
    return shelf.weekly_alert_summary(shelf.shelf_alerts(shelf.shelf_flags(supplied_panel(inputs))),
                                      inputs.stores())


def shelf_alert_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Empty-shelf cases of consecutive phantom-inventory and void alerts, for field teams to work through."""
    inputs = Inputs(spark, folder)
    return _episodes(inputs, supplied_panel(inputs))


def _episodes(inputs: Inputs, panel: DataFrame, carry=()) -> DataFrame:
    newest = inputs.sales([DATE]).agg(F.max(DATE)).first()[0]
    return shelf.alert_episodes(shelf.shelf_alerts(shelf.shelf_flags(panel), carry=carry), newest, carry=carry)


# Choice of a baseline source ------------------------------------------------------------

#: Sales dates on which the baseline sources are compared.
BACKTEST = (dt.date(2024, 1, 1), dt.date(2024, 6, 30))


# Reports on a retailer's own calendar ------------------------------------------------------


# Field work ----------------------------------------------------------------------------------

def shelf_case_follow_up(spark: SparkSession, folder: str) -> DataFrame:
    """Each empty-shelf case with its next sale and the first field visit before it."""
    inputs = Inputs(spark, folder)
    visits = iv.visit_dates(inputs.stores(), inputs.table("outlet"), inputs.table("survey_visit"))
    return shelf.follow_up(_episodes(inputs, shelf.recoveries(supplied_panel(inputs)), ["recovery_dt"]), visits)
