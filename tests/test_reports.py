"""Hand-worked cases of alert episodes, baseline errors, monthly reports and intervention effects."""

import datetime as dt
from decimal import Decimal

from shelfwatch.operators import  interventions, shelf
from shelfwatch.schemas import DATE, PHANTOM_MSG, SLOW_MSG, VOIDS_MSG
from tests.builders import day, dec


def test_episodes_end_on_days_without_an_empty_shelf(spark):
    alerts = spark.createDataFrame(
        [("S", "I", day(i), message, dec(amount)) for i, message, amount in
         [(0, VOIDS_MSG, 1), (1, PHANTOM_MSG, 2), (2, SLOW_MSG, 9), (3, VOIDS_MSG, 4), (5, VOIDS_MSG, 8)]],
        "hub_organization_unit_hk STRING, hub_retailer_item_hk STRING, sales_dt DATE, alert_message_desc STRING, lost_sales_amt DECIMAL(15,2)")
    found = shelf.alert_episodes(alerts, day(5)).orderBy("start_dt").collect()
    assert [(r.start_dt, r.end_dt, r.day_num, r.alert_message_desc, r.lost_sales_amt, r.is_open) for r in found] == [
        (day(0), day(1), 2, PHANTOM_MSG, Decimal(3), False), (day(3), day(3), 1, VOIDS_MSG, Decimal(4), False),
        (day(5), day(5), 1, VOIDS_MSG, Decimal(8), True)]
    assert shelf.alert_episodes(alerts.limit(0), None).count() == 0


def test_effects_count_only_days_with_units_and_baseline(spark):
    window = spark.createDataFrame(
        [(1, 2, "S", "I", 7, "x", day(i), i, "display", "", dec(u), dec(b)) for i, (u, b) in enumerate([(5, 2), (None, 3), (4, None), (3, 2)])],
        "InterventionId BIGINT, CallfileVisitId BIGINT, hub_organization_unit_hk STRING, hub_retailer_item_hk STRING, organization_unit_num BIGINT, "
        f"retailer_item_id STRING, {DATE} DATE, diff_day INT, intervention_type STRING, intervention_group_nm STRING, "
        "pos_item_qty DECIMAL(15,2), baseline_item_qty DECIMAL(15,2)")
    r = interventions.effect_summary(interventions.measure_effects(window)).first()
    assert (r.window_days, r.measured_days, r.pos_item_qty, r.baseline_item_qty, r.intervention_effect, r.qintervention_effect) == (4, 2, 8, 4, 4, 1.0)
