"""Hand-worked cases for LOESS, the forecast request, peer groups, outliers, calendar and rules."""

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwatch.operators import  groups, incremental as inc
from shelfwatch.operators import interventions as iv, versions
from tests.builders import baselines, day, prices, sales

SERIES = [5, 7, 6, 9, 8, 12, 10, 11, 15, 13, 14, 18]


def numpy_loess(ys):
    n = len(ys)
    x = np.arange(1, n + 1, dtype=float)
    r = n - x + 1
    w = (1 - (r / n) ** 3) ** 3
    sw, swx, swxx = w.sum(), (w * x).sum(), (w * x * x).sum()
    y = np.array(ys, dtype=float)
    swy, swxy = (w * y).sum(), (w * x * y).sum()
    det = sw * swxx - swx * swx
    if det <= 0:
        return None
    slope = (sw * swxy - swx * swy) / det
    intercept = (swxx * swy - swx * swxy) / det
    return max(slope * (n + 1) + intercept, 0.0)


def _weekly(spark, ys, start=0):
    return versions.current_panel(sales(spark, [(start + 7 * i, y, 1) for i, y in enumerate(ys)]))


def _rows(spark, qty_by_store, item="I1"):
    data = [("low_expected", store, item, day(i), Decimal(str(q)))
            for store, qs in qty_by_store.items() for i, q in enumerate(qs)]
    return spark.createDataFrame(data, "grouping_type STRING, hub_organization_unit_hk STRING, "
                                       "hub_retailer_item_hk STRING, sales_dt DATE, pos_item_qty DECIMAL(15,2)")


def test_sales_tiers(spark):
    got = {float(r["pos_item_qty"]): r["group_nm"]
           for r in groups.sales_tiers(_rows(spark, {"S1": range(1, 11)})).collect()}
    assert [got[q] for q in range(1, 11)] == ["slow"] * 6 + ["middle"] * 2 + ["top"] * 2
    low_item = groups.sales_tiers(_rows(spark, {"S1": [1, 1, 2, 9, 9]})).collect()
    assert {r["group_nm"] for r in low_item} == {"slow"}


def test_membership_threshold(spark):
    counts = {f"S{k}": [10] * (10 * k) for k in range(1, 6)}
    tiers = _rows(spark, counts).withColumn("group_nm", F.lit("top"))
    got = {r["hub_organization_unit_hk"]: (r["membership_threshold_num"], r["kept"])
           for r in groups.membership_counts(tiers).collect()}
    assert got["S4"] == (40, True) and got["S5"] == (40, True) and got["S3"] == (40, False)


def _members(spark, values, price=3):
    data = [(1, "100", f"S{i}", "I1", "top", day(0), Decimal(str(v)), Decimal(str(price)))
            for i, v in enumerate(values)]
    return spark.createDataFrame(data, "organization_unit_num BIGINT, retailer_item_id STRING, "
                                       "hub_organization_unit_hk STRING, hub_retailer_item_hk STRING, "
                                       "group_nm STRING, sales_dt DATE, baseline_pos_item_qty DECIMAL(15,2), "
                                       "unit_price_amt DECIMAL(15,2)")


def test_rule_matching(spark):
    answers = spark.createDataFrame(
        [(1, 10, 100, 1, None, None, None, None, None, "Yes", 0)],
        "survey_item_response_id BIGINT, survey_response_id BIGINT, survey_item_id BIGINT, "
        "question_variant_id BIGINT, parent_question_variant_id BIGINT, survey_item_option_id BIGINT, "
        "survey_item_subject_id BIGINT, control_product_id BIGINT, subject_product_id BIGINT, "
        "response_value STRING, is_deleted INT")
    rules = spark.createDataFrame(
        [(1, 7, 0, "1,2", None, "G", "A", -1, 6, 1), (2, 7, 0, "11,12", None, "G", "B", 0, 1, 1),
         (3, 7, 0, " 1,2", None, "G", "C", 0, 1, 1)],
        "rule_id BIGINT, company_id BIGINT, survey_item_option_id BIGINT, parent_question_variant_id STRING, "
        "child_question_variant_id STRING, intervention_group STRING, intervention STRING, day_start INT, "
        "day_end INT, intervention_rank INT")
    got = iv.match_interventions(answers, rules, 7).collect()
    assert [r["rule_id"] for r in got] == [1]


def test_marks_compare_full_timestamps(spark):
    mark = dt.datetime(2024, 6, 23, 0, 10, tzinfo=dt.timezone.utc)
    audit = spark.createDataFrame([(day(0), dt.datetime(2024, 6, 23, 0, 30, tzinfo=dt.timezone.utc)),
                                   (day(1), dt.datetime(2024, 6, 23, 9, 0, tzinfo=dt.timezone.utc)),
                                   (day(2), dt.datetime(2024, 6, 22, 23, 0, tzinfo=dt.timezone.utc))],
                                  "sales_dt DATE, load_ts TIMESTAMP")
    assert sorted(r["sales_dt"] for r in inc.pending_dates(audit, mark).collect()) == [day(0), day(1)]
    new = inc.advance_mark(inc.pending_dates(audit, mark), mark).collect()[0][0]
    assert new.astimezone(dt.timezone.utc).hour == 9
    none = inc.advance_mark(inc.pending_dates(audit.limit(0), mark), mark).collect()[0][0]
    assert none.astimezone(dt.timezone.utc) == mark


def test_changed_rows_null_safe_against_newest(spark):
    ddl = "k STRING, v STRING, s DECIMAL(15,2), load_ts TIMESTAMP"
    t1, t2, t3 = (dt.datetime(2024, 1, d) for d in (1, 2, 3))
    stored = spark.createDataFrame([("a", "A", None, t1), ("a", "B", None, t2), ("a", "A", None, t3),
                                    ("b", "X", None, t1)], ddl)
    batch = spark.createDataFrame([("a", "A", None, t3), ("b", "X", None, t3), ("c", "Y", None, t3)], ddl)
    got = inc.changed_rows(batch, stored, ["k"], ["v", "s"]).collect()
    assert [r["k"] for r in got] == ["c"]
