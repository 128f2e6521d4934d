"""Joined and revised rows stay in partitions that don't grow with the input."""

from pyspark.sql import functions as F

from shelfwatch.operators import interventions as iv, shelf, versions
from shelfwatch.plans import queries as q, runs
from shelfwatch.schemas import DATE, ITEM, K, SLOW_MSG, STORE
from shelfwatch.sources import storage
from tests.builders import baselines, day, prices, sales


def _shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def _days(spark, units):
    rows = sales(spark, [(i, u, 5) for i, u in enumerate(units)])
    return rows, prices(spark, [(i, 2) for i in range(len(units))]), baselines(spark, [(i, 3) for i in range(len(units))])


def test_revised_alerts_are_found_without_another_shuffle(spark):
    rows, price, base = _days(spark, [3, 3, 1, 3, 3, 3, 3, 3, 1, 3])
    panel = versions.current_panel(rows.withColumn("touched", F.col(DATE) == F.lit(day(2))), price, base)
    found = shelf.revised_alerts(panel)
    assert _shuffles(found) == 1
    got = {r[DATE]: r["alert_message_desc"] for r in found.collect()}
    assert got == {day(2): SLOW_MSG, day(3): SLOW_MSG, day(4): None, day(5): None, day(6): None}


def test_next_sales_come_from_the_panel_of_the_cases(spark):
    panel = shelf.recoveries(versions.current_panel(*_days(spark, [3, 0, 0, 0, -1, 2, 3])))
    cases = shelf.alert_episodes(shelf.shelf_alerts(shelf.shelf_flags(panel), carry=["recovery_dt"]), day(6), carry=["recovery_dt"])
    assert _shuffles(cases) == 1
    assert [(r["end_dt"], r["recovery_dt"]) for r in cases.collect()] == [(day(3), day(5))]


def test_effect_windows_join_facts_where_they_lie(spark, data_dir):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        facts = q.Inputs(spark, f"{data_dir}/sf0.1")
        panel = versions.current_panel(facts.sales([*K, DATE, "pos_item_qty", "load_ts"]), place=versions.by_day)
        visits = spark.createDataFrame([("00001", "A", day(0), 1, 1, 0, 3, "g", "i")], "ChainRefExternal STRING, RefExternal STRING, "
                                       "InterventionDate DATE, InterventionId LONG, CallfileVisitId LONG, day_start INT, day_end INT, "
                                       "InterventionGroup STRING, Intervention STRING")
        found = iv.intervention_sales_window(visits, facts.stores(), facts.items(), panel)
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    parts = panel.rdd.getNumPartitions()
    # the facts and the visited days are each shuffled once for the join, into as many partitions
    assert parts >= 9 and sum(f", {parts})" in line for line in plan.splitlines() if "Exchange hashpartitioning" in line) == 2


def test_a_write_has_tasks_of_a_bounded_size(spark):
    mart = runs.new_mart(spark, None)
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(key, None)
    rows = spark.range(400_000).select(F.sha2(F.col("id").cast("string"), 256).alias(K[0]), F.lit("I1").alias(K[1]), F.lit(day(0)).alias(DATE),
                                       F.lit(1).alias("lost_sales_amt"), F.lit("drfe").alias("record_source_cd"), F.current_timestamp().alias("load_ts"))
    mart.append(rows, "lost_sales")
    assert mart.table("lost_sales").count() == 400_000
    assert len(mart.table("lost_sales").inputFiles()) >= 3
    assert spark.conf.get(key, None) == before


def test_effects_are_summed_after_their_days_have_met(spark):
    days = spark.createDataFrame([(1, 1, "S", "A", 1, "A", "i", "g", 3.0, 2.0), (1, 1, "S", "A", 1, "A", "i", "g", None, 2.0)],
                                 "intervention_id LONG, callfile_visit_id LONG, hub_organization_unit_hk STRING, hub_retailer_item_hk STRING, "
                                 "organization_unit_num LONG, retailer_item_id STRING, intervention_type STRING, intervention_group_nm STRING, "
                                 "pos_item_qty DOUBLE, baseline_item_qty DOUBLE")
    found = iv.effect_summary(days)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("Aggregate(") < plan.index("Exchange hashpartitioning(intervention_id")
    assert [(r["window_days"], r["measured_days"], r["intervention_effect"]) for r in found.collect()] == [(2, 1, 1.0)]


def test_a_write_reads_in_tasks_of_a_bounded_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(storage, "READ_BYTES", "256k")
    path = str(tmp_path / "rows")
    spark.range(100_000).select(F.sha2(F.col("id").cast("string"), 256).alias(K[0])).coalesce(1).write.option("parquet.block.size", 2**20).parquet(path)
    rows = spark.read.parquet(path).select(K[0], F.lit("I1").alias(K[1]), F.lit(day(0)).alias(DATE), F.spark_partition_id().alias("lost_sales_amt"),
                                           F.lit("drfe").alias("record_source_cd"), F.current_timestamp().alias("load_ts"))
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key, None)
    mart = runs.new_mart(spark, None)
    mart.append(rows, "lost_sales")
    assert mart.table("lost_sales").count() == 100_000
    assert mart.table("lost_sales").select("lost_sales_amt").distinct().count() >= 4
    assert spark.conf.get(key, None) == before


def test_only_visited_stores_and_items_are_read_for_effects(spark):
    found = spark.createDataFrame([(" 00002 ", "B"), ("2", None), ("x", "C"), (None, "B")], "ChainRefExternal STRING, RefExternal STRING")
    stores = spark.createDataFrame([("S1", 1), ("S2", 2), ("S3", 3)], f"{STORE} STRING, organization_unit_num LONG")
    items = spark.createDataFrame([("I1", "A"), ("I2", "B"), ("I3", "C")], f"{ITEM} STRING, retailer_item_id STRING")
    visited = iv.visited(found, stores, items)
    assert [r[STORE] for r in visited[0].collect()] == ["S2"]
    assert sorted(r[ITEM] for r in visited[1].collect()) == ["I2", "I3"]
