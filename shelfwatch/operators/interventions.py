"""Field interventions: merchandiser survey answers turned into interventions.

A survey answer counts as an intervention when it matches one of the
company's rules: by chosen option, and by the question's variant (and its
parent question's variant) appearing in the rule's comma lists.  The lists are
turned into an index from option and variant to rules, so that answers are
matched by an equality join, however many rules a company has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.operators.versions import by_series
from shelfwatch.schemas import DATE, ITEM, K, STORE


def product_references(product_ref: DataFrame, company_id: int) -> DataFrame:
    """Cleaned retailer code of each of the company's products at each chain and parent chain.

    Tabs are removed and surrounding spaces trimmed; inner spaces and case stay.
    """
    return (product_ref.filter(F.col("company_id") == company_id)
            .select("product_id", "chain_id",
                    F.coalesce("chain_parent_id", "chain_id").alias("parent_chain_id"),
                    F.trim(F.regexp_replace("ref_external", "\t", "")).alias("ref_external")))


def rule_index(rules: DataFrame) -> DataFrame:
    """A row for each variant that a rule names for an answered question.

    A rule names the questions with a parent in its child list, and those without one in its
    parent list (``_has_parent`` tells which).  List elements are exact text and aren't trimmed.
    """
    kept = ["rule_id", "parent_question_variant_id", "child_question_variant_id", "intervention_group",
            "intervention", "day_start", "day_end", "intervention_rank"]

    def named(column: str, has_parent: bool) -> DataFrame:
        return rules.select(*kept, F.col("survey_item_option_id").alias("_option"), F.lit(has_parent).alias("_has_parent"),
                            F.explode(F.array_distinct(F.split(column, ","))).alias("_variant"))

    return named("child_question_variant_id", True).unionByName(named("parent_question_variant_id", False))


def match_interventions(answers: DataFrame, rules: DataFrame, company_id: int) -> DataFrame:
    """Every (answer, rule) pair where the answer satisfies the company's rule.

    The option must equal the rule's (no option counts as 0).  A question with
    a parent variant needs its variant in the rule's child list and the
    parent's in the parent list; a question without one needs its own variant
    in the parent list.
    """
    index = rule_index(rules.filter(F.col("company_id") == company_id))
    parent = F.col("parent_question_variant_id_answer")
    a = answers.withColumnRenamed("parent_question_variant_id", "parent_question_variant_id_answer")
    same = ((F.coalesce("survey_item_option_id", F.lit(0)) == F.col("_option"))
            & (F.col("question_variant_id").cast("string") == F.col("_variant")) & (parent.isNotNull() == F.col("_has_parent")))
    listed = parent.isNull() | F.array_contains(F.split("parent_question_variant_id", ","), parent.cast("string"))
    return a.join(index, same & listed).drop("_option", "_variant", "_has_parent")


def interventions(visits: DataFrame, answers: DataFrame, rules: DataFrame, outlets: DataFrame,
                  product_ref: DataFrame, company_id: int, chain_id: int) -> DataFrame:
    """Best-ranked intervention per call file, outlet, product and visit date.

    Undeleted visits, responses and answers with a value, at outlets of
    ``chain_id``.  Ties on rank go to the lowest answer id, then rule id.  The
    product code prefers the outlet's parent chain, then the smallest code.
    Adds ``day_start`` and ``day_end`` for the effect window.
    """
    v = visits.filter((F.col("visit_is_deleted") == 0) & (F.col("response_is_deleted") == 0))
    a = answers.filter((F.col("is_deleted") == 0) & F.col("response_value").isNotNull())
    o = outlets.filter(F.col("chain_id") == chain_id).select(
        "outlet_id", "chain_name", "chain_ref_external",
        F.coalesce("chain_parent_name", "chain_name").alias("parent_chain_name"),
        F.coalesce("chain_parent_id", "chain_id").alias("outlet_parent_chain_id"))
    matched = match_interventions(a, rules, company_id)
    rows = (matched.join(v.select("survey_response_id", "callfile_visit_id", "callfile_id", "outlet_id",
                                  "visit_date"), "survey_response_id")
            .join(o, "outlet_id")
            .withColumn("product_id", F.coalesce("control_product_id", "subject_product_id", F.lit(0))))
    key = ["callfile_id", "outlet_id", "product_id", "visit_date"]
    best = (rows.withColumn("_rn", F.row_number().over(Window.partitionBy(*key).orderBy(
                "intervention_rank", "survey_item_response_id", "rule_id")))
            .filter(F.col("_rn") == 1).drop("_rn"))
    codes = product_references(product_ref, company_id).select(
        "product_id", F.col("parent_chain_id").alias("_code_parent"), F.col("ref_external").alias("_code"))
    coded = best.join(codes, "product_id", "left")
    pick = Window.partitionBy(*key).orderBy(
        (F.col("_code_parent") == F.col("outlet_parent_chain_id")).desc_nulls_last(), F.col("_code").asc_nulls_last())
    chosen = coded.withColumn("_rn", F.row_number().over(pick)).filter(F.col("_rn") == 1)
    return chosen.select(
        "callfile_id", "outlet_id", "product_id",
        F.col("callfile_visit_id").alias("CallfileVisitId"),
        F.col("parent_chain_name").alias("ParentChainName"), F.col("chain_name").alias("ChainName"),
        F.col("chain_ref_external").alias("ChainRefExternal"), F.col("_code").alias("RefExternal"),
        F.col("survey_item_response_id").alias("InterventionId"),
        F.col("visit_date").alias("InterventionDate"),
        F.coalesce("intervention_group", F.lit("")).alias("InterventionGroup"),
        F.col("intervention").alias("Intervention"),
        F.concat(F.lit("Diff Day"), F.col("day_start").cast("string")).alias("DiffStart"),
        F.concat(F.lit("Diff Day"), F.col("day_end").cast("string")).alias("DiffEnd"),
        (F.abs(F.col("day_end") - F.col("day_start")) + 1).cast("int").alias("Duration"),
        "day_start", "day_end")


def _store_number() -> Column:
    return F.expr("try_cast(trim(ChainRefExternal) AS BIGINT)")


def visited(interventions_df: DataFrame, stores: DataFrame, items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``stores`` and of ``items`` that have an intervention: no other facts meet an effect window."""
    numbers = interventions_df.select(_store_number().alias("organization_unit_num"))
    codes = interventions_df.select(F.col("RefExternal").alias("retailer_item_id"))
    return stores.join(numbers, "organization_unit_num", "left_semi"), items.join(codes, "retailer_item_id", "left_semi")


def intervention_sales_window(interventions_df: DataFrame, stores: DataFrame, items: DataFrame,
                              current: DataFrame) -> DataFrame:
    """Daily units and supplied baseline of the visited store-item over each effect window.

    The store is the hub row whose number is the outlet's retailer store
    number (trimmed, read as an integer) and the item the hub row with the
    product's retailer code.  ``current`` is the current panel of sales and
    baselines; missing days give NULL measures.
    """
    iv = (interventions_df
          .withColumn("_store_nbr", _store_number())
          .join(stores.select(STORE, F.col("organization_unit_num").alias("_store_nbr")), "_store_nbr")
          .join(items.select(ITEM, F.col("retailer_item_id").alias("RefExternal")), "RefExternal")
          .withColumn("diff_day", F.explode(F.sequence(F.least("day_start", "day_end"),
                                                       F.greatest("day_start", "day_end"))))
          .withColumn(DATE, F.date_add("InterventionDate", F.col("diff_day"))))
    measures = current.select(*K, DATE, F.when(F.col("has_sales"), F.col("pos_item_qty")).alias("pos_item_qty"),
                              F.when(F.col("has_baseline"), F.col("baseline_pos_item_qty")).alias("baseline_item_qty"))
    return (iv.join(measures, [*K, DATE], "left")
            .select("InterventionId", "CallfileVisitId", *K,
                    F.col("_store_nbr").alias("organization_unit_num"),
                    F.col("RefExternal").alias("retailer_item_id"), DATE, F.col("diff_day").cast("int"),
                    F.col("Intervention").alias("intervention_type"),
                    F.col("InterventionGroup").alias("intervention_group_nm"), "pos_item_qty", "baseline_item_qty"))


def measure_effects(window: DataFrame, source: str = "drfe") -> DataFrame:
    """Daily effect of each intervention: units sold against the baseline over its window.

    One row per intervention and day of ``window`` (see
    :func:`intervention_sales_window`), shaped as the mart's measurement
    table: ``expected_item_qty`` is the baseline, ``intervention_effect`` the
    units above it and ``qintervention_effect`` that lift relative to the
    baseline (NULL when the baseline is missing or 0).
    """
    lift = F.col("pos_item_qty") - F.col("baseline_item_qty")
    return window.select(
        *K, "organization_unit_num", "retailer_item_id",
        F.col("CallfileVisitId").alias("callfile_visit_id"), F.col("InterventionId").alias("intervention_id"),
        DATE, "intervention_type", "intervention_group_nm", "pos_item_qty", "baseline_item_qty",
        F.col("baseline_item_qty").alias("expected_item_qty"),
        lift.cast("float").alias("intervention_effect"),
        F.when(F.col("baseline_item_qty") != 0, lift / F.col("baseline_item_qty")).cast("float")
        .alias("qintervention_effect"),
        "diff_day", F.lit(source).alias("record_source_cd"))


def effect_summary(effects: DataFrame) -> DataFrame:
    """Per intervention: days measured, units and baseline over the days that have both, absolute and relative lift."""
    # the days of an intervention lie in different files, so summing within tasks first would only take memory
    effects = by_series(effects, ["intervention_id"])
    both = F.col("pos_item_qty").isNotNull() & F.col("baseline_item_qty").isNotNull()
    units, base = (F.sum(F.when(both, F.col(c))) for c in ("pos_item_qty", "baseline_item_qty"))
    return (effects.groupBy("intervention_id", "callfile_visit_id", *K, "organization_unit_num",
                            "retailer_item_id", "intervention_type", "intervention_group_nm")
            .agg(F.count(F.lit(1)).alias("window_days"),
                 F.count(F.when(F.col("pos_item_qty").isNotNull() & F.col("baseline_item_qty").isNotNull(),
                                F.lit(1))).alias("measured_days"),
                 units.alias("pos_item_qty"), base.alias("baseline_item_qty"))
            .withColumn("intervention_effect", F.col("pos_item_qty") - F.col("baseline_item_qty"))
            .withColumn("qintervention_effect",
                        F.when(F.col("baseline_item_qty") != 0,
                               (F.col("pos_item_qty") - F.col("baseline_item_qty")) / F.col("baseline_item_qty"))
                        .cast("double")))


def visit_dates(stores: DataFrame, outlets: DataFrame, visits: DataFrame) -> DataFrame:
    """The dates on which each store was visited, as one array (``visit_dates``).

    An outlet stands for the stores whose number is its external reference, read as an integer;
    references with anything but digits match none. Deleted visits don't count.
    """
    ref = F.trim("chain_ref_external")
    numbered = outlets.filter(ref.rlike("^[0-9]+$")).select("outlet_id", ref.try_cast("bigint").alias("organization_unit_num"))
    held = visits.filter("visit_is_deleted = 0").select("outlet_id", "visit_date").distinct()
    return (held.join(numbered, "outlet_id").join(stores.select(STORE, "organization_unit_num"), "organization_unit_num")
            .groupBy(STORE).agg(F.collect_set("visit_date").alias("visit_dates")))
