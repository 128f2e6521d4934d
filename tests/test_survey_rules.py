"""Matching of survey answers to intervention rules, worked by hand (all rows are made up)."""

from shelfwatch.operators.interventions import match_interventions

ANSWERS = "survey_item_response_id long, survey_item_option_id long, question_variant_id long, parent_question_variant_id long"
RULES = ("rule_id long, company_id long, survey_item_option_id long, parent_question_variant_id string, child_question_variant_id string, "
         "intervention_group string, intervention string, day_start int, day_end int, intervention_rank int")


def test_lists_of_variants(spark):
    answers = spark.createDataFrame([
        (1, 5, 11, None),    # no parent: its own variant must be in the parent list
        (2, 5, 21, 11),      # with a parent: both lists count
        (3, 5, 21, 13),      # the parent is missing from the list
        (4, None, 11, None),  # no option counts as 0
        (5, 5, 12, None),    # listed after a space only
        (6, 5, None, None),
        (7, 5, 21, None),    # a child variant doesn't count without its parent
    ], ANSWERS)

    def rule(number, option, parents, children, company=1):
        return (number, company, option, parents, children, "g", "i", 0, 7, 1)

    rules = spark.createDataFrame([
        rule(100, 5, "11, 12,11", "21,22"), rule(101, 0, "11", None), rule(102, 5, None, "21"),
        rule(103, None, "11", "21"), rule(104, 5, "11", "21", 2),
    ], RULES)
    found = match_interventions(answers, rules, 1)
    assert sorted((r.survey_item_response_id, r.rule_id) for r in found.collect()) == [(1, 100), (2, 100), (4, 101)]
    assert "NestedLoop" not in found._jdf.queryExecution().executedPlan().toString()
    assert match_interventions(answers, rules.limit(0), 1).count() == 0
