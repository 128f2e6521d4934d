-- Which of company 1001's intervention rules each survey answer satisfies.
WITH rules AS (SELECT * FROM intervention_rule WHERE company_id = 1001),
matches AS (
  SELECT a.*, r.rule_id, r.intervention_rank, r.intervention_group, r.intervention, r.day_start, r.day_end
  FROM survey_answer a
  JOIN rules r ON coalesce(a.survey_item_option_id, 0) = r.survey_item_option_id
  WHERE (a.question_variant_id IS NOT NULL AND a.parent_question_variant_id IS NOT NULL
         AND list_contains(string_split(r.child_question_variant_id, ','), CAST(a.question_variant_id AS VARCHAR))
         AND list_contains(string_split(r.parent_question_variant_id, ','), CAST(a.parent_question_variant_id AS VARCHAR)))
     OR (a.question_variant_id IS NOT NULL AND a.parent_question_variant_id IS NULL
         AND list_contains(string_split(r.parent_question_variant_id, ','), CAST(a.question_variant_id AS VARCHAR)))
)
SELECT survey_item_response_id, rule_id, intervention_rank FROM matches
