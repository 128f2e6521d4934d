-- Daily units and supplied baseline of the visited store-item over each effect window.
WITH codes AS (
  SELECT product_id, chain_id, coalesce(chain_parent_id, chain_id) AS parent_chain_id,
         trim(replace(ref_external, chr(9), ''), ' ') AS ref_external
  FROM product_ref WHERE company_id = 1001
), rules AS (SELECT * FROM intervention_rule WHERE company_id = 1001),
matches AS (
  SELECT a.*, r.rule_id, r.intervention_rank, r.intervention_group, r.intervention, r.day_start, r.day_end
  FROM survey_answer a
  JOIN rules r ON coalesce(a.survey_item_option_id, 0) = r.survey_item_option_id
  WHERE (a.question_variant_id IS NOT NULL AND a.parent_question_variant_id IS NOT NULL
         AND list_contains(string_split(r.child_question_variant_id, ','), CAST(a.question_variant_id AS VARCHAR))
         AND list_contains(string_split(r.parent_question_variant_id, ','), CAST(a.parent_question_variant_id AS VARCHAR)))
     OR (a.question_variant_id IS NOT NULL AND a.parent_question_variant_id IS NULL
         AND list_contains(string_split(r.parent_question_variant_id, ','), CAST(a.question_variant_id AS VARCHAR)))
), cand AS (
  SELECT v.callfile_id, v.outlet_id, coalesce(m.control_product_id, m.subject_product_id, 0) AS product_id,
         v.visit_date, v.callfile_visit_id, o.chain_name, o.chain_ref_external,
         coalesce(o.chain_parent_name, o.chain_name) AS parent_chain_name,
         coalesce(o.chain_parent_id, o.chain_id) AS outlet_parent, m.*
  FROM matches m
  JOIN survey_visit v ON v.survey_response_id = m.survey_response_id
  JOIN outlet o ON o.outlet_id = v.outlet_id
  WHERE v.visit_is_deleted = 0 AND v.response_is_deleted = 0 AND m.is_deleted = 0
    AND m.response_value IS NOT NULL AND o.chain_id = 111
), best AS (
  SELECT * FROM cand
  QUALIFY row_number() OVER (PARTITION BY callfile_id, outlet_id, product_id, visit_date
                             ORDER BY intervention_rank, survey_item_response_id, rule_id) = 1
), coded AS (
  SELECT b.*, (SELECT c.ref_external FROM codes c WHERE c.product_id = b.product_id
               ORDER BY (c.parent_chain_id = b.outlet_parent) DESC, c.ref_external LIMIT 1) AS ref_code
  FROM best b
), ivs AS (
  SELECT callfile_id, outlet_id, product_id, callfile_visit_id AS CallfileVisitId,
         parent_chain_name AS ParentChainName, chain_name AS ChainName, chain_ref_external AS ChainRefExternal,
         ref_code AS RefExternal, survey_item_response_id AS InterventionId, visit_date AS InterventionDate,
         coalesce(intervention_group, '') AS InterventionGroup, intervention AS Intervention,
         'Diff Day' || CAST(day_start AS VARCHAR) AS DiffStart, 'Diff Day' || CAST(day_end AS VARCHAR) AS DiffEnd,
         CAST(abs(day_end - day_start) + 1 AS INTEGER) AS Duration, day_start, day_end
  FROM coded
), cs AS (
  SELECT DISTINCT e.hub_organization_unit_hk, e.hub_retailer_item_hk, e.sales_dt, e.pos_item_qty
  FROM epos_daily e
  JOIN (SELECT hub_organization_unit_hk, hub_retailer_item_hk, sales_dt, max(load_ts) AS m
        FROM epos_daily GROUP BY ALL) x
    ON e.hub_organization_unit_hk = x.hub_organization_unit_hk
   AND e.hub_retailer_item_hk = x.hub_retailer_item_hk AND e.sales_dt = x.sales_dt AND e.load_ts = x.m
), cb AS (
  SELECT DISTINCT b.hub_organization_unit_hk, b.hub_retailer_item_hk, b.sales_dt, b.baseline_pos_item_qty
  FROM baseline_forecast b
  JOIN (SELECT hub_organization_unit_hk, hub_retailer_item_hk, sales_dt, max(load_ts) AS m
        FROM baseline_forecast GROUP BY ALL) x
    ON b.hub_organization_unit_hk = x.hub_organization_unit_hk
   AND b.hub_retailer_item_hk = x.hub_retailer_item_hk AND b.sales_dt = x.sales_dt AND b.load_ts = x.m
), placed AS (
  SELECT i.*, sh.hub_organization_unit_hk, ih.hub_retailer_item_hk, sh.organization_unit_num, ih.retailer_item_id
  FROM ivs i
  JOIN store_hub sh ON sh.organization_unit_num = TRY_CAST(trim(i.ChainRefExternal) AS BIGINT)
  JOIN item_hub ih ON ih.retailer_item_id = i.RefExternal
), days AS (
  SELECT p.*, CAST(d.k AS INTEGER) AS diff_day, CAST(p.InterventionDate + CAST(d.k AS INTEGER) AS DATE) AS sales_dt
  FROM placed p, range(-400, 401) d(k)
  WHERE d.k BETWEEN least(p.day_start, p.day_end) AND greatest(p.day_start, p.day_end)
)
SELECT d.InterventionId, d.CallfileVisitId, d.hub_organization_unit_hk, d.hub_retailer_item_hk,
       d.organization_unit_num, d.retailer_item_id, d.sales_dt, d.diff_day, d.Intervention AS intervention_type,
       d.InterventionGroup AS intervention_group_nm, cs.pos_item_qty, cb.baseline_pos_item_qty AS baseline_item_qty
FROM days d
LEFT JOIN cs ON cs.hub_organization_unit_hk = d.hub_organization_unit_hk
            AND cs.hub_retailer_item_hk = d.hub_retailer_item_hk AND cs.sales_dt = d.sales_dt
LEFT JOIN cb ON cb.hub_organization_unit_hk = d.hub_organization_unit_hk
            AND cb.hub_retailer_item_hk = d.hub_retailer_item_hk AND cb.sales_dt = d.sales_dt
