WITH visits AS (
  SELECT DISTINCT s.hub_organization_unit_hk, v.visit_date
  FROM survey_visit v JOIN outlet o USING (outlet_id)
  JOIN store_hub s ON regexp_full_match(trim(o.chain_ref_external), '[0-9]+') AND TRY_CAST(trim(o.chain_ref_external) AS BIGINT) = s.organization_unit_num
  WHERE v.visit_is_deleted = 0
), recovered AS (
  SELECT e.hub_organization_unit_hk, e.hub_retailer_item_hk, e.start_dt, e.end_dt, e.lost_sales_amt, min(f.sales_dt) AS recovery_dt
  FROM {shelf_alert_episodes} e
  LEFT JOIN {current_sales_fact} f ON f.hub_organization_unit_hk = e.hub_organization_unit_hk AND f.hub_retailer_item_hk = e.hub_retailer_item_hk
       AND f.sales_dt > e.end_dt AND f.pos_item_qty > 0
  GROUP BY ALL
), visited AS (
  SELECT r.*, min(v.visit_date) AS visit_dt
  FROM recovered r LEFT JOIN visits v ON v.hub_organization_unit_hk = r.hub_organization_unit_hk AND v.visit_date >= r.start_dt
       AND (r.recovery_dt IS NULL OR v.visit_date <= r.recovery_dt)
  GROUP BY ALL
)
SELECT *, recovery_dt - start_dt AS empty_day_num, recovery_dt - visit_dt AS visit_to_sale_day_num FROM visited
