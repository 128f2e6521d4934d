-- Both baseline sources against the units sold, on days that have all three.
WITH days AS (
  SELECT t.tenant_cd, s.hub_retailer_item_hk, s.pos_item_qty AS units,
         b.baseline_pos_item_qty AS drfe, l.baseline_pos_item_qty AS loess
  FROM {current_sales_fact} s
  JOIN {current_supplied_baseline} b USING (hub_organization_unit_hk, hub_retailer_item_hk, sales_dt)
  JOIN {loess_baseline} l USING (hub_organization_unit_hk, hub_retailer_item_hk, sales_dt)
  JOIN store_hub o USING (hub_organization_unit_hk)
  JOIN item_hub i USING (hub_retailer_item_hk)
  JOIN tenant_config t ON t.retailer_cd = o.retailer_cd AND t.country_cd = o.country_cd AND t.client_cd = i.client_cd
  WHERE s.sales_dt BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
    AND s.pos_item_qty IS NOT NULL AND b.baseline_pos_item_qty IS NOT NULL AND l.baseline_pos_item_qty IS NOT NULL
), each AS (
  SELECT tenant_cd, hub_retailer_item_hk, 'drfe' AS record_source_cd, units, drfe AS baseline FROM days
  UNION ALL
  SELECT tenant_cd, hub_retailer_item_hk, 'loess', units, loess FROM days
)
SELECT tenant_cd, hub_retailer_item_hk, record_source_cd, count(*) AS day_num,
       CAST(sum(units) AS DECIMAL(25,2)) AS pos_item_qty, CAST(sum(baseline) AS DECIMAL(25,2)) AS baseline_item_qty,
       CAST(sum(abs(baseline - units)) AS DECIMAL(25,2)) AS abs_error_qty,
       CAST(sum(abs(baseline - units)) AS DOUBLE) / nullif(CAST(sum(abs(units)) AS DOUBLE), 0) AS error_ratio
FROM each GROUP BY ALL
