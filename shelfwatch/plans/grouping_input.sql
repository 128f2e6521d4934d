-- Trailing twelve weeks of non-negative quantities, both grouping kinds.
WITH gi AS (
  SELECT 'low_expected' AS grouping_type, sh.organization_unit_num, ih.retailer_item_id,
         f.hub_organization_unit_hk, f.hub_retailer_item_hk, f.sales_dt, f.baseline_pos_item_qty AS pos_item_qty
  FROM (SELECT DISTINCT b.hub_organization_unit_hk, b.hub_retailer_item_hk, b.sales_dt, b.baseline_pos_item_qty
        FROM baseline_forecast b
        JOIN (SELECT hub_organization_unit_hk, hub_retailer_item_hk, sales_dt, max(load_ts) AS m
              FROM baseline_forecast GROUP BY ALL) x
          ON b.hub_organization_unit_hk = x.hub_organization_unit_hk
         AND b.hub_retailer_item_hk = x.hub_retailer_item_hk AND b.sales_dt = x.sales_dt AND b.load_ts = x.m) f
  JOIN store_hub sh ON sh.hub_organization_unit_hk = f.hub_organization_unit_hk
  JOIN item_hub ih ON ih.hub_retailer_item_hk = f.hub_retailer_item_hk
  WHERE f.sales_dt > DATE '2024-06-30' - 84 AND f.sales_dt <= DATE '2024-06-30'
    AND f.baseline_pos_item_qty >= 0
  UNION ALL
  SELECT 'invalid_alert', sh.organization_unit_num, ih.retailer_item_id,
         f.hub_organization_unit_hk, f.hub_retailer_item_hk, f.sales_dt, f.pos_item_qty
  FROM (SELECT DISTINCT e.hub_organization_unit_hk, e.hub_retailer_item_hk, e.sales_dt, e.pos_item_qty
        FROM epos_daily e
        JOIN (SELECT hub_organization_unit_hk, hub_retailer_item_hk, sales_dt, max(load_ts) AS m
              FROM epos_daily GROUP BY ALL) x
          ON e.hub_organization_unit_hk = x.hub_organization_unit_hk
         AND e.hub_retailer_item_hk = x.hub_retailer_item_hk AND e.sales_dt = x.sales_dt AND e.load_ts = x.m) f
  JOIN store_hub sh ON sh.hub_organization_unit_hk = f.hub_organization_unit_hk
  JOIN item_hub ih ON ih.hub_retailer_item_hk = f.hub_retailer_item_hk
  WHERE f.sales_dt > DATE '2024-06-30' - 84 AND f.sales_dt <= DATE '2024-06-30'
    AND f.pos_item_qty >= 0
)
SELECT * FROM gi
