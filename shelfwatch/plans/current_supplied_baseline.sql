-- Newest loaded version of each store-item day of baseline_forecast; copies collapse.
SELECT DISTINCT t.hub_organization_unit_hk, t.hub_retailer_item_hk, t.sales_dt, t.baseline_pos_item_qty,t.model_id,t.load_ts
FROM baseline_forecast t
JOIN (SELECT hub_organization_unit_hk, hub_retailer_item_hk, sales_dt, max(load_ts) AS m
      FROM baseline_forecast GROUP BY ALL) x
  ON t.hub_organization_unit_hk = x.hub_organization_unit_hk
 AND t.hub_retailer_item_hk = x.hub_retailer_item_hk
 AND t.sales_dt = x.sales_dt AND t.load_ts = x.m
