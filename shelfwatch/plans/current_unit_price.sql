-- Newest loaded version of each store-item day of unit_price; copies collapse.
SELECT DISTINCT t.hub_organization_unit_hk, t.hub_retailer_item_hk, t.sales_dt, t.unit_price_amt,t.load_ts
FROM unit_price t
JOIN (SELECT hub_organization_unit_hk, hub_retailer_item_hk, sales_dt, max(load_ts) AS m
      FROM unit_price GROUP BY ALL) x
  ON t.hub_organization_unit_hk = x.hub_organization_unit_hk
 AND t.hub_retailer_item_hk = x.hub_retailer_item_hk
 AND t.sales_dt = x.sales_dt AND t.load_ts = x.m
