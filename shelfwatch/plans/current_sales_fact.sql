-- Newest loaded version of each store-item day of epos_daily; copies collapse.
SELECT DISTINCT t.hub_organization_unit_hk, t.hub_retailer_item_hk, t.sales_dt, t.pos_item_qty,t.pos_amt,t.on_hand_inventory_qty,t.link_epos_summary_hk,t.load_ts
FROM epos_daily t
JOIN (SELECT hub_organization_unit_hk, hub_retailer_item_hk, sales_dt, max(load_ts) AS m
      FROM epos_daily GROUP BY ALL) x
  ON t.hub_organization_unit_hk = x.hub_organization_unit_hk
 AND t.hub_retailer_item_hk = x.hub_retailer_item_hk
 AND t.sales_dt = x.sales_dt AND t.load_ts = x.m
