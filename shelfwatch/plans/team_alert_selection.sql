WITH a AS (
  SELECT hub_organization_unit_hk, hub_retailer_item_hk, sales_dt, alert_type_nm, alert_message_desc, on_hand_inventory_qty, lost_sales_amt FROM {shelf_alerts}
  UNION ALL
  SELECT hub_organization_unit_hk, hub_retailer_item_hk, sales_dt, alert_type_nm, alert_message_desc, on_hand_inventory_qty, lost_sales_amt FROM {inventory_cleanup_alerts}
  UNION ALL
  SELECT hub_organization_unit_hk, hub_retailer_item_hk, sales_dt, alert_type_nm, alert_message_desc, on_hand_inventory_qty, max(lost_sales_amt) FROM {low_expected_alerts} GROUP BY ALL
), t AS (
  SELECT c.tenant_cd, a.*, s.organization_unit_num, i.retailer_item_id
  FROM a JOIN store_hub s USING (hub_organization_unit_hk) JOIN item_hub i USING (hub_retailer_item_hk)
  JOIN tenant_config c ON c.retailer_cd = s.retailer_cd AND c.country_cd = s.country_cd AND c.client_cd = i.client_cd
  WHERE a.lost_sales_amt > 0 AND c.status_drfe = 'ON' AND (a.alert_type_nm <> 'LowExpectedSales' OR c.low_expected_enabled)
)
SELECT *, row_number() OVER (PARTITION BY tenant_cd, hub_organization_unit_hk, sales_dt, alert_type_nm
                             ORDER BY lost_sales_amt DESC, hub_retailer_item_hk) AS priority_num
FROM t QUALIFY priority_num <= 5
