-- Final lost-sales table after replaying the daily load once per audit load after 2024-06-16.
WITH s AS (
  SELECT DISTINCT e.hub_organization_unit_hk, e.hub_retailer_item_hk, e.sales_dt,
         e.pos_item_qty, e.pos_amt, e.on_hand_inventory_qty
  FROM epos_daily e
  JOIN (SELECT hub_organization_unit_hk, hub_retailer_item_hk, sales_dt, max(load_ts) AS m
        FROM epos_daily GROUP BY ALL) x
    ON e.hub_organization_unit_hk = x.hub_organization_unit_hk
   AND e.hub_retailer_item_hk = x.hub_retailer_item_hk
   AND e.sales_dt = x.sales_dt AND e.load_ts = x.m
), p AS (
  SELECT DISTINCT u.hub_organization_unit_hk, u.hub_retailer_item_hk, u.sales_dt, u.unit_price_amt
  FROM unit_price u
  JOIN (SELECT hub_organization_unit_hk, hub_retailer_item_hk, sales_dt, max(load_ts) AS m
        FROM unit_price GROUP BY ALL) x
    ON u.hub_organization_unit_hk = x.hub_organization_unit_hk
   AND u.hub_retailer_item_hk = x.hub_retailer_item_hk
   AND u.sales_dt = x.sales_dt AND u.load_ts = x.m
), b AS (
  SELECT DISTINCT f.hub_organization_unit_hk, f.hub_retailer_item_hk, f.sales_dt, f.baseline_pos_item_qty
  FROM baseline_forecast f
  JOIN (SELECT hub_organization_unit_hk, hub_retailer_item_hk, sales_dt, max(load_ts) AS m
        FROM baseline_forecast GROUP BY ALL) x
    ON f.hub_organization_unit_hk = x.hub_organization_unit_hk
   AND f.hub_retailer_item_hk = x.hub_retailer_item_hk
   AND f.sales_dt = x.sales_dt AND f.load_ts = x.m
), full_day AS (
  SELECT s.hub_organization_unit_hk, s.hub_retailer_item_hk, s.sales_dt,
         s.pos_item_qty, s.on_hand_inventory_qty, p.unit_price_amt, b.baseline_pos_item_qty,
         CASE WHEN s.pos_item_qty IS NULL OR p.unit_price_amt IS NULL OR b.baseline_pos_item_qty IS NULL
              THEN CAST(0 AS DECIMAL(15,2))
              ELSE CAST(greatest(b.baseline_pos_item_qty - s.pos_item_qty, 0) * p.unit_price_amt AS DECIMAL(15,2))
         END AS lost_sales_amt
  FROM s
  JOIN p ON s.hub_organization_unit_hk = p.hub_organization_unit_hk
        AND s.hub_retailer_item_hk = p.hub_retailer_item_hk AND s.sales_dt = p.sales_dt
  JOIN b ON s.hub_organization_unit_hk = b.hub_organization_unit_hk
        AND s.hub_retailer_item_hk = b.hub_retailer_item_hk AND s.sales_dt = b.sales_dt
),
lsv AS (SELECT hub_organization_unit_hk, hub_retailer_item_hk, sales_dt, lost_sales_amt,
       'drfe' AS record_source_cd
FROM full_day),
first_load AS (
  SELECT sales_dt, min(load_ts) AS load_ts FROM load_audit WHERE load_ts > TIMESTAMPTZ '2024-06-16 00:00:00+00' GROUP BY sales_dt
)
SELECT l.*, fl.load_ts FROM lsv l JOIN first_load fl USING (sales_dt)
