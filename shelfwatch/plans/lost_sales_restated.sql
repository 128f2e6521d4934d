-- Lost sales that change once versions loaded after 2024-06-16 are taken into account.
WITH s_old AS (
  SELECT DISTINCT e.hub_organization_unit_hk, e.hub_retailer_item_hk, e.sales_dt,
         e.pos_item_qty, e.pos_amt, e.on_hand_inventory_qty
  FROM (SELECT * FROM epos_daily WHERE load_ts <= TIMESTAMPTZ '2024-06-16 00:00:00+00') e
  JOIN (SELECT hub_organization_unit_hk, hub_retailer_item_hk, sales_dt, max(load_ts) AS m
        FROM (SELECT * FROM epos_daily WHERE load_ts <= TIMESTAMPTZ '2024-06-16 00:00:00+00') AS epos_daily GROUP BY ALL) x
    ON e.hub_organization_unit_hk = x.hub_organization_unit_hk
   AND e.hub_retailer_item_hk = x.hub_retailer_item_hk
   AND e.sales_dt = x.sales_dt AND e.load_ts = x.m
), p_old AS (
  SELECT DISTINCT u.hub_organization_unit_hk, u.hub_retailer_item_hk, u.sales_dt, u.unit_price_amt
  FROM (SELECT * FROM unit_price WHERE load_ts <= TIMESTAMPTZ '2024-06-16 00:00:00+00') u
  JOIN (SELECT hub_organization_unit_hk, hub_retailer_item_hk, sales_dt, max(load_ts) AS m
        FROM (SELECT * FROM unit_price WHERE load_ts <= TIMESTAMPTZ '2024-06-16 00:00:00+00') AS unit_price GROUP BY ALL) x
    ON u.hub_organization_unit_hk = x.hub_organization_unit_hk
   AND u.hub_retailer_item_hk = x.hub_retailer_item_hk
   AND u.sales_dt = x.sales_dt AND u.load_ts = x.m
), b_old AS (
  SELECT DISTINCT f.hub_organization_unit_hk, f.hub_retailer_item_hk, f.sales_dt, f.baseline_pos_item_qty
  FROM (SELECT * FROM baseline_forecast WHERE load_ts <= TIMESTAMPTZ '2024-06-16 00:00:00+00') f
  JOIN (SELECT hub_organization_unit_hk, hub_retailer_item_hk, sales_dt, max(load_ts) AS m
        FROM (SELECT * FROM baseline_forecast WHERE load_ts <= TIMESTAMPTZ '2024-06-16 00:00:00+00') AS baseline_forecast GROUP BY ALL) x
    ON f.hub_organization_unit_hk = x.hub_organization_unit_hk
   AND f.hub_retailer_item_hk = x.hub_retailer_item_hk
   AND f.sales_dt = x.sales_dt AND f.load_ts = x.m
), full_day_old AS (
  SELECT s_old.hub_organization_unit_hk, s_old.hub_retailer_item_hk, s_old.sales_dt,
         s_old.pos_item_qty, s_old.on_hand_inventory_qty, p_old.unit_price_amt, b_old.baseline_pos_item_qty,
         CASE WHEN s_old.pos_item_qty IS NULL OR p_old.unit_price_amt IS NULL OR b_old.baseline_pos_item_qty IS NULL
              THEN CAST(0 AS DECIMAL(15,2))
              ELSE CAST(greatest(b_old.baseline_pos_item_qty - s_old.pos_item_qty, 0) * p_old.unit_price_amt AS DECIMAL(15,2))
         END AS lost_sales_amt
  FROM s_old
  JOIN p_old ON s_old.hub_organization_unit_hk = p_old.hub_organization_unit_hk
        AND s_old.hub_retailer_item_hk = p_old.hub_retailer_item_hk AND s_old.sales_dt = p_old.sales_dt
  JOIN b_old ON s_old.hub_organization_unit_hk = b_old.hub_organization_unit_hk
        AND s_old.hub_retailer_item_hk = b_old.hub_retailer_item_hk AND s_old.sales_dt = b_old.sales_dt
),
old AS (SELECT hub_organization_unit_hk, hub_retailer_item_hk, sales_dt, lost_sales_amt,
       'drfe' AS record_source_cd
FROM full_day_old),
s_new AS (
  SELECT DISTINCT e.hub_organization_unit_hk, e.hub_retailer_item_hk, e.sales_dt,
         e.pos_item_qty, e.pos_amt, e.on_hand_inventory_qty
  FROM epos_daily e
  JOIN (SELECT hub_organization_unit_hk, hub_retailer_item_hk, sales_dt, max(load_ts) AS m
        FROM epos_daily GROUP BY ALL) x
    ON e.hub_organization_unit_hk = x.hub_organization_unit_hk
   AND e.hub_retailer_item_hk = x.hub_retailer_item_hk
   AND e.sales_dt = x.sales_dt AND e.load_ts = x.m
), p_new AS (
  SELECT DISTINCT u.hub_organization_unit_hk, u.hub_retailer_item_hk, u.sales_dt, u.unit_price_amt
  FROM unit_price u
  JOIN (SELECT hub_organization_unit_hk, hub_retailer_item_hk, sales_dt, max(load_ts) AS m
        FROM unit_price GROUP BY ALL) x
    ON u.hub_organization_unit_hk = x.hub_organization_unit_hk
   AND u.hub_retailer_item_hk = x.hub_retailer_item_hk
   AND u.sales_dt = x.sales_dt AND u.load_ts = x.m
), b_new AS (
  SELECT DISTINCT f.hub_organization_unit_hk, f.hub_retailer_item_hk, f.sales_dt, f.baseline_pos_item_qty
  FROM baseline_forecast f
  JOIN (SELECT hub_organization_unit_hk, hub_retailer_item_hk, sales_dt, max(load_ts) AS m
        FROM baseline_forecast GROUP BY ALL) x
    ON f.hub_organization_unit_hk = x.hub_organization_unit_hk
   AND f.hub_retailer_item_hk = x.hub_retailer_item_hk
   AND f.sales_dt = x.sales_dt AND f.load_ts = x.m
), full_day_new AS (
  SELECT s_new.hub_organization_unit_hk, s_new.hub_retailer_item_hk, s_new.sales_dt,
         s_new.pos_item_qty, s_new.on_hand_inventory_qty, p_new.unit_price_amt, b_new.baseline_pos_item_qty,
         CASE WHEN s_new.pos_item_qty IS NULL OR p_new.unit_price_amt IS NULL OR b_new.baseline_pos_item_qty IS NULL
              THEN CAST(0 AS DECIMAL(15,2))
              ELSE CAST(greatest(b_new.baseline_pos_item_qty - s_new.pos_item_qty, 0) * p_new.unit_price_amt AS DECIMAL(15,2))
         END AS lost_sales_amt
  FROM s_new
  JOIN p_new ON s_new.hub_organization_unit_hk = p_new.hub_organization_unit_hk
        AND s_new.hub_retailer_item_hk = p_new.hub_retailer_item_hk AND s_new.sales_dt = p_new.sales_dt
  JOIN b_new ON s_new.hub_organization_unit_hk = b_new.hub_organization_unit_hk
        AND s_new.hub_retailer_item_hk = b_new.hub_retailer_item_hk AND s_new.sales_dt = b_new.sales_dt
),
new AS (SELECT hub_organization_unit_hk, hub_retailer_item_hk, sales_dt, lost_sales_amt,
       'drfe' AS record_source_cd
FROM full_day_new)
SELECT n.hub_organization_unit_hk, n.hub_retailer_item_hk, n.sales_dt, n.lost_sales_amt,
       o.lost_sales_amt AS previous_lost_sales_amt, n.record_source_cd
FROM new n
LEFT JOIN old o ON o.hub_organization_unit_hk = n.hub_organization_unit_hk
               AND o.hub_retailer_item_hk = n.hub_retailer_item_hk AND o.sales_dt = n.sales_dt
WHERE o.lost_sales_amt IS NULL OR o.lost_sales_amt <> n.lost_sales_amt
