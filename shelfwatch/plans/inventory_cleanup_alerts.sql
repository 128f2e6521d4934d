-- Weeks of cover and stock value of stocked, priced days with demand.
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
), stocked AS (
  SELECT s.hub_organization_unit_hk, s.hub_retailer_item_hk, s.sales_dt,
         s.on_hand_inventory_qty, p.unit_price_amt
  FROM s JOIN p ON s.hub_organization_unit_hk = p.hub_organization_unit_hk
               AND s.hub_retailer_item_hk = p.hub_retailer_item_hk AND s.sales_dt = p.sales_dt
  WHERE s.on_hand_inventory_qty > 0
), demand AS (
  SELECT s.hub_organization_unit_hk, s.hub_retailer_item_hk, s.sales_dt,
         CAST(greatest(coalesce(b.baseline_pos_item_qty, 0), coalesce(s.pos_item_qty, 0)) * 100 AS HUGEINT) AS c
  FROM s LEFT JOIN b ON s.hub_organization_unit_hk = b.hub_organization_unit_hk
                    AND s.hub_retailer_item_hk = b.hub_retailer_item_hk AND s.sales_dt = b.sales_dt
), win AS (
  -- mean in millionths, rounded half up in integer arithmetic: (2 S 10^4 + n) div 2n
  SELECT k.hub_organization_unit_hk, k.hub_retailer_item_hk, k.sales_dt, k.on_hand_inventory_qty,
         k.unit_price_amt, count(*) AS n, sum(d.c) AS sc,
         (2 * sum(d.c) * 10000 + count(*)) // (2 * count(*)) AS m
  FROM stocked k
  JOIN demand d ON d.hub_organization_unit_hk = k.hub_organization_unit_hk
               AND d.hub_retailer_item_hk = k.hub_retailer_item_hk
               AND d.sales_dt BETWEEN k.sales_dt - INTERVAL 21 DAY AND k.sales_dt
  GROUP BY ALL
  HAVING sum(d.c) > 0
)
SELECT hub_organization_unit_hk, hub_retailer_item_hk, sales_dt, '' AS alert_message_desc,
       'Inv Cleanup' AS alert_type_nm, on_hand_inventory_qty,
       -- cover in cents, half up: (2 H 10^6 + 7m) div 14m, with H the stock in cents
       CAST(CAST((2 * CAST(on_hand_inventory_qty * 100 AS HUGEINT) * 1000000 + 7 * m) // (14 * m) AS DECIMAL(38,0)) / 100
            AS DECIMAL(15,2)) AS weeks_cover_num,
       CAST(on_hand_inventory_qty * unit_price_amt * 0.9 AS DECIMAL(15,2)) AS lost_sales_amt,
       'drfe' AS record_source_cd
FROM win
