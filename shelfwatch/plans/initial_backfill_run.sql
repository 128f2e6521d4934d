-- Shelf alerts written by the initial load of 2024-01-01 .. 2024-06-30.
SELECT *, TIMESTAMPTZ '2024-07-01 08:00:00+00' AS load_ts FROM (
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
), cand AS (
  SELECT hub_organization_unit_hk, hub_retailer_item_hk, sales_dt AS d FROM full_day
  UNION
  SELECT hub_organization_unit_hk, hub_retailer_item_hk, CAST(sales_dt + INTERVAL 1 DAY AS DATE) FROM full_day
), slow AS (
  SELECT c.hub_organization_unit_hk, c.hub_retailer_item_hk, c.d AS sales_dt,
         sum(f.lost_sales_amt) AS lost_sales_amt
  FROM cand c
  JOIN full_day f ON f.hub_organization_unit_hk = c.hub_organization_unit_hk
                 AND f.hub_retailer_item_hk = c.hub_retailer_item_hk
                 AND f.sales_dt BETWEEN c.d - INTERVAL 1 DAY AND c.d
  GROUP BY ALL
  HAVING sum(f.lost_sales_amt) > 0
), ph AS (
  SELECT q.hub_organization_unit_hk, q.hub_retailer_item_hk, q.sales_dt, q.lost_sales_amt
  FROM full_day q
  JOIN full_day r ON r.hub_organization_unit_hk = q.hub_organization_unit_hk
                 AND r.hub_retailer_item_hk = q.hub_retailer_item_hk
                 AND r.sales_dt BETWEEN q.sales_dt - INTERVAL 4 DAY AND q.sales_dt
  WHERE q.lost_sales_amt > 0
    AND r.pos_item_qty = 0 AND r.baseline_pos_item_qty >= 1 AND r.on_hand_inventory_qty > 0
  GROUP BY ALL HAVING count(*) = 5
), vo AS (
  SELECT q.hub_organization_unit_hk, q.hub_retailer_item_hk, q.sales_dt, q.lost_sales_amt
  FROM full_day q
  JOIN full_day r ON r.hub_organization_unit_hk = q.hub_organization_unit_hk
                 AND r.hub_retailer_item_hk = q.hub_retailer_item_hk
                 AND r.sales_dt BETWEEN q.sales_dt - INTERVAL 1 DAY AND q.sales_dt
  WHERE q.lost_sales_amt > 0 AND r.pos_item_qty = 0 AND r.baseline_pos_item_qty >= 2
  GROUP BY ALL HAVING count(*) = 2
), cands AS (
  SELECT *, 1 AS prio, 'Availability (Phantom Inventory/Book Stock Error)' AS msg FROM ph
  UNION ALL SELECT *, 2, 'Availability (Voids)' FROM vo
  UNION ALL SELECT hub_organization_unit_hk, hub_retailer_item_hk, sales_dt,
                   CAST(lost_sales_amt AS DECIMAL(15,2)), 3, 'Slow Sales' FROM slow
), best AS (
  SELECT c.* FROM cands c
  JOIN (SELECT hub_organization_unit_hk, hub_retailer_item_hk, sales_dt, min(prio) AS mp
        FROM cands GROUP BY ALL) m
    ON c.hub_organization_unit_hk = m.hub_organization_unit_hk
   AND c.hub_retailer_item_hk = m.hub_retailer_item_hk AND c.sales_dt = m.sales_dt AND c.prio = m.mp
)
SELECT best.hub_organization_unit_hk, best.hub_retailer_item_hk, best.sales_dt,
       best.msg AS alert_message_desc, 'OnShelfAvailability' AS alert_type_nm,
       s.on_hand_inventory_qty, best.lost_sales_amt, 'drfe' AS record_source_cd
FROM best
JOIN s ON s.hub_organization_unit_hk = best.hub_organization_unit_hk
      AND s.hub_retailer_item_hk = best.hub_retailer_item_hk AND s.sales_dt = best.sales_dt
) whole WHERE sales_dt BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
