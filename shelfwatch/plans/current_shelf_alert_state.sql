-- Newest stored version of each alert after the two daily runs.
WITH s_1 AS (
  SELECT DISTINCT e.hub_organization_unit_hk, e.hub_retailer_item_hk, e.sales_dt,
         e.pos_item_qty, e.pos_amt, e.on_hand_inventory_qty
  FROM (SELECT * FROM epos_daily WHERE load_ts <= (SELECT max(load_ts) FROM load_audit WHERE load_ts <= TIMESTAMPTZ '2024-06-23 23:59:59+00')) e
  JOIN (SELECT hub_organization_unit_hk, hub_retailer_item_hk, sales_dt, max(load_ts) AS m
        FROM (SELECT * FROM epos_daily WHERE load_ts <= (SELECT max(load_ts) FROM load_audit WHERE load_ts <= TIMESTAMPTZ '2024-06-23 23:59:59+00')) AS epos_daily GROUP BY ALL) x
    ON e.hub_organization_unit_hk = x.hub_organization_unit_hk
   AND e.hub_retailer_item_hk = x.hub_retailer_item_hk
   AND e.sales_dt = x.sales_dt AND e.load_ts = x.m
), p_1 AS (
  SELECT DISTINCT u.hub_organization_unit_hk, u.hub_retailer_item_hk, u.sales_dt, u.unit_price_amt
  FROM (SELECT * FROM unit_price WHERE load_ts <= (SELECT max(load_ts) FROM load_audit WHERE load_ts <= TIMESTAMPTZ '2024-06-23 23:59:59+00')) u
  JOIN (SELECT hub_organization_unit_hk, hub_retailer_item_hk, sales_dt, max(load_ts) AS m
        FROM (SELECT * FROM unit_price WHERE load_ts <= (SELECT max(load_ts) FROM load_audit WHERE load_ts <= TIMESTAMPTZ '2024-06-23 23:59:59+00')) AS unit_price GROUP BY ALL) x
    ON u.hub_organization_unit_hk = x.hub_organization_unit_hk
   AND u.hub_retailer_item_hk = x.hub_retailer_item_hk
   AND u.sales_dt = x.sales_dt AND u.load_ts = x.m
), b_1 AS (
  SELECT DISTINCT f.hub_organization_unit_hk, f.hub_retailer_item_hk, f.sales_dt, f.baseline_pos_item_qty
  FROM (SELECT * FROM baseline_forecast WHERE load_ts <= (SELECT max(load_ts) FROM load_audit WHERE load_ts <= TIMESTAMPTZ '2024-06-23 23:59:59+00')) f
  JOIN (SELECT hub_organization_unit_hk, hub_retailer_item_hk, sales_dt, max(load_ts) AS m
        FROM (SELECT * FROM baseline_forecast WHERE load_ts <= (SELECT max(load_ts) FROM load_audit WHERE load_ts <= TIMESTAMPTZ '2024-06-23 23:59:59+00')) AS baseline_forecast GROUP BY ALL) x
    ON f.hub_organization_unit_hk = x.hub_organization_unit_hk
   AND f.hub_retailer_item_hk = x.hub_retailer_item_hk
   AND f.sales_dt = x.sales_dt AND f.load_ts = x.m
), full_day_1 AS (
  SELECT s_1.hub_organization_unit_hk, s_1.hub_retailer_item_hk, s_1.sales_dt,
         s_1.pos_item_qty, s_1.on_hand_inventory_qty, p_1.unit_price_amt, b_1.baseline_pos_item_qty,
         CASE WHEN s_1.pos_item_qty IS NULL OR p_1.unit_price_amt IS NULL OR b_1.baseline_pos_item_qty IS NULL
              THEN CAST(0 AS DECIMAL(15,2))
              ELSE CAST(greatest(b_1.baseline_pos_item_qty - s_1.pos_item_qty, 0) * p_1.unit_price_amt AS DECIMAL(15,2))
         END AS lost_sales_amt
  FROM s_1
  JOIN p_1 ON s_1.hub_organization_unit_hk = p_1.hub_organization_unit_hk
        AND s_1.hub_retailer_item_hk = p_1.hub_retailer_item_hk AND s_1.sales_dt = p_1.sales_dt
  JOIN b_1 ON s_1.hub_organization_unit_hk = b_1.hub_organization_unit_hk
        AND s_1.hub_retailer_item_hk = b_1.hub_retailer_item_hk AND s_1.sales_dt = b_1.sales_dt
), cand_1 AS (
  SELECT hub_organization_unit_hk, hub_retailer_item_hk, sales_dt AS d FROM full_day_1
  UNION
  SELECT hub_organization_unit_hk, hub_retailer_item_hk, CAST(sales_dt + INTERVAL 1 DAY AS DATE) FROM full_day_1
), slow_1 AS (
  SELECT c.hub_organization_unit_hk, c.hub_retailer_item_hk, c.d AS sales_dt,
         sum(f.lost_sales_amt) AS lost_sales_amt
  FROM cand_1 c
  JOIN full_day_1 f ON f.hub_organization_unit_hk = c.hub_organization_unit_hk
                 AND f.hub_retailer_item_hk = c.hub_retailer_item_hk
                 AND f.sales_dt BETWEEN c.d - INTERVAL 1 DAY AND c.d
  GROUP BY ALL
  HAVING sum(f.lost_sales_amt) > 0
), ph_1 AS (
  SELECT q.hub_organization_unit_hk, q.hub_retailer_item_hk, q.sales_dt, q.lost_sales_amt
  FROM full_day_1 q
  JOIN full_day_1 r ON r.hub_organization_unit_hk = q.hub_organization_unit_hk
                 AND r.hub_retailer_item_hk = q.hub_retailer_item_hk
                 AND r.sales_dt BETWEEN q.sales_dt - INTERVAL 4 DAY AND q.sales_dt
  WHERE q.lost_sales_amt > 0
    AND r.pos_item_qty = 0 AND r.baseline_pos_item_qty >= 1 AND r.on_hand_inventory_qty > 0
  GROUP BY ALL HAVING count(*) = 5
), vo_1 AS (
  SELECT q.hub_organization_unit_hk, q.hub_retailer_item_hk, q.sales_dt, q.lost_sales_amt
  FROM full_day_1 q
  JOIN full_day_1 r ON r.hub_organization_unit_hk = q.hub_organization_unit_hk
                 AND r.hub_retailer_item_hk = q.hub_retailer_item_hk
                 AND r.sales_dt BETWEEN q.sales_dt - INTERVAL 1 DAY AND q.sales_dt
  WHERE q.lost_sales_amt > 0 AND r.pos_item_qty = 0 AND r.baseline_pos_item_qty >= 2
  GROUP BY ALL HAVING count(*) = 2
), cands_1 AS (
  SELECT *, 1 AS prio, 'Availability (Phantom Inventory/Book Stock Error)' AS msg FROM ph_1
  UNION ALL SELECT *, 2, 'Availability (Voids)' FROM vo_1
  UNION ALL SELECT hub_organization_unit_hk, hub_retailer_item_hk, sales_dt,
                   CAST(lost_sales_amt AS DECIMAL(15,2)), 3, 'Slow Sales' FROM slow_1
), best_1 AS (
  SELECT c.* FROM cands_1 c
  JOIN (SELECT hub_organization_unit_hk, hub_retailer_item_hk, sales_dt, min(prio) AS mp
        FROM cands_1 GROUP BY ALL) m
    ON c.hub_organization_unit_hk = m.hub_organization_unit_hk
   AND c.hub_retailer_item_hk = m.hub_retailer_item_hk AND c.sales_dt = m.sales_dt AND c.prio = m.mp
),
run1 AS (
  SELECT * FROM (SELECT best_1.hub_organization_unit_hk, best_1.hub_retailer_item_hk, best_1.sales_dt,
       best_1.msg AS alert_message_desc, 'OnShelfAvailability' AS alert_type_nm,
       s_1.on_hand_inventory_qty, best_1.lost_sales_amt, 'drfe' AS record_source_cd
FROM best_1
JOIN s_1 ON s_1.hub_organization_unit_hk = best_1.hub_organization_unit_hk
      AND s_1.hub_retailer_item_hk = best_1.hub_retailer_item_hk AND s_1.sales_dt = best_1.sales_dt) x
  WHERE sales_dt IN (SELECT sales_dt FROM load_audit WHERE load_ts > TIMESTAMPTZ '2024-06-16 00:00:00+00' AND load_ts <= (SELECT max(load_ts) FROM load_audit WHERE load_ts <= TIMESTAMPTZ '2024-06-23 23:59:59+00'))
),
s_2 AS (
  SELECT DISTINCT e.hub_organization_unit_hk, e.hub_retailer_item_hk, e.sales_dt,
         e.pos_item_qty, e.pos_amt, e.on_hand_inventory_qty
  FROM epos_daily e
  JOIN (SELECT hub_organization_unit_hk, hub_retailer_item_hk, sales_dt, max(load_ts) AS m
        FROM epos_daily GROUP BY ALL) x
    ON e.hub_organization_unit_hk = x.hub_organization_unit_hk
   AND e.hub_retailer_item_hk = x.hub_retailer_item_hk
   AND e.sales_dt = x.sales_dt AND e.load_ts = x.m
), p_2 AS (
  SELECT DISTINCT u.hub_organization_unit_hk, u.hub_retailer_item_hk, u.sales_dt, u.unit_price_amt
  FROM unit_price u
  JOIN (SELECT hub_organization_unit_hk, hub_retailer_item_hk, sales_dt, max(load_ts) AS m
        FROM unit_price GROUP BY ALL) x
    ON u.hub_organization_unit_hk = x.hub_organization_unit_hk
   AND u.hub_retailer_item_hk = x.hub_retailer_item_hk
   AND u.sales_dt = x.sales_dt AND u.load_ts = x.m
), b_2 AS (
  SELECT DISTINCT f.hub_organization_unit_hk, f.hub_retailer_item_hk, f.sales_dt, f.baseline_pos_item_qty
  FROM baseline_forecast f
  JOIN (SELECT hub_organization_unit_hk, hub_retailer_item_hk, sales_dt, max(load_ts) AS m
        FROM baseline_forecast GROUP BY ALL) x
    ON f.hub_organization_unit_hk = x.hub_organization_unit_hk
   AND f.hub_retailer_item_hk = x.hub_retailer_item_hk
   AND f.sales_dt = x.sales_dt AND f.load_ts = x.m
), full_day_2 AS (
  SELECT s_2.hub_organization_unit_hk, s_2.hub_retailer_item_hk, s_2.sales_dt,
         s_2.pos_item_qty, s_2.on_hand_inventory_qty, p_2.unit_price_amt, b_2.baseline_pos_item_qty,
         CASE WHEN s_2.pos_item_qty IS NULL OR p_2.unit_price_amt IS NULL OR b_2.baseline_pos_item_qty IS NULL
              THEN CAST(0 AS DECIMAL(15,2))
              ELSE CAST(greatest(b_2.baseline_pos_item_qty - s_2.pos_item_qty, 0) * p_2.unit_price_amt AS DECIMAL(15,2))
         END AS lost_sales_amt
  FROM s_2
  JOIN p_2 ON s_2.hub_organization_unit_hk = p_2.hub_organization_unit_hk
        AND s_2.hub_retailer_item_hk = p_2.hub_retailer_item_hk AND s_2.sales_dt = p_2.sales_dt
  JOIN b_2 ON s_2.hub_organization_unit_hk = b_2.hub_organization_unit_hk
        AND s_2.hub_retailer_item_hk = b_2.hub_retailer_item_hk AND s_2.sales_dt = b_2.sales_dt
), cand_2 AS (
  SELECT hub_organization_unit_hk, hub_retailer_item_hk, sales_dt AS d FROM full_day_2
  UNION
  SELECT hub_organization_unit_hk, hub_retailer_item_hk, CAST(sales_dt + INTERVAL 1 DAY AS DATE) FROM full_day_2
), slow_2 AS (
  SELECT c.hub_organization_unit_hk, c.hub_retailer_item_hk, c.d AS sales_dt,
         sum(f.lost_sales_amt) AS lost_sales_amt
  FROM cand_2 c
  JOIN full_day_2 f ON f.hub_organization_unit_hk = c.hub_organization_unit_hk
                 AND f.hub_retailer_item_hk = c.hub_retailer_item_hk
                 AND f.sales_dt BETWEEN c.d - INTERVAL 1 DAY AND c.d
  GROUP BY ALL
  HAVING sum(f.lost_sales_amt) > 0
), ph_2 AS (
  SELECT q.hub_organization_unit_hk, q.hub_retailer_item_hk, q.sales_dt, q.lost_sales_amt
  FROM full_day_2 q
  JOIN full_day_2 r ON r.hub_organization_unit_hk = q.hub_organization_unit_hk
                 AND r.hub_retailer_item_hk = q.hub_retailer_item_hk
                 AND r.sales_dt BETWEEN q.sales_dt - INTERVAL 4 DAY AND q.sales_dt
  WHERE q.lost_sales_amt > 0
    AND r.pos_item_qty = 0 AND r.baseline_pos_item_qty >= 1 AND r.on_hand_inventory_qty > 0
  GROUP BY ALL HAVING count(*) = 5
), vo_2 AS (
  SELECT q.hub_organization_unit_hk, q.hub_retailer_item_hk, q.sales_dt, q.lost_sales_amt
  FROM full_day_2 q
  JOIN full_day_2 r ON r.hub_organization_unit_hk = q.hub_organization_unit_hk
                 AND r.hub_retailer_item_hk = q.hub_retailer_item_hk
                 AND r.sales_dt BETWEEN q.sales_dt - INTERVAL 1 DAY AND q.sales_dt
  WHERE q.lost_sales_amt > 0 AND r.pos_item_qty = 0 AND r.baseline_pos_item_qty >= 2
  GROUP BY ALL HAVING count(*) = 2
), cands_2 AS (
  SELECT *, 1 AS prio, 'Availability (Phantom Inventory/Book Stock Error)' AS msg FROM ph_2
  UNION ALL SELECT *, 2, 'Availability (Voids)' FROM vo_2
  UNION ALL SELECT hub_organization_unit_hk, hub_retailer_item_hk, sales_dt,
                   CAST(lost_sales_amt AS DECIMAL(15,2)), 3, 'Slow Sales' FROM slow_2
), best_2 AS (
  SELECT c.* FROM cands_2 c
  JOIN (SELECT hub_organization_unit_hk, hub_retailer_item_hk, sales_dt, min(prio) AS mp
        FROM cands_2 GROUP BY ALL) m
    ON c.hub_organization_unit_hk = m.hub_organization_unit_hk
   AND c.hub_retailer_item_hk = m.hub_retailer_item_hk AND c.sales_dt = m.sales_dt AND c.prio = m.mp
),
run2 AS (
  SELECT * FROM (SELECT best_2.hub_organization_unit_hk, best_2.hub_retailer_item_hk, best_2.sales_dt,
       best_2.msg AS alert_message_desc, 'OnShelfAvailability' AS alert_type_nm,
       s_2.on_hand_inventory_qty, best_2.lost_sales_amt, 'drfe' AS record_source_cd
FROM best_2
JOIN s_2 ON s_2.hub_organization_unit_hk = best_2.hub_organization_unit_hk
      AND s_2.hub_retailer_item_hk = best_2.hub_retailer_item_hk AND s_2.sales_dt = best_2.sales_dt) x
  WHERE sales_dt IN (SELECT sales_dt FROM load_audit WHERE load_ts > (SELECT max(load_ts) FROM load_audit WHERE load_ts <= TIMESTAMPTZ '2024-06-23 23:59:59+00'))
),
changed AS (
  SELECT r2.* FROM run2 r2
  WHERE NOT EXISTS (
    SELECT 1 FROM run1 r1
    WHERE r1.hub_organization_unit_hk = r2.hub_organization_unit_hk
      AND r1.hub_retailer_item_hk = r2.hub_retailer_item_hk AND r1.sales_dt = r2.sales_dt
      AND r1.alert_message_desc IS NOT DISTINCT FROM r2.alert_message_desc
      AND r1.on_hand_inventory_qty IS NOT DISTINCT FROM r2.on_hand_inventory_qty
      AND r1.lost_sales_amt IS NOT DISTINCT FROM r2.lost_sales_amt)
),
stored AS (
  SELECT *, TIMESTAMPTZ '2024-06-24 08:00:00+00' AS load_ts FROM run1
  UNION ALL
  SELECT *, TIMESTAMPTZ '2024-07-01 08:00:00+00' AS load_ts FROM changed
)
SELECT * FROM stored
QUALIFY row_number() OVER (PARTITION BY hub_organization_unit_hk, hub_retailer_item_hk, sales_dt, record_source_cd
                           ORDER BY load_ts DESC) = 1
