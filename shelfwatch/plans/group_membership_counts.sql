-- Days per store in an item's tier, the tier's threshold and whether the store stays.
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
), ranked AS (
  SELECT grouping_type, hub_retailer_item_hk, pos_item_qty,
         row_number() OVER (PARTITION BY grouping_type, hub_retailer_item_hk ORDER BY pos_item_qty) AS rk,
         count(*) OVER (PARTITION BY grouping_type, hub_retailer_item_hk) AS n
  FROM gi
), pct AS (
  SELECT grouping_type, hub_retailer_item_hk,
         CAST(max(CASE WHEN rk = ceil(0.6 * n) THEN pos_item_qty END) AS DOUBLE) AS mid_threshold_qty,
         CAST(max(CASE WHEN rk = ceil(0.8 * n) THEN pos_item_qty END) AS DOUBLE) AS top_threshold_qty
  FROM ranked GROUP BY ALL
), tiers AS (
  SELECT gi.*, pct.mid_threshold_qty, pct.top_threshold_qty,
         CASE WHEN pct.mid_threshold_qty < 3 THEN 'slow'
              WHEN pos_item_qty <= pct.mid_threshold_qty THEN 'slow'
              WHEN pos_item_qty <= pct.top_threshold_qty THEN 'middle'
              ELSE 'top' END AS group_nm
  FROM gi JOIN pct USING (grouping_type, hub_retailer_item_hk)
), days AS (
  SELECT grouping_type, hub_organization_unit_hk, hub_retailer_item_hk, group_nm,
         CAST(count(*) AS INTEGER) AS days_in_group_num
  FROM tiers WHERE group_nm <> 'slow' GROUP BY ALL
), dr AS (
  SELECT *, row_number() OVER (PARTITION BY grouping_type, hub_retailer_item_hk, group_nm ORDER BY days_in_group_num) AS rk,
         count(*) OVER (PARTITION BY grouping_type, hub_retailer_item_hk, group_nm) AS s
  FROM days
), thr AS (
  SELECT grouping_type, hub_retailer_item_hk, group_nm,
         max(CASE WHEN rk = ceil(0.8 * s) THEN days_in_group_num END) AS membership_threshold_num
  FROM dr GROUP BY ALL
), counts AS (
  SELECT days.*, thr.membership_threshold_num,
         days_in_group_num >= membership_threshold_num AND membership_threshold_num >= 7 * 12 * 0.4 AS kept
  FROM days JOIN thr USING (grouping_type, hub_retailer_item_hk, group_nm)
), pg AS (
  SELECT c.grouping_type, n.organization_unit_num, n.retailer_item_id, c.hub_organization_unit_hk,
         c.hub_retailer_item_hk, c.group_nm, 3 AS minimum_pos_item_qty, p.mid_threshold_qty,
         p.top_threshold_qty, c.days_in_group_num, c.membership_threshold_num, 'drfe' AS record_source_code
  FROM counts c
  JOIN pct p USING (grouping_type, hub_retailer_item_hk)
  JOIN (SELECT DISTINCT grouping_type, hub_organization_unit_hk, hub_retailer_item_hk, organization_unit_num,
               retailer_item_id FROM gi) n USING (grouping_type, hub_organization_unit_hk, hub_retailer_item_hk)
  WHERE c.kept
)
SELECT grouping_type, hub_organization_unit_hk, hub_retailer_item_hk, group_nm, days_in_group_num,
       membership_threshold_num, kept
FROM counts
