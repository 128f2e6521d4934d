-- Rank, position, value and tricube weight of each history point of a forecast target.
WITH t AS (
  SELECT DISTINCT e.hub_organization_unit_hk, e.hub_retailer_item_hk, CAST(e.sales_dt + CAST(h.k AS INTEGER) AS DATE) AS sales_dt
  FROM epos_daily e, range(1, 8) h(k)
  WHERE e.sales_dt IN (SELECT sales_dt FROM load_audit WHERE load_ts > TIMESTAMPTZ '2024-06-23 00:00:00+00')
), cs AS (
  SELECT DISTINCT e.hub_organization_unit_hk, e.hub_retailer_item_hk, e.sales_dt, e.pos_item_qty
  FROM epos_daily e
  JOIN (SELECT hub_organization_unit_hk, hub_retailer_item_hk, sales_dt, max(load_ts) AS m
        FROM epos_daily GROUP BY ALL) x
    ON e.hub_organization_unit_hk = x.hub_organization_unit_hk
   AND e.hub_retailer_item_hk = x.hub_retailer_item_hk
   AND e.sales_dt = x.sales_dt AND e.load_ts = x.m
), hist AS (
  SELECT t.hub_organization_unit_hk, t.hub_retailer_item_hk, t.sales_dt, cs.sales_dt AS hist_sales_dt,
         cs.pos_item_qty
  FROM t JOIN cs ON cs.hub_organization_unit_hk = t.hub_organization_unit_hk
                AND cs.hub_retailer_item_hk = t.hub_retailer_item_hk
                AND cs.sales_dt BETWEEN t.sales_dt - 84 AND t.sales_dt - 7
                AND (t.sales_dt - cs.sales_dt) % 7 = 0
), ranked AS (
  SELECT *, CAST(count(*) OVER (PARTITION BY hub_organization_unit_hk, hub_retailer_item_hk, sales_dt) AS INTEGER) AS n,
         CAST(row_number() OVER (PARTITION BY hub_organization_unit_hk, hub_retailer_item_hk, sales_dt
                                 ORDER BY hist_sales_dt DESC) AS INTEGER) AS r
  FROM hist
), weights AS (
  SELECT hub_organization_unit_hk, hub_retailer_item_hk, sales_dt, hist_sales_dt, n, r, n - r + 1 AS x,
         coalesce(pos_item_qty, 0) AS y,
         pow(1 - pow(CAST(r AS DOUBLE) / n, 3), 3) AS w
  FROM ranked
)
SELECT * FROM weights
