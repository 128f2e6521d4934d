-- LOESS baseline for every store-item and date over the whole sales history.
WITH cs AS (
  SELECT DISTINCT e.hub_organization_unit_hk, e.hub_retailer_item_hk, e.sales_dt, e.pos_item_qty
  FROM epos_daily e
  JOIN (SELECT hub_organization_unit_hk, hub_retailer_item_hk, sales_dt, max(load_ts) AS m
        FROM epos_daily GROUP BY ALL) x
    ON e.hub_organization_unit_hk = x.hub_organization_unit_hk
   AND e.hub_retailer_item_hk = x.hub_retailer_item_hk
   AND e.sales_dt = x.sales_dt AND e.load_ts = x.m
), t AS (
  SELECT DISTINCT cs.hub_organization_unit_hk, cs.hub_retailer_item_hk, CAST(cs.sales_dt + CAST(7 * h.k AS INTEGER) AS DATE) AS sales_dt
  FROM cs, range(1, 13) h(k)
  WHERE cs.sales_dt + CAST(7 * h.k AS INTEGER) <= (SELECT max(sales_dt) + 7 FROM epos_daily)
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
), sums AS (
  SELECT hub_organization_unit_hk, hub_retailer_item_hk, sales_dt, any_value(n) AS n,
         sum(w) AS sw, sum(w * x) AS swx, sum(w * x * x) AS swxx,
         sum(w * CAST(y AS DOUBLE)) AS swy, sum(w * x * CAST(y AS DOUBLE)) AS swxy
  FROM weights GROUP BY ALL
), fit AS (
  SELECT *, sw * swxx - swx * swx AS det FROM sums
), line AS (
  SELECT hub_organization_unit_hk, hub_retailer_item_hk, sales_dt, n,
         CASE WHEN det > 0 THEN (sw * swxy - swx * swy) / det END AS slope,
         CASE WHEN det > 0 THEN (swxx * swy - swx * swxy) / det END AS intercept
  FROM fit
), loess AS (
  SELECT *, CAST(CAST(CASE WHEN slope IS NOT NULL THEN greatest(slope * (n + 1) + intercept, 0) END AS DECIMAL(21,6)) AS DECIMAL(15,2))
              AS baseline_pos_item_qty
  FROM line
)
SELECT * FROM loess
