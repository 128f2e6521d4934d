-- Series seen on a pending date x the seven following days.
WITH t AS (
  SELECT DISTINCT e.hub_organization_unit_hk, e.hub_retailer_item_hk, CAST(e.sales_dt + CAST(h.k AS INTEGER) AS DATE) AS sales_dt
  FROM epos_daily e, range(1, 8) h(k)
  WHERE e.sales_dt IN (SELECT sales_dt FROM load_audit WHERE load_ts > TIMESTAMPTZ '2024-06-23 00:00:00+00')
)
SELECT * FROM t
