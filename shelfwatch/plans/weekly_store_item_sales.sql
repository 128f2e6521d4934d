-- Weekly sales amount and units per store-item, with Friday's stock.
WITH cs AS (
  SELECT DISTINCT e.hub_organization_unit_hk, e.hub_retailer_item_hk, e.sales_dt, e.pos_item_qty, e.pos_amt,
         e.on_hand_inventory_qty
  FROM epos_daily e
  JOIN (SELECT hub_organization_unit_hk, hub_retailer_item_hk, sales_dt, max(load_ts) AS m
        FROM epos_daily GROUP BY ALL) x
    ON e.hub_organization_unit_hk = x.hub_organization_unit_hk
   AND e.hub_retailer_item_hk = x.hub_retailer_item_hk AND e.sales_dt = x.sales_dt AND e.load_ts = x.m
), wk AS (
  -- weeks start on Saturday: isodow Saturday = 6, so subtract (isodow + 1) % 7 days
  SELECT *, CAST(sales_dt - CAST((isodow(sales_dt) + 1) % 7 AS INTEGER) AS DATE) AS wk_strt_date,
         isodow(sales_dt) = 5 AS is_friday
  FROM cs
)
SELECT hub_organization_unit_hk, hub_retailer_item_hk, wk_strt_date,
       CAST(sum(pos_amt) AS DECIMAL(25,2)) AS pos_sales, CAST(sum(pos_item_qty) AS DECIMAL(25,2)) AS pos_qty,
       max(CASE WHEN is_friday THEN on_hand_inventory_qty END) AS on_hand_inventory_qty
FROM wk GROUP BY ALL
