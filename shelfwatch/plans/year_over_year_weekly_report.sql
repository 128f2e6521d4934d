-- The last 52 complete weeks beside the same weeks 52 weeks earlier (as of 2024-06-30).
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
), weekly AS (
  SELECT hub_organization_unit_hk, hub_retailer_item_hk, wk_strt_date,
         CAST(sum(pos_amt) AS DECIMAL(25,2)) AS pos_sales, CAST(sum(pos_item_qty) AS DECIMAL(25,2)) AS pos_qty,
         max(CASE WHEN is_friday THEN on_hand_inventory_qty END) AS stock
  FROM wk GROUP BY ALL
), report AS (
  SELECT DISTINCT CAST(d - CAST((isodow(d) + 1) % 7 AS INTEGER) AS DATE) AS week
  FROM (SELECT CAST(DATE '2024-06-30' - CAST(k AS INTEGER) AS DATE) AS d FROM range(7, 365) r(k))
), ty AS (
  SELECT w.* FROM weekly w JOIN report r ON w.wk_strt_date = r.week
), ly AS (
  SELECT w.hub_organization_unit_hk, w.hub_retailer_item_hk, CAST(w.wk_strt_date + 364 AS DATE) AS wk_strt_date,
         w.pos_sales, w.pos_qty, w.stock
  FROM weekly w JOIN report r ON CAST(w.wk_strt_date + 364 AS DATE) = r.week
), both_sides AS (
  SELECT coalesce(ty.hub_organization_unit_hk, ly.hub_organization_unit_hk) AS hub_organization_unit_hk,
         coalesce(ty.hub_retailer_item_hk, ly.hub_retailer_item_hk) AS hub_retailer_item_hk,
         coalesce(ty.wk_strt_date, ly.wk_strt_date) AS wk,
         ty.pos_sales AS ty_pos_sales, ty.pos_qty AS ty_pos_qty, ty.stock AS ty_on_hand_inventory_qty,
         ly.pos_sales AS ly_pos_sales, ly.pos_qty AS ly_pos_qty, ly.stock AS ly_on_hand_inventory_qty
  FROM ty FULL OUTER JOIN ly
    ON ty.hub_organization_unit_hk = ly.hub_organization_unit_hk
   AND ty.hub_retailer_item_hk = ly.hub_retailer_item_hk AND ty.wk_strt_date = ly.wk_strt_date
)
SELECT CAST(strftime(b.wk, '%Y%m%d') AS INTEGER) AS week, sh.organization_unit_num AS store_nbr,
       ih.retailer_item_id AS item_nbr, ty_pos_sales, ty_pos_qty, ty_on_hand_inventory_qty,
       ly_pos_sales, ly_pos_qty, ly_on_hand_inventory_qty
FROM both_sides b
JOIN store_hub sh ON sh.hub_organization_unit_hk = b.hub_organization_unit_hk
JOIN item_hub ih ON ih.hub_retailer_item_hk = b.hub_retailer_item_hk
