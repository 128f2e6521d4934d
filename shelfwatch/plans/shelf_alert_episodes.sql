-- Runs of phantom-inventory and void alerts on consecutive days.
WITH a AS (
  SELECT * FROM {shelf_alerts} WHERE alert_message_desc LIKE 'Availability%'
), starts AS (
  SELECT a.hub_organization_unit_hk, a.hub_retailer_item_hk, a.sales_dt AS start_dt FROM a
  WHERE NOT EXISTS (SELECT 1 FROM a b WHERE b.hub_organization_unit_hk = a.hub_organization_unit_hk
                    AND b.hub_retailer_item_hk = a.hub_retailer_item_hk AND b.sales_dt = a.sales_dt - 1)
), placed AS (
  SELECT a.*, s.start_dt FROM a ASOF JOIN starts s
    ON s.hub_organization_unit_hk = a.hub_organization_unit_hk
   AND s.hub_retailer_item_hk = a.hub_retailer_item_hk AND a.sales_dt >= s.start_dt
)
SELECT hub_organization_unit_hk, hub_retailer_item_hk, start_dt, max(sales_dt) AS end_dt,
       CAST(count(*) AS INTEGER) AS day_num, arg_max(alert_message_desc, sales_dt) AS alert_message_desc,
       CAST(sum(lost_sales_amt) AS DECIMAL(25,2)) AS lost_sales_amt,
       max(sales_dt) = (SELECT max(sales_dt) FROM epos_daily) AS is_open
FROM placed GROUP BY hub_organization_unit_hk, hub_retailer_item_hk, start_dt
