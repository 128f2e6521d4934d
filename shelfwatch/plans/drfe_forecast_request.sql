-- The one-line request to the external forecast model.
WITH m AS (SELECT max(sales_dt) AS m FROM load_audit WHERE load_ts > TIMESTAMPTZ '2024-06-23 00:00:00+00'),
s AS (SELECT max(sales_dt) AS s FROM epos_daily)
SELECT 'northmart' AS retailer_param, 'acmefoods' AS client_param,
       CASE WHEN m IS NULL OR s > m THEN '00010101' ELSE strftime(m + 7, '%Y%m%d') END AS last_day_to_predict_param,
       CASE WHEN m IS NULL OR s > m THEN 0 ELSE 7 END AS num_days_to_predict_param
FROM m, s
