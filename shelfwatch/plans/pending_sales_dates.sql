-- Dates loaded after the mark, with their newest load.
SELECT sales_dt, max(load_ts) AS load_ts FROM load_audit WHERE load_ts > TIMESTAMPTZ '2024-06-23 00:00:00+00' GROUP BY sales_dt
