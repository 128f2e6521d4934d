-- Every distinct load after the mark.
SELECT DISTINCT sales_dt, load_ts FROM load_audit WHERE load_ts > TIMESTAMPTZ '2024-06-23 00:00:00+00'
