-- Newest load after the mark, or the mark itself.
SELECT coalesce(max(load_ts), TIMESTAMPTZ '2024-06-23 00:00:00+00') AS load_ts FROM load_audit WHERE load_ts > TIMESTAMPTZ '2024-06-23 00:00:00+00'
