-- The saved and re-read mark: newest load after 2024-06-23, created 2024-07-01 08:00.
SELECT coalesce(max(load_ts), TIMESTAMPTZ '2024-06-23 00:00:00+00') AS load_ts,
       TIMESTAMPTZ '2024-07-01 08:00:00+00' AS create_ts
FROM load_audit WHERE load_ts > TIMESTAMPTZ '2024-06-23 00:00:00+00'
