-- Each pending date expanded to the days each stage reads.
WITH p AS (SELECT DISTINCT sales_dt FROM load_audit WHERE load_ts > TIMESTAMPTZ '2024-06-23 00:00:00+00'),
w(window_nm, a, b) AS (VALUES ('phantom', -4, 0), ('voids', -1, 0), ('cleanup', -21, 0), ('forecast', 1, 7))
SELECT p.sales_dt AS pending_dt, w.window_nm, CAST(p.sales_dt + CAST(o.k AS INTEGER) AS DATE) AS sales_dt
FROM p, w, range(-21, 8) o(k)
WHERE o.k BETWEEN w.a AND w.b
