-- Units against the supplied baseline over each intervention's window, on days that have both.
WITH w AS (
  SELECT *, pos_item_qty IS NOT NULL AND baseline_item_qty IS NOT NULL AS counts FROM {intervention_sales_window}
), s AS (
  SELECT InterventionId, CallfileVisitId, hub_organization_unit_hk, hub_retailer_item_hk, intervention_type,
         intervention_group_nm, CAST(count(*) AS INTEGER) AS window_day_num,
         CAST(count(*) FILTER (counts) AS INTEGER) AS counted_day_num,
         CAST(sum(pos_item_qty) FILTER (counts) AS DECIMAL(25,2)) AS pos_item_qty,
         CAST(sum(baseline_item_qty) FILTER (counts) AS DECIMAL(25,2)) AS baseline_item_qty
  FROM w GROUP BY ALL
)
SELECT *, pos_item_qty - baseline_item_qty AS intervention_effect_qty,
       CASE WHEN baseline_item_qty <> 0
            THEN CAST(pos_item_qty - baseline_item_qty AS DOUBLE) / CAST(baseline_item_qty AS DOUBLE) END AS intervention_effect_ratio
FROM s
