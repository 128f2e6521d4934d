-- Each tenant's switches and peer-group settings with defaults filled in.
SELECT tenant_cd, record_source_cd,
       coalesce(status_loess = 'ON', false) AS loess_on,
       coalesce(status_drfe = 'ON', false) AS drfe_on,
       coalesce(low_expected_enabled, false) AS low_expected_on,
       coalesce(group_parameters.percentile_high, 0.8) AS percentile_high,
       coalesce(group_parameters.percentile_low, 0.6) AS percentile_mid,
       coalesce(group_parameters.minimum_pos, 3) AS minimum_pos,
       coalesce(group_parameters.week_number, 12) AS week_number,
       coalesce(group_parameters.group_filter_percentile, 0.8) AS group_filter_percentile,
       coalesce(group_parameters.min_days_ratio, 0.4) AS min_days_ratio,
       coalesce(group_parameters.membership_multipler, 1.0) AS membership_multiplier
FROM tenant_config
