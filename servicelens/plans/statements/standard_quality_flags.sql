-- standard_quality_flags: statement of the job's result over the harmonised tables.
SELECT fiscal_yr, org_id, service_id, service_standard_id, fy_org_id_service_id_std_id,
  coalesce((CASE WHEN TRY_CAST(split_part(fiscal_yr, '-', -1) AS INTEGER) BETWEEN 1 AND 9999 THEN make_date(TRY_CAST(split_part(fiscal_yr, '-', -1) AS INTEGER), 4, 1) END) >= current_date, false) AS qa_ss_fiscal_yr_out_of_scope,
  coalesce(TRY_CAST(trunc(TRY_CAST(volume_meeting_target AS DECIMAL(38,6))) AS BIGINT), 0) > coalesce(TRY_CAST(trunc(TRY_CAST(total_volume AS DECIMAL(38,6))) AS BIGINT), 0) AS qa_performance_over_100,
  coalesce(TRY_CAST(trunc(TRY_CAST(total_volume AS DECIMAL(38,6))) AS BIGINT), 0) = 0 AS qa_no_ss_volume, (CASE WHEN TRY_CAST(split_part(fiscal_yr, '-', -1) AS INTEGER) BETWEEN 1 AND 9999 THEN make_date(TRY_CAST(split_part(fiscal_yr, '-', -1) AS INTEGER), 4, 1) END) AS fiscal_yr_end_date
FROM ss_all
