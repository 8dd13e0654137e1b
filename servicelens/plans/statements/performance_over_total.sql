-- performance_over_total: statement of the job's result over the harmonised tables.
SELECT fiscal_yr, org_id, service_id, service_standard_id, coalesce(TRY_CAST(trunc(TRY_CAST(volume_meeting_target AS DECIMAL(38,6))) AS BIGINT), 0) AS volume_meeting_target,
  coalesce(TRY_CAST(trunc(TRY_CAST(total_volume AS DECIMAL(38,6))) AS BIGINT), 0) AS total_volume FROM ss_all WHERE coalesce(TRY_CAST(trunc(TRY_CAST(volume_meeting_target AS DECIMAL(38,6))) AS BIGINT), 0) > coalesce(TRY_CAST(trunc(TRY_CAST(total_volume AS DECIMAL(38,6))) AS BIGINT), 0)
