-- timeliness_volumes: statement of the job's result over the harmonised tables.
SELECT fiscal_yr, org_id, service_id, channel,
  CAST(sum(coalesce(TRY_CAST(trunc(TRY_CAST(volume_meeting_target AS DECIMAL(38,6))) AS BIGINT), 0)) AS BIGINT) AS volume_meeting_target,
  CAST(sum(coalesce(TRY_CAST(trunc(TRY_CAST(total_volume AS DECIMAL(38,6))) AS BIGINT), 0)) AS BIGINT) AS total_volume,
  CAST(sum(coalesce(TRY_CAST(trunc(TRY_CAST(total_volume AS DECIMAL(38,6))) AS BIGINT), 0)) - sum(coalesce(TRY_CAST(trunc(TRY_CAST(volume_meeting_target AS DECIMAL(38,6))) AS BIGINT), 0)) AS BIGINT) AS volume_not_meeting_target
FROM ss WHERE type = 'TML' AND fiscal_yr IS NOT NULL AND org_id IS NOT NULL AND service_id IS NOT NULL AND channel IS NOT NULL
GROUP BY fiscal_yr, org_id, service_id, channel
