-- high_volume_uptake: statement of the job's result over the harmonised tables.
SELECT fiscal_yr, CAST(sum(coalesce(TRY_CAST(trunc(TRY_CAST(num_applications_online AS DECIMAL(38,6))) AS BIGINT), 0)) AS BIGINT) AS hv_online_applications,
  CAST(sum(coalesce(TRY_CAST(trunc(TRY_CAST(num_applications_total AS DECIMAL(38,6))) AS BIGINT), 0)) AS BIGINT) AS hv_total_applications,
  CAST(sum(coalesce(TRY_CAST(trunc(TRY_CAST(num_applications_online AS DECIMAL(38,6))) AS BIGINT), 0)) AS DOUBLE) * 100 / CAST(NULLIF(sum(coalesce(TRY_CAST(trunc(TRY_CAST(num_applications_total AS DECIMAL(38,6))) AS BIGINT), 0)), 0) AS DOUBLE) AS dr2469_pip12_score
FROM si WHERE coalesce(contains(service_scope, 'EXTERN'), false) AND coalesce(TRY_CAST(trunc(TRY_CAST(num_applications_total AS DECIMAL(38,6))) AS BIGINT), 0) >= 45000 GROUP BY fiscal_yr
