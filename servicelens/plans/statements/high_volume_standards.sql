-- high_volume_standards: statement of the job's result over the harmonised tables.
SELECT fiscal_yr, count(*) AS hvte_services_count,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM ss WHERE ss.fiscal_yr = si.fiscal_yr AND ss.org_id = si.org_id AND ss.service_id = si.service_id AND ss.target_met = 'Y')) AS hvte_services_count_meeting_standard,
  CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM ss WHERE ss.fiscal_yr = si.fiscal_yr AND ss.org_id = si.org_id AND ss.service_id = si.service_id AND ss.target_met = 'Y')) AS DOUBLE) * 100 / CAST(NULLIF(count(*), 0) AS DOUBLE) AS dr2468_pip10_score
FROM si WHERE coalesce(contains(service_scope, 'EXTERN'), false) AND coalesce(TRY_CAST(trunc(TRY_CAST(num_applications_total AS DECIMAL(38,6))) AS BIGINT), 0) + coalesce(TRY_CAST(trunc(TRY_CAST(num_phone_enquiries AS DECIMAL(38,6))) AS BIGINT), 0) >= 45000 GROUP BY fiscal_yr
