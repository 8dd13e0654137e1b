-- high_volume_online: statement of the job's result over the harmonised tables.
SELECT fiscal_yr, count(*) AS hv_service_count, count(*) FILTER (WHERE n = 0) AS hv_online_e2e_count,
  CAST(count(*) FILTER (WHERE n = 0) AS DOUBLE) * 100 / CAST(NULLIF(count(*), 0) AS DOUBLE) AS dr2467_pip9_score
FROM (SELECT fiscal_yr, org_id, service_id, count(*) AS rows, sum(CAST(coalesce(os_account_registration = 'N', false) AS INTEGER) + CAST(coalesce(os_authentication = 'N', false) AS INTEGER) + CAST(coalesce(os_application = 'N', false) AS INTEGER) + CAST(coalesce(os_decision = 'N', false) AS INTEGER) + CAST(coalesce(os_issuance = 'N', false) AS INTEGER) + CAST(coalesce(os_issue_resolution_feedback = 'N', false) AS INTEGER)) AS n, sum(CAST(coalesce(os_account_registration = 'NA', false) AS INTEGER) + CAST(coalesce(os_authentication = 'NA', false) AS INTEGER) + CAST(coalesce(os_application = 'NA', false) AS INTEGER) + CAST(coalesce(os_decision = 'NA', false) AS INTEGER) + CAST(coalesce(os_issuance = 'NA', false) AS INTEGER) + CAST(coalesce(os_issue_resolution_feedback = 'NA', false) AS INTEGER)) AS na
      FROM si WHERE coalesce(contains(service_scope, 'EXTERN'), false) AND coalesce(TRY_CAST(trunc(TRY_CAST(num_applications_total AS DECIMAL(38,6))) AS BIGINT), 0) >= 45000 GROUP BY fiscal_yr, org_id, service_id) WHERE na <> 6 * rows GROUP BY fiscal_yr
