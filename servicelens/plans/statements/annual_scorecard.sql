-- annual_scorecard: statement of the job's result over the harmonised tables.
, high_volume_online AS (
SELECT fiscal_yr, count(*) AS hv_service_count, count(*) FILTER (WHERE n = 0) AS hv_online_e2e_count,
  CAST(count(*) FILTER (WHERE n = 0) AS DOUBLE) * 100 / CAST(NULLIF(count(*), 0) AS DOUBLE) AS dr2467_pip9_score
FROM (SELECT fiscal_yr, org_id, service_id, count(*) AS rows, sum(CAST(coalesce(os_account_registration = 'N', false) AS INTEGER) + CAST(coalesce(os_authentication = 'N', false) AS INTEGER) + CAST(coalesce(os_application = 'N', false) AS INTEGER) + CAST(coalesce(os_decision = 'N', false) AS INTEGER) + CAST(coalesce(os_issuance = 'N', false) AS INTEGER) + CAST(coalesce(os_issue_resolution_feedback = 'N', false) AS INTEGER)) AS n, sum(CAST(coalesce(os_account_registration = 'NA', false) AS INTEGER) + CAST(coalesce(os_authentication = 'NA', false) AS INTEGER) + CAST(coalesce(os_application = 'NA', false) AS INTEGER) + CAST(coalesce(os_decision = 'NA', false) AS INTEGER) + CAST(coalesce(os_issuance = 'NA', false) AS INTEGER) + CAST(coalesce(os_issue_resolution_feedback = 'NA', false) AS INTEGER)) AS na
      FROM si WHERE coalesce(contains(service_scope, 'EXTERN'), false) AND coalesce(TRY_CAST(trunc(TRY_CAST(num_applications_total AS DECIMAL(38,6))) AS BIGINT), 0) >= 45000 GROUP BY fiscal_yr, org_id, service_id) WHERE na <> 6 * rows GROUP BY fiscal_yr
),
high_volume_standards AS (
SELECT fiscal_yr, count(*) AS hvte_services_count,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM ss WHERE ss.fiscal_yr = si.fiscal_yr AND ss.org_id = si.org_id AND ss.service_id = si.service_id AND ss.target_met = 'Y')) AS hvte_services_count_meeting_standard,
  CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM ss WHERE ss.fiscal_yr = si.fiscal_yr AND ss.org_id = si.org_id AND ss.service_id = si.service_id AND ss.target_met = 'Y')) AS DOUBLE) * 100 / CAST(NULLIF(count(*), 0) AS DOUBLE) AS dr2468_pip10_score
FROM si WHERE coalesce(contains(service_scope, 'EXTERN'), false) AND coalesce(TRY_CAST(trunc(TRY_CAST(num_applications_total AS DECIMAL(38,6))) AS BIGINT), 0) + coalesce(TRY_CAST(trunc(TRY_CAST(num_phone_enquiries AS DECIMAL(38,6))) AS BIGINT), 0) >= 45000 GROUP BY fiscal_yr
),
high_volume_uptake AS (
SELECT fiscal_yr, CAST(sum(coalesce(TRY_CAST(trunc(TRY_CAST(num_applications_online AS DECIMAL(38,6))) AS BIGINT), 0)) AS BIGINT) AS hv_online_applications,
  CAST(sum(coalesce(TRY_CAST(trunc(TRY_CAST(num_applications_total AS DECIMAL(38,6))) AS BIGINT), 0)) AS BIGINT) AS hv_total_applications,
  CAST(sum(coalesce(TRY_CAST(trunc(TRY_CAST(num_applications_online AS DECIMAL(38,6))) AS BIGINT), 0)) AS DOUBLE) * 100 / CAST(NULLIF(sum(coalesce(TRY_CAST(trunc(TRY_CAST(num_applications_total AS DECIMAL(38,6))) AS BIGINT), 0)), 0) AS DOUBLE) AS dr2469_pip12_score
FROM si WHERE coalesce(contains(service_scope, 'EXTERN'), false) AND coalesce(TRY_CAST(trunc(TRY_CAST(num_applications_total AS DECIMAL(38,6))) AS BIGINT), 0) >= 45000 GROUP BY fiscal_yr
),
feedback_coverage AS (
SELECT fiscal_yr, count(DISTINCT (org_id, service_id)) AS service_count,
  count(*) FILTER (WHERE NOT coalesce(client_feedback_channel = 'NON', false)) AS service_with_feedback_count,
  CAST(count(*) FILTER (WHERE NOT coalesce(client_feedback_channel = 'NON', false)) AS DOUBLE) * 100 / CAST(NULLIF(count(DISTINCT (org_id, service_id)), 0) AS DOUBLE) AS pip18_score
FROM si GROUP BY fiscal_yr
),
years AS (SELECT fiscal_yr FROM high_volume_online UNION SELECT fiscal_yr FROM high_volume_standards
          UNION SELECT fiscal_yr FROM high_volume_uptake UNION SELECT fiscal_yr FROM feedback_coverage)
SELECT y.fiscal_yr, hv_service_count, hv_online_e2e_count, dr2467_pip9_score, hvte_services_count,
  hvte_services_count_meeting_standard, dr2468_pip10_score, hv_online_applications, hv_total_applications,
  dr2469_pip12_score, service_count, service_with_feedback_count, pip18_score
FROM years y LEFT JOIN high_volume_online USING (fiscal_yr) LEFT JOIN high_volume_standards USING (fiscal_yr)
LEFT JOIN high_volume_uptake USING (fiscal_yr) LEFT JOIN feedback_coverage USING (fiscal_yr)
