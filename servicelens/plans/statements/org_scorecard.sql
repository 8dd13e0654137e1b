-- org_scorecard: statement of the job's result over the harmonised tables.
, m1 AS (
  SELECT fiscal_yr, org_id, department_en, department_fr, count(*) AS service_count_maf1, count(*) FILTER (WHERE EXISTS (SELECT 1 FROM ss WHERE ss.fiscal_yr = si.fiscal_yr AND ss.org_id = si.org_id AND ss.service_id = si.service_id)) AS service_with_std_count,
    CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM ss WHERE ss.fiscal_yr = si.fiscal_yr AND ss.org_id = si.org_id AND ss.service_id = si.service_id)) AS DOUBLE) * 100 / CAST(NULLIF(count(*), 0) AS DOUBLE) AS maf1_score
  FROM si WHERE fiscal_yr IS NOT NULL AND org_id IS NOT NULL AND department_en IS NOT NULL AND department_fr IS NOT NULL GROUP BY fiscal_yr, org_id, department_en, department_fr
), m2 AS (
  SELECT fiscal_yr, org_id, department_en, department_fr, count(*) FILTER (WHERE target_met IN ('Y', 'N')) AS service_standard_count,
    count(*) FILTER (WHERE target_met = 'Y') AS service_standard_met,
    CAST(count(*) FILTER (WHERE target_met = 'Y') AS DOUBLE) * 100 / CAST(NULLIF(count(*) FILTER (WHERE target_met IN ('Y', 'N')), 0) AS DOUBLE) AS maf2_score
  FROM ss WHERE fiscal_yr IS NOT NULL AND org_id IS NOT NULL AND department_en IS NOT NULL AND department_fr IS NOT NULL AND service_standard_id IS NOT NULL AND target_met IS NOT NULL GROUP BY fiscal_yr, org_id, department_en, department_fr
), per_service AS (
  SELECT fiscal_yr, org_id, department_en, department_fr, service_id, sum(CAST(coalesce(os_account_registration = 'N', false) AS INTEGER) + CAST(coalesce(os_authentication = 'N', false) AS INTEGER) + CAST(coalesce(os_application = 'N', false) AS INTEGER) + CAST(coalesce(os_decision = 'N', false) AS INTEGER) + CAST(coalesce(os_issuance = 'N', false) AS INTEGER) + CAST(coalesce(os_issue_resolution_feedback = 'N', false) AS INTEGER)) AS n, sum(CAST(coalesce(os_account_registration = 'NA', false) AS INTEGER) + CAST(coalesce(os_authentication = 'NA', false) AS INTEGER) + CAST(coalesce(os_application = 'NA', false) AS INTEGER) + CAST(coalesce(os_decision = 'NA', false) AS INTEGER) + CAST(coalesce(os_issuance = 'NA', false) AS INTEGER) + CAST(coalesce(os_issue_resolution_feedback = 'NA', false) AS INTEGER)) AS na
  FROM si WHERE fiscal_yr IS NOT NULL AND org_id IS NOT NULL AND department_en IS NOT NULL AND department_fr IS NOT NULL GROUP BY fiscal_yr, org_id, department_en, department_fr, service_id
), m5 AS (
  SELECT fiscal_yr, org_id, department_en, department_fr, count(service_id) AS service_count_maf5,
    count(*) FILTER (WHERE service_id IS NOT NULL AND n = 0 AND na < 6) AS online_e2e_count,
    CAST(count(*) FILTER (WHERE service_id IS NOT NULL AND n = 0 AND na < 6) AS DOUBLE) * 100 / CAST(NULLIF(count(service_id), 0) AS DOUBLE) AS maf5_score
  FROM per_service GROUP BY fiscal_yr, org_id, department_en, department_fr
), m6 AS (
  SELECT fiscal_yr, org_id, department_en, department_fr, CAST(sum(CAST(coalesce(os_account_registration = 'Y', false) AS INTEGER) + CAST(coalesce(os_authentication = 'Y', false) AS INTEGER) + CAST(coalesce(os_application = 'Y', false) AS INTEGER) + CAST(coalesce(os_decision = 'Y', false) AS INTEGER) + CAST(coalesce(os_issuance = 'Y', false) AS INTEGER) + CAST(coalesce(os_issue_resolution_feedback = 'Y', false) AS INTEGER)) AS BIGINT) AS activated_point_count,
    CAST(sum(CAST(coalesce(os_account_registration = 'Y', false) AS INTEGER) + CAST(coalesce(os_authentication = 'Y', false) AS INTEGER) + CAST(coalesce(os_application = 'Y', false) AS INTEGER) + CAST(coalesce(os_decision = 'Y', false) AS INTEGER) + CAST(coalesce(os_issuance = 'Y', false) AS INTEGER) + CAST(coalesce(os_issue_resolution_feedback = 'Y', false) AS INTEGER) + CAST(coalesce(os_account_registration = 'N', false) AS INTEGER) + CAST(coalesce(os_authentication = 'N', false) AS INTEGER) + CAST(coalesce(os_application = 'N', false) AS INTEGER) + CAST(coalesce(os_decision = 'N', false) AS INTEGER) + CAST(coalesce(os_issuance = 'N', false) AS INTEGER) + CAST(coalesce(os_issue_resolution_feedback = 'N', false) AS INTEGER)) AS BIGINT) AS point_count,
    CAST(sum(CAST(coalesce(os_account_registration = 'Y', false) AS INTEGER) + CAST(coalesce(os_authentication = 'Y', false) AS INTEGER) + CAST(coalesce(os_application = 'Y', false) AS INTEGER) + CAST(coalesce(os_decision = 'Y', false) AS INTEGER) + CAST(coalesce(os_issuance = 'Y', false) AS INTEGER) + CAST(coalesce(os_issue_resolution_feedback = 'Y', false) AS INTEGER)) AS DOUBLE) * 100 / CAST(NULLIF(sum(CAST(coalesce(os_account_registration = 'Y', false) AS INTEGER) + CAST(coalesce(os_authentication = 'Y', false) AS INTEGER) + CAST(coalesce(os_application = 'Y', false) AS INTEGER) + CAST(coalesce(os_decision = 'Y', false) AS INTEGER) + CAST(coalesce(os_issuance = 'Y', false) AS INTEGER) + CAST(coalesce(os_issue_resolution_feedback = 'Y', false) AS INTEGER) + CAST(coalesce(os_account_registration = 'N', false) AS INTEGER) + CAST(coalesce(os_authentication = 'N', false) AS INTEGER) + CAST(coalesce(os_application = 'N', false) AS INTEGER) + CAST(coalesce(os_decision = 'N', false) AS INTEGER) + CAST(coalesce(os_issuance = 'N', false) AS INTEGER) + CAST(coalesce(os_issue_resolution_feedback = 'N', false) AS INTEGER)), 0) AS DOUBLE) AS maf6_score
  FROM si WHERE fiscal_yr IS NOT NULL AND org_id IS NOT NULL AND department_en IS NOT NULL AND department_fr IS NOT NULL GROUP BY fiscal_yr, org_id, department_en, department_fr HAVING sum(CAST(coalesce(os_account_registration = 'Y', false) AS INTEGER) + CAST(coalesce(os_authentication = 'Y', false) AS INTEGER) + CAST(coalesce(os_application = 'Y', false) AS INTEGER) + CAST(coalesce(os_decision = 'Y', false) AS INTEGER) + CAST(coalesce(os_issuance = 'Y', false) AS INTEGER) + CAST(coalesce(os_issue_resolution_feedback = 'Y', false) AS INTEGER) + CAST(coalesce(os_account_registration = 'N', false) AS INTEGER) + CAST(coalesce(os_authentication = 'N', false) AS INTEGER) + CAST(coalesce(os_application = 'N', false) AS INTEGER) + CAST(coalesce(os_decision = 'N', false) AS INTEGER) + CAST(coalesce(os_issuance = 'N', false) AS INTEGER) + CAST(coalesce(os_issue_resolution_feedback = 'N', false) AS INTEGER)) > 0
), m8 AS (
  SELECT fiscal_yr, org_id, department_en, department_fr, count(DISTINCT service_id) AS service_count_maf8,
    count(*) FILTER (WHERE coalesce((TRY_CAST(CASE WHEN strpos(fiscal_yr, '-') > 0 THEN substr(fiscal_yr, strpos(fiscal_yr, '-') + 1) END AS INTEGER) - TRY_CAST(CASE WHEN strpos(last_service_improvement, '-') > 0 THEN substr(last_service_improvement, strpos(last_service_improvement, '-') + 1) END AS INTEGER)) BETWEEN 0 AND 1, false)) AS improved_services_count,
    CAST(count(*) FILTER (WHERE coalesce((TRY_CAST(CASE WHEN strpos(fiscal_yr, '-') > 0 THEN substr(fiscal_yr, strpos(fiscal_yr, '-') + 1) END AS INTEGER) - TRY_CAST(CASE WHEN strpos(last_service_improvement, '-') > 0 THEN substr(last_service_improvement, strpos(last_service_improvement, '-') + 1) END AS INTEGER)) BETWEEN 0 AND 1, false)) AS DOUBLE) * 100 / CAST(NULLIF(count(DISTINCT service_id), 0) AS DOUBLE) AS maf8_score
  FROM si WHERE fiscal_yr IS NOT NULL AND org_id IS NOT NULL AND department_en IS NOT NULL AND department_fr IS NOT NULL GROUP BY fiscal_yr, org_id, department_en, department_fr
), keys AS (
  SELECT fiscal_yr, org_id, department_en, department_fr FROM m1 UNION SELECT fiscal_yr, org_id, department_en, department_fr FROM m2 UNION SELECT fiscal_yr, org_id, department_en, department_fr FROM m5 UNION SELECT fiscal_yr, org_id, department_en, department_fr FROM m6 UNION SELECT fiscal_yr, org_id, department_en, department_fr FROM m8
)
SELECT k.fiscal_yr, k.org_id, k.department_en, k.department_fr,
  service_count_maf1, service_with_std_count, maf1_score, service_standard_count, service_standard_met, maf2_score,
  service_count_maf5, online_e2e_count, maf5_score, activated_point_count, point_count, maf6_score,
  service_count_maf8, improved_services_count, maf8_score
FROM keys k
LEFT JOIN m1 USING (fiscal_yr, org_id, department_en, department_fr)
LEFT JOIN m2 USING (fiscal_yr, org_id, department_en, department_fr)
LEFT JOIN m5 USING (fiscal_yr, org_id, department_en, department_fr)
LEFT JOIN m6 USING (fiscal_yr, org_id, department_en, department_fr)
LEFT JOIN m8 USING (fiscal_yr, org_id, department_en, department_fr)
