-- online_end_to_end: statement of the job's result over the harmonised tables.
, per_service AS (
  SELECT fiscal_yr, org_id, department_en, department_fr, service_id, CAST(sum(CAST(coalesce(os_account_registration = 'Y', false) AS INTEGER) + CAST(coalesce(os_authentication = 'Y', false) AS INTEGER) + CAST(coalesce(os_application = 'Y', false) AS INTEGER) + CAST(coalesce(os_decision = 'Y', false) AS INTEGER) + CAST(coalesce(os_issuance = 'Y', false) AS INTEGER) + CAST(coalesce(os_issue_resolution_feedback = 'Y', false) AS INTEGER)) AS BIGINT) AS y, CAST(sum(CAST(coalesce(os_account_registration = 'N', false) AS INTEGER) + CAST(coalesce(os_authentication = 'N', false) AS INTEGER) + CAST(coalesce(os_application = 'N', false) AS INTEGER) + CAST(coalesce(os_decision = 'N', false) AS INTEGER) + CAST(coalesce(os_issuance = 'N', false) AS INTEGER) + CAST(coalesce(os_issue_resolution_feedback = 'N', false) AS INTEGER)) AS BIGINT) AS n,
    CAST(sum(CAST(coalesce(os_account_registration = 'NA', false) AS INTEGER) + CAST(coalesce(os_authentication = 'NA', false) AS INTEGER) + CAST(coalesce(os_application = 'NA', false) AS INTEGER) + CAST(coalesce(os_decision = 'NA', false) AS INTEGER) + CAST(coalesce(os_issuance = 'NA', false) AS INTEGER) + CAST(coalesce(os_issue_resolution_feedback = 'NA', false) AS INTEGER)) AS BIGINT) AS na
  FROM si WHERE fiscal_yr IS NOT NULL AND org_id IS NOT NULL AND department_en IS NOT NULL AND department_fr IS NOT NULL GROUP BY fiscal_yr, org_id, department_en, department_fr, service_id
)
SELECT fiscal_yr, org_id, department_en, department_fr, count(service_id) AS service_count_maf5,
  count(*) FILTER (WHERE service_id IS NOT NULL AND n = 0 AND na < 6) AS online_e2e_count,
  CAST(count(*) FILTER (WHERE service_id IS NOT NULL AND n = 0 AND na < 6) AS DOUBLE) * 100 / CAST(NULLIF(count(service_id), 0) AS DOUBLE) AS maf5_score
FROM per_service GROUP BY fiscal_yr, org_id, department_en, department_fr
