-- org_reconciliation: statement of the job's result over the harmonised tables.
, per_service AS (
  SELECT fiscal_yr, org_id, department_en, department_fr, service_id, sum(CAST(coalesce(os_account_registration = 'N', false) AS INTEGER) + CAST(coalesce(os_authentication = 'N', false) AS INTEGER) + CAST(coalesce(os_application = 'N', false) AS INTEGER) + CAST(coalesce(os_decision = 'N', false) AS INTEGER) + CAST(coalesce(os_issuance = 'N', false) AS INTEGER) + CAST(coalesce(os_issue_resolution_feedback = 'N', false) AS INTEGER)) AS n, sum(CAST(coalesce(os_account_registration = 'NA', false) AS INTEGER) + CAST(coalesce(os_authentication = 'NA', false) AS INTEGER) + CAST(coalesce(os_application = 'NA', false) AS INTEGER) + CAST(coalesce(os_decision = 'NA', false) AS INTEGER) + CAST(coalesce(os_issuance = 'NA', false) AS INTEGER) + CAST(coalesce(os_issue_resolution_feedback = 'NA', false) AS INTEGER)) AS na
  FROM si WHERE fiscal_yr IS NOT NULL AND org_id IS NOT NULL AND department_en IS NOT NULL AND department_fr IS NOT NULL GROUP BY fiscal_yr, org_id, department_en, department_fr, service_id
), online AS (
  SELECT fiscal_yr, org_id, department_en, department_fr, count(*) FILTER (WHERE service_id IS NOT NULL AND n = 0 AND na < 6) AS online_e2e_count,
    count(service_id) AS service_count,
    CAST(count(*) FILTER (WHERE service_id IS NOT NULL AND n = 0 AND na < 6) AS DOUBLE) / CAST(NULLIF(count(service_id), 0) AS DOUBLE) AS online_e2e_pc
  FROM per_service GROUP BY fiscal_yr, org_id, department_en, department_fr
), vols AS (
  SELECT fiscal_yr, org_id, department_en, department_fr, CAST(sum(coalesce(TRY_CAST(trunc(TRY_CAST(num_applications_online AS DECIMAL(38,6))) AS BIGINT), 0)) AS BIGINT) AS num_applications_online,
    CAST(sum(coalesce(TRY_CAST(trunc(TRY_CAST(num_applications_by_phone AS DECIMAL(38,6))) AS BIGINT), 0)) AS BIGINT) AS num_applications_by_phone,
    CAST(sum(coalesce(TRY_CAST(trunc(TRY_CAST(num_applications_by_mail AS DECIMAL(38,6))) AS BIGINT), 0)) AS BIGINT) AS num_applications_by_mail,
    CAST(sum(coalesce(TRY_CAST(trunc(TRY_CAST(num_applications_in_person AS DECIMAL(38,6))) AS BIGINT), 0)) AS BIGINT) AS num_applications_in_person,
    CAST(sum(coalesce(TRY_CAST(trunc(TRY_CAST(num_applications_by_other AS DECIMAL(38,6))) AS BIGINT), 0) + coalesce(TRY_CAST(trunc(TRY_CAST(num_applications_by_fax AS DECIMAL(38,6))) AS BIGINT), 0) + coalesce(TRY_CAST(trunc(TRY_CAST(num_applications_by_email AS DECIMAL(38,6))) AS BIGINT), 0)) AS BIGINT) AS num_applications_by_other_fax_and_email,
    count(*) FILTER (WHERE EXISTS (SELECT 1 FROM ss WHERE ss.fiscal_yr = si.fiscal_yr AND ss.org_id = si.org_id AND ss.service_id = si.service_id)) AS service_with_std_count, count(*) AS service_count_std,
    CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM ss WHERE ss.fiscal_yr = si.fiscal_yr AND ss.org_id = si.org_id AND ss.service_id = si.service_id)) AS DOUBLE) / CAST(NULLIF(count(*), 0) AS DOUBLE) AS services_with_standards_percentage
  FROM si WHERE fiscal_yr IS NOT NULL AND org_id IS NOT NULL AND department_en IS NOT NULL AND department_fr IS NOT NULL GROUP BY fiscal_yr, org_id, department_en, department_fr
), std AS (
  SELECT fiscal_yr, org_id, department_en, department_fr, count(*) FILTER (WHERE target_met = 'Y') AS service_standard_met,
    count(*) FILTER (WHERE target_met IN ('Y', 'N')) AS service_standard_count,
    CAST(count(*) FILTER (WHERE target_met = 'Y') AS DOUBLE) / CAST(NULLIF(count(*) FILTER (WHERE target_met IN ('Y', 'N')), 0) AS DOUBLE) AS standards_met_percentage
  FROM ss WHERE fiscal_yr IS NOT NULL AND org_id IS NOT NULL AND department_en IS NOT NULL AND department_fr IS NOT NULL AND service_standard_id IS NOT NULL AND target_met IS NOT NULL GROUP BY fiscal_yr, org_id, department_en, department_fr
), keys AS (SELECT fiscal_yr, org_id, department_en, department_fr FROM vols UNION SELECT fiscal_yr, org_id, department_en, department_fr FROM std)
SELECT k.fiscal_yr, k.org_id, k.department_en, k.department_fr, online_e2e_count, service_count, online_e2e_pc,
  num_applications_online, num_applications_by_phone, num_applications_by_mail, num_applications_in_person,
  num_applications_by_other_fax_and_email, service_with_std_count, service_count_std,
  services_with_standards_percentage, service_standard_met, service_standard_count, standards_met_percentage
FROM keys k LEFT JOIN online USING (fiscal_yr, org_id, department_en, department_fr)
LEFT JOIN vols USING (fiscal_yr, org_id, department_en, department_fr)
LEFT JOIN std USING (fiscal_yr, org_id, department_en, department_fr)
