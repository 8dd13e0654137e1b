-- online_rules_by_service: statement of the job's result over the harmonised tables.
SELECT fiscal_yr, org_id, service_id, rows, y, n, na,
  n = 0 AND na < 6 * rows AS rule_a,
  CASE WHEN na <> 6 * rows THEN n = 0 AND na < 6 * rows END AS rule_b,
  y + na = 6 * rows AND y > 0 AS rule_c
FROM (SELECT fiscal_yr, org_id, service_id, count(*) AS rows,
        CAST(sum(CAST(coalesce(os_account_registration = 'Y', false) AS INTEGER) + CAST(coalesce(os_authentication = 'Y', false) AS INTEGER) + CAST(coalesce(os_application = 'Y', false) AS INTEGER) + CAST(coalesce(os_decision = 'Y', false) AS INTEGER) + CAST(coalesce(os_issuance = 'Y', false) AS INTEGER) + CAST(coalesce(os_issue_resolution_feedback = 'Y', false) AS INTEGER)) AS BIGINT) AS y, CAST(sum(CAST(coalesce(os_account_registration = 'N', false) AS INTEGER) + CAST(coalesce(os_authentication = 'N', false) AS INTEGER) + CAST(coalesce(os_application = 'N', false) AS INTEGER) + CAST(coalesce(os_decision = 'N', false) AS INTEGER) + CAST(coalesce(os_issuance = 'N', false) AS INTEGER) + CAST(coalesce(os_issue_resolution_feedback = 'N', false) AS INTEGER)) AS BIGINT) AS n,
        CAST(sum(CAST(coalesce(os_account_registration = 'NA', false) AS INTEGER) + CAST(coalesce(os_authentication = 'NA', false) AS INTEGER) + CAST(coalesce(os_application = 'NA', false) AS INTEGER) + CAST(coalesce(os_decision = 'NA', false) AS INTEGER) + CAST(coalesce(os_issuance = 'NA', false) AS INTEGER) + CAST(coalesce(os_issue_resolution_feedback = 'NA', false) AS INTEGER)) AS BIGINT) AS na
      FROM si GROUP BY fiscal_yr, org_id, service_id)
