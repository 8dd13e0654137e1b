-- channel_mix: statement of the job's result over the harmonised tables.
, features AS (
  SELECT fiscal_yr, org_id, service_id, coalesce(contains(service_scope, 'EXTERN'), false) AS external,
    (((num_phone_enquiries IS NOT NULL AND trim(num_phone_enquiries) <> '' AND trim(num_phone_enquiries) NOT IN ('NA', 'ND')) OR (num_applications_by_phone IS NOT NULL AND trim(num_applications_by_phone) <> '' AND trim(num_applications_by_phone) NOT IN ('NA', 'ND')))
      AND (num_applications_online IS NOT NULL AND trim(num_applications_online) <> '' AND trim(num_applications_online) NOT IN ('NA', 'ND')) AND (num_applications_in_person IS NOT NULL AND trim(num_applications_in_person) <> '' AND trim(num_applications_in_person) NOT IN ('NA', 'ND'))) AS omnichannel,
    coalesce(TRY_CAST(trunc(TRY_CAST(num_applications_total AS DECIMAL(38,6))) AS BIGINT), 0) AS num_applications_total,
    coalesce(TRY_CAST(trunc(TRY_CAST(num_applications_online AS DECIMAL(38,6))) AS BIGINT), 0) AS num_applications_online,
    coalesce(TRY_CAST(trunc(TRY_CAST(num_applications_in_person AS DECIMAL(38,6))) AS BIGINT), 0) AS num_applications_in_person,
    coalesce(TRY_CAST(trunc(TRY_CAST(num_applications_by_mail AS DECIMAL(38,6))) AS BIGINT), 0) AS num_applications_by_mail,
    coalesce(TRY_CAST(trunc(TRY_CAST(num_applications_by_phone AS DECIMAL(38,6))) AS BIGINT), 0) + coalesce(TRY_CAST(trunc(TRY_CAST(num_phone_enquiries AS DECIMAL(38,6))) AS BIGINT), 0) AS num_phone_apps_enquiries,
    coalesce(TRY_CAST(trunc(TRY_CAST(num_applications_total AS DECIMAL(38,6))) AS BIGINT), 0) + coalesce(TRY_CAST(trunc(TRY_CAST(num_phone_enquiries AS DECIMAL(38,6))) AS BIGINT), 0) AS num_transactions_total,
    coalesce(TRY_CAST(trunc(TRY_CAST(num_applications_total AS DECIMAL(38,6))) AS BIGINT), 0) + coalesce(TRY_CAST(trunc(TRY_CAST(num_phone_enquiries AS DECIMAL(38,6))) AS BIGINT), 0) >= 45000 AS highvolume,
    CAST(coalesce(os_account_registration = 'Y', false) AS INTEGER) + CAST(coalesce(os_authentication = 'Y', false) AS INTEGER) + CAST(coalesce(os_application = 'Y', false) AS INTEGER) + CAST(coalesce(os_decision = 'Y', false) AS INTEGER) + CAST(coalesce(os_issuance = 'Y', false) AS INTEGER) + CAST(coalesce(os_issue_resolution_feedback = 'Y', false) AS INTEGER) AS online_enabled_Y, CAST(coalesce(os_account_registration = 'N', false) AS INTEGER) + CAST(coalesce(os_authentication = 'N', false) AS INTEGER) + CAST(coalesce(os_application = 'N', false) AS INTEGER) + CAST(coalesce(os_decision = 'N', false) AS INTEGER) + CAST(coalesce(os_issuance = 'N', false) AS INTEGER) + CAST(coalesce(os_issue_resolution_feedback = 'N', false) AS INTEGER) AS online_enabled_N, CAST(coalesce(os_account_registration = 'NA', false) AS INTEGER) + CAST(coalesce(os_authentication = 'NA', false) AS INTEGER) + CAST(coalesce(os_application = 'NA', false) AS INTEGER) + CAST(coalesce(os_decision = 'NA', false) AS INTEGER) + CAST(coalesce(os_issuance = 'NA', false) AS INTEGER) + CAST(coalesce(os_issue_resolution_feedback = 'NA', false) AS INTEGER) AS online_enabled_NA,
    (CAST(coalesce(os_account_registration = 'Y', false) AS INTEGER) + CAST(coalesce(os_authentication = 'Y', false) AS INTEGER) + CAST(coalesce(os_application = 'Y', false) AS INTEGER) + CAST(coalesce(os_decision = 'Y', false) AS INTEGER) + CAST(coalesce(os_issuance = 'Y', false) AS INTEGER) + CAST(coalesce(os_issue_resolution_feedback = 'Y', false) AS INTEGER)) + (CAST(coalesce(os_account_registration = 'NA', false) AS INTEGER) + CAST(coalesce(os_authentication = 'NA', false) AS INTEGER) + CAST(coalesce(os_application = 'NA', false) AS INTEGER) + CAST(coalesce(os_decision = 'NA', false) AS INTEGER) + CAST(coalesce(os_issuance = 'NA', false) AS INTEGER) + CAST(coalesce(os_issue_resolution_feedback = 'NA', false) AS INTEGER)) = 6 AND (CAST(coalesce(os_account_registration = 'Y', false) AS INTEGER) + CAST(coalesce(os_authentication = 'Y', false) AS INTEGER) + CAST(coalesce(os_application = 'Y', false) AS INTEGER) + CAST(coalesce(os_decision = 'Y', false) AS INTEGER) + CAST(coalesce(os_issuance = 'Y', false) AS INTEGER) + CAST(coalesce(os_issue_resolution_feedback = 'Y', false) AS INTEGER)) > 0 AS online_e2e,
    (CAST(coalesce(os_account_registration = 'Y', false) AS INTEGER) + CAST(coalesce(os_authentication = 'Y', false) AS INTEGER) + CAST(coalesce(os_application = 'Y', false) AS INTEGER) + CAST(coalesce(os_decision = 'Y', false) AS INTEGER) + CAST(coalesce(os_issuance = 'Y', false) AS INTEGER) + CAST(coalesce(os_issue_resolution_feedback = 'Y', false) AS INTEGER)) > 0 AS min_one_point_online
  FROM si
)
SELECT fiscal_yr, count(DISTINCT (org_id, service_id)) AS total_services,
  CAST(sum(num_transactions_total) AS BIGINT) AS num_transactions_total,
  CAST(sum(num_applications_online) AS BIGINT) AS num_applications_online,
  CAST(sum(num_phone_apps_enquiries) AS BIGINT) AS num_phone_apps_enquiries,
  CAST(sum(num_applications_in_person) AS BIGINT) AS num_applications_in_person,
  CAST(sum(num_applications_online) AS DOUBLE) / CAST(NULLIF(sum(num_transactions_total), 0) AS DOUBLE) AS online_percentage,
  CAST(sum(num_phone_apps_enquiries) AS DOUBLE) / CAST(NULLIF(sum(num_transactions_total), 0) AS DOUBLE) AS phone_percentage,
  CAST(sum(num_applications_in_person) AS DOUBLE) / CAST(NULLIF(sum(num_transactions_total), 0) AS DOUBLE) AS in_person_percentage
FROM features GROUP BY fiscal_yr
