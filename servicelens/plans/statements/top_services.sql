-- top_services: statement of the job's result over the harmonised tables.
SELECT * EXCLUDE (rnk), CAST(rnk AS INTEGER) AS num_applications_rank FROM (
  SELECT fiscal_yr, org_id, service_id, fy_org_id_service_id, service_name_en, service_name_fr,
    CAST((CAST(coalesce(os_account_registration = 'Y', false) AS INTEGER) + CAST(coalesce(os_authentication = 'Y', false) AS INTEGER) + CAST(coalesce(os_application = 'Y', false) AS INTEGER) + CAST(coalesce(os_decision = 'Y', false) AS INTEGER) + CAST(coalesce(os_issuance = 'Y', false) AS INTEGER) + CAST(coalesce(os_issue_resolution_feedback = 'Y', false) AS INTEGER)) AS INTEGER) AS online_enabled_Y, CAST((CAST(coalesce(os_account_registration = 'N', false) AS INTEGER) + CAST(coalesce(os_authentication = 'N', false) AS INTEGER) + CAST(coalesce(os_application = 'N', false) AS INTEGER) + CAST(coalesce(os_decision = 'N', false) AS INTEGER) + CAST(coalesce(os_issuance = 'N', false) AS INTEGER) + CAST(coalesce(os_issue_resolution_feedback = 'N', false) AS INTEGER)) AS INTEGER) AS online_enabled_N,
    CAST((CAST(coalesce(os_account_registration = 'NA', false) AS INTEGER) + CAST(coalesce(os_authentication = 'NA', false) AS INTEGER) + CAST(coalesce(os_application = 'NA', false) AS INTEGER) + CAST(coalesce(os_decision = 'NA', false) AS INTEGER) + CAST(coalesce(os_issuance = 'NA', false) AS INTEGER) + CAST(coalesce(os_issue_resolution_feedback = 'NA', false) AS INTEGER)) AS INTEGER) AS online_enabled_NA,
    coalesce(TRY_CAST(trunc(TRY_CAST(num_applications_total AS DECIMAL(38,6))) AS BIGINT), 0) AS num_applications_total, coalesce(TRY_CAST(trunc(TRY_CAST(num_applications_online AS DECIMAL(38,6))) AS BIGINT), 0) AS num_applications_online,
    coalesce(TRY_CAST(trunc(TRY_CAST(num_applications_in_person AS DECIMAL(38,6))) AS BIGINT), 0) AS num_applications_in_person, coalesce(TRY_CAST(trunc(TRY_CAST(num_applications_by_phone AS DECIMAL(38,6))) AS BIGINT), 0) AS num_applications_by_phone,
    coalesce(TRY_CAST(trunc(TRY_CAST(num_applications_by_mail AS DECIMAL(38,6))) AS BIGINT), 0) AS num_applications_by_mail, coalesce(TRY_CAST(trunc(TRY_CAST(num_applications_by_email AS DECIMAL(38,6))) AS BIGINT), 0) AS num_applications_by_email,
    coalesce(TRY_CAST(trunc(TRY_CAST(num_applications_by_fax AS DECIMAL(38,6))) AS BIGINT), 0) AS num_applications_by_fax, coalesce(TRY_CAST(trunc(TRY_CAST(num_applications_by_other AS DECIMAL(38,6))) AS BIGINT), 0) AS num_applications_by_other,
    dense_rank() OVER (PARTITION BY fiscal_yr ORDER BY coalesce(TRY_CAST(trunc(TRY_CAST(num_applications_total AS DECIMAL(38,6))) AS BIGINT), 0) DESC) AS rnk
  FROM si WHERE coalesce(contains(service_scope, 'EXTERN'), false) AND coalesce(TRY_CAST(trunc(TRY_CAST(num_applications_total AS DECIMAL(38,6))) AS BIGINT), 0) > 0 AND NOT coalesce(service_id IN ('1111', '1108', '3728', '669', '1677', '1112', '1242', '3602'), false)
) WHERE rnk <= 20
