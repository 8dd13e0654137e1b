-- channel_volumes: statement of the job's result over the harmonised tables.
SELECT * FROM (
  SELECT fiscal_yr, org_id, service_id, 'phone' AS channel, TRY_CAST(trunc(TRY_CAST(num_applications_by_phone AS DECIMAL(38,6))) AS BIGINT) AS volume FROM si
  UNION ALL
  SELECT fiscal_yr, org_id, service_id, 'online' AS channel, TRY_CAST(trunc(TRY_CAST(num_applications_online AS DECIMAL(38,6))) AS BIGINT) AS volume FROM si
  UNION ALL
  SELECT fiscal_yr, org_id, service_id, 'in_person' AS channel, TRY_CAST(trunc(TRY_CAST(num_applications_in_person AS DECIMAL(38,6))) AS BIGINT) AS volume FROM si
  UNION ALL
  SELECT fiscal_yr, org_id, service_id, 'mail' AS channel, TRY_CAST(trunc(TRY_CAST(num_applications_by_mail AS DECIMAL(38,6))) AS BIGINT) AS volume FROM si
  UNION ALL
  SELECT fiscal_yr, org_id, service_id, 'email' AS channel, TRY_CAST(trunc(TRY_CAST(num_applications_by_email AS DECIMAL(38,6))) AS BIGINT) AS volume FROM si
  UNION ALL
  SELECT fiscal_yr, org_id, service_id, 'fax' AS channel, TRY_CAST(trunc(TRY_CAST(num_applications_by_fax AS DECIMAL(38,6))) AS BIGINT) AS volume FROM si
  UNION ALL
  SELECT fiscal_yr, org_id, service_id, 'other' AS channel, TRY_CAST(trunc(TRY_CAST(num_applications_by_other AS DECIMAL(38,6))) AS BIGINT) AS volume FROM si
) WHERE volume > 0
