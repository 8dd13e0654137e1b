-- channel_availability: statement of the job's result over the harmonised tables.
SELECT fiscal_yr, org_id, department_en, department_fr, count(DISTINCT (org_id, service_id)) AS total_services,
  count(*) FILTER (WHERE TRY_CAST(num_applications_in_person AS DECIMAL(38,6)) > 0) AS applications_in_person,
  count(*) FILTER (WHERE TRY_CAST(num_applications_by_phone AS DECIMAL(38,6)) > 0) AS applications_by_phone,
  count(*) FILTER (WHERE TRY_CAST(num_applications_online AS DECIMAL(38,6)) > 0) AS applications_online
FROM si WHERE coalesce(contains(service_scope, 'EXTERN'), false) AND service_recipient_type = 'CLIENT' AND fiscal_yr IS NOT NULL AND org_id IS NOT NULL AND department_en IS NOT NULL AND department_fr IS NOT NULL GROUP BY fiscal_yr, org_id, department_en, department_fr
