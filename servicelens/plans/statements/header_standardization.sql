-- header_standardization: statement of the job's result over the input schemas.
, headers AS (
  SELECT 'program_finance' AS table_name, column_name AS raw FROM (DESCRIBE program_finance)
  UNION ALL SELECT 'org_profiles', column_name FROM (DESCRIBE org_profiles)
),
std AS (
  SELECT table_name, raw,
    regexp_replace(regexp_replace(CASE trim(lower(raw)) WHEN 'orgid' THEN 'org_id' WHEN 'organizationid' THEN 'org_id' WHEN 'organization_id' THEN 'org_id' WHEN 'serviceid' THEN 'service_id' WHEN 'programid' THEN 'program_id' WHEN 'fy_ef' THEN 'fiscal_yr' ELSE trim(lower(raw)) END, '[ .-]+', '_', 'g'),
                   '^_+|_+$', '', 'g') AS standardized
  FROM headers
)
SELECT table_name, raw, standardized, count(*) OVER (PARTITION BY table_name, standardized) > 1 AS collision FROM std
