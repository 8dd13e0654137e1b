-- unresolved_org_names: statement of the job's result over the harmonised tables.
SELECT source, org_name, count(*) AS rows_lost FROM (
  SELECT 'services' AS source, owner_org AS org_name FROM services
  UNION ALL SELECT 'services_legacy', department_name_en FROM services_legacy
  UNION ALL SELECT 'standards', owner_org FROM standards
  UNION ALL SELECT 'standards_legacy', department_name_en FROM standards_legacy) n
WHERE org_name IS NULL OR NOT EXISTS (SELECT 1 FROM org_aliases a WHERE a.org_name_variant = n.org_name)
GROUP BY source, org_name
