-- org_match_candidates: statement of the job's result over the harmonised tables.
, names AS (
  SELECT owner_org AS org_name FROM services UNION ALL SELECT department_name_en FROM services_legacy
  UNION ALL SELECT owner_org FROM standards UNION ALL SELECT department_name_en FROM standards_legacy
  UNION ALL SELECT entity_dept_name FROM program_inventory),
counts AS (
  SELECT org_name, count(*) AS rows FROM names n WHERE org_name IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM org_aliases a WHERE a.org_name_variant = n.org_name) GROUP BY org_name),
keys AS (
  SELECT upper(regexp_replace(org_name_variant, '[^A-Za-z0-9]', '', 'g')) AS match_key, array_to_string(list_sort(list(DISTINCT org_id)), ',') AS org_ids
  FROM org_aliases WHERE org_name_variant IS NOT NULL AND org_id IS NOT NULL GROUP BY 1)
SELECT c.org_name, upper(regexp_replace(c.org_name, '[^A-Za-z0-9]', '', 'g')) AS match_key, k.org_ids, c.rows
FROM counts c JOIN keys k ON upper(regexp_replace(c.org_name, '[^A-Za-z0-9]', '', 'g')) = k.match_key
