-- repeated_service_keys: statement of the job's result over the harmonised tables.
, si_counts AS (
  SELECT fy_org_id_service_id AS key, count(*) AS rows FROM si_all WHERE fy_org_id_service_id IS NOT NULL
  GROUP BY 1 HAVING count(*) >= 2),
si_versions AS (SELECT fy_org_id_service_id AS key, count(*) AS versions FROM (SELECT DISTINCT * FROM si_all) GROUP BY 1),
ss_counts AS (
  SELECT fy_org_id_service_id_std_id AS key, count(*) AS rows FROM ss_all WHERE fy_org_id_service_id_std_id IS NOT NULL
  GROUP BY 1 HAVING count(*) >= 2),
ss_versions AS (SELECT fy_org_id_service_id_std_id AS key, count(*) AS versions FROM (SELECT DISTINCT * FROM ss_all) GROUP BY 1)
SELECT 'si' AS source, c.key, c.rows, v.versions = 1 AS identical FROM si_counts c JOIN si_versions v USING (key)
UNION ALL
SELECT 'ss' AS source, c.key, c.rows, v.versions = 1 AS identical FROM ss_counts c JOIN ss_versions v USING (key)
