-- standards_coverage: statement of the job's result over the harmonised tables.
SELECT fiscal_yr, org_id, department_en, department_fr, count(*) AS service_count_maf1,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM ss WHERE ss.fiscal_yr = si.fiscal_yr AND ss.org_id = si.org_id AND ss.service_id = si.service_id)) AS service_with_std_count,
  CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM ss WHERE ss.fiscal_yr = si.fiscal_yr AND ss.org_id = si.org_id AND ss.service_id = si.service_id)) AS DOUBLE) * 100 / CAST(NULLIF(count(*), 0) AS DOUBLE) AS maf1_score
FROM si WHERE fiscal_yr IS NOT NULL AND org_id IS NOT NULL AND department_en IS NOT NULL AND department_fr IS NOT NULL GROUP BY fiscal_yr, org_id, department_en, department_fr
