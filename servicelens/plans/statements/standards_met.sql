-- standards_met: statement of the job's result over the harmonised tables.
SELECT fiscal_yr, org_id, department_en, department_fr, count(*) FILTER (WHERE target_met IN ('Y', 'N')) AS service_standard_count,
  count(*) FILTER (WHERE target_met = 'Y') AS service_standard_met,
  CAST(count(*) FILTER (WHERE target_met = 'Y') AS DOUBLE) * 100 / CAST(NULLIF(count(*) FILTER (WHERE target_met IN ('Y', 'N')), 0) AS DOUBLE) AS maf2_score
FROM ss WHERE fiscal_yr IS NOT NULL AND org_id IS NOT NULL AND department_en IS NOT NULL AND department_fr IS NOT NULL AND service_standard_id IS NOT NULL AND target_met IS NOT NULL GROUP BY fiscal_yr, org_id, department_en, department_fr
