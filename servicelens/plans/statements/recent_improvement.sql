-- recent_improvement: statement of the job's result over the harmonised tables.
SELECT fiscal_yr, org_id, department_en, department_fr, count(DISTINCT service_id) AS service_count_maf8,
  count(*) FILTER (WHERE coalesce((TRY_CAST(CASE WHEN strpos(fiscal_yr, '-') > 0 THEN substr(fiscal_yr, strpos(fiscal_yr, '-') + 1) END AS INTEGER) - TRY_CAST(CASE WHEN strpos(last_service_improvement, '-') > 0 THEN substr(last_service_improvement, strpos(last_service_improvement, '-') + 1) END AS INTEGER)) BETWEEN 0 AND 1, false)) AS improved_services_count,
  CAST(count(*) FILTER (WHERE coalesce((TRY_CAST(CASE WHEN strpos(fiscal_yr, '-') > 0 THEN substr(fiscal_yr, strpos(fiscal_yr, '-') + 1) END AS INTEGER) - TRY_CAST(CASE WHEN strpos(last_service_improvement, '-') > 0 THEN substr(last_service_improvement, strpos(last_service_improvement, '-') + 1) END AS INTEGER)) BETWEEN 0 AND 1, false)) AS DOUBLE) * 100 / CAST(NULLIF(count(DISTINCT service_id), 0) AS DOUBLE) AS maf8_score
FROM si WHERE fiscal_yr IS NOT NULL AND org_id IS NOT NULL AND department_en IS NOT NULL AND department_fr IS NOT NULL GROUP BY fiscal_yr, org_id, department_en, department_fr
