-- feedback_coverage: statement of the job's result over the harmonised tables.
SELECT fiscal_yr, count(DISTINCT (org_id, service_id)) AS service_count,
  count(*) FILTER (WHERE NOT coalesce(client_feedback_channel = 'NON', false)) AS service_with_feedback_count,
  CAST(count(*) FILTER (WHERE NOT coalesce(client_feedback_channel = 'NON', false)) AS DOUBLE) * 100 / CAST(NULLIF(count(DISTINCT (org_id, service_id)), 0) AS DOUBLE) AS pip18_score
FROM si GROUP BY fiscal_yr
