-- review_recency: statement of the job's result over the harmonised tables.
SELECT fiscal_yr, org_id, count(*) AS total_services,
  count(*) FILTER (WHERE (TRY_CAST(CASE WHEN strpos(fiscal_yr, '-') > 0 THEN substr(fiscal_yr, strpos(fiscal_yr, '-') + 1) END AS INTEGER) - TRY_CAST(CASE WHEN strpos(last_service_review, '-') > 0 THEN substr(last_service_review, strpos(last_service_review, '-') + 1) END AS INTEGER)) <= 5) AS services_reviewed_in_past_5_yrs,
  count(*) FILTER (WHERE (TRY_CAST(CASE WHEN strpos(fiscal_yr, '-') > 0 THEN substr(fiscal_yr, strpos(fiscal_yr, '-') + 1) END AS INTEGER) - TRY_CAST(CASE WHEN strpos(last_service_improvement, '-') > 0 THEN substr(last_service_improvement, strpos(last_service_improvement, '-') + 1) END AS INTEGER)) <= 5) AS services_improved_in_past_5_yrs
FROM si WHERE fiscal_yr IS NOT NULL AND org_id IS NOT NULL GROUP BY fiscal_yr, org_id
