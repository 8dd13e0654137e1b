-- open_period_rows: statement of the job's result over the harmonised tables.
SELECT fiscal_yr, org_id, service_id, 'si' AS source, NULL::VARCHAR AS service_standard_id,
  (CASE WHEN TRY_CAST(split_part(fiscal_yr, '-', -1) AS INTEGER) BETWEEN 1 AND 9999 THEN make_date(TRY_CAST(split_part(fiscal_yr, '-', -1) AS INTEGER), 4, 1) END) AS fiscal_yr_end_date FROM si_all WHERE (CASE WHEN TRY_CAST(split_part(fiscal_yr, '-', -1) AS INTEGER) BETWEEN 1 AND 9999 THEN make_date(TRY_CAST(split_part(fiscal_yr, '-', -1) AS INTEGER), 4, 1) END) >= current_date
UNION ALL
SELECT fiscal_yr, org_id, service_id, 'ss' AS source, service_standard_id, (CASE WHEN TRY_CAST(split_part(fiscal_yr, '-', -1) AS INTEGER) BETWEEN 1 AND 9999 THEN make_date(TRY_CAST(split_part(fiscal_yr, '-', -1) AS INTEGER), 4, 1) END) AS fiscal_yr_end_date
FROM ss_all WHERE (CASE WHEN TRY_CAST(split_part(fiscal_yr, '-', -1) AS INTEGER) BETWEEN 1 AND 9999 THEN make_date(TRY_CAST(split_part(fiscal_yr, '-', -1) AS INTEGER), 4, 1) END) >= current_date
