-- services_without_applications: statement of the job's result over the harmonised tables.
SELECT fiscal_yr, org_id, service_id, num_applications_total AS raw_value FROM si_all WHERE coalesce(TRY_CAST(trunc(TRY_CAST(num_applications_total AS DECIMAL(38,6))) AS BIGINT), 0) = 0
