-- standards_without_volume: statement of the job's result over the harmonised tables.
SELECT fiscal_yr, org_id, service_id, service_standard_id, total_volume AS raw_value FROM ss_all WHERE coalesce(TRY_CAST(trunc(TRY_CAST(total_volume AS DECIMAL(38,6))) AS BIGINT), 0) = 0
