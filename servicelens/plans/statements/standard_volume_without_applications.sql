-- standard_volume_without_applications: statement of the job's result over the harmonised tables.
SELECT s.fiscal_yr, s.org_id, s.service_id, coalesce(TRY_CAST(trunc(TRY_CAST(s.num_applications_total AS DECIMAL(38,6))) AS BIGINT), 0) AS num_applications_total,
  v.total_volume_ss
FROM si_all s JOIN (SELECT fiscal_yr, service_id, CAST(sum(coalesce(TRY_CAST(trunc(TRY_CAST(total_volume AS DECIMAL(38,6))) AS BIGINT), 0)) AS BIGINT) AS total_volume_ss
                    FROM ss_all GROUP BY fiscal_yr, service_id) v
  ON s.fiscal_yr = v.fiscal_yr AND s.service_id = v.service_id
WHERE coalesce(TRY_CAST(trunc(TRY_CAST(s.num_applications_total AS DECIMAL(38,6))) AS BIGINT), 0) = 0 AND v.total_volume_ss > 0
