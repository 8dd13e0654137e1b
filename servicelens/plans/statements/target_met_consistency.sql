-- target_met_consistency: statement of the job's result over the harmonised tables.
SELECT * FROM (
  SELECT fiscal_yr, org_id, service_id, service_standard_id, performance, expected_performance, target_met,
    CASE WHEN target IS NULL OR target = 0 OR expected_performance IS NULL THEN 'NA'
         WHEN expected_performance >= target THEN 'Y' ELSE 'N' END AS expected_target_met
  FROM (SELECT *, CASE WHEN TRY_CAST(total_volume AS DECIMAL(38,6)) <> 0 AND TRY_CAST(volume_meeting_target AS DECIMAL(38,6)) IS NOT NULL
                       THEN TRY_CAST(volume_meeting_target AS DOUBLE) / TRY_CAST(total_volume AS DOUBLE) END AS expected_performance
        FROM ss_all))
WHERE target_met IS NULL OR target_met IS DISTINCT FROM expected_target_met
   OR abs(performance - expected_performance) > 0.0001
