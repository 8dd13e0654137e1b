-- percent_values: statement of the job's result over the harmonised tables.
SELECT column_name, raw, CASE WHEN TRY_CAST(trim(replace(raw, '%', '')) AS DECIMAL(38,6)) IS NOT NULL THEN TRY_CAST(trim(replace(raw, '%', '')) AS DOUBLE) END / 100.0 AS value FROM (
  SELECT DISTINCT 'service_std_target' AS column_name, service_std_target AS raw FROM standards_legacy WHERE service_std_target IS NOT NULL
  UNION SELECT DISTINCT 'performance', performance FROM standards_legacy WHERE performance IS NOT NULL)
