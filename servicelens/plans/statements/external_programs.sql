-- external_programs: statement of the job's result over the harmonised tables.
SELECT fiscal_yr, count(DISTINCT item) AS total_programs_ext FROM (
  SELECT fiscal_yr, trim(unnest(string_split(program_id, ','))) AS item FROM si WHERE coalesce(contains(service_scope, 'EXTERN'), false)
) WHERE item <> '' GROUP BY fiscal_yr
