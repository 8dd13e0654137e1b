-- fiscal_year_labels: statement of the job's result over the harmonised tables.
SELECT raw, fy AS fiscal_yr, TRY_CAST(split_part(fy, '-', -1) AS INTEGER) AS end_year FROM (
  SELECT raw, CASE
    WHEN regexp_full_match(t, '\d{4}-\d{2}') THEN substr(t, 1, 4) || '-' || CAST(CAST(substr(t, 1, 4) AS INTEGER) + 1 AS VARCHAR)
    WHEN regexp_full_match(t, '\d{2}-\d{2}') THEN '20' || substr(t, 1, 2) || '-20' || substr(t, 4, 2)
    ELSE t END AS fy
  FROM (SELECT DISTINCT fy_ef AS raw, replace(replace(fy_ef, 'FY ', ''), '/', '-') AS t FROM program_finance WHERE fy_ef IS NOT NULL))
