-- program_directory: statement of the job's result over the harmonised tables.
, inv_rows AS (
  SELECT CASE WHEN regexp_matches(source_file, 'cp-pc-[0-9]{4}-')
              THEN '20' || regexp_extract(source_file, 'cp-pc-([0-9]{2})([0-9]{2})-', 1) || '-20' ||
                   regexp_extract(source_file, 'cp-pc-([0-9]{2})([0-9]{2})-', 2) END AS fiscal_yr,
    CASE WHEN regexp_matches(source_file, '-eng[.]csv$') THEN 'en'
         WHEN regexp_matches(source_file, '-fra[.]csv$') THEN 'fr' END AS lang,
    coalesce(program_code, core_responsibility_code) AS program_id,
    coalesce(program_name, core_responsibility_name) AS program_name, a.org_id
  FROM program_inventory p JOIN org_aliases a ON p.entity_dept_name = a.org_name_variant
),
inv_en AS (SELECT fiscal_yr, org_id, program_id, program_name AS program_en FROM inv_rows WHERE lang = 'en'),
inv_fr AS (SELECT fiscal_yr, org_id, program_id, program_name AS program_fr FROM inv_rows WHERE lang = 'fr'),
inv_both AS (
  SELECT coalesce(e.fiscal_yr, f.fiscal_yr) AS fiscal_yr, coalesce(e.org_id, f.org_id) AS org_id,
    coalesce(e.program_id, f.program_id) AS program_id, program_en, program_fr
  FROM inv_en e FULL JOIN inv_fr f
    ON e.fiscal_yr = f.fiscal_yr AND e.org_id = f.org_id AND e.program_id = f.program_id
),
programs AS (
  SELECT org_id, program_id, fiscal_yr AS latest_valid_fy, program_en, program_fr FROM (
    SELECT *, row_number() OVER (PARTITION BY org_id, program_id ORDER BY fiscal_yr DESC NULLS LAST,
      program_en ASC NULLS LAST, program_fr ASC NULLS LAST) AS rn FROM inv_both) WHERE rn = 1
)
SELECT * FROM programs
